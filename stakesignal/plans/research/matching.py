"""Name matching. Each distinct name is processed once, so a common name costs no more than a rare one."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.text import name_key, upper_code
from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.similarity import edit_distance_join
from stakesignal.plans.history.versions import History
from stakesignal.plans.scoring.rollup import owner_company_rollup
from stakesignal.plans.scoring.scores import load_or_compute_scores
from stakesignal.rules import UNKNOWN_NAME
from stakesignal.schemas import PROSPECTS, RECORD_KEY, SCORE, TIER, TOTAL
from stakesignal.session import run_concurrently
from stakesignal.sources.tables import read_table

MAX_EDITS = 2

# Names are matched on their name key, with an area such as a state as the blocking key.
MATCH_COLUMNS = ("area", "key")


def match_prospects(prospects: DataFrame, scores: DataFrame) -> DataFrame:
    """Match prospects to records by name key, returning each prospect's match count and highest-scoring match."""
    output_columns = [*RECORD_KEY, SCORE, TIER]
    best_matches = scores.groupBy(name_key("person_name").alias("name_key")).agg(
        F.expr("count(*) AS match_count"),
        F.expr(f"min(struct(-{SCORE}, {', '.join(output_columns)})) AS best"),
    )
    prospect_keys = prospects.select(
        "prospect_id", name_key("full_name").alias("name_key")
    )
    return skew_join(prospect_keys, best_matches, ["name_key"], "left").selectExpr(
        *prospect_keys.columns,
        "coalesce(match_count, 0) AS match_count",
        *(f"best.{name}" for name in output_columns),
    )


def close_owners(
    prospects: DataFrame,
    owners: DataFrame,
    max_edits: int = MAX_EDITS,
    carried: Sequence[str] = ("prospect_id",),
) -> tuple[DataFrame, DataFrame]:
    """Return the prospects with their ``MATCH_COLUMNS``, and each name's candidate owner ids within ``max_edits``."""
    prospect_keys = prospects.select(
        *carried, "area", name_key("full_name").alias("key")
    )
    filers = owners.select("rptownercik", "area", "person_name").distinct()
    filers = filers.select("rptownercik", "area", name_key("person_name").alias("key"))
    prospect_keys, filers = run_concurrently(
        prospect_keys.sparkSession,
        partial(materialize, prospect_keys),
        partial(materialize, filers),
    )
    similar_keys = edit_distance_join(prospect_keys, filers, ["area"], "key", max_edits)
    candidates = skew_join(
        similar_keys.withColumnRenamed("right_text", "key"), filers, MATCH_COLUMNS
    )
    return prospect_keys, candidates.selectExpr(
        "area", "left_text AS key", "rptownercik", "edit_distance"
    )


def fuzzy_match_in_area(
    prospects: DataFrame, owners: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each prospect row to the nearest owner id with the same ``area`` and a name key within ``max_edits``."""
    prospect_keys, candidates = close_owners(prospects, owners, max_edits)
    best_matches = candidates.groupBy(*MATCH_COLUMNS).agg(
        F.expr("min(struct(edit_distance, rptownercik)) AS nearest"),
        F.expr("count(DISTINCT rptownercik) AS candidate_count"),
    )
    return skew_join(prospect_keys, best_matches, MATCH_COLUMNS).select(
        "prospect_id", "nearest.rptownercik", "nearest.edit_distance", "candidate_count"
    )


def find_name_variants(records: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Find pairs of records at the same company whose owner names are within ``max_edits``, ignoring case."""
    company_key = ["company_name", "ticker"]
    named_records = records.filter(
        f"'{UNKNOWN_NAME}' NOT IN (person_name, company_name)"
    )
    named_records = materialize(
        named_records.select(
            *company_key, F.lower("person_name").alias("text"), "person_name", TOTAL
        )
    )
    case_variants = (
        named_records.groupBy(*company_key, "text").count().filter("count > 1")
    )
    pairs = edit_distance_join(named_records, None, company_key, "text", max_edits)
    pairs = pairs.union(
        case_variants.selectExpr(
            *company_key, "text AS left_text", "text AS right_text", "0L"
        )
    )
    for text_col, name_col, value_col in (
        ("left_text", "name_a", "value_a"),
        ("right_text", "name_b", "value_b"),
    ):
        pairs = skew_join(
            pairs,
            named_records.toDF(*company_key, text_col, name_col, value_col),
            [*company_key, text_col],
        )
    return pairs.filter("left_text <> right_text OR name_a < name_b").selectExpr(
        *company_key,
        "least(name_a, name_b) AS name_a",
        "greatest(name_a, name_b) AS name_b",
        "edit_distance",
        "value_a + value_b AS combined_value",
    )


def prospect_list_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match prospect lists to scored records by name, ignoring word order and formatting."""
    return match_prospects(
        read_table(spark, data_dir, PROSPECTS), load_or_compute_scores(spark, data_dir)
    )


def prospect_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each prospect by name to a reporting owner in the same state."""
    prospects = read_table(spark, data_dir, PROSPECTS).withColumn(
        "area", upper_code("home_state")
    )
    return fuzzy_match_in_area(
        prospects,
        History(spark, data_dir).owners.withColumnRenamed("owner_state", "area"),
    )


def name_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate records at the same company whose owner names differ only slightly."""
    return find_name_variants(owner_company_rollup(spark, data_dir))
