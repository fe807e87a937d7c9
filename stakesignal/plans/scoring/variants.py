"""Scoring variants that use alternative grouping keys, deduplicated input or different weights."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.functions import classify, money, score
from stakesignal.operators.joins import sparse_anti_join
from stakesignal.operators.lineage import materialize
from stakesignal.plans.history.amendments import link_amendments
from stakesignal.plans.history.versions import (
    HEADER_VERSIONS,
    LINE_VERSIONS,
    OWNER_VERSIONS,
    type_filings,
)
from stakesignal.plans.scoring.rollup import link_filings, compute_measures
from stakesignal.plans.scoring.scores import (
    load_or_compute_scores,
    score_filings,
    score_records,
)
from stakesignal.rules import Weights
from stakesignal.schemas import ID_PAIR, MEASURES, RECORD_KEY, SCORE, TIER, TOTAL
from stakesignal.session import run_concurrently
from stakesignal.sources.tables import Filings, read_filings

STANDARD = "standard"
SCENARIOS = {
    STANDARD: Weights(),
    "equal": Weights(0.20, 0.20, 0.20, 0.20, 0.20),
    "value_heavy": Weights(0.50, 0.20, 0.20, 0.05, 0.05),
    "role_heavy": Weights(0.25, 0.15, 0.10, 0.10, 0.40),
}


def score_people(filings: Filings) -> DataFrame:
    """Compute one score per owner name, aggregated across all of that owner's companies."""
    links = materialize(link_filings(filings))
    keys = ["person_name", "company_name"]
    bands = money.band_grouping_columns(links)
    company_totals = links.groupBy(*keys, *bands).agg(
        money.total(TOTAL, times="copies").alias("stake")
    )
    company_totals = money.rounded(
        company_totals, keys, "stake", rests={"stake": "rest"}
    )
    company_stats = company_totals.groupBy("person_name").agg(
        F.expr("count(*) AS company_count"),
        F.expr(
            "min_by(company_name, struct(-stake, -rest, company_name)) AS main_company"
        ),
    )
    people = compute_measures(links, ["person_name"], bands=bands).join(
        company_stats, "person_name"
    )
    scores = score_records(
        people.withColumn("owner_type", classify.owner_type("person_name"))
    )
    return scores.select(
        "person_name",
        "owner_type",
        *MEASURES,
        "company_count",
        "main_company",
        SCORE,
        TIER,
    )


def score_id_pairs(filings: Filings) -> DataFrame:
    """Compute one score per owner ID and issuer ID, labelled with the most frequent names in their fact rows."""
    links = link_filings(
        filings, owner_columns=["rptownercik"], issuer_columns=["issuercik"]
    )
    links = materialize(links.dropna(subset=ID_PAIR))
    name_variants = links.filter("band = 0").selectExpr(
        *ID_PAIR,
        "copies * greatest(line_count, 1) AS facts",
        "stack(2, true, person_name, false, company_name) AS (is_owner, name)",
    )
    canonical_names = (
        name_variants.groupBy(*ID_PAIR, "is_owner", "name")
        .agg(F.expr("-sum(facts) AS rarity"))
        .groupBy(*ID_PAIR)
        .agg(
            F.expr(
                "min_by(name, struct(rarity, name)) FILTER (WHERE is_owner) AS person_name"
            ),
            F.expr(
                "min_by(name, struct(rarity, name)) FILTER (WHERE NOT is_owner) AS company_name"
            ),
            F.expr("count_if(is_owner) AS name_count"),
        )
    )
    pairs = compute_measures(
        links, ID_PAIR, bands=money.band_grouping_columns(links)
    ).join(canonical_names, list(ID_PAIR))
    scores = score_records(
        pairs.withColumn("owner_type", classify.owner_type("person_name"))
    )
    return scores.select(
        *ID_PAIR,
        "person_name",
        "owner_type",
        "company_name",
        "name_count",
        *MEASURES,
        SCORE,
        TIER,
    )


def drop_superseded(filings: Filings) -> Filings:
    """Deduplicate raw rows to their current version and drop filings superseded by an amendment."""
    version_specs = (HEADER_VERSIONS, OWNER_VERSIONS, LINE_VERSIONS)
    tasks = (
        partial(spec.winners_of_table, df) for spec, df in zip(version_specs, filings)
    )
    deduplicated = Filings(*run_concurrently(filings.owners.sparkSession, *tasks))
    amendments = link_amendments(
        type_filings(deduplicated.submissions), deduplicated.owners
    )
    superseded = materialize(
        amendments.selectExpr("amended_accession AS accession_number")
        .dropna()
        .distinct()
    )
    return deduplicated.map(
        lambda df: sparse_anti_join(df, superseded, superseded.columns)
    )


def score_deduplicated_filings(filings: Filings) -> DataFrame:
    """Score deduplicated filings, and include the total and score from the raw rows for comparison."""
    deduplicated_scores, raw_scores = run_concurrently(
        filings.owners.sparkSession,
        lambda: score_filings(drop_superseded(filings)),
        lambda: score_filings(filings),
    )
    raw_scores = raw_scores.selectExpr(
        *RECORD_KEY, f"{TOTAL} AS raw_total_value", f"{SCORE} AS raw_score"
    )
    deduplicated_scores = deduplicated_scores.select(
        *RECORD_KEY, TOTAL, "transaction_count", "filing_count", SCORE, TIER
    )
    return deduplicated_scores.join(raw_scores, list(RECORD_KEY), "left")


def compare_weights(
    scores: DataFrame, scenarios: Mapping[str, Weights] = SCENARIOS
) -> DataFrame:
    """Compare each record's score, tier and rank in every weight scenario with the ``standard`` baseline."""
    score_columns = (
        score.clip_and_round(score.weighted_score(weights)).alias(name)
        for name, weights in scenarios.items()
    )
    wide_scores = materialize(scores.select(*RECORD_KEY, *score_columns)).selectExpr(
        "*", f"{STANDARD} AS standard_score"
    )
    long_scores = wide_scores.unpivot(
        [*RECORD_KEY, "standard_score"], list(scenarios), "scenario", SCORE
    )

    # Scores have one decimal place, so the rank lookup table has at most 1,001 rows per scenario.
    rank_window = Window.partitionBy("scenario").orderBy(F.desc(SCORE))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        long_scores.groupBy("scenario", SCORE)
        .count()
        .select("scenario", SCORE, rank.alias("score_rank"))
    )
    standard_ranks = ranks.filter(F.col("scenario") == STANDARD).selectExpr(
        f"{SCORE} AS standard_score", "score_rank AS standard_rank"
    )
    ranked = long_scores.join(F.broadcast(ranks), ["scenario", SCORE]).join(
        F.broadcast(standard_ranks), "standard_score"
    )
    return ranked.select(
        "scenario",
        *RECORD_KEY,
        SCORE,
        score.capacity_tier().alias(TIER),
        "score_rank",
        F.expr("standard_rank - score_rank AS rank_gain"),
        (score.capacity_tier() != score.capacity_tier("standard_score")).alias(
            "tier_changed"
        ),
    )


def person_level_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each owner once, across all the companies they report on."""
    return score_people(read_filings(spark, data_dir))


def id_keyed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score by owner ID and issuer ID, merging name variants and renames but not distinct IDs that share a name."""
    return score_id_pairs(read_filings(spark, data_dir))


def deduplicated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores without double counting duplicate deliveries or amended filings."""
    return score_deduplicated_filings(read_filings(spark, data_dir))


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each record's score, tier and rank are to the chosen weights."""
    return compare_weights(load_or_compute_scores(spark, data_dir))
