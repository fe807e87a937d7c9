"""Checks on the two heuristics behind every record: name-based owner identity and owner type classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions import classify
from stakesignal.functions.text import display_name, null_if_missing
from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.plans.history.versions import History
from stakesignal.plans.scoring.cleaning import distinct_owner_names
from stakesignal.plans.scoring.rollup import link_filings
from stakesignal.rules import DEFAULT_RULES, UNKNOWN_NAME, ScoringRules
from stakesignal.schemas import OWNER_REVIEWS, OWNERS, RECORD_KEY
from stakesignal.sources.tables import Filings, read_filings, read_tables

NO_FRAGMENT = "(none)"

# Each source of uncertainty scales the confidence down. A record with no valued lines retains 25%,
# because its role and filing count are still valid. A name with n ids has a 1/n chance of being the
# intended owner. A missing owner id and an unknown issuer each halve the confidence.
CONFIDENCE_SQL = """
    (0.25D + 0.75D * valued_share) / IF(owner_id_count = 0, 2, owner_id_count) / IF(issuer_known, 1, 2)
"""


def find_name_conflicts(owners: DataFrame) -> DataFrame:
    """Find names with multiple owner ids, and owner ids with multiple names, within each issuer."""
    valid_owners = owners.filter(
        f"issuercik IS NOT NULL AND person_name <> '{UNKNOWN_NAME}'"
    )
    aliases = valid_owners.groupBy("issuercik", "rptownercik", "person_name").agg(
        F.expr("count(*) AS filing_count")
    )
    aliases = materialize(aliases)
    name_columns = ["issuercik", "person_name"]
    id_columns = ["issuercik", "rptownercik"]
    return (
        aliases.transform(
            skew_join,
            aliases.groupBy(name_columns).agg(F.expr("count(*) AS ids_for_name")),
            name_columns,
        )
        .transform(
            skew_join,
            aliases.groupBy(id_columns).agg(F.expr("count(*) AS names_for_id")),
            id_columns,
        )
        .filter("ids_for_name > 1 OR names_for_id > 1")
        .select(*aliases.columns, "ids_for_name", "names_for_id")
    )


def audit_entity_fragments(
    owners: DataFrame, reviews: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count the matching owner names and manual review labels for each entity fragment."""
    valid_reviews = reviews.filter(
        F.isnotnull(null_if_missing("rptownername")) & F.isnotnull("is_entity")
    )
    names = distinct_owner_names(owners).selectExpr(
        "person_name", "boolean(NULL) AS verdict"
    )
    names = names.union(valid_reviews.select(display_name("rptownername"), "is_entity"))
    matches = F.filter(
        F.lit(list(rules.entity_fragments)),
        lambda fragment: F.contains("padded", fragment),
    )
    counts = (
        names.select("verdict", classify.padded_name("person_name").alias("padded"))
        .withColumn("matches", matches)
        .select(
            "verdict",
            F.size("matches").alias("match_count"),
            F.explode_outer("matches").alias("fragment"),
        )
        .fillna({"fragment": NO_FRAGMENT})
        .groupBy("fragment")
        .agg(
            F.expr("count_if(verdict IS NULL) AS name_count"),
            F.expr("count_if(verdict IS NULL AND match_count <= 1) AS sole_count"),
            F.expr("count_if(verdict) AS reviewed_entity"),
            F.expr("count_if(NOT verdict) AS reviewed_individual"),
        )
    )
    fragment_col = F.explode(F.lit([*rules.entity_fragments, NO_FRAGMENT])).alias(
        "fragment"
    )
    fragments = owners.sparkSession.range(1, numPartitions=1).select(fragment_col)
    return (
        fragments.join(counts, "fragment", "left")
        .fillna(0)
        .withColumn("fragment", F.trim("fragment"))
    )


def compute_record_confidence(filings: Filings) -> DataFrame:
    """Return each record's share of valued facts, owner id count, known-issuer flag and confidence score."""
    links = link_filings(
        filings, owner_columns=["rptownercik"], issuer_columns=["issuercik"]
    ).filter("band = 0")
    metrics = links.groupBy("person_name", "company_name", "ticker").agg(
        F.expr(
            "coalesce(try_divide(sum(valued_count * copies), sum(line_count * copies)), 0D) AS valued_share"
        ),
        F.expr("count(DISTINCT rptownercik) AS owner_id_count"),
        F.expr("bool_or(issuercik IS NOT NULL) AS issuer_known"),
    )
    return metrics.withColumn(
        "owner_type", classify.owner_type("person_name")
    ).selectExpr(
        *RECORD_KEY,
        "valued_share",
        "owner_id_count",
        "issuer_known",
        f"{CONFIDENCE_SQL} AS confidence",
    )


def name_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where name-based identity merges distinct owners or splits one owner across spellings."""
    return find_name_conflicts(History(spark, data_dir).owners)


def entity_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each entity keyword matches, and how often a reviewed match was an individual."""
    return audit_entity_fragments(*read_tables(spark, data_dir, OWNERS, OWNER_REVIEWS))


def record_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's confidence, accounting for unvalued lines, shared names and unknown issuers."""
    return compute_record_confidence(read_filings(spark, data_dir))
