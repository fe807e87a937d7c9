"""Track issuer name changes and owner role changes.

Rows are aggregated to one per filing day before any window function, so window partitions are
bounded by the number of days regardless of how often an issuer files.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.plans.history.versions import History
from stakesignal.rules import UNKNOWN_NAME, UNKNOWN_TICKER
from stakesignal.sources.store import Table, publish

ISSUER_NAMES = Table("issuer_name_history")


def build_issuer_name_history(filings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each issuer's name and ticker; ``valid_to`` is exclusive."""
    daily_names = (
        filings.dropna(subset=["issuercik", "filed_on"])
        .filter(f"company_name <> '{UNKNOWN_NAME}' AND ticker <> '{UNKNOWN_TICKER}'")
        .groupBy("issuercik", "filed_on")
        .agg(F.expr("max_by(struct(company_name, ticker), accession_number) AS name"))
    )
    issuer_window = Window.partitionBy("issuercik")
    date_window = issuer_window.orderBy("filed_on")
    period_starts = daily_names.withColumns(
        {
            "name_before": F.lag("name").over(date_window),
            "days_before": F.row_number().over(date_window) - 1,
            "all_days": F.count("filed_on").over(issuer_window),
        }
    ).filter("name IS DISTINCT FROM name_before")
    next_period_offset = F.coalesce(F.lead("days_before").over(date_window), "all_days")
    return period_starts.select(
        "issuercik",
        F.col("filed_on").alias("valid_from"),
        F.lead("filed_on").over(date_window).alias("valid_to"),
        "name.*",
        (next_period_offset - F.col("days_before")).alias("filing_days"),
    )


def detect_role_changes(owners: DataFrame) -> DataFrame:
    """Return the days on which an owner's highest role score at an issuer differs from the previous filing day."""
    keys = ["rptownercik", "issuercik"]
    valid_owners = owners.dropna(subset=["issuercik", "filed_on"])
    daily_roles = valid_owners.groupBy(*keys, "filed_on").agg(
        F.max("role_score").alias("role_score")
    )
    date_window = Window.partitionBy(*keys).orderBy("filed_on")
    transitions = daily_roles.select(
        *keys,
        F.col("filed_on").alias("changed_on"),
        F.lag("filed_on").over(date_window).alias("previous_filed_on"),
        F.lag("role_score").over(date_window).alias("previous_role_score"),
        "role_score",
    )
    direction = F.expr("IF(role_score > previous_role_score, 'up', 'down')")
    return transitions.filter("role_score <> previous_role_score").withColumn(
        "direction", direction
    )


def issuer_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each issuer's name and ticker history, since a rename splits its scored records."""
    return publish(
        build_issuer_name_history(History(spark, data_dir).filings),
        ISSUER_NAMES,
        output_dir,
    )


def owner_role_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List promotions and demotions: the dates on which an owner's role at an issuer changed."""
    return detect_role_changes(History(spark, data_dir).owners)
