"""Archive inspection, validation and schema drift detection."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.lineage import materialize
from stakesignal.plans.scoring.cleaning import ROLE_FIELDS
from stakesignal.schemas import OWNERS, SUBMISSIONS, TRANSACTIONS
from stakesignal.sources import archives as source
from stakesignal.sources.store import Table, publish
from stakesignal.sources.tables import list_landed_quarters

QUARANTINED_ARCHIVES = Table("quarantined_archives")

# Columns required for scoring, by archive member.
SCORING_COLUMNS = {
    SUBMISSIONS.member: SUBMISSIONS.required,
    OWNERS.member: (*OWNERS.required, *ROLE_FIELDS),
    TRANSACTIONS.member: TRANSACTIONS.required,
}


def scan_archives(archives: DataFrame) -> DataFrame:
    """Read all three members of each valid archive into one DataFrame of raw strings."""
    columns = list(dict.fromkeys(chain.from_iterable(SCORING_COLUMNS.values())))
    unpacked = source.Unpacked(archives, dict.fromkeys(SCORING_COLUMNS, columns))
    return unpacked.text_rows(list(SCORING_COLUMNS)).drop(
        "fetched_at", "archive_quarter"
    )


def build_column_inventory(validation_results: DataFrame) -> DataFrame:
    """List every header field of the archives that have a valid name and readable members."""
    validly_named = validation_results.filter("archive_quarter IS NOT NULL")
    return validly_named.select(
        "archive_id", "archive_quarter", F.inline("header_fields")
    )


def detect_schema_drift(inventory: DataFrame) -> DataFrame:
    """Mark every known column in each quarter as added, dropped or unchanged since the previous quarter."""
    quarters = F.lit(list_landed_quarters([inventory])).cast("array<string>")
    column_keys = ["member", "column_name"]
    archive_count = F.count_distinct("archive_id").alias("archive_count")
    # Each column's map has at most one entry per quarter.
    column_history = (
        inventory.groupBy(*column_keys, "archive_quarter")
        .agg(archive_count)
        .groupBy(column_keys)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(archive_quarter, archive_count))) AS seen"
            )
        )
        .withColumn("quarters", quarters)
    )
    column_quarters = column_history.selectExpr(
        "*", "posexplode(quarters) AS (place, archive_quarter)"
    ).selectExpr(
        "*",
        "coalesce(try_element_at(seen, archive_quarter), 0) AS archives_with_column",
        "map_contains_key(seen, get(quarters, place - 1)) AS seen_before",
    )
    drift = """CASE WHEN place = 0 THEN NULL
                    WHEN seen_before = (archives_with_column > 0) THEN 'unchanged'
                    WHEN seen_before THEN 'dropped' ELSE 'added' END AS drift"""
    return column_quarters.join(
        inventory.groupBy("archive_quarter").agg(archive_count), "archive_quarter"
    ).selectExpr(
        "archive_quarter", *column_keys, "archive_count", "archives_with_column", drift
    )


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every fetched archive."""
    return source.list_members(source.read_archives(spark, data_dir))


def archive_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each fetched archive's validation status, and write the failures to a quarantine table."""
    validation_results = source.inspect_archives(source.read_archives(spark, data_dir))
    statuses = materialize(source.archive_statuses(validation_results))
    publish(
        statuses.filter(F.col("status") != source.OK), QUARANTINED_ARCHIVES, output_dir
    )
    return statuses


def archive_tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of every valid archive, regardless of header style or column order."""
    return scan_archives(source.read_archives(spark, data_dir))


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw and normalised column names of each archive's three members."""
    return build_column_inventory(
        source.inspect_archives(source.read_archives(spark, data_dir))
    )


def header_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw header spelling with its normalised column name and archive count."""
    spellings = column_inventory(spark, data_dir).groupBy(
        "member", "raw_name", "column_name"
    )
    return spellings.agg(F.count_distinct("archive_id").alias("archive_count"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added to or dropped from the archives between consecutive quarters."""
    return detect_schema_drift(column_inventory(spark, data_dir))
