"""Approximate aggregations using mergeable sketches, where an exact result would shuffle every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.functions.text import upper_code
from stakesignal.plans.scoring.cleaning import with_transaction_values
from stakesignal.rules import ALL, UNKNOWN_STATE
from stakesignal.schemas import OWNERS, TRANSACTIONS
from stakesignal.sources.quarters import (
    find_changed_quarters,
    compute_quarter_fingerprints,
)
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import read_table

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# HyperLogLog with 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

OWNER_SKETCHES = Table("owner_sketches", partition_by="archive_quarter")


def estimate_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of positive transaction values per type, by quarter and across ``All`` quarters."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = (
        with_transaction_values(transactions)
        .filter("transaction_value > 0")
        .withColumn(
            "archive_quarter", F.explode(F.array("archive_quarter", F.lit(ALL)))
        )
        .groupBy("archive_quarter", "transaction_type")
        .agg(
            F.expr("count(*) AS row_count"),
            F.percentile_approx(
                "transaction_value", fractions, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "estimates"
    )
    exploded = aggregated.select(
        "*", F.explode(by_percentile).alias("percentile", "estimated_value")
    )
    return exploded.select(
        "archive_quarter",
        "transaction_type",
        "percentile",
        "row_count",
        "estimated_value",
    )


def sketch_owners(owners: DataFrame) -> DataFrame:
    """Compute a row count and an HLL sketch of owner IDs per quarter and state, with an ``All`` states rollup."""
    state = F.coalesce(upper_code("rptowner_state"), F.lit(UNKNOWN_STATE))
    return (
        owners.filter("rptownercik IS NOT NULL")
        .withColumn("owner_state", F.explode(F.array(state, F.lit(ALL))))
        .groupBy("owner_state", "archive_quarter")
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg("rptownercik", SKETCH_BITS).alias("sketch"),
        )
    )


def update_sketches(store: Store, owners: DataFrame) -> DataFrame:
    """Rebuild the sketches for quarters with new or changed input and return all stored sketches."""
    fingerprints = compute_quarter_fingerprints(store, "owners", [owners])
    processed = store.progress.get("sketched_input", {})
    quarters = find_changed_quarters(fingerprints, processed)
    if quarters or OWNER_SKETCHES not in store:
        store.replace(
            OWNER_SKETCHES,
            sketch_owners(owners.filter(F.col("archive_quarter").isin(quarters))),
            quarters,
        )
        store.commit(sketched_input=processed | fingerprints)
    return store.read(OWNER_SKETCHES)


def estimate_distinct_owners(
    sketches: DataFrame, first_quarter: str, last_quarter: str
) -> DataFrame:
    """Estimate the distinct owner count per state over an inclusive range of quarters."""
    in_range = sketches.filter(
        F.col("archive_quarter").between(first_quarter, last_quarter)
    )
    return in_range.groupBy("owner_state").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("owner_count")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction value quantiles per type and quarter, for evaluating the fixed thresholds."""
    return estimate_quantiles(read_table(spark, data_dir, TRANSACTIONS))


def approx_distinct_owners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate quarterly and cumulative distinct owner counts per state from stored sketches."""
    sketches = update_sketches(
        Store(spark, output_dir), read_table(spark, data_dir, OWNERS)
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("owner_state").orderBy("archive_quarter")
    )
    return sketches.select(
        "owner_state",
        "archive_quarter",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("owners_in_quarter"),
        F.hll_sketch_estimate(cumulative_sketch).alias("owners_so_far"),
    )
