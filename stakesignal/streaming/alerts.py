"""Streaming alerts for owners who reach a value threshold or match a researcher's watchlist."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions import classify, money
from stakesignal.functions.text import name_key, null_if_missing, upper_code
from stakesignal.operators.joins import (
    fan_out_join,
    find_hot_keys,
    salted_join,
    skew_join,
)
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import MICROS_PER_BLOCK, with_running_aggregates
from stakesignal.plans.scoring.cleaning import with_transaction_values
from stakesignal.plans.scoring.facts import filing_key
from stakesignal.plans.scoring.rollup import (
    join_filing_summaries,
    summarize_issuers,
    summarize_owners,
)
from stakesignal.schemas import OWNERS, PROSPECTS, RECORD_KEY, SUBMISSIONS, TRANSACTIONS
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import read_table, read_tables
from stakesignal.streaming.runner import Pace, run_stream

THRESHOLDS = (100_000, 1_000_000)


def _merge_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy(*RECORD_KEY, "instant", "band").agg(
        money.total("amount").alias("amount")
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy("prospect_id", "accession_number", "list_name").agg(
        F.expr("min(first_received_at) AS first_received_at"),
        F.expr("bool_or(same_state) AS same_state"),
    )


VALUE_INCREMENTS = Table(
    "value_increments", merge=_merge_increments, bucket_by="company_name"
)
THRESHOLD_ALERTS = Table(
    "threshold_alerts", keys=(*RECORD_KEY, "threshold"), bucket_by="company_name"
)
WATCHLIST_ALERTS = Table("watchlist_alerts", merge=_merge_hits)


def find_first_crossings(
    increments: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Return the earliest timestamp at which each record's running total reaches each threshold."""
    return (
        _compute_running_totals(increments)
        .withColumn(
            "threshold", F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
        )
        .filter("so_far >= threshold")
        .groupBy(*RECORD_KEY, "threshold")
        .agg(
            F.expr("timestamp_micros(min(instant)) AS reached_at"),
            F.expr("min_by(so_far, instant) AS running_total"),
        )
    )


def _compute_running_totals(increments: DataFrame) -> DataFrame:
    """Compute each record's running total (``so_far``) at each timestamp from materialized increments."""
    if not money.band_grouping_columns(increments):
        totals = with_running_aggregates(
            increments, RECORD_KEY, "instant", MICROS_PER_BLOCK, {"amount": F.sum}
        )
        return totals.withColumn("so_far", F.col("amount").cast("double"))
    # Densify: each band needs a running sum at all of the record's timestamps, not just those where it changes.
    timestamps = increments.filter("band = 0").select(*RECORD_KEY, "instant")
    band_grid = skew_join(
        timestamps,
        increments.filter("band > 0").select(*RECORD_KEY, "band").distinct(),
        RECORD_KEY,
    )
    densified = _merge_increments(
        increments.unionByName(band_grid, allowMissingColumns=True)
    )
    totals = with_running_aggregates(
        densified, [*RECORD_KEY, "band"], "instant", MICROS_PER_BLOCK, {"amount": F.sum}
    )
    return money.rounded(totals, timestamps.columns, "amount").withColumnRenamed(
        "amount", "so_far"
    )


def update_threshold_alerts(store: Store, lines: DataFrame, parties: DataFrame) -> None:
    """Append the value increments from a batch of transaction lines and recompute the affected alerts.

    A late-arriving line can move an alert earlier or, if its value is negative, retract it.
    """
    filing_totals = (
        money.with_amounts(with_transaction_values(lines), amount="transaction_value")
        .groupBy(
            filing_key(), F.unix_micros("received_at").alias("instant"), money.band()
        )
        .agg(money.total("amount").alias("amount"))
    )
    attributed = salted_join(
        filing_totals,
        parties,
        ["filing"],
        "inner",
        find_hot_keys(lines, "accession_number"),
        "instant",
    )
    attributed = attributed.groupBy(*RECORD_KEY, "instant", "band")
    increments = store.append(
        VALUE_INCREMENTS,
        attributed.agg(money.total("amount", times="copies").alias("amount")),
    )
    affected_keys = None
    if THRESHOLD_ALERTS in store:
        affected_keys = materialize(_find_records_to_recheck(store, increments))
        increments = materialize(store.read(VALUE_INCREMENTS, matching=affected_keys))
    store.upsert(
        THRESHOLD_ALERTS, find_first_crossings(increments), replacing=affected_keys
    )


def _find_records_to_recheck(store: Store, increments: DataFrame) -> DataFrame:
    """Return the record keys with new increments, excluding those that reached every threshold earlier.

    This skips the most active records, whose long history would otherwise be re-aggregated in every batch.
    """
    changed = increments.groupBy(*RECORD_KEY).agg(
        F.expr("timestamp_micros(min(instant)) AS changed_from")
    )
    alerts = store.read(THRESHOLD_ALERTS, matching=changed.select(*RECORD_KEY))
    top_alerts = alerts.filter(F.col("threshold") == max(THRESHOLDS))
    affected = changed.join(top_alerts, list(RECORD_KEY), "left").filter(
        "reached_at IS NULL OR changed_from <= reached_at"
    )
    return affected.select(*RECORD_KEY)


def update_watchlist_alerts(
    store: Store, owners: DataFrame, watched: DataFrame
) -> None:
    """Merge a batch's watchlist matches into the alerts, keeping one row per prospect and filing."""
    filing_owners = owners.groupBy(
        name_key("rptownername").alias("name_key"),
        null_if_missing("accession_number").alias("accession_number"),
        upper_code("rptowner_state").alias("state"),
    ).agg(F.expr("min(received_at) AS first_received_at"))
    filing_owners = materialize(filing_owners.filter("accession_number IS NOT NULL"))
    filing_owners = skew_join(
        filing_owners, watched.select("name_key").distinct(), ["name_key"], "left_semi"
    )
    hits = fan_out_join(watched, filing_owners, ["name_key"], "accession_number")
    same_state = F.expr("coalesce(state = home_state, false)")
    store.append(
        WATCHLIST_ALERTS, _merge_hits(hits.withColumn("same_state", same_state))
    )


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert when an owner's reported value at a company first reaches 100,000 and 1,000,000.

    Streamed transaction lines are joined to a static snapshot of submissions and owners taken at job start.
    """
    store = Store(spark, output_dir)
    submissions, owners = read_tables(spark, data_dir, SUBMISSIONS, OWNERS)
    parties = join_filing_summaries(
        summarize_owners(owners), summarize_issuers(submissions)
    )
    parties = parties.withColumn("owner_type", classify.owner_type("person_name"))
    update_fn = partial(
        update_threshold_alerts,
        parties=materialize(parties.select("filing", *RECORD_KEY, "copies")),
    )
    lines = pace.read(spark, data_dir, TRANSACTIONS).select(
        *TRANSACTIONS.required, "received_at"
    )
    run_stream("threshold alerts", lines, store, update_fn, pace)
    return store.read(THRESHOLD_ALERTS)


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert once per filing when an owner's name matches a researcher's watchlist."""
    store = Store(spark, output_dir)
    watchlist = read_table(spark, data_dir, PROSPECTS).select(
        "prospect_id",
        "list_name",
        name_key("full_name").alias("name_key"),
        upper_code("home_state").alias("home_state"),
    )
    owners = pace.read(spark, data_dir, OWNERS).select(
        *OWNERS.required, "rptowner_state", "received_at"
    )
    update_fn = partial(update_watchlist_alerts, watched=materialize(watchlist))
    run_stream("watchlist alerts", owners, store, update_fn, pace)
    return store.read(WATCHLIST_ALERTS)
