"""Quarterly score snapshots, each computed from all data landed up to that quarter."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize, scratch_scope
from stakesignal.plans.scoring import ledger
from stakesignal.plans.scoring.ledger import QUARTER_LEDGER_TABLES
from stakesignal.plans.scoring.scores import score_records
from stakesignal.schemas import RECORD_KEY, SCORE, TIER, TOTAL
from stakesignal.session import run_concurrently
from stakesignal.sources.quarters import (
    find_changed_quarters,
    compute_quarter_fingerprints,
)
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import Filings, read_filings

SCORE_SNAPSHOTS = Table("score_snapshots", partition_by="as_of_quarter")


def post_changed_quarters(store: Store, filings: Filings) -> None:
    """Summarize quarters with new or changed input and rebuild the ledger from the earliest one onward.

    Later quarters are reposted from their stored summaries. Earlier quarters are left unchanged.
    """
    fingerprints, posted = compute_quarter_fingerprints(
        store, "filings", filings
    ), store.progress.get("posted_input", {})
    changed = find_changed_quarters(fingerprints, posted)
    if not changed and QUARTER_LEDGER_TABLES.ledger in store:
        return
    changed_filings = filings.landed_in(changed).map(
        lambda df: df.selectExpr("*", "archive_quarter AS step")
    )
    prior_snapshot = store.snapshot()
    writes = zip(
        QUARTER_LEDGER_TABLES.summaries, ledger.summarize_filings(changed_filings)
    )
    summaries = run_concurrently(
        store.spark, *(partial(store.replace, *write, changed) for write in writes)
    )

    posted, start_quarter = posted | fingerprints, min(changed, default="")
    affected = [quarter for quarter in posted if quarter >= start_quarter]
    affected_summaries = (df.filter(F.col("step") >= start_quarter) for df in summaries)
    store.replace(
        QUARTER_LEDGER_TABLES.ledger,
        ledger.build_ledger_entries(
            prior_snapshot, QUARTER_LEDGER_TABLES, affected_summaries, start_quarter
        ),
        affected,
    )
    if changed and start_quarter <= store.progress.get("as_of_quarter", ""):
        _roll_back_measures(store, max(posted.keys() - affected, default=""))
    store.commit(posted_input=posted)


def _roll_back_measures(store: Store, quarter: str) -> None:
    """Roll the stored measures back to the end of ``quarter`` so that later quarters are reprocessed."""
    prior_entries = (
        store.read(QUARTER_LEDGER_TABLES.ledger)
        .filter(F.col("step") <= quarter)
        .withColumn("step", F.lit(quarter))
    )
    restored_measures = ledger.recompute_affected_records(prior_entries).drop("step")
    current_keys = store.read(ledger.RECORD_MEASURES).select(*RECORD_KEY)
    store.upsert(
        ledger.RECORD_MEASURES,
        restored_measures,
        replacing=current_keys,
        delete_flag="vanished",
    )
    store.progress["as_of_quarter"] = quarter


def snapshot_posted_quarters(store: Store) -> None:
    """Update the stored measures and write a score snapshot for each posted quarter still pending.

    Percentiles depend on all records, so each snapshot also includes the unchanged ones. Pending
    quarters are scored together and then committed one at a time.
    """
    last_completed = store.progress.get("as_of_quarter", "")
    quarters = sorted(
        quarter
        for quarter in store.progress["posted_input"]
        if quarter > last_completed
    )
    if not quarters and SCORE_SNAPSHOTS in store:
        return
    revisions = _build_revisions_after(store, last_completed)
    scores = score_records(
        _get_records_as_of_quarters(store, revisions, quarters), ["as_of_quarter"]
    )
    scores = materialize(scores.sortWithinPartitions("as_of_quarter"))
    for quarter in quarters or [last_completed]:
        run_concurrently(
            store.spark,
            partial(
                ledger.apply_revisions,
                store,
                revisions.filter(F.col("step") == quarter).drop("until"),
            ),
            partial(
                store.replace,
                SCORE_SNAPSHOTS,
                scores.filter(F.col("as_of_quarter") == quarter),
                [quarter],
            ),
        )
        store.commit(as_of_quarter=quarter)


def _build_revisions_after(store: Store, last_completed: str) -> DataFrame:
    """Materialize record revisions after ``last_completed``, each valid from ``step`` to ``until`` (exclusive)."""
    entries = store.read(QUARTER_LEDGER_TABLES.ledger).filter(
        F.col("step") > last_completed
    )
    prior_entries = None
    if last_completed:
        prior_entries = ledger.read_affected_entries(
            store, QUARTER_LEDGER_TABLES, entries
        ).filter(F.col("step") <= last_completed)
    valid_until = F.lead("step").over(Window.partitionBy(*RECORD_KEY).orderBy("step"))
    return materialize(
        ledger.recompute_affected_records(entries, prior_entries)
        .withColumn("until", valid_until)
        .sortWithinPartitions("step")
    )


def _get_records_as_of_quarters(
    store: Store, revisions: DataFrame, quarters: list[str]
) -> DataFrame:
    """Return all records as of each quarter. A stored or revised version is valid until its next revision."""
    if ledger.RECORD_MEASURES in store:
        first_revisions = materialize(
            revisions.groupBy(*RECORD_KEY).agg(F.min("step").alias("until"))
        )
        stored = lookup_join(
            store.read(ledger.RECORD_MEASURES), first_revisions, RECORD_KEY, "left"
        )
        revisions = revisions.unionByName(
            stored.selectExpr("*", "'' AS step", "false AS vanished")
        )
    return (
        revisions.withColumn(
            "as_of_quarter", F.explode(F.lit(quarters).cast("array<string>"))
        )
        .filter(
            "NOT vanished AND step <= as_of_quarter AND (until IS NULL OR as_of_quarter < until)"
        )
        .drop("step", "until", "vanished")
    )


def incremental_score_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored measures as each quarter lands and rescore all records, retaining every snapshot."""
    store = Store(spark, output_dir)
    with scratch_scope(spark):
        post_changed_quarters(store, read_filings(spark, data_dir))
        snapshot_posted_quarters(store)
    snapshots = store.read(SCORE_SNAPSHOTS)
    return snapshots.select(
        "as_of_quarter",
        *RECORD_KEY,
        TOTAL,
        "transaction_count",
        "filing_count",
        SCORE,
        TIER
    )
