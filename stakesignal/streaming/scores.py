"""Streaming refresh of the published scores from the three independently arriving filing tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.plans.archives.inspection import SCORING_COLUMNS
from stakesignal.plans.scoring import ledger
from stakesignal.plans.scoring.ledger import BATCH_LEDGER_TABLES
from stakesignal.plans.scoring.scores import SCORES, score_records
from stakesignal.schemas import FILING_TABLES
from stakesignal.session import run_concurrently
from stakesignal.sources.scores_csv import sort_by_score
from stakesignal.sources.store import Store
from stakesignal.sources.tables import Filings
from stakesignal.streaming.runner import Pace, run_streams


def republish_scores(store: Store, *arrivals: DataFrame) -> None:
    """Update the measures affected by a micro-batch, then rescore all records and overwrite the scores table."""
    snapshot = store.snapshot()
    step = f"{store.version:010d}"
    summaries = ledger.summarize_filings(
        Filings(*arrivals).map(lambda df: df.withColumn("step", F.lit(step)))
    )
    new_summaries = run_concurrently(
        store.spark,
        *(
            partial(store.append, *pair)
            for pair in zip(BATCH_LEDGER_TABLES.summaries, summaries)
        ),
    )
    # Historical state is never queried, so all batches share one step and their entries are summed.
    entries = ledger.build_ledger_entries(
        snapshot, BATCH_LEDGER_TABLES, new_summaries, step
    ).withColumn("step", F.lit(""))
    entries = store.append(BATCH_LEDGER_TABLES.ledger, entries)
    prior_entries = (
        ledger.read_affected_entries(snapshot, BATCH_LEDGER_TABLES, entries)
        if BATCH_LEDGER_TABLES.ledger in snapshot
        else None
    )
    ledger.apply_revisions(
        store, ledger.recompute_affected_records(entries, prior_entries)
    )
    store.replace(
        SCORES, sort_by_score(score_records(store.read(ledger.RECORD_MEASURES)))
    )


def stream_score_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally refresh the scores table so it matches a full batch run over all data received."""
    store = Store(spark, output_dir)
    streams = [
        pace.read(spark, data_dir, table).select(*SCORING_COLUMNS[table.member])
        for table in FILING_TABLES
    ]
    run_streams("score refresh", streams, store, republish_scores, pace)
    return store.read(SCORES)
