"""Streaming archive ingestion, deduplicated by archive path."""

from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize, scratch_scope
from stakesignal.plans.archives.inspection import QUARANTINED_ARCHIVES
from stakesignal.schemas import FILING_TABLES, InputTable
from stakesignal.session import run_concurrently
from stakesignal.sources import archives as source
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import list_landed_quarters, landed_table
from stakesignal.streaming.runner import Pace, run_stream

LANDED_FETCHES = Table(
    "landed_fetches", merge=source.first_fetches, sort_by="archive_path"
)
ROW_COUNT_COLUMNS = ("submission_rows", "owner_rows", "trans_rows")
MAX_SKIPPED_ARCHIVES_PER_COMMIT = 1000


def land_archives(store: Store, archives: DataFrame) -> None:
    """Ingest the earliest valid fetch seen for each path and quarantine the rest.

    An earlier fetch that arrives out of order supersedes the landed one, which rewrites that quarter's partition.
    Fetches that were already processed are ignored.
    """
    unpacked = source.Unpacked(archives, source.LANDED_COLUMNS)
    fetch_cols = ["archive_path", "fetched_at", "archive_id", "archive_quarter"]
    candidates = unpacked.verdicts.select(
        *fetch_cols, "fault", F.lit(True).alias("is_new")
    )
    if LANDED_FETCHES in store:
        paths = materialize(candidates.select("archive_path").distinct())
        landed = store.read(LANDED_FETCHES, matching=paths)
        processed = landed.select(fetch_cols).union(
            store.read(QUARANTINED_ARCHIVES, matching=paths).select(fetch_cols)
        )
        candidates = candidates.join(processed, "archive_id", "left_anti").select(
            candidates.columns
        )
        candidates = candidates.union(landed.selectExpr(*fetch_cols, "NULL", "false"))
    statuses = source.archive_statuses(candidates).select("archive_id", "status")
    classified = materialize(candidates.join(statuses, "archive_id"))
    accepted = classified.filter(f"is_new AND status = '{source.OK}'").select(
        fetch_cols
    )
    accepted_ids = accepted.select("archive_id")
    rejected = classified.filter(F.col("status") != source.OK)
    superseded = rejected.filter("NOT is_new")
    quarters_to_rewrite = list_landed_quarters([superseded])

    def ingest_table(table: InputTable) -> None:
        store_table = landed_table(table)
        if quarters_to_rewrite:
            rows = store.read(store_table).filter(
                F.col("archive_quarter").isin(quarters_to_rewrite)
            )
            retained_rows = skew_join(
                rows, superseded, ["archive_id"], "left_anti"
            ).select(rows.columns)
            store.replace(store_table, retained_rows, quarters_to_rewrite)
        store.append(store_table, unpacked.landed_rows(table, accepted_ids))

    run_concurrently(
        store.spark,
        *(partial(ingest_table, table) for table in FILING_TABLES),
        partial(store.append, LANDED_FETCHES, accepted),
        partial(
            store.append, QUARANTINED_ARCHIVES, rejected.select(*fetch_cols, "status")
        ),
    )


def ingest_skipped_archives(store: Store, archives: DataFrame) -> None:
    """Ingest ZIP files that the file stream skips: empty files, and corrupt files that were later overwritten."""
    unprocessed = (
        archives.select("archive_id", "archive_path")
        .join(store.read(LANDED_FETCHES), "archive_path", "left_anti")
        .join(store.read(QUARANTINED_ARCHIVES), "archive_id", "left_anti")
    )
    with scratch_scope(store.spark):
        # Filter on literal paths, as Spark would otherwise open all the other files too.
        for batch in batched(
            unprocessed.toLocalIterator(), MAX_SKIPPED_ARCHIVES_PER_COMMIT
        ):
            land_archives(
                store,
                archives.filter(
                    F.col("archive_path").isin([row.archive_path for row in batch])
                ),
            )
            store.commit()


def count_landed_rows(store: Store) -> DataFrame:
    """Return each landed archive with its row count in each filing table."""
    tagged_rows = (
        store.read(landed_table(table)).select(
            "archive_id", F.lit(name).alias("counter")
        )
        for table, name in zip(FILING_TABLES, ROW_COUNT_COLUMNS)
    )
    counts = (
        reduce(DataFrame.union, tagged_rows)
        .groupBy("archive_id")
        .agg(
            *(
                F.expr(f"count_if(counter = '{name}') AS {name}")
                for name in ROW_COUNT_COLUMNS
            )
        )
    )
    landed = (
        store.read(LANDED_FETCHES)
        .join(counts, "archive_id", "left")
        .fillna(0, ROW_COUNT_COLUMNS)
    )
    return landed.select(
        "archive_path", "archive_id", "archive_quarter", *ROW_COUNT_COLUMNS
    )


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest archives into the three filing tables as they arrive, deduplicating by path."""
    store = Store(spark, output_dir)
    archives = source.stream_archives(pace.reader(spark), spark, data_dir)
    if source.has_archive_table(spark, data_dir):
        run_stream("archive ingest", archives, store, land_archives, pace)
    else:
        for _ in pace.ticks(spark):
            run_stream("archive ingest", archives, store, land_archives, Pace())
            ingest_skipped_archives(store, source.read_archive_folder(spark, data_dir))
    return count_landed_rows(store)
