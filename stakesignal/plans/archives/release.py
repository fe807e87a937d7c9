"""Quarterly release: ingest new archives, rescore the full history, publish it and report the changes.

The filings store and the output are separate directories, and no commit can span both. The output
therefore keeps its own copy of the current release, with a fingerprint of the source rows. Each run
compares that fingerprint with the store's instead of relying on what the run itself ingested. After a
failure at any point, a retry sees the same previous release and the same outstanding work.
"""

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.lineage import scratch_path, scratch_scope
from stakesignal.plans.archives.ingest import (
    LOAD_REPORT,
    SKIPPED,
    load_new_quarters,
    seed_store,
)
from stakesignal.plans.scoring.scores import SCORES, score_filings
from stakesignal.rules import DEFAULT_RULES, ScoringRules
from stakesignal.schemas import (
    FILING_TABLES,
    MEASURES,
    RECORD_KEY,
    SCORE,
    SUBMISSIONS,
    TIER,
    TOTAL,
)
from stakesignal.session import run_concurrently
from stakesignal.sources.archives import read_archives
from stakesignal.sources.scores_csv import SCORES_CSV, sort_by_score
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import Filings, table_exists, landed_table, read_filings

RELEASE_CHANGES = Table("release_changes")
ARCHIVE_REPORT = Table("archive_report")

_LANDED_TABLES = tuple(map(landed_table, FILING_TABLES))


def compare_releases(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two releases, returning each record's ``change_type`` and its old and new total, score and tier.

    ``change_type`` is ``added``, ``removed``, ``new_activity`` (a measure changed), ``rescored`` (the score
    changed only because the population did) or ``unchanged``.
    """

    def nest_values(scores: DataFrame, alias: str) -> DataFrame:
        return scores.select(
            *RECORD_KEY,
            F.struct(F.struct(*MEASURES).alias("measures"), SCORE, TIER).alias(alias),
        )

    change_type = f"""CASE WHEN old IS NULL THEN 'added'
                           WHEN new IS NULL THEN 'removed'
                           WHEN old.measures <> new.measures THEN 'new_activity'
                           WHEN old.{SCORE} <> new.{SCORE} THEN 'rescored'
                           ELSE 'unchanged' END AS change_type"""
    joined = nest_values(previous, "old").join(
        nest_values(current, "new"), list(RECORD_KEY), "full"
    )
    return joined.selectExpr(
        *RECORD_KEY,
        change_type,
        f"old.measures.{TOTAL} AS previous_total_value",
        f"old.{SCORE} AS previous_score",
        f"old.{TIER} AS previous_tier",
        f"new.measures.{TOTAL}",
        f"new.{SCORE}",
        f"new.{TIER}",
    )


def release_new_quarters(
    spark: SparkSession,
    archives_dir: str,
    store_dir: str,
    output_dir: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the quarters missing from the store, publish a release of the full history, and return the changes.

    The scores table, its CSV, the changes and the per-archive report are committed atomically.
    If the output has no release yet, the store's scores before ingestion serve as the baseline.
    If neither the stored rows nor the rules have changed, the release and its changes are left as they are.
    """
    archives = read_archives(spark, archives_dir)
    with scratch_scope(spark):
        if "released" not in (output := Store(spark, output_dir)).progress:
            output.commit(**_score_store(Store(spark, store_dir), output, rules))
        load_new_quarters(Store(spark, store_dir), archives)

        store, output = Store(spark, store_dir), Store(spark, output_dir)
        previous, progress, tables = output.read(SCORES), dict(output.progress), {}
        is_stale = progress["released"] != _fingerprint_inputs(store, rules)
        if is_stale or RELEASE_CHANGES not in output:
            progress["previous_quarters"] = progress["quarters"]
            progress |= _score_store(store, output, rules) if is_stale else {}
            current = output.read(SCORES)
            tables = {
                SCORES_CSV: sort_by_score(current),
                RELEASE_CHANGES: compare_releases(previous, current),
            }
        already_loaded = F.col("archive_quarter").isin(progress["previous_quarters"])
        report = (
            store.read(LOAD_REPORT)
            .filter(F.col("load_number") == store.version)
            .drop("load_number")
        )
        tables[ARCHIVE_REPORT] = report.withColumn(
            "status", F.when(already_loaded, SKIPPED).otherwise(F.col("status"))
        )
        run_concurrently(
            spark, *(partial(output.replace, *table) for table in tables.items())
        )
        output.commit(**progress)
    return output.read(RELEASE_CHANGES)


def _score_store(store: Store, output: Store, rules: ScoringRules) -> dict:
    """Overwrite the output's scores and return the progress metadata to commit. Missing tables are read as empty."""
    tables = (
        (
            store.read(landed)
            if landed in store
            else store.spark.createDataFrame([], table.schema).limit(0)
        )
        for table, landed in zip(FILING_TABLES, _LANDED_TABLES)
    )
    output.replace(SCORES, sort_by_score(score_filings(Filings(*tables), rules=rules)))
    return {
        "released": _fingerprint_inputs(store, rules),
        "quarters": store.progress.get("held_quarters", []),
    }


def _fingerprint_inputs(store: Store, rules: ScoringRules) -> dict[str, str]:
    return {
        "rows": store.fingerprint(*_LANDED_TABLES),
        "rules": sha256(repr(rules).encode()).hexdigest(),
    }


def quarterly_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest new archives, rescore the full history, publish the release and return the changes.

    A new store is seeded from the landed tables in ``data_dir``, if any. By default it is located under ``output_dir``.
    """
    output_dir = output_dir or scratch_path(spark)
    store = Store(spark, store_dir or f"{output_dir}/filings")
    if not store.version and table_exists(Store(spark, data_dir), SUBMISSIONS):
        seed_store(store, read_filings(spark, data_dir))
    return release_new_quarters(spark, data_dir, store.folder.path, output_dir)
