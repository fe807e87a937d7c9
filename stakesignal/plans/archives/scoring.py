"""The main job: score one quarter's archives and publish the ranked CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.plans.archives.inspection import (
    QUARANTINED_ARCHIVES,
    SCORING_COLUMNS,
    build_column_inventory,
)
from stakesignal.plans.scoring.scores import score_filings
from stakesignal.plans.screening.reports import get_top_records, count_labels
from stakesignal.rules import DEFAULT_RULES, ScoringRules
from stakesignal.session import run_concurrently
from stakesignal.sources import archives as source
from stakesignal.sources.scores_csv import SCORES_CSV, sort_by_score
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import Filings

INPUT_COLUMNS = Table("input_columns")
TOP_RECORDS = Table("top_records")
DISTRIBUTIONS = Table("score_distributions")


def build_scores_from_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarter: str = "2026q1",
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score one quarter's archives as a single population and overwrite the scores CSV.

    ``data_dir`` contains ZIP files or a table of fetched archives. Four reports are written with the CSV:
    quarantined archives, input columns, the top 20 records, and counts per type and tier.
    """
    # Keep misnamed archives so they are reported, since they may belong to this quarter.
    archives = source.read_archives(spark, data_dir)
    archives = archives.filter(
        F.coalesce(source.archive_quarter(), F.lit(quarter)) == quarter
    )
    unpacked = source.Unpacked(archives, SCORING_COLUMNS)
    validation_results = unpacked.verdicts
    filings = Filings(*map(unpacked.text_rows, SCORING_COLUMNS))

    store = Store(spark, output_dir)
    scores = store.replace(
        SCORES_CSV, sort_by_score(score_filings(filings, rules=rules))
    )
    column_groups = build_column_inventory(validation_results).groupBy(
        "member", "column_name"
    )
    reports = {
        QUARANTINED_ARCHIVES: source.archive_statuses(validation_results).filter(
            F.col("status") != source.OK
        ),
        INPUT_COLUMNS: column_groups.agg(
            F.count_distinct("archive_id").alias("archive_count")
        ),
        TOP_RECORDS: get_top_records(scores),
        DISTRIBUTIONS: count_labels(scores),
    }
    run_concurrently(
        spark, *(partial(store.replace, *report) for report in reports.items())
    )
    store.commit(quarter=quarter)
    return scores
