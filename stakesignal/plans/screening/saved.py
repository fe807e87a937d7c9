"""Evaluate researchers' saved screens against the latest scores.

Screens are treated as configuration rather than data. Each becomes a predicate in the query plan, so its
regexes are compiled once per task and a single scan of the scores evaluates a whole page of screens.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.score import score_order
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import top_k_per_group
from stakesignal.plans.scoring.scores import load_or_compute_scores
from stakesignal.plans.screening.dashboard import compute_headline_metrics
from stakesignal.plans.screening.screen import (
    BadPatternError,
    Screen,
    default_owner_types,
)
from stakesignal.schemas import RECORD_KEY, SAVED_SCREENS, SCORE, SCORED_COLUMNS, TIER
from stakesignal.sources.store import Table, publish
from stakesignal.sources.tables import read_table

SCREENS_PER_SCAN = 100
SCREEN_HITS = Table("screen_hits_csv", partition_by="screen_id", file_format="csv")


def summarize_screens(scores: DataFrame, screens: DataFrame) -> DataFrame:
    """Compute headline metrics per screen. Screens with an invalid pattern are flagged and get null metrics."""
    metrics, invalid_ids = _run_screens(
        scores, screens, lambda matches: compute_headline_metrics(matches, "screen_id")
    )
    status = F.when(F.col("screen_id").isin(invalid_ids), "bad_pattern").otherwise("ok")
    count_columns = ("record_count", "owner_count", "company_count")
    return (
        screens.select("screen_id", status.alias("status"))
        .join(metrics, "screen_id", "left")
        .withColumns(
            {
                name: F.expr(f"IF(status = 'ok', coalesce({name}, 0), NULL)")
                for name in count_columns
            }
        )
    )


def get_top_matches_per_screen(
    scores: DataFrame, screens: DataFrame, count: int = 20
) -> DataFrame:
    """Return the top ``count`` matches for each valid screen, with their rank in ``list_position``."""
    top_matches, _ = _run_screens(
        scores,
        screens,
        lambda matches: top_k_per_group(matches, ["screen_id"], score_order(), count),
    )
    return top_matches


def _run_screens(
    scores: DataFrame, screens: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, list[int]]:
    """Apply ``transform`` to each page's matches and return the unioned results and the invalid screen IDs."""
    scores = materialize(scores)
    default_types = default_owner_types(scores)
    results, invalid_ids = [], []
    for page in _paginate_screens(screens):
        match_exprs: list[Column] = [F.expr("bigint(NULL)")]
        for row in page:
            try:
                condition = (
                    _row_to_screen(row)
                    .with_default_types(default_types)
                    .condition(scores.sparkSession)
                )
            except BadPatternError:
                invalid_ids.append(row.screen_id)
            else:
                match_exprs.append(F.when(condition, row.screen_id))
        matches = scores.withColumn(
            "screen_id", F.explode(F.array_compact(F.array(match_exprs)))
        )
        results.append(materialize(transform(matches)))
    return reduce(DataFrame.union, results), invalid_ids


def _paginate_screens(screens: DataFrame) -> Iterator[list[Row]]:
    """Yield pages of up to ``SCREENS_PER_SCAN`` screens. The first page is yielded even if it is empty."""
    rows = screens.toLocalIterator()
    yield list(islice(rows, SCREENS_PER_SCAN))
    while page := list(islice(rows, SCREENS_PER_SCAN)):
        yield page


def _row_to_screen(row: Row) -> Screen:
    """Convert a saved row to a ``Screen``, using the filter's default for each null field."""
    settings = row.asDict().items()
    return Screen(
        **{
            name: value
            for name, value in settings
            if value is not None and name != "screen_id"
        }
    )


def saved_screen_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four headline metrics for each saved screen from the latest scores."""
    return summarize_screens(
        load_or_compute_scores(spark, data_dir),
        read_table(spark, data_dir, SAVED_SCREENS),
    )


def saved_screen_top_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 20 records for each saved screen and export them as CSV partitioned by screen."""
    top_matches = get_top_matches_per_screen(
        load_or_compute_scores(spark, data_dir),
        read_table(spark, data_dir, SAVED_SCREENS),
    )
    sorted_matches = top_matches.repartition("screen_id").sortWithinPartitions(
        "screen_id", "list_position"
    )
    publish(
        sorted_matches.select("screen_id", *SCORED_COLUMNS), SCREEN_HITS, output_dir
    )
    return top_matches.select("screen_id", "list_position", *RECORD_KEY, SCORE, TIER)
