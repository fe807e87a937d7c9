"""Convenience queries on the latest scores: single filters, tables and profile lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions import display
from stakesignal.functions.score import score_order
from stakesignal.operators.lineage import materialize
from stakesignal.plans.scoring.rollup import owner_company_rollup
from stakesignal.plans.scoring.scores import load_or_compute_scores
from stakesignal.plans.screening.dashboard import (
    EXAMPLE_SEARCH,
    PROFILE_AMOUNTS,
    find_profile,
    publish_scores_csv,
    build_ranked_list,
)
from stakesignal.plans.screening.screen import DEFAULT_MIN_SCORE, Screen, apply_screen
from stakesignal.schemas import RECORD_KEY, SCORED_COLUMNS, TIER
from stakesignal.sources.scores_csv import (
    EXPORT_CSV,
    SCORES_CSV,
    sort_by_score,
    read_scores_csv,
)
from stakesignal.sources.store import Store, publish


def screened_records(
    spark: SparkSession, data_dir: str, screen: Screen = Screen()
) -> DataFrame:
    """Return the records that match a screen, with all 22 columns."""
    return apply_screen(load_or_compute_scores(spark, data_dir), screen)


def _apply_single_filter(
    spark: SparkSession, data_dir: str, **filter_kwargs
) -> DataFrame:
    """Apply one filter with the other five disabled."""
    return load_or_compute_scores(spark, data_dir).filter(
        Screen(**{"min_score": 0, **filter_kwargs}).condition(spark)
    )


def records_of_types(
    spark: SparkSession, data_dir: str, owner_types: Sequence[str] | None = None
) -> DataFrame:
    """Filter records by owner type, defaulting to individuals if there are any."""
    return screened_records(spark, data_dir, Screen(owner_types, min_score=0))


def records_in_tiers(
    spark: SparkSession, data_dir: str, tiers: Sequence[str] = EXAMPLE_SEARCH.tiers
) -> DataFrame:
    """Filter records by tier, defaulting to the middle two tiers."""
    return _apply_single_filter(spark, data_dir, tiers=tiers)


def records_from_score(
    spark: SparkSession, data_dir: str, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Return the records with a score of at least ``min_score``."""
    return _apply_single_filter(spark, data_dir, min_score=min_score)


def records_by_owner(
    spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_SEARCH.search_name
) -> DataFrame:
    """Return the records whose owner name matches ``pattern``."""
    return _apply_single_filter(spark, data_dir, search_name=pattern)


def records_by_company(
    spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_SEARCH.search_company
) -> DataFrame:
    """Return the records whose company name matches ``pattern``."""
    return _apply_single_filter(spark, data_dir, search_company=pattern)


def records_by_ticker(
    spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_SEARCH.search_ticker
) -> DataFrame:
    """Return the records whose ticker matches ``pattern``."""
    return _apply_single_filter(spark, data_dir, search_ticker=pattern)


def full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with their rank by score."""
    return build_ranked_list(load_or_compute_scores(spark, data_dir), SCORED_COLUMNS)


def one_profile(
    spark: SparkSession,
    data_dir: str,
    label: str | None = None,
    screen: Screen = Screen(),
) -> DataFrame:
    """Look up a profile by record label, defaulting to the screen's top-ranked record."""
    screened = materialize(screened_records(spark, data_dir, screen))
    if label is None:
        top_row = (
            screened.orderBy(*score_order()).select(display.record_label()).first()
        )
        label = top_row[0] if top_row else ""
    return find_profile(screened, label)


def record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label used to look up each record's profile."""
    return owner_company_rollup(spark, data_dir).select(
        *RECORD_KEY, display.record_label().alias("record_label")
    )


def formatted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's six amounts, formatted for display in a profile."""
    amounts = (
        display.format_money(measure).alias(name)
        for name, measure in PROFILE_AMOUNTS.items()
    )
    return owner_company_rollup(spark, data_dir).select(*RECORD_KEY, *amounts)


def owner_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per owner type directly from the rollup, since no ranking is needed."""
    return (
        owner_company_rollup(spark, data_dir)
        .groupBy("owner_type")
        .count()
        .orderBy(F.desc("count"), "owner_type")
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per tier."""
    return (
        load_or_compute_scores(spark, data_dir)
        .groupBy(TIER)
        .count()
        .orderBy(F.desc("count"), TIER)
    )


def reloaded_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the scores CSV from the output directory, building it only if it does not exist yet."""
    store = Store(spark, output_dir)
    if SCORES_CSV not in store:
        publish_scores_csv(spark, data_dir, store.folder.path)
    return read_scores_csv(spark, store.folder.path)


def export_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screen: Screen = EXAMPLE_SEARCH,
) -> DataFrame:
    """Apply a screen to the latest scores, export the matches as CSV and return the exported records."""
    return publish(
        sort_by_score(screened_records(spark, data_dir, screen)), EXPORT_CSV, output_dir
    )
