"""Queries for the screening dashboard: filter facets, the ranked list, headline metrics and profiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.functions import display
from stakesignal.functions.score import score_order
from stakesignal.operators.lineage import scratch_path
from stakesignal.operators.ordering import with_global_row_number, top_k_per_group
from stakesignal.plans.scoring.scores import load_or_compute_scores
from stakesignal.plans.screening.reports import count_labels
from stakesignal.plans.screening.screen import Screen, apply_screen
from stakesignal.rules import ENTITY, INDIVIDUAL, TIERS
from stakesignal.schemas import RECORD_KEY, SCORE, TIER
from stakesignal.sources.scores_csv import (
    EXPORT_CSV,
    SCORES_CSV,
    sort_by_score,
    read_scores_csv,
)
from stakesignal.sources.store import publish

SEARCH_COLUMNS = (*RECORD_KEY, SCORE, TIER)
DISPLAY_COLUMNS = (
    *SEARCH_COLUMNS,
    "total_reported_transaction_value",
    "open_market_transaction_value",
    "max_transaction_value",
    "filing_count",
    "role_score",
    "why_surfaced",
)

# Maps each formatted amount column in a profile to its source measure.
PROFILE_AMOUNTS = {
    "total_text": "total_reported_transaction_value",
    "open_market_text": "open_market_transaction_value",
    "largest_text": "max_transaction_value",
    "grant_text": "grant_award_value",
    "option_text": "option_exercise_value",
    "gift_text": "gift_value",
}

EXAMPLE_SEARCH = Screen(
    owner_types=(INDIVIDUAL, ENTITY),
    tiers=(TIERS[1].label, TIERS[2].label),
    min_score=55,
    search_name="trust|l.p|é|^[a-m]",
    search_company=r"energy|CORP|inc\.$",
    search_ticker="^[a-v]",
)


def list_facets(scores: DataFrame) -> DataFrame:
    """List the owner type and tier filter options, flagging those selected by default."""
    options = count_labels(scores).selectExpr(
        "dimension AS facet", "label AS facet_value"
    )
    facet_window = Window.partitionBy("facet")
    is_individual = F.col("facet_value") == INDIVIDUAL
    return options.withColumns(
        {
            "list_position": F.row_number()
            .over(facet_window.orderBy("facet_value"))
            .cast("long"),
            "selected_by_default": is_individual
            | ~F.bool_or(is_individual).over(facet_window),
        }
    )


def build_ranked_list(
    screened: DataFrame, columns: tuple[str, ...] = DISPLAY_COLUMNS
) -> DataFrame:
    """Assign every screened record a ``list_position`` in descending score order."""
    return with_global_row_number(screened.select(*columns), score_order())


def compute_headline_metrics(screened: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the record count, distinct owner and company counts, and maximum score."""
    return screened.groupBy(*group_columns).agg(
        F.expr("count(*) AS record_count"),
        F.count_distinct("person_name").alias("owner_count"),
        F.count_distinct("company_name").alias("company_count"),
        F.max(SCORE).alias("top_score"),
    )


def summarize_screen(screened: DataFrame) -> DataFrame:
    """Return one row of headline metrics, as both numeric values and formatted text."""
    return compute_headline_metrics(screened).withColumns(
        {
            "records_text": display.format_count("record_count"),
            "owners_text": display.format_count("owner_count"),
            "companies_text": display.format_count("company_count"),
            "top_score_text": display.format_score("top_score"),
        }
    )


def get_top_record_per_label(screened: DataFrame) -> DataFrame:
    """Return the highest-scoring record per ``record_label``. Labels omit the ticker, so they may not be unique."""
    labelled = screened.withColumn("record_label", display.record_label())
    return top_k_per_group(labelled, ["record_label"], score_order(), 1).select(
        labelled.columns
    )


def profile_fields() -> list[Column | str]:
    """Return the profile columns to select from a labelled record."""
    return [
        "record_label",
        SCORE,
        TIER,
        "owner_type",
        "company_name",
        "ticker",
        "role_score",
        "why_surfaced",
        *(
            display.format_money(measure).alias(name)
            for name, measure in PROFILE_AMOUNTS.items()
        ),
        "filing_count",
    ]


def build_profiles(screened: DataFrame) -> DataFrame:
    """Build one profile per record label."""
    return get_top_record_per_label(screened).select(profile_fields())


def find_profile(screened: DataFrame, label: str) -> DataFrame:
    """Return the profile for ``label``, or an empty DataFrame if no screened record matches."""
    return build_profiles(screened.filter(display.record_label() == label))


def export_screen(
    spark: SparkSession,
    scores_csv: str,
    screen: Screen = Screen(),
    output_dir: str | None = None,
) -> DataFrame:
    """Filter a scores CSV, export the matching records with all 22 columns and return the exported data."""
    screened = apply_screen(read_scores_csv(spark, scores_csv), screen)
    return publish(sort_by_score(screened), EXPORT_CSV, output_dir)


def publish_scores_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the landed filings, overwrite the scores CSV in descending score order and return its contents."""
    return publish(
        sort_by_score(load_or_compute_scores(spark, data_dir)), SCORES_CSV, output_dir
    )


def screen_and_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screen: Screen = Screen(),
) -> DataFrame:
    """Publish the landed filings' scores as CSV, then filter that CSV and export the matching records."""
    output_dir = output_dir or scratch_path(spark)
    publish_scores_csv(spark, data_dir, output_dir)
    return export_screen(spark, output_dir, screen, output_dir)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options and default selections for the owner type and tier filters."""
    return list_facets(load_or_compute_scores(spark, data_dir))


def ranked_view(
    spark: SparkSession, data_dir: str, screen: Screen = Screen()
) -> DataFrame:
    """Return the screened records ranked by descending score, with the twelve display columns."""
    return build_ranked_list(
        apply_screen(load_or_compute_scores(spark, data_dir), screen)
    )


def search_records(
    spark: SparkSession, data_dir: str, screen: Screen = EXAMPLE_SEARCH
) -> DataFrame:
    """Return the records matching all six filters, including the text searches, ranked by descending score."""
    return build_ranked_list(
        apply_screen(load_or_compute_scores(spark, data_dir), screen), SEARCH_COLUMNS
    )


def screen_summary(
    spark: SparkSession, data_dir: str, screen: Screen = Screen()
) -> DataFrame:
    """Return the four headline metrics for the screened records."""
    return summarize_screen(
        apply_screen(load_or_compute_scores(spark, data_dir), screen)
    )


def signal_profiles(
    spark: SparkSession, data_dir: str, screen: Screen = Screen()
) -> DataFrame:
    """Return one profile for each label in the screened records."""
    return build_profiles(apply_screen(load_or_compute_scores(spark, data_dir), screen))
