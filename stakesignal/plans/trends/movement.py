"""Track score and tier changes across quarters. Each record has at most one row per quarter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.functions import money
from stakesignal.functions.dates import quarter_label, quarter_of_label
from stakesignal.operators.ordering import with_global_row_number
from stakesignal.plans.screening.screen import DEFAULT_MIN_SCORE
from stakesignal.plans.trends.periods import score_each_quarter
from stakesignal.rules import INDIVIDUAL, UNKNOWN_NAME
from stakesignal.schemas import RECORD_KEY, SCORE, TIER, TOTAL
from stakesignal.sources.tables import read_filings

ABSENT = "Absent"


def compute_score_trends(history: DataFrame) -> DataFrame:
    """Return each quarterly score with its change, running maximum, cumulative value and current streak."""
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("quarter")
    is_consecutive = F.col("quarter") - F.lag("quarter").over(record_window) == 1
    trends = history.withColumns(
        {
            "quarter": quarter_of_label("archive_quarter"),
            "amount": money.to_terms(TOTAL),
        }
    )
    trends = trends.withColumns(
        {
            "previous_score": F.when(is_consecutive, F.lag(SCORE).over(record_window)),
            "best_score_so_far": F.max(SCORE).over(record_window),
            "amount": money.sum_terms("amount", record_window),
        }
    )
    streak_start = F.max(F.expr("IF(previous_score IS NULL, quarter, NULL)")).over(
        record_window
    )
    return trends.select(
        "archive_quarter",
        *RECORD_KEY,
        SCORE,
        "previous_score",
        F.expr(f"round({SCORE} - previous_score, 1) AS score_change"),
        "best_score_so_far",
        money.as_double("amount").alias("value_so_far"),
        (F.expr("quarter + 1L") - streak_start).alias("streak"),
    )


def count_tier_transitions(history: DataFrame) -> DataFrame:
    """Count the records for each tier-to-tier transition between consecutive scored quarters."""
    # Each row supplies to_tier for its own quarter and from_tier for the next quarter.
    stacked = history.withColumn("own", quarter_of_label("archive_quarter")).selectExpr(
        *RECORD_KEY,
        f"stack(2, own, NULL, {TIER}, own + 1, {TIER}, NULL) AS (quarter, from_tier, to_tier)",
    )
    transitions = stacked.groupBy(*RECORD_KEY, "quarter").agg(
        F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier")
    )
    counts = transitions.groupBy("quarter", "from_tier", "to_tier").agg(
        F.expr("count(*) AS record_count")
    )
    quarter_window = Window.partitionBy("quarter")
    scored_sides = F.least(
        F.count("from_tier").over(quarter_window),
        F.count("to_tier").over(quarter_window),
    )
    from_share = F.col("record_count") / F.sum("record_count").over(
        Window.partitionBy("quarter", "from_tier")
    )
    return (
        counts.withColumns({"scored_sides": scored_sides, "from_share": from_share})
        .filter("scored_sides > 0")
        .fillna(ABSENT)
        .select(
            quarter_label("quarter").alias("archive_quarter"),
            "from_tier",
            "to_tier",
            "record_count",
            "from_share",
        )
    )


def find_newly_surfaced(
    history: DataFrame, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Return each named individual's top-scoring record from the first quarter they reach ``min_score``."""
    ranking_struct = f"struct(archive_quarter, -{SCORE} AS weakness, company_name, ticker, {SCORE}, why_surfaced)"
    individuals = (
        history.filter(
            f"owner_type = '{INDIVIDUAL}' AND person_name <> '{UNKNOWN_NAME}'"
        )
        .groupBy("person_name")
        .agg(
            F.expr(
                f"min({ranking_struct}) FILTER (WHERE {SCORE} >= {min_score}) AS debut"
            ),
            F.expr("min(archive_quarter) AS first_seen"),
        )
        .filter("debut IS NOT NULL")
        .selectExpr(
            "person_name",
            "debut.*",
            "first_seen < debut.archive_quarter AS seen_before",
        )
    )
    ranked = with_global_row_number(
        individuals, ["archive_quarter", "weakness", "person_name"], "place"
    )
    quarter_offsets = ranked.groupBy("archive_quarter").agg(
        F.expr("min(place) AS start")
    )
    return ranked.join(quarter_offsets, "archive_quarter").selectExpr(
        "person_name",
        "archive_quarter",
        "place - start + 1 AS list_position",
        "company_name",
        "ticker",
        SCORE,
        "why_surfaced",
        "seen_before",
    )


def score_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly trends in score and reported value for each owner and company."""
    return compute_score_trends(score_each_quarter(read_filings(spark, data_dir)))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarter-over-quarter tier transitions, including records that enter or leave the population."""
    return count_tier_transitions(score_each_quarter(read_filings(spark, data_dir)))


def newly_surfaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individuals who reach a score of 50 for the first time, by quarter."""
    return find_newly_surfaced(score_each_quarter(read_filings(spark, data_dir)))
