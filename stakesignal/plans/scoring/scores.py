"""Compute the capacity signal score, a 0 to 100 weighted sum of five population percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stakesignal.functions import score
from stakesignal.operators.quantiles import (
    with_approximate_percentiles,
    with_percentiles,
)
from stakesignal.plans.scoring.rollup import REMAINDER_COLUMNS, roll_up_filings
from stakesignal.rules import DEFAULT_RULES, ScoringRules
from stakesignal.schemas import PERCENTILES, RECORD_KEY, SCORE, SUBMISSIONS, TIER, TOTAL
from stakesignal.sources.scores_csv import SCORES_CSV, sort_by_score
from stakesignal.sources.store import Store, Table, publish
from stakesignal.sources.tables import Filings, table_exists, read_filings

SCORES = Table("scores")


def with_score(ranked: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add the adjustment, score, tier and explanation to records that already have percentile columns."""
    return (
        ranked.withColumn("owner_type_adjustment", score.entity_adjustment(rules))
        .withColumn(SCORE, score.clip_and_round(score.weighted_score(rules.weights)))
        .withColumns(
            {
                TIER: score.capacity_tier(SCORE, rules),
                "why_surfaced": score.why_surfaced(rules),
            }
        )
    )


def score_records(
    records: DataFrame, within: Sequence[str] = (), rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score rows that have an ``owner_type`` and the nine measures.

    Percentiles are computed separately for each ``within`` group. Sums whose
    ``REMAINDER_COLUMNS`` are present are ranked by their exact amounts.
    """
    remainders = {
        name: remainder
        for name, remainder in REMAINDER_COLUMNS.items()
        if remainder in records.columns
    }
    return with_score(with_percentiles(records, PERCENTILES, within, remainders), rules)


def score_filings(
    filings: Filings, within: Sequence[str] = (), rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate and score raw filings. The result is unordered."""
    return score_records(roll_up_filings(filings, within, rules), within, rules)


def load_or_compute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or compute the scores for a data directory, for use by downstream jobs.

    If the directory holds a scoring job's output, its published scores are returned unchanged. Raw tables
    in the same directory take precedence, because they may be newer than the published scores.
    """
    store = Store(spark, data_dir)
    published = [table for table in (SCORES, SCORES_CSV) if table in store]
    if published and not table_exists(store, SUBMISSIONS):
        return store.read(published[0])
    return score_filings(read_filings(spark, data_dir))


def capacity_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score all landed filings as one population and overwrite the stored table, sorted by descending score."""
    scores = score_filings(read_filings(spark, data_dir), rules=rules)
    return publish(sort_by_score(scores), SCORES, output_dir)


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's population-wide percentile rank for each of the five ranked measures."""
    records = roll_up_filings(read_filings(spark, data_dir))
    return with_percentiles(records, PERCENTILES, rests=REMAINDER_COLUMNS).select(
        *RECORD_KEY, *PERCENTILES
    )


def why_surfaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's explanation text. It depends only on the record itself, so no ranking is needed."""
    records = roll_up_filings(read_filings(spark, data_dir))
    return records.select(*RECORD_KEY, score.why_surfaced().alias("why_surfaced"))


def approx_capacity_scores(
    spark: SparkSession, data_dir: str, max_error: float = 0.5
) -> DataFrame:
    """Score records using approximate percentiles, accurate to within ``max_error`` points, to avoid a sort."""
    records = roll_up_filings(read_filings(spark, data_dir))
    scores = with_score(with_approximate_percentiles(records, PERCENTILES, max_error))
    return scores.select(*RECORD_KEY, TOTAL, *PERCENTILES, SCORE, TIER)
