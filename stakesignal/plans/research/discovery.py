"""Prospect discovery: states with strong signals and lookalikes of top-tier individuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.score import mean_score
from stakesignal.operators.lineage import materialize
from stakesignal.operators.neighbours import find_nearest_neighbours
from stakesignal.plans.history.versions import History
from stakesignal.plans.scoring.scores import load_or_compute_scores
from stakesignal.plans.scoring.variants import id_keyed_scores
from stakesignal.rules import INDIVIDUAL, TIERS, UNKNOWN_STATE
from stakesignal.schemas import PERCENTILES, SCORE, TIER

TOP_TIER, STRONG_TIER = TIERS[:2]


def summarize_states(pair_scores: DataFrame, owners: DataFrame) -> DataFrame:
    """Count individuals and aggregate their best scores by the state of their latest address."""
    best_scores = (
        pair_scores.filter(F.col("owner_type") == INDIVIDUAL)
        .groupBy("rptownercik")
        .agg(F.max(SCORE).alias(SCORE))
    )
    latest_states = (
        owners.dropna(subset=["owner_state", "filed_on"])
        .groupBy("rptownercik")
        .agg(
            F.expr(
                "max_by(owner_state, struct(filed_on, accession_number)) AS owner_state"
            )
        )
    )
    scores_with_state = best_scores.join(latest_states, "rptownercik", "left").fillna(
        {"owner_state": UNKNOWN_STATE}
    )
    return scores_with_state.groupBy("owner_state").agg(
        F.expr("count(*) AS owner_count"),
        F.expr(f"count_if({SCORE} >= {STRONG_TIER.min_score}) AS strong_count"),
        mean_score().alias("mean_best_score"),
        F.max(SCORE).alias("top_score"),
    )


def suggest_lookalikes(
    scores: DataFrame, k: int = 5, approximation_factor: float = 1.09
) -> DataFrame:
    """For each top-tier individual's record, find the ``k`` most similar lower-tier records of other individuals.

    Similarity is measured by distance over the five percentiles. Each result's distance is at most
    ``approximation_factor`` times that of the exact neighbour at the same rank; 1 makes the search exact.
    """
    name_columns = ["person_name", "company_name", "ticker"]
    people = materialize(
        scores.filter(F.col("owner_type") == INDIVIDUAL).select(
            *name_columns, *PERCENTILES, TIER
        )
    )
    is_top_tier = F.col(TIER) == TOP_TIER.label
    top_tier = people.filter(is_top_tier)
    candidates = people.filter(~is_top_tier)
    return find_nearest_neighbours(
        top_tier, candidates, list(PERCENTILES), "person_name", k, approximation_factor
    ).selectExpr(
        *name_columns,
        "list_position",
        "neighbour.person_name AS similar_person",
        "neighbour.company_name AS similar_company",
        "neighbour.ticker AS similar_ticker",
        "distance",
    )


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize individuals' scores by state to show where strong signals are concentrated."""
    return summarize_states(
        id_keyed_scores(spark, data_dir), History(spark, data_dir).owners
    )


def lookalike_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each top-tier individual, find the five lower-tier records with the most similar signal profile."""
    return suggest_lookalikes(load_or_compute_scores(spark, data_dir))
