"""Reports on the full scored population, before any screening filters are applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.functions.score import mean_score, score_order
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import global_top_k, top_k_per_group
from stakesignal.operators.quantiles import exact_median
from stakesignal.plans.scoring.scores import load_or_compute_scores
from stakesignal.rules import ALL, INDIVIDUAL, UNKNOWN_NAME
from stakesignal.schemas import RECORD_KEY, SCORE, SCORED_COLUMNS, TIER, TOTAL


def get_top_records(scores: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` records by score."""
    return global_top_k(scores.select(*SCORED_COLUMNS), score_order(), limit)


def count_labels(scores: DataFrame) -> DataFrame:
    """Count records per owner type and per tier, ranking each dimension's labels by descending frequency."""
    labels = scores.unpivot([], ["owner_type", TIER], "dimension", "label")
    counts = labels.groupBy("dimension", "label").agg(
        F.expr("count(*) AS record_count")
    )
    rank_window = Window.partitionBy("dimension").orderBy(
        F.desc("record_count"), "label"
    )
    return counts.withColumn(
        "list_position", F.row_number().over(rank_window).cast("long")
    )


def get_top_people_per_company(scores: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` named individuals per known company, with statistics over all its named individuals."""
    company_key = ["company_name", "ticker"]
    is_named_individual = f"owner_type = '{INDIVIDUAL}' AND '{UNKNOWN_NAME}' NOT IN (person_name, company_name)"
    people = materialize(
        scores.filter(is_named_individual).select(
            *company_key, "person_name", SCORE, TIER
        )
    )
    company_stats = people.groupBy(company_key).agg(
        F.expr("count(*) AS individual_count"), mean_score().alias("company_mean_score")
    )
    top_people = top_k_per_group(
        people, company_key, [F.desc(SCORE), "person_name"], limit
    )
    return top_people.select(
        *company_key, "list_position", "person_name", SCORE, TIER
    ).join(company_stats, company_key)


def build_score_cube(scores: DataFrame) -> DataFrame:
    """Aggregate metrics for every combination of owner type, tier and role level; ``All`` marks a subtotal."""
    dimensions = ["owner_type", TIER, "role_level"]
    cube_rows = materialize(
        scores.selectExpr(
            "owner_type",
            TIER,
            "string(role_score) AS role_level",
            "person_name",
            SCORE,
            TOTAL,
        )
    )
    for dimension in dimensions:
        cube_rows = cube_rows.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(ALL)))
        )
    metrics = cube_rows.groupBy(dimensions).agg(
        F.count_distinct("person_name").alias("person_count"),
        mean_score().alias("mean_score"),
    )
    return metrics.join(
        exact_median(cube_rows, dimensions, TOTAL), dimensions
    ).selectExpr(
        *dimensions,
        "row_count AS record_count",
        "person_count",
        "mean_score",
        "median AS median_total_value",
    )


def draw_stratified_sample(scores: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Draw a weighted sample stratified by owner type and tier. Ordering by a name hash makes it deterministic."""
    stratum_key = ["owner_type", TIER]
    name_columns = ["person_name", "company_name", "ticker"]
    records = materialize(scores.select(*RECORD_KEY, SCORE, TIER))
    stratum_sizes = records.groupBy(stratum_key).agg(F.expr("count(*) AS stratum_size"))
    hashed = records.withColumn("draw", F.sha2(F.concat_ws("|", *name_columns), 256))
    weight_sql = f"stratum_size / least(stratum_size, {per_stratum}) AS sample_weight"
    sample = top_k_per_group(hashed, stratum_key, ["draw", *name_columns], per_stratum)
    return sample.join(stratum_sizes, stratum_key).selectExpr(
        *records.columns, "stratum_size", weight_sql
    )


def top_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring owner-company pairs with their explanations."""
    return get_top_records(load_or_compute_scores(spark, data_dir))


def score_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of scored records by owner type and by tier."""
    return count_labels(load_or_compute_scores(spark, data_dir))


def company_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring individuals at each company."""
    return get_top_people_per_company(load_or_compute_scores(spark, data_dir))


def summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, mean score and median value by owner type, tier and role level, with subtotals."""
    return build_score_cube(load_or_compute_scores(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 25 records per owner type and tier for manual review."""
    return draw_stratified_sample(load_or_compute_scores(spark, data_dir))
