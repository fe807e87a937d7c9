"""Segmentation of records by signal profile, using k-means over the five percentiles.

Records are binned into a grid, and k-means is fitted on the cell means, weighted by record count. The
grid has a fixed size, so the cost of the iterations and restarts is independent of the number of records.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import global_top_k
from stakesignal.plans.scoring.scores import percentile_ranks
from stakesignal.schemas import PERCENTILES, RECORD_KEY
from stakesignal.session import run_concurrently
from stakesignal.sources.store import Table, publish

SEGMENT_PROFILES = Table("segment_profiles")
CELL_WIDTH = 10
KMEANS_RESTARTS = 4

_FEATURE_COLUMNS = list(PERCENTILES)
_CENTROID_DISTANCE_SQL = f"sqrt({' + '.join(f'pow({feature} - mean_{feature}, 2)' for feature in _FEATURE_COLUMNS)}) AS distance"


def segment_records(
    ranked: DataFrame, num_segments: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Return each record's segment and distance to its centroid, along with the segment centroids.

    Identical points share a segment, and segments are numbered by descending size.
    """
    ranked = materialize(ranked.select(*RECORD_KEY, *_FEATURE_COLUMNS))
    points = materialize(
        ranked.groupBy(_FEATURE_COLUMNS).agg(F.expr("count(*) AS weight"))
    )
    num_points = points.count()
    points = (
        _assign_clusters(points, num_segments)
        if num_points > num_segments
        else points.withColumn("cluster", F.lit(0))
    )
    size_order = [F.desc("segment_size"), "cluster"]
    while True:
        profiles = materialize(
            global_top_k(
                _compute_centroids(points, "cluster"),
                size_order,
                num_segments,
                "segment",
            )
        )
        num_nonempty = profiles.count()
        # Safe to broadcast: there are at most ``num_segments`` profiles.
        assignments = points.join(F.broadcast(profiles), "cluster").selectExpr(
            "*", _CENTROID_DISTANCE_SQL
        )
        if num_nonempty == min(num_segments, num_points):
            break
        # k-means can leave a cluster empty. Seed a new one with the point farthest from its centroid.
        outlier = (
            assignments.orderBy(F.desc("distance"), *_FEATURE_COLUMNS)
            .select(F.array(_FEATURE_COLUMNS))
            .first()[0]
        )
        updated_cluster = F.when(
            F.array(_FEATURE_COLUMNS) == F.lit(outlier), num_segments + num_nonempty
        ).otherwise(F.col("cluster"))
        points = points.withColumn("cluster", updated_cluster)
    segments = skew_join(ranked, assignments, _FEATURE_COLUMNS).select(
        *RECORD_KEY, "segment", "segment_size", "distance"
    )
    return segments, profiles.drop("cluster")


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each point to its nearest ``cluster``, using the lowest-cost model of several k-means runs."""
    cells = materialize(
        _compute_centroids(
            points,
            *(
                F.expr(f"floor({feature} / {CELL_WIDTH}) AS {feature}_cell")
                for feature in _FEATURE_COLUMNS
            ),
        )
    )
    cells = cells.withColumn(
        "features",
        array_to_vector(F.array([f"mean_{feature}" for feature in _FEATURE_COLUMNS])),
    )
    params = {
        "k": num_clusters,
        "weightCol": "segment_size",
        "predictionCol": "cluster",
        "maxIter": 30,
        "tol": 0.2,
    }
    fit_tasks = (
        partial(KMeans(seed=seed, **params).fit, cells)
        for seed in range(KMEANS_RESTARTS)
    )
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(
        points.withColumn("features", array_to_vector(F.array(_FEATURE_COLUMNS)))
    ).drop("features")


def _compute_centroids(points: DataFrame, *group_keys: Column | str) -> DataFrame:
    return points.groupBy(*group_keys).agg(
        F.expr("sum(weight) AS segment_size"),
        *(
            F.expr(f"sum({feature} * weight) / sum(weight) AS mean_{feature}")
            for feature in _FEATURE_COLUMNS
        ),
    )


def record_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the records into six segments that complement the tiers, and save the segment profiles."""
    segments, profiles = segment_records(percentile_ranks(spark, data_dir))
    publish(profiles, SEGMENT_PROFILES, output_dir)
    return segments
