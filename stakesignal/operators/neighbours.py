"""Approximate nearest neighbour search in low dimensions, with bounded error and no all-pairs comparison.

Candidates are numbered along a Z-order curve, so consecutive candidates are spatially close.
Ranges of 1, 8, 64, ... candidates form the levels of a bounding box tree, with one table per level. All
queries descend the tree together, one join per level, pruning boxes that are too far away to improve
on the neighbours found so far. The tree is balanced regardless of how the points are distributed.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import with_global_row_number
from stakesignal.session import shuffle_partitions

FAN_OUT = 8


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    axes: Sequence[str],
    exclusion_col: str,
    k: int,
    approx_factor: float = 1.0,
    extent: float = 100.0,
) -> DataFrame:
    """Return up to ``k`` rows per query, with its columns plus ``neighbour``, ``distance`` and ``list_position``.

    ``neighbour`` is a candidate row as a struct. Candidates with the query's ``exclusion_col`` value are
    excluded. The i-th result is at most ``approx_factor`` times as far as the true i-th nearest neighbour,
    by Euclidean distance over ``axes``, whose values range from 0 to ``extent``.
    """
    points = with_global_row_number(
        candidates.withColumn("_z", _z_order(axes, extent)),
        ["_z", *candidates.columns],
        "_number",
    )
    points = points.withColumns(
        {"_node": F.expr("_number - 1"), "_tag": F.xxhash64(exclusion_col)}
    )
    queries = materialize(queries.withColumn("_query", F.monotonically_increasing_id()))
    num_points, node_sizes = points.count(), [1]
    while node_sizes[-1] * FAN_OUT**2 < num_points:
        node_sizes.append(node_sizes[-1] * FAN_OUT)

    query_axes = [f"_own_{axis}" for axis in axes]
    frontier = queries.repartition(
        shuffle_partitions(queries.sparkSession), "_query"
    ).selectExpr(
        "_query",
        f"xxhash64({exclusion_col}) AS _own_tag",
        *(f"{axis} AS {alias}" for axis, alias in zip(axes, query_axes)),
        f"explode(sequence(0L, {FAN_OUT - 1}L)) AS _node",
    )
    window = Window.partitionBy("_query").orderBy("distance", "_node")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "list_position": F.row_number().over(window),
        "_kth": F.nth_value("distance", k).over(full_window),
    }
    for node_size in reversed(node_sizes):
        parents = frontier.selectExpr(
            "_query", "_own_tag", *query_axes, "_node AS _parent"
        )
        frontier = (
            skew_join(
                parents, _build_bounding_boxes(points, axes, node_size), ["_parent"]
            )
            .filter("_first._tag <> _own_tag OR _last._tag <> _own_tag")
            .selectExpr(
                "_query", "_own_tag", *query_axes, "_node", *_box_distance_exprs(axes)
            )
            .withColumns(rank_cols)
            .filter(
                f"list_position <= {k} OR _least_distance * {approx_factor!r}D < _kth"
            )
        )

    matches = frontier.selectExpr(
        "_query", "_node", "bigint(list_position) AS list_position", "distance"
    )
    neighbours = points.select(
        "_node", F.struct(*candidates.columns).alias("neighbour")
    )
    top_k = skew_join(matches.filter(f"list_position <= {k}"), neighbours, ["_node"])
    return queries.join(top_k, "_query").drop("_query", "_node")


def _z_order(axes: Sequence[str], extent: float) -> Column:
    """Compute a point's Z-order (Morton) code by interleaving the bits of its coordinates."""
    bits = 60 // len(axes)
    cells = [f"bigint({axis} / {extent} * {2**bits - 1})" for axis in axes]
    digit_sql = " + ".join(
        f"{2**i} * getbit({cell}, bit)" for i, cell in enumerate(cells)
    )
    return F.expr(
        f"aggregate(sequence({bits - 1}, 0), 0L, (code, bit) -> code * {2 ** len(axes)} + {digit_sql})"
    )


def _build_bounding_boxes(
    points: DataFrame, axes: Sequence[str], node_size: int
) -> DataFrame:
    """Build one tree level, with a bounding box and two representatives per ``node_size`` consecutive points.

    The representatives are the points with the minimum and maximum tag, so if any point in the box is
    eligible for a query, at least one of them is too.
    """
    point_sql = f"struct(_tag, _number, {', '.join(axes)})"
    boxes = points.groupBy(F.expr(f"_node div {node_size} AS _node")).agg(
        F.expr(f"min({point_sql}) AS _first"),
        F.expr(f"max({point_sql}) AS _last"),
        *(
            F.expr(f"{bound}({axis}) AS _{bound}_{axis}")
            for axis in axes
            for bound in ("min", "max")
        ),
    )
    return boxes.withColumn("_parent", F.expr(f"_node div {FAN_OUT}"))


def _box_distance_exprs(axes: Sequence[str]) -> list[str]:
    """Return SQL for the distances from a query to a box's nearest eligible representative and to the box itself."""

    def distance_sql(point: str) -> str:
        distance = _euclidean_norm_sql(f"{point}.{axis} - _own_{axis}" for axis in axes)
        return f"IF({point}._tag <> _own_tag, {distance}, NULL)"

    box_dist = _euclidean_norm_sql(
        f"greatest(_min_{axis} - _own_{axis}, _own_{axis} - _max_{axis}, 0D)"
        for axis in axes
    )
    return [
        f"least({distance_sql('_first')}, {distance_sql('_last')}) AS distance",
        f"{box_dist} AS _least_distance",
    ]


def _euclidean_norm_sql(components: Iterable[str]) -> str:
    squares = " + ".join(f"pow({component}, 2)" for component in components)
    return f"sqrt({squares})"
