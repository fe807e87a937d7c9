"""Row numbering, top-k, running aggregates and sessionization, without a large single-task sort."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize
from stakesignal.session import shuffle_partitions

# Block width for running aggregates over microseconds: at most 10M distinct timestamps per block, ~3M blocks a year.
MICROS_PER_BLOCK = 10_000_000

# Fan-in of each top-k merge level: a task sorts at most this many partial top-k lists per group.
TOP_K_MERGE_FACTOR = 16

# Block size for the distributed lag. Each block duplicates one boundary row.
ROWS_PER_BLOCK = 1000


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str = "list_position"
) -> DataFrame:
    """Add a global 1-based row number in the given order.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected to the driver, to compute each partition's offset.
    """
    # The low 33 bits of monotonically_increasing_id hold the row index within the partition.
    index_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id() % 2**33,
    }
    indexed = materialize(rows.orderBy(*order).withColumns(index_cols))
    sizes = dict(indexed.groupBy("_part").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_part] + _place"
    )
    return indexed.select(row_number.alias(output_col), *rows.columns)


def with_group_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    output_col: str = "list_position",
) -> DataFrame:
    """Add a 1-based row number per group. A group may span any number of tasks, and null is a valid group key."""
    numbered = with_global_row_number(rows, [*by, *order], output_col).withColumn(
        "_group", F.struct(*by)
    )
    group_offsets = materialize(
        numbered.groupBy("_group").agg(F.min(output_col).alias("_first"))
    )
    joined = lookup_join(numbered, group_offsets, ["_group"])
    return joined.select(
        (F.col(output_col) - F.col("_first") + 1).alias(output_col), *rows.columns
    )


def with_previous_row(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the group's preceding row, or null for its first row.

    Equivalent to ``lag`` for groups too large for one task. Rows are numbered globally and split into blocks
    regardless of group, and the last row of each block is copied into the next. Null is a valid group key.
    """
    current_block, next_block = (
        f"({position}) div {ROWS_PER_BLOCK}" for position in ("_place", "_place + 1")
    )
    window = Window.partitionBy("_block").orderBy("_place")
    group_key = F.struct(*by)
    return (
        with_global_row_number(rows, [*by, *order], "_place")
        .withColumn(
            "_block", F.expr(f"explode(sequence({current_block}, {next_block}))")
        )
        .withColumn(
            "previous",
            F.when(
                F.lag(group_key).over(window) == group_key,
                F.lag(F.struct(*columns)).over(window),
            ),
        )
        .filter(f"_block = {current_block}")
        .drop("_place", "_block")
    )


def global_top_k(
    rows: DataFrame,
    order: Sequence[Column | str],
    k: int,
    output_col: str = "list_position",
) -> DataFrame:
    """Return the top ``k`` rows overall, numbered from 1. Each task emits only its local top ``k``."""
    top_rows = rows.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_rows.select((F.monotonically_increasing_id() + 1).alias(output_col), "*")


def top_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    output_col: str = "list_position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    For ``k`` up to ``windowGroupLimitThreshold`` (1,000 by default), Spark applies the limit before the shuffle,
    so a skewed group sends at most ``k`` rows per task. Larger ``k`` uses a salted, multi-level top-k instead.
    """
    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        for level in range(
            math.ceil(math.log(shuffle_partitions(spark), TOP_K_MERGE_FACTOR)), 0, -1
        ):
            salted_window = Window.partitionBy(
                *by, F.pmod(F.xxhash64("*"), F.lit(TOP_K_MERGE_FACTOR**level))
            ).orderBy(*order)
            rows = (
                rows.withColumn(output_col, F.row_number().over(salted_window))
                .filter(f"{output_col} <= {k}")
                .drop(output_col)
            )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        rows.withColumn(output_col, row_number)
        .filter(f"{output_col} <= {k}")
        .withColumn(output_col, F.expr(f"bigint({output_col})"))
    )


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    block_width: int,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace columns with their running ``F.sum``, ``F.min`` or ``F.max`` within each group.

    ``order`` is an integer column with few rows per value in each group; ties are aggregated together.
    Its range is split into blocks of ``block_width`` that are processed in parallel. Each block is
    seeded with one extra row holding the aggregate of the group's preceding blocks.
    """
    blocks = rows.withColumn("_block", F.expr(f"`{order}` div {block_width}"))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        blocks.groupBy(*by, "_block")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
        .withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, agg_func in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    running_window = Window.partitionBy(*by, "_block").orderBy(F.asc_nulls_first(order))
    return (
        blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in aggregates.items()
            }
        )
        .filter(F.isnotnull(order))
        .drop("_block")
    )


def balanced_block_width(numbered: DataFrame) -> int:
    """Return a block width for ``with_running_aggregates`` over the output of ``with_global_row_number``.

    The square root of the row count balances block size against block count, so neither gets large.
    """
    return math.isqrt(numbered.count()) + 1


def with_sessions(
    days: DataFrame, by: Sequence[str], first: str, last: str, max_gap: int
) -> DataFrame:
    """Add ``session_start`` and ``session_end`` to daily aggregates with one row per group and day.

    ``first`` and ``last`` are integer columns that bound the day's activity. A gap greater than
    ``max_gap`` ends a session. The daily grain bounds each window partition by the number of days.
    """
    window = Window.partitionBy(*by).orderBy(first)
    is_same_session = F.col(first) - F.lag(last).over(window) <= max_gap
    new_session_start = F.when(is_same_session, None).otherwise(F.col(first))
    return (
        days.withColumn("session_start", new_session_start)
        .withColumn("session_start", F.max("session_start").over(window))
        .withColumn(
            "session_end", F.max(last).over(Window.partitionBy(*by, "session_start"))
        )
    )
