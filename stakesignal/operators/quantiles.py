"""Exact percentile ranks and medians for groups too large to sort in a single task.

Approximate quantiles split the value range into *bins* (the ``_slot`` column). Each cut point gets its
own odd-numbered bin, and the intervals between cut points get the even numbers. A frequent value is
bound to be a cut point, so its bin contains only ties and needs no sorting; all other bins are small.
Row counts per bin give each bin's rank offset, leaving only the order within a bin to compute. The
cut points affect load balancing, never the result.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakesignal.functions.text import sql_literal
from stakesignal.operators.joins import copartitioned_join, skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.session import shuffle_partitions

FILES_FOR_CUT_POINTS = 16
# Adjacent rows, such as one record's periods, are similar and compress well when kept in runs of this size.
ROWS_PER_RUN = 32


def with_percentiles(
    rows: DataFrame,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    rests: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add exact percentile ranks in (0, 100] within each ``by`` group, averaging ties.

    ``measures`` maps each output column to the non-null numeric column it ranks. ``rests`` maps a rounded
    column to the column holding its rounding residual, usually zero. Residuals break ties and are then dropped.

    Only the bin sizes are collected, about four per measure and shuffle partition, so this scales to
    thousands of groups, such as periods, but not millions. Only narrow (row, measure, value) records
    outside the cut-point bins are sorted; the full rows are joined back once at the end.
    """
    rests, columns = rests or {}, list(measures.values())
    rows = materialize(rows.selectExpr("*", "monotonically_increasing_id() AS _row"))
    group_key = f"to_json(struct({', '.join(by)}))" if by else "''"
    edges_by_group = _compute_bin_edges(
        rows,
        columns,
        2 * shuffle_partitions(rows.sparkSession),
        group_key,
        _sample_fraction(rows),
    )
    bins = _QuantileBins(
        [edges for group_edges in edges_by_group.values() for edges in group_edges]
    )
    rows = rows.selectExpr(
        "*",
        f"int(array_position({_array_literal_sql(list(edges_by_group), 'string')}, {group_key}) - 1) AS _number",
    )

    unpivoted = bins.cells(
        rows, ["_row", *rests.values()], columns, "_number"
    ).selectExpr(
        "_row",
        "_measure",
        "_value",
        f"array({', '.join(rests.get(column, '0D') for column in columns)})[_measure] AS _rest",
        # A value that equals a cut point only after rounding moves to the adjacent bin, by its residual's sign.
        "_slot + _slot % 2 * int(coalesce(sign(_rest), 0)) AS _slot",
    )
    bins.count(unpivoted)
    bin_window = "OVER (PARTITION BY _slot ORDER BY _value, _rest)"
    rank = f"{_array_literal_sql(bins.below)}[_slot] + (rank() {bin_window} + count(*) {bin_window}) / 2"
    run_id = F.expr(f"_row div {ROWS_PER_RUN}")
    interval_ranks = unpivoted.filter("_slot % 2 = 0").selectExpr(
        "_row", "_measure", f"{rank} AS _rank"
    )
    pivoted_ranks = (
        interval_ranks.withColumn("_run", run_id)
        .repartition("_run")
        .groupBy("_run", "_row")
        .agg(
            *(
                F.expr(f"max(IF(_measure = {i}, _rank, NULL)) AS _untied{i}")
                for i in range(len(columns))
            )
        )
    )
    group_size = f"{_array_literal_sql(bins.series_sizes[:: len(columns)])}[_number]"
    percentiles = (
        f"coalesce(_untied{i} / {group_size} * 100, {bins.tied_percentile(column, i, len(columns))}) AS {output_col}"
        for i, (output_col, column) in enumerate(measures.items())
    )
    passthrough_cols = (
        f"`{name}`"
        for name in rows.columns
        if name not in ("_row", "_number", *rests.values())
    )
    return copartitioned_join(
        rows.withColumn("_run", run_id), pivoted_ranks, "_run", ["_row"]
    ).selectExpr(*passthrough_cols, *percentiles)


def with_approximate_percentiles(
    rows: DataFrame, measures: Mapping[str, str], max_error: float
) -> DataFrame:
    """Add percentile ranks accurate to within ``max_error`` points, without shuffling the rows.

    Each row gets the midpoint rank of its bin. This is exact for cut-point bins, and the other bins are
    small enough to stay within the error bound. Only the bin sizes are collected, and the number of
    bins depends only on ``max_error``.
    """
    rows = materialize(rows)
    columns = list(measures.values())
    (edges,) = _compute_bin_edges(rows, columns, math.ceil(100 / max_error)).values()
    bins = _QuantileBins(edges)
    bins.count(bins.cells(rows, [], columns))
    for series_index, (output_col, column) in enumerate(measures.items()):
        rows = bins.search(rows, column, str(series_index), output_col)
        rows = rows.withColumn(
            output_col, F.expr(f"{_array_literal_sql(bins.middles)}[{output_col}]")
        )
    return rows


def exact_median(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return one row per group with its ``row_count`` and the exact ``median`` of a double column.

    Spark's built-in ``median`` holds all of a group's values in one task's memory. This counts rows per
    distinct value first, then sorts only the one or two bins that contain the group's median. Neither
    the values nor the ``by`` columns may be null.
    """
    counts = materialize(rows.groupBy(*by, value).agg(F.expr("count(*) AS _size")))
    num_intervals = 2 * shuffle_partitions(rows.sparkSession)
    (edges,) = _compute_bin_edges(
        counts, [value], num_intervals, share=_sample_fraction(counts)
    ).values()
    counts = _QuantileBins(edges).search(counts, value)
    bin_keys = [*by, "_slot"]
    contains_median = (
        "2 * _below <= _population AND _population <= 2 * (_below + _size)"
    )
    bins = _with_offsets(
        counts.groupBy(bin_keys).agg(F.expr("sum(_size) AS _size")), by
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*bin_keys).orderBy(value))
    return (
        skew_join(counts, bins.filter(contains_median).drop("_size"), bin_keys)
        .withColumn("_below", F.expr("_below - _size") + cumulative_count)
        .filter(contains_median)
        .groupBy(*by)
        .agg(
            F.expr("max(_population) AS row_count"),
            F.expr(f"min(`{value}`) AS _low"),
            F.expr(f"max(`{value}`) AS _high"),
        )
        .selectExpr(
            *by, "row_count", "IF(_low = _high, _low, _low / 2 + _high / 2) AS median"
        )
    )


class _QuantileBins:
    """Bins for multiple *series*, one per group and measure, numbered consecutively across all series."""

    def __init__(self, series_edges: list[list[float]]):
        # Pad so that each series ends with an interval bin and the next starts at an even index.
        padded = [edges + [None] * (2 + len(edges) % 2) for edges in series_edges]
        self._edges = [edge for edges in padded for edge in edges]
        self._starts = list(accumulate(map(len, padded), initial=0))
        self._steps = max(map(len, series_edges)).bit_length()
        self.sizes = []
        self.below = []
        self.population = []
        self.middles = []

    def search(
        self,
        rows: DataFrame,
        value: str,
        series_index: str = "0",
        output_col: str = "_slot",
    ) -> DataFrame:
        """Add the bin index of the ``value`` column in the series given by the SQL expression ``series_index``.

        The binary search is unrolled into one projection per step. A loop would be interpreted and
        would disable whole-stage code generation.
        """
        starts = _array_literal_sql(self._starts, "int")
        bounds = (
            f"{starts}[{series_index}] AS _at{self._steps}",
            f"{starts}[{series_index} + 1] AS _end",
        )
        steps = []
        for power in reversed(range(self._steps)):
            low = f"_at{power + 1}"
            mid = f"_at{power + 1} + {2**power - 1}"
            steps.append(
                f"IF({mid} < _end AND _edges[{mid}] <= `{value}`, {low} + {2**power}, {low}) AS _at{power}"
            )
        binned = rows.selectExpr(
            "*", f"{_array_literal_sql(self._edges)} AS _edges", *bounds, *steps
        )
        # The generator blocks predicate pushdown, which would otherwise inline each step into the next.
        return binned.selectExpr(*rows.columns, f"explode(array(_at0)) AS {output_col}")

    def cells(
        self,
        rows: DataFrame,
        passthrough_cols: list[str],
        columns: list[str],
        group_index: str = "0",
    ) -> DataFrame:
        """Unpivot to one row per input row and measure, with the measure's index, value and bin.

        ``group_index`` is a SQL expression for the index of the row's group.
        """
        values = ", ".join(f"double(`{column}`)" for column in columns)
        explode_expr = f"posexplode(array({values})) AS (_measure, _value)"
        unpivoted = rows.selectExpr(
            *passthrough_cols, f"{group_index} * {len(columns)} AS _first", explode_expr
        )
        return self.search(unpivoted, "_value", "_first + _measure")

    def count(self, unpivoted: DataFrame) -> None:
        """Compute each bin's size, rank offset (``below``), group size (``population``) and midpoint percentile."""
        bin_counts = dict(unpivoted.groupBy("_slot").count().collect())
        for start, end in pairwise(self._starts):
            sizes = [bin_counts.get(bin_id, 0) for bin_id in range(start, end)]
            self.sizes += sizes
            self.below += accumulate(sizes[:-1], initial=0)
            self.population += [max(sum(sizes), 1)] * len(sizes)
        bin_stats = zip(self.below, self.sizes, self.population)
        self.middles = [
            (offset + (size + 1) / 2) / group_size * 100
            for offset, size, group_size in bin_stats
        ]

    @property
    def series_sizes(self) -> list[int]:
        return [self.population[start] for start in self._starts[:-1]]

    def tied_percentile(self, value: str, measure_index: int, num_measures: int) -> str:
        """Build SQL to look up a cut point's percentile in group ``_number``, checking the most frequent first."""
        tied_bins = [range(start + 1, end, 2) for start, end in pairwise(self._starts)][
            measure_index::num_measures
        ]
        tied_bins = [
            sorted(bin_ids, key=self.sizes.__getitem__, reverse=True)
            for bin_ids in tied_bins
        ]
        cut_points = _array_literal_sql(
            [[self._edges[bin_id - 1] for bin_id in bin_ids] for bin_ids in tied_bins],
            "array<double>",
        )
        midpoints = _array_literal_sql(
            [[self.middles[bin_id] for bin_id in bin_ids] for bin_ids in tied_bins],
            "array<double>",
        )
        return f"get({midpoints}[_number], int(array_position({cut_points}[_number], double(`{value}`))) - 1)"


def _sample_fraction(materialized: DataFrame) -> float:
    """Return a sampling fraction equal to a few files' worth of rows, enough to place cut points evenly."""
    return FILES_FOR_CUT_POINTS / max(
        len(materialized.inputFiles()), FILES_FOR_CUT_POINTS
    )


def _compute_bin_edges(
    rows: DataFrame,
    columns: list[str],
    num_intervals: int,
    group_key: str = "''",
    share: float = 1,
) -> dict[str, list[list[float]]]:
    """Return the ascending lower bin edges for each ``group_key`` value and column.

    Groups get cut points in proportion to their size, so no interval holds more than ``1.5 / num_intervals``
    of all rows. ``share`` is the sampling fraction.
    """
    fractions = _array_literal_sql(
        [step / num_intervals for step in range(1, num_intervals)]
    )
    sketches = (
        f"approx_percentile(`{name}`, {fractions}, {4 * num_intervals}) FILTER (WHERE _drawn)"
        for name in columns
    )
    grouped = rows.selectExpr(
        *columns, f"{group_key} AS _label", f"rand(0) < {share} AS _drawn"
    ).groupBy("_label")
    group_stats = grouped.agg(*map(F.expr, ["count(*)", *sketches])).collect() or [
        ("", 1, *[None] * len(columns))
    ]
    total_rows = sum(size for _, size, *_ in group_stats)

    def build_edges(quantiles: list | None, stride: int) -> list[float]:
        cut_points = sorted(set(map(float, (quantiles or [])[stride - 1 :: stride])))
        return [
            edge
            for cut in cut_points
            for edge in (cut, math.nextafter(cut, math.inf))
            if edge < math.inf
        ]

    return {
        key: [
            build_edges(quantiles, total_rows // size) for quantiles in group_quantiles
        ]
        for key, size, *group_quantiles in group_stats
    }


def _array_literal_sql(values: list, element_type: str = "double") -> str:
    """Build SQL for a large array as a single literal instead of one expression per element."""
    return f"from_json({sql_literal(json.dumps(values))}, 'array<{element_type}>')"


def _with_offsets(bin_sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the row count of all preceding bins (``_below``) and of the whole group (``_population``) to each bin."""
    group_window = Window.partitionBy(*by)
    return bin_sizes.withColumns(
        {
            "_below": F.sum("_size").over(group_window.orderBy("_slot"))
            - F.col("_size"),
            "_population": F.sum("_size").over(group_window),
        }
    )
