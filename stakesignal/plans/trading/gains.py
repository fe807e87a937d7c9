"""Compute realized gains by matching each sale to its position's oldest remaining lots (FIFO).

Matching uses intervals rather than a lot queue. Each lot covers an interval of the position's cumulative
acquired shares, in trade order, and each disposal covers the next unconsumed interval. Both are derived from
running sums. The shares a sale takes from a lot are the overlap of their intervals. Skewed positions are processed
in blocks, so a position may have any number of trades and a sale may match any number of lots.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.functions.money import AMOUNT_TYPE
from stakesignal.operators.joins import find_heavy_keys
from stakesignal.operators.lineage import materialize, scratch_scope
from stakesignal.operators.ordering import (
    balanced_block_width,
    with_global_row_number,
    with_running_aggregates,
)
from stakesignal.plans.history.versions import History
from stakesignal.plans.trading.balances import (
    POSITION_KEY,
    TRADE_ORDER,
    get_position_trades,
)
from stakesignal.rules import SALE
from stakesignal.schemas import ID_PAIR
from stakesignal.session import run_concurrently
from stakesignal.sources.store import Store, Table

# No real share count or price reaches this threshold. Values below it cannot overflow a sum or product.
INVALID_VALUE_THRESHOLD = 1e12

SALE_GAINS = Table("sale_gains")
OWNER_GAINS = Table("owner_gains")
INVALID_TRADES = Table("faulty_trades")

_SALE_COLUMNS = (
    "rptownercik",
    "nonderiv_trans_sk",
    "issuercik",
    "trade_date",
    "shares",
    "price",
)

_Aggregates = Mapping[str, Callable[[str], Column]]
# Orders rows within each position. Returns the rows and a function that replaces columns with running aggregates.
_WindowStrategy = Callable[
    [DataFrame, Sequence[str]],
    tuple[DataFrame, Callable[[DataFrame, _Aggregates], DataFrame]],
]


def split_invalid_trades(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trades with a positive share count and a known direction into ``(valid, invalid)``."""
    eligible = trades.filter("shares > 0 AND share_change IS NOT NULL")
    # Simple comparisons can be pushed down, so Parquet statistics prune files with no invalid trades.
    is_invalid = (F.col("shares") >= INVALID_VALUE_THRESHOLD) | (
        F.col("price").isNotNull() & (F.col("price") >= INVALID_VALUE_THRESHOLD)
    )
    return eligible.filter(~is_invalid), eligible.filter(is_invalid)


def match_sales_to_lots(trades: DataFrame) -> DataFrame:
    """Match each priced open-market sale in the valid trades to earlier lots, with amounts as exact decimals.

    Any acquisition opens a lot at its price, or at 0 if the price is null or negative. Any disposal
    consumes shares. Sales are never matched to shares held before the first trade or acquired after
    the sale; any remainder is reported as ``unmatched_shares``.
    """
    position_hash = F.xxhash64(*POSITION_KEY)
    heavy_keys = find_heavy_keys(
        "position", [trades.select(position_hash.alias("position"))]
    )
    matched = _match_fifo(
        trades.filter(~position_hash.isin(heavy_keys)), _single_task_window
    )
    if not heavy_keys:
        return matched
    # The range sort scans its input twice, so materialize the skewed positions first.
    return matched.unionByName(
        _match_fifo(
            materialize(trades.filter(position_hash.isin(heavy_keys))), _blocked_window
        )
    )


def _match_fifo(trades: DataFrame, window_strategy: _WindowStrategy) -> DataFrame:
    intervals = _build_share_intervals(trades, window_strategy)
    # Including the full position key in the grouping preserves the partitioning from the overlap sweep.
    group_keys = dict.fromkeys([*POSITION_KEY, *_SALE_COLUMNS])
    matched = (
        _compute_lot_overlaps(intervals.filter("start < end"), window_strategy)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(drawn) AS matched_shares"),
            F.expr("count(*) AS lot_count"),
            F.expr(
                f"sum(CAST(double(drawn) * lot_price AS {AMOUNT_TYPE})) AS cost_basis"
            ),
            F.expr(
                f"sum(CAST(double(drawn) * (price - lot_price) AS {AMOUNT_TYPE})) AS realized_gain"
            ),
        )
    )
    # Lot intervals are contiguous, so only sales with an empty interval have no overlapping lot.
    unmatched = intervals.filter("NOT is_lot AND start >= end").select(*_SALE_COLUMNS)
    metric_columns = matched.columns[len(group_keys) :]
    sales = (
        matched.select(*_SALE_COLUMNS, *metric_columns)
        .unionByName(unmatched, allowMissingColumns=True)
        .fillna(0, metric_columns)
    )
    return sales.withColumn(
        "unmatched_shares", F.col("shares").cast(AMOUNT_TYPE) - F.col("matched_shares")
    )


def aggregate_owner_gains(sales: DataFrame) -> DataFrame:
    """Aggregate the matched sales by owner and company."""
    sums = (
        F.sum(name).alias(name)
        for name in (
            "matched_shares",
            "unmatched_shares",
            "cost_basis",
            "realized_gain",
        )
    )
    return sales.groupBy(*ID_PAIR).agg(F.expr("count(*) AS sale_count"), *sums)


def _single_task_window(
    rows: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, Callable]:
    """Window strategy for non-skewed positions, where all running aggregates share a single shuffle."""
    running_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def accumulate(df: DataFrame, aggregates: _Aggregates) -> DataFrame:
        return df.withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in aggregates.items()
            }
        )

    return rows, accumulate


def _blocked_window(
    rows: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, Callable]:
    """Window strategy for skewed positions that have too many rows for a single task."""
    numbered = with_global_row_number(rows, [*POSITION_KEY, *order], "place")
    block_width = balanced_block_width(numbered)
    return numbered, lambda df, aggregates: materialize(
        with_running_aggregates(df, POSITION_KEY, "place", block_width, aggregates)
    )


def _build_share_intervals(
    trades: DataFrame, window_strategy: _WindowStrategy
) -> DataFrame:
    """Materialize the lots and priced open-market sales with the ``start`` and ``end`` of their share intervals.

    Disposal intervals are consecutive, but must be offset by the shares that no lot covered. That
    cumulative offset is ``shortfall``, the running minimum of the position's balance.
    """
    ordered, accumulate = window_strategy(trades, TRADE_ORDER)
    changes = ordered.withColumn("change", F.col("share_change").cast(AMOUNT_TYPE))
    changes = changes.withColumns(
        {"acquired": F.expr("greatest(change, 0)"), "balance": F.col("change")}
    )
    running_totals = accumulate(changes, {"acquired": F.sum, "balance": F.sum})
    disposal_start = "acquired - (balance - change) + shortfall"
    return materialize(
        accumulate(
            running_totals.withColumn("shortfall", F.expr("balance - change")),
            {"shortfall": F.min},
        )
        .withColumn(
            "start",
            F.expr(f"IF(share_change > 0, acquired - change, {disposal_start})"),
        )
        .filter(
            f"share_change > 0 OR (share_change < 0 AND price > 0 AND transaction_type = '{SALE}')"
        )
        .withColumns(
            {
                "is_lot": F.expr("share_change > 0"),
                "end": F.expr("least(start + abs(change), acquired)"),
            }
        )
        .select(
            *POSITION_KEY, *TRADE_ORDER, "shares", "price", "is_lot", "start", "end"
        )
    )


def _compute_lot_overlaps(
    intervals: DataFrame, window_strategy: _WindowStrategy
) -> DataFrame:
    """Compute the shares ``drawn`` by each sale from each lot in one sweep-line pass over the interval starts.

    An overlap begins at the later of its two starts, where both intervals are the most recent lot and sale.
    """
    events = intervals.selectExpr(
        *POSITION_KEY,
        "start",
        "IF(is_lot, struct(end, greatest(price, 0D) AS price), NULL) AS lot",
        "IF(is_lot, NULL, struct(end, nonderiv_trans_sk, trade_date, shares, price)) AS sale",
    )
    ordered, accumulate = window_strategy(events, ["start"])
    return (
        accumulate(ordered, {"lot": F.max, "sale": F.max})
        .filter("start < lot.end AND start < sale.end")
        .selectExpr(
            *POSITION_KEY,
            "sale.*",
            "lot.price AS lot_price",
            "least(lot.end, sale.end) - start AS drawn",
        )
    )


def realized_gains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the realized gain of each open-market sale using FIFO cost basis.

    The sales are stored along with the totals per owner and company and the excluded invalid trades.
    """
    store = Store(spark, output_dir)
    with scratch_scope(spark):
        columns = (
            "accession_number",
            "transaction_type",
            "shares",
            "price",
            "share_change",
        )
        valid_trades, invalid_trades = split_invalid_trades(
            materialize(get_position_trades(History(spark, data_dir), *columns))
        )
        sales = store.replace(
            SALE_GAINS, match_sales_to_lots(valid_trades.drop("accession_number"))
        )
        reports = {
            OWNER_GAINS: aggregate_owner_gains(sales),
            INVALID_TRADES: invalid_trades,
        }
        run_concurrently(
            spark, *(partial(store.replace, *report) for report in reports.items())
        )
        store.commit()
    double_casts = {
        name: F.col(name).cast("double")
        for name in ("matched_shares", "cost_basis", "realized_gain")
    }
    return sales.withColumns(double_casts).drop("unmatched_shares")
