"""Anomaly detection that ranks trades by their deviation from owner and company baselines.

Sizes and prices are compared on a log scale, where a misplaced decimal point is a constant offset.
A *baseline* is the count, sum and sum of squares of a peer group, so it takes one partial aggregation
to compute and a trade can be excluded from its own baseline. A small group's variance is shrunk toward
the pooled variance of groups of the same type, so two similar trades don't make a third look like an
outlier. A trade's ``unusual_score`` is the Euclidean norm of its z-scores (the ``*_departure`` columns).
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.joins import find_hot_keys, salted_join, skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import with_global_row_number
from stakesignal.plans.history.versions import History
from stakesignal.plans.trading.positions import credit_owners
from stakesignal.rules import PURCHASE, SALE
from stakesignal.schemas import ID_PAIR
from stakesignal.session import run_concurrently
from stakesignal.sources.store import Store, Table


class BaselineComparison(NamedTuple):
    """An anomaly check that compares a trade's ``value`` with a baseline joined on ``keys``."""

    departure: str
    value: str
    keys: tuple[str, ...]
    baselines: Table
    reason: str


PRICE_COMPARISON = BaselineComparison(
    "price_departure",
    "log_price",
    ("issuercik", "pricing", "season"),
    Table("company_price_baselines"),
    "price unusual for the company",
)
OWNER_SIZE_COMPARISON = BaselineComparison(
    "owner_size_departure",
    "log_value",
    ("accession_number",),
    Table("owner_size_baselines"),
    "size unusual for the owner",
)
COMPANY_SIZE_COMPARISON = BaselineComparison(
    "company_size_departure",
    "log_value",
    ("issuercik", "transaction_type"),
    Table("company_size_baselines"),
    "size unusual for the company",
)
COMPARISONS = (PRICE_COMPARISON, OWNER_SIZE_COMPARISON, COMPANY_SIZE_COMPARISON)

# The prior weight of the pooled variance, in trades, and a floor that keeps the standard deviation at about 5% or more.
PRIOR_TRADES = 4
MIN_VARIANCE = 0.05**2

# A valid trade never has a negative value, so a negative sign alone gets this fixed z-score.
NEGATIVE_VALUE_Z_SCORE = -6.0

# These are recomputed where needed, which is cheaper than carrying them through shuffles.
_FEATURES = {
    "log_value": "ln(abs(transaction_value))",
    "log_price": "ln(abs(price))",
    "pricing": f"IF(transaction_type IN {(PURCHASE, SALE)}, 'Market', transaction_type)",
    "season": "trunc(trade_date, 'quarter')",
}

_MOMENTS = ("n", "total", "squares")
_TRADE_COLUMNS = (
    "nonderiv_trans_sk",
    "accession_number",
    "issuercik",
    "trade_date",
    "transaction_type",
    "shares",
    "price",
    "transaction_value",
)


def rank_unusual_trades(
    trades: DataFrame, owners: DataFrame, store: Store
) -> DataFrame:
    """Rank trades, including those with negative values, by descending anomaly score, with the main ``reason``.

    The baselines are saved to the store. A z-score is null if the trade has no peers. Trades with a
    zero or null value are excluded because they can't drive a score.
    """
    trades, signers = run_concurrently(
        store.spark,
        partial(
            materialize, trades.filter("transaction_value <> 0").select(*_TRADE_COLUMNS)
        ),
        partial(materialize, owners.select("accession_number", *ID_PAIR)),
    )
    z_score_transforms = run_concurrently(
        store.spark,
        *(
            partial(_fit_baselines, comparison, trades, signers, store)
            for comparison in COMPARISONS
        ),
    )
    store.commit()
    for add_z_score in z_score_transforms:
        trades = add_z_score(trades)

    sign_z_score = f"IF(transaction_value < 0, {NEGATIVE_VALUE_Z_SCORE}D, 0D)"
    reason_by_z_score = {
        comparison.departure: comparison.reason for comparison in COMPARISONS
    } | {sign_z_score: "negative value"}
    sum_of_squares = " + ".join(
        f"coalesce(pow({z_score}, 2), 0)" for z_score in reason_by_z_score
    )
    reason_structs = ", ".join(
        f"(abs({z_score}), '{reason}')" for z_score, reason in reason_by_z_score.items()
    )
    scored = trades.select(
        *_TRADE_COLUMNS, *(comparison.departure for comparison in COMPARISONS)
    )
    return with_global_row_number(
        scored, [F.expr(f"sqrt({sum_of_squares})").desc(), "nonderiv_trans_sk"]
    ).selectExpr(
        "*",
        f"{sign_z_score} AS sign_departure",
        f"sqrt({sum_of_squares}) AS unusual_score",
        f"greatest((0D, 'no peers to compare with'), {reason_structs}).col2 AS reason",
    )


def _with_features(trades: DataFrame) -> DataFrame:
    return trades.withColumns(
        {name: F.expr(feature) for name, feature in _FEATURES.items()}
    )


def _fit_baselines(
    way: BaselineComparison, trades: DataFrame, signers: DataFrame, store: Store
) -> Callable[[DataFrame], DataFrame]:
    """Compute and save the baselines of one comparison, and return a transform that adds its z-score to trades."""
    moments = _compute_moments(_with_features(trades), way.keys, way.value)
    if way is OWNER_SIZE_COMPARISON:
        baselines = store.replace(
            way.baselines,
            _combine_moments(credit_owners(moments, signers), ID_PAIR, F.sum),
        )
        # Average the baselines of joint filers, so the join doesn't fan out to one row per owner.
        lookup = _combine_moments(
            skew_join(signers, baselines, ID_PAIR), way.keys, F.avg
        )
    else:
        lookup = baselines = store.replace(way.baselines, moments)
    z_score = _leave_one_out_z_score(way.value, _pooled_variance(baselines))
    hot_keys = find_hot_keys(trades, way.keys[0])

    def add_z_score(df: DataFrame) -> DataFrame:
        joined = salted_join(
            _with_features(df), lookup, way.keys, "left", hot_keys, "nonderiv_trans_sk"
        )
        return (
            _with_features(joined)
            .withColumn(way.departure, z_score)
            .drop(*_MOMENTS, *_FEATURES)
        )

    return add_z_score


def _compute_moments(
    trades: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the count, sum and sum of squares per group.

    Decimal sums are order-independent, which keeps the ranking deterministic.
    """
    return (
        trades.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"sum(CAST({value_column} AS DECIMAL(18, 9))) AS total"),
            F.expr(
                f"sum(CAST({value_column} * {value_column} AS DECIMAL(18, 9))) AS squares"
            ),
        )
    )


def _combine_moments(
    baselines: DataFrame, group_keys: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    return (
        baselines.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*(agg_func(name).alias(name) for name in _MOMENTS))
    )


def _pooled_variance(baselines: DataFrame) -> float:
    """Return the pooled within-group variance."""
    variance_sql = "try_divide(double(sum(CAST(squares - pow(total, 2) / n AS DECIMAL(28, 6)))), sum(n - 1))"
    return baselines.selectExpr(variance_sql).first()[0] or 0.0


def _leave_one_out_z_score(value_column: str, pooled_variance: float) -> Column:
    """Return the z-score of a value relative to the *other* trades in its group."""
    peer_count = "(n - 1)"
    mean = f"((total - {value_column}) / {peer_count})"
    sum_squared_deviations = f"greatest(squares - pow({value_column}, 2) - {peer_count} * pow({mean}, 2), 0D)"
    variance = f"({sum_squared_deviations} + {PRIOR_TRADES * pooled_variance!r}D) / ({peer_count} - 1 + {PRIOR_TRADES})"
    stddev = f"sqrt(greatest({variance}, {MIN_VARIANCE!r}D) * (1 + 1 / {peer_count}))"
    return F.expr(f"IF({peer_count} >= 1, ({value_column} - {mean}) / {stddev}, NULL)")


def unusual_trade_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit trading baselines for each owner and company, and rank trades by their deviation from them."""
    history = History(spark, data_dir)
    return rank_unusual_trades(history.trades, history.owners, Store(spark, output_dir))
