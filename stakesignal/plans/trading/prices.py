"""Derive market prices from filings to detect price outliers and impute missing prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.operators.joins import skew_join, sparse_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.quantiles import exact_median
from stakesignal.plans.history.versions import History
from stakesignal.rules import GIFT, GRANT, PURCHASE, SALE

ISSUER_DAY_KEY = ["issuercik", "trade_date"]

IS_MARKET_TRADE = f"""
    transaction_type IN {(PURCHASE, SALE)} AND price > 0 AND issuercik IS NOT NULL AND trade_date IS NOT NULL
"""
_IS_UNPRICED = (
    f"transaction_type IN {(GIFT, GRANT)} AND shares > 0 AND coalesce(price, 0) = 0"
)


def compute_daily_prices(trades: DataFrame) -> DataFrame:
    """Compute each issuer's daily ``market_price`` as the median price of its open-market trades."""
    medians = exact_median(trades.filter(IS_MARKET_TRADE), ISSUER_DAY_KEY, "price")
    return medians.selectExpr(*ISSUER_DAY_KEY, "median AS market_price")


def get_latest_prices(trades: DataFrame) -> DataFrame:
    """Return each issuer's latest daily ``market_price`` without computing medians for earlier days."""
    market_trades = materialize(
        trades.filter(IS_MARKET_TRADE).select(
            *ISSUER_DAY_KEY, "transaction_type", "price"
        )
    )
    latest_dates = materialize(
        market_trades.groupBy("issuercik").agg(F.expr("max(trade_date) AS trade_date"))
    )
    return compute_daily_prices(
        sparse_join(market_trades, latest_dates, ISSUER_DAY_KEY, "left_semi")
    ).drop("trade_date")


def find_price_outliers(
    trades: DataFrame, factor: float = 10.0, min_peers: int = 5
) -> DataFrame:
    """Find market trades priced more than ``factor`` times above or below their issuer's monthly median."""
    trade_columns = ["nonderiv_trans_sk", *ISSUER_DAY_KEY, "price", "transaction_value"]
    market_trades = materialize(trades.filter(IS_MARKET_TRADE).select(trade_columns))
    market_trades = market_trades.withColumn("month", F.trunc("trade_date", "month"))
    group_keys = ["issuercik", "month"]
    monthly_medians = exact_median(market_trades, group_keys, "price").filter(
        F.col("row_count") >= min_peers
    )
    price_ratios = skew_join(market_trades, monthly_medians, group_keys).selectExpr(
        *trade_columns,
        "median AS median_price",
        "price / median AS price_ratio",
        "row_count AS peer_count",
    )
    return price_ratios.filter(~F.col("price_ratio").between(1 / factor, factor))


def estimate_unpriced(trades: DataFrame, max_age_days: int = 90) -> DataFrame:
    """Value unpriced gifts and grants at the issuer's as-of daily price, if it is at most ``max_age_days`` old."""
    trade_columns = [
        "nonderiv_trans_sk",
        "issuercik",
        "transaction_type",
        "trade_date",
        "shares",
    ]
    trades = materialize(
        trades.filter(f"({IS_MARKET_TRADE}) OR ({_IS_UNPRICED})").select(
            *trade_columns, "price"
        )
    )
    unpriced = trades.filter(_IS_UNPRICED)

    # The as-of lookup runs on distinct days, so an issuer has at most two rows per calendar day.
    quotes = compute_daily_prices(trades).selectExpr(
        *ISSUER_DAY_KEY, "struct(trade_date AS price_date, market_price) AS quote"
    )
    issuer_days = (
        unpriced.select(ISSUER_DAY_KEY)
        .dropna()
        .distinct()
        .unionByName(quotes, allowMissingColumns=True)
    )
    as_of_prices = (
        issuer_days.withColumn(
            "latest",
            F.max("quote").over(Window.partitionBy("issuercik").orderBy("trade_date")),
        )
        .filter(
            f"quote IS NULL AND datediff(trade_date, latest.price_date) <= {max_age_days}"
        )
        .select(*ISSUER_DAY_KEY, "latest.*")
    )
    return skew_join(unpriced, as_of_prices, ISSUER_DAY_KEY, "left").selectExpr(
        *trade_columns,
        "price_date",
        "market_price",
        "shares * market_price AS estimated_value",
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices far from the issuer's median, since a misplaced decimal point can make a record rank first."""
    return find_price_outliers(History(spark, data_dir).trades)


def unpriced_trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of gifts and grants reported without a price, which scoring treats as zero."""
    return estimate_unpriced(History(spark, data_dir).trades)
