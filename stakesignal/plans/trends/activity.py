"""Aggregate quarterly trading activity by company, and by owner type and transaction type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakesignal.functions import money
from stakesignal.functions.classify import bucket_condition_sql
from stakesignal.functions.dates import quarter_label, quarter_of_date
from stakesignal.plans.history.versions import History
from stakesignal.plans.scoring.cleaning import classify_owners, with_transaction_values
from stakesignal.plans.scoring.facts import filing_key
from stakesignal.rules import PURCHASE, SALE, VALUE_BUCKETS
from stakesignal.sources.tables import Filings, read_filings

# Maps each quarterly company metric to the SQL predicate that selects the trades to sum.
_COMPANY_VALUE_FILTERS = {
    "total_value": None,
    "purchase_value": f"transaction_type = '{PURCHASE}'",
    "sale_value": f"transaction_type = '{SALE}'",
}
_DIRECTION = f"CASE transaction_type WHEN '{PURCHASE}' THEN 1 WHEN '{SALE}' THEN -1 END"


def compute_company_trends(filings: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute each issuer's filing count and trade values for every quarter from its first filing to its last."""
    filing_totals = (
        money.with_amounts(trades, amount="transaction_value")
        .groupBy("accession_number", money.band())
        .agg(
            *(
                money.total("amount", predicate).alias(name)
                for name, predicate in _COMPANY_VALUE_FILTERS.items()
            ),
            money.total("amount", times=_DIRECTION).alias("net"),
        )
    )
    active_quarters = (
        filings.dropna(subset=["issuercik", "filed_on"])
        .join(filing_totals, "accession_number", "left")
        .groupBy(
            "issuercik", quarter_of_date("filed_on").alias("active_in"), money.band()
        )
        .agg(
            F.expr("count(*) AS filings"),
            *(
                money.total(name).alias(name)
                for name in [*_COMPANY_VALUE_FILTERS, "net"]
            ),
        )
        .transform(
            money.gather, ["issuercik", "active_in"], *_COMPANY_VALUE_FILTERS, "net"
        )
    )

    # Fill gaps by exploding each active quarter into itself and the inactive quarters that follow it.
    issuer_window = Window.partitionBy("issuercik").orderBy("active_in")
    fill_end = F.coalesce(F.lead("active_in").over(issuer_window) - 1, "active_in")
    quarters = active_quarters.withColumns(
        {"net": money.sum_terms("net", issuer_window), "until": fill_end}
    )
    quarters = quarters.withColumn(
        "quarter", F.explode(F.sequence("active_in", "until"))
    )
    is_active = F.expr("quarter = active_in")
    values = {
        name: F.when(is_active, money.as_double(name)).otherwise(0.0)
        for name in _COMPANY_VALUE_FILTERS
    }
    return quarters.withColumns(values).select(
        "issuercik",
        quarter_label("quarter").alias("filed_quarter"),
        F.when(is_active, F.col("filings")).otherwise(0).alias("filing_count"),
        *_COMPANY_VALUE_FILTERS,
        F.lag("total_value")
        .over(Window.partitionBy("issuercik").orderBy("quarter"))
        .alias("previous_total_value"),
        money.as_double("net").alias("net_purchases_so_far"),
    )


def aggregate_by_transaction_type(filings: Filings) -> DataFrame:
    """Aggregate fact counts and values by quarter, owner type and transaction type without building the fact table."""
    line_totals = (
        money.with_amounts(
            with_transaction_values(filings.transactions), amount="transaction_value"
        )
        .groupBy(filing_key(), "archive_quarter", "transaction_type", money.band())
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(transaction_value = 0) AS zeros"),
            money.total("amount").alias("value"),
            money.total("amount", f"NOT {bucket_condition_sql(*VALUE_BUCKETS)}").alias(
                "unbucketed"
            ),
        )
    )
    owner_counts = (
        classify_owners(filings.owners)
        .groupBy(filing_key(), "owner_type")
        .agg(F.expr("count(*) AS owner_rows"))
    )
    header_counts = filings.submissions.groupBy(filing_key()).agg(
        F.expr("count(*) AS header_rows")
    )
    fanout = "owner_rows * coalesce(header_rows, 1)"
    group_keys = ["archive_quarter", "owner_type", "transaction_type"]
    # Rows per filing are bounded in this join: one per quarter, type and band, and one per owner type.
    type_totals = (
        line_totals.join(owner_counts, "filing")
        .join(header_counts, "filing", "left")
        .groupBy(*group_keys, money.band())
        .agg(
            F.expr(f"sum(lines * {fanout}) AS fact_count"),
            F.expr(f"sum(zeros * {fanout}) AS zero_value_count"),
            money.total("value", times=fanout).alias("total_value"),
            money.total("unbucketed", times=fanout).alias("unbucketed_value"),
        )
        .transform(money.gather, group_keys, "total_value", "unbucketed_value")
    )
    owner_type_total = money.sum_terms(
        "total_value", Window.partitionBy("archive_quarter", "owner_type")
    )
    return (
        type_totals.withColumn("all_types", owner_type_total)
        .withColumns(money.as_doubles("total_value", "unbucketed_value", "all_types"))
        .selectExpr(
            *type_totals.columns, "try_divide(total_value, all_types) AS value_share"
        )
    )


def company_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report insider buying and selling per company and quarter, counting each trade once."""
    history = History(spark, data_dir)
    return compute_company_trends(history.filings, history.lines)


def transaction_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quarterly breakdown of scored transactions by type, including value not assigned to any bucket."""
    return aggregate_by_transaction_type(read_filings(spark, data_dir))
