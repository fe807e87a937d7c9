"""Standalone jobs for each scoring step, for tracing an unexpected result back to its cause.

Row-level rules are reported once per distinct input value, with a row count. Later steps are
reported per record, and Spark prunes the columns that a step does not need.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions import classify, money, score
from stakesignal.functions.numbers import is_finite, parse_number
from stakesignal.functions.text import display_name, display_ticker
from stakesignal.plans.scoring.cleaning import (
    ROLE_FIELDS,
    classify_owners,
    with_transaction_values,
)
from stakesignal.plans.scoring.facts import join_owners_to_issuers
from stakesignal.plans.scoring.rollup import (
    SUM_MEASURES,
    bands_of,
    clean_filings,
    link_tables,
    owner_company_rollup,
    summarize_lines,
    materialize_filings,
)
from stakesignal.plans.scoring.scores import load_or_compute_scores
from stakesignal.rules import DEFAULT_RULES, VALUE_BUCKETS
from stakesignal.schemas import (
    OWNERS,
    PERCENTILES,
    RECORD_KEY,
    RECORD_NAMES,
    SCORE,
    SUBMISSIONS,
    TIER,
    TOTAL,
    TRANSACTIONS,
)
from stakesignal.sources.tables import read_filings, read_table, read_tables

_ACCESSION_NUMBER_SQL = "nullif(filing, '') AS accession_number"


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.expr("count(*) AS row_count"))


def _read_valued_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_transaction_values(read_table(spark, data_dir, TRANSACTIONS))


def number_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw shares or price string with its parsed numeric value."""
    lines = read_table(spark, data_dir, TRANSACTIONS)
    raw_values = lines.unpivot(
        [], ["trans_shares", "trans_pricepershare"], "column_name", "raw_text"
    )
    return _count_by(raw_values, *raw_values.columns).withColumn(
        "number", parse_number("raw_text")
    )


def zeroed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction lines where shares times price is null or non-finite, with their fallback value."""
    lines = _read_valued_transactions(spark, data_dir).filter(
        ~F.coalesce(is_finite(F.expr("shares * price")), F.lit(False))
    )
    return lines.select("nonderiv_trans_sk", "shares", "price", "transaction_value")


def filing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's transaction value before it is attributed to the filing's owners."""
    filings = money.rounded(
        summarize_lines(read_table(spark, data_dir, TRANSACTIONS)), ["filing"], TOTAL
    )
    return filings.selectExpr(
        _ACCESSION_NUMBER_SQL,
        "line_count",
        f"{TOTAL} AS transaction_value",
        "largest_value",
    )


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw transaction code with its transaction type label."""
    return _count_by(
        _read_valued_transactions(spark, data_dir), "trans_code", "transaction_type"
    )


def code_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total value that each raw transaction code contributes to each value bucket."""
    lines = money.with_amounts(
        _read_valued_transactions(spark, data_dir), amount="transaction_value"
    )
    sums = (
        money.total("amount", classify.bucket_condition_sql(name)).alias(name)
        for name in VALUE_BUCKETS
    )
    return money.rounded(
        lines.groupBy("trans_code", money.band()).agg(*sums),
        ["trans_code"],
        *VALUE_BUCKETS,
    )


def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw owner and issuer name with the normalized name used for grouping."""
    owners, submissions = read_tables(spark, data_dir, OWNERS, SUBMISSIONS)
    names = owners.selectExpr("'owner' AS party", "rptownername AS raw_name")
    names = names.union(submissions.selectExpr("'issuer'", "issuername"))
    return _count_by(names, *names.columns).withColumn("name", display_name("raw_name"))


def ticker_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw trading symbol with the normalized ticker used for grouping."""
    symbols = _count_by(read_table(spark, data_dir, SUBMISSIONS), "issuertradingsymbol")
    return symbols.withColumn("ticker", display_ticker("issuertradingsymbol"))


def role_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct combination of owner role fields with its role score."""
    return _count_by(
        classify_owners(read_table(spark, data_dir, OWNERS)), *ROLE_FIELDS, "role_score"
    )


def types_of_owner_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by owner ID and owner type. An ID can have both types if a typo changes a keyword match."""
    return _count_by(
        classify_owners(read_table(spark, data_dir, OWNERS)),
        "rptownercik",
        "owner_type",
    )


def owner_issuer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first join's output: owner rows joined to filing headers. Unmatched rows get an unknown issuer."""
    return join_owners_to_issuers(
        *read_tables(spark, data_dir, SUBMISSIONS, OWNERS)
    ).drop("filing")


def filing_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second join's output: the fact count and value that each filing contributes to each record."""
    cleaned = materialize_filings(clean_filings(read_filings(spark, data_dir)))
    contributions = link_tables(cleaned).selectExpr(
        _ACCESSION_NUMBER_SQL,
        *RECORD_NAMES,
        *bands_of(cleaned),
        "copies * greatest(line_count, 1) AS fact_count",
        f"copies * {TOTAL} AS transaction_value",
    )
    return money.rounded(
        contributions, ["accession_number", *RECORD_NAMES], "transaction_value"
    )


def value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's total value and its four bucket totals."""
    return owner_company_rollup(spark, data_dir).select(*RECORD_KEY, *SUM_MEASURES)


def record_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's maximum transaction value and maximum role score."""
    return owner_company_rollup(spark, data_dir).select(
        *RECORD_KEY, "max_transaction_value", "role_score"
    )


def transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's count of transactions with a non-null code."""
    return owner_company_rollup(spark, data_dir).select(
        *RECORD_KEY, "transaction_count"
    )


def filing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's exact filing count, including filings without transactions."""
    return owner_company_rollup(spark, data_dir).select(*RECORD_KEY, "filing_count")


def ranked_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five measures used for ranking. Unreported values are zero, never null."""
    return owner_company_rollup(spark, data_dir).select(
        *RECORD_KEY, *PERCENTILES.values()
    )


def entity_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score penalty applied to each record for its owner type."""
    adjustment = score.entity_adjustment().alias("owner_type_adjustment")
    return owner_company_rollup(spark, data_dir).select(*RECORD_KEY, adjustment)


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's weighted percentile contributions and its score before clipping and rounding."""
    weights = DEFAULT_RULES.weights
    components = (
        (F.col(name) * weight).alias(name.replace("_pct", "_points"))
        for name, weight in weights._asdict().items()
    )
    unrounded = score.weighted_score(weights).alias("unrounded_score")
    return load_or_compute_scores(spark, data_dir).select(
        *RECORD_KEY, *components, "owner_type_adjustment", unrounded
    )


def score_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's score before and after clipping and rounding."""
    unrounded = score.weighted_score(DEFAULT_RULES.weights).alias("unrounded_score")
    return load_or_compute_scores(spark, data_dir).select(*RECORD_KEY, unrounded, SCORE)


def tiers_of_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by score and tier, to show how many are near a tier threshold."""
    return _count_by(load_or_compute_scores(spark, data_dir), SCORE, TIER)
