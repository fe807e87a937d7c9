"""Compute the nine measures for each record without building the fact table.

A filing with m owner rows, s header rows and n transaction rows expands to m * s * n fact rows. To avoid this
fan-out, each table is pre-aggregated per filing. The aggregates are joined into *links*, one row per filing,
owner and issuer, weighted by the ``copies`` column. Sums are grouped by band; see ``money``.

The cleaned rows are materialized first, so each input is scanned once and skewed filings can be detected
up front. Skewed filings use map-side aggregation, and their links are distributed across several tasks.
All other rows are shuffled once by filing, then aggregated and joined within their partitions.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions import classify, money
from stakesignal.operators.joins import (
    find_heavy_keys,
    copartitioned_join,
    tiled_left_join,
)
from stakesignal.operators.lineage import materialize
from stakesignal.plans.scoring.cleaning import (
    classify_owners,
    with_issuer_names,
    with_transaction_values,
)
from stakesignal.plans.scoring.facts import filing_key
from stakesignal.rules import DEFAULT_RULES, UNKNOWN_NAME, UNKNOWN_TICKER, ScoringRules
from stakesignal.schemas import MEASURES, RECORD_KEY, RECORD_NAMES
from stakesignal.session import run_concurrently
from stakesignal.sources.tables import Filings, read_filings

UNKNOWN_ISSUER = {"company_name": UNKNOWN_NAME, "ticker": UNKNOWN_TICKER}

# Maps each summed measure to the SQL predicate that selects its transaction lines.
SUM_MEASURES = {
    "total_reported_transaction_value": None,
    "open_market_transaction_value": classify.bucket_condition_sql("open_market_value"),
    "grant_award_value": classify.bucket_condition_sql("grant_award_value"),
    "option_exercise_value": classify.bucket_condition_sql("option_exercise_value"),
    "gift_value": classify.bucket_condition_sql("gift_value"),
}

# Maps each ranked sum to the column that holds its rounding remainder, which is needed for exact ranking.
REMAINDER_COLUMNS = {
    "total_reported_transaction_value": "total_rest",
    "open_market_transaction_value": "open_market_rest",
}


def _clean_issuers(submissions: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return with_issuer_names(submissions).select(
        filing_key(), "company_name", "ticker", *group_columns
    )


def _clean_owners(
    owners: DataFrame, group_columns: Sequence[str], rules: ScoringRules
) -> DataFrame:
    return classify_owners(owners, rules).select(
        filing_key(), "person_name", *group_columns, "role_score"
    )


def _clean_lines(transactions: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return with_transaction_values(transactions).select(
        filing_key(), *group_columns, "trans_code", "transaction_value"
    )


def _aggregate_issuers(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(*cleaned.columns).agg(F.expr("count(*) AS header_rows"))


def _aggregate_owners(cleaned: DataFrame) -> DataFrame:
    grouped = cleaned.groupBy(*cleaned.drop("role_score").columns)
    return grouped.agg(
        F.expr("count(*) AS owner_rows"), F.expr("max(role_score) AS role_score")
    )


def _aggregate_lines(cleaned: DataFrame) -> DataFrame:
    lines = money.with_amounts(cleaned, amount="transaction_value")
    return lines.groupBy(
        *cleaned.drop("trans_code", "transaction_value").columns, "band"
    ).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(trans_code) AS coded_count"),
        F.expr("count_if(transaction_value > 0) AS valued_count"),
        F.expr("max(transaction_value) AS largest_value"),
        *(
            money.total("amount", condition).alias(name)
            for name, condition in SUM_MEASURES.items()
        ),
    )


def summarize_issuers(
    submissions: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count header rows by filing, company name, ticker and ``group_columns``."""
    return _aggregate_issuers(_clean_issuers(submissions, group_columns))


def summarize_owners(
    owners: DataFrame,
    group_columns: Sequence[str] = (),
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the owner row count and maximum role score by filing, owner name and ``group_columns``."""
    return _aggregate_owners(_clean_owners(owners, group_columns, rules))


def summarize_lines(
    transactions: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute transaction counts, sums and the maximum value by filing, ``group_columns`` and band."""
    return _aggregate_lines(_clean_lines(transactions, group_columns))


def clean_filings(
    filings: Filings,
    within: Sequence[str] = (),
    owner_columns: Sequence[str] = (),
    issuer_columns: Sequence[str] = (),
    rules: ScoringRules = DEFAULT_RULES,
) -> Filings:
    """Clean each table and select the columns the measures need, plus any extra owner and issuer columns."""
    return Filings(
        _clean_issuers(filings.submissions, [*within, *issuer_columns]),
        _clean_owners(filings.owners, [*within, *owner_columns], rules),
        _clean_lines(filings.transactions, within),
    )


def materialize_filings(tables: Filings) -> Filings:
    """Materialize the three tables concurrently."""
    return Filings(
        *run_concurrently(
            tables.owners.sparkSession, *(partial(materialize, df) for df in tables)
        )
    )


def summarize_filings(cleaned: Filings) -> Filings:
    """Aggregate the three cleaned tables, treating any extra columns as grouping keys."""
    return Filings(
        _aggregate_issuers(cleaned.submissions),
        _aggregate_owners(cleaned.owners),
        _aggregate_lines(cleaned.transactions),
    )


def join_filing_summaries(
    owners: DataFrame,
    issuers: DataFrame,
    within: Sequence[str] = (),
    lines: DataFrame | None = None,
) -> DataFrame:
    """Join the owner, issuer and optional ``lines`` summaries on ``filing`` and the ``within`` columns."""
    owners, issuers = run_concurrently(
        owners.sparkSession, partial(materialize, owners), partial(materialize, issuers)
    )
    return _with_multiplicity(
        tiled_left_join(owners, issuers, ["filing", *within], lines)
    )


def link_tables(
    tables: Filings,
    within: Sequence[str] = (),
    summarize: Callable[[Filings], Filings] = summarize_filings,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Aggregate three materialized tables and join them into links.

    A filing without transaction lines counts as one zero-value line. ``summarize`` must include ``filing``
    in its grouping keys, and the ``within`` columns are additional join keys. ``notes`` has one row per
    filing and is joined to each table before aggregation.
    """
    skewed_keys = find_heavy_keys(
        "filing", [tables.owners, tables.submissions], [tables.transactions]
    )
    is_skewed = F.col("filing").isin(skewed_keys)

    def prepare_unskewed(df: DataFrame) -> DataFrame:
        df = df.filter(~is_skewed).repartition("filing")
        return df if notes is None else df.join(notes.hint("merge"), "filing")

    def prepare_skewed(df: DataFrame) -> DataFrame:
        df = df.filter(is_skewed)
        return (
            df
            if notes is None
            else df.join(F.broadcast(notes.filter(is_skewed)), "filing")
        )

    issuers, owners, lines = summarize(tables.map(prepare_unskewed))
    links = _with_multiplicity(
        copartitioned_join(
            copartitioned_join(owners, issuers, "filing", within),
            lines,
            "filing",
            within,
        )
    )
    if skewed_keys:
        issuers, owners, lines = summarize(tables.map(prepare_skewed))
        links = links.unionByName(join_filing_summaries(owners, issuers, within, lines))
    return links.fillna(
        0, ["band", "line_count", "coded_count", "valued_count", "largest_value"]
    )


def _with_multiplicity(parties: DataFrame) -> DataFrame:
    return parties.fillna(UNKNOWN_ISSUER).withColumn(
        "copies", F.expr("owner_rows * coalesce(header_rows, 1)")
    )


def link_filings(
    filings: Filings,
    owner_columns: Sequence[str] = (),
    issuer_columns: Sequence[str] = (),
) -> DataFrame:
    """Build links from raw filings, using any extra owner and issuer columns as additional grouping keys."""
    return link_tables(
        materialize_filings(clean_filings(filings, (), owner_columns, issuer_columns))
    )


def bands_of(cleaned: Filings) -> list[str]:
    """Return the band columns to group the links of cleaned filings by; see ``money.band_grouping_columns``."""
    return money.band_grouping_columns(
        money.with_amounts(cleaned.transactions, amount="transaction_value")
    )


def compute_measures(
    links: DataFrame,
    keys: Sequence[str],
    *extra_aggs: str,
    bands: Sequence[str] = ("band",),
) -> DataFrame:
    """Aggregate links by ``keys`` into the nine measures, their ``REMAINDER_COLUMNS`` and any extra SQL aggregates."""
    band_totals = aggregate_links(
        links,
        [*keys, *bands],
        "count(DISTINCT nullif(filing, '')) AS filing_count",
        *extra_aggs,
    )
    return money.rounded(band_totals, keys, *SUM_MEASURES, rests=REMAINDER_COLUMNS)


def roll_up_filings(
    filings: Filings, within: Sequence[str] = (), rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate raw filings into records with the nine measures and their ``REMAINDER_COLUMNS``."""
    keys = [*within, *RECORD_NAMES]
    cleaned = materialize_filings(clean_filings(filings, within, rules=rules))
    links, bands = run_concurrently(
        filings.owners.sparkSession,
        partial(link_tables, cleaned, within),
        partial(bands_of, cleaned),
    )
    # A record has one link per filing and band, so a plain count suffices and avoids a distinct count's shuffle.
    records = aggregate_links(
        links, [*keys, *bands], "count(nullif(filing, '')) AS filing_count"
    )
    owner_type = classify.owner_type("person_name", rules)
    classified = money.rounded(
        records, keys, *SUM_MEASURES, rests=REMAINDER_COLUMNS
    ).withColumn("owner_type", owner_type)
    return classified.selectExpr(
        *within, *RECORD_KEY, *MEASURES, *REMAINDER_COLUMNS.values()
    )


def aggregate_links(
    links: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    return links.groupBy(*keys).agg(
        *(money.total(name, times="copies").alias(name) for name in SUM_MEASURES),
        F.expr(f"round(max(largest_value), {money.DECIMALS}) AS max_transaction_value"),
        F.expr("sum(coded_count * copies) AS transaction_count"),
        F.expr("max(role_score) AS role_score"),
        *map(F.expr, extra_aggs),
    )


def owner_company_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported activity by owner and company. Each joint filer is credited with the full value."""
    return roll_up_filings(read_filings(spark, data_dir)).select(*RECORD_KEY, *MEASURES)
