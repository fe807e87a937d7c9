"""Reconcile each reported share balance with the previous balance and the shares traded in between.

Each transaction line reports the owner's post-trade balance. If it differs from the previous balance plus or
minus the shares traded, a filing is missing or a share count is wrong, making the derived score wrong too.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.joins import bloom_join, lookup_join, tiled_left_join
from stakesignal.operators.lineage import materialize, release
from stakesignal.operators.ordering import with_previous_row
from stakesignal.plans.history.amendments import (
    FILING_COLUMNS,
    link_amendments,
    resolve_amendment_chains,
)
from stakesignal.plans.history.versions import History
from stakesignal.schemas import ID_PAIR
from stakesignal.session import run_concurrently

# A position is one owner's direct or indirect holding of one share class. Key comparisons are null-safe.
POSITION_KEY = (*ID_PAIR, "security_title", "ownership_form")
TRADE_ORDER = ("trade_date", "nonderiv_trans_sk")


def find_superseded_filings(filings: DataFrame, owners: DataFrame) -> DataFrame:
    """Return a materialized table of superseded filings. Filings with no amendment link are always current."""
    links = materialize(link_amendments(filings, owners).dropna())
    linked_accessions = links.selectExpr(
        "explode(array(accession_number, amended_accession)) AS accession_number"
    )
    linked_filings = materialize(
        bloom_join(filings, linked_accessions, ["accession_number"])
    )
    return materialize(
        resolve_amendment_chains(linked_filings, links)
        .filter("NOT is_current")
        .select("accession_number")
    )


def get_position_trades(history: History, *columns: str) -> DataFrame:
    """Return each position's trades with the ``POSITION_KEY``, ``TRADE_ORDER`` and requested columns.

    Only dated trades from non-superseded filings with a known issuer are included. Each trade is
    attributed in full to every owner on its filing. The result is a lazy join, so callers that read
    it more than once should materialize it first.
    """
    lines = history.lines.filter("trade_date IS NOT NULL")
    lines = lines.select(
        *dict.fromkeys(
            ["accession_number", *POSITION_KEY[len(ID_PAIR) :], *TRADE_ORDER, *columns]
        )
    )
    tables = history.filings.select(*FILING_COLUMNS), lines
    filings, lines = run_concurrently(
        lines.sparkSession, *(partial(materialize, df) for df in tables)
    )
    owners = materialize(
        history.reusing(filings=filings).owners.select("accession_number", *ID_PAIR)
    )
    superseded = find_superseded_filings(filings, owners)
    current_owners = materialize(
        lookup_join(owners.dropna(), superseded, ["accession_number"], "left_anti")
    )
    release(filings, owners, superseded)
    owner_trades = tiled_left_join(lines, current_owners, ["accession_number"]).filter(
        "rptownercik IS NOT NULL"
    )
    return owner_trades.select(*POSITION_KEY, *TRADE_ORDER, *columns)


def find_balance_breaks(trades: DataFrame, tolerance: float = 1) -> DataFrame:
    """Find trades whose balance differs from the previous balance plus ``share_change`` by ``tolerance`` or more.

    A trade is skipped if any of the three values is null; earlier balances are not forward-filled.
    """
    lagged = with_previous_row(
        trades, POSITION_KEY, TRADE_ORDER, ["nonderiv_trans_sk", "shares_after"]
    )
    reconciled = lagged.selectExpr(
        "rptownercik",
        "nonderiv_trans_sk",
        "issuercik",
        "accession_number",
        "trade_date",
        "previous.nonderiv_trans_sk AS previous_trans_sk",
        "previous.shares_after AS previous_balance",
        "share_change",
        "shares_after",
        "shares_after - (previous.shares_after + share_change) AS unexplained_shares",
    )
    return reconciled.filter(F.abs("unexplained_shares") >= tolerance)


def share_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported balances that do not reconcile with the previous balance and the shares traded."""
    return find_balance_breaks(
        get_position_trades(
            History(spark, data_dir), "accession_number", "share_change", "shares_after"
        )
    )
