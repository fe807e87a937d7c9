"""Streaming join of transaction lines to their filing headers, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.dates import MICROS_PER_DAY
from stakesignal.functions.text import null_if_missing
from stakesignal.operators.joins import find_hot_keys, salted_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import MICROS_PER_BLOCK, with_running_aggregates
from stakesignal.schemas import SUBMISSIONS, TRANSACTIONS
from stakesignal.session import run_concurrently
from stakesignal.sources.store import Store, Table
from stakesignal.streaming.runner import Pace, run_streams

LINE_KEY = ("nonderiv_trans_sk", "accession_number", "received_at")

HEADER_ARRIVALS = Table(
    "header_arrivals", merge=DataFrame.distinct, sort_by="accession_number"
)
LINE_ARRIVALS = Table(
    "line_arrivals", merge=DataFrame.distinct, sort_by="accession_number"
)
MATCHED_LINES = Table("matched_lines", keys=LINE_KEY)
UNMATCHED_LINES = Table("unmatched_lines", keys=LINE_KEY, sort_by="nonderiv_trans_sk")


def join_lines_to_headers(
    lines: DataFrame, headers: DataFrame, tolerance_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Left join each line to its filing's earliest header received within ``tolerance_micros`` of it.

    This is an as-of join over each filing's distinct timestamps in descending order, which avoids
    a Cartesian product for filings with many lines and many header deliveries.
    """
    join_keys = ["accession_number", "received_at"]
    header_expr = "struct(received_at, issuercik IS NULL AS is_anonymous, issuercik)"
    header_events = headers.groupBy(join_keys).agg(
        F.expr(f"min({header_expr}) AS header")
    )
    header_events = header_events.selectExpr(
        "accession_number", "-unix_micros(received_at) AS moment", "header"
    )
    line_events = (
        lines.select(join_keys)
        .distinct()
        .selectExpr("*", f"{tolerance_micros} - unix_micros(received_at) AS moment")
    )
    timeline = materialize(
        line_events.unionByName(header_events, allowMissingColumns=True)
    )
    matches = (
        with_running_aggregates(
            timeline,
            ["accession_number"],
            "moment",
            MICROS_PER_BLOCK,
            {"header": F.min},
        )
        .filter(
            f"unix_micros(header.received_at) - unix_micros(received_at) <= {tolerance_micros}"
        )
        .selectExpr(
            *join_keys, "header.received_at AS header_received_at", "header.issuercik"
        )
    )
    status_expr = "nvl2(header_received_at, 'matched', 'unmatched') AS status"
    joined = salted_join(
        lines,
        matches,
        join_keys,
        "left",
        find_hot_keys(lines, "accession_number"),
        "nonderiv_trans_sk",
    )
    return joined.selectExpr(*LINE_KEY, status_expr, "header_received_at", "issuercik")


def assemble_filings(store: Store, headers: DataFrame, lines: DataFrame) -> None:
    """Join new lines to their headers, and reprocess the stored lines of any filing with a new header."""
    snapshot = store.snapshot()
    headers, lines = run_concurrently(
        store.spark,
        lambda: store.append(HEADER_ARRIVALS, headers.distinct()),
        lambda: store.append(LINE_ARRIVALS, lines.distinct()),
    )
    if LINE_ARRIVALS in snapshot:
        affected_lines = snapshot.read(
            LINE_ARRIVALS, matching=headers.select("accession_number").distinct()
        )
        lines = materialize(lines.union(affected_lines).distinct())
        headers = store.read(
            HEADER_ARRIVALS, matching=lines.select("accession_number").distinct()
        )
    joined = materialize(join_lines_to_headers(lines, headers))
    run_concurrently(
        store.spark,
        lambda: store.upsert(MATCHED_LINES, joined.filter("status = 'matched'")),
        lambda: store.upsert(
            UNMATCHED_LINES, joined.filter("status = 'unmatched'"), replacing=lines
        ),
    )


def stream_filing_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join incoming lines to their headers, storing lines with no header within a day as unmatched."""
    store = Store(spark, output_dir)
    has_filing = F.isnotnull(null_if_missing("accession_number"))
    headers = pace.read(spark, data_dir, SUBMISSIONS).select(
        "accession_number", "received_at", "issuercik"
    )
    lines = pace.read(spark, data_dir, TRANSACTIONS).select(*LINE_KEY)
    run_streams(
        "filing assembly",
        [headers.filter(has_filing), lines.filter(has_filing)],
        store,
        assemble_filings,
        pace,
    )
    return store.read(MATCHED_LINES).union(store.read(UNMATCHED_LINES))
