"""Deduplication of redelivered, often corrected, rows to their current version.

The most recently received row is kept, with ties broken by the greatest column values. Taking a
maximum is order-independent and idempotent, so versions can be merged at any stage: within a task
before the shuffle, quarter by quarter in a store, or batch by batch in a stream.
"""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.dates import parse_date
from stakesignal.functions.numbers import parse_number
from stakesignal.functions.text import null_if_missing, upper_code, zip5
from stakesignal.operators.joins import (
    bloom_join,
    find_hot_keys,
    salted_join,
    skew_join,
)
from stakesignal.operators.lineage import materialize
from stakesignal.plans.scoring.cleaning import (
    classify_owners,
    with_issuer_names,
    with_transaction_values,
)
from stakesignal.schemas import (
    LANDING_COLUMNS,
    OWNERS,
    SUBMISSIONS,
    TRANSACTIONS,
    InputTable,
)
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import landed_table, read_table


@dataclass(frozen=True)
class VersioningSpec:
    """A filing table and the key columns used to deduplicate its rows."""

    table: InputTable
    keys: tuple[str, ...]

    def is_identified(self) -> Column:
        """Return a predicate for rows that have non-null keys and an accession number."""
        has_keys = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in self.keys))
        return F.isnotnull(null_if_missing("accession_number")) & has_keys

    def winners(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest raw row per key, with ``first_received_at`` taken across all its versions."""
        valid_rows = raw_df.filter(self.is_identified())
        return self.merge(
            valid_rows.selectExpr("*", "received_at AS first_received_at")
        )

    def winners_of_table(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate like ``winners``, optimized for a table that is cheap to rescan.

        Most keys occur once and need no deduplication, so the keys are counted first and only
        potential duplicates are shuffled and compared.
        """
        valid_rows = raw_df.filter(self.is_identified())
        duplicate_keys = materialize(
            valid_rows.groupBy(*self.keys).count().filter("count > 1").drop("count")
        )
        deduplicated = self.winners(bloom_join(valid_rows, duplicate_keys, self.keys))
        unique_rows = bloom_join(valid_rows, duplicate_keys, self.keys, "left_anti")
        return (
            unique_rows.withColumn("first_received_at", F.col("received_at"))
            .select(deduplicated.columns)
            .union(deduplicated)
        )

    def merge(self, versions: DataFrame) -> DataFrame:
        """Merge the deduplicated rows of several batches, keeping the latest version per key."""
        # Drop remarks: they are long, would only be the final tie-breaker, and no job uses them.
        excluded_columns = (*self.keys, *LANDING_COLUMNS, "remarks")
        value_columns = [
            name for name in self.table.schema.names if name not in excluded_columns
        ]
        merged = versions.groupBy(*self.keys).agg(
            F.expr(f"max(struct(received_at, {', '.join(value_columns)})) AS winner"),
            F.expr("min(first_received_at) AS first_received_at"),
        )
        return merged.selectExpr(*self.keys, "winner.*", "first_received_at")


HEADER_VERSIONS = VersioningSpec(SUBMISSIONS, ("accession_number",))
OWNER_VERSIONS = VersioningSpec(OWNERS, ("accession_number", "rptownercik"))
LINE_VERSIONS = VersioningSpec(TRANSACTIONS, ("nonderiv_trans_sk",))

FILING_HISTORY = Table("filing_history", keys=HEADER_VERSIONS.keys)
OWNER_HISTORY = Table("owner_history", keys=OWNER_VERSIONS.keys)
TRADE_HISTORY = Table("trade_history", keys=LINE_VERSIONS.keys)


def type_filings(headers: DataFrame) -> DataFrame:
    """Build the filing history from deduplicated headers, with parsed dates and display names."""
    return with_issuer_names(headers).select(
        "accession_number",
        parse_date("filing_date").alias("filed_on"),
        parse_date("date_of_orig_sub").alias("original_on"),
        null_if_missing("document_type").alias("document_type"),
        "issuercik",
        "company_name",
        "ticker",
        "first_received_at",
        F.expr("received_at AS last_received_at"),
    )


def build_owner_history(owner_rows: DataFrame, filings: DataFrame) -> DataFrame:
    """Classify deduplicated owner rows and add the issuer and date of their filing."""
    owner_columns = ["person_name", "owner_type", "role_score", "is_director"]
    owners = classify_owners(owner_rows).select(
        *OWNER_VERSIONS.keys,
        *owner_columns,
        upper_code("rptowner_state").alias("owner_state"),
        zip5("rptowner_zipcode").alias("zip5"),
    )
    headers = filings.select("accession_number", "issuercik", "filed_on")
    return skew_join(owners, headers, ["accession_number"], "left").select(
        *OWNER_VERSIONS.keys,
        "issuercik",
        "filed_on",
        *owner_columns,
        "owner_state",
        "zip5",
    )


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse deduplicated transaction lines and compute their values.

    ``share_change`` is signed, and null without a valid acquired/disposed code.
    """
    return with_transaction_values(lines).select(
        "nonderiv_trans_sk",
        "accession_number",
        parse_date("trans_date").alias("trade_date"),
        upper_code("security_title").alias("security_title"),
        upper_code("direct_indirect_ownership").alias("ownership_form"),
        "transaction_type",
        "shares",
        "price",
        "transaction_value",
        parse_number("shrs_ownd_folwng_trans").alias("shares_after"),
        "first_received_at",
        F.expr(
            "CASE trans_acquired_disp_cd WHEN 'A' THEN shares WHEN 'D' THEN 0 - shares END AS share_change"
        ),
    )


def build_trade_history(
    lines: DataFrame, filings: DataFrame, hot_filing_keys: Sequence[str] = ()
) -> DataFrame:
    """Join parsed transaction lines to their filings to add the issuer."""
    line_key, join_key, *value_columns = lines.columns
    trades = salted_join(
        lines,
        filings.select(join_key, "issuercik"),
        [join_key],
        "left",
        hot_filing_keys,
        salt_by=line_key,
    )
    return trades.select(line_key, join_key, "issuercik", *value_columns)


class History:
    """Lazy access to the current filings, owners and trades of a data directory.

    The tables are computed from the raw data, unless the directory is the output of the history
    jobs, in which case the stored tables are read.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._store = Store(spark, data_dir)
        self._read = cache(partial(read_table, spark, data_dir))

    @cached_property
    def filings(self) -> DataFrame:
        if self._lies_ready(FILING_HISTORY):
            return self._store.read(FILING_HISTORY)
        return type_filings(self._winners(HEADER_VERSIONS))

    @cached_property
    def owners(self) -> DataFrame:
        if self._lies_ready(OWNER_HISTORY):
            return self._store.read(OWNER_HISTORY)
        return build_owner_history(self._winners(OWNER_VERSIONS), self.filings)

    @cached_property
    def trades(self) -> DataFrame:
        if self._lies_ready(TRADE_HISTORY):
            return self._store.read(TRADE_HISTORY)
        return build_trade_history(
            self.lines,
            self.filings,
            find_hot_keys(self._read(TRANSACTIONS), "accession_number"),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Trades without the issuer column, for jobs that aggregate by filing first."""
        if self._lies_ready(TRADE_HISTORY):
            return self.trades.drop("issuercik")
        return parse_transaction_lines(self._winners(LINE_VERSIONS))

    def reusing(self, **materialized_dfs: DataFrame) -> "History":
        """Return a copy that uses the given materialized ``filings`` or ``lines``.

        Owners and trades that are first accessed on the copy are built from them, which avoids
        deduplicating the raw rows again.
        """
        history = copy(self)
        vars(history).update(materialized_dfs)
        return history

    def _lies_ready(self, history_table: Table) -> bool:
        """Return whether the history table can be read directly from the store.

        Raw tables in the same store may be newer than the history, so they take precedence.
        """
        return (
            history_table in self._store
            and landed_table(SUBMISSIONS) not in self._store
        )

    def _winners(self, spec: VersioningSpec) -> DataFrame:
        return spec.winners_of_table(self._read(spec.table))
