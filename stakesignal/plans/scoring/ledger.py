"""Incrementally maintain record measures, at a cost proportional to the incoming raw rows.

Rows arrive in *steps*, such as quarters or micro-batches, whose labels sort in arrival order. The
store persists each step's per-filing summaries. For every filing affected by a step, its links are
computed both before and after the step, and a *ledger* retracts the old links from their records
and adds the new ones. This is how a late-arriving header moves an owner's value from the unknown
company to the correct one.

Sums and counts can be retracted by subtraction, but a maximum can't. The ledger therefore counts links
per role score, and per largest value while a filing is missing its header or its lines. Once both
have arrived, the link stays in its record and its largest value can only increase.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stakesignal.functions import classify, money
from stakesignal.operators.lineage import materialize
from stakesignal.plans.scoring import rollup
from stakesignal.schemas import MEASURES, RECORD_KEY, RECORD_NAMES
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import Filings

_LEDGER_KEY = ("step", *RECORD_NAMES, "band", "role_score", "provisional_largest")
_SNAPSHOT_KEY = ("step", "sign")


def _sums(*counts: str, amounts: Sequence[str] = ()) -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in counts),
        *(money.total(name).alias(name) for name in amounts),
    ]


def _aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    sums = _sums(
        "links", "filing_count", "transaction_count", amounts=list(rollup.SUM_MEASURES)
    )
    return entries.groupBy(*_LEDGER_KEY).agg(
        *sums, F.expr("max(settled_largest) AS settled_largest")
    )


class LedgerTables(NamedTuple):
    """Table definitions for the three filing summaries and the ledger."""

    summaries: tuple[Table, ...]
    ledger: Table


_SUMMARY_TABLE_NAMES = ("issuer_summaries", "owner_summaries", "line_summaries")

# Micro-batches are append-only and read just the buckets of the affected filings and companies.
BATCH_LEDGER_TABLES = LedgerTables(
    tuple(Table(name, bucket_by="filing") for name in _SUMMARY_TABLE_NAMES),
    Table("record_ledger", merge=_aggregate_ledger_entries, bucket_by="company_name"),
)
# A quarter's partition is overwritten when more of its rows arrive.
QUARTER_LEDGER_TABLES = LedgerTables(
    tuple(Table(name, "step") for name in _SUMMARY_TABLE_NAMES),
    Table("record_ledger", "step", _aggregate_ledger_entries),
)
RECORD_MEASURES = Table("record_measures", keys=RECORD_KEY)


def summarize_filings(new_filings: Filings) -> Filings:
    """Build per-filing summaries from raw rows that have a ``step`` column.

    Headers and owners rarely repeat within a step, so each row is treated as its own summary to avoid a shuffle.
    """
    issuers, owners, _ = rollup.clean_filings(new_filings, ["step"])
    return Filings(
        issuers.selectExpr("*", "1L AS header_rows"),
        owners.selectExpr("* EXCEPT (role_score)", "1L AS owner_rows", "role_score"),
        rollup.summarize_lines(new_filings.transactions, ["step"]),
    )


def build_ledger_entries(
    prior_store: Store,
    tables: LedgerTables,
    new_summaries: Iterable[DataFrame],
    start_step: str,
) -> DataFrame:
    """Build the ledger entries for ``start_step`` and later steps from their stored summaries.

    Only the summaries of earlier steps are read from ``prior_store``, the store as it was before this update.
    """
    summaries = list(new_summaries)
    filing_steps = reduce(
        DataFrame.union, (df.select("filing", "step") for df in summaries)
    )
    affected_filings = (
        filing_steps.repartition("filing")
        .groupBy("filing")
        .agg(F.collect_set("step").alias("steps"))
    )
    if tables.ledger in prior_store:
        filing_keys = materialize(filing_steps.select("filing").distinct())
        prior_summaries = (
            prior_store.read(table, matching=filing_keys).filter(
                F.col("step") < start_step
            )
            for table in tables.summaries
        )
        summaries = [
            df.unionByName(prior_df)
            for df, prior_df in zip(
                summaries, rollup.materialize_filings(Filings(*prior_summaries))
            )
        ]
    is_complete = "header_rows > 0 AND line_count > 0"
    return (
        rollup.link_tables(
            Filings(*summaries),
            _SNAPSHOT_KEY,
            _build_signed_snapshots,
            affected_filings,
        )
        .withColumn(
            "provisional_largest", F.expr(f"IF({is_complete}, NULL, largest_value)")
        )
        .groupBy(*_LEDGER_KEY)
        .agg(
            F.expr("sum(sign) AS links"),
            F.expr("sum(IF(filing = '', 0, sign)) AS filing_count"),
            F.expr("sum(sign * copies * coded_count) AS transaction_count"),
            *(
                money.total(name, times="sign * copies").alias(name)
                for name in rollup.SUM_MEASURES
            ),
            F.expr(f"max(IF({is_complete}, largest_value, NULL)) AS settled_largest"),
        )
    )


def _build_signed_snapshots(known: Filings) -> Filings:
    """Return summary snapshots before (``sign`` -1) and after (``sign`` 1) each of a filing's ``steps``."""

    def group_by_snapshot(df: DataFrame, *extra_keys: str) -> GroupedData:
        sign = F.expr("explode(IF(arrived < step, array(-1L, 1L), array(1L)))")
        return (
            _explode_steps(df)
            .withColumn("sign", sign)
            .groupBy(*_SNAPSHOT_KEY, "filing", *extra_keys)
        )

    issuers, owners, lines = known
    line_sums = _sums(
        "line_count", "coded_count", "valued_count", amounts=list(rollup.SUM_MEASURES)
    )
    return Filings(
        group_by_snapshot(issuers, "company_name", "ticker").agg(*_sums("header_rows")),
        group_by_snapshot(owners, "person_name").agg(
            *_sums("owner_rows"), F.expr("max(role_score) AS role_score")
        ),
        group_by_snapshot(lines, "band").agg(
            *line_sums, F.expr("max(largest_value) AS largest_value")
        ),
    )


def read_affected_entries(
    store: Store, tables: LedgerTables, entries: DataFrame
) -> DataFrame:
    """Read the stored ledger entries for the records affected by ``entries``."""
    return store.read(tables.ledger, matching=entries.select(*RECORD_NAMES).distinct())


def recompute_affected_records(
    entries: DataFrame, prior_entries: DataFrame | None = None
) -> DataFrame:
    """Recompute the measures of affected records as of each ``step``, including any ``prior_entries`` for them.

    ``vanished`` flags records with no remaining links. The entries are shuffled once, by record.
    """
    ledger = entries.selectExpr("*", "step AS due")
    if prior_entries is not None:
        ledger = ledger.unionByName(prior_entries, allowMissingColumns=True)
    ledger = ledger.withColumn(
        "steps", F.collect_set("due").over(Window.partitionBy(*RECORD_NAMES))
    )
    largest_sql = "greatest(settled_largest, IF(links > 0, provisional_largest, NULL))"
    return (
        _aggregate_ledger_entries(_explode_steps(ledger))
        .groupBy("step", *RECORD_NAMES, "band")
        .agg(
            *_sums(
                "filing_count", "transaction_count", amounts=list(rollup.SUM_MEASURES)
            ),
            F.expr(
                f"round(max({largest_sql}), {money.DECIMALS}) AS max_transaction_value"
            ),
            F.expr("max(IF(links > 0, role_score, NULL)) AS role_score"),
            F.expr("sum(links) = 0 AS vanished"),
        )
        .transform(
            money.rounded,
            ["step", *RECORD_NAMES],
            *rollup.SUM_MEASURES,
            rests=rollup.REMAINDER_COLUMNS,
        )
        .withColumn("owner_type", classify.owner_type("person_name"))
        .select(
            "step",
            *RECORD_KEY,
            *MEASURES,
            *rollup.REMAINDER_COLUMNS.values(),
            "vanished",
        )
    )


def apply_revisions(store: Store, revised: DataFrame) -> None:
    """Upsert one step's revised records into the stored measures, and delete those flagged ``vanished``."""
    store.upsert(RECORD_MEASURES, revised.drop("step"), delete_flag="vanished")


def _explode_steps(df: DataFrame) -> DataFrame:
    """Explode ``steps`` into one row per ``step`` at or after the row's original step, renamed to ``arrived``."""
    return (
        df.withColumnRenamed("step", "arrived")
        .withColumn("step", F.explode("steps"))
        .filter("arrived <= step")
    )
