"""Incremental history tables, loaded one archive quarter at a time.

A quarter's latest versions are merged into the stored ones without reading those, so the cost of
a merge scales with the size of the quarter. A quarter is reprocessed whenever its input changes. The
affected keys are then upserted into the typed history table, and a run without new input writes
nothing. The three jobs can share one output directory, in which case they also share the merged headers.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.joins import find_hot_keys
from stakesignal.operators.lineage import materialize, scratch_scope
from stakesignal.plans.history.versions import (
    FILING_HISTORY,
    HEADER_VERSIONS,
    LINE_VERSIONS,
    OWNER_HISTORY,
    OWNER_VERSIONS,
    TRADE_HISTORY,
    VersioningSpec,
    type_filings,
    parse_transaction_lines,
    build_owner_history,
    build_trade_history,
)
from stakesignal.session import run_concurrently
from stakesignal.sources.quarters import (
    find_changed_quarters,
    compute_quarter_fingerprints,
)
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import read_table, read_tables


def versions_table(spec: VersioningSpec) -> Table:
    """Return the table of latest raw versions, which later input is merged into."""
    return Table(f"{spec.table.name}_versions", merge=spec.merge, sort_by=spec.keys[0])


def rejects_table(spec: VersioningSpec) -> Table:
    """Return the quarantine table for rows with a missing key. All their columns are retained."""
    return Table(f"{spec.table.name}_rejected", partition_by="archive_quarter")


def merge_quarter(
    store: Store, quarter: str, raw_dfs: dict[VersioningSpec, DataFrame]
) -> None:
    """Merge the rows of one archive quarter. This operation is idempotent."""
    writes = []
    for spec, df in raw_dfs.items():
        df = _filter_by_quarters(df, [quarter])
        writes.append(partial(store.append, versions_table(spec), spec.winners(df)))
        rejected = df.filter(~spec.is_identified())
        writes.append(partial(store.replace, rejects_table(spec), rejected, [quarter]))
    run_concurrently(store.spark, *writes)


def _filter_by_quarters(df: DataFrame, quarters: list[str]) -> DataFrame:
    return df.filter(F.col("archive_quarter").isin(quarters))


def _merge_changed_quarters(
    store: Store,
    raw_dfs: dict[VersioningSpec, DataFrame],
    fingerprints: dict[VersioningSpec, dict],
) -> None:
    """Merge each quarter whose input is new or has changed, with one commit per quarter."""
    pending_quarters, staged_dfs = {}, {}
    for spec, df in raw_dfs.items():
        if not fingerprints[spec] and versions_table(spec) not in store:
            store.append(versions_table(spec), spec.winners(df))
        pending_quarters[spec] = find_changed_quarters(
            fingerprints[spec], _get_merge_progress(store, spec)
        )
        has_multiple_quarters = len(pending_quarters[spec]) > 1
        staged_dfs[spec] = (
            materialize(
                _filter_by_quarters(df, pending_quarters[spec]), "archive_quarter"
            )
            if has_multiple_quarters
            else df
        )
    for quarter in sorted(set().union(*pending_quarters.values())):
        pending_specs = [spec for spec in raw_dfs if quarter in pending_quarters[spec]]
        merge_quarter(
            store, quarter, {spec: staged_dfs[spec] for spec in pending_specs}
        )
        for spec in pending_specs:
            _get_merge_progress(store, spec)[quarter] = fingerprints[spec][quarter]
        store.commit()


def _get_merge_progress(store: Store, spec: VersioningSpec) -> dict[str, int]:
    return store.progress.setdefault(f"{spec.table.name}_merged", {})


def _get_affected_versions(
    store: Store, keys_by_spec: dict[VersioningSpec, DataFrame]
) -> list[DataFrame]:
    """Return the latest versions of the changed keys.

    For owners and lines, also include rows whose header changed, and return the matching headers too.
    """
    (spec, changed_keys), *_ = keys_by_spec.items()
    table = versions_table(spec)
    if spec is HEADER_VERSIONS:
        return [store.read(table, matching=changed_keys)]
    keys_with_changed_header = store.read(
        table, matching=keys_by_spec[HEADER_VERSIONS]
    ).select(*spec.keys)
    latest_versions = materialize(
        store.read(
            table, matching=changed_keys.union(keys_with_changed_header).distinct()
        )
    )
    filing_keys = latest_versions.select("accession_number").distinct()
    return [
        latest_versions,
        store.read(versions_table(HEADER_VERSIONS), matching=filing_keys),
    ]


def _update_history(
    store: Store,
    data_dir: str,
    history_table: Table,
    specs: list[VersioningSpec],
    build_history: Callable[..., DataFrame],
) -> DataFrame:
    """Merge pending quarters, then transform unapplied versions with ``build_history`` and upsert the result."""
    raw_dfs = dict(
        zip(specs, read_tables(store.spark, data_dir, *(spec.table for spec in specs)))
    )
    fingerprints = {
        spec: compute_quarter_fingerprints(store, spec.table.name, [df])
        for spec, df in raw_dfs.items()
    }
    progress_keys = {
        spec: f"{spec.table.name}_in_{history_table.name}" for spec in specs
    }

    def find_unapplied_quarters(spec: VersioningSpec) -> list[str]:
        return find_changed_quarters(
            _get_merge_progress(store, spec),
            store.progress.get(progress_keys[spec], {}),
        )

    # The keys affected by an earlier run's merge can only be recovered if its input is unchanged.
    is_incremental = all(
        set(find_unapplied_quarters(s)).isdisjoint(
            find_changed_quarters(_get_merge_progress(store, s), fingerprints[s])
        )
        for s in specs
    )
    with scratch_scope(store.spark):
        _merge_changed_quarters(store, raw_dfs, fingerprints)
        if history_table not in store or not is_incremental:
            latest_versions = [store.read(versions_table(spec)) for spec in specs]
        elif any(map(find_unapplied_quarters, specs)):
            keys_by_spec = {
                s: _filter_by_quarters(df, find_unapplied_quarters(s))
                .select(*s.keys)
                .distinct()
                for s, df in raw_dfs.items()
            }
            latest_versions = _get_affected_versions(store, keys_by_spec)
        else:
            return store.read(history_table)
        store.upsert(history_table, build_history(*latest_versions))
        store.commit(
            **{
                progress_keys[spec]: dict(_get_merge_progress(store, spec))
                for spec in specs
            }
        )
    return store.read(history_table)


def filing_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected headers, keeping one current, typed row per filing."""
    return _update_history(
        Store(spark, output_dir),
        data_dir,
        FILING_HISTORY,
        [HEADER_VERSIONS],
        type_filings,
    )


def owner_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert owners, keeping one current, classified row per filing and owner id."""

    def build_history(owners: DataFrame, headers: DataFrame) -> DataFrame:
        return build_owner_history(owners, type_filings(headers))

    return _update_history(
        Store(spark, output_dir),
        data_dir,
        OWNER_HISTORY,
        [OWNER_VERSIONS, HEADER_VERSIONS],
        build_history,
    )


def trade_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected transaction lines, keeping one current row per line with its value."""

    def build_history(lines: DataFrame, headers: DataFrame) -> DataFrame:
        hot_filing_keys = find_hot_keys(
            read_table(spark, data_dir, LINE_VERSIONS.table), "accession_number"
        )
        return build_trade_history(
            parse_transaction_lines(lines), type_filings(headers), hot_filing_keys
        )

    trades = _update_history(
        Store(spark, output_dir),
        data_dir,
        TRADE_HISTORY,
        [LINE_VERSIONS, HEADER_VERSIONS],
        build_history,
    )
    # The signed share change is stored for the position-tracking jobs.
    return trades.drop("share_change")
