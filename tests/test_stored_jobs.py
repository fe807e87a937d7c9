"""Tests for stateful jobs: idempotent replays, failure recovery and out-of-order quarters."""

import os

import pytest

from stakesignal.plans.history import upserts
from stakesignal.plans.history.changes import issuer_name_history
from stakesignal.plans.history.versions import HEADER_VERSIONS, type_filings
from stakesignal.plans.scoring.ledger import RECORD_MEASURES
from stakesignal.plans.scoring.rollup import REMAINDER_COLUMNS
from stakesignal.plans.trends import periods, refresh
from stakesignal.schemas import SUBMISSIONS, TRANSACTIONS
from stakesignal.sources.quarters import compute_quarter_fingerprints
from stakesignal.sources.store import Store
from stakesignal.sources.tables import read_filings, read_table
from tests.support import (
    append_parquet_file,
    assert_matches_definition,
    at,
    header,
    line,
    owner,
    to_sorted_tuples,
    write_tables,
)

SPRING, SUMMER = at(days=100), at(days=200)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        submissions=[
            header("A", "OLD NAME", issuercik=1),
            header("A", "NEW NAME", issuercik=2, received_at=SUMMER),
            header("LATE", issuercik=3, received_at=SPRING),
            header("N/A", received_at=SPRING),
        ],
        reporting_owners=[
            owner("A", "JO"),
            owner("LATE", "SAM"),
            owner("B", "KIM", received_at=SUMMER),
        ],
        nonderiv_trans=[
            line("A", 1, "S", "1", "10"),
            line("A", 1, "S", "1", "20", received_at=SPRING),
            line("LATE", 2, "P", "-5", "5", trans_date="06-JAN-2025"),
            line("B", 3, "P", "5", "5", trans_date="06-JAN-2025"),
            line(None, 4, "S", "1", "1"),
        ],
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_merge_is_idempotent_and_older_quarter_never_overwrites_newer(
    spark, data_dir, output
):
    store = Store(spark, output)
    headers_df = read_table(spark, data_dir, SUBMISSIONS)
    for quarter in ("2025q3", "2025q2", "2025q1", "2025q2"):
        upserts.merge_quarter(store, quarter, {HEADER_VERSIONS: headers_df})
    history_df = type_filings(store.read(upserts.versions_table(HEADER_VERSIONS)))
    assert_matches_definition(history_df, "filing_history_upsert", data_dir)
    assert [
        row.accession_number
        for row in store.read(upserts.rejects_table(HEADER_VERSIONS)).collect()
    ] == ["N/A"]


def test_downstream_jobs_can_read_stored_history(spark, data_root, output):
    sample_dir = str(data_root / "sf0.001")
    upserts.filing_history_upsert(spark, sample_dir, output)
    assert_matches_definition(
        issuer_name_history(spark, output), "issuer_name_history", sample_dir
    )


def test_score_history_resumes_after_failure_and_reruns_single_quarter(
    spark, data_dir, output, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(RuntimeError, match="stopped"):
        periods.backfill_scores(
            Store(spark, output), read_filings(spark, data_dir), quarters_per_commit=1
        )
    (q1_location,) = Store(spark, output).locations(periods.SCORE_HISTORY)
    periods.quarterly_scores(spark, data_dir, output)
    q1_location_after_resume, q3_location = Store(spark, output).locations(
        periods.SCORE_HISTORY
    )
    assert q1_location_after_resume == q1_location

    history_df = periods.quarterly_scores(spark, data_dir, output, rerun=["2025q1"])
    assert_matches_definition(history_df, "quarterly_scores", data_dir)
    locations = Store(spark, output).locations(periods.SCORE_HISTORY)
    assert q3_location in locations and q1_location not in locations


def test_refresh_resumes_and_deletes_stale_record_when_late_header_changes_key(
    spark, data_dir, output, stop_at_commit
):
    stop_at_commit(3)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.incremental_score_refresh(spark, data_dir, output)
    assert Store(spark, output).progress["as_of_quarter"] == "2025q1"
    snapshots_df = refresh.incremental_score_refresh(spark, data_dir, output)
    assert_matches_definition(snapshots_df, "incremental_score_refresh", data_dir)
    companies_df = snapshots_df.filter("person_name = 'Sam'").select(
        "as_of_quarter", "company_name"
    )
    assert to_sorted_tuples(companies_df) == [
        ("2025q1", "Nan"),
        ("2025q2", "Acme Corp"),
        ("2025q3", "Acme Corp"),
    ]
    measures_df = (
        Store(spark, output).read(RECORD_MEASURES).drop(*REMAINDER_COLUMNS.values())
    )
    assert_matches_definition(measures_df, "owner_company_rollup", data_dir)


def test_quarter_change_detection_reads_only_new_files(
    spark, data_dir, output, tmp_path, plans
):
    def get_fingerprints(store: Store) -> dict[str, int]:
        return compute_quarter_fingerprints(
            store, "lines", [read_table(spark, data_dir, TRANSACTIONS)]
        )

    store = Store(spark, output)
    table_dir = tmp_path / "data" / "nonderiv_trans.parquet"
    append_parquet_file(
        tmp_path / "data", "nonderiv_trans", [line("B", 5, "S", "1", "1")]
    )
    initial = get_fingerprints(store)
    plans.clear()
    assert get_fingerprints(store) == initial and not plans

    append_parquet_file(
        tmp_path / "data",
        "nonderiv_trans",
        [line("B", 6, "S", "1", "1", received_at=SPRING)],
    )
    recomputed = get_fingerprints(Store(spark))
    old_file = table_dir / "part-0001.parquet"
    # Corrupt an already processed file, preserving its size and mtime, to verify that it is not read again.
    original_bytes = old_file.read_bytes()
    original_stat = old_file.stat()
    old_file.write_bytes(bytes(len(original_bytes)))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        get_fingerprints(store) == recomputed
        and recomputed["2025q1"] == initial["2025q1"]
        and recomputed["2025q2"] != initial["2025q2"]
    )

    old_file.write_bytes(original_bytes)
    assert get_fingerprints(store) == get_fingerprints(Store(spark)) != recomputed
