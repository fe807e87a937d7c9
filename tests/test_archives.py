"""Tests for reading, validating, scoring and ingesting ZIP archives."""

import io
import re
import zipfile
from collections import Counter, defaultdict

import pytest

from stakesignal.plans.archives import inspection
from stakesignal.plans.archives.scoring import TOP_RECORDS, build_scores_from_archives
from stakesignal.schemas import FILING_TABLES, SUBMISSIONS
from stakesignal.sources.scores_csv import SCORES_CSV
from stakesignal.sources.store import Store
from stakesignal.sources.tables import read_table
from stakesignal.sources.zip_members import ROWS_PER_BATCH
from tests import worked_example
from tests.archive_samples import make_fetch, make_archive_members, read_with_pandas
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    owner,
    to_sorted_tuples,
    write_tables,
    make_zip,
)

HEADER_ONLY_MEMBERS = make_archive_members()
HEADER_LINE = HEADER_ONLY_MEMBERS[SUBMISSIONS.member]


def _with_submissions(content: str | bytes) -> dict:
    return {**HEADER_ONLY_MEMBERS, SUBMISSIONS.member: content}


@pytest.fixture(scope="module")
def sample(data_root):
    data_dir = str(data_root / "sf0.01")
    return data_dir, read_with_pandas(data_dir)


def test_validation_assigns_first_matching_status(spark, tmp_path):
    # These archives are deliberately corrupted.
    corrupted_zip = bytearray(make_zip(HEADER_ONLY_MEMBERS))
    corrupted_zip[50] ^= 0xFF
    path = "raw/2026q1_form345.zip"
    cases = [
        ("bad_name", make_fetch(1, b"", "raw/2026q5_form345.zip")),
        ("bad_name", make_fetch(2, HEADER_ONLY_MEMBERS, "raw/x2026q1_form345.zip")),
        ("unreadable", make_fetch(3, b"<html>busy</html>", path, hour=0)),
        ("unreadable", make_fetch(4, make_zip(HEADER_ONLY_MEMBERS)[:-30])),
        ("missing_member", make_fetch(5, {})),
        (
            "missing_member",
            make_fetch(
                6, {name.lower(): text for name, text in HEADER_ONLY_MEMBERS.items()}
            ),
        ),
        ("malformed", make_fetch(7, bytes(corrupted_zip))),
        (
            "malformed",
            make_fetch(8, _with_submissions(HEADER_LINE.encode() + b"1\t\xe9\tX\n")),
        ),
        ("malformed", make_fetch(9, _with_submissions("\ufeff\r\n"))),
        ("malformed", make_fetch(10, _with_submissions(HEADER_LINE + '1\t"open\tX\n'))),
        ("malformed", make_fetch(11, _with_submissions("accession_number\n1\t\n"))),
        (
            "missing_column",
            make_fetch(12, _with_submissions("accession_number\tissuername\n")),
        ),
        ("repeat", make_fetch(13, HEADER_ONLY_MEMBERS, path, hour=2)),
        ("ok", make_fetch(14, HEADER_ONLY_MEMBERS, path, hour=1)),
        ("repeat", make_fetch(15, HEADER_ONLY_MEMBERS, path, hour=1)),
        ("ok", make_fetch(16, HEADER_ONLY_MEMBERS, "2026q2_form345.zip")),
    ]
    data_dir = write_tables(
        tmp_path / "data", quarter_archives=[row for _, row in cases]
    )
    statuses = inspection.archive_validation(spark, data_dir, str(tmp_path / "out"))
    expected = [(row["archive_id"], status) for status, row in cases]
    assert_same_rows(statuses.select("archive_id", "status"), expected)
    quarantined_df = Store(spark, str(tmp_path / "out")).read(
        inspection.QUARANTINED_ARCHIVES
    )
    assert_same_rows(
        quarantined_df.select("archive_id", "status"),
        [case for case in expected if case[1] != "ok"],
    )
    no_entries_df = inspection.archive_manifest(spark, data_dir).where(
        "member_position = 0"
    )
    assert to_sorted_tuples(no_entries_df.select("archive_id", "member")) == [
        (1, None),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_tsv_scan_handles_dialect_edge_cases(spark, tmp_path):
    long_name = "x" * 200_000
    edge_case_tsv = (
        "\ufeff IssuerName \tEXTRA\tAccession Number\tissuername\tISSUERTRADINGSYMBOL\r\n"
        '"tab\there, ""quote"",\r\nbreak"\t\t001\tsecond\tN/A\r\n'
        "\r\n"
        'back\\slash "mid"\t\t 002 \t\tNONE\n'
        "short\n"
        f'{long_name}\t\t""\t\t"end"'
    )
    multi_batch_tsv = HEADER_LINE + "7\ta\tb\n" * (ROWS_PER_BATCH + 1)
    archives = [
        make_fetch(1, _with_submissions(edge_case_tsv)),
        make_fetch(2, _with_submissions(multi_batch_tsv)),
    ]
    scanned_df = inspection.archive_tsv_scan(
        spark, write_tables(tmp_path, quarter_archives=archives)
    )
    assert_same_rows(
        scanned_df.select("archive_id", "row_position", *SUBMISSIONS.required),
        [
            (1, 1, "001", 'tab\there, "quote",\r\nbreak', None),
            (1, 2, " 002 ", 'back\\slash "mid"', "NONE"),
            (1, 3, None, "short", None),
            (1, 4, None, long_name, "end"),
            *(
                (2, position, "7", "a", "b")
                for position in range(1, ROWS_PER_BATCH + 2)
            ),
        ],
    )


def test_statuses_and_rows_match_pandas_reference(spark, sample):
    data_dir, fetches = sample
    statuses = [
        (row["archive_id"], row["archive_path"], row["quarter"], row["status"])
        for row in fetches
    ]
    assert_same_rows(inspection.archive_validation(spark, data_dir), statuses)
    scanned_df = inspection.archive_tsv_scan(spark, data_dir)
    expected = [
        (fetch["archive_id"], member, position, *map(row.get, scanned_df.columns[3:]))
        for fetch in fetches
        if fetch["status"] == "ok"
        for member, rows in fetch["rows"].items()
        for position, row in enumerate(rows, 1)
    ]
    assert_same_rows(scanned_df, expected)


def test_manifest_lists_every_entry(spark, sample):
    data_dir, fetches = sample
    expected = []
    for fetch in fetches:
        content = io.BytesIO(fetch["zip_bytes"])
        entries = (
            zipfile.ZipFile(content).infolist() if zipfile.is_zipfile(content) else []
        )
        manifest_rows = [
            (position, entry.filename, entry.file_size)
            for position, entry in enumerate(entries, 1)
        ]
        expected += [
            (fetch["archive_id"], fetch["quarter"], *entry)
            for entry in manifest_rows or [(0, None, None)]
        ]
    assert_same_rows(inspection.archive_manifest(spark, data_dir), expected)


def test_inventory_lists_every_header_field(spark, sample):
    data_dir, fetches = sample
    expected = [
        (fetch["archive_id"], fetch["quarter"], member, position, *names)
        for fetch in fetches
        for member, fields in fetch["headers"].items()
        for position, names in enumerate(fields, 1)
    ]
    assert_same_rows(inspection.column_inventory(spark, data_dir), expected)
    spelling_counts = Counter(
        occurrence[1:]
        for occurrence in {(row[0], row[2], *row[4:]) for row in expected}
    )
    assert_same_rows(
        inspection.header_spellings(spark, data_dir),
        [(*key, n) for key, n in spelling_counts.items()],
    )


def test_schema_drift_compares_with_nearest_earlier_quarter(spark, tmp_path):
    extra_column_members = _with_submissions(" Plan Flag \tplan_flag\t" + HEADER_LINE)
    contents = [
        ("2024q1", HEADER_ONLY_MEMBERS),
        ("2024q4", extra_column_members),
        ("2024q4", HEADER_ONLY_MEMBERS),
        ("2025q1", extra_column_members),
        ("2025q2", HEADER_ONLY_MEMBERS),
    ]
    archives = [
        make_fetch(archive_id, content, quarter=quarter)
        for archive_id, (quarter, content) in enumerate(contents)
    ]
    drift = to_sorted_tuples(
        inspection.header_drift(
            spark, write_tables(tmp_path, quarter_archives=archives)
        )
    )
    assert len(drift) == 4 * 13
    assert [(row[0], *row[3:]) for row in drift if row[2] == "plan_flag"] == [
        ("2024q1", 1, 0, None),
        ("2024q4", 2, 1, "added"),
        ("2025q1", 1, 1, "unchanged"),
        ("2025q2", 1, 0, "dropped"),
    ]
    assert {row[5] for row in drift if row[2] != "plan_flag"} == {None, "unchanged"}


def test_archive_scores_match_sql_definition_on_combined_rows(spark, sample, tmp_path):
    data_dir, fetches = sample
    rows_by_table = defaultdict(list)
    for fetch in fetches:
        if (fetch["quarter"], fetch["status"]) == ("2026q1", "ok"):
            for table in FILING_TABLES:
                columns = inspection.SCORING_COLUMNS[table.member]
                for row in fetch["rows"][table.member]:
                    rows_by_table[table.name].append(
                        {name: row.get(name) for name in columns}
                        | {"archive_quarter": "2026q1"}
                    )
    scores = build_scores_from_archives(spark, data_dir)
    assert_matches_definition(
        scores, "capacity_scores", write_tables(tmp_path, **rows_by_table)
    )


def test_scoring_zip_directory_recovers_from_interrupted_commit(
    spark, tmp_path, stop_at_commit
):
    files = {
        "first batch/2026q1_form345.zip": make_zip(
            make_archive_members(worked_example.SUBMISSIONS, worked_example.OWNERS[:4])
        ),
        "second/2026q1_form345.zip": make_zip(
            make_archive_members([], worked_example.OWNERS[4:], worked_example.LINES)
        ),
        "second/2025q4_form345.zip": make_zip(
            make_archive_members(owners=[owner("B1", "OTHER QUARTER")])
        ),
        "failed fetch/2026q1_form345.zip": b"",
        "latest.zip": make_zip(HEADER_ONLY_MEMBERS),
    }
    for name, content in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(content)
    dirs = str(tmp_path / "raw"), str(tmp_path / "out")
    stop_at_commit(1)
    with pytest.raises(RuntimeError, match="stopped"):
        build_scores_from_archives(spark, *dirs)
    assert SCORES_CSV not in Store(spark, dirs[1])

    assert set(to_sorted_tuples(build_scores_from_archives(spark, *dirs))) == set(
        worked_example.EXPECTED_SCORES
    )
    store = Store(spark, dirs[1])
    assert to_sorted_tuples(
        store.read(inspection.QUARANTINED_ARCHIVES).select("status")
    ) == [("bad_name",), ("unreadable",)]
    assert [
        row[1:] for row in to_sorted_tuples(store.read(TOP_RECORDS))
    ] == worked_example.EXPECTED_SCORES
