"""Tests that a quarterly release ingests, publishes and reports changes exactly once, even if interrupted."""

import csv
from dataclasses import replace

import pytest

from stakesignal.current import current_files
from stakesignal.plans.archives.release import (
    ARCHIVE_REPORT,
    quarterly_release,
    release_new_quarters,
)
from stakesignal.rules import DEFAULT_RULES
from stakesignal.schemas import (
    FILING_TABLES,
    MEASURES,
    RECORD_KEY,
    SCORE,
    SCORED_COLUMNS,
    TIER,
    TOTAL,
)
from stakesignal.sources.store import Store
from tests.archive_samples import make_fetch, make_archive_members, read_with_pandas
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    header,
    line,
    owner,
    read_rows,
    to_sorted_tuples,
    write_tables,
    make_zip,
)

# The header for Sam's filing only arrives with the new quarter, which changes Sam's record key.
LANDED_TABLES = {
    "submissions": [header("JO"), header("KIM"), header("LEE")],
    "reporting_owners": [owner(name, name) for name in ("JO", "KIM", "LEE", "SAM")],
    "nonderiv_trans": [
        line(name, 0, "S", "1", f"{size}0")
        for size, name in enumerate(("JO", "KIM", "SAM", "LEE"), 1)
    ],
}
NEW_QUARTER = make_archive_members([header("SAM")], [], [line("JO", 0, "S", "1", "25")])
ARCHIVES = [
    make_fetch(1, NEW_QUARTER),
    make_fetch(2, NEW_QUARTER, quarter="2025q1"),
    make_fetch(3, b"cut short"),
]

EXPECTED_CHANGES = [
    ("Jo", "Acme Corp", "new_activity", 10.0, 34.4, 35.0, 68.1),
    ("Kim", "Acme Corp", "rescored", 20.0, 53.1, 20.0, 34.4),
    ("Lee", "Acme Corp", "unchanged", 40.0, 90.6, 40.0, 90.6),
    ("Sam", "Acme Corp", "added", None, None, 30.0, 56.9),
    ("Sam", "Nan", "removed", 30.0, 71.9, None, None),
]


def drop_detail_columns(changes_df):
    return changes_df.drop("owner_type", "ticker", "previous_tier", TIER)


def read_published_names(output_dir) -> list[str]:
    parts = [
        list(csv.reader(path.read_text(encoding="utf-8").splitlines()))
        for path in current_files(output_dir)
    ]
    assert all(part[0] == list(SCORED_COLUMNS) for part in parts)
    return [row[0] for part in parts for row in part[1:]]


def test_release_is_compared_with_last_published_release(
    spark, tmp_path, stop_at_commit
):
    dirs = [str(tmp_path / name) for name in ("raw", "store", "out")]
    (tmp_path / "raw").mkdir()

    def write_archive(quarter: str, name: str) -> None:
        members = make_archive_members(
            [header(name)], [owner(name, name)], [line(name, 0, "S", "1", quarter[-1])]
        )
        (tmp_path / "raw" / f"{quarter}_form345.zip").write_bytes(make_zip(members))

    def run_release(**options) -> list[tuple]:
        return to_sorted_tuples(
            release_new_quarters(spark, *dirs, **options).select(
                "person_name", "change_type"
            )
        )

    write_archive("2026q1", "JO")
    assert run_release() == [("Jo", "added")]
    write_archive("2026q2", "BIG FUND")
    stop_at_commit(2)
    with pytest.raises(RuntimeError, match="stopped"):
        run_release()
    assert Store(spark, dirs[1]).progress["held_quarters"] == ["2026q1", "2026q2"]
    assert read_published_names(dirs[2]) == ["Jo"]

    assert run_release() == [("Big Fund", "added"), ("Jo", "rescored")]
    report_df = (
        Store(spark, dirs[2]).read(ARCHIVE_REPORT).select("archive_quarter", "status")
    )
    assert to_sorted_tuples(report_df) == [("2026q1", "skipped"), ("2026q2", "ok")]
    entity_penalty_rules = replace(DEFAULT_RULES, entity_adjustment=-90)
    assert run_release(rules=entity_penalty_rules) == [
        ("Big Fund", "rescored"),
        ("Jo", "unchanged"),
    ]
    assert read_published_names(dirs[2]) == ["Jo", "Big Fund"]


def test_release_without_valid_new_archive_reports_no_changes(spark, tmp_path):
    changes_df = quarterly_release(
        spark, write_tables(tmp_path, **LANDED_TABLES, quarter_archives=ARCHIVES[1:])
    )
    assert to_sorted_tuples(changes_df.groupBy("change_type").count()) == [
        ("unchanged", 4)
    ]


def test_sample_release_matches_diff_of_sql_definition_scores(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    rows_by_table = {
        table.name: read_rows(data_dir, table.name) for table in FILING_TABLES
    }
    ingested_quarters = {row["archive_quarter"] for row in rows_by_table["submissions"]}
    for archive in read_with_pandas(data_dir):
        for table in (
            FILING_TABLES
            if archive["status"] == "ok" and archive["quarter"] not in ingested_quarters
            else ()
        ):
            null_ids = dict.fromkeys(["issuercik", "rptownercik", "nonderiv_trans_sk"])
            rows_by_table[table.name] += [
                row | null_ids | {"archive_quarter": "new"}
                for row in archive["rows"][table.member]
            ]
    old_scores, new_scores = (
        {
            tuple(map(row.get, RECORD_KEY)): row
            for row in run_sql_definition("capacity_scores", input_dir).to_pylist()
        }
        for input_dir in (data_dir, write_tables(tmp_path, **rows_by_table))
    )

    def diff_record(before: dict, after: dict) -> tuple:
        conditions = {
            "added": not before,
            "removed": not after,
            "new_activity": any(
                before.get(name) != after.get(name) for name in MEASURES
            ),
            "rescored": before.get(SCORE) != after.get(SCORE),
            "unchanged": True,
        }
        return max(conditions, key=conditions.get), *(
            row.get(name) for row in (before, after) for name in (TOTAL, SCORE, TIER)
        )

    expected = [
        (*key, *diff_record(old_scores.get(key, {}), new_scores.get(key, {})))
        for key in old_scores | new_scores
    ]
    assert {"added", "new_activity", "rescored", "unchanged"} <= {
        row[4] for row in expected
    }
    assert_same_rows(quarterly_release(spark, data_dir), expected)
