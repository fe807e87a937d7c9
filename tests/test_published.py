"""Tests for serving the dashboard from only the scores CSV and for locating that CSV without Spark."""

import csv
import gzip
import io
import subprocess
import sys
from pathlib import Path

import pytest

import stakesignal
from stakesignal import current
from stakesignal.plans.screening.dashboard import DISPLAY_COLUMNS, PROFILE_AMOUNTS
from stakesignal.plans.screening.published import (
    PANEL_TABLES,
    PublishedScores,
    flatten_panels,
    serve_dashboard,
)
from stakesignal.plans.screening.screen import Screen
from stakesignal.rules import TIERS
from stakesignal.schemas import SCORE, SCORED_COLUMNS, SCORES_SCHEMA
from stakesignal.sources.scores_csv import (
    SCORES_CSV,
    MalformedScoresError,
    sort_by_score,
    load_scores_csv,
)
from stakesignal.sources.store import Store, publish
from stakesignal.sources.tables import MissingColumnError
from tests import worked_example
from tests.support import make_df, to_sorted_tuples

TIER_1, TIER_2, _, TIER_4 = (tier.label for tier in TIERS)


def make_score_record(name: str, score: float, tier: str, **overrides) -> dict:
    defaults = dict(zip(SCORED_COLUMNS, worked_example.EXPECTED_SCORES[0]))
    return defaults | {
        "person_name": name,
        SCORE: score,
        "capacity_tier": tier,
        **overrides,
    }


RECORDS = [
    make_score_record(
        "None", 90.0, TIER_1, ticker="B", total_reported_transaction_value=2.5
    ),
    make_score_record(
        'Two\r\nLines, "Quoted"\n', 70.0, TIER_2, why_surfaced='ends "quoted"\r\n'
    ),
    make_score_record("None", 70.0, TIER_2, ticker="A"),
    make_score_record("Big Fund", 10.0, TIER_4, owner_type="Entity"),
]


def write_csv(
    path: Path,
    rows: list[dict],
    columns=SCORED_COLUMNS,
    line_end: str = "\n",
    encoding="utf-8",
) -> str:
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [columns, *(map(row.get, columns) for row in rows)]
        )
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_all_panels_are_built_from_single_csv(spark, tmp_path, line_end):
    path = write_csv(tmp_path / "scores.csv", RECORDS, line_end=line_end)
    output_dir = str(tmp_path / "out")
    panels = serve_dashboard(
        spark,
        path,
        Screen(),
        Screen(["Entity"], min_score=0, search_name="FUND"),
        output_dir,
    )
    plain_label, multiline_label = (
        f"{row['person_name']} — Acme Corp" for row in RECORDS[:2]
    )
    expected = {
        "owner_type": [("Entity", None, None), ("Individual", "selected", None)],
        "capacity_tier": [
            (tier, "selected", None) for tier in (TIER_1, TIER_2, TIER_4)
        ],
        "summary": zip(
            ["Records", "Unique Owners", "Companies", "Top Score"],
            ["3", "2", "1", "90.0"],
            [None] * 4,
        ),
        "ranked": [
            (plain_label, "B", 90.0),
            (plain_label, "A", 70.0),
            (multiline_label, "ACME", 70.0),
        ],
        "search": [("Big Fund — Acme Corp", "ACME", 10.0)],
        "profile": [(plain_label, "$2", 90.0), (multiline_label, "$1,050,000", 70.0)],
    }
    expected_rows = [
        (panel, position, *row)
        for panel, rows in expected.items()
        for position, row in enumerate(rows, 1)
    ]
    assert to_sorted_tuples(flatten_panels(panels)) == to_sorted_tuples(expected_rows)
    assert panels.ranked.columns == ["list_position", *DISPLAY_COLUMNS]
    assert set(PROFILE_AMOUNTS) < set(panels.profiles.columns)
    assert Store(spark, output_dir).table_names() == sorted(
        table.name for table in PANEL_TABLES
    )


def test_loaded_scores_serve_multiple_screens_without_rereading_csv(spark, tmp_path):
    scores = PublishedScores(spark, write_csv(tmp_path / "scores.csv", RECORDS))
    write_csv(tmp_path / "scores.csv", [])
    counts = [
        scores.summary(Screen(min_score=min_score)).first().record_count
        for min_score in (0, 80, 95)
    ]
    assert counts == [3, 1, 0]
    empty_dashboard_df = flatten_panels(
        serve_dashboard(spark, str(tmp_path / "scores.csv"))
    )
    assert [
        row.detail for row in empty_dashboard_df.orderBy("list_position").collect()
    ] == ["0", "0", "0", "N/A"]


def test_loads_part_files_with_mixed_line_endings_columns_and_compression(
    spark, tmp_path
):
    write_csv(tmp_path / "a.txt", RECORDS[:1], ["note", *reversed(SCORED_COLUMNS)])
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress((tmp_path / "a.txt").read_bytes())
    )
    write_csv(tmp_path / "b.csv", RECORDS[1:], line_end="\r\n", encoding="utf-8-sig")
    scores_df = load_scores_csv(spark, str(tmp_path))
    assert scores_df.schema == SCORES_SCHEMA and to_sorted_tuples(
        scores_df
    ) == to_sorted_tuples(row.values() for row in RECORDS)


def test_error_identifies_missing_csv_or_column(spark, tmp_path):
    for path in (tmp_path, tmp_path / "scores.csv"):
        with pytest.raises(FileNotFoundError, match=f"no scored CSV at {path}"):
            serve_dashboard(spark, str(path))
    with pytest.raises(
        MissingColumnError, match="scores.csv lacks the column.* why_surfaced"
    ):
        serve_dashboard(
            spark, write_csv(tmp_path / "scores.csv", RECORDS, SCORED_COLUMNS[:-1])
        )


@pytest.mark.parametrize(
    ("column", "text"),
    [("role_pct", "9x"), (SCORE, "NaN"), ("gift_value", ""), ("filing_count", "1.5")],
)
def test_malformed_number_is_reported_even_when_not_displayed(
    spark, tmp_path, column, text
):
    # Inject the malformed value into a record that the default screen filters out.
    path = write_csv(
        tmp_path / "scores.csv", [*RECORDS[:3], RECORDS[3] | {column: text}]
    )
    with pytest.raises(
        MalformedScoresError,
        match=f'{column} is no number: "{text}" .* Big Fund .*scores.csv',
    ):
        serve_dashboard(spark, path, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_truncated_file_is_rejected(spark, tmp_path):
    path = Path(write_csv(tmp_path / "scores.csv", RECORDS))
    path.write_bytes(path.read_bytes().rpartition(b",Tier 4")[0])
    with pytest.raises(MalformedScoresError, match="number of fields .* Big Fund"):
        load_scores_csv(spark, str(path))


def test_current_csv_is_read_in_order_using_only_standard_library(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        current.main([str(tmp_path)]) == 2
        and "nothing has been published" in capsys.readouterr().err
    )
    scores_df = make_df(spark, [row.values() for row in RECORDS], SCORES_SCHEMA.toDDL())
    publish(scores_df.limit(1), SCORES_CSV, str(tmp_path))
    publish(sort_by_score(scores_df), SCORES_CSV, str(tmp_path))
    Store(spark, str(tmp_path)).replace(SCORES_CSV, scores_df.limit(0))
    assert len(current.current_files(tmp_path)) > 1

    stdlib_only_cmd = [
        sys.executable,
        "-S",
        "-m",
        "stakesignal.current",
        tmp_path,
        "--join",
    ]
    merged_csv = subprocess.check_output(
        stdlib_only_cmd, cwd=Path(stakesignal.__file__).parents[1]
    ).decode()
    names = [
        row["person_name"]
        for row in csv.DictReader(io.StringIO(merged_csv, newline=""))
    ]
    assert names == ["None", "None", RECORDS[1]["person_name"], "Big Fund"]
