"""Tests for screening a stored scores table and for reading and writing it as CSV."""

import csv
import re
from pathlib import Path

import pytest

from stakesignal.plans.scoring.scores import SCORES
from stakesignal.plans.screening import dashboard, saved
from stakesignal.plans.screening.screen import BadPatternError, Screen, apply_screen
from stakesignal.rules import TIERS
from stakesignal.schemas import SAVED_SCREENS, SCORED_COLUMNS, SCORES_SCHEMA
from stakesignal.sources.scores_csv import EXPORT_CSV, SCORES_CSV, read_scores_csv
from stakesignal.sources.store import Store, publish
from tests import worked_example
from tests.support import get_final_plan, make_df, to_sorted_tuples, write_tables

# Synthetic names covering CSV edge cases such as null markers, quoting, escaping, newlines and Unicode.
EDGE_CASE_NAMES = [
    "None",
    "Nan",
    "null",
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nline",
    "lone\rreturn",
    "ends\n",
    "#hash",
    "Éla 胺 𐐨",
    "\ufeffmark",
    " ",
]


@pytest.fixture(scope="module")
def scores(spark):
    return make_df(spark, worked_example.EXPECTED_SCORES, SCORES_SCHEMA.toDDL())


def _read_csv_rows(directory: str) -> list[list[str]]:
    """Read data rows from CSV part files in filename order, using a parser independent of Spark."""
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            columns, *data_rows = csv.reader(file)
        assert tuple(columns) == SCORED_COLUMNS
        rows += data_rows
    return rows


@pytest.mark.parametrize(
    ("screen", "kept"),
    [
        (Screen(), {"O'Hara Jo", "Lee Sam"}),
        (Screen(min_score=74.6), {"O'Hara Jo", "Lee Sam"}),
        (Screen(owner_types=[]), set()),
        (Screen(tiers=[]), set()),
        (Screen(["Entity", None], [TIERS[3].label], 0), {"Agnew Kim"}),
        (Screen(min_score=0, search_name="^NAN$", search_company=""), {"Nan"}),
        (
            Screen(min_score=0, search_company="beta.works", search_ticker="t"),
            {"Lee Sam"},
        ),
        (Screen(min_score=0, search_company="beta.works", literal=True), set()),
        (Screen(["Entity"], search_name="l.p.", literal=True), {"North Capital L.P."}),
    ],
)
def test_screen_filters_records(scores, screen, kept):
    assert {row.person_name for row in apply_screen(scores, screen).collect()} == kept


def test_screen_defaults_to_entities_when_there_are_no_individuals(scores):
    entities_df = scores.filter("owner_type = 'Entity'")
    assert [row.person_name for row in apply_screen(entities_df).collect()] == [
        "North Capital L.P."
    ]
    assert all(
        row.selected_by_default for row in dashboard.list_facets(entities_df).collect()
    )


def test_invalid_pattern_raises_error(scores):
    with pytest.raises(BadPatternError, match=r"\[a-"):
        apply_screen(scores, Screen(search_company="[a-"))


def test_empty_screen_has_summary_but_no_ranked_rows(scores):
    empty_df = apply_screen(scores, Screen(min_score=100))
    assert to_sorted_tuples(dashboard.summarize_screen(empty_df)) == [
        (0, 0, 0, None, "0", "0", "0", "N/A")
    ]
    assert dashboard.build_ranked_list(empty_df).isEmpty()


def test_duplicate_label_resolves_to_highest_scoring_record(spark):
    top_row, second_row = worked_example.EXPECTED_SCORES[:2]
    same_label_row = (*top_row[:3], "AAA", *second_row[4:])
    screened_df = make_df(
        spark, [same_label_row, top_row, second_row], SCORES_SCHEMA.toDDL()
    )
    (profile,) = dashboard.find_profile(screened_df, "O'Hara Jo — Acme Corp").collect()
    assert (profile.ticker, profile.total_text) == ("ACME", "$1,050,000")
    assert dashboard.find_profile(screened_df, "Nobody — Acme Corp").isEmpty()


def test_edge_case_strings_round_trip_through_publish_and_export(spark, tmp_path):
    top_row = worked_example.EXPECTED_SCORES[0]
    scores_df = make_df(
        spark,
        [(name, top_row[1], name, *top_row[3:]) for name in EDGE_CASE_NAMES],
        SCORES_SCHEMA.toDDL(),
    )
    publish(scores_df, SCORES_CSV, str(tmp_path))
    assert to_sorted_tuples(
        dashboard.export_screen(spark, str(tmp_path), Screen(), str(tmp_path))
    ) == to_sorted_tuples(scores_df)

    (location,) = Store(spark, str(tmp_path)).locations(EXPORT_CSV)
    assert [row[0] for row in _read_csv_rows(location)] == sorted(EDGE_CASE_NAMES)
    assert to_sorted_tuples(read_scores_csv(spark, location)) == to_sorted_tuples(
        scores_df
    )


def test_empty_screen_exports_header_only(spark, scores, tmp_path):
    publish(scores, SCORES_CSV, str(tmp_path))
    assert dashboard.export_screen(
        spark, str(tmp_path), Screen(tiers=[]), str(tmp_path)
    ).isEmpty()
    (location,) = Store(spark, str(tmp_path)).locations(EXPORT_CSV)
    assert (
        len(list(Path(location).glob("*.csv"))) == 1 and _read_csv_rows(location) == []
    )


def test_saved_screens_run_in_batches_and_continue_after_invalid_pattern(
    spark, scores, monkeypatch
):
    monkeypatch.setattr(saved, "SCREENS_PER_SCAN", 2)
    screens = [
        (1, None, None, None, "(", None, None),
        (2, *[None] * 6),
        (3, [], None, 0, "", "", ""),
    ]
    summaries_df = saved.summarize_screens(
        scores, make_df(spark, screens, SAVED_SCREENS.schema.toDDL())
    )
    assert to_sorted_tuples(summaries_df) == [
        (1, "bad_pattern", *[None] * 4),
        (2, "ok", 2, 2, 2, 98.9),
        (3, "ok", 0, 0, 0, None),
    ]


def test_saved_screen_exports_are_partitioned_by_screen_id(spark, tmp_path):
    screens = [
        {"screen_id": 1},
        {"screen_id": 2, "owner_types": ["Entity"], "min_score": 0},
    ]
    data_dir = write_tables(
        tmp_path / "data", **worked_example.TABLES, saved_screens=screens
    )
    saved.saved_screen_top_hits(spark, data_dir, str(tmp_path / "out"))
    locations = Store(spark, str(tmp_path / "out")).locations(saved.SCREEN_HITS)
    assert {
        Path(location).name: [row[0] for row in _read_csv_rows(location)]
        for location in locations
    } == {
        "screen_id=1": ["O'Hara Jo", "Lee Sam"],
        "screen_id=2": ["North Capital L.P.", "Agnew Kim"],
    }


def test_csv_reader_accepts_crlf_and_rejects_malformed_rows(spark, tmp_path):
    top_row = worked_example.EXPECTED_SCORES[0]
    path = tmp_path / "scores.csv"
    rows = [(name, *top_row[1:]) for name in ("windows\r\nline", "two\nlines", "plain")]
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\r\n").writerows([SCORED_COLUMNS, *rows])
    assert to_sorted_tuples(read_scores_csv(spark, str(path))) == to_sorted_tuples(rows)

    # Deliberately corrupt the score with a non-numeric value.
    path.write_bytes(
        path.read_bytes().replace(f",{top_row[19]},Tier".encode(), b",9x,Tier")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        apply_screen(read_scores_csv(spark, str(path))).collect()


@pytest.mark.parametrize("table", [SCORES, SCORES_CSV], ids=lambda table: table.name)
def test_published_scores_are_screened_without_recomputation(
    spark, scores, tmp_path, configure, table
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    publish(scores, table, str(tmp_path))
    assert to_sorted_tuples(
        dashboard.ranked_view(spark, str(tmp_path))
    ) == to_sorted_tuples(dashboard.build_ranked_list(apply_screen(scores)))
    (scan,) = re.findall(
        "FileScan.*", get_final_plan(dashboard.signal_profiles(spark, str(tmp_path)))
    )
    assert "GreaterThanOrEqual(capacity_signal_score,50.0)" in scan
