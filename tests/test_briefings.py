"""Tests for entity resolution, ranking and export of prospect lists. All people are fictional."""

import csv
from collections import defaultdict

import pytest

from stakesignal.current import current_files
from stakesignal.plans.research.briefings import (
    AMBIGUOUS_ENTRIES,
    BRIEFING_LISTS,
    prospect_briefings,
)
from stakesignal.plans.trading import prices
from tests.hand_worked import SALE, day, filing, tables, trade
from tests.support import assert_same_rows, at, make_df, count_scans, write_tables


def sale(
    accession: str,
    reporting_owner: tuple,
    zip_code: str,
    shares: int,
    remaining_shares: int,
    on: int = 0,
    issuer: int = 1,
) -> dict:
    sale_trade = trade(
        10, on, shares=shares, shrs_ownd_folwng_trans=str(remaining_shares)
    )
    rows_by_table = filing(
        accession, [reporting_owner], sale_trade, issuer=issuer, on=on
    )
    rows_by_table["reporting_owners"][0] |= {
        "rptowner_state": "NY",
        "rptowner_zipcode": zip_code,
    }
    return rows_by_table


def make_prospect(
    prospect_id: int, list_name: str | None, full_name: str | None, state: str = "ny"
) -> dict:
    return {
        "prospect_id": prospect_id,
        "list_name": list_name,
        "full_name": full_name,
        "home_state": state,
    }


def read_exported_rows(output_dir: str, table_name: str) -> dict[str, list[dict]]:
    rows_by_partition = defaultdict(list)
    for part_file in current_files(output_dir, table_name):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows_by_partition[part_file.parent.name] += csv.DictReader(file)
    return rows_by_partition


FILINGS = tables(
    # IDs 1 and 2 are the same person. Both report a holding in issuer 1, and the latest report takes precedence.
    sale("A", (1, "DOE JOANNA"), "10001", 300_000, 70),
    sale("B", (2, "DOE JOANNA"), "10001", 100_000, 50, on=90),
    sale("C", (1, "DOE JOANNA"), "10001", 400_000, 4, issuer=2),
    sale("D", (3, "DOE JOANNE"), "10002", 3, 1),
    sale("E", (4, "ROE SAMUEL"), "10003", 2, 1),
    sale("F", (5, "ROE SAMUEL"), "10004", 1, 1),
)
PROSPECT_ROWS = [
    make_prospect(1, "Gala/É", "Samuel Roe"),
    make_prospect(2, "Gala/É", "Joanne Doe"),
    make_prospect(3, "Gala/É", "Doe, Joanna"),
    make_prospect(4, "Gala/É", "Doe, Joanna"),
    make_prospect(5, "gala/é", "Joann Doe"),
    make_prospect(6, None, "Joanna Doe", "TX"),
    make_prospect(7, "", None),
]


def test_lists_are_resolved_ranked_and_exported_and_rerun_removes_stale_exports(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **FILINGS, prospects=PROSPECT_ROWS)
    output_dir = str(tmp_path / "out")
    briefings = prospect_briefings(spark, data_dir, output_dir)
    joanna_match = "matched", 1, "Doe Joanna", 89.6, 2, 540.0, day(90), 1e6
    expected = [
        (3, 1, *joanna_match),
        (4, 2, *joanna_match),
        (2, 3, "matched", 3, "Doe Joanne", 52.1, 1, 10.0, None, None),
    ]
    unresolved = [
        (1, 4, "ambiguous"),
        (5, 1, "ambiguous"),
        (6, 1, "unmatched"),
        (7, 1, "unmatched"),
    ]
    expected += [(*row, *[None] * 7) for row in unresolved]
    assert_same_rows(briefings.drop("list_name", "full_name", "best_tier"), expected)

    exported_lists = sorted(
        read_exported_rows(output_dir, BRIEFING_LISTS.name).values(),
        key=lambda rows: rows[0]["prospect_id"],
    )
    assert [[row["prospect_id"] for row in rows] for rows in exported_lists] == [
        ["3", "4", "2", "1"],
        ["5"],
        ["6"],
        ["7"],
    ]
    assert (
        list(exported_lists[0][0]) == briefings.columns
        and exported_lists[0][0]["list_name"] == "Gala/É"
    )
    (ambiguous_matches,) = read_exported_rows(
        output_dir, AMBIGUOUS_ENTRIES.name
    ).values()
    assert [row["prospect_id"] + row["identity_id"] for row in ambiguous_matches] == [
        "14",
        "15",
        "51",
        "53",
    ]

    prospect_briefings(
        spark,
        data_dir,
        output_dir,
        write_tables(tmp_path / "lists", prospects=PROSPECT_ROWS[5:6]),
    )
    assert list(read_exported_rows(output_dir, BRIEFING_LISTS.name)) == ["list=unnamed"]
    assert not any(read_exported_rows(output_dir, AMBIGUOUS_ENTRIES.name).values())


def test_current_header_and_line_versions_are_computed_once(spark, tmp_path, plans):
    prospect_briefings(
        spark, write_tables(tmp_path, **FILINGS, prospects=PROSPECT_ROWS)
    )
    # Three scans select the current versions and one feeds scoring. Lines are also sampled to detect skewed filings.
    assert (
        count_scans(plans, "submissions.parquet"),
        count_scans(plans, "nonderiv_trans.parquet"),
    ) == (4, 5)


def test_median_is_computed_only_for_latest_trade_date_per_issuer(spark, monkeypatch):
    original_median = prices.exact_median
    input_counts = []
    monkeypatch.setattr(
        prices,
        "exact_median",
        lambda df, *args: input_counts.append(df.count()) or original_median(df, *args),
    )
    quotes = [
        (1, day(0), 9.0),
        (1, day(1), 2.0),
        (1, day(1), 4.0),
        (1, day(2), 0.0),
        (2, day(0), 5.0),
    ]
    quotes += [(2, None, 7.0), (None, day(3), 8.0)]
    trades = make_df(spark, quotes, "issuercik long, trade_date date, price double")
    latest_prices = prices.get_latest_prices(
        trades.selectExpr("*", f"'{SALE}' AS transaction_type")
    )
    assert_same_rows(latest_prices, [(1, 3), (2, 5)])
    assert input_counts == [3]
