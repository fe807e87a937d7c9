"""Tests for end-to-end scoring, the stored scores table and the physical query plan."""

import re
from dataclasses import replace
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stakesignal.operators import joins
from stakesignal.plans.scoring.facts import filing_facts
from stakesignal.plans.scoring.rollup import link_filings, owner_company_rollup
from stakesignal.plans.scoring.scores import (
    SCORES,
    approx_capacity_scores,
    capacity_scores,
    load_or_compute_scores,
    percentile_ranks,
)
from stakesignal.plans.scoring.steps import filing_contributions
from stakesignal.rules import DEFAULT_RULES, Weights
from stakesignal.schemas import (
    OWNERS,
    PERCENTILES,
    RECORD_KEY,
    SCORE,
    SCORES_SCHEMA,
    TOTAL,
)
from stakesignal.sources.store import Store
from stakesignal.sources.tables import MissingColumnError, read_filings, read_table
from tests import worked_example
from tests.support import (
    assert_matches_definition,
    run_sql_definition,
    get_final_plan,
    header,
    largest_task_share,
    line,
    owner,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def example_dir(tmp_path):
    return write_tables(tmp_path / "data", **worked_example.TABLES)


def test_worked_example_is_stored_in_score_order_and_overwritten(
    spark, example_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    role_only_rules = replace(
        DEFAULT_RULES, weights=Weights(0, 0, 0, 0, 1), entity_adjustment=0
    )
    role_only_rows = capacity_scores(
        spark, example_dir, output_dir, role_only_rules
    ).collect()
    assert all(row[SCORE] == round(row.role_pct, 1) for row in role_only_rows)

    assert capacity_scores(spark, example_dir, output_dir).schema == SCORES_SCHEMA
    (location,) = Store(spark, output_dir).locations(SCORES)
    stored_rows = pq.read_table(location, partitioning=None).to_pylist()
    assert [
        tuple(row.values()) for row in stored_rows
    ] == worked_example.EXPECTED_SCORES


def test_role_columns_are_optional_and_column_names_are_normalised(spark, tmp_path):
    owners = pa.table({" Accession Number ": ["1"], "RPTOWNERNAME": ["x"]})
    pq.write_table(owners, tmp_path / "reporting_owners.parquet")
    row = read_table(spark, str(tmp_path), OWNERS).first()
    assert (row.accession_number, row.rptownername, row.rptowner_title) == (
        "1",
        "x",
        None,
    )


def test_missing_required_column_is_named_in_error(spark, tmp_path):
    pq.write_table(
        pa.table({"accession_number": ["1"]}), tmp_path / "reporting_owners.parquet"
    )
    with pytest.raises(MissingColumnError, match="reporting_owners .* rptownername"):
        read_table(spark, str(tmp_path), OWNERS)


def test_scoring_scans_required_columns_once_and_avoids_single_partition(
    spark, example_dir, plans
):
    load_or_compute_scores(spark, example_dir).collect()
    scanned_columns = re.findall(
        rf"FileScan parquet \[(.*?)\].*{re.escape(example_dir)}", "".join(plans)
    )
    assert sorted(len(columns.split(",")) for columns in scanned_columns) == [3, 4, 5]
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|lambdafunction", "".join(plans)
    )


def test_filings_with_many_duplicate_rows_preserve_all_facts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        submissions=worked_example.SUBMISSIONS,
        reporting_owners=[*worked_example.OWNERS, *[worked_example.OWNERS[0]] * 30_000],
        nonderiv_trans=[*worked_example.LINES, *[worked_example.LINES[4]] * 30_000],
    )
    for job in (filing_facts, owner_company_rollup):
        assert_matches_definition(job(spark, data_dir), job.__name__, data_dir)


def test_approximate_percentiles_are_monotonic_and_within_half_a_point(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    exact_pdf = (
        run_sql_definition("capacity_scores", data_dir)
        .to_pandas()
        .set_index(list(RECORD_KEY))
        .sort_index()
    )
    approx_pdf = (
        approx_capacity_scores(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(list(RECORD_KEY))
        .sort_index()
    )
    assert approx_pdf[TOTAL].equals(exact_pdf[TOTAL])
    assert (approx_pdf[SCORE] - exact_pdf[SCORE]).abs().max() <= 0.6
    for name, measure in PERCENTILES.items():
        assert (approx_pdf[name] - exact_pdf[name]).abs().max() <= 0.5
        percentiles_by_value = approx_pdf[name].groupby(exact_pdf[measure])
        assert (
            percentiles_by_value.nunique().max() == 1
            and percentiles_by_value.first().is_monotonic_increasing
        )


def test_totals_that_round_to_same_double_get_distinct_ranks(spark, tmp_path):
    offsets = {"A": "-0.000001", "B": "0", "C": "0", "D": "0.000001"}
    lines = [
        line(name, 0, "S", "1", price)
        for name, offset in offsets.items()
        for price in ("20000000000", offset)
    ]
    data_dir = write_tables(
        tmp_path,
        reporting_owners=[owner(name, name) for name in offsets],
        nonderiv_trans=lines,
    )
    for job in (percentile_ranks, capacity_scores):
        ranks_df = job(spark, data_dir).select(
            "person_name", "reported_value_pct", "open_market_value_pct"
        )
        assert to_sorted_tuples(ranks_df) == [
            ("A", 25, 25),
            ("B", 62.5, 62.5),
            ("C", 62.5, 62.5),
            ("D", 100, 100),
        ]


def test_values_outside_decimal_range_sum_exactly_in_any_order(spark, tmp_path):
    prices = {
        str(i): permutation
        for i, permutation in enumerate(permutations(["1e25", "1e300", "-1e300"]))
    }
    prices |= {
        "Cancels": ["1e20", "1e300", "7", "-1e300", "-1e20"],
        "Borrows": ["1e27", "-1e20"],
        "Plain": ["3"],
    }
    lines = [
        line(name, 0, "G", "1", price)
        for name, owner_prices in prices.items()
        for price in owner_prices
    ]
    data_dir = write_tables(
        tmp_path,
        reporting_owners=[owner(name, name) for name in prices] * 2,
        nonderiv_trans=lines,
    )
    totals_df = owner_company_rollup(spark, data_dir).select(
        "person_name", TOTAL, "gift_value", "grant_award_value"
    )
    expected = dict.fromkeys(prices, 2e25) | {
        "Cancels": 14.0,
        "Borrows": 1.9999998e27,
        "Plain": 6.0,
    }
    assert to_sorted_tuples(totals_df) == to_sorted_tuples(
        (name, total, total, 0.0) for name, total in expected.items()
    )


def test_filing_with_large_join_fanout_is_split_across_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        submissions=[header("A")],
        reporting_owners=[owner("A", "JO")] * 2000,
        nonderiv_trans=[line("A", 1, "S", "1", "1")] * 2000,
    )
    partition_sizes = [
        row["count"]
        for row in filing_facts(spark, data_dir)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 2000
        and max(partition_sizes) <= sum(partition_sizes) / 4
    )


def test_rollup_reuses_partitioning_for_both_joins(spark, example_dir, no_broadcasts):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_final_plan(owner_company_rollup(spark, example_dir)),
    )
    assert shuffle_keys == ["person_name", "filing", "filing", "filing"]


@pytest.mark.parametrize(
    ("owners", "issuers"), [(1000, 1000), (100_000, 0), (1, 100_000)]
)
def test_link_filings_splits_skewed_filing_across_tasks(
    spark, tmp_path, no_broadcasts, owners, issuers
):
    data_dir = write_tables(
        tmp_path,
        submissions=[header("A"), *(header(None, f"CO {i}") for i in range(issuers))],
        reporting_owners=[
            owner("A", "JO"),
            owner("B", "JO"),
            *(owner(None, f"{i}") for i in range(owners)),
        ],
        nonderiv_trans=[line(None, 1, "S", "1", "3"), line(None, 2, "S", "1", "4")],
    )
    links_df = link_filings(read_filings(spark, data_dir))
    pair_count = owners * max(issuers, 1)
    assert largest_task_share(links_df) <= 0.25
    agg_exprs = (
        "count(*)",
        "count(DISTINCT filing, person_name, company_name)",
        f"sum({TOTAL})",
    )
    assert links_df.selectExpr(*agg_exprs).first() == (
        pair_count + 2,
        pair_count + 2,
        7 * pair_count,
    )


def test_scoring_with_tiled_joins_matches_sql_definition(spark, data_root, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 1)
    data_dir = str(data_root / "sf0.001")
    for job in (capacity_scores, filing_contributions):
        assert_matches_definition(job(spark, data_dir), job.__name__, data_dir)
