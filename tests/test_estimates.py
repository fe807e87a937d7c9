"""Tests that approximate jobs stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from stakesignal.plans.research.discovery import lookalike_records
from stakesignal.plans.trends import sketches
from stakesignal.rules import TIERS
from stakesignal.schemas import PERCENTILES
from stakesignal.sources.store import Store
from tests.support import run_sql_definition


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lines = run_sql_definition("line_rows", data_dir).select(
        ["archive_quarter", "transaction_type", "transaction_value"]
    )
    groups = defaultdict(list)
    for quarter, transaction_type, value in zip(*lines.to_pydict().values()):
        if value > 0:
            groups[quarter, transaction_type].append(value)
            groups["All", transaction_type].append(value)
    estimates = sketches.approx_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for quarter, transaction_type, percentile, row_count, estimate in estimates:
        values = np.array(groups[quarter, transaction_type])
        assert row_count == len(values) and estimate in values
        assert (values < estimate).mean() <= percentile / 100 + 0.005
        assert (values > estimate).mean() <= 1 - percentile / 100 + 0.005


def test_distinct_owner_counts_are_within_five_percent_for_any_quarter_range(
    spark, data_dir, tmp_path
):
    rows = run_sql_definition("owner_rows", data_dir).select(
        ["owner_state", "archive_quarter", "rptownercik"]
    )
    owners = defaultdict(lambda: defaultdict(list))
    for state, quarter, owner_id in zip(*rows.to_pydict().values()):
        if owner_id is not None:
            owners[state or "Unknown"][quarter].append(owner_id)
            owners["All"][quarter].append(owner_id)

    def get_expected_count(state, start_quarter, end_quarter):
        distinct_owners = {
            owner
            for quarter, ids in owners[state].items()
            if start_quarter <= quarter <= end_quarter
            for owner in ids
        }
        return pytest.approx(len(distinct_owners), rel=0.05, abs=2)

    sketches.approx_distinct_owners(spark, data_dir, str(tmp_path))
    initial_locations = Store(spark, str(tmp_path)).locations(sketches.OWNER_SKETCHES)
    estimates = sketches.approx_distinct_owners(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert len(estimates) == sum(map(len, owners.values()))
    for state, quarter, *counts in estimates:
        assert counts == [
            len(owners[state][quarter]),
            get_expected_count(state, quarter, quarter),
            get_expected_count(state, "", quarter),
        ]

    store = Store(spark, str(tmp_path))
    assert store.locations(sketches.OWNER_SKETCHES) == initial_locations
    for state, count in sketches.estimate_distinct_owners(
        store.read(sketches.OWNER_SKETCHES), "2024q3", "2025q2"
    ).collect():
        assert count == get_expected_count(state, "2024q3", "2025q2")


def test_lookalike_distances_are_within_ten_percent_of_exact_knn(spark, data_dir):
    scores = (
        run_sql_definition("capacity_scores", data_dir)
        .to_pandas()
        .query("owner_type == 'Individual'")
    )
    features = scores.set_index(["person_name", "company_name", "ticker"])[
        list(PERCENTILES)
    ]
    is_top_tier = (scores.capacity_tier == TIERS[0].label).to_numpy()
    queries, candidates = (
        dict(zip(subset.index, subset.to_numpy()))
        for subset in (features[is_top_tier], features[~is_top_tier])
    )
    candidate_vectors = np.array(list(candidates.values()))
    candidate_names = np.array([key[0] for key in candidates])

    matches_by_query = defaultdict(list)
    for row in sorted(lookalike_records(spark, data_dir).collect()):
        matches_by_query[row[:3]].append(row)
    assert matches_by_query.keys() == queries.keys()
    for query_key, rows in matches_by_query.items():
        exact_distances = np.sort(
            np.linalg.norm(
                candidate_vectors[candidate_names != query_key[0]] - queries[query_key],
                axis=1,
            )
        )
        assert [row.list_position for row in rows] == [1, 2, 3, 4, 5] and len(
            {row[4:7] for row in rows}
        ) == 5
        for row, exact_distance in zip(rows, exact_distances):
            assert row.similar_person != query_key[0]
            assert row.distance == pytest.approx(
                np.linalg.norm(candidates[row[4:7]] - queries[query_key])
            )
            assert row.distance <= 1.1 * exact_distance
