"""Tests that sampling, iterative, model-fitting and stateful jobs complete on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from stakesignal.catalog import all_jobs
from tests.support import write_tables

JOBS = (
    "amendment_chains",
    "approx_capacity_scores",
    "build_scores_from_archives",
    "cofiler_groups",
    "incremental_score_refresh",
    "lookalike_records",
    "next_quarter_sale_model",
    "prospect_briefings",
    "quarterly_release",
    "quarterly_scores",
    "realized_gains",
    "record_segments",
    "share_balance_breaks",
    "trade_history_upsert",
)


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    jobs = all_jobs()
    with ThreadPoolExecutor(5) as pool:
        counts = list(pool.map(lambda name: jobs[name](spark, data_dir).count(), JOBS))
    assert dict(zip(JOBS, counts)) == dict.fromkeys(JOBS, 0)
