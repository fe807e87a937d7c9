"""Tests that monetary aggregations return the same totals in any row order, for values of any magnitude."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from stakesignal.functions import money
from stakesignal.plans.trends.activity import company_trends
from stakesignal.schemas import TOTAL
from stakesignal.streaming.alerts import stream_threshold_alerts
from stakesignal.streaming.scores import stream_score_refresh
from tests.hand_worked import JO, SAM, filing, tables, trade
from tests.support import (
    append_parquet_file,
    at,
    make_df,
    header,
    line,
    owner,
    to_sorted_tuples,
    write_tables,
)

# Summed as doubles, Jo's lines would total 0 and Sam's 1e25.
CANCELLING_FILINGS = tables(
    filing("A", [JO], *map(trade, (1e25, 1e300, -1e300))),
    filing("B", [SAM], *map(trade, (1e300, -1e300, 1e25))),
)
SCORING_JOBS = (
    "capacity_scores",
    "person_level_scores",
    "id_keyed_scores",
    "trailing_year_scores",
    "quarterly_scores",
    "deduplicated_scores",
    "incremental_score_refresh",
    "stream_score_refresh",
    "beneficial_owner_scores",
)


def test_totals_equal_exact_sums_rounded_to_nearest_double(spark):
    rng = random.Random(6)

    def generate_amount() -> float:
        exponent = rng.choice(
            [rng.randint(10, 40), rng.randint(10, 295), 19, 20, 28, 29]
        )
        return float(
            f"{rng.choice([1, 9.999999999999998, rng.uniform(1, 10)])}e{exponent}"
        )

    rows = []
    for group in range(300):
        values = [
            rng.choice([-1, 1]) * generate_amount() for _ in range(rng.randint(1, 5))
        ]
        rows += [
            (group, x, rng.choice([1, 1, 3, 10**11]))
            for x in (*values, *(-x for x in values[1:]), 0.000001)
        ]
    lines = make_df(spark, rows, "key long, x double, copies long")
    exact_sums = defaultdict(Fraction)
    for key, decimal_str, copies in lines.selectExpr(
        "key", "string(x)", "copies"
    ).collect():
        exact_sums[key] += Fraction(decimal_str) * copies

    grouped_by_band = money.with_amounts(lines, amount="x").groupBy("key", "band")
    band_sums = grouped_by_band.agg(money.total("amount", times="copies").alias("t"))
    totals = money.gather(band_sums, ["key"], "t").withColumn(
        "total", money.as_double("t")
    )
    actual = totals.select(
        "key", "total", totals.total.cast("string"), money.rest("t", "total")
    ).collect()
    assert len(actual) == 300
    for key, total, decimal_str, residual in actual:
        assert total == float(exact_sums[key])
        assert residual == (
            float(exact_sums[key] - Fraction(decimal_str))
            if abs(total) >= money.DOUBLE_PRECISION_LIMIT
            else 0
        )


def test_band_count_is_bounded_and_total_can_overflow_to_infinity(spark):
    lines = money.with_amounts(
        spark.range(200_000), amount="double(concat(1.5, 'e', id % 309))"
    )
    band_sums = lines.groupBy("band").agg(money.total("amount").alias("total"))
    assert band_sums.count() == 34
    terms_df = money.rounded(band_sums, [], "total").select(
        money.to_terms("total").alias("terms")
    )
    assert terms_df.select(money.as_double("terms")).first()[0] == math.inf


def test_running_totals_over_quarters_are_exact(spark, tmp_path):
    filings = (
        filing(f"Q{day_offset}", [JO], trade(price), on=day_offset)
        for day_offset, price in ((0, 5), (100, 1e300), (200, -1e300))
    )
    trend = company_trends(spark, write_tables(tmp_path, **tables(*filings))).orderBy(
        "filed_quarter"
    )
    assert [row.net_purchases_so_far for row in trend.collect()] == [-5, -1e300, -5]


def test_late_arriving_header_reassigns_large_value_without_precision_loss(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    lines = [line("MOVES", 1, "S", "1", "1e300"), line("STAYS", 2, "S", "1", "1e25")]
    write_tables(
        data_dir,
        reporting_owners=[owner("MOVES", "JO"), owner("STAYS", "JO")],
        nonderiv_trans=lines,
    )
    assert to_sorted_tuples(
        stream_score_refresh(spark, str(data_dir), output_dir).select(TOTAL)
    ) == [(1e300,)]
    append_parquet_file(data_dir, "submissions", [header("MOVES")])
    scores = stream_score_refresh(spark, str(data_dir), output_dir).select(
        "company_name", TOTAL, "transaction_count"
    )
    assert to_sorted_tuples(scores) == [("Acme Corp", 1e300, 1), ("Nan", 1e25, 1)]


def test_large_negative_value_suppresses_alerts_until_offset(spark, tmp_path):
    prices = ["-1e300", "200000", "1e300"]
    lines = [
        line("A", hour, "S", "1", price, received_at=at(hours=hour))
        for hour, price in enumerate(prices)
    ]
    data_dir = write_tables(
        tmp_path, reporting_owners=[owner("A", "JO")], nonderiv_trans=lines
    )
    alerts = stream_threshold_alerts(spark, data_dir)
    assert to_sorted_tuples(
        alerts.select("threshold", "reached_at", "running_total")
    ) == [(100_000, at(hours=2), 200_000.0)]
