"""Tests for per-position share balance reconciliation and FIFO realized gains."""

import random
import re
from collections import deque
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stakesignal.operators import ordering
from stakesignal.plans.history import upserts
from stakesignal.plans.trading import gains
from stakesignal.plans.trading.balances import (
    POSITION_KEY,
    find_balance_breaks,
    share_balance_breaks,
)
from stakesignal.rules import SALE
from stakesignal.sources.store import Store
from tests.hand_worked import JO, KIM, SAM, make_amendment, day, filing, tables, trade
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    largest_task_share,
    count_scans,
    to_sorted_tuples,
    write_tables,
)


def make_position_change(
    trade_id: int,
    day_offset: int,
    share_change: float,
    shares_after: float | None = None,
    price: float | None = 1,
    **overrides,
) -> dict:
    """Build a purchase or sale row, based on the sign of ``share_change``, with reported balance ``shares_after``."""
    code, direction = ("P", "A") if share_change > 0 else ("S", "D")
    balance = None if shares_after is None else str(shares_after)
    fields = {
        "nonderiv_trans_sk": trade_id,
        "trans_acquired_disp_cd": direction,
        "shrs_ownd_folwng_trans": balance,
    }
    return trade(price, day_offset, code, abs(share_change)) | fields | overrides


BALANCES = tables(
    # Trades are ordered by date, then ID. A discrepancy of exactly 1 share is a break; a smaller one is not.
    filing(
        "A",
        [JO],
        make_position_change(9, 0, 100, 100),
        make_position_change(1, 1, -10, 91),
        make_position_change(2, 1, -10, 80.5),
    ),
    # Null balances are not forward-filled, and the acquired/disposed code must match exactly.
    filing(
        "B",
        [JO],
        make_position_change(3, 2, 5),
        make_position_change(4, 3, 5, 500),
        make_position_change(5, 4, 5, 900, trans_acquired_disp_cd="a"),
        on=1,
    ),
    filing("REPLACED", [JO], make_position_change(6, 5, 1, 7777), on=5),
    make_amendment("AMENDS", [JO], make_position_change(7, 5, -100, 750), of=5, on=6),
    # A joint filing applies to each owner's position separately. This is Sam's first filing.
    filing("JOINT", [JO, SAM], make_position_change(8, 6, 50, 900), on=7),
    filing(
        "CLASS",
        [JO],
        make_position_change(10, 2, 1, 100, security_title="b"),
        make_position_change(11, 2, 1, 110, security_title="B"),
        on=8,
    ),
    filing(
        "INDIRECT",
        [JO],
        make_position_change(12, 3, 1, 42, direct_indirect_ownership="I"),
        on=9,
    ),
    filing(
        "UNDATED",
        [JO],
        make_position_change(13, 3, 1, 42, trans_date="31-FEB-2025"),
        on=10,
    ),
    filing(
        "NO ISSUER",
        [KIM],
        make_position_change(14, 0, 1, 1),
        make_position_change(15, 1, 1, 9),
        issuer=None,
    ),
    filing(
        "CORRECTED",
        [KIM],
        make_position_change(16, 0, 1, 1),
        make_position_change(17, 1, -1, 2),
    ),
    nonderiv_trans=[
        make_position_change(
            17, 1, 1, 2, accession_number="CORRECTED", received_at=at(days=200)
        )
    ]
    * 2,
)

EXPECTED_BALANCE_BREAKS = [
    (1, 1, 1, "A", day(1), 9, 100.0, -10.0, 91.0, 1.0),
    (1, 7, 1, "AMENDS", day(5), 5, 900.0, -100.0, 750.0, -50.0),
    (1, 8, 1, "JOINT", day(6), 7, 750.0, 50.0, 900.0, 100.0),
    (1, 11, 1, "CLASS", day(2), 10, 100.0, 1.0, 110.0, 9.0),
]


def test_balance_breaks_match_expected_from_raw_and_history_tables(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", **BALANCES)
    history_dir = str(tmp_path / "history")
    assert_same_rows(share_balance_breaks(spark, data_dir), EXPECTED_BALANCE_BREAKS)
    for job in (
        upserts.filing_history_upsert,
        upserts.owner_history_upsert,
        upserts.trade_history_upsert,
    ):
        job(spark, data_dir, history_dir)
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 1)
    assert_same_rows(share_balance_breaks(spark, history_dir), EXPECTED_BALANCE_BREAKS)


def test_balance_breaks_avoid_redundant_scans_of_headers_and_sorted_trades(
    spark, tmp_path, plans
):
    assert_same_rows(
        share_balance_breaks(spark, write_tables(tmp_path, **BALANCES)),
        EXPECTED_BALANCE_BREAKS,
    )
    assert count_scans(plans, "submissions.parquet") == 3
    (trade_scan_plan,) = [
        plan
        for plan in plans
        if re.search(r"FileScan .*rptownercik.*shares_after", plan)
    ]
    assert count_scans([trade_scan_plan], "_place") == 1


def make_single_position_trades(spark, num_trades: int, *extra_exprs: str):
    """Build ``num_trades`` same-day trades for a single position, with IDs concentrated at the low end of the range."""
    key_exprs = (
        "1L AS rptownercik",
        "1L AS issuercik",
        *(f"string(NULL) AS {name}" for name in POSITION_KEY[2:]),
    )
    order_exprs = "date'2025-01-06' AS trade_date", "id * id AS nonderiv_trans_sk"
    return spark.range(num_trades).selectExpr(*key_exprs, *order_exprs, *extra_exprs)


def test_large_position_is_reconciled_across_multiple_tasks(spark, no_broadcasts):
    trades_df = make_single_position_trades(
        spark,
        100_000,
        "'A' AS accession_number",
        "1D AS share_change",
        "3D * id AS shares_after",
    )
    breaks_df = find_balance_breaks(trades_df)
    is_expected_break = "sqrt(previous_trans_sk) = sqrt(nonderiv_trans_sk) - 1 AND unexplained_shares = 2"
    assert breaks_df.filter(is_expected_break).count() == 99_999
    assert largest_task_share(breaks_df) <= 0.25


def test_realized_gains_owner_totals_and_invalid_trades_match_expected(spark, tmp_path):
    trades = [
        make_position_change(1, 0, -5, price=9),
        make_position_change(2, 1, 10, price=2),
        make_position_change(3, 1, 10, price=None, trans_code="A"),
        make_position_change(4, 2, 10, price=-3),
        make_position_change(5, 3, -4, price=None, trans_code="G"),
        make_position_change(6, 4, -8, price=5),
        make_position_change(7, 5, -1e12, price=5),
        make_position_change(8, 5, 100, price=1e12),
        make_position_change(9, 6, -8, price=0),
        make_position_change(10, 7, -15, price=1),
        make_position_change(11, 8, 0.1, price=30),
        make_position_change(12, 8, 0.2, price=30),
        make_position_change(13, 8, 7, trans_acquired_disp_cd=None),
    ]
    input_tables = tables(
        filing("A", [JO], *trades, *trades),
        filing(
            "B",
            [JO, SAM],
            make_position_change(14, 9, -0.3, price=20),
            make_position_change(15, 10, 1),
        ),
    )
    output_dir = str(tmp_path / "out")
    sales_df = gains.realized_gains(
        spark, write_tables(tmp_path / "data", **input_tables), output_dir
    )
    assert to_sorted_tuples(
        sales_df.drop("issuercik", "trade_date")
    ) == to_sorted_tuples(
        [
            (1, 1, 5.0, 9.0, 0.0, 0, 0.0, 0.0),
            (1, 6, 8.0, 5.0, 8.0, 2, 12.0, 28.0),
            (1, 10, 15.0, 1.0, 10.0, 1, 0.0, 10.0),
            (1, 14, 0.3, 20.0, 0.3, 2, 9.0, -3.0),
            (2, 14, 0.3, 20.0, 0.0, 0, 0.0, 0.0),
        ]
    )
    store = Store(spark, output_dir)
    expected_totals = [
        (1, 1, 4, Decimal("18.3"), 10, 21, 35),
        (2, 1, 1, 0, Decimal("0.3"), 0, 0),
    ]
    assert to_sorted_tuples(store.read(gains.OWNER_GAINS)) == expected_totals
    invalid_df = store.read(gains.INVALID_TRADES).select(
        "nonderiv_trans_sk", "accession_number"
    )
    assert to_sorted_tuples(invalid_df) == [(7, "A"), (8, "A")]


def test_lot_matching_avoids_joins_and_invalid_trade_filter_is_pushed_down(
    spark, tmp_path, plans
):
    gains.realized_gains(spark, write_tables(tmp_path, **BALANCES))
    (lot_matching_plan,) = [plan for plan in plans if count_scans([plan], "start")]
    assert (
        count_scans([lot_matching_plan], "start") == 2
        and "Join" not in lot_matching_plan
    )
    assert re.search(
        r"PushedFilters: .*Or\(GreaterThanOrEqual\(shares,", "".join(plans)
    )


def reference_fifo_matches(trades):
    def round_to_six_places(value: float) -> Decimal:
        return Decimal(str(value)).quantize(Decimal("0.000001"), ROUND_HALF_UP)

    lots_by_position = {}
    for *position, _, trade_id, transaction_type, shares, price, share_change in trades:
        lots, remaining, matches = (
            lots_by_position.setdefault(tuple(position), deque()),
            round_to_six_places(shares),
            [],
        )
        if share_change > 0:
            lots.append([remaining, max(price or 0, 0)])
        while share_change < 0 and remaining and lots:
            quantity = min(remaining, lots[0][0])
            remaining, lots[0][0] = remaining - quantity, lots[0][0] - quantity
            matches += [(quantity, lots[0][1])] if quantity else []
            if not lots[0][0]:
                lots.popleft()
        if share_change < 0 and transaction_type == SALE and (price or 0) > 0:
            cost_basis = sum(
                round_to_six_places(float(quantity) * unit_cost)
                for quantity, unit_cost in matches
            )
            gain = sum(
                round_to_six_places(float(quantity) * (price - unit_cost))
                for quantity, unit_cost in matches
            )
            yield trade_id, (
                sum(quantity for quantity, _ in matches),
                len(matches),
                cost_basis,
                gain,
                remaining,
            )


def test_gains_match_fifo_reference_across_blocks(spark, no_broadcasts):
    rng, trades = random.Random(4), []
    for trade_id in range(1500):
        shares = rng.choice(
            [
                1.0,
                1.0,
                2.0,
                5.0,
                0.1,
                1e-7,
                0.0000015,
                40.0,
                round(rng.uniform(0, 9), 4) + 1,
            ]
        )
        position = rng.choice([1, 1, 1, 2, 3]), 1, rng.choice([None, None, "B"]), None
        trade_fields = (
            rng.choice([SALE, SALE, "Gift"]),
            shares,
            rng.choice([None, -1.0, 0.0, 2.5, 19.9999, 7.1234]),
        )
        trades.append(
            (
                *position,
                day(trade_id // 100),
                trade_id,
                *trade_fields,
                rng.choice([-1, 1]) * shares,
            )
        )
    schema = (
        "rptownercik long, issuercik long, security_title string, ownership_form string, trade_date date,"
        "nonderiv_trans_sk long, transaction_type string, shares double, price double, share_change double"
    )
    sales_df = gains.match_sales_to_lots(
        make_df(spark, rng.sample(trades, len(trades)), schema)
    )
    assert {row.nonderiv_trans_sk: row[6:] for row in sales_df.collect()} == dict(
        reference_fifo_matches(trades)
    )


def test_lot_matching_handles_many_lots_per_sale_and_many_sales_per_lot(spark):
    change_expr = "double(CASE WHEN id < 50000 THEN 1 WHEN id = 50000 THEN -50000 WHEN id = 50001 THEN 1e6 ELSE -1 END)"
    trade_exprs = (
        f"'{SALE}' AS transaction_type",
        f"abs({change_expr}) AS shares",
        f"2 - sign({change_expr}) AS price",
    )
    sales_df = gains.match_sales_to_lots(
        make_single_position_trades(
            spark, 100_002, *trade_exprs, f"{change_expr} AS share_change"
        )
    )
    assert to_sorted_tuples(sales_df.groupBy("lot_count", "realized_gain").count()) == [
        (1, 2, 50_000),
        (50_000, 100_000, 1),
    ]
