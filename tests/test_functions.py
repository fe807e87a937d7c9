"""Boundary-case tests for the row-level column functions."""

import math
import random
from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakesignal.functions import classify, dates, display, money, numbers, score, text
from stakesignal.plans.scoring.cleaning import ROLE_FIELDS
from stakesignal.rules import DEFAULT_RULES, DEFAULT_REASON, REASONS, TIERS
from tests.support import make_df

EDGE_CASE_CHARACTERS = "aBßǆÉéİıñЖж胺ªﬁ𐐨1 \t\n\x01\xa0\u0301-'.$\\"


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that asserts an expression over column ``x`` maps each input to its expected output."""

    def assert_cases(expression, cases: dict, input_type: str = "string") -> None:
        rows = (
            make_df(spark, [(value,) for value in cases], f"x {input_type}")
            .select(expression)
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in rows))) == cases

    return assert_cases


def test_missing_tokens_require_exact_match(check):
    unchanged = {token: token for token in ("NONE", " N/A", "na", " ")}
    check(
        text.null_if_missing("x"),
        {**dict.fromkeys(text.MISSING_TOKENS), None: None, **unchanged},
    )


def test_names_and_tickers_are_never_null_or_trimmed(check):
    names = {
        "O'BRIEN MARY-ANN": "O'Brien Mary-Ann",
        "ACME L.L.C.": "Acme L.L.C.",
        " 21ST\tCENTURY ": " 21St\tCentury ",
    }
    check(text.display_name("x"), {**names, None: "Nan", "N/A": "Nan", "NONE": "None"})
    check(text.display_ticker("x"), {" brk.b": " BRK.B", None: "NAN", "": "NAN"})


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=12), min_size=100, max_size=150))
def test_title_case_matches_python(check, names):
    check(text.title_case("x"), {name: name.title() for name in names})


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    special_text = "it's \\d+ \\' \"%_\n${spark.app.name}"
    assert (
        spark.range(1).selectExpr(text.sql_literal(special_text)).first()[0]
        == special_text
    )


def test_name_keys_ignore_order_case_and_initials(check):
    keys = {
        "Jo A. Smith": "jo smith",
        " SMITH,JO ": "jo smith",
        "Li Li": "li li",
        "Éla O'Zed": "zed éla",
    }
    check(
        text.name_key("x"),
        {
            **keys,
            "Nan Nan": "nan nan",
            **dict.fromkeys(["A. B.", "NONE", "nan.", "NULL", None]),
        },
    )


def test_zip5_extracts_five_digits_or_returns_null(check):
    invalid = ["00000-1", "1234", " 12345", None]
    check(
        text.zip5("x"),
        {"01234-5678": "01234", "012345": "01234", **dict.fromkeys(invalid)},
    )


def test_parse_number_accepts_only_valid_numbers(check):
    valid = {
        " 12.5 ": 12.5,
        "1e3": 1000.0,
        ".5": 0.5,
        "+3": 3.0,
        "5.": 5.0,
        "\t-40\n": -40.0,
    }
    invalid = [
        "1,000",
        "$5",
        "1d",
        "2f",
        "0x1p3",
        "1_000",
        "inf",
        "NaN",
        "1e999",
        "-1e999",
        "١٢",
        "1\u2028",
        ".",
        None,
    ]
    check(numbers.parse_number("x"), {**valid, **dict.fromkeys(invalid)})


def test_non_finite_values_default_to_zero(check):
    cases = {
        math.inf: "0.0",
        -math.inf: "0.0",
        math.nan: "0.0",
        None: "0.0",
        -0.0: "0.0",
        -10.0: "-10.0",
    }
    check(numbers.finite_or_zero(F.col("x")).cast("string"), cases, "double")


def test_parse_date_accepts_only_valid_dates(check):
    valid = {
        "07-OCT-2024": date(2024, 10, 7),
        "29-feb-2024": date(2024, 2, 29),
        "01-Jan-1900": date(1900, 1, 1),
    }
    invalid = [
        "29-FEB-2023",
        "31-DEC-1899",
        "7-OCT-2024",
        "07-OKT-2024",
        "2024-10-07",
        "07-OCT-2024\n",
        None,
    ]
    check(dates.parse_date("x"), {**valid, **dict.fromkeys(invalid)})


def test_utc_day_truncates_timestamps_to_utc_dates(check):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (1969, 2024)
    ]
    check(dates.utc_day("x"), {ts: ts.date() for ts in timestamps}, "timestamp")


def test_entity_keywords_match_as_substrings(check):
    entities = [
        "Smith & Co",
        "Trust Of Lee",
        "Acme,Inc.",
        "Banks Jo",
        "Ince Sam",
        "\xa0Ag Lee",
        "Nord S.A\t",
    ]
    people = ["Cole Sam", "Vincent Kim", "Acme,Llc", "Nan", "Sxa Lxp"]
    check(
        classify.owner_type("x"),
        {**dict.fromkeys(entities, "Entity"), **dict.fromkeys(people, "Individual")},
    )


def test_entity_keywords_can_be_overridden(check):
    rules = replace(DEFAULT_RULES, entity_fragments=(" grat ",))
    check(
        classify.owner_type("x", rules),
        {"Lee 2021 Grat": "Entity", "Lee Trust": "Individual"},
    )


def test_role_scores(spark):
    cases = {
        ("Other", None, None): 10,
        (None, None, "brother"): 10,
        ("Director", "N/A", None): 25,
        (None, None, "10% holder"): 25,
        (None, "coordinator", None): 30,
        ("Director,Other", None, None): 35,
        ("Director,Officer", "CEO", None): 40,
        ("ten", "percent", None): 25,
        ("ten", None, "percent"): 0,
        (None, None, "x" * 20_000 + " CFO"): 30,
    }
    roles_df = make_df(
        spark, cases, ", ".join(f"{name} string" for name in ROLE_FIELDS)
    )
    flagged_df = roles_df.withColumn(
        "text", classify.role_text(*ROLE_FIELDS)
    ).withColumns(classify.role_flags("text"))
    assert [
        row[0] for row in flagged_df.select(classify.role_score()).collect()
    ] == list(cases.values())


def test_transaction_codes_are_normalized_for_labels_but_not_buckets(spark):
    codes_df = make_df(
        spark, [("S",), ("s",), ("\tP ",), ("D",), ("J",), (None,)], "trans_code string"
    )
    result_df = codes_df.select(
        classify.transaction_type("trans_code"),
        F.expr(classify.bucket_condition_sql("open_market_value")),
    )
    assert list(map(tuple, result_df.collect())) == [
        ("Open Market Sale", True),
        ("Open Market Sale", False),
        ("Open Market Purchase", False),
        ("Disposition to Issuer", False),
        ("Other", False),
        ("Other", False),
    ]


def test_scores_round_half_to_even_in_floating_point(check):
    cases = {
        72.25: 72.2,
        60.050000000000004: 60.0,
        51.349999999999994: 51.4,
        84.95: 85.0,
        -1.0: 0.0,
        100.2: 100.0,
    }
    check(score.clip_and_round("x"), cases, "double")


def test_tier_thresholds_are_inclusive(check):
    tiers = {85.0: 0, 84.9: 1, 70.0: 1, 69.9: 2, 50.0: 2, 49.9: 3}
    check(
        score.capacity_tier("x"),
        {value: TIERS[tier].label for value, tier in tiers.items()},
        "double",
    )


def test_explanations_list_every_threshold_met(spark):
    cases = {
        ("Entity", 1_000_000.0, 500_000.0, 100_000.0, 30, 3): [0, 1, 3, 4, 5, 6],
        ("Individual", 999_999.99, 499_999.99, 99_999.99, 25, 2): [2],
        ("Individual", 100_000.0, 0.0, 0.0, 0, 0): [2],
        ("Individual", 99_999.99, 0.0, 0.0, 0, 0): [],
    }
    schema = """owner_type string, total_reported_transaction_value double, max_transaction_value double,
                open_market_transaction_value double, role_score long, filing_count long"""
    explanations = [
        row[0]
        for row in make_df(spark, cases, schema).select(score.why_surfaced()).collect()
    ]
    phrases = [
        ", ".join(REASONS[i].phrase for i in indices) or DEFAULT_REASON
        for indices in cases.values()
    ]
    assert explanations == [f"Surfaced because of {phrase}." for phrase in phrases]


def test_money_and_score_formatting(check):
    check(
        display.format_money("x"),
        {2.5: "$2", 3.5: "$4", 1234566.5: "$1,234,566", -1234.6: "$-1,235"},
        "double",
    )
    check(display.format_money("x"), {-0.3: "$-0", -0.5: "$-0", 0.0: "$0"}, "double")
    check(display.format_score("x"), {97.0: "97.0", None: "N/A"}, "double")


def _sum_amounts(spark, values):
    amounts_df = money.with_amounts(
        make_df(spark, [(value,) for value in values], "x double"), x="x"
    )
    return money.rounded(
        amounts_df.groupBy("band").agg(money.total("x", times="3").alias("x")), [], "x"
    ).first()[0]


def test_sums_are_exact_and_order_independent(spark):
    rng = random.Random(3)
    values = [1e17, *(round(rng.uniform(-1e6, 1e6), 6) for _ in range(500)), -1e17]
    expected = float(3 * sum(Decimal(str(value)) for value in values))
    assert (
        _sum_amounts(spark, values) == _sum_amounts(spark, sorted(values)) == expected
    )


def test_sums_include_values_that_overflow_decimal(spark):
    assert _sum_amounts(spark, [1e300, 5.0, 4e-7]) == 3 * 1e300
    assert _sum_amounts(spark, [1e300, 5.0, 4e-7, -1e300]) == 15.0
