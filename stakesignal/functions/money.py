"""Exact, order-independent sums of monetary values of any magnitude.

Totals are used for ranking, where a difference in the last bit of a double can create or break a tie, so
values are rounded to six places and summed as decimals. Raw input can also contain values such as 1e300,
which overflow any decimal type. Each value is therefore stored as an *amount* in a magnitude *band*,
representing ``amount * 10 ** (9 * band)``.

The band is an extra grouping column. Totals are then plain sums that support partial aggregation, can be
stored, merged and subtracted, and produce at most 34 rows per group:

    lines = with_amounts(lines, amount="shares * price")
    sums = lines.groupBy("owner", band()).agg(total("amount").alias("value"), F.count("*"))
    rounded(sums, ["owner"], "value")

Every value below 1e20 is in band 0. A larger value also gets a band 0 row with a null amount, so band 0
always has the correct counts and maxima, and other bands contribute only their amounts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

DECIMALS = 6

# Maximum integer digits per amount, leaving enough headroom to sum a trillion amounts without overflow.
AMOUNT_DIGITS = 20
# Digits between adjacent bands, chosen so that an amount keeps every significant digit of its double.
BAND_DIGITS = 9

# Below this limit, amounts that differ in the sixth decimal place map to distinct doubles.
DOUBLE_PRECISION_LIMIT = 2.0**33

AMOUNT_TYPE = f"DECIMAL(38, {DECIMALS})"


def with_amounts(rows: DataFrame, **expressions: str) -> DataFrame:
    """Explode rows by ``band`` and add a decimal amount column for each named SQL expression of type double."""
    bands = ", ".join(map(_band_sql, expressions.values()))
    distinct_bands = (
        f"IF(greatest(0, {bands}) = 0, array(0), array_distinct(array(0, {bands})))"
    )
    amounts = {
        name: F.expr(f"IF(band = {_band_sql(expr)}, {_amount_sql(expr)}, NULL)")
        for name, expr in expressions.items()
    }
    return rows.withColumn("band", F.expr(f"explode({distinct_bands})")).withColumns(
        amounts
    )


def band() -> Column:
    """Return the grouping column for amounts. Null bands from an outer join default to band 0."""
    return F.expr("coalesce(band, 0) AS band")


def band_grouping_columns(stored_df: DataFrame) -> list[str]:
    """Return ``["band"]``, or ``[]`` if the stored table's file statistics show only band 0."""
    return [] if stored_df.filter("band > 0").isEmpty() else ["band"]


def total(column: str, where: str | None = None, times: str | None = None) -> Column:
    """Return an aggregate that sums an amount column within a band. A null result means zero.

    ``where`` is a SQL predicate that filters the rows to sum, and ``times`` is an integer SQL
    expression used as each row's weight.
    """
    factor = f" * ({times})" if times else ""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"sum(`{column}`{factor}){filter_clause}")


def gather(rows: DataFrame, keys: Sequence[str], *amounts: str) -> DataFrame:
    """Collapse per-band rows to one row per key, collecting each amount into an array of (band, amount) *terms*."""

    def agg_expr(name: str) -> Column:
        terms = (
            f"collect_list(named_struct('band', band, 'amount', coalesce(`{name}`, 0)))"
        )
        return F.expr(
            terms if name in amounts else f"max(`{name}`) FILTER (WHERE band = 0)"
        ).alias(name)

    return rows.groupBy(*keys).agg(
        *(agg_expr(name) for name in rows.columns if name not in (*keys, "band"))
    )


def rounded(
    rows: DataFrame,
    keys: Sequence[str],
    *amounts: str,
    rests: Mapping[str, str] | None = None,
) -> DataFrame:
    """Collapse per-band rows to one row per key, rounding each amount to the nearest double.

    ``rests`` maps amount columns to output columns for their rounding residuals (see ``rest``).
    Input without a ``band`` column is treated as band 0.
    """
    exact_names = {name: f"_exact_{name}" for name in rests or {}}
    if "band" in rows.columns:
        rows = gather(rows, keys, *amounts)
        doubles = as_doubles(*amounts)
        residuals = {
            rests[name]: rest(terms, name) for name, terms in exact_names.items()
        }
    else:
        doubles = {name: F.expr(f"coalesce(double(`{name}`), 0D)") for name in amounts}
        residuals = {
            rests[name]: F.expr(
                f"IF({_may_lose_precision_sql(name)}, double({amount} - CAST(`{name}` AS {AMOUNT_TYPE})), 0D)"
            )
            for name, amount in exact_names.items()
        }
    exact_columns = {
        exact_name: F.col(name) for name, exact_name in exact_names.items()
    }
    return (
        rows.withColumns(exact_columns | doubles)
        .withColumns(residuals)
        .drop(*exact_columns)
    )


def to_terms(value: str) -> Column:
    """Convert a SQL expression of type double to a single-element array of terms."""
    return F.expr(f"array({_term_sql(value)})")


def sum_terms(terms: str, window: WindowSpec | None = None) -> Column:
    """Return an aggregate that sums a terms column over a few rows, such as the quarters in a window frame.

    Band 0 amounts are summed, and only the rare terms in higher bands are collected.
    """
    band_zero_sum = F.expr(
        f"sum(get(filter(`{terms}`, term -> term.band = 0), 0).amount)"
    )
    high_terms = F.expr(
        f"collect_list(IF(array_max(`{terms}`.band) > 0, filter(`{terms}`, term -> term.band > 0), NULL))"
    )
    if window:
        band_zero_sum = band_zero_sum.over(window)
        high_terms = high_terms.over(window)
    band_zero_term = F.struct(
        F.lit(0).alias("band"), F.coalesce(band_zero_sum, F.lit(0)).alias("amount")
    )
    return F.concat(F.array(band_zero_term), F.flatten(high_terms))


def as_double(terms: str) -> Column:
    """Sum each array of terms and round the result to the nearest double."""
    return F.expr(_nearest_double_sql(f"`{terms}`"))


def as_doubles(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that converts each terms column to a double of the same name."""
    return {column: as_double(column) for column in columns}


def rest(terms: str, rounded_column: str) -> Column:
    """Return the residual of ``terms`` minus ``rounded_column``, to order sums that round to the same double."""
    negated_term = _term_sql(f"-`{rounded_column}`")
    return F.expr(
        f"IF({_may_lose_precision_sql(rounded_column)}, {_nearest_double_sql(f'array_append(`{terms}`, {negated_term})')}, 0D)"
    )


def _may_lose_precision_sql(column: str) -> str:
    return f"abs(`{column}`) >= {DOUBLE_PRECISION_LIMIT} AND abs(`{column}`) < double('inf')"


def _term_sql(value: str) -> str:
    return f"named_struct('band', {_band_sql(value)}, 'amount', {_amount_sql(value)})"


def _band_sql(value: str) -> str:
    _, exponent = _mantissa_and_exponent_sql(value)
    return f"IF(abs({value}) >= 1e{AMOUNT_DIGITS}, int((int({exponent}) - {AMOUNT_DIGITS}) div {BAND_DIGITS}) + 1, 0)"


def _amount_sql(value: str) -> str:
    """Return SQL for a value's decimal amount within its band.

    Large values are scaled by rewriting the exponent in their string form, because division would change their digits.
    """
    mantissa, exponent = _mantissa_and_exponent_sql(value)
    scaled_exponent = f"{AMOUNT_DIGITS - BAND_DIGITS} + (int({exponent}) - {AMOUNT_DIGITS}) % {BAND_DIGITS}"
    scaled = f"CAST(concat({mantissa}, 'E', {scaled_exponent}) AS {AMOUNT_TYPE})"
    return f"IF(abs({value}) >= 1e{AMOUNT_DIGITS}, {scaled}, CAST({value} AS {AMOUNT_TYPE}))"


def _mantissa_and_exponent_sql(value: str) -> list[str]:
    """Return SQL for the mantissa and exponent of a large double.

    A total that overflowed to infinity is treated as 2E308, just above the largest double.
    """
    return [
        f"substring_index(replace({value}, 'Infinity', '2E308'), 'E', {index})"
        for index in (1, -1)
    ]


def _nearest_double_sql(terms: str) -> str:
    """Return SQL that sums terms band by band with carry propagation and parses the digits as a double.

    A negative sum never resolves its borrow and yields null, so both signs are tried and the non-null result is used.
    """
    base = 10**BAND_DIGITS
    band_sum = f"""aggregate(
        {terms},
        CAST((so_far.carry - pmod(so_far.carry, {base})) / {base} AS DECIMAL(38, 0)),
        (sum, term) -> IF(term.band = place, sum + sign * CAST(replace(term.amount, '.') AS DECIMAL(38, 0)), sum))"""
    carried_sum = f"""aggregate(
        sequence(0, array_max({terms}.band) + 5),
        named_struct('carry', CAST(0 AS DECIMAL(38, 0)), 'digits', 'e-{BAND_DIGITS + DECIMALS}'),
        (so_far, place) -> named_struct(
            'carry', {band_sum}, 'digits', lpad(pmod(so_far.carry, {base}), {BAND_DIGITS}, '0') || so_far.digits),
        so_far -> IF(so_far.carry = 0, sign * double(so_far.digits) + 0D, NULL))"""
    signed_sum = f"array_max(transform(array(1, -1), sign -> {carried_sum}))"
    return f"IF(size({terms}) = 1 AND {terms}[0].band = 0, double({terms}[0].amount), {signed_sum})"
