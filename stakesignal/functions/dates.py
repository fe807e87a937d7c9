"""Filing date parsing, UTC dates and quarter arithmetic, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Matches dates such as 07-OCT-2024, with a year of 1900 or later.
DATE_PATTERN = r"\A\d\d-[A-Za-z]{3}-(?:19|[2-9]\d)\d\d\z"
MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def parse_date(column: str) -> Column:
    """Parse a ``dd-MMM-yyyy`` string, returning null for other formats and invalid dates."""
    month = F.find_in_set(F.upper(F.substring(column, 4, 3)), F.lit(MONTHS))
    iso_date = F.concat_ws(
        "-", F.substring(column, 8, 4), month.cast("string"), F.substring(column, 1, 2)
    )
    return F.when(F.rlike(column, F.lit(DATE_PATTERN)), iso_date.try_cast("date"))


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros(`{column}`)"
    midnight_micros = f"({micros} - pmod({micros}, {MICROS_PER_DAY}))"
    return F.expr(f"date_from_unix_date(int({midnight_micros} div {MICROS_PER_DAY}))")


def quarter_of_date(date: Column | str) -> Column:
    """Convert a date to a calendar quarter index; consecutive quarters differ by one."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_of_label(column: str) -> Column:
    """Convert a label such as ``2025q3`` to a quarter index."""
    return F.expr(f"int(left(`{column}`, 4)) * 4 + int(right(`{column}`, 1)) - 1")


def quarter_label(column: str) -> Column:
    """Format a quarter index as a label such as ``2025q3``."""
    return F.expr(
        f"concat(lpad(string(`{column}` div 4), 4, '0'), 'q', string(`{column}` % 4 + 1))"
    )
