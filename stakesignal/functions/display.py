"""Display formatting for records and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_label() -> Column:
    """Build the label used to select a record, from its owner and company names."""
    return F.concat_ws(" — ", "person_name", "company_name")


def format_count(count: Column | str) -> Column:
    """Format as an integer with thousands separators, rounding half to even."""
    return F.format_number(count, 0)


def format_money(value: Column | str) -> Column:
    """Format as whole dollars, such as ``$1,234`` or ``$-1,235``."""
    return F.concat(F.lit("$"), format_count(value))


def format_score(score: Column | str) -> Column:
    """Format a score to one decimal place, or as ``N/A`` if it is null."""
    return F.coalesce(F.format_number(score, 1), F.lit("N/A"))
