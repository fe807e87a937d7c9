"""Text normalization: missing values, whitespace, casing and names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakesignal.rules import UNKNOWN_NAME, UNKNOWN_TICKER

# Raw values treated as null. Matching is case-sensitive and does not trim whitespace.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_UNCASED_EXCEPT_SPACE = r"[^ \p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_WORD_BREAK = "\x01 "


def sql_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal.

    Rules with many terms are written as one SQL expression, because every operation on a Column is a
    call into the JVM and hundreds of them would dominate a short job.
    """
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def null_if_missing(column: str) -> Column:
    """Replace ``MISSING_TOKENS`` with null, leaving other values unchanged."""
    return F.expr(f"IF(`{column}` IN {MISSING_TOKENS}, NULL, `{column}`)")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def title_case(text: Column | str) -> Column:
    """Convert to title case, capitalising after every uncased character, as in ``O'Brien-Lee`` and ``21St``.

    ``initcap`` only treats spaces as word boundaries, so a temporary marker and space are inserted after
    each non-space uncased character and removed afterwards.
    """
    spaced = F.regexp_replace(text, _UNCASED_EXCEPT_SPACE, "$0" + _WORD_BREAK)
    return F.replace(F.initcap(spaced), F.lit(_WORD_BREAK))


def display_name(column: str) -> Column:
    """Format an owner or issuer name for display: title case, untrimmed, never null."""
    return F.coalesce(title_case(null_if_missing(column)), F.lit(UNKNOWN_NAME))


def display_ticker(column: str) -> Column:
    """Format a ticker for display: uppercase, untrimmed, never null."""
    return F.coalesce(upper_code(column), F.lit(UNKNOWN_TICKER))


def upper_code(column: str) -> Column:
    """Uppercase a state, share class or similar code, returning null if it is missing."""
    return F.upper(null_if_missing(column))


def zip5(column: str) -> Column:
    """Extract the first five digits of a ZIP or ZIP+4 code, returning null for ``00000`` or non-matching text."""
    return F.regexp_substr(column, F.lit(r"\A(?!00000)[0-9]{5}"))


def name_words(column: str) -> Column:
    """Tokenize a name into lowercase words, preserving order and dropping initials and punctuation."""
    return F.regexp_extract_all(
        F.lower(null_if_missing(column)), F.lit(r"\p{L}{2,}"), 0
    )


def name_key(column: str) -> Column:
    """Build a join key that matches ``Jo A. Smith`` to ``SMITH, JO``; null for empty or placeholder names."""
    key = F.array_join(F.sort_array(name_words(column)), " ")
    return F.regexp_substr(key, F.lit(r"\A(?!(?:nan|none)\z).+"))


def contains_any(column: str, substrings: Iterable[str]) -> Column:
    """Check whether the column contains any of the literal substrings."""
    return F.expr(
        " OR ".join(
            f"contains(`{column}`, {sql_literal(substring)})"
            for substring in substrings
        )
        or "false"
    )
