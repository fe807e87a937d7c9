"""Column expressions that extract URL components. Null URLs and URLs without ``://`` yield empty strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakesignal.llm.corpus import text_or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url_col: str = "url") -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing only ASCII letters."""
    return F.translate(
        F.regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url_col: str = "url") -> Column:
    return F.regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 2)


def url_query(url_col: str = "url") -> Column:
    return F.regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 3)
