"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "doc",
    "key",
    "kept",
    "label",
    "features",
    "prediction",
    "probability",
    "size",
    "count",
    "fingerprint",
    "position",
    "line",
    "rank",
    "host",
    "path",
    "tokens",
    "weight",
    "target",
    "draw",
    "origin",
    "score",
    "_digest",
)


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ba", "ki", "lo", "mu", "ne", "ra", "so", "ve"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(999, 60_000)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (None, generate_text(901, 30)),
    (None, None),
    (903, generate_text(902, 30)),
    (903, generate_text(902, 30)),
    (904, generate_text(903, 30)),
    (904, generate_text(904, 30)),
    (905, "Ünï \U0001f600 İSTANBUL\u00a0ß"),
    (906, LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, ...) rows, padding them with nulls and adding conflicting columns."""
    return add_conflicting_columns(
        make_df(
            spark, ((*row, *[None] * (5 - len(row))) for row in rows), DOCUMENTS_SCHEMA
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
