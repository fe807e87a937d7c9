"""Finding personal data: the identifiers that rules recognise, and those that the corpus gives away.

Recognised e-mail addresses, IP addresses, card numbers and telephone numbers are the seeds. The
words around them and their shapes become patterns, and patterns that prove reliable find what the
rules miss: a number without its country code, a mistyped card, an address written with ``[at]``.

Only built-in functions are used. The texts are searched once, and only their mentions are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.bootstrapping import BootstrapSettings, BootstrapResult, bootstrap
from stakesignal.llm.corpus import keyed, row_key, text_or_empty
from stakesignal.llm.identifiers import (
    NON_PII_PATTERN,
    RECOGNIZERS,
    Recognizer,
    normalize_identifier,
    find_mentions,
    extract_context_patterns,
)
from stakesignal.llm.spans import prefix_scan, let
from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize, release

# The kind of dates and amounts. It competes with the others for patterns, and is never reported.
NON_PII_KIND = "impersonal"

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, learned: boolean, confidence: double>>"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """The documents with a new or replaced column ``personal_data``, of the type ``SPANS``.

    Each recognizer gives its valid leftmost non-overlapping matches, with confidence 1. The ``learned``
    spans overlap none of those. They are all the mentions of the identifiers that trusted patterns
    found, of recognised ones in another spelling, and of the further ``seeds`` (kind, value), which may
    bring kinds of their own. Positions count code points from 0, the end excluded. Spans are in order of
    start, ties by end and kind.

    Null and empty texts have no spans, and long ones are searched in full. Repeated rows get the same
    spans and count once as evidence. Ids may be null or repeated, other columns pass through, seeds with a
    null are ignored, and an empty table gives no rows.
    """
    found = collect_mentions(docs, recognizers)
    learned = learn_identifiers(found, seeds, settings)
    recognised = found.filter(F.col("kind") != NON_PII_KIND).selectExpr(
        "*", "false AS learned", "1D AS confidence"
    )
    inferred = lookup_join(
        found.filter("kind IS NULL").drop("kind"), learned.instances, ["instance"]
    )
    inferred = inferred.filter(F.col("kind") != NON_PII_KIND).withColumn(
        "learned", F.lit(True)
    )
    span = F.struct("start", "end", "kind", "learned", "confidence").alias("span")
    spans = recognised.select("row_key", span).union(inferred.select("row_key", span))
    per_row = materialize(
        spans.groupBy("row_key").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )
    release(found, *learned)
    with_spans = F.col("doc").withField(
        "personal_data", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    return (
        lookup_join(keyed(docs), per_row, ["row_key"], "left")
        .select(with_spans.alias("doc"))
        .select("doc.*")
    )


def collect_mentions(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """A written table of all that could be an identifier: row_key, start, end, kind (if known), instance, patterns."""
    found = docs.select(
        row_key(), F.inline(find_mentions(text_or_empty(), recognizers))
    )
    value = F.col("match.value")
    return materialize(
        found.select(
            "row_key",
            "match.start",
            "match.end",
            F.coalesce(
                "kind", F.when(value.rlike(NON_PII_PATTERN), NON_PII_KIND)
            ).alias("kind"),
            normalize_identifier(value).alias("instance"),
            extract_context_patterns(F.col("match")).alias("patterns"),
        )
    )


def learn_identifiers(
    found: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> BootstrapResult:
    """The identifiers and the patterns that collected mentions give, for review or for ``find_personal_data``."""
    known = found.select("instance", "kind")
    if seeds is not None:
        known = known.union(seeds.select(normalize_identifier(F.col("value")), "kind"))
    return bootstrap(
        found.select(F.explode("patterns").alias("pattern"), "instance"),
        known.dropna(),
        settings,
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the spans of ``personal_data`` in each text by their kind, as ``[email]``, and drop that column.

    Overlapping spans give one mark, that of the first. A text without spans, null or not, stays as it is.
    """
    spans = F.col("personal_data")

    def rewritten(chars: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def up_to_mark(span: Column, place: Column) -> Column:
            start = F.coalesce(F.get(reached, place - 1), F.lit(0))
            marked = F.format_string(
                "%s[%s]", between(start, span["start"]), span["kind"]
            )
            return F.when(span["start"] >= start, marked)

        return F.concat(
            F.array_join(F.transform(spans, up_to_mark), ""),
            between(F.array_max(reached), F.size(chars)),
        )

    characters = F.regexp_extract_all(text_or_empty(), F.lit("(?s)."), 0)
    ends = prefix_scan(spans["end"], F.size(spans), F.greatest)
    text = let(
        characters, lambda chars: let(ends, lambda reached: rewritten(chars, reached))
    )
    return docs.withColumn(
        "text", F.when(F.size(spans) > 0, text).otherwise(F.col("text"))
    ).drop("personal_data")
