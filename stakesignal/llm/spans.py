"""Find regex matches and their offsets using only built-in Spark functions."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES_TYPE = (
    "array<struct<start: int, end: int, value: string, before: string, after: string>>"
)


def find_all(
    text: Column, value_pattern: str, prefix_pattern: str = "", context: int = 0
) -> Column:
    """Return the leftmost non-overlapping matches of ``value_pattern`` after ``prefix_pattern``, as ``MATCHES_TYPE``.

    Neither pattern may contain capturing groups. Offsets are zero-based, end-exclusive and measured in
    code points, and each span includes the prefix. ``before`` and ``after`` hold up to ``context``
    characters, stopping at the adjacent match.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap
    lengths. Most texts have no match and are scanned only once.
    """
    pattern = f"{prefix_pattern}({value_pattern})"

    def build_spans(values: Column, matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(F.get(matches, index))).alias("start"),
                end.alias("end"),
                F.get(values, index).alias("value"),
                F.right(F.get(gaps, index), F.lit(context)).alias("before"),
                F.left(F.get(gaps, index + 1), F.lit(context)).alias("after"),
            )

        segment_lengths = F.zip_with(
            F.slice(gaps, 1, F.size(values)),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return F.transform(
            prefix_scan(segment_lengths, F.size(values), add), build_span
        )

    def build_spans_or_empty(values: Column) -> Column:
        full_matches = (
            F.regexp_extract_all(text, F.lit(pattern), 0) if prefix_pattern else values
        )
        spans = let(
            full_matches,
            lambda matches: let(
                F.split(text, pattern), lambda gaps: build_spans(values, matches, gaps)
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array().cast(MATCHES_TYPE))

    return let(F.regexp_extract_all(text, F.lit(pattern), 1), build_spans_or_empty)


def prefix_scan(
    values: Column, count: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of ``count`` non-negative values.

    The stride doubles on each pass, because appending to an array one element at a time takes quadratic time.
    """

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.greatest(count, F.lit(1))).cast("int")),
        values,
        scan_level,
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
