"""An exact edit-distance join that avoids an all-pairs comparison.

Split a string into k + 1 segments. Any string within k edits contains one of those segments unchanged,
at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings are therefore
compared only within *buckets* keyed by a shared segment. Common segments such as " capital l.p."
produce oversized buckets, which are split recursively by removing the shared segment and segmenting
again: the remainders of two similar strings are still within k edits. No match is lost, and the number
of comparisons stays proportional to the number of bucket entries and near-duplicate pairs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.operators.joins import skew_join, sparse_join
from stakesignal.operators.lineage import materialize
from stakesignal.session import shuffle_partitions


def edit_distance_join(
    left: DataFrame,
    right: DataFrame | None,
    on: Sequence[str],
    text_col: str,
    max_edits: int,
    split_threshold: int = 64,
) -> DataFrame:
    """Return distinct pairs of strings that match on the ``on`` join keys and are within ``max_edits`` edits.

    The result has the join keys, ``left_text``, ``right_text`` and ``edit_distance``. Nulls never match.
    If ``right`` is None, ``left`` is self-joined and each pair of different strings is returned once.
    A bucket with more than ``split_threshold`` strings on both sides is split further.
    """
    is_self_join = right is None
    num_partitions = shuffle_partitions(left.sparkSession)

    def get_distinct_texts(df: DataFrame) -> DataFrame:
        texts = df.selectExpr(*on, f"`{text_col}` AS text").dropna()
        return materialize(texts.distinct().repartition(num_partitions))

    # Emit each left string once per possible match length: its own length minus ``surplus``.
    # A self-join only needs to match the longer string of a pair against the shorter.
    length_diffs = f"explode(sequence({0 if is_self_join else -max_edits}, least({max_edits}, length(text))))"
    left_texts = get_distinct_texts(left)
    right_texts = left_texts if is_self_join else get_distinct_texts(right)
    pending = left_texts.selectExpr(
        "*", "true AS is_left", f"{length_diffs} AS surplus"
    )
    pending = pending.union(right_texts.selectExpr("*", "false", "0")).selectExpr(
        "*",
        "text AS rest",
        f"xxhash64({', '.join([*on, 'length(text) - surplus'])}) AS bucket",
    )

    finalized = []
    while not (finalized and pending.isEmpty()):
        segmented = _bucket_by_segment(pending, max_edits)
        # A bucket is final once its right-side strings are too short to remove another segment.
        buckets = segmented.groupBy("bucket").agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
            F.expr(f"bool_and(length(rest) - surplus > {max_edits}) AS divisible"),
        )
        # Most buckets yield no candidates, or only a self-match. Prune them so their strings are never shuffled.
        buckets = buckets.filter(
            f"rights > 0 AND lefts > {int(is_self_join)}"
        ).selectExpr(
            "bucket",
            f"least(lefts, rights) > {split_threshold} AND divisible AS crowded",
        )
        bucketed = sparse_join(segmented, materialize(buckets), ["bucket"])
        bucketed = materialize(
            bucketed.withColumn("rest", F.expr("IF(crowded, rest, NULL)"))
        )
        finalized.append(bucketed.filter("NOT crowded"))
        pending = bucketed.filter("crowded").drop("crowded")

    entries = reduce(DataFrame.unionByName, finalized)
    candidates = skew_join(
        entries.filter("is_left").selectExpr("bucket", *on, "text AS left_text"),
        entries.filter("NOT is_left").selectExpr("bucket", *on, "text AS right_text"),
        ["bucket", *on],
    )
    if is_self_join:
        candidates = candidates.filter(
            "length(left_text) > length(right_text) OR left_text > right_text"
        )
    distance = (
        f"bigint(levenshtein(left_text, right_text, {max_edits})) AS edit_distance"
    )
    return (
        candidates.selectExpr(*on, "left_text", "right_text", distance)
        .filter("edit_distance >= 0")
        .distinct()
    )


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one bucket per candidate segment, and remove that segment from ``rest``.

    Right-side strings are split evenly. Left-side strings emit segment i at every shift consistent
    with i edits before it and the remaining edits after it.
    """
    num_segments = max_edits + 1
    segment_shifts = ", ".join(
        f"({i}, {shift})" for i in range(num_segments) for shift in range(-i, i + 1)
    )
    target_length = "(length(rest) - surplus)"
    return (
        entries.selectExpr("*", f"inline(array({segment_shifts})) AS (segment, shift)")
        .filter(
            f"IF(is_left, abs(surplus - shift) <= {max_edits} - segment, shift = 0)"
        )
        .selectExpr(
            "*",
            f"int({target_length} * segment div {num_segments}) + shift AS start",
            f"int({target_length} * (segment + 1) div {num_segments}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .withColumns(
            {
                "bucket": F.expr(
                    "xxhash64(bucket, segment, substr(rest, start + 1, stop - start))"
                ),
                "rest": F.expr("left(rest, start) || substr(rest, stop + 1)"),
            }
        )
        .select(entries.columns)
    )
