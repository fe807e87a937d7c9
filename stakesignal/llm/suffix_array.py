"""Build a generalized suffix array and longest common prefixes (LCP) using joins and aggregations.

Each suffix is a row of ``position``, ``symbol`` and ``length``. Positions are consecutive within a
sequence, and ``length`` is the number of symbols from that position to the end of the sequence. A
suffix's ``rank`` is the number of smaller suffixes, so equal suffixes share a rank and the next
larger suffix has that rank plus their count.
"""

from dataclasses import dataclass
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakesignal.operators.joins import lookup_join, skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import with_running_aggregates
from stakesignal.session import shuffle_partitions

# A rank is a hot key if its suffix count exceeds both this value and the average rows per task.
MIN_HOT_SUFFIXES = 1000

_SUFFIX_COLUMNS = ("position", "length", "digest")


@dataclass(frozen=True)
class SuffixArray:
    """``levels[k]`` ranks suffixes by their first ``2 ** k`` symbols, for sequences that were not yet fully ranked.

    A suffix is ``tied`` while a different suffix shares its rank. ``settles`` marks the level where its rank becomes final.
    """

    levels: list[DataFrame]
    block_width: int

    def ranks(self) -> DataFrame:
        """Return the ``position``, ``length`` and final ``rank`` of each suffix."""
        return (
            reduce(DataFrame.union, self.levels)
            .filter("settles")
            .select("position", "length", "rank")
        )

    def common_prefixes(self, pairs: DataFrame) -> DataFrame:
        """Add an ``lcp`` column to pairs of distinct suffixes ``a`` and ``b``, each a struct of position and length.

        Starting at the top level, a pair advances by ``2 ** k`` symbols if both sides have the same
        rank at level k. Distinct suffixes can only share a rank while they are tied.
        """
        columns = [*pairs.columns, "lcp"]
        pairs = pairs.withColumn("lcp", F.lit(0))
        for level, ranked in reversed(list(enumerate(self.levels[:-1]))):
            tied_ranks = ranked.filter("tied").selectExpr(
                "position AS ahead", "length AS left", "rank AS found"
            )
            for side in "ab":
                join_keys = {
                    "ahead": F.expr(f"{side}.position + lcp"),
                    "left": F.expr(f"{side}.length - lcp"),
                }
                pairs = lookup_join(
                    pairs.withColumns(join_keys), tied_ranks, list(join_keys), "left"
                )
                pairs = pairs.withColumnRenamed("found", f"rank_{side}")
            pairs = pairs.withColumn(
                "lcp", F.expr(f"lcp + IF(rank_a = rank_b, {2**level}, 0)")
            ).select(columns)
        return pairs


def sort_suffixes(suffixes: DataFrame) -> SuffixArray:
    """Rank the suffixes in a materialized DataFrame by prefix doubling. Symbols must be non-negative integers.

    With n symbols already sorted, each pass breaks ties using the rank n positions ahead. A rank is
    final once the digests show that all its suffixes are equal. As a result, the input shrinks between
    passes, duplicates add no extra passes, and the pass count is logarithmic in the longest common prefix.
    """
    num_suffixes = suffixes.count()
    # Use about sqrt(n) blocks of sqrt(n) rows each to bound the size of every window partition.
    block_width = isqrt(num_suffixes) + 1
    skew_threshold = max(
        MIN_HOT_SUFFIXES, num_suffixes // shuffle_partitions(suffixes.sparkSession)
    )
    reverse_window = Window.partitionBy(F.expr("position + length")).orderBy("length")
    sequence_window = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    suffixes = suffixes.withColumn(
        "digest", F.bit_xor(F.xxhash64("symbol", "length")).over(reverse_window)
    )
    levels = [
        materialize(
            _split_skewed_ranks(
                suffixes.selectExpr(*_SUFFIX_COLUMNS, "0L AS rank", "symbol AS next"),
                block_width,
            )
        )
    ]
    while (
        largest_group := levels[-1]
        .filter("tied")
        .select("size")
        .orderBy(F.desc("size"))
        .first()
    ):
        next_rank = F.lag("rank", 2 ** (len(levels) - 1), -1).over(reverse_window)
        rank_pairs = (
            levels[-1]
            .withColumns(
                {"next": next_rank, "open": F.bool_or("tied").over(sequence_window)}
            )
            .filter("open")
        )
        is_skewed = F.col("tied") & (F.col("size") > skew_threshold)
        ranked = _split(rank_pairs.filter(~is_skewed))
        if largest_group.size > skew_threshold:
            ranked = ranked.union(
                _split_skewed_ranks(rank_pairs.filter(is_skewed), block_width)
            )
        levels.append(materialize(ranked))
    return SuffixArray(levels, block_width)


def _split(suffixes: DataFrame) -> DataFrame:
    """Split each tied ``rank`` by sorting on ``next``. Suffixes with a final rank pass through as single-row groups."""
    partition_key = F.expr("IF(tied, rank, -1 - position)")
    rank_window = Window.partitionBy("group").orderBy("next")
    peer_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    still_tied = F.min("digest").over(peer_window) < F.max("digest").over(peer_window)
    return suffixes.withColumn("group", partition_key).select(
        *_SUFFIX_COLUMNS,
        (F.col("rank") + F.rank().over(rank_window) - 1).alias("rank"),
        F.count("*").over(peer_window).alias("size"),
        still_tied.alias("tied"),
        (F.col("tied") & ~still_tied).alias("settles"),
    )


def _split_skewed_ranks(suffixes: DataFrame, block_width: int) -> DataFrame:
    """Like ``_split``, for ranks too large to sort in one task. Uses a blockwise running sum of (rank, next) counts."""
    is_tied = F.expr("min(digest) < max(digest) AS tied")
    groups = suffixes.groupBy("rank", "next").agg(F.count("*").alias("size"), is_tied)
    groups = with_running_aggregates(
        groups.withColumn("through", F.col("size")),
        ["rank"],
        "next",
        block_width,
        {"through": F.sum},
    )
    joined = skew_join(
        suffixes.select(*_SUFFIX_COLUMNS, "rank", "next"), groups, ["rank", "next"]
    )
    return joined.selectExpr(
        *_SUFFIX_COLUMNS,
        "rank + through - size AS rank",
        "size",
        "tied",
        "NOT tied AS settles",
    )
