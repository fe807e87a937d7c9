"""Extract collocations with set-oriented mining (SETM; Houtsma and Swami, 1995).

All word occurrences are stored sorted by text segment and position. Then, for each phrase length:

1. The stored relation is merge-joined with itself on segment and adjacent position, which adds one word.
2. The results are grouped and counted, first per block and then over the whole corpus.
3. They are semi-joined with the frequent groups, and the remaining rows are stored for the next length.

A phrase is never more frequent than its subphrases, so pruning is lossless. Phrases are identified by ids
rather than hashes, so all counts are exact. Each block shuffles one row per phrase, however common it is.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.occurrences import Occurrences, word_blocks
from stakesignal.llm.workers import prepare_workers, utf8_bytes
from stakesignal.operators.joins import lookup_join, sparse_join
from stakesignal.operators.lineage import materialize, release
from stakesignal.operators.ordering import top_k_per_group

UNDETERMINED = "und"

# Scores are Dice coefficients in millionths, rounded down.
SCORE_SCALE = 1_000_000

# Counts are multiplied in this type, since the products may overflow 64 bits.
_WIDE_DECIMAL = "DECIMAL(20, 0)"

# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BLOCK_SCHEMA = "relation binary, groups binary"

Reader = Callable[[bytes, bytes], Occurrences]


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    per_language: int = 2000,
    nested_percent: int = 80,
) -> DataFrame:
    """Return the top phrases per language: lang, rank, phrase, count, left_count, right_count, lang_words, score.

    The candidates are the ``frequent_phrases`` of two or more words. Each split point gives the Dice
    coefficient ``2 * count / (left_count + right_count)``. The score is the minimum, taking the first split
    on ties. A candidate is dropped if a longer one that contains it has at least ``nested_percent`` percent
    of its count. Ranks start at 1, ordered by score, then count, then the phrase's UTF-8 bytes.

    A null language becomes ``und``. Null and empty texts have no words, long texts are not truncated, and
    rows are not deduplicated. Ids and other columns are ignored. Empty input returns no rows.
    """
    candidates = frequent_phrases(docs, min_count, max_words).filter("size(words) > 1")
    dice_expr = f"CAST(count AS {_WIDE_DECIMAL}) * {2 * SCORE_SCALE} div (CAST(l AS {_WIDE_DECIMAL}) + suffix_counts[cut])"
    min_split_expr = f"array_min(transform(prefix_counts, (l, cut) -> named_struct('score', {dice_expr}, 'cut', cut)))"
    scored = candidates.withColumn("weakest", F.expr(min_split_expr)).selectExpr(
        "lang",
        "array_join(words, ' ') AS phrase",
        "count",
        "prefix_counts[weakest.cut] AS left_count",
        "suffix_counts[weakest.cut] AS right_count",
        "lang_words",
        "weakest.score",
    )
    is_nested = (
        F.col("longer_count").cast(_WIDE_DECIMAL) * 100
        >= F.col("count").cast(_WIDE_DECIMAL) * nested_percent
    )
    non_nested = scored.join(
        _nested_counts(candidates), ["lang", "phrase"], "left"
    ).filter(~is_nested.eqNullSafe(True))
    order_by = [F.desc("score"), F.desc("count"), "phrase"]
    ranked = top_k_per_group(
        non_nested.select(scored.columns), ["lang"], order_by, per_language, "rank"
    )
    return ranked.select("lang", "rank", *scored.columns[1:])


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return the n-grams of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Texts are lowercased (ASCII only), split into segments at punctuation and line breaks, and tokenized on
    spaces and tabs. Overlapping occurrences count, and no n-gram spans two segments. The columns are ``lang``,
    ``words``, ``count``, the counts of the subphrases before and after each split point (``prefix_counts``,
    ``suffix_counts``), and the language's total word count (``lang_words``).
    """
    conf = docs.sparkSession.conf
    previous_cleanup = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return reduce(
            DataFrame.unionByName,
            _frequent_phrases_by_length(docs, min_count, max_words),
        ).drop("phrase_id")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_cleanup)


def _frequent_phrases_by_length(
    docs: DataFrame, min_count: int, max_words: int
) -> list[DataFrame]:
    """Return one materialized DataFrame of frequent phrases per phrase length."""
    prepare_workers(docs.sparkSession)
    blocks = _word_relation(docs)
    reader = Occurrences.unpack
    groups = _block_groups(blocks, reader, "head string, tail binary")
    vocabulary = materialize(_sum_group_counts(groups))
    frequent_groups = _filter_frequent_groups(vocabulary, min_count)
    levels = [_annotate_words(frequent_groups, vocabulary)]
    release(vocabulary)
    while len(levels) < max_words and not frequent_groups.isEmpty():
        pruned_blocks = _semi_join_frequent(blocks, reader, groups, frequent_groups)
        release(blocks, frequent_groups)
        blocks, reader = pruned_blocks, _read_extended
        groups = _block_groups(blocks, reader, "head bigint, tail bigint")
        frequent_groups = _filter_frequent_groups(_sum_group_counts(groups), min_count)
        levels.append(_annotate_phrases(frequent_groups, levels[-1]))
    release(blocks, frequent_groups)
    return levels


def _word_relation(docs: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_to_record_batch, word_blocks(batch["lang"], batch["text"]))

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")
    return _materialize_blocks(
        docs.select(lang, utf8_bytes()).mapInArrow(tokenize_batches, _BLOCK_SCHEMA)
    )


def _read_extended(relation: bytes, groups: bytes) -> Occurrences:
    return Occurrences.unpack(relation, groups).extended()


def _block_groups(blocks: DataFrame, reader: Reader, key_schema: str) -> DataFrame:
    """Return each block's groups with their index and count. They are cheaper to recompute than to store."""

    def count_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relation, groups, block in zip(*batch.columns):
                occurrences = reader(relation.as_py(), groups.as_py())
                num_groups = len(occurrences.groups)
                columns = [
                    *occurrences.groups.columns,
                    pa.repeat(block, num_groups),
                    pa.arange(0, num_groups),
                    occurrences.counts(),
                ]
                yield from pa.table(
                    columns, ["head", "tail", "block", "group", "count"]
                ).to_batches(1 << 16)

    return blocks.mapInArrow(
        count_groups, f"{key_schema}, block bigint, group bigint, count bigint"
    )


def _sum_group_counts(groups: DataFrame) -> DataFrame:
    return groups.groupBy("head", "tail").agg(F.sum("count").alias("count"))


def _filter_frequent_groups(counts: DataFrame, min_count: int) -> DataFrame:
    """Keep the groups that are frequent across the corpus, materializing them so their ids are stable."""
    frequent_groups = counts.filter(F.col("count") >= min_count).hint("rebalance")
    return materialize(
        frequent_groups.withColumn("phrase_id", F.monotonically_increasing_id())
    )


def _semi_join_frequent(
    blocks: DataFrame, reader: Reader, groups: DataFrame, frequent_groups: DataFrame
) -> DataFrame:
    """Materialize the occurrences of the frequent groups. Each block receives only the groups it contains."""

    def prune_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relation, block_groups, *id_lists in zip(*batch.columns):
                group_indices, phrase_ids = (
                    id_list.values.to_numpy() for id_list in id_lists
                )
                yield _to_record_batch(
                    reader(relation.as_py(), block_groups.as_py()).semi_joined(
                        group_indices, phrase_ids
                    )
                )

    matched_groups = sparse_join(
        groups.drop("count"), frequent_groups, ["head", "tail"]
    )
    # One aggregation fills both lists from the same rows, so they stay aligned, at a third of the size of structs.
    ids_by_block = matched_groups.groupBy("block").agg(
        F.expr("collect_list(int(group)) AS numbers"),
        F.expr("collect_list(phrase_id) AS ids"),
    )
    # Force a sort-merge join: the rows are few but large, and must not be mistaken for a broadcastable side.
    joined = blocks.hint("merge").join(ids_by_block, "block")
    return _materialize_blocks(
        joined.select("relation", "groups", "numbers", "ids").mapInArrow(
            prune_blocks, _BLOCK_SCHEMA
        )
    )


def _to_record_batch(block: Occurrences) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([part], pa.binary()) for part in block.pack()], ["relation", "groups"]
    )


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _annotate_words(frequent_groups: DataFrame, vocabulary: DataFrame) -> DataFrame:
    lang_totals = materialize(
        vocabulary.groupBy("head").agg(F.sum("count").alias("lang_words"))
    )
    words = lookup_join(frequent_groups, lang_totals, ["head"]).selectExpr(
        "phrase_id",
        "head AS lang",
        "array(string(tail)) AS words",
        "count",
        "CAST(array() AS array<bigint>) AS prefix_counts",
        "CAST(array() AS array<bigint>) AS suffix_counts",
        "lang_words",
    )
    return materialize(words)


def _annotate_phrases(
    frequent_groups: DataFrame, previous_level: DataFrame
) -> DataFrame:
    """Build each phrase's words and prefix and suffix counts from its head and tail subphrases."""
    phrases = frequent_groups.selectExpr(
        "head", "tail", "phrase_id AS own_id", "count AS own_count"
    )
    for side in ("head", "tail"):
        joined = lookup_join(
            phrases.withColumnRenamed(side, "phrase_id"), previous_level, ["phrase_id"]
        )
        phrases = joined.withColumn(side, F.struct(*previous_level.columns)).drop(
            *previous_level.columns
        )
    return materialize(
        phrases.selectExpr(
            "own_id AS phrase_id",
            "head.lang",
            "array_append(head.words, element_at(tail.words, -1)) AS words",
            "own_count AS count",
            "array_append(head.prefix_counts, head.count) AS prefix_counts",
            "array_prepend(tail.suffix_counts, tail.count) AS suffix_counts",
            "head.lang_words",
        )
    )


def _nested_counts(candidates: DataFrame) -> DataFrame:
    """Return, for each nested phrase, the maximum count of the longer candidates that contain it."""
    subphrases = (
        candidates.filter("size(words) > 2")
        .withColumn("length", F.expr("explode(sequence(2, size(words) - 1))"))
        .withColumn("first", F.expr("explode(sequence(1, size(words) - length + 1))"))
    )
    phrase = F.expr("array_join(slice(words, first, length), ' ') AS phrase")
    return subphrases.groupBy("lang", phrase).agg(F.max("count").alias("longer_count"))
