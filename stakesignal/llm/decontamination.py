"""Detect benchmark items in documents using SimHash fingerprints of item-sized windows.

Every window of every document is fingerprinted at each size that an item needs, and looked up in a
multi-index of the items. A hit within the Hamming radius is verified by an exact similarity: the fraction
of the item's shingle weight present at that position in the document. Shingles shared by many items are
down-weighted, so that a common template doesn't count as a leak.

No radius covers every sufficiently similar copy, since edits perturb fingerprints randomly. The few outside
it are found through each item's rarest shingles, by scoring every possible start position around them.

Words are lowercased runs of letters and digits, so matching ignores spacing, case and punctuation.
The documents are read once and never shuffled. The benchmark is distributed to the executors as files in
the shared directory, is never collected to the driver, and takes about 50 bytes per word in each worker.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.arrays import ngram_hashes, simhash, sorted_positions
from stakesignal.llm.corpus import row_key
from stakesignal.llm.shingle_index import (
    ROUNDING_TOLERANCE,
    AnchorIndex,
    distinct_weights,
    neighboring_positions,
)
from stakesignal.llm.window_index import MultiIndex, window_fingerprints
from stakesignal.llm.words import TokenizedTexts, fold_letter_or_digit
from stakesignal.llm.workers import (
    apply_text_udf,
    read_distributed_table,
    distribute_table,
)
from stakesignal.operators.joins import lookup_join, skew_join
from stakesignal.operators.lineage import materialize

# Fingerprints use word bigrams, which are far less sensitive to a changed word than longer shingles.
FEATURE_WORDS = 2
# An item that is longer than its window size is indexed at up to this many evenly spaced offsets.
WINDOWS_PER_ITEM = 3

# Size of the lookup table used to quickly discard shingles that occur in no item.
_PREFILTER_SLOTS = 1 << 22

_MATCH_TYPE = pa.struct(
    {
        "item": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
    }
)
_MATCHES_TYPE = (
    "array<struct<item: bigint, start: bigint, end: bigint, similarity: double>>"
)


@dataclass(frozen=True)
class LeakSearchSettings:
    """Settings for benchmark leak detection.

    Item lengths are rounded down to a geometric series of window sizes with ratio ``size_step``,
    so the cost grows with the logarithm of their range; 1 gives every length its own size. The
    benchmark is stored in shards of about ``shard_words`` words. Unless the search is ``exhaustive``,
    copies outside the radius are missed.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    size_step: float = 1.2
    shard_words: int = 200_000
    exhaustive: bool = True

    def window_size(self, num_features: int) -> int:
        size = 1
        while (
            next_size := max(size + 1, round(size * self.size_step))
        ) <= num_features:
            size = next_size
        return size


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated`` and ``leaks``.

    A leak is (``start``, ``end``, ``item_id``, ``similarity``), with code point offsets and an exclusive end.
    An item matches, regardless of the radius, if a passage up to 25% longer than it contains at least
    ``min_similarity`` of its shingle weight. An item shorter than a shingle uses a window of its own
    size and must match word for word; one without words matches nothing. An item's leaks don't overlap,
    and ties in similarity go to the first passage.

    Null and empty texts are clean, and long ones are searched in full. Matching depends only on the text, so
    null ids and duplicate rows are treated like any others. Identical items with different ids are all
    reported. Other columns are ignored. Empty input returns no rows, and an empty benchmark no leaks.
    """
    leaks = F.sort_array(
        F.collect_set(F.struct("start", "end", "item_id", "similarity"))
    ).alias("leaks")
    leaks_by_key = materialize(
        find_leaks(docs, benchmark, search).groupBy("row_key").agg(leaks)
    )
    return lookup_join(
        docs.select(row_key()), leaks_by_key, ["row_key"], "left"
    ).selectExpr(
        "row_key.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Drop the documents that ``flag_contaminated`` would flag, keeping all columns. Uses a filter, not a join."""
    return docs.filter(
        F.size(
            _matches_column(_weighted_items(benchmark, search.shingle_words), search)
        )
        == 0
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchSettings
) -> DataFrame:
    """Return one row per verified match: ``row_key``, ``item_id``, ``start``, ``end`` and ``similarity``."""
    items = _weighted_items(benchmark, search.shingle_words)
    item_ids = items.select("item", F.explode("item_ids").alias("item_id"))
    matches = docs.select(
        row_key(), _matches_column(items, search).alias("matches")
    ).select("row_key", F.inline("matches"))
    return skew_join(materialize(matches), item_ids, ["item"]).drop("item")


def _matches_column(items: DataFrame, search: LeakSearchSettings) -> Column:
    """Build a column of the verified item matches in ``text``."""
    num_shards = max(
        1,
        ceil((items.agg(F.sum(F.size("words"))).first()[0] or 0) / search.shard_words),
    )
    flat_items = items.select("item", "words", "shingles.shingle", "shingles.weight")
    shards = distribute_table(flat_items.repartition(num_shards, "item"))
    return apply_text_udf(
        items.sparkSession, partial(_match_batch, shards, search), _MATCHES_TYPE
    )


def _match_batch(
    shards: tuple[str, ...], search: LeakSearchSettings, texts: list[bytes]
) -> pa.Array:
    return _get_matcher(shards, search).match(texts)


@lru_cache(maxsize=1)
def _get_matcher(shards: tuple[str, ...], search: LeakSearchSettings) -> "_Matcher":
    """Index the benchmark once per worker and reuse the matcher across its tasks."""
    return _Matcher(read_distributed_table(shards).sort_by("item"), search)


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return one ``item`` per distinct sequence of ``words``, with its ``item_ids`` and IDF-weighted ``shingles``."""
    hashed = apply_text_udf(
        benchmark.sparkSession,
        partial(_hash_items, shingle_words),
        "words array<bigint>, shingles array<bigint>",
    )
    items = materialize(
        benchmark.select(F.struct("item_id").alias("name"), hashed.alias("hashed"))
        .filter("size(hashed.words) > 0")
        .groupBy(
            F.xxhash64("hashed.words").alias("item"), "hashed.words", "hashed.shingles"
        )
        .agg(F.collect_set("name")["item_id"].alias("item_ids"))
    )
    item_shingles = items.select("item", F.explode("shingles").alias("shingle"))
    weights = item_shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    shingles = F.collect_list(F.struct("shingle", "weight")).alias("shingles")
    weighted_shingles = (
        skew_join(item_shingles, weights, ["shingle"]).groupBy("item").agg(shingles)
    )
    return materialize(items.drop("shingles").join(weighted_shingles, "item"))


def _hash_items(shingle_words: int, texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts, fold_letter_or_digit)
    sequences = np.split(words.hashes, words.offsets[1:-1])
    shingles = [
        np.unique(ngram_hashes(hashes, min(shingle_words, len(hashes))))
        for hashes in sequences
    ]
    columns = [
        pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
        for rows in (sequences, shingles)
    ]
    return pa.StructArray.from_arrays(columns, ["words", "shingles"])


class _Item:
    """An item's word hashes, and its sorted shingle hashes with their weights."""

    __slots__ = "key", "words", "shingles", "weights", "slack"

    def __init__(
        self, key: int, words: np.ndarray, shingles: np.ndarray, weights: np.ndarray
    ):
        self.key, self.words = key, words.view(np.uint64)
        order = np.argsort(shingles.view(np.uint64))
        self.shingles = shingles.view(np.uint64)[order]
        self.weights = weights[order]
        # Maximum number of words by which insertions may lengthen a match.
        self.slack = len(self.words) // 4

    def similarity(self, shingle_indices: np.ndarray) -> float:
        """Return the fraction of the total weight covered by the given distinct shingle indices."""
        return round(self.weights[shingle_indices].sum() / self.weights.sum(), 9)


# (text index, item, first word of the match, last word of the match, similarity)
_Occurrence = tuple[int, _Item, int, int, float]


class _Matcher:
    """Matches texts against the benchmark, indexed by window size and by anchor shingles."""

    def __init__(self, table: pa.Table, search: LeakSearchSettings):
        self.search = search
        items = [
            _Item(key.as_py(), *(field.values.to_numpy() for field in list_fields))
            for key, *list_fields in zip(*table.columns)
        ]
        self.short = {}
        for size in range(1, self._least_words):
            if items_by_hash := {
                ngram_hashes(item.words, size)[0]: item
                for item in items
                if len(item.words) == size
            }:
                self.short[size] = (
                    np.array(sorted(items_by_hash), np.uint64),
                    items_by_hash,
                )
        self.items = [item for item in items if len(item.words) >= self._least_words]
        entries_by_size = defaultdict(list)
        for item_idx, item in enumerate(self.items):
            features = ngram_hashes(item.words, FEATURE_WORDS)
            size = search.window_size(len(features))
            for offset in np.unique(
                np.linspace(0, len(features) - size, WINDOWS_PER_ITEM, dtype=int)
            ):
                entries_by_size[size].append(
                    (simhash(features[offset : offset + size]), item_idx, offset)
                )
        self.indexes, self.origins = {}, {}
        for size, entries in entries_by_size.items():
            self.indexes[size] = MultiIndex(
                np.array([entry[0] for entry in entries]), search.radius
            )
            self.origins[size] = np.array([entry[1:] for entry in entries]).T
        self.anchors = AnchorIndex(
            ((item.shingles, item.weights) for item in self.items),
            search.min_similarity,
        )
        self.lengths = np.array([len(item.words) for item in self.items], np.int64)
        self.sieve = np.zeros(_PREFILTER_SLOTS, bool)
        for item in self.items:
            self.sieve[item.shingles % _PREFILTER_SLOTS] = True

    @property
    def _least_words(self) -> int:
        return max(self.search.shingle_words, FEATURE_WORDS)

    def match(self, texts: list[bytes]) -> pa.Array:
        words = TokenizedTexts(texts, fold_letter_or_digit)
        matches: list[list[tuple]] = [[] for _ in texts]
        shingles = ngram_hashes(words.hashes, self.search.shingle_words)
        prefilter_hits = np.flatnonzero(
            self.sieve.take(shingles.view(np.int64) & (_PREFILTER_SLOTS - 1))
        )
        simhash_matches = list(self._verified(words, shingles, prefilter_hits))
        anchor_matches = (
            self._remaining(words, shingles, prefilter_hits, simhash_matches)
            if self.search.exhaustive
            else ()
        )
        for text_idx, item, first, last, similarity in (
            *self._short_items(words),
            *simhash_matches,
            *anchor_matches,
        ):
            text_start = words.text_starts[text_idx]
            matches[text_idx].append(
                (
                    item.key,
                    words.starts[first] - text_start,
                    words.ends[last] - text_start,
                    similarity,
                )
            )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _short_items(self, words: TokenizedTexts) -> Iterator[_Occurrence]:
        for size, (hashes, items_by_hash) in self.short.items():
            ngrams = ngram_hashes(words.hashes, size)
            last_match_end = defaultdict(int)
            for first in np.flatnonzero(
                sorted_positions(hashes, ngrams) < len(hashes)
            ).tolist():
                item = items_by_hash[ngrams[first]]
                text_idx = words.text_of[first]
                if (
                    last_match_end[item] <= first
                    and first + size <= words.offsets[text_idx + 1]
                ):
                    last_match_end[item] = first + size
                    yield text_idx, item, first, first + size - 1, 1.0

    def _candidates(self, words: TokenizedTexts) -> np.ndarray:
        """Return sorted (item index, text index, estimated start word) rows for the windows within the radius."""
        candidates = [np.empty((3, 0), np.int64)]
        features = ngram_hashes(words.hashes, FEATURE_WORDS)
        fingerprints_by_size = defaultdict(list)
        for size, _, fingerprints in window_fingerprints(features, self.indexes):
            fingerprints_by_size[size].append(fingerprints)
        feature_counts = np.diff(words.offsets) - FEATURE_WORDS + 1
        for size, index in self.indexes.items():
            # A text slightly shorter than a window can still contain most of an item, so treat it as one window.
            short_texts = np.flatnonzero(
                (self.search.min_similarity * size <= feature_counts)
                & (feature_counts < size)
            )
            short_fingerprints = np.array(
                [
                    simhash(
                        features[words.offsets[text_idx] :][: feature_counts[text_idx]]
                    )
                    for text_idx in short_texts
                ],
                np.uint64,
            )
            hits, entries = index.search(
                np.concatenate(
                    [short_fingerprints, *fingerprints_by_size.pop(size, [])]
                )
            )
            (item_indices, offsets), starts = self.origins[size][
                :, entries
            ], hits - len(short_texts)
            matched_short_texts = short_texts[hits[starts < 0]]
            candidates.append(
                np.array(
                    [
                        item_indices[starts < 0],
                        matched_short_texts,
                        words.offsets[matched_short_texts],
                    ]
                )
            )
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            within_text = (starts >= 0) & (
                starts + size + FEATURE_WORDS - 1 <= words.offsets[text_indices + 1]
            )
            candidates.append(
                np.array([item_indices, text_indices, starts - offsets])[:, within_text]
            )
        return np.unique(np.hstack(candidates).T, axis=0)

    def _verified(
        self, words: TokenizedTexts, shingles: np.ndarray, prefilter_hits: np.ndarray
    ) -> Iterator[_Occurrence]:
        """Yield the verified matches that have a window within the radius. An item's matches don't overlap."""
        shingle_words = self.search.shingle_words
        last_match_end = defaultdict(int)
        candidates = self._candidates(words)
        # Most candidates are false positives, with no nearby shingle that passes the prefilter.
        starts = candidates[:, 2]
        max_distance = 2 * self.lengths[candidates[:, 0]]
        has_shingles = np.searchsorted(
            prefilter_hits, starts - max_distance
        ) < np.searchsorted(prefilter_hits, starts + max_distance)
        for item_idx, text_idx, start in candidates[has_shingles].tolist():
            item = self.items[item_idx]
            # A candidate window may be off by a few words, and insertions lengthen a match.
            length, slack = len(item.words), item.slack
            if start + slack < last_match_end[item_idx] > words.offsets[text_idx]:
                continue
            low = max(start - slack, words.offsets[text_idx], last_match_end[item_idx])
            high = min(start + 2 * length, words.offsets[text_idx + 1])
            shingle_indices = sorted_positions(
                item.shingles, shingles[low : max(high - shingle_words + 1, low)]
            )
            first_hit = np.flatnonzero(shingle_indices < len(item.shingles))[:1].sum()
            shared_indices, first_seen = np.unique(
                shingle_indices[: first_hit + length - shingle_words + 1 + slack],
                return_index=True,
            )
            shared_indices, first_seen = (
                shared_indices[shared_indices < len(item.shingles)],
                first_seen[shared_indices < len(item.shingles)],
            )
            similarity = item.similarity(shared_indices)
            if len(shared_indices) and similarity >= self.search.min_similarity:
                last_match_end[item_idx] = low + first_seen.max() + shingle_words
                yield text_idx, item, low + first_seen.min(), last_match_end[
                    item_idx
                ] - 1, similarity

    def _remaining(
        self,
        words: TokenizedTexts,
        shingles: np.ndarray,
        prefilter_hits: np.ndarray,
        known_matches: list[_Occurrence],
    ) -> Iterator[_Occurrence]:
        """Yield the remaining matches via anchor shingles, regardless of fingerprint distance."""
        matched_spans = defaultdict(list)
        for _, item, first, last, _ in known_matches:
            matched_spans[item].append((first, last))
        for item_idx, anchors in self.anchors.search(shingles[prefilter_hits]):
            item = self.items[item_idx]
            yield from self._around(
                prefilter_hits[anchors], item, words, shingles, matched_spans[item]
            )

    def _around(
        self,
        anchors: np.ndarray,
        item: _Item,
        words: TokenizedTexts,
        shingles: np.ndarray,
        matched_spans: list[tuple[int, int]],
    ) -> Iterator[_Occurrence]:
        """Yield an item's non-overlapping matches around its anchors, best first, excluding ``matched_spans``."""
        shingle_words = self.search.shingle_words
        min_similarity = self.search.min_similarity
        max_shingles = len(item.words) + item.slack - shingle_words + 1
        hits = neighboring_positions(anchors, max_shingles, len(shingles))
        shingle_indices = sorted_positions(item.shingles, shingles[hits])
        text_indices = words.text_of[hits]
        is_valid = (shingle_indices < len(item.shingles)) & (
            hits + shingle_words <= words.offsets[text_indices + 1]
        )
        hits, shingle_indices, text_indices = (
            hits[is_valid],
            shingle_indices[is_valid],
            text_indices[is_valid],
        )
        ends = np.searchsorted(
            hits, np.minimum(hits + max_shingles, words.offsets[text_indices + 1])
        )
        similarities = (
            distinct_weights(shingle_indices, item.weights, ends) / item.weights.sum()
        ).round(9)
        is_available = np.ones(len(hits), bool)

        def mask_span(first: int, last: int) -> None:
            is_available[
                slice(*np.searchsorted(hits, [first - shingle_words + 1, last + 1]))
            ] = False

        for span in matched_spans:
            mask_span(*span)
        start_indices = np.flatnonzero(
            is_available & (similarities >= min_similarity - ROUNDING_TOLERANCE)
        )
        for start_idx in start_indices[
            np.argsort(-similarities[start_indices], kind="stable")
        ].tolist():
            if is_available[start_idx]:
                passage = slice(start_idx, ends[start_idx])
                shared_indices, first_seen = np.unique(
                    shingle_indices[passage][
                        np.minimum.accumulate(is_available[passage])
                    ],
                    return_index=True,
                )
                if (similarity := item.similarity(shared_indices)) >= min_similarity:
                    span = (
                        hits[start_idx],
                        hits[start_idx + first_seen.max()] + shingle_words - 1,
                    )
                    mask_span(*span)
                    yield text_indices[start_idx], item, *span, similarity
