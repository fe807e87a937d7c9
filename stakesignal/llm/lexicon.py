"""Learn a lexicon of words and stems that indicate the positive class from labelled documents in any language.

A *term* is a word or a word prefix. Term frequencies identify the terms associated with the positive
class. Discriminative terms recur within a document, so this needs fewer labels than document frequencies
would. Most of these candidates only occur by chance in a positive document or its duplicates, so each
positive document then votes for its top few terms, and only those are added to the lexicon.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.arrays import sorted_positions
from stakesignal.llm.words import TokenizedTexts, fold_letter
from stakesignal.llm.workers import (
    chunks,
    handing_back_memory,
    prepare_workers,
    utf8_bytes,
)
from stakesignal.operators.joins import sparse_join
from stakesignal.operators.lineage import materialize, release
from stakesignal.operators.ordering import top_k_per_group

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
VOTES_PER_DOCUMENT = 3
# Per-document cap on term frequency. A term's positive count must exceed it, so one document is never enough.
MENTIONS_PER_DOCUMENT = 4
# Minimum log-likelihood ratio against the base rate for a term to qualify.
MIN_EVIDENCE = 4.0

# Digit-to-letter mapping for leetspeak spellings such as "1d10t".
LEET_SUBSTITUTIONS = dict(zip("013457", "oieast"))

# The low bits of a term hash store the stem length, or this sentinel for a whole word.
_WHOLE_WORD = 15


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes with their smoothed ``precision``. ``core`` flags terms ranked first in any document."""

    terms: np.ndarray
    precision: np.ndarray
    core: np.ndarray

    def weigh(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max precision per ``word_terms`` column over core terms and over all terms, or 0 if none match."""
        indices = sorted_positions(self.terms, terms)
        core_scores, all_scores = (
            np.append(w, 0)[indices]
            for w in (self.precision * self.core, self.precision)
        )
        return core_scores.max(axis=0), all_scores.max(axis=0)


def fold_disguised(char: str) -> int:
    return fold_letter(LEET_SUBSTITUTIONS.get(char, char))


def word_terms(words: TokenizedTexts, word_indices: np.ndarray) -> np.ndarray:
    """Return a column of term hashes per selected word. Stems longer than the word fall back to the whole-word hash."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    terms = np.tile(
        words.hashes[word_indices] | _WHOLE_WORD, (len(STEM_LENGTHS) + 1, 1)
    )
    for row, length in zip(terms, STEM_LENGTHS):
        eligible = np.flatnonzero(ends - starts >= length)
        row[eligible] = (
            words.hash_spans(starts[eligible], starts[eligible] + length) | _WHOLE_WORD
        ) - (_WHOLE_WORD - length)
    return terms


def learn_lexicons(
    examples: DataFrame, n_folds: int, base_rate: float
) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, followed by one trained on all folds.

    ``examples`` holds distinct rows of ``text``, ``label`` and ``fold``. ``base_rate`` is the fraction with label 1,
    strictly between 0 and 1. All terms are considered, but only the selected ones are collected to the driver:
    at most ``VOTES_PER_DOCUMENT`` per positive example and lexicon.
    """
    prepare_workers(examples.sparkSession)
    examples = examples.select(utf8_bytes(), "label", "fold")
    cells = [f"label{label}_fold{fold}" for label in (0, 1) for fold in range(n_folds)]
    schema = ", ".join(f"{name} bigint" for name in ["term", *cells])
    counts = (
        examples.mapInArrow(partial(_count_terms, cells), schema)
        .groupBy("term")
        .sum(*cells)
        .toDF("term", *cells)
    )
    candidates = materialize(
        _candidates(counts, cells[:n_folds], cells[n_folds:], base_rate)
    )
    positives = examples.filter("label = 1").select(
        F.xxhash64("text").alias("voter"), "text"
    )
    doc_terms = sparse_join(
        positives.mapInArrow(_emit_candidate_terms, "voter long, word long, term long"),
        candidates,
        ["term"],
    )
    # Keep only the highest-scoring term for each word, preferring the longest on ties.
    best_term = F.expr(
        f"min(struct(-evidence, -(term & {_WHOLE_WORD}), term, precision)) AS best"
    )
    doc_terms = (
        doc_terms.groupBy("view", "voter", "word")
        .agg(best_term)
        .drop("word")
        .distinct()
    )
    top_terms = top_k_per_group(
        doc_terms, ["view", "voter"], ["best"], VOTES_PER_DOCUMENT, "choice"
    )
    selected = (
        top_terms.groupBy("view", "best.term", "best.precision")
        .agg(F.expr("min(choice) = 1 AS core"))
        .toArrow()
    )
    release(candidates)
    splits, terms, precision, is_core = (
        column.to_numpy() for column in selected.columns
    )
    order = np.argsort(terms.view(np.uint64))
    split_indices = (order[splits[order] == split] for split in range(n_folds + 1))
    return [
        Lexicon(terms[indices].view(np.uint64), precision[indices], is_core[indices])
        for indices in split_indices
    ]


def _candidates(
    counts: DataFrame,
    negative_cols: list[str],
    positive_cols: list[str],
    base_rate: float,
) -> DataFrame:
    """Return the terms associated with the positive class in each training split (``view``).

    Each split but the last holds out one fold. ``evidence`` is the log-likelihood ratio against the base rate.
    """
    negative_total = " + ".join(negative_cols)
    positive_total = " + ".join(positive_cols)
    split_exprs = (
        f"{split}, {negative_total} - {negative_col}, {positive_total} - {positive_col}"
        for split, (negative_col, positive_col) in enumerate(
            [*zip(negative_cols, positive_cols), (0, 0)]
        )
    )
    stack_expr = f"stack({len(negative_cols) + 1}, {', '.join(split_exprs)}) AS (view, negatives, positives)"
    negatives = F.col("negatives")
    positives = F.col("positives")
    positive_rate = F.least(
        F.try_divide(positives, positives + negatives), F.lit(1 - 1e-9)
    )
    evidence = positives * F.log(positive_rate / base_rate) + negatives * F.log(
        (1 - positive_rate) / (1 - base_rate)
    )
    precision = positives / (positives + negatives + 2)
    return (
        counts.selectExpr("term", stack_expr)
        .filter(
            (positives > MENTIONS_PER_DOCUMENT)
            & (2 * positive_rate >= 1 + base_rate)
            & (evidence >= MIN_EVIDENCE)
        )
        .select(
            "term", "view", evidence.alias("evidence"), precision.alias("precision")
        )
    )


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (left, right) index pairs in sorted order, with their counts."""
    packed = np.sort((left.astype(np.int64) << 32 | right).ravel())
    run_starts = np.flatnonzero(np.diff(packed, prepend=-1))
    return (
        packed[run_starts] >> 32,
        packed[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(packed)),
    )


def _count_word_occurrences(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Return the vocabulary's ``word_terms``, followed by the distinct (text, word) index pairs and their counts."""
    words = TokenizedTexts(texts, fold_disguised)
    unique_indices, word_ids = words.vocabulary()
    return word_terms(words, unique_indices).view(np.int64), *_count_pairs(
        words.text_of, word_ids
    )


@handing_back_memory
def _count_terms(
    cells: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield term counts by label and fold for each chunk of examples, capped per document.

    Terms of different lengths never collide, so each length is counted separately to keep the arrays small.
    """
    for batch in batches:
        cell_ids = (
            batch["label"].to_numpy() * (len(cells) // 2) + batch["fold"].to_numpy()
        )
        for texts in chunks(batch["text"].to_pylist()):
            terms, text_ids, word_ids, word_counts = _count_word_occurrences(texts)
            for row, stems in enumerate(terms):
                is_distinct = ((stems != terms[-1]) | (row == len(STEM_LENGTHS)))[
                    word_ids
                ]
                unique_terms, term_ids = np.unique(
                    stems[word_ids[is_distinct]], return_inverse=True
                )
                pairs, pair_ids = np.unique(
                    term_ids * len(texts) + text_ids[is_distinct], return_inverse=True
                )
                capped_counts = np.minimum(
                    np.bincount(pair_ids, word_counts[is_distinct]),
                    MENTIONS_PER_DOCUMENT,
                )
                flat_indices = cell_ids[pairs % len(texts)] * len(
                    unique_terms
                ) + pairs // len(texts)
                counts = np.bincount(
                    flat_indices, capped_counts, len(cells) * len(unique_terms)
                ).astype(np.int64)
                yield pa.record_batch(
                    [unique_terms, *counts.reshape(len(cells), len(unique_terms))],
                    ["term", *cells],
                )
            cell_ids = cell_ids[len(texts) :]


@handing_back_memory
def _emit_candidate_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the terms of each document's distinct words as (``voter``, ``word``, ``term``) rows."""
    for batch in batches:
        doc_hashes = batch["voter"].to_numpy()
        for texts in chunks(batch["text"].to_pylist()):
            terms, text_ids, word_ids, _ = _count_word_occurrences(texts)
            terms = terms[:, word_ids]
            for row, stems in enumerate(terms):
                term_batch = pa.record_batch(
                    {"voter": doc_hashes[text_ids], "word": word_ids, "term": stems}
                )
                yield term_batch.filter(
                    (stems != terms[-1]) | (row == len(STEM_LENGTHS))
                )
            doc_hashes = doc_hashes[len(texts) :]
