"""Word-level language identification using a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and the set of languages whose
lexicon contains it. Learned transition weights propagate a language across ambiguous words while
allowing a switch when the evidence is strong enough.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    lengths_to_offsets,
    mix64,
    sorted_positions,
)
from stakesignal.llm.crf import Lattice
from stakesignal.llm.words import TokenizedTexts, fold_letter
from stakesignal.llm.workers import apply_text_udf
from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize

UNDETERMINED = "und"

AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (1, 2, 3)
FEATURE_SLOTS = 1 << 18
# Minimum occurrences in a language's sample for a word to be included in its lexicon.
LEXICON_MIN_COUNT = 3

# Each training sequence concatenates SPANS_PER_SEQUENCE monolingual spans of up to MAX_SPAN_WORDS words.
SPANS_PER_SEQUENCE = 4
MAX_SPAN_WORDS = 40
SPANS_PER_STEP = 256
EPOCHS = 3
MIN_STEPS = 30
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5

# The length cap splits scripts without spaces into pseudo-words for span sampling.
_TRAINING_WORD = r"\S{1,40}"

_RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trained CRF parameters and lexicon.

    ``lexicon`` holds sorted word hashes. ``lexicon_codes`` encodes each word's set of languages, with a
    trailing 0 for out-of-vocabulary words.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_codes: np.ndarray


def train_language_model(
    docs: DataFrame,
    max_documents: int = 2000,
    spans_per_document: int = 8,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model to a sample of at most ``max_documents`` rows of ``text`` and ``lang``.

    The sample is balanced across languages. Each text is split into ``spans_per_document`` equal segments
    and one span is sampled from each, so long texts are covered throughout without being overweighted.
    Labels are document-level only, so code-switched sequences are synthesized by concatenating spans from
    different documents. Rows with a null ``lang`` or no letters are ignored. If no rows remain, the
    model has no languages.
    """
    passages = _sample_passages(docs, max_documents, spans_per_document, seed)
    languages = sorted({lang for lang, _ in passages})
    rng = random.Random(seed)
    spans = [
        (languages.index(lang), span)
        for lang, text in passages
        for span in _split_into_spans(text, rng)
    ]
    n_langs = len(languages)
    model = LanguageModel(
        languages,
        np.zeros((FEATURE_SLOTS, n_langs), np.float32),
        np.zeros((n_langs, n_langs)),
        *_build_lexicon(spans, n_langs),
    )
    # Maximize the conditional log-likelihood with AdaGrad.
    parameters = [
        (model.weights, LEARNING_RATE),
        (model.transitions, TRANSITION_LEARNING_RATE),
    ]
    accumulators = [np.ones_like(param) for param, _ in parameters]
    for _ in range(max(EPOCHS, MIN_STEPS // (len(spans) // SPANS_PER_STEP + 1))):
        rng.shuffle(spans)
        for batch in batched(spans, SPANS_PER_STEP):
            for (param, lr), accumulator, gradient in zip(
                parameters, accumulators, _gradients(model, *zip(*batch))
            ):
                accumulator += gradient**2
                param += lr * gradient / np.sqrt(accumulator)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language`` column, a struct of (``lang``, ``score``, ``spans``).

    ``lang`` is the language with the largest expected fraction of words, and ``score`` is that fraction.
    Ties are broken alphabetically. ``spans`` lists the monolingual segments as (``start``, ``end``,
    ``lang``), using code point offsets with an exclusive end.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Long texts are not truncated. Only ``text`` is read, so IDs, duplicate rows and
    other columns don't affect the result. Empty input returns no rows.
    """
    if not model.languages:
        return docs.withColumn(
            "language",
            F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(_RESULT_TYPE),
        )
    return docs.withColumn(
        "language",
        apply_text_udf(docs.sparkSession, partial(_label, model), _RESULT_TYPE),
    )


class _Features:
    """Hashed feature indices per distinct word: one for each affix type and lexicon entry, and many for n-grams."""

    def __init__(self, words: TokenizedTexts, model: LanguageModel):
        unique_indices, self.kinds = words.vocabulary()
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        hashes = words.hashes[unique_indices]
        word_features = [
            hashes,
            model.lexicon_codes[sorted_positions(model.lexicon, hashes)],
        ]
        for length in AFFIX_LENGTHS:
            word_features.append(
                words.hash_spans(starts, np.minimum(starts + length, ends))
            )
            word_features.append(
                words.hash_spans(np.maximum(ends - length, starts), ends)
            )
        self.word_of_char, positions = expand_ranges(starts, ends - starts)
        self.first_chars = lengths_to_offsets(ends - starts)[:-1]
        word_ends = ends[self.word_of_char]
        ngrams = [
            words.hash_spans(positions, np.minimum(positions + length, word_ends))
            for length in NGRAM_LENGTHS
        ]
        slots = [
            (values.view(np.int64) + i) & (FEATURE_SLOTS - 1)
            for i, values in enumerate(word_features + ngrams)
        ]
        self.word_slots = slots[: len(word_features)]
        self.char_slots = slots[len(word_features) :]

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        word_scores = sum(weights.take(slots, axis=0) for slots in self.word_slots)
        char_scores = sum(weights.take(slots, axis=0) for slots in self.char_slots)
        return (word_scores + np.add.reduceat(char_scores, self.first_chars)).take(
            self.kinds, axis=0
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Sum the per-word errors by feature slot and language."""
        slots = np.concatenate(self.word_slots + self.char_slots)
        lang_gradients = []
        for lang_errors in errors.T:
            word_errors = np.bincount(self.kinds, lang_errors)
            slot_errors = [word_errors] * len(self.word_slots) + [
                word_errors[self.word_of_char]
            ] * len(self.char_slots)
            lang_gradients.append(
                np.bincount(slots, np.concatenate(slot_errors), FEATURE_SLOTS)
            )
        return np.stack(lang_gradients, axis=1, dtype=np.float32)


def _label(model: LanguageModel, texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts, fold_letter)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    is_seq_start = np.diff(words.text_of, prepend=-1) > 0
    marginals = Lattice(
        _Features(words, model).emissions(model.weights),
        model.transitions,
        is_seq_start,
    ).marginals()
    expected_counts = np.stack(
        [np.bincount(words.text_of, probs, len(texts)) for probs in marginals.T], axis=1
    )
    # Combining marks can form a word on their own, but they aren't letters.
    has_letter = words.count_chars(words.map_chars(str.isalpha, bool)) > 0
    doc_labels = np.where(
        has_letter, expected_counts.argmax(axis=1), len(model.languages)
    )
    scores = (
        np.minimum(
            expected_counts.max(axis=1) / np.maximum(np.diff(words.offsets), 1), 1
        )
        * has_letter
    )

    labels = marginals.argmax(axis=1)
    first_idx = np.flatnonzero(is_seq_start | (np.diff(labels, prepend=-1) != 0))
    last_idx = np.append(first_idx, len(words))[1:] - 1
    doc_starts = words.text_starts[words.text_of[first_idx]]
    fields = [
        words.starts[first_idx] - doc_starts,
        words.ends[last_idx] - doc_starts,
        lang_codes.take(labels[first_idx]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    spans = pa.ListArray.from_arrays(np.searchsorted(first_idx, words.offsets), spans)
    return pa.StructArray.from_arrays(
        [lang_codes.take(doc_labels), scores, spans], ["lang", "score", "spans"]
    )


def _gradients(
    model: LanguageModel, labels: tuple[int], spans: tuple[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the feature and transition gradients as observed minus expected counts."""
    words = TokenizedTexts(spans, fold_letter)
    n_langs = len(model.languages)
    targets = np.eye(n_langs)[np.array(labels)[words.text_of]]
    is_seq_start = np.diff(words.text_of // SPANS_PER_SEQUENCE, prepend=-1) > 0
    features = _Features(words, model)
    lattice = Lattice(
        features.emissions(model.weights), model.transitions, is_seq_start
    )
    transition_ends = np.flatnonzero(~is_seq_start)
    observed = targets[transition_ends - 1].T @ targets[transition_ends]
    return (
        features.gradient(targets - lattice.marginals()),
        observed - lattice.expected_transitions(),
    )


def _sample_passages(
    docs: DataFrame, max_documents: int, n_spans: int, seed: int
) -> list[tuple[str, bytes]]:
    labelled = docs.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = materialize(labelled.groupBy("lang").count())
    # A uniform hash scaled by the language's row count approximates a random rank within that language.
    approx_rank = F.expr(
        f"shiftrightunsigned(xxhash64({seed}, text), 11) / {2**53} * count"
    )
    sampled = lookup_join(labelled, lang_counts, ["lang"]).withColumn(
        "turn", approx_rank
    )
    sampled = sampled.filter(
        F.col("turn") <= max_documents / max(lang_counts.count(), 1)
    )
    sampled = sampled.select(
        "turn",
        "lang",
        F.regexp_extract_all("text", F.lit(_TRAINING_WORD), 0).alias("words"),
    )
    stride = f"int(ceil(size(words) / {n_spans}))"
    length = MAX_SPAN_WORDS // 2
    start = f"part * {stride} + int(pmod(xxhash64(turn, part), greatest({stride} - {length}, 0) + 1)) + 1"
    words_sql = f"flatten(transform(sequence(0, {n_spans - 1}), part -> slice(words, {start}, least({stride}, {length}))))"
    passages = sampled.selectExpr(
        "turn", "lang", f"binary(array_join({words_sql}, ' ')) AS passage"
    )
    return [
        (row.lang, bytes(row.passage))
        for row in passages.distinct().orderBy("turn", "lang").take(max_documents)
    ]


def _split_into_spans(text: bytes, rng: random.Random) -> Iterator[bytes]:
    words = text.split()
    while words:
        length = rng.randint(1, MAX_SPAN_WORDS)
        yield b" ".join(words[:length])
        words = words[length:]


def _build_lexicon(
    spans: list[tuple[int, bytes]], n_langs: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts([span for _, span in spans], fold_letter)
    labels = np.array([label for label, _ in spans], np.int64)[words.text_of]
    hashes, word_ids = np.unique(words.hashes, return_inverse=True)
    counts = np.zeros((len(hashes), n_langs), np.int32)
    np.add.at(counts, (word_ids, labels), 1)
    membership = counts >= LEXICON_MIN_COUNT
    in_lexicon = membership.any(axis=1)
    codes = membership[in_lexicon].astype(np.uint64) @ mix64(
        np.arange(1, n_langs + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return hashes[in_lexicon], np.append(codes, np.uint64(0))
