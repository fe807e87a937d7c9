"""Tests for language identification, using synthetic languages."""

from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakesignal.llm import crf
from stakesignal.llm.arrays import GOLDEN_RATIO_64, mix64
from stakesignal.llm.crf import Lattice
from stakesignal.llm.language_id import (
    FEATURE_SLOTS,
    identify_languages,
    train_language_model,
)
from stakesignal.llm.queries import document_languages
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

SYLLABLES = {
    "aa": ("ba", "ki", "lo", "mu", "ne"),
    "bb": ("sch", "ür", "ung", "ne", "ei"),
    "cc": ("да", "ни", "ко"),
}


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, seed, 80), lang)
        for seed, lang in enumerate([*SYLLABLES] * 15)
    ]
    return train_language_model(
        documents(
            spark, [*rows, (None, None, "dd"), (99, "12 !", "dd"), *EDGE_CASE_ROWS]
        )
    )


def test_forward_backward_matches_summing_over_all_label_sequences():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 6, 5, 1, 7]
    emissions = 2 * rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for start, length in zip(np.flatnonzero(is_start), lengths):
        steps, paths = np.arange(start, start + length), list(
            product(range(3), repeat=length)
        )
        path_weights = np.exp(
            [
                emissions[steps, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[steps, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    lattice = Lattice(emissions, transitions, is_start)
    assert lattice.marginals() == pytest.approx(marginals, abs=1e-5)
    assert lattice.expected_transitions() == pytest.approx(transition_counts, abs=1e-4)


def reference_language_shares(model, text: str) -> np.ndarray:
    """Return each language's expected share of the words, using unvectorised feature extraction."""

    def hash_token(token: str) -> int:
        polynomial = (
            sum(ord(char) * int(GOLDEN_RATIO_64) ** i for i, char in enumerate(token))
            % 2**64
        )
        return int(mix64(np.array([polynomial], np.uint64))[0])

    def compute_emission(word: str) -> np.ndarray:
        affixes = [
            hash_token(affix)
            for size in (1, 2, 3, 4)
            for affix in (word[:size], word[-size:])
        ]
        features = list(
            enumerate([hash_token(word), codes.get(hash_token(word), 0), *affixes])
        )
        features += [
            (9 + size, hash_token(word[i : i + size]))
            for size in (1, 2, 3)
            for i in range(len(word))
        ]
        return np.exp(
            sum(
                model.weights[(value + kind) % FEATURE_SLOTS].astype(float)
                for kind, value in features
            )
        )

    codes = dict(zip(model.lexicon.tolist(), model.lexicon_codes.tolist()))
    transitions = np.exp(model.transitions)
    emissions = list(map(compute_emission, text.lower().split()))
    forward = [np.ones(3)]
    backward = [np.ones(3)]
    for forward_emission, backward_emission in zip(emissions[:-1], emissions[:0:-1]):
        forward.append(
            forward[-1]
            * forward_emission
            @ transitions
            / (forward[-1] @ forward_emission)
        )
        backward.append(
            transitions
            @ (backward[-1] * backward_emission)
            / (backward[-1] @ backward_emission)
        )
    joint = np.array(forward) * emissions * backward[::-1]
    return (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)


def test_predictions_match_reference(spark, model):
    texts = [
        f"{generate_language_text('aa', seed, seed)} Ne ne {generate_language_text('bb', seed, 9)} {generate_language_text('cc', seed, seed % 5)}"
        for seed in range(20)
    ]
    for row in identify_languages(
        documents(spark, enumerate(texts)).coalesce(1), model
    ).collect():
        shares = reference_language_shares(model, row.text)
        assert row.language[:2] == (
            model.languages[shares.argmax()],
            pytest.approx(shares.max(), abs=1e-4),
        )


def test_strong_self_transitions_propagate_first_emission_across_all_chunks():
    emissions = np.zeros((5000, 2))
    emissions[0, 0] = np.log(3)
    marginals = Lattice(emissions, 20 * np.eye(2), np.arange(5000) == 0).marginals()
    assert marginals[:, 0] == pytest.approx(0.75, abs=1e-3)


def test_message_passing_cost_is_at_most_quadratic_in_language_count():
    class MultiplicationCountingArray(np.ndarray):
        def __matmul__(self, beliefs):
            multiplications.append(len(self) * beliefs.size)
            return np.asarray(self) @ beliefs

    num_words = 20_000
    num_labels = 100
    multiplications = []
    emissions = np.exp(
        np.random.default_rng(0).normal(size=(num_words, num_labels)) * 3,
        dtype=np.float32,
    )
    transitions = np.exp(4 * np.eye(num_labels), dtype=np.float32).view(
        MultiplicationCountingArray
    )
    crf._compute_messages(emissions, transitions, np.arange(num_words) % 8000 == 0)
    assert 0 < sum(multiplications) <= 3 * num_words * num_labels**2


def test_training_samples_from_entire_long_text(spark):
    words = [letter * 2 for letter in "abcdefgh" for _ in range(5000)]
    assert (
        len(
            train_language_model(documents(spark, [(1, " ".join(words), "aa")])).lexicon
        )
        == 8
    )


def test_ties_are_broken_by_language_name(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    language = (
        identify_languages(
            documents(spark, [(1, generate_language_text("cc", 1, 9))]), uniform_model
        )
        .first()
        .language
    )
    assert (language.lang, language.score) == ("aa", pytest.approx(1 / 3))


def test_code_switched_text_is_split_into_language_spans(spark, model):
    # "ne" is a word in both "aa" and "bb", so only its context can disambiguate it.
    parts = [
        f"{generate_language_text('aa', 101, 20)} ne {generate_language_text('aa', 102, 20)} kilo",
        "Schür ne üreiung schung",
        generate_language_text("cc", 103, 9),
    ]
    language = (
        identify_languages(
            documents(spark, [(1, "\U0001f600" + " ".join(parts))]), model
        )
        .first()
        .language
    )
    ends = np.cumsum([len(part) + 1 for part in parts])
    assert language.spans == [
        (end - len(part), end, lang) for part, end, lang in zip(parts, ends, SYLLABLES)
    ]
    assert (language.lang, language.score) == ("aa", pytest.approx(42 / 55, abs=0.02))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_edge_case_rows_are_labelled_or_undetermined(spark, model):
    late_switch_text = f"{generate_language_text('aa', 1, 3000)} {generate_language_text('bb', 2, 9000)}"
    docs = documents(
        spark,
        [(1, late_switch_text, "aa"), (2, "12 ?"), (3, "\u0301"), *EDGE_CASE_ROWS],
    )
    labelled = identify_languages(docs.withColumn("language", F.lit("clash")), model)
    predictions = {row.text: row.language for row in labelled.collect()}
    assert (
        model.languages == [*SYLLABLES] and predictions[late_switch_text].lang == "bb"
    )
    assert {
        text for text, language in predictions.items() if language[:2] == ("und", 0)
    } == {None, "", " \t\n", "12 ?", "\u0301"}
    assert all(0 <= language.score <= 1 for language in predictions.values())
    assert identify_languages(docs.filter("text IS NULL"), model).first().language == (
        "und",
        0,
        [],
    )
    assert identify_languages(docs.limit(0), model).count() == 0


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words")])
    assert identify_languages(docs, train_language_model(docs)).first().language == (
        "und",
        0,
        [],
    )


def test_held_out_accuracy_does_not_rely_on_label_leakage(spark, data_root, tmp_path):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    mislabelled_docs = docs.withColumn(
        "lang", F.expr("IF(crc32(binary(string(doc_id))) % 4 = 2, 'xx', lang)")
    )
    mislabelled_docs.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = (
        document_languages(spark, str(tmp_path)).filter("held_out").join(docs, "doc_id")
    )
    assert held_out.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] >= 0.98
