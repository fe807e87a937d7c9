"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic."""

import random
from collections import Counter
from functools import cache
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakesignal.llm.lexicon import Lexicon, fold_disguised, learn_lexicons, word_terms
from stakesignal.llm.queries import toxicity_model, toxicity_scores
from stakesignal.llm.toxicity import (
    ToxicityModel,
    extract_features,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from stakesignal.llm.words import TokenizedTexts
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_features_match_hand_computed_values():
    texts = [b"YOU are an 1d1ot!!", b"idiot", b"you f*ol sooo", b""]
    features = extract_features(
        texts, Lexicon(np.empty(0, np.uint64), np.empty(0), np.empty(0, bool))
    )
    expected = {
        "listed_density": [1 / 4, 1, 0, 0],
        "second_person_nearness": [1 / 3, 0, 0, 0],
        "aimed_insults": [1, 0, 0, 0],
        "capitals": [3 / 19, 0, 0, 0],
        "exclamations": [2 / 4, 0, 0, 0],
        "disguised_letters": [1 / 4, 0, 1 / 4, 0],
        "stretched_letters": [0, 0, 1 / 4, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected


def test_detects_learned_stem_at_any_position_and_keeps_edge_case_rows(spark):
    rng = random.Random(0)
    insults = {
        doc_id: f"zorg{rng.choice('aeiou')}x zorg{rng.choice('aeiou')}n"
        for doc_id in range(0, 300, 5)
    }
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, rng.randint(5, 200))} {insults.get(doc_id, '')}",
        )
        for doc_id in range(300)
    ]
    # Near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    rows += [
        (doc_id, f"quiet garden zorgax zorgen {doc_id}") for doc_id in range(300, 315)
    ]
    label_rows = [(doc_id, int("zorg" in text)) for doc_id, text in rows]
    labels = add_conflicting_columns(
        make_df(
            spark,
            [*label_rows, label_rows[0], (None, 1), (903, None), (900, 0), (5000, 1)],
            LABELS_SCHEMA,
        )
    )
    model = train_toxicity_model(documents(spark, [*rows, *EDGE_CASE_ROWS]), labels)

    toxic_rows = [
        (1, f"{generate_text(700, 50)} ZORGLY z0rgish"),
        (2, f"{LONG_TEXT} zorgax zorgen"),
    ]
    clean_rows = [(3, f"{generate_text(701, 40)} quiet garden"), *EDGE_CASE_ROWS]
    docs = documents(spark, [*toxic_rows, *clean_rows]).withColumn(
        "toxicity", F.lit("clash")
    )
    assert_same_rows(drop_toxic(docs, model).select("doc_id", "text"), clean_rows)
    scored = score_toxicity(docs, model)
    assert scored.columns == docs.columns and all(
        0 <= row.toxicity <= 1 for row in scored.collect()
    )
    assert score_toxicity(docs.filter("text IS NULL"), model).first().toxicity < 0.5
    assert score_toxicity(docs.limit(0), model).count() == 0


@cache
def terms_of(word: str) -> set[int]:
    return set(
        word_terms(TokenizedTexts([word.encode()], fold_disguised), np.array([0]))
        .view(np.int64)
        .ravel()
        .tolist()
    )


def reference_lexicon(
    examples: list[tuple], held_out_fold: int, base_rate: float
) -> dict[int, tuple[float, bool]]:
    counts_by_label = [Counter(), Counter()]
    for text, label, fold in examples:
        term_counts = Counter(term for word in text.split() for term in terms_of(word))
        counts_by_label[label].update(
            {
                term: min(count, 4)
                for term, count in term_counts.items()
                if fold != held_out_fold
            }
        )
    sort_keys, lexicon = {}, {}
    for term, positives in counts_by_label[1].items():
        rate = min(positives / (positives + counts_by_label[0][term]), 1 - 1e-9)
        log_likelihood_ratio = positives * log(rate / base_rate) + counts_by_label[0][
            term
        ] * log((1 - rate) / (1 - base_rate))
        if positives > 4 and log_likelihood_ratio >= 4 and 2 * rate >= 1 + base_rate:
            sort_keys[term] = -log_likelihood_ratio, -(term & 15), term
    for text in (text for text, label, _ in examples if label):
        candidates = (
            min(map(sort_keys.get, terms_of(word) & sort_keys.keys()), default=None)
            for word in text.split()
        )
        for rank, (*_, term) in enumerate(sorted(set(candidates) - {None})[:3]):
            precision = counts_by_label[1][term] / (
                counts_by_label[0][term] + counts_by_label[1][term] + 2
            )
            lexicon[term] = max(lexicon.get(term, ()), (precision, rank == 0))
    return lexicon


def test_lexicons_match_reference(spark):
    rng = random.Random(2)
    insults = generate_text(
        0, 25, ("zor", "gax", "pfu", "dri", "wum", "yek", "tho")
    ).split()
    texts = [
        " ".join([generate_text(i, 30), *rng.sample(insults, 6 * (i % 4 == 0))])
        for i in range(160)
    ]
    examples = [
        (text, int(i % 4 == 0 and i > 20), i % 3) for i, text in enumerate(texts)
    ]
    lexicons = learn_lexicons(
        make_df(spark, examples, "text string, label int, fold bigint"), 3, 0.2
    )
    for held_out_fold, lexicon in enumerate(lexicons):
        actual = dict(
            zip(
                lexicon.terms.view(np.int64).tolist(),
                zip(lexicon.precision, lexicon.core),
            )
        )
        assert len(actual) > 3 and actual == reference_lexicon(
            examples, held_out_fold, 0.2
        )


def test_score_at_threshold_counts_as_toxic(spark):
    docs = documents(spark, [(1, "a")])
    assert [
        drop_toxic(docs, ToxicityModel(base_rate)).count() for base_rate in (0.49, 0.5)
    ] == [1, 0]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, "b")])
    model = train_toxicity_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert [row.toxicity for row in score_toxicity(docs, model).collect()] == [
        score
    ] * 2


def test_held_out_metrics_do_not_rely_on_label_leakage(spark, data_root, tmp_path):
    labels = spark.read.parquet(str(data_root / "sf0.1/labels.parquet"))
    corrupted_labels = labels.withColumn(
        "toxic", F.expr("IF(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic)")
    )
    corrupted_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    held_out = (
        toxicity_scores(spark, str(tmp_path)).filter("held_out").join(labels, "doc_id")
    )
    recall, precision, bias = held_out.selectExpr(
        "sum(toxic * predicted) / sum(toxic)",
        "sum(toxic * predicted) / sum(predicted)",
        "avg(score - toxic)",
    ).first()
    assert recall >= 0.88 and precision >= 0.95 and abs(bias) <= 0.02


def test_small_training_set_generalises_to_languages_not_in_insult_list(
    spark, data_root
):
    docs, labels = (
        spark.read.parquet(str(data_root / f"sf0.1/{name}.parquet"))
        for name in ("documents", "labels")
    )
    unseen_docs = docs.join(
        spark.read.parquet(str(data_root / "sf0.01/documents.parquet")),
        "text",
        "left_anti",
    )
    scored = score_toxicity(
        unseen_docs.join(labels, "doc_id"),
        toxicity_model(spark, str(data_root / "sf0.01")),
    )
    rejection_rates = dict(
        scored.filter("lang <> 'en'")
        .groupBy("toxic")
        .agg(F.expr("avg(int(toxicity >= 0.5))"))
        .collect()
    )
    assert rejection_rates[1] >= 0.6 and rejection_rates[0] <= 0.02
