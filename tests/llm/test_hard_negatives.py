import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakesignal.llm import threshold_join
from stakesignal.llm.hard_negatives import MAX_SCORE, mine_hard_negatives
from stakesignal.llm.norm_index import STRIPES, NormIndex
from tests.llm.samples import add_conflicting_columns
from tests.support import assert_same_rows, make_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def inner(left, right):
    return sum(x * y for x, y in zip(left, right))


def reference_triplets(rows):
    valid_rows = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and abs(x) < 2**55 for x in embedding
        ):
            row = label, [math.floor(256 * x) for x in embedding]
            valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)
    for anchor_id, (anchor_label, anchor_vector) in valid_rows.items():
        if anchor_id % 10 == 0:
            candidates = [
                (inner(anchor_vector, vector), other_id, label)
                for other_id, (label, vector) in valid_rows.items()
                if other_id != anchor_id
            ]
            candidates = sorted(
                (row for row in candidates if row[0] <= MAX_SCORE),
                key=lambda row: (-row[0], row[1]),
            )
            for positive_score, positive_id, _ in [
                row for row in candidates if row[2] == anchor_label
            ][:5]:
                negatives = [
                    row
                    for row in candidates
                    if row[2] != anchor_label
                    and 80 * positive_score <= 100 * row[0] <= 100 * positive_score
                ]
                for rank, (negative_score, negative_id, _) in enumerate(
                    negatives[:5], 1
                ):
                    yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def mine_triplets(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["id", "vector", "energy", "pool", "is_anchor"], F.lit("clash")
    )
    df = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    df = add_conflicting_columns(df.withColumnRenamed("label", "own")).withColumns(
        {"label": F.col("own"), **conflicting_columns}
    )
    return mine_hard_negatives(df, F.col("vec_id") % 10 == 0)


def test_triplets_match_brute_force_over_many_tiles(
    spark, no_broadcasts, monkeypatch, plans
):
    monkeypatch.setattr(threshold_join, "BLOCK_VALUES", 800)
    rng = random.Random(1)

    def random_vector():
        scale = rng.choice([0.1, 1, 1, 3])
        return [scale * rng.gauss(0, 1) / (1 + dim) for dim in range(20)]

    duplicate_vector = random_vector()
    rows = [
        (
            vec_id,
            duplicate_vector if vec_id % 3 == 0 else random_vector(),
            rng.choice([0, 0, 1, 2, 3]),
        )
        for vec_id in range(900)
    ]
    rows += [(vec_id, random_vector(), vec_id // 3) for vec_id in range(900, 1000)]
    expected = list(reference_triplets(rows))
    assert len(expected) > 1500
    assert_same_rows(mine_triplets(spark, rows), expected)
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


def test_handles_ties_non_positive_scores_and_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [
        (
            vec_id,
            [rng.randint(-3, 3) / 256 for _ in range(rng.randint(0, 4))],
            rng.randrange(25),
        )
        for vec_id in range(-20, 130)
    ]
    rows += [
        *rows[:30],
        (10, [9.0], 30),
        (None, [1.0], 0),
        (200, None, 0),
        (210, [1.0], None),
        (220, [1.0, None], 0),
    ]
    rows += [(230, [math.nan], 0), (240, [-math.inf], 0), (250, [1e300], 0)]
    rows += [
        (260, [1e9, 1e9], 0),
        (261, [3e9, 1e9], 0),
        (262, [2.9e9, 1e9], 1),
        (263, [1e9, -1e9], 0),
    ]
    rows += [
        (270, [0.01] * 50_000, 1),
        (271, [0.01] * 40_000, 1),
        (272, [0.01] * 39_999, 2),
    ]
    expected = list(reference_triplets(rows))
    assert {0, 160_000} <= {row[4] for row in expected}
    assert_same_rows(mine_triplets(spark, rows), expected)


def test_score_window_bounds_are_exact_beyond_double_precision(spark):
    large_value = 5 * 2**28
    vectors = {
        0: (large_value, 1),
        1: (large_value, 5),
        2: (large_value, 6),
        3: (large_value, 5),
        4: (large_value * 4 // 5, 4),
        5: (large_value * 4 // 5, 3),
    }
    rows = [
        (vec_id, [x / 256 for x in vector], int(vec_id > 1))
        for vec_id, vector in vectors.items()
    ]
    positive_score = large_value * large_value + 5
    assert_same_rows(
        mine_triplets(spark, rows),
        [
            (0, 1, 1, 3, positive_score, positive_score),
            (0, 1, 2, 4, positive_score, positive_score * 4 // 5),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 1), (1, [1.0], 1)]], ids=["empty", "one label"]
)
def test_input_without_negatives_returns_no_rows(spark, rows):
    assert mine_triplets(spark, rows).count() == 0


def test_norm_index_omits_dimensions_and_prunes_most_pairs_with_full_recall():
    vectors = (
        np.random.default_rng(3).normal(size=(2100, 64)) * 256 * 0.93 ** np.arange(64)
    ).astype(np.int64)
    anchors, queries = vectors[:100], vectors[100:]
    scores = anchors @ queries.T
    min_scores = np.sort(scores)[:, -10]
    max_scores = np.sort(scores)[:, -3]
    index = NormIndex(anchors, min_scores, np.linalg.norm(queries, axis=1).max())
    assert (
        sum(len(members) for members, _ in index.postings) < len(anchors) * STRIPES / 3
    )
    assert index.candidates(queries, max_scores).mean() < 0.05
    actual = index.search(queries, max_scores, np.ones(scores.shape, bool))
    expected_indices = np.nonzero(
        (scores >= min_scores[:, None]) & (scores <= max_scores[:, None])
    )
    assert np.array_equal(actual, [*expected_indices, scores[expected_indices]])
