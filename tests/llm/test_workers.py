"""Tests for term counting and memory usage in Python workers. All texts are synthetic."""

import random
import tracemalloc
from collections import Counter
from string import ascii_lowercase

import pyarrow as pa

from stakesignal.llm import lexicon, workers

CELLS = ["negative", "positive"]


def make_example_batches(texts: list[str]) -> list[pa.RecordBatch]:
    labels = [index % 2 for index in range(len(texts))]
    return [
        pa.record_batch(
            {
                "text": [text.encode() for text in texts],
                "label": labels,
                "fold": [0] * len(texts),
            }
        )
    ]


def test_term_counts_match_python_reference():
    rng = random.Random(1)
    texts = [
        " ".join("".join(rng.choices("ab", k=rng.randint(1, 10))) for _ in range(80))
        for _ in range(9)
    ]
    for corpus in ([*texts, ""], ["", "!"]):
        expected = [Counter(), Counter()]
        for index, text in enumerate(corpus):
            words = [word for word in text.split() if word.isalpha()]
            stems = [
                word[:length] + "*"
                for word in words
                for length in lexicon.STEM_LENGTHS
                if len(word) >= length
            ]
            for term, count in Counter(words + stems).items():
                expected[index % 2][term] += min(count, lexicon.MENTIONS_PER_DOCUMENT)
        rows = [
            row
            for batch in lexicon._count_terms(CELLS, make_example_batches(corpus))
            for row in batch.to_pylist()
        ]
        negative, positive = expected
        assert sorted((row["negative"], row["positive"]) for row in rows) == sorted(
            (negative[term], positive[term]) for term in negative | positive
        )


def test_term_counting_bounds_peak_memory_and_releases_it(monkeypatch):
    rng, release_calls = random.Random(2), []
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(20_000)]
    batches = make_example_batches(
        [" ".join(rng.choices(words, k=1000)) for _ in range(120)]
    )
    list(lexicon._count_terms(CELLS, make_example_batches(["warm up"])))
    monkeypatch.setattr(workers, "hand_back_memory", lambda: release_calls.append(True))
    tracemalloc.start()
    try:
        assert sum(map(len, lexicon._count_terms(CELLS, batches)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert release_calls and peak_bytes < 40 * workers.CHUNK_BYTES
