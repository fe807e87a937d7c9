import random
from collections import Counter
from itertools import pairwise
from math import inf
from os.path import commonprefix

import pytest

from stakesignal.llm import suffix_array
from stakesignal.llm.line_dedup import drop_repeated_lines
from stakesignal.llm.queries import deduplicated_lines
from stakesignal.operators.lineage import materialize
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, make_df


def reference_line_dedup(
    texts: list[str], min_chars: int, min_lines: int, min_copies: int | None
) -> list[str]:
    """Deduplicate lines in corpus order, tracking the first occurrence of each qualifying run of any length."""
    first_seen, results = {}, []
    line_counts = Counter(
        line.strip() for text in texts for line in text.split("\n") if line.strip()
    )
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        for i, line in enumerate(map(str.strip, lines)):
            if first_seen.setdefault(line, (doc_id, i)) != (doc_id, i) and line_counts[
                line
            ] >= (min_copies or inf):
                removed.add(i)
        for start in range(len(lines)):
            runs = (
                tuple(map(str.strip, lines[start:end]))
                for end in range(start + min_lines, len(lines) + 1)
            )
            for run in (
                run for run in runs if sum(len(line) + 1 for line in run) >= min_chars
            ):
                first_doc_id, first_start = first_seen.setdefault(run, (doc_id, start))
                if first_doc_id != doc_id or start >= first_start + len(run):
                    removed.update(range(start, start + len(run)))
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


def test_ranks_and_common_prefixes_match_naive_sort(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "MIN_HOT_SUFFIXES", 1)
    rng = random.Random(3)
    sequences = [
        [5] * 11,
        [1, 2] * 5,
        [1, 2] * 5,
        *(rng.choices([1, 2, 900], k=size) for size in range(1, 12)),
    ]
    suffixes = dict(
        enumerate(
            sequence[offset:]
            for sequence in sequences
            for offset in range(len(sequence))
        )
    )
    rows = [(position, suffix[0], len(suffix)) for position, suffix in suffixes.items()]
    suffix_order = suffix_array.sort_suffixes(
        materialize(make_df(spark, rows, "position bigint, symbol bigint, length int"))
    )
    ranks = [
        (position, len(suffix), sum(other < suffix for other in suffixes.values()))
        for position, suffix in suffixes.items()
    ]
    assert_same_rows(suffix_order.ranks(), ranks)

    pairs = [
        (a, b)
        for a, b in pairwise(sorted(suffixes, key=suffixes.get))
        if suffixes[a] != suffixes[b]
    ]
    expected = [(a, b, len(commonprefix([suffixes[a], suffixes[b]]))) for a, b in pairs]
    pair_rows = [
        [(position, len(suffixes[position])) for position in pair] for pair in pairs
    ]
    neighbours = make_df(
        spark,
        pair_rows,
        "a struct<position: bigint, length: int>, b struct<position: bigint, length: int>",
    )
    assert_same_rows(
        suffix_order.common_prefixes(neighbours)
        .select("a.position", "b.position", "lcp")
        .collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("min_chars", "min_lines", "min_copies"), [(12, 1, None), (2, 3, None), (30, 1, 70)]
)
def test_deletions_match_brute_force(spark, min_chars, min_lines, min_copies):
    rng = random.Random(min_chars)
    line_pool = ["", "a", " a\r", "bb", "cccc", "a long line of text"]
    texts = [
        "\n".join(rng.choices([*line_pool, generate_text(doc_id, 3)], k=doc_id % 9 + 1))
        for doc_id in range(90)
    ]
    texts += [texts[8], "\n".join(["bb"] * 14)]
    result = drop_repeated_lines(
        documents(spark, list(enumerate(texts))[::-1]), min_chars, min_lines, min_copies
    )
    expected = reference_line_dedup(texts, min_chars, min_lines, min_copies)
    assert expected != texts
    assert_same_rows(result.select("doc_id", "text"), enumerate(expected))


def test_removes_maximal_duplicate_runs_and_preserves_edge_case_rows(spark):
    passage = f"Hi.\n{generate_text(1, 20)}\n{generate_text(2, 20)}\nBye."
    notice = generate_text(7, 20)
    text_with_duplicates = f"own start\n{passage}\nown end\nYes.\nmore\n{notice}"
    rows = [
        (1, f"{passage}\nYes.\n{notice}"),
        (2, text_with_duplicates),
        (None, notice),
    ]
    result = drop_repeated_lines(documents(spark, [*rows, *EDGE_CASE_ROWS])).collect()
    changed = {
        row.doc_id: (row.text, row.n_lines, row.n_removed, row.removed_runs)
        for row in result
        if row.n_removed
    }
    assert changed == {
        2: ("own start\nown end\nYes.\nmore", 9, 5, [(1, 5), (8, 9)]),
        None: ("", 1, 1, [(0, 1)]),
    }
    assert_same_rows(
        [row[:2] for row in result if not row.n_removed], [rows[0], *EDGE_CASE_ROWS]
    )


def test_deduplicates_frequent_short_lines(spark, tmp_path):
    first_row = (0, "Share this.\nown 0\n Share this.")
    duplicate_rows = [(50, "No.\nNo.")] * 20
    rows = [
        (doc_id, f"Yes.\nown {doc_id}\n\nShare this.")
        for doc_id in (None, *range(18, 0, -1))
    ]
    documents(spark, [*rows, first_row, *duplicate_rows]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (0, "Share this.\nown 0"),
        *((doc_id, f"Yes.\nown {doc_id}\n") for doc_id, _ in rows),
        *duplicate_rows,
    ]
    assert_same_rows(
        deduplicated_lines(spark, str(tmp_path)).select("doc_id", "text"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
