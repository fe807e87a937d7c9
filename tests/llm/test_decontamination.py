"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
from collections import Counter
from math import log1p

import numpy as np
import pytest

from stakesignal.llm import window_index
from stakesignal.llm.decontamination import (
    LeakSearchSettings,
    drop_contaminated,
    flag_contaminated,
)
from stakesignal.llm.queries import benchmark_leaks
from stakesignal.llm.window_index import MultiIndex, window_fingerprints
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, make_df, read_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("sizes", [(1, 8, 255), (13, 300)])
def test_sliding_window_fingerprints_match_brute_force(sizes):
    features = np.random.default_rng(0).integers(0, 2**64, 9000, dtype=np.uint64)
    features[100:700] = 2**64 - 1
    actual = {size: [] for size in sizes}
    for size, start, fingerprints in window_fingerprints(features, [*sizes, 9001]):
        assert start == len(actual[size])
        actual[size] += fingerprints.tolist()
    bit_positions = np.arange(64, dtype=np.uint64)
    for size in sizes:
        bit_counts = np.lib.stride_tricks.sliding_window_view(
            features[:, None] >> bit_positions & 1, size, axis=0
        ).sum(axis=2)
        assert (
            actual[size]
            == ((2 * bit_counts > size).astype(np.uint64) << bit_positions)
            .sum(axis=1)
            .tolist()
        )


@pytest.mark.parametrize("max_postings", [0, window_index.MAX_POSTINGS])
@pytest.mark.parametrize("radius", [0, 2, 7, 9, 11, 14])
def test_multi_index_finds_all_fingerprints_within_hamming_radius(
    radius, max_postings, monkeypatch
):
    monkeypatch.setattr(window_index, "MAX_POSTINGS", max_postings)
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 60, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 17]) for i in range(3000)
    ]
    queries = np.resize(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*MultiIndex(fingerprints, radius).search(queries))) == set(
        map(tuple, expected)
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchSettings(), LeakSearchSettings(size_step=1, shard_words=300)],
    ids=["ladder", "sharded"],
)
def test_flags_only_contaminated_documents(spark, search):
    items = {
        1: generate_text(1, 14),
        2: generate_text(2, 59),
        3: generate_text(3, 400),
        4: generate_text(4, 5),
        5: "two words",
        6: "",
        7: None,
    }
    edge_case_items = [(1, items[1]), (8, items[3]), (None, generate_text(5, 20))]
    benchmark_df = add_conflicting_columns(
        make_df(spark, [*items.items(), *edge_case_items], BENCHMARK_SCHEMA)
    )
    filler = f"\U0001f600 {generate_text(50, 40)} "
    words = items[2].split()
    cases = [
        (filler + items[1], [1]),
        (
            f"{items[1]} {generate_text(51, 9)} {items[4]} {items[1]} {items[1]}",
            [1, 4, 1, 1],
        ),
        (filler + items[2].upper().replace(" ", ",\n "), [2]),
        (" ".join([filler, *words[:30], "changed", *words[31:]]), [2]),
        (" ".join([filler, *words[:30], "added", *words[30:]]), [2]),
        (" ".join(words[3:]), [2]),
        (f"{LONG_TEXT} {items[3]}", [3, 8]),
        ("Two words!", [5]),
        (generate_text(5, 20), [None]),
        (f"{filler} two words {filler}", [5]),
        (f"words {filler} two", []),
        ("words, two", []),
        (" ".join([filler, *words[:30]]), []),
        (" ".join([*words[30:], filler]), []),
        (" ".join(sorted(words)), []),
    ]
    docs_df = documents(
        spark, [*((i, text) for i, (text, _) in enumerate(cases)), *EDGE_CASE_ROWS]
    ).coalesce(1)
    flagged_rows = flag_contaminated(docs_df, benchmark_df, search).collect()
    expected = [(i, bool(item_ids), item_ids) for i, (_, item_ids) in enumerate(cases)]
    expected += [(doc_id, False, []) for doc_id, _ in EDGE_CASE_ROWS]
    assert_same_rows(
        [(*row[:2], [leak.item_id for leak in row.leaks]) for row in flagged_rows],
        expected,
    )
    assert next(row.leaks for row in flagged_rows if row.doc_id == 0) == [
        (len(filler), len(cases[0][0]), 1, 1.0)
    ]


def test_template_shared_by_items_is_not_contamination(spark):
    template = generate_text(1, 50)
    benchmark_df = make_df(
        spark,
        [
            (item_id, f"{template} {generate_text(100 + item_id, 8)}")
            for item_id in range(40)
        ],
        BENCHMARK_SCHEMA,
    )
    leaked_text = f"{template} {generate_text(100, 8)}"
    docs_df = documents(
        spark,
        [
            (1, f"{template} {generate_text(7, 8)}"),
            (1, leaked_text),
            (None, leaked_text),
            (None, leaked_text),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, f"{template} {generate_text(7, 8)}")]
    )


def test_recall_on_edited_items_is_close_to_brute_force(spark):
    def get_shingles(words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(words[offset:] for offset in range(5))))

    rng = random.Random(0)
    items = []
    rows = []
    expected_ids = set()
    for item_id in range(100):
        words = generate_text(item_id, rng.randint(15, 80)).split()
        items.append((item_id, " ".join(words)))
        edit_pos, trim_len = rng.randrange(len(words)), len(words) // 8
        edits = ["changed"], [], [words[edit_pos], *"five new words stand here".split()]
        for variant in (
            *(words[:edit_pos] + edit + words[edit_pos + 1 :] for edit in edits),
            words[trim_len:],
            words[:-trim_len],
        ):
            text = " ".join(
                [
                    generate_text(1000 + len(rows), 30),
                    *variant,
                    generate_text(2000 + len(rows), 30),
                ]
            )
            if (
                len(get_shingles(words) & get_shingles(text.split()))
                / len(get_shingles(words))
                >= 0.8
            ):
                expected_ids.add(len(rows))
            rows.append((len(rows), text))
    flagged_df = flag_contaminated(
        documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    ).filter("contaminated")
    actual_ids = {row.doc_id for row in flagged_df.collect()}
    assert (
        actual_ids <= expected_ids and len(actual_ids) >= 0.95 * len(expected_ids) > 300
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchSettings(), LeakSearchSettings(min_similarity=0.5, radius=0)],
    ids=["default", "loose"],
)
def test_flags_all_passages_meeting_similarity_threshold(spark, search):
    def get_shingles(words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(words[offset:] for offset in range(5))))

    rng = random.Random(1)
    items = []
    rows = []
    expected_leaks = {}
    for item_id in range(60):
        words = generate_text(item_id, rng.randint(15, 80)).split()
        items.append((item_id, " ".join(words)))
        item_shingles, edit_pos, edit_len = (
            get_shingles(words),
            rng.randrange(len(words)),
            len(words) // 6,
        )
        insertion_variants = (
            [
                *words[:edit_pos],
                *generate_text(500 + item_id, size).split(),
                *words[edit_pos:],
            ]
            for size in (edit_len, 3 * edit_len)
        )
        for variant in (
            *insertion_variants,
            words[edit_len:],
            words[:-edit_len],
            words[: 3 * edit_len] * 3,
        ):
            for padding in (0, 30):
                doc_words = (
                    generate_text(1000 + len(rows), padding).split()
                    + variant
                    + generate_text(2000 + len(rows), padding).split()
                )
                passages = (
                    doc_words[start : start + len(words) * 5 // 4]
                    for start in range(len(doc_words))
                )
                if (
                    max(
                        len(item_shingles & get_shingles(passage))
                        for passage in passages
                    )
                    / len(item_shingles)
                    >= search.min_similarity
                ):
                    expected_leaks[len(rows)] = [item_id]
                rows.append((len(rows), " ".join(doc_words)))
    docs_df = documents(spark, rows)
    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    flagged_df = (
        flag_contaminated(docs_df, benchmark_df, search)
        .filter("contaminated")
        .select("doc_id", "leaks.item_id")
    )
    assert len(expected_leaks) > 250 and dict(flagged_df.collect()) == expected_leaks
    clean_df = drop_contaminated(docs_df, benchmark_df, search).select("doc_id", "text")
    assert_same_rows(clean_df, [row for row in rows if row[0] not in expected_leaks])


@pytest.mark.parametrize("shard_words", [100, 1000])
def test_drops_leaks_from_all_shards_in_one_scan_without_a_join(
    spark, shard_words, tmp_path
):
    items = [(item_id, generate_text(item_id, 25)) for item_id in range(12)]
    documents(spark, [*items, *EDGE_CASE_ROWS]).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    clean_df = drop_contaminated(
        docs_df,
        make_df(spark, items, BENCHMARK_SCHEMA),
        LeakSearchSettings(shard_words=shard_words),
    )
    plan = get_final_plan(clean_df)
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Join" not in plan
    )
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    ("length", "inserted", "cut"), [(30, 5, 0), (50, 10, 0), (51, 0, 9)]
)
def test_fingerprint_only_search_reaches_90_percent_recall_on_edited_items(
    spark, length, inserted, cut
):
    items = [
        (item_id, generate_text(1000 * length + item_id, length))
        for item_id in range(400)
    ]
    rows = []
    for item_id, text in items:
        words, midpoint = text.split(), length // 2
        variant = [
            *words[:midpoint],
            generate_text(item_id, inserted),
            *words[midpoint : length - cut],
        ]
        rows.append(
            (
                item_id,
                " ".join(
                    [
                        generate_text(500 + item_id, 30),
                        *variant,
                        generate_text(900 + item_id, 30),
                    ]
                ),
            )
        )
    false_negatives_df = drop_contaminated(
        documents(spark, rows),
        make_df(spark, items, BENCHMARK_SCHEMA),
        LeakSearchSettings(exhaustive=False),
    )
    assert false_negatives_df.count() <= 0.1 * len(items)


def test_similarity_matches_reference_idf_weighted_containment(spark):
    items = [
        f"{generate_text(item_id % 3, 12)} {generate_text(10 + item_id % 2, 9)} {generate_text(20 + item_id, 40)}".split()
        for item_id in range(8)
    ]
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(5)))) for words in items
    ]
    idf = {
        shingle: log1p(len(items) / count)
        for shingle, count in Counter(
            shingle for shingles in shingle_sets for shingle in shingles
        ).items()
    }
    texts = [" ".join(words[item_id + 3 :]) for item_id, words in enumerate(items)]
    expected = [
        sum(
            idf[shingle]
            for shingle in shingles
            if f" {' '.join(shingle)} " in f" {text} "
        )
        / sum(map(idf.get, shingles))
        for shingles, text in zip(shingle_sets, texts)
    ]
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    flagged_rows = (
        flag_contaminated(documents(spark, enumerate(texts)), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        leak.similarity for row in flagged_rows for leak in row.leaks
    ] == pytest.approx(expected)


def test_detects_four_word_item_inside_document(spark):
    docs_df = documents(
        spark,
        [
            (1, "quiz: Who wrote War, Peace? answer below"),
            (2, "who wrote war and peace"),
        ],
    )
    flagged_df = flag_contaminated(
        docs_df, make_df(spark, [(7, "who wrote war peace")], BENCHMARK_SCHEMA)
    )
    assert sorted(flagged_df.collect()) == [
        (1, True, [(6, 26, 7, 1.0)]),
        (2, False, []),
    ]


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, generate_text(1, 20))])
    benchmark_df = make_df(spark, [(1, generate_text(1, 20))], BENCHMARK_SCHEMA)
    assert flag_contaminated(docs_df, benchmark_df.limit(0)).collect() == [
        (1, False, [])
    ]
    assert flag_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_flags_sample_documents_containing_an_item_verbatim(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = [item["text"] for item in read_rows(data_dir, "benchmark")]
    exact_match_ids = {
        doc["doc_id"]
        for doc in read_rows(data_dir, "documents")
        if any(item in doc["text"] for item in items)
    }
    similarity_by_doc = {
        row.doc_id: row.similarity
        for row in benchmark_leaks(spark, data_dir).filter("contaminated").collect()
    }
    assert exact_match_ids and all(
        similarity_by_doc.get(doc_id) == 1 for doc_id in exact_match_ids
    )
    assert len(similarity_by_doc) <= 1.1 * len(exact_match_ids)
