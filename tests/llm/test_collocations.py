import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from stakesignal.llm import collocations, occurrences
from stakesignal.llm.collocations import frequent_phrases, mine_collocations
from stakesignal.llm.queries import phrase_collocations
from stakesignal.operators import joins
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_definition, assert_same_rows, make_df


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, *lang in rows:
        lang_counts = counts["und" if lang in ([], [None]) else lang[0]]
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                lang_counts.update(zip(*(words[offset:] for offset in range(size))))
    return counts


def reference_collocations(rows, min_count, per_language):
    for lang, counts in reference_ngram_counts(rows, 4).items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(ngram): count
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= min_count
        }
        scored_phrases = []
        for phrase, count in candidates.items():
            superphrase_counts = (
                n
                for other, n in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if 100 * max(superphrase_counts, default=0) < 80 * count:
                words = tuple(phrase.split(" "))
                split_counts = [
                    (counts[words[:i]], counts[words[i:]]) for i in range(1, len(words))
                ]
                min_split = min(
                    split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
                )
                scored_phrases.append(
                    (
                        phrase,
                        count,
                        *min_split,
                        total_words,
                        2_000_000 * count // sum(min_split),
                    )
                )
        scored_phrases.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row)
            for rank, row in enumerate(scored_phrases[:per_language], 1)
        )


def make_random_rows():
    rng = random.Random(8)
    words = [
        "a",
        "A",
        "b",
        "ß",
        "É",
        "é",
        "￮",
        "\U0001f600",
        "x y",
        "ad hoc",
        "in Spite of",
        "a a a",
        "q r s t u",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ".",
        ", ",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]

    def random_text():
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        ).rstrip()

    rows = [
        (doc_id, random_text(), rng.choice(["en", "en", "de", "und", None, ""]))
        for doc_id in range(300)
    ]
    tied_phrases = "￮1 ￮2. \U0001f6001 \U0001f6002. z1 z2. " * 9
    return [*rows, *rows[:20], (300, tied_phrases, "fr"), (301, "...", "it")]


def test_collocations_match_reference_implementation(spark):
    rows = make_random_rows()
    expected = list(reference_collocations(rows, 6, 60))
    assert {len(row[2].split(" ")) for row in expected} == {2, 3, 4} and max(
        row[1] for row in expected
    ) == 60
    assert_same_rows(
        mine_collocations(documents(spark, rows).repartition(5), 6, per_language=60),
        expected,
    )


def test_phrase_counts_match_reference_without_broadcast_joins(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rows = [*make_random_rows(), *EDGE_CASE_ROWS]
    actual_df = frequent_phrases(documents(spark, rows).repartition(3), 4, 5).select(
        "lang", "words", "count"
    )
    counts = reference_ngram_counts(rows, 5)
    assert_same_rows(
        actual_df,
        [
            (lang, list(ngram), n)
            for lang in counts
            for ngram, n in counts[lang].items()
            if n >= 4
        ],
    )


def test_sample_corpus_matches_sql_definition(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_definition(
        phrase_collocations(spark, data_dir), "phrase_collocations", data_dir
    )


def test_phrase_is_subsumed_by_superphrase_with_exactly_80_percent_of_its_count(spark):
    rows = [
        (
            1,
            "new york city. " * 8
            + "new york. " * 2
            + "san luis obispo. " * 8
            + "san luis. " * 3,
            "en",
        )
    ]
    actual_df = mine_collocations(documents(spark, rows), min_count=8).select(
        "rank", "phrase", "score"
    )
    expected = [
        (1, "san luis", 1_000_000),
        (2, "new york city", 888_888),
        (3, "san luis obispo", 842_105),
    ]
    assert_same_rows(actual_df, expected)


def test_scores_are_exact_when_intermediate_values_exceed_64_bits(spark, monkeypatch):
    count = 2**62 - 1
    prefix_count = 2**62 + 1
    suffix_count = 2**63 - 1
    phrases_df = make_df(
        spark,
        [
            (
                "en",
                ["a", "b", "c"],
                count,
                [prefix_count, prefix_count + 1],
                [suffix_count, suffix_count],
                suffix_count,
            ),
            (
                "en",
                ["a", "b"],
                prefix_count + 1,
                [prefix_count],
                [suffix_count],
                suffix_count,
            ),
        ],
        "lang string, words array<string>, count long, prefix_counts array<long>, suffix_counts array<long>,"
        "lang_words long",
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: phrases_df)
    expected = (
        "en",
        1,
        "a b c",
        count,
        prefix_count,
        suffix_count,
        suffix_count,
        2_000_000 * count // (prefix_count + suffix_count),
    )
    assert_same_rows(mine_collocations(phrases_df), [expected])


def test_input_without_phrases_returns_no_rows(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, " . "), (3, "one. " * 40)]
    ).withColumn("head", F.lit(1))
    assert (
        mine_collocations(docs_df).count()
        == mine_collocations(docs_df.limit(0)).count()
        == 0
    )


def test_word_blocks_are_bounded_sorted_and_never_split_a_document(monkeypatch):
    monkeypatch.setattr(occurrences, "BLOCK_BYTES", 12)
    texts = [b"a b, c", b"d e", b"f g h i j k l m n", b"", b"o"]
    blocks = list(occurrences.word_blocks(pa.array(["en"] * 5), pa.array(texts)))
    assert [block.groups["tail"].to_pylist() for block in blocks] == [
        b"a b c d e".split(),
        texts[2].split(),
        [b"o"],
    ]
    first_block = occurrences.Occurrences.unpack(*blocks[0].pack())
    assert list(zip(first_block.piece, first_block.position)) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
    ]
