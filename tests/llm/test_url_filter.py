"""Tests for URL filtering and block rule mining. All URLs are synthetic."""

import random
import re
import time
from itertools import combinations, product
from math import sqrt
from statistics import NormalDist

import pytest

from stakesignal.llm.queries import LISTED_RULES, url_verdicts
from stakesignal.llm.url_filter import filter_urls, mine_block_rules, build_weak_labels
from tests.llm.samples import (
    generate_text,
    uses_python_workers,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id bigint, url string"


def mine_rules_brute_force(
    rows: list[tuple[str, bool]], min_urls: int, min_confidence: float
) -> dict:
    """Return the confidence and support of each minimal rule, of any length, reachable by significant refinements."""
    baskets = []
    for url, blocked in rows:
        parts = zip(("host", "path"), url.removeprefix("http://").split("/", 1))
        baskets.append(
            (
                {
                    f"{tag}:{word}"
                    for tag, part in parts
                    for word in re.findall("[a-z]+", part)
                },
                blocked,
            )
        )

    def count_labels(*tokens: str) -> tuple[int, int]:
        labels = [blocked for basket, blocked in baskets if basket.issuperset(tokens)]
        return sum(labels), len(labels) - sum(labels)

    vocabulary = [
        token
        for token in sorted(set().union(*(basket for basket, _ in baskets)))
        if count_labels(token)[0] >= min_urls
    ]
    vocabulary.sort(
        key=lambda token: -count_labels(token)[0] / sum(count_labels(token))
    )
    rules, prefixes = {}, [()]
    for prefix in prefixes:
        for token in vocabulary[vocabulary.index(prefix[-1]) + 1 if prefix else 0 :]:
            (positives, negatives), (prefix_positives, prefix_negatives) = count_labels(
                *prefix, token
            ), count_labels(*prefix)
            matched = positives + negatives
            unmatched = prefix_positives + prefix_negatives - positives - negatives
            pooled_rate = prefix_positives / (matched + unmatched)
            if positives >= min_urls and positives / matched >= min_confidence:
                rules[tuple(sorted((*prefix, token)))] = (
                    positives / matched,
                    positives / len(rows),
                )
            elif positives >= min_urls and unmatched:
                null_dist = NormalDist(
                    0,
                    sqrt(
                        pooled_rate * (1 - pooled_rate) * (1 / matched + 1 / unmatched)
                    ),
                )
                p_value = 1 - null_dist.cdf(
                    positives / matched - (prefix_positives - positives) / unmatched
                )
                prefixes += (
                    [(*prefix, token)]
                    if positives == prefix_positives
                    or p_value <= 0.05 / len(vocabulary)
                    else []
                )
    return {
        tokens: metrics
        for tokens, metrics in rules.items()
        if not any(set(other) < set(tokens) for other in rules)
    }


def test_longest_listed_rule_takes_precedence_and_malformed_urls_are_allowed(spark):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/A?x#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?u=http://b.org/fr/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "x://É.example.com/de/\n1#/",
            "É.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        (
            "://a.org/fr/" + "x/" * 20_000,
            "a.org",
            "/fr/" + "x/" * 20_000,
            "org/fr/",
            "allow",
        ),
        ("a.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = add_conflicting_columns(
        make_df(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    )
    verdicts = filter_urls(
        pages, mine_block_rules(make_df(spark, [], LABELLED_URLS_SCHEMA)), LISTED_RULES
    )
    assert not uses_python_workers(verdicts)
    assert_same_rows(
        verdicts.select("host", "path", "rule", "verdict"), [case[1:] for case in cases]
    )


def test_mined_rules_match_brute_force_and_block_unseen_urls(spark):
    rng, rows = random.Random(5), []
    for _ in range(600):
        first, second = rng.sample(["free", "win", "news", "shop", "blog"], 2)
        page = rng.choice(
            ["prize", "about", "offer", "rare" if rng.random() < 0.05 else "help"]
        )
        blocked = (
            {first, second} == {"free", "win"}
            or page == "rare"
            or (page == "prize" and rng.random() < 0.97)
        )
        rows.append((f"http://{first}-{second}.test/{page}", blocked))
    expected = mine_rules_brute_force(rows, min_urls=18, min_confidence=0.9)

    rules = mine_block_rules(
        make_df(spark, [*rows, ("http://x/", None)], LABELLED_URLS_SCHEMA),
        min_support=0.03,
        min_confidence=0.9,
    )
    assert {
        tuple(rule.tokens): (rule.confidence, rule.support) for rule in rules.collect()
    } == expected
    unseen_pages = enumerate(
        ["http://WIN.big.free.other/", "http://free.other/win", "http://a/7/prize.html"]
    )
    verdicts = filter_urls(make_df(spark, unseen_pages, PAGES_SCHEMA), rules).select(
        "page_id", "verdict", "mined_rule"
    )
    assert_same_rows(
        verdicts,
        [
            (0, "block", "host:free & host:win"),
            (1, "allow", None),
            (2, "block", "path:prize"),
        ],
    )


@pytest.mark.parametrize(
    "lengths", [(3, 16), (12, 16)], ids=["short and long", "only long"]
)
def test_rules_combine_tokens_at_any_distance_in_long_urls(spark, lengths):
    rng, rows = random.Random(8), []
    for _ in range(400):
        words = rng.sample("abcdefghijklmnopqrst", rng.randint(*lengths))
        blocked = (
            set(words) >= set("at") or set(words) >= set("bks") or rng.random() < 0.1
        )
        rows.append(("http://site.test/" + "/".join(words), blocked))
    expected = mine_rules_brute_force(rows, min_urls=30, min_confidence=0.9)
    assert {("path:a", "path:t"), ("path:b", "path:k", "path:s")} <= set(expected)
    rules = mine_block_rules(
        make_df(spark, rows, LABELLED_URLS_SCHEMA), min_urls=30, min_confidence=0.9
    )
    assert {
        tuple(rule.tokens): (rule.confidence, rule.support) for rule in rules.collect()
    } == expected


@pytest.mark.parametrize(
    ("needed", "shared_words"), [("abcd", 0), ("abcde", 40)], ids=["short", "long"]
)
def test_mined_rule_includes_all_required_tokens(spark, needed, shared_words):
    base_url = "/".join(
        ["http://site.test", *generate_text(2, shared_words).split(), ""]
    )
    rows = [(base_url + "/".join(needed), True)] * 6
    rows += [
        (base_url + "/".join(words), False)
        for words in combinations(needed, len(needed) - 1)
    ]
    rules = mine_block_rules(make_df(spark, rows, LABELLED_URLS_SCHEMA))
    assert [rule.tokens for rule in rules.collect()] == [
        [f"path:{word}" for word in needed]
    ]
    verdicts = filter_urls(
        make_df(spark, enumerate(url for url, _ in rows), PAGES_SCHEMA), rules
    )
    assert sorted(
        row.page_id for row in verdicts.filter("verdict = 'block'").collect()
    ) == list(range(6))


def test_repeated_long_url_is_mined_and_listed_rule_overrides_mined_rule(spark):
    long_url = "http://casino.test/" + generate_text(1, 60).replace(" ", "/")
    urls = (
        [long_url] * 10 + ["http://news.test/"] * 10 + ["http://casino.org/fr/", None]
    )
    pages = make_df(spark, enumerate(urls), PAGES_SCHEMA)
    verdicts = filter_urls(
        pages,
        mine_block_rules(build_weak_labels(pages, LISTED_RULES), min_confidence=0.9),
        LISTED_RULES,
    )
    assert sorted(
        row.page_id for row in verdicts.filter("verdict = 'block'").collect()
    ) == list(range(10))
    assert verdicts.filter("page_id = 20").first().mined_rule == "host:casino"


def test_url_verdicts_blocks_on_token_pair_when_neither_token_suffices(spark, tmp_path):
    urls = ["http://example.com/de/"] * 60 + [
        "http://example.com/en/",
        "http://example.org/de/",
    ] * 30
    make_df(
        spark, enumerate([*urls, "http://shop.com/x/de"]), PAGES_SCHEMA
    ).write.parquet(str(tmp_path / "pages.parquet"))
    blocked_df = url_verdicts(spark, str(tmp_path)).filter(
        "rule IS NULL AND verdict = 'block'"
    )
    assert_same_rows(
        blocked_df.select("host", "mined_rule"), [("shop.com", "host:com & path:de")]
    )


def test_uninformative_token_combinations_are_pruned(spark, tmp_path):
    rng = random.Random(3)
    query_keys = list(map("".join, product("abcdef", "uvwxy")))
    urls = [
        f"http://example.com/{rng.choice(['de/en', 'en/de'])}/?"
        + "&".join(rng.sample(query_keys, 21))
        for _ in range(500)
    ]
    make_df(
        spark, enumerate(urls + ["http://news.test/"] * 500), PAGES_SCHEMA
    ).write.parquet(str(tmp_path / "pages.parquet"))
    start_time = time.monotonic()
    assert (
        url_verdicts(spark, str(tmp_path)).filter("mined_rule IS NOT NULL").count() == 0
    )
    assert time.monotonic() - start_time < 120


def test_empty_input_returns_no_rows(spark):
    pages = make_df(spark, [], PAGES_SCHEMA)
    assert (
        filter_urls(
            pages, mine_block_rules(build_weak_labels(pages, LISTED_RULES))
        ).count()
        == 0
    )
