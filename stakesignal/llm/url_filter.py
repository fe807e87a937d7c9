"""Filter pages by URL using allow/block lists and mined association rules, without Python UDFs.

List rules match on host and path and take precedence. For all other URLs, FP-growth mines labelled
URLs for token combinations that predict a block.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.association_rules import match_rules, mine_rules
from stakesignal.llm.corpus import text_or_empty
from stakesignal.llm.urls import url_host, url_path, url_query
from stakesignal.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, drug, spam and advertising sites.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class UrlListRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_tokens() -> Column:
    """Return the distinct tokens of ``url``, prefixed by component (``host:casino``). Numbers are normalized to ``0``."""

    def tokenize(prefix: str, component: Column) -> Column:
        tokens = F.regexp_extract_all(
            F.regexp_replace(F.lower(component), "[0-9]+", "0"), F.lit(r"\p{L}+|0"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.array_distinct(
        F.concat(
            tokenize("host", url_host()),
            tokenize("path", url_path()),
            tokenize("query", url_query()),
        )
    )


def match_list_rule(rules: Sequence[UrlListRule]) -> Column:
    """Return the longest rule matching ``url`` as a (``rule``, ``verdict``) struct, or null. Ties use list order."""
    host = F.concat(F.lit("."), url_host())
    path = url_path()
    rule_matches = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def build_weak_labels(
    pages: DataFrame,
    list_rules: Sequence[UrlListRule],
    host_keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS,
) -> DataFrame:
    """Build weak labels (``url``, ``blocked``) for unreviewed URLs from list rules, falling back to host keywords."""
    has_blocked_keyword = F.arrays_overlap(
        url_tokens(),
        F.lit([f"host:{word}" for word in host_keywords]).cast("array<string>"),
    )
    return pages.select(
        "url",
        F.coalesce(
            match_list_rule(list_rules)["verdict"] == BLOCK, has_blocked_keyword
        ).alias("blocked"),
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    significance: float = 0.05,
) -> DataFrame:
    """Mine rules (``tokens``, ``confidence``, ``support``, ``anchor``) from all rows of ``url`` and ``blocked``.

    A rule may combine any number of tokens from anywhere in a URL of any length. It must hold for at
    least ``min_urls`` rows and a fraction ``min_support`` of all rows, meet ``min_confidence``, and contain
    no shorter rule. Its anchor is its rarest token. An itemset is not extended unless it improves on its
    parent at the given ``significance`` level; see ``mine_rules`` for the exact test.

    Rows with a null label are dropped and duplicate rows are counted separately. Returns no rules if
    no rows are blocked.
    """
    examples = labelled_urls.select(
        F.sort_array(url_tokens()).alias("held"), F.col("blocked").alias("positive")
    )
    return mine_rules(
        examples.filter("positive IS NOT NULL"),
        min_support,
        min_confidence,
        min_urls,
        significance,
    )


def filter_urls(
    pages: DataFrame, mined_rules: DataFrame, list_rules: Sequence[UrlListRule] = ()
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule``, ``confidence``.

    The longest matching list ``rule`` determines the verdict. If none matches, a page is blocked when a
    mined rule matches and allowed otherwise. ``mined_rule`` is the highest-confidence match, with ties
    broken by higher support and then by name.

    Null or malformed URLs have an empty host and path and are allowed. Long URLs are not truncated.
    Duplicate rows and null ids are processed like any other row, and other columns are ignored.
    Empty input returns no rows.
    """
    urls = pages.select("page_id", text_or_empty("url").alias("url"))
    matches = match_rules(urls.select("url", url_tokens().alias("held")), mined_rules)
    sort_key = F.expr(
        "struct(-confidence, -support, array_join(tokens, ' & ') AS mined_rule, confidence)"
    )
    best_matches = matches.groupBy("url").agg(F.min(sort_key).alias("best"))
    urls_with_rules = skew_join(urls, best_matches, ["url"], "left").withColumn(
        "listed", match_list_rule(list_rules)
    )
    return urls_with_rules.select(
        "page_id",
        url_host().alias("host"),
        url_path().alias("path"),
        "listed.rule",
        F.coalesce(
            "listed.verdict", F.when(F.isnull("best"), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        "best.mined_rule",
        "best.confidence",
    )
