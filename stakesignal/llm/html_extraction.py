"""Main content extraction from web pages, using per-host consensus on DOM paths.

Per-page scoring fails when a short article appears next to a long sidebar or comment. Because pages
on a host share templates, each page votes for the path of its highest-scoring container, and all
pages are then extracted using their host's consensus paths.

A path is rated by its vote share among the pages that have text at that path. This keeps a rare
template from being outvoted by a common one with an element at the same path, and supports any
number of templates per host.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.html_page import Page
from stakesignal.llm.urls import url_host
from stakesignal.llm.workers import prepare_workers, utf8_bytes
from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize, release

MIN_VOTES = 2


def extract_articles(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the article text from each page.

    Returns one row per page: ``page_id``, ``url``, ``text``, its source ``path`` and a ``by_consensus`` flag.

    The text contains the article's blocks in document order, one per line, with character references
    decoded and whitespace collapsed. Menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and comments are excluded. Pass ``host_paths`` to reuse a stored result of ``consensus_paths``.

    Each page uses its host's highest-rated consensus path at which it has text, with ties broken by the
    page's own ranking. Pages with no such path, or no host, fall back to per-page scoring.

    Null, empty or boilerplate-only HTML yields empty text. Malformed markup is repaired, and long pages
    are not truncated. Duplicate rows and rows with null ids vote and are extracted like any others.
    Other columns are ignored, and empty input returns no rows.
    """
    page_votes = _collect_page_votes(pages)
    host_paths = _aggregate_votes(page_votes) if host_paths is None else host_paths
    rated_paths = lookup_join(
        _explode_candidate_paths(page_votes).drop("path"),
        host_paths,
        ["host", "digest"],
        "left",
    )
    selected_paths = rated_paths.groupBy("host", "page").agg(
        F.expr(
            "min(struct(-rating, preference, digest)) FILTER (WHERE rating IS NOT NULL) AS choice"
        )
    )
    # Most pages already rank the consensus path first, so only the rest need a row in the lookup table.
    mismatched_pages = selected_paths.filter("NOT choice.preference <=> 0")
    overrides = mismatched_pages.selectExpr(
        "host", "page", "choice.digest", "true AS listed"
    )
    pages_with_overrides = lookup_join(
        _with_host_and_page_hash(pages, "page_id", "url"),
        materialize(overrides),
        ["host", "page"],
        "left",
    )
    release(page_votes)
    extract_udf = F.arrow_udf(
        _extract_batch, "text string, path string"
    ).asNondeterministic()
    by_consensus = F.expr("listed IS NULL OR digest IS NOT NULL AS by_consensus")
    extracted = pages_with_overrides.select(
        "page_id", "url", extract_udf("html", "digest").alias("found"), by_consensus
    )
    return extracted.select("page_id", "url", "found.*", "by_consensus")


def consensus_paths(pages: DataFrame) -> DataFrame:
    """Materialize one row per ``host`` and consensus ``path``, with its ``digest``, ``votes`` and ``rating``."""
    return _aggregate_votes(_collect_page_votes(pages))


def _with_host_and_page_hash(pages: DataFrame, *columns: str) -> DataFrame:
    return pages.select(
        *columns, url_host().alias("host"), utf8_bytes("html")
    ).withColumn("page", F.xxhash64("html"))


def _collect_page_votes(pages: DataFrame) -> DataFrame:
    """Return the ``path`` each page votes for and the ``digests`` of its paths that contain text, best first."""
    prepare_workers(pages.sparkSession)
    return materialize(
        _with_host_and_page_hash(pages).mapInArrow(
            _vote_for_paths,
            "host string, page bigint, path string, digests array<bigint>",
        )
    )


def _explode_candidate_paths(page_votes: DataFrame) -> DataFrame:
    return page_votes.selectExpr(
        "host", "page", "path", "posexplode_outer(digests) AS (preference, digest)"
    )


def _aggregate_votes(page_votes: DataFrame) -> DataFrame:
    # Smooth the rating by adding 1 to the denominator, so that 2 votes out of 2 do not outrank 100 out of 101.
    path_stats = (
        _explode_candidate_paths(page_votes.filter("host <> ''"))
        .groupBy("host", "digest")
        .agg(
            F.expr("min(path) FILTER (WHERE preference = 0) AS path"),
            F.expr("count_if(preference = 0) AS votes"),
            F.expr("count_if(preference = 0) / (count(*) + 1) AS rating"),
        )
    )
    return materialize(path_stats.filter(F.col("votes") >= MIN_VOTES))


def _vote_for_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, digests = [], []
        for html in batch["html"].to_pylist():
            page = Page(html.decode(errors="replace"))
            paths.append(page.path_of(page.best()))
            digests.append(list(page.candidates))
        vote_columns = {
            "path": pa.array(paths, pa.string()),
            "digests": pa.array(digests, pa.list_(pa.int64())),
        }
        yield pa.record_batch(
            {"host": batch["host"], "page": batch["page"], **vote_columns}
        )


def _extract_batch(htmls: pa.Array, digests: pa.Array) -> pa.Array:
    articles = []
    for html, digest in zip(htmls.to_pylist(), digests.to_pylist()):
        page = Page(html.decode(errors="replace"))
        container = page.candidates.get(digest) or page.best()
        articles.append(
            {"text": page.text_of(container), "path": page.path_of(container)}
        )
    return pa.array(articles, pa.struct({"text": pa.string(), "path": pa.string()}))
