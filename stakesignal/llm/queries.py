"""Queries that run each operator on a full table in a data directory with production settings and return a flat report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.llm.collocations import mine_collocations
from stakesignal.llm.corpus import id_hash_bucket, read_corpus_table
from stakesignal.llm.decontamination import flag_contaminated
from stakesignal.llm.exact_dedup import exact_duplicates
from stakesignal.llm.html_extraction import extract_articles
from stakesignal.llm.identifiers import RECOGNIZERS
from stakesignal.llm.language_id import identify_languages, train_language_model
from stakesignal.llm.line_dedup import BOILERPLATE_COPIES, drop_repeated_lines
from stakesignal.llm.mixing import cyclic_weights, plan_mix
from stakesignal.llm.near_dedup import near_duplicates
from stakesignal.llm.personal_data import find_personal_data
from stakesignal.llm.secret_scan import ENTROPY_PATTERN, SECRET_PATTERNS, scan_secrets
from stakesignal.llm.spans import listed
from stakesignal.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from stakesignal.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListRule,
    filter_urls,
    mine_block_rules,
    build_weak_labels,
)

LISTED_RULES = (
    UrlListRule(BLOCK, "net"),
    UrlListRule(ALLOW, "example.net", "/en/"),
    UrlListRule(BLOCK, "example.com", "/de/"),
    UrlListRule(ALLOW, "org", "/fr/"),
)

SOURCE_WEIGHT_CYCLE = (3, 1, 2)

# Holdout split for each model, as (modulus, remainder) of ``id_hash_bucket``.
LANGUAGE_HOLD_OUT = (4, 2)
TOXICITY_HOLD_OUT = (5, 0)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate component."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
        "kept",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_articles(read_corpus_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``LISTED_RULES``, falling back to rules mined from weak labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(
        pages, mine_block_rules(build_weak_labels(pages, LISTED_RULES)), LISTED_RULES
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines and boilerplate lines that occur earlier in the corpus from each document."""
    return drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), min_copies=BOILERPLATE_COPIES
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language switches. A quarter of documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(*LANGUAGE_HOLD_OUT)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out,
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.expr("bigint(greatest(size(language.spans) - 1, 0)) AS n_switches"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the known patterns, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(listed(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(ENTROPY_PATTERN.kind)).cast("bigint").alias("n_entropy"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, maximum similarity, and leaks as ``item_id:start:end``."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
        "array_join(transform(leaks, leak -> concat_ws(':', leak.item_id, leak.start, leak.end)), ',') AS leaks",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A fifth of documents are held out from training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out(*TOXICITY_HOLD_OUT),
        F.col("toxicity").alias("score"),
        predicted,
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels.filter(~_is_held_out(*TOXICITY_HOLD_OUT)))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-based spans, and all spans as ``kind:start:end``.

    Spans are ordered by kind and then by start. Learned spans come last, under kinds such as ``likely_phone``.
    """

    def get_rule_spans(kind: str) -> Column:
        return F.filter(
            "personal_data", lambda span: (span["kind"] == kind) & ~span["learned"]
        )

    def add_likely_prefix(span: Column) -> Column:
        kind = F.concat(F.lit("likely_"), span["kind"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    kinds = [recognizer.kind for recognizer in RECOGNIZERS]
    rule_spans_str = listed(F.concat(*map(get_rule_spans, kinds)))
    learned_spans = F.sort_array(
        F.transform(
            F.filter("personal_data", lambda span: span["learned"]), add_likely_prefix
        )
    )
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(get_rule_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(rule_spans_str, 256).alias("base_sha256"),
        F.concat_ws(
            ",",
            *(
                F.nullif(part, F.lit(""))
                for part in (rule_spans_str, listed(learned_spans))
            ),
        ).alias("spans"),
        F.size(learned_spans).cast("bigint").alias("n_learned"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are its left and right parts' counts, and ``n`` is the language's word count.
    """
    return mine_collocations(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "lang_words": "n"}
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    """Flag rows in the holdout set. Rows with a null id are never held out."""
    return id_hash_bucket(modulus).eqNullSafe(remainder).alias("held_out")
