"""Exact deduplication using an extendible hash index in shared storage. Uses only DataFrame functions.

Each text is keyed by a hash of its normalised form. The directory maps key prefixes to buckets,
where a bucket is a key range processed by a single task. The directory starts with one bucket and
doubles until no bucket exceeds its capacity, splitting only the oversized buckets each time. Each
task compares texts that share a key byte for byte, resolves hash collisions by chaining, and writes
its bucket as one file.

Splitting a bucket cannot divide a single key, so skewed keys are salted across overflow pages. These
are processed by other tasks, and only one representative per text and page is compared again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakesignal.llm.corpus import (
    WHITE_SPACE,
    filter_kept_documents,
    row_key,
    text_or_empty,
)
from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize, release
from stakesignal.session import shuffle_partitions

KEY_BITS = 63
# Cap the directory at 2 ** MAX_DEPTH slots to bound its broadcast size.
MAX_DEPTH = 20
BUCKET_BYTES = 256 << 20
PAGES_PER_BUCKET = 4

_ROW_OVERHEAD_BYTES = 64


def exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``row_key``.

    Texts are compared in full after collapsing each run of ASCII whitespace to a single space. Exactly
    one row per group is kept, the one with the smallest ``doc_id``, even with duplicate ids or rows.
    Null text is treated as empty, and null ids sort last. Other columns are ignored, and empty input
    returns no rows.

    ``bucket_bytes`` is the maximum bucket size; smaller buckets are used if needed for parallelism.
    Neither it nor ``key_bits`` affects the result: fewer bits only lengthen the collision chains.
    """
    index = build_index(docs, bucket_bytes, key_bits)
    return lookup_join(
        index,
        materialize(_merge_overflow_pages(index)),
        ["owner", "key", "link"],
        "left",
    ).selectExpr(
        "row_key.doc_id",
        "coalesce(overall_least, least).doc_id AS keep_id",
        "coalesce(overall_size, size) AS group_size",
        "leads AND coalesce(page_leads, true) AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``exact_duplicates``, preserving all columns and the original text."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def build_index(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Materialize an index of each ``row_key`` to its partition (``owner``), ``key`` and chain position (``link``)."""
    num_partitions = shuffle_partitions(docs.sparkSession)
    hash_key = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits), KEY_BITS - key_bits
    )
    hashed_docs = docs.select(
        row_key(), collapse_white_space(text_or_empty()).alias("text")
    ).withColumn("key", hash_key)
    key_sizes = materialize(
        hashed_docs.groupBy("key").agg(
            F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("bytes")
        )
    )
    bucket_capacity = min(
        bucket_bytes,
        2 * (key_sizes.agg(F.sum("bytes")).first()[0] or 0) // num_partitions,
    )
    page_bytes = max(bucket_capacity // PAGES_PER_BUCKET, 1)

    directory = build_directory(key_sizes, page_bytes)
    num_index_partitions = max(
        num_partitions, directory.agg(F.max("bucket")).first()[0] + 1
    )
    skewed_keys = key_sizes.filter(F.col("bytes") > page_bytes).selectExpr(
        "key", f"ceil(bytes / {page_bytes}) AS pages"
    )
    index = materialize(
        _build_collision_chains(
            _route_to_owners(
                hashed_docs, directory, materialize(skewed_keys), num_index_partitions
            )
        )
    )
    release(key_sizes)
    return index


def collapse_white_space(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Most texts only need newlines replaced and skip the regex."""
    single_line = F.replace(text, F.lit("\n"), F.lit(" "))
    is_normalized = F.lit(True)
    for whitespace in ("  ", "\t", "\r", "\v", "\f"):
        is_normalized &= ~single_line.contains(whitespace)
    return F.when(is_normalized, single_line).otherwise(
        F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")
    )


def build_directory(key_sizes: DataFrame, page_bytes: int) -> DataFrame:
    """Build the hash directory from per-key ``bytes``, mapping each ``slot`` to its ``bucket`` and local ``depth``.

    A slot is the first ``global_depth`` bits of a key. Each key adds at most one page to its bucket's size.
    """
    by_cell = key_sizes.groupBy(F.shiftright("key", KEY_BITS - MAX_DEPTH).alias("cell"))
    by_prefix = (
        by_cell.agg(F.sum(F.least("bytes", F.lit(page_bytes))).alias("bytes"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH - 1))))
        .groupBy("depth", F.expr(f"shiftright(cell, {MAX_DEPTH} - depth) AS prefix"))
    )
    oversized_prefixes = materialize(
        by_prefix.agg(
            (F.sum("bytes") > PAGES_PER_BUCKET * page_bytes).alias("split")
        ).filter("split")
    )
    global_depth = oversized_prefixes.agg(F.max("depth") + 1).first()[0] or 0

    initial_slot = key_sizes.sparkSession.range(1, numPartitions=1)
    directory = initial_slot.selectExpr(
        "id AS slot", "int(id) AS depth", "id AS prefix"
    )
    for _ in range(global_depth):
        flagged_slots = directory.join(
            F.broadcast(oversized_prefixes), ["depth", "prefix"], "left"
        )
        directory = flagged_slots.withColumn(
            "half", F.explode(F.array(F.lit(0), F.lit(1)))
        ).selectExpr(
            "2 * slot + half AS slot",
            "IF(split, depth + 1, depth) AS depth",
            "IF(split, 2 * prefix + half, prefix) AS prefix",
        )
    key_order_window = Window.partitionBy("global_depth").orderBy(
        F.expr("shiftleft(prefix, global_depth - depth)")
    )
    directory = directory.withColumn("global_depth", F.lit(global_depth))
    return materialize(
        directory.withColumn("bucket", F.dense_rank().over(key_order_window) - 1).drop(
            "prefix"
        )
    )


def _route_to_owners(
    hashed_docs: DataFrame,
    directory: DataFrame,
    skewed_keys: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Shuffle each row to its bucket's ``owner`` partition, salting skewed keys across the following partitions.

    The salt includes the input partition id, so even copies of a single row are spread out.
    Unlike a row's position, the partition id is stable across task retries.
    """
    with_slot = hashed_docs.withColumn(
        "slot", F.shiftright("key", KEY_BITS - directory.first().global_depth)
    )
    with_bucket = with_slot.join(
        F.broadcast(directory.select("slot", "bucket")), "slot", "left"
    )
    salt = F.coalesce(
        F.pmod(F.xxhash64("row_key", F.spark_partition_id()), "pages"), F.lit(0)
    )
    partition_id = (
        ((F.col("bucket") + salt) % num_partitions).cast("int").alias("owner")
    )
    with_overflow = lookup_join(with_bucket, skewed_keys, ["key"], "left").withColumn(
        "overflows", F.isnotnull("pages")
    )
    return with_overflow.select(
        partition_id, "key", "text", "row_key", "overflows"
    ).repartitionById(num_partitions, "owner")


def _build_collision_chains(partitioned_docs: DataFrame) -> DataFrame:
    """Number the distinct texts under each key as ``link``, and add each group's minimum row key and size."""
    text_window = Window.partitionBy("owner", "key", "text").orderBy("row_key")
    unbounded_text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_group_stats = partitioned_docs.withColumns(
        {
            "leads": F.row_number().over(text_window) == 1,
            "least": F.first("row_key").over(unbounded_text_window),
            "size": F.count("*").over(unbounded_text_window),
        }
    )
    chain_window = Window.partitionBy("owner", "key").orderBy("text", "row_key")
    return with_group_stats.withColumns(
        {
            "link": F.count_if("leads").over(
                chain_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "text_sha256": F.sha2("text", 256),
            "text": F.expr("IF(leads AND overflows, text, NULL)"),
        }
    )


def _merge_overflow_pages(index: DataFrame) -> DataFrame:
    """Aggregate each text's group statistics across its overflow pages. A text has one ``link`` per ``owner``."""
    text_window = Window.partitionBy("key", "text")
    return index.filter("text IS NOT NULL").select(
        "owner",
        "key",
        "link",
        F.min("least").over(text_window).alias("overall_least"),
        F.sum("size").over(text_window).alias("overall_size"),
        (F.row_number().over(text_window.orderBy("least", "owner")) == 1).alias(
            "page_leads"
        ),
    )
