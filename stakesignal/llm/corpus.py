"""Read corpus tables and apply row-level filtering decisions to the documents.

Operators shuffle compact document metadata rather than the texts. Ids may be null or duplicated,
so rows are identified by a *row key*: the ``doc_id`` together with a hash of the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build the ``row_key`` column. Keys are never null, and sort by ``doc_id`` with null ids last."""
    doc_id = F.col("doc_id").cast("bigint")
    fields = (
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return F.struct(*fields).alias("row_key")


def id_hash_bucket(num_buckets: int) -> Column:
    """Return a stable hash bucket: the CRC-32 of ``doc_id`` as text, modulo ``num_buckets``. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_buckets


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the original columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("doc"))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter the documents using one decision (``row_key``, ``kept``) per document.

    Rows with the same key are deduplicated deterministically, keeping at most one.
    """
    decisions_by_key = decisions.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")
    )
    dropped_or_duplicate_keys = materialize(
        decisions_by_key.filter("NOT kept OR copies > 1").select("row_key", "kept")
    )
    keyed_docs = keyed(docs)
    retained_docs = lookup_join(
        keyed_docs, dropped_or_duplicate_keys, ["row_key"], "left_anti"
    )
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicate_docs = lookup_join(
            keyed_docs, duplicate_keys, ["row_key"], "left_semi"
        )
        retained_docs = retained_docs.union(
            duplicate_docs.groupBy("row_key").agg(
                F.min_by("doc", F.xxhash64(F.col("doc").cast("string")))
            )
        )
    return retained_docs.select("doc.*")
