"""Near-duplicate detection: SimHash fingerprints linked by Hamming distance and grouped into connected components."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stakesignal.llm.arrays import simhash
from stakesignal.llm.corpus import filter_kept_documents, row_key
from stakesignal.llm.hamming import hamming_links
from stakesignal.llm.workers import apply_text_udf
from stakesignal.operators.graph import label_components
from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``fingerprint``, ``component_id``, ``component_size``, ``kept``, ``row_key``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    component is identified by its minimum ``doc_id``, and that document is marked as kept.

    Null, empty and blank texts have fingerprint 0 and are linked as usual. Long texts are not
    truncated. Null ids sort last, so a component id is null only if all its ids are. Ties on the
    minimum id are broken by a hash of the text; rows that tie on both are all marked as kept.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprint = apply_text_udf(
        docs.sparkSession, partial(simhashes, shingle_words=shingle_words), "bigint"
    )
    hashed_docs = materialize(docs.select(row_key(), fingerprint.alias("fingerprint")))
    # Deduplicate fingerprints so that the Hamming search and the graph process each one only once.
    vertices = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("row_key").alias("least"), F.count("*").alias("size")
        )
    )
    vertices = materialize(
        label_components(vertices, "fingerprint", hamming_links(vertices, max_distance))
    )
    components = vertices.groupBy("label").agg(
        F.min("least").alias("least"), F.sum("size").alias("size")
    )
    membership = skew_join(
        vertices.select("fingerprint", "label"), components, ["label"]
    )
    return skew_join(hashed_docs, membership, ["fingerprint"]).selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "least.doc_id AS component_id",
        "size AS component_size",
        "row_key = least AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one document per ``near_duplicates`` component, preserving all columns."""
    return filter_kept_documents(
        docs, near_duplicates(docs, shingle_words, max_distance)
    )


def simhashes(texts: list[bytes], shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as a signed integer: the bits set in more than half of its shingle hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle counts as one shingle.
    """
    fingerprints = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        if words := text.lower().split():
            shingles = zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            )
            hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
            fingerprints[i] = simhash(np.fromiter(hashes, np.uint64))
    return pa.array(fingerprints.view(np.int64))
