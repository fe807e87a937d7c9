"""Hard negative mining: build training triplets whose negative is almost as similar to the anchor as the positive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.threshold_join import top_k_per_window
from stakesignal.operators.lineage import materialize, release
from stakesignal.operators.ordering import top_k_per_group

MAX_SCORE = 2**63 - 1


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets by exact inner product search.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. Each component x is quantized to
    ``floor(scale * x)``, and rows are scored by their integer inner product with the anchor. Rows are ranked by
    descending score, then ascending id. An anchor's positives are the top-ranked other rows with the same label.
    For each positive, the negatives are the top-ranked rows with a different label that score between
    ``min_percent`` and 100 percent of its score, with ``rank`` starting at 1. A positive that scores below zero
    therefore has no negatives.

    Rows are dropped if the id, label or vector is null, or if any component is null, non-finite or overflows
    64 bits after scaling. Pairs whose score overflows 64 bits are also dropped. Vectors may be empty or differ in
    length; missing components are treated as zero. Rows, including exact duplicates, are deduplicated by id, keeping
    the smallest (label, vector). Other columns are only used by ``is_anchor``. Empty input returns no rows.
    """
    if not 0 <= min_percent < 100:
        raise ValueError("min_percent must be from 0 to 99")
    vectors = materialize(_quantize_embeddings(embeddings, is_anchor, scale))
    anchors = materialize(
        vectors.filter("is_anchor").drop("is_anchor").hint("rebalance")
    )
    # Duplicate vectors tie on score, so only the first k per label can be selected. Allow one extra for the anchor.
    capped_vectors = top_k_per_group(
        vectors.drop("is_anchor"),
        ["label", "vector"],
        ["id"],
        max(positives + 1, negatives),
        "copy",
    )
    candidates = materialize(capped_vectors.drop("copy"))
    release(vectors)

    positive_windows = anchors.selectExpr(
        "id AS anchor_id",
        "0L AS window_id",
        "0L AS floor",
        f"{MAX_SCORE}L AS ceiling",
        "least(energy, 9e18) AS aim",
    )
    positive_pairs = top_k_per_window(
        candidates, anchors, positive_windows, positives, same_label=True
    )
    positive_pairs = positive_pairs.selectExpr(
        "anchor_id", "row_id AS window_id", "score AS positive_score"
    )
    negative_windows = positive_pairs.selectExpr(
        "anchor_id",
        "window_id",
        f"(CAST(positive_score AS DECIMAL(20, 0)) * {min_percent} + 99) div 100 AS floor",
        "positive_score AS ceiling",
        "positive_score AS aim",
    )
    hard_negatives = top_k_per_window(
        candidates, anchors, negative_windows, negatives, same_label=False
    )
    release(candidates, anchors)
    return hard_negatives.join(positive_pairs, ["anchor_id", "window_id"]).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "int(rank) AS rank",
        "row_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one valid row per id, with its label, quantized vector, energy (squared norm) and is_anchor flag."""
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    scaled_rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        "label",
        scaled.alias("scaled"),
        is_anchor.alias("is_anchor"),
    )
    # This also drops NaN and null components: Spark orders NaN above any number, and a null makes the predicate null.
    valid_rows = scaled_rows.dropna(subset=["id", "label"]).filter(
        f"forall(scaled, x -> abs(x) < {MAX_SCORE})"
    )
    quantized = valid_rows.withColumn(
        "vector", F.expr("transform(scaled, x -> floor(x))")
    )
    quantized = quantized.withColumn(
        "energy", F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    )
    deduplicated = quantized.groupBy("id").agg(
        F.expr("min(struct(label, vector, energy, is_anchor)) AS row")
    )
    return deduplicated.select("id", "row.*")
