"""Exact top-k search within score ranges, using threshold joins with decreasing thresholds.

A *window* is a query for the top k rows whose inner product with an anchor lies between a floor and
a ceiling. High thresholds prune more candidates, so the top of each range is searched first. A window
with k results is complete, since all remaining rows score lower. Incomplete windows are searched
again between a lower threshold and the previous one, until the threshold reaches the floor.

Anchors and rows are hash-partitioned into blocks by id. Each pair of blocks forms a tile for one task,
which returns at most k rows per window, so hot labels and clusters of similar rows do not cause skew.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.arrays import expand_ranges, lengths_to_offsets
from stakesignal.llm.norm_index import MATRIX_VALUES, NormIndex, Vectors
from stakesignal.llm.workers import prepare_workers
from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize, release
from stakesignal.operators.ordering import top_k_per_group
from stakesignal.session import shuffle_partitions

# Thresholds to try before the floor, as fractions of the distance from a window's floor to its aim.
THRESHOLD_SHARES = (0.7, 0.3)

# Approximate block size limits, in vector components. Blocks only shrink below the maximum to give every task one.
BLOCK_VALUES, MIN_BLOCK_VALUES = 1 << 22, 1 << 17

# Batch sizes within a task, chosen so that the partial scores fit in the CPU cache.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 256, 1024

_WINDOW_KEY = ["anchor_id", "window_id"]
_RESULT_SCHEMA = "anchor_id bigint, window_id bigint, row_id bigint, score bigint"


def top_k_per_window(
    rows: DataFrame,
    anchors: DataFrame,
    windows: DataFrame,
    k: int,
    same_label: bool,
    shares: Sequence[float] = THRESHOLD_SHARES,
) -> DataFrame:
    """Return the top ``k`` rows per window by score, breaking ties by id: anchor_id, window_id, row_id, score, rank.

    ``rows`` and ``anchors`` are materialized DataFrames of id, label, vector and energy (the squared norm).
    ``windows`` has anchor_id, window_id, floor, ceiling and ``aim``, the expected score of the top rows.
    ``aim`` and ``shares`` only affect performance. A row's label must match the anchor's if ``same_label``
    is true, and differ otherwise. Self-matches are excluded.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    # If labels must match, only compare rows and anchors with the same label. Otherwise use a single pool.
    pool_key = F.pmod(F.xxhash64("label"), F.lit(2**62 if same_label else 1))
    rows = rows.withColumn("pool", pool_key)
    anchors = anchors.withColumn("pool", pool_key)
    row_block_counts = materialize(
        _block_counts(rows, "row_blocks", shuffle_partitions(spark))
    )
    results = spark.createDataFrame([], f"{_RESULT_SCHEMA}, rank bigint").limit(0)
    pending = windows.filter("floor <= ceiling")
    for share in (*sorted(shares, reverse=True), 0):
        threshold = F.expr(
            f"least(floor + floor((double(aim) - floor) * {share}), ceiling)"
        )
        pending = materialize(
            pending.withColumn("threshold", F.greatest(threshold, "floor"))
        )
        if pending.isEmpty():
            break
        hits = _threshold_join(rows, row_block_counts, anchors, pending, k, same_label)
        previous_results = results
        results = materialize(
            top_k_per_group(
                hits.union(previous_results.drop("rank")),
                _WINDOW_KEY,
                [F.desc("score"), "row_id"],
                k,
                "rank",
            )
        )
        release(previous_results)
        incomplete = pending.filter("threshold > floor").join(
            results.filter(F.col("rank") == k), _WINDOW_KEY, "left_anti"
        )
        pending = incomplete.withColumn("ceiling", F.expr("threshold - 1"))
    release(row_block_counts)
    return results


def _block_counts(vectors: DataFrame, output_col: str, num_tasks: int = 1) -> DataFrame:
    num_values = F.sum(F.size("vector") + 1)
    num_blocks = F.greatest(
        num_values / BLOCK_VALUES,
        F.least(num_values / MIN_BLOCK_VALUES, F.lit(num_tasks)),
    )
    return vectors.groupBy("pool").agg(F.ceil(num_blocks).alias(output_col))


def _threshold_join(
    rows: DataFrame,
    row_block_counts: DataFrame,
    anchors: DataFrame,
    windows: DataFrame,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` rows per tile and window that score between the window's threshold and ceiling."""
    windows_by_anchor = windows.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("window_id", "threshold", "ceiling")).alias("windows")
    )
    active_anchors = materialize(anchors.join(windows_by_anchor, "id"))
    block_counts = materialize(
        _block_counts(active_anchors, "anchor_blocks").join(row_block_counts, "pool")
    )

    def assign_tiles(vectors: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(vectors, block_counts, ["pool"])
            .withColumn(f"{side}_block", F.expr(f"pmod(xxhash64(id), {side}_blocks)"))
            .withColumn(
                f"{other_side}_block",
                F.expr(f"explode(sequence(0L, {other_side}_blocks - 1))"),
            )
            .drop("anchor_blocks", "row_blocks")
        )

    def search(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return search_tile(anchor_block, row_block, k, same_label)

    tile_key = ["pool", "anchor_block", "row_block"]
    tiles = (
        assign_tiles(active_anchors, "anchor", "row")
        .groupBy(tile_key)
        .cogroup(assign_tiles(rows, "row", "anchor").groupBy(tile_key))
    )
    return tiles.applyInArrow(search, _RESULT_SCHEMA)


def search_tile(
    anchors: pa.Table, rows: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Return the top ``k`` rows for each anchor window within a single tile."""
    if not len(anchors) or not len(rows):
        return _to_result_table(*np.zeros((4, 0), np.int64))
    anchor_ids = anchors["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    labels = (
        pa.chunked_array(anchors["label"].chunks + rows["label"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    anchor_labels, row_labels = np.split(labels.indices.to_numpy(), [len(anchors)])
    window_counts = pc.list_value_length(anchors["windows"]).to_numpy()
    window_offsets = lengths_to_offsets(window_counts)[:-1]
    window_ids, thresholds, ceilings = (
        field.to_numpy() for field in pc.list_flatten(anchors["windows"]).flatten()
    )
    min_scores = np.minimum.reduceat(thresholds, window_offsets)
    max_scores = np.maximum.reduceat(ceilings, window_offsets)
    anchor_vectors = Vectors(anchors["vector"])
    row_vectors = Vectors(rows["vector"])
    max_norm = np.sqrt(pc.max(rows["energy"]).as_py())

    results = []
    for anchor_batch in anchor_vectors.batches(ANCHORS_AT_ONCE):
        index = NormIndex(
            anchor_vectors.matrix(anchor_batch), min_scores[anchor_batch], max_norm
        )
        width = index.anchors.shape[1]
        top_hits = np.zeros((3, 0), np.int64)
        for row_batch in row_vectors.batches(
            np.clip(MATRIX_VALUES // width, 1, ROWS_AT_ONCE)
        ):
            is_eligible = (
                anchor_labels[anchor_batch, None] == row_labels[row_batch]
            ) == same_label
            is_eligible &= anchor_ids[anchor_batch, None] != row_ids[row_batch]
            anchor, row, score = index.search(
                row_vectors.matrix(row_batch, width),
                max_scores[anchor_batch],
                is_eligible,
            )
            match, window = expand_ranges(
                window_offsets[anchor_batch[anchor]],
                window_counts[anchor_batch[anchor]],
            )
            hits = np.stack([window, row_ids[row_batch[row[match]]], score[match]])
            in_range = (hits[2] >= thresholds[window]) & (hits[2] <= ceilings[window])
            top_hits = _top_k_hits(np.hstack([top_hits, hits[:, in_range]]), k)
        results.append(top_hits)
    window, row_id, score = np.hstack(results)
    return _to_result_table(
        np.repeat(anchor_ids, window_counts)[window], window_ids[window], row_id, score
    )


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` hits per window. Each column of ``hits`` is (window, row id, score)."""
    window, row_id, score = hits
    hits = hits[:, np.lexsort((row_id, -score, window))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]


def _to_result_table(*columns: np.ndarray) -> pa.Table:
    return pa.table(list(columns), [*_WINDOW_KEY, "row_id", "score"])
