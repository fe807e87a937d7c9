"""Hamming-distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds
sum to ``radius - m + 1``. Two fingerprints within the radius are then within the threshold on at least
one partition, for any choice of bits and thresholds (Qin et al., "GPH: Similarity Search in
Hamming Space", ICDE 2018). Both are chosen to reduce the number of candidates:

- Correlated bits are grouped in the same partition, which confines skew to a few partitions.
- Thresholds are allocated per fingerprint by dynamic programming on estimated candidate counts.
  A fingerprint skips partitions where it falls in a dense region and uses higher thresholds elsewhere.

The low bits of a partition form a cell id. Spark groups indexed fingerprints and probes by cell,
and each task searches the remaining bits and verifies the candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.arrays import bit_matrix, expand_ranges, flip_masks
from stakesignal.llm.workers import (
    hand_back_memory,
    handing_back_memory,
    prepare_workers,
)
from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize

# Target number of fingerprints per cell, subject to the maximum bit width of a cell id.
CELL_ROWS = 256
MAX_CELL_BITS = 22
# Approximate per-task limit on each side of the comparison (indexed rows and probes). Larger cells are tiled.
TILE_ROWS = 16_384
# Bit width of the slices whose exact histograms are used to estimate candidate counts.
SLICE_BITS = 11

_PAIR_BATCH_SIZE = 1 << 20
_INDEXED = -1


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the statistics used to allocate their thresholds.

    ``nearby[p][s][value, d]`` is the fraction of all fingerprints whose slice ``s`` of partition ``p``
    is at Hamming distance ``d`` from ``value``.
    """

    radius: int
    population: int
    partitions: list[np.ndarray]
    nearby: list[list[np.ndarray]]

    @property
    def cell_bits(self) -> int:
        return min(
            (self.population // CELL_ROWS).bit_length(),
            MAX_CELL_BITS,
            *map(len, self.partitions),
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds for each fingerprint, with one row per partition.

        A threshold of t uses t + 1 units from a budget of ``radius + 1``. ``min_costs[u]`` is the
        minimum cost of allocating u units to the partitions processed so far.
        """
        budget = self.radius + 1
        fingerprint_indices = np.arange(len(fingerprints))
        min_costs = np.full((budget + 1, len(fingerprints)), np.inf)
        min_costs[0] = 0
        choices = []
        for partition_idx in range(len(self.partitions)):
            costs = self.costs(fingerprints, partition_idx)
            options = [
                min_costs[total::-1] + costs[: total + 1] for total in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_costs = np.array([option.min(axis=0) for option in options])
        remaining = np.full(len(fingerprints), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, fingerprint_indices])
            remaining = remaining - allocations[-1]
        return np.array(allocations[::-1]) - 1

    def costs(self, fingerprints: np.ndarray, partition_idx: int) -> np.ndarray:
        """Estimate the cost (probes plus candidates) of each threshold from -1 up, assuming independent slices."""
        bits = self.partitions[partition_idx]
        distance_probs = np.zeros((self.radius + 1, len(fingerprints)))
        distance_probs[0] = 1
        for bit_slice, table in zip(
            _split_into_slices(bits), self.nearby[partition_idx]
        ):
            slice_probs = table[_project_bits(fingerprints, bit_slice)].T
            distance_probs = np.array(
                [
                    (distance_probs[d::-1] * slice_probs[: d + 1]).sum(axis=0)
                    for d in range(self.radius + 1)
                ]
            )
        probe_counts = np.array(
            [
                [_hamming_ball_size(len(bits), threshold)]
                for threshold in range(self.radius + 1)
            ],
            float,
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                probe_counts + self.population * distance_probs.cumsum(axis=0),
            ]
        )


def plan_search(fingerprints: DataFrame, radius: int) -> SearchPlan:
    """Compute bit partitions and histograms over all fingerprints. The driver collects only fixed-size aggregates."""
    prepare_workers(fingerprints.sparkSession)
    moments = _sum_batch_counts(fingerprints, _bit_moments).reshape(65, 65)
    num_fingerprints = int(moments[64, 64])
    partitions = _partition_bits(
        moments / max(num_fingerprints, 1), _partition_count(num_fingerprints, radius)
    )
    bit_slices = [
        bit_slice for bits in partitions for bit_slice in _split_into_slices(bits)
    ]
    histograms = iter(
        _sum_batch_counts(fingerprints, partial(_histograms, bit_slices)).reshape(
            len(bit_slices), -1
        )
        / max(num_fingerprints, 1)
    )
    distance_tables = [
        [
            _histogram_by_distance(next(histograms), len(bit_slice), radius)
            for bit_slice in _split_into_slices(bits)
        ]
        for bits in partitions
    ]
    return SearchPlan(radius, num_fingerprints, partitions, distance_tables)


def hamming_links(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values. Every pair within
    the radius is found, but each task returns only a spanning forest of its pairs, so a cluster of
    near-duplicates yields roughly one edge per member.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_search(fingerprints, radius)
    routed = fingerprints.mapInArrow(
        partial(_route_to_cells, plan), "cell bigint, fingerprint bigint, flips tinyint"
    )
    tiles = _tile_skewed_cells(routed, tile_rows).groupBy(
        "cell", "index_block", "probe_block"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = _link_tile(plan, tile)
        hand_back_memory()
        return edges

    return tiles.applyInArrow(find_tile_edges, "a bigint, b bigint")


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting count vectors."""
    zeros = count_fn(np.empty(0, np.int64))

    @handing_back_memory
    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches), zeros
        )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "tally": counts[counts != 0]}
        )

    totals = zeros.copy()
    partial_sums = fingerprints.mapInArrow(
        sum_partition_counts, "slot long, tally long"
    )
    for slot, count in partial_sums.groupBy("slot").sum("tally").collect():
        totals[slot] = count
    return totals


def _bit_moments(fingerprints: np.ndarray) -> np.ndarray:
    """Count pairwise co-occurrences of set bits. A constant 65th bit provides the per-bit and total counts."""
    bits = np.column_stack([bit_matrix(fingerprints), np.ones(len(fingerprints))])
    return (bits.T @ bits).astype(np.int64).ravel()


def _histograms(pieces: list[np.ndarray], fingerprints: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(
                _project_bits(fingerprints, bit_slice), minlength=1 << SLICE_BITS
            )
            for bit_slice in pieces
        ]
    )


def _partition_count(num_fingerprints: int, radius: int) -> int:
    """Return the minimum-cost partition count for uniform fingerprints. Larger inputs get fewer, wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = 64 // num_partitions
        num_probes = sum(
            _hamming_ball_size(
                width, (radius + 1 + partition_idx) // num_partitions - 1
            )
            for partition_idx in range(num_partitions)
        )
        return num_probes * (1 + num_fingerprints / 2**width)

    return min(range(2, max(radius, 1) + 2), key=estimate_cost)


def _partition_bits(moments: np.ndarray, num_partitions: int) -> list[np.ndarray]:
    """Build each partition greedily by adding the unassigned bit most correlated with the bits already selected."""
    means = moments[64, :64]
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    squared_corr = (
        (moments[:64, :64] - np.outer(means, means)) / np.outer(stddevs, stddevs)
    ) ** 2
    unassigned_bits, partitions = list(range(64)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        selected_bits: list[int] = []
        for _ in range(len(unassigned_bits) // remaining_partitions):
            selected_bits.append(
                unassigned_bits.pop(
                    squared_corr[
                        np.ix_(unassigned_bits, selected_bits or unassigned_bits)
                    ]
                    .sum(axis=1)
                    .argmax()
                )
            )
        # The bits selected last are the least correlated, so using them as the low bits minimises cell skew.
        partitions.append(np.array(selected_bits[::-1]))
    return partitions


def _histogram_by_distance(
    histogram: np.ndarray, width: int, radius: int
) -> np.ndarray:
    values = np.arange(1 << width)
    table = np.zeros((len(values), radius + 1))
    table[:, 0] = histogram[: len(values)]
    for bit in range(width):
        table[:, 1:] += table[values ^ (1 << bit), :-1]
    return table


@handing_back_memory
def _route_to_cells(
    plan: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and partition, emit an index row for its cell and probes for cells within the threshold.

    A probe's ``flips`` is the remaining distance allowed on the bits outside the cell id.
    """
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for partition_idx, thresholds in enumerate(plan.thresholds(fingerprints)):
            cells = (
                _project_bits(
                    fingerprints, plan.partitions[partition_idx][: plan.cell_bits]
                )
                | partition_idx << MAX_CELL_BITS
            )
            yield _build_routed_batch(
                cells, fingerprints, np.full(len(cells), _INDEXED)
            )
            for mask in flip_masks(plan.cell_bits, int(thresholds.max(initial=-1))):
                flips = thresholds - int(mask).bit_count()
                yield _build_routed_batch(
                    cells[flips >= 0] ^ mask,
                    fingerprints[flips >= 0],
                    flips[flips >= 0],
                )


def _build_routed_batch(
    cells: np.ndarray, fingerprints: np.ndarray, flips: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"cell": cells, "fingerprint": fingerprints, "flips": flips.astype(np.int8)}
    )


def _tile_skewed_cells(routed: DataFrame, tile_rows: int) -> DataFrame:
    """Split the index and probe sides of each skewed cell into blocks, replicating rows to cover every block pair."""
    side_filters = {
        "index_block": F.col("flips") == _INDEXED,
        "probe_block": F.col("flips") != _INDEXED,
    }
    block_counts = routed.groupBy("cell").agg(
        *(
            F.ceil(F.count_if(condition) / tile_rows).alias(block_col)
            for block_col, condition in side_filters.items()
        )
    )
    skewed_cells = materialize(block_counts.filter(F.greatest(*side_filters) > 1))
    tiled = lookup_join(routed, skewed_cells, ["cell"], "left")
    for block_col, condition in side_filters.items():
        num_blocks = F.greatest(block_col, F.lit(1))
        assigned_block = F.array(F.pmod(F.xxhash64("fingerprint"), num_blocks))
        tiled = tiled.withColumn(
            block_col,
            F.explode(
                F.when(condition, assigned_block).otherwise(
                    F.sequence(F.lit(0), num_blocks - 1)
                )
            ),
        )
    return tiled


def _link_tile(plan: SearchPlan, tile: pa.Table) -> pa.Table:
    fingerprints = tile["fingerprint"].to_numpy()
    flips = tile["flips"].to_numpy()
    bits = plan.partitions[tile["cell"][0].as_py() >> MAX_CELL_BITS][plan.cell_bits :]
    forest = np.empty((2, 0), np.int64)
    for probe_rows, candidate_rows in _candidates(
        _project_bits(fingerprints, bits), flips, len(bits)
    ):
        a = fingerprints[probe_rows]
        b = fingerprints[candidate_rows]
        # Each pair is found in both directions, so keep only one.
        is_match = (a > b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= plan.radius)
        if is_match.any():
            forest = _spanning_forest(np.hstack([forest, [a[is_match], b[is_match]]]))
    return pa.table({"a": forest[0], "b": forest[1]})


def _candidates(
    keys: np.ndarray, flips: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, indexed) row positions whose keys are within the probe's ``flips``."""
    indexed_rows = np.flatnonzero(flips == _INDEXED)
    indexed_rows = indexed_rows[np.argsort(keys[indexed_rows])]
    sorted_keys = keys[indexed_rows]
    for max_flips in range(flips.max() + 1):
        probe_rows = np.flatnonzero(flips == max_flips)
        all_masks = flip_masks(width, max_flips)
        for masks in np.array_split(
            all_masks, len(probe_rows) * len(all_masks) // _PAIR_BATCH_SIZE + 1
        ):
            lookup_keys = (keys[probe_rows, None] ^ masks).ravel()
            starts = np.searchsorted(sorted_keys, lookup_keys)
            counts = np.searchsorted(sorted_keys, lookup_keys, "right") - starts
            hits = np.flatnonzero(counts)
            for hit_batch in np.split(
                hits,
                np.flatnonzero(np.diff(counts[hits].cumsum() // _PAIR_BATCH_SIZE)) + 1,
            ):
                range_indices, positions = expand_ranges(
                    starts[hit_batch], counts[hit_batch]
                )
                yield probe_rows[hit_batch[range_indices] // len(masks)], indexed_rows[
                    positions
                ]


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _project_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer, least significant bit first."""
    return bit_matrix(fingerprints)[:, bits] @ (1 << np.arange(len(bits)))


def _split_into_slices(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // SLICE_BITS))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))
