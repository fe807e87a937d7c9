import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stakesignal.llm.hamming import hamming_links, plan_search
from stakesignal.llm.near_dedup import drop_near_duplicates, near_duplicates
from stakesignal.llm.queries import near_duplicate_components
from stakesignal.operators.lineage import materialize
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, make_df, read_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(radius: int) -> list[int]:
    """Generate singletons, pairs just inside and just outside the Hamming radius, and one dense cluster."""
    rng = random.Random(radius)

    def flip_random_bits(value: int, num_flips: int, num_bits: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(num_bits), num_flips))

    centres = [rng.getrandbits(64) for _ in range(500)]
    neighbours = [
        flip_random_bits(centre, radius + i % 2)
        for i, centre in enumerate(centres[:300])
    ]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, 9), 30) for _ in range(500)
    ]
    return sorted(
        {
            to_signed_int64(value)
            for value in [0, 2**64 - 1, *centres, *neighbours, *dense_cluster]
        }
    )


@pytest.mark.parametrize(
    ("radius", "tile_rows"), [(4, 10_000), (4, 100), (7, 10_000), (1, 10_000)]
)
def test_hamming_links_yield_same_components_as_brute_force(spark, radius, tile_rows):
    fingerprints = make_clustered_fingerprints(radius)
    fingerprints_df = materialize(
        make_df(spark, zip(fingerprints), "fingerprint bigint")
    )
    edges = hamming_links(fingerprints_df, radius, tile_rows).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_plan_groups_correlated_bits_and_allocates_the_cheapest_thresholds(spark):
    rng = random.Random(1)
    correlated_bits = list(range(0, 60, 5))
    correlated_mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [
        to_signed_int64(
            rng.getrandbits(64) & ~correlated_mask
            | correlated_mask * rng.getrandbits(1)
        )
        for _ in range(3000)
    ]
    plan = plan_search(make_df(spark, zip(fingerprints), "fingerprint bigint"), 4)
    assert sorted(np.concatenate(plan.partitions)) == list(range(64))
    assert set(correlated_bits) <= set(plan.partitions[0])

    sample = np.array(fingerprints[:20])
    thresholds = plan.thresholds(sample)
    num_partitions = len(plan.partitions)
    assert (thresholds.sum(axis=0) == 4 - num_partitions + 1).all()
    assert (
        thresholds[0] == -1
    ).all(), "half of all fingerprints share this partition's value"
    costs = [plan.costs(sample, partition) for partition in range(num_partitions)]
    valid_allocations = [
        allocation
        for allocation in product(range(6), repeat=num_partitions)
        if sum(allocation) == 5
    ]
    for i, chosen_allocation in enumerate(thresholds.T + 1):
        total_costs = {
            allocation: sum(cost[units, i] for cost, units in zip(costs, allocation))
            for allocation in valid_allocations
        }
        assert total_costs[tuple(chosen_allocation)] == pytest.approx(
            min(total_costs.values())
        )


def test_components_match_brute_force_on_edge_case_rows(spark):
    base_words = generate_text(1, 1500).split()
    edited_rows = [(10 + step, " ".join(base_words[6 * step :])) for step in range(12)]
    rows = [
        (1, "One TWO"),
        (2, "one\ttwo"),
        (3, "É"),
        (4, "é"),
        (5, "a b c d a b c d"),
        *edited_rows,
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        set(fingerprints), find_pairs_within_radius(set(fingerprints), 4)
    )
    assert len(set(components.values())) < len(components)
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        members = [
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if components[value] == components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                min((m for m in members if m is not None), default=None),
                len(members),
            )
        )

    docs = documents(spark, rows)
    assert_same_rows(near_duplicates(docs).drop("kept", "row_key"), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        {
            components[fingerprint]: [min_doc_id]
            for _, fingerprint, min_doc_id, _ in expected
        }.values(),
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_sample_report_matches_reference_fingerprints_and_components(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"]) % 2**64
        for doc in read_rows(data_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = reference_connected_components(fingerprints, edges)
    report = near_duplicate_components(spark, data_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        report,
        [
            (doc_id, f"{fingerprint:016x}", components[doc_id])
            for doc_id, fingerprint in fingerprints.items()
        ],
    )
