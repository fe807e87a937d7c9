import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stakesignal.llm.mixing import (
    cyclic_weights,
    allocate_targets,
    mix_sources,
    plan_mix,
)
from stakesignal.llm.queries import source_mix
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, make_df, read_rows


@pytest.mark.parametrize(
    ("sources", "budget", "targets"),
    [
        ([(100, 1.0), (100, 2.0)], 1.5, [100, 200]),
        # The second source only exceeds its cap after the first source's excess is redistributed.
        ([(10, 3.0), (280, 2.0), (710, 1.0)], 1.5, [20, 560, 920]),
        ([(10, 1.0), (30, 1.0)], 5, [20, 60]),
        ([(0, 3.0), (50, 0.0), (150, 1.0)], 0.5, [0, 0, 100]),
    ],
)
def test_water_filling(spark, sources, budget, targets):
    allocation = allocate_targets(
        make_df(spark, sources, "source_size bigint, weight double"),
        budget,
        max_epochs=2,
    )
    assert [row.target for row in allocation.collect()] == pytest.approx(targets)


def test_weights_are_assigned_round_robin_in_code_point_order(spark):
    docs = documents(
        spark,
        [
            (1, "", None, source)
            for source in ["b", None, "a10", "a2", "Z", "é", "b", ""]
        ],
    )
    assert_same_rows(
        cyclic_weights(docs, (3, 1, 2)),
        zip(["", "Z", "a10", "a2", "b", "é", None], [3.0, 1.0, 2.0] * 3),
    )


def test_mix_meets_targets_regardless_of_row_order(spark):
    rng = random.Random(0)
    sources = ["big"] * 300 + ["mid"] * 150 + ["small"] * 10 + ["vast"] * 500
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 400)), None, source)
        for doc_id, source in enumerate(sources, 1000)
    ]
    rows += [(1, None, None, "void"), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    weights = cyclic_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights).collect()

    assert sorted(row.size for row in plan) == sorted(
        len((row[1] or "").encode().split()) for row in rows
    )
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in plan
    )
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )

    reordered = (
        documents(spark, rows[::-1]).repartition(5).withColumn("epoch", F.lit("clash"))
    )
    mix = mix_sources(reordered, weights)
    assert mix.columns == reordered.columns
    expected_counts = Counter(
        (row.doc_id, epoch) for row in plan for epoch in range(row.copies)
    )
    assert (
        Counter(map(tuple, mix.select("doc_id", "epoch").collect())) == expected_counts
    )
    assert set(plan_mix(docs, weights, seed=1).collect()) != set(plan)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cyclic_weights(docs, (1,))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sample_mix_targets_match_reference_and_are_met_within_tolerance(
    spark, data_root, folder
):
    sizes = {}
    for doc in read_rows(str(data_root / folder), "documents"):
        sizes.setdefault(doc["source"], []).append(len(doc["text"].encode().split()))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets, remaining_budget = {}, 1.5 * sum(map(sum, sizes.values()))
    while capped_sources := [
        name
        for name in weights
        if remaining_budget * weights[name] / sum(weights.values())
        > 2 * sum(sizes[name])
    ]:
        targets[capped_sources[0]] = 2 * sum(sizes[capped_sources[0]])
        remaining_budget -= targets[capped_sources[0]]
        del weights[capped_sources[0]]
    targets |= {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }

    plan = (
        source_mix(spark, str(data_root / folder))
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert {source: target for source, target, _ in plan} == pytest.approx(targets)
    for source, target, sampled_size in plan:
        reachable_totals = {target // sum(sizes[source]) * sum(sizes[source])}
        for size in sizes[source]:
            reachable_totals |= {total + size for total in reachable_totals}
        assert (
            abs(sampled_size - target) <= 0.05 * target
            or min(abs(total - target) for total in reachable_totals) > 0.05 * target
        )
