"""Tests that compare each distributed operator with a brute-force reference on skewed input."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stakesignal.operators import graph, lineage, ordering
from stakesignal.operators.joins import (
    fan_out_join,
    find_hot_keys,
    salted_join,
    skew_join,
)
from stakesignal.operators.neighbours import find_nearest_neighbours
from stakesignal.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    with_running_aggregates,
    top_k_per_group,
    with_previous_row,
)
from stakesignal.operators.quantiles import (
    FILES_FOR_CUT_POINTS,
    exact_median,
    with_percentiles,
)
from stakesignal.operators.similarity import edit_distance_join
from stakesignal.sources.files import Folder
from tests.support import assert_same_rows, get_final_plan, make_df, to_sorted_tuples


@pytest.fixture
def chance():
    return random.Random(5)


def test_percentiles_average_ties_within_each_group(spark, chance):
    skewed_values = [
        chance.choice([0.0, 1e6 + chance.random(), chance.gauss(0, 9)])
        for _ in range(900)
    ]
    rows = [("big", value, chance.randrange(3)) for value in skewed_values]
    rows += [("five", value, 1) for value in (0.0, 0.0, 0.0, 5.0, 9.0)]
    rows += [("lone", 3.0, 7), ("ends", math.inf, 1), ("ends", -math.inf, 1)]

    def compute_percentile(row, col_index):
        values = sorted(other[col_index] for other in rows if other[0] == row[0])
        return (
            (
                bisect_left(values, row[col_index])
                + 1
                + bisect_right(values, row[col_index])
            )
            / 2
            / len(values)
            * 100
        )

    repartitioned_df = make_df(
        spark, rows, "part string, x double, n long"
    ).repartition(2 * FILES_FOR_CUT_POINTS)
    ranked_df = with_percentiles(repartitioned_df, {"px": "x", "pn": "n"}, ["part"])
    assert to_sorted_tuples(ranked_df) == to_sorted_tuples(
        (*row, compute_percentile(row, 1), compute_percentile(row, 2)) for row in rows
    )


def test_medians_are_exact(spark, chance):
    groups = {
        size: [float(chance.randrange(6)) for _ in range(size)] for size in range(1, 30)
    }
    groups[100] = [chance.random() for _ in range(1000)]
    groups[101] = [1.0] * 300 + [1e6] * 300
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key long, x double",
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(exact_median(df, ["key"], "x"), expected)


def test_rows_are_numbered_across_partitions(spark, configure, chance):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (chance.choice([50, 50, chance.randrange(100)]), f"name {i}")
        for i in range(500)
    ]
    numbered_df = with_global_row_number(
        make_df(spark, rows, "score long, name string"), [F.desc("score"), "name"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, 1)],
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(1000).selectExpr("id % 2 AS part", "id"),
        ["part"],
        [F.desc("id")],
        2,
    )
    assert to_sorted_tuples(top_k_df) == [
        (0, 996, 2),
        (0, 998, 1),
        (1, 997, 2),
        (1, 999, 1),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top_k_df)


def test_running_aggregates_carry_across_blocks(spark, chance):
    rows = [
        (
            chance.choice("aab"),
            chance.randrange(-90, 90),
            chance.choice([None, -3, 1, 8]),
        )
        for _ in range(300)
    ]

    def aggregate_up_to(key, ts, agg_func):
        values = [
            row[2]
            for row in rows
            if row[0] == key and row[1] <= ts and row[2] is not None
        ]
        return agg_func(values) if values else None

    df = make_df(spark, rows, "key string, moment long, total long").withColumn(
        "least", F.col("total")
    )
    expected = [
        (key, ts, aggregate_up_to(key, ts, sum), aggregate_up_to(key, ts, min))
        for key, ts, _ in rows
    ]
    assert_same_rows(
        with_running_aggregates(
            df, ["key"], "moment", 7, {"total": F.sum, "least": F.min}
        ),
        expected,
    )


def test_skew_join_splits_hot_key_when_joining_table_to_its_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        }
    )
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS payload"
    )
    counts_df = skewed_df.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return get_final_plan(
            joined_df.groupBy("key").agg(F.max("payload"), F.sum("count"))
        )

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(counts_df, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(
        skew_join(skewed_df, counts_df, ["key"], "left")
    )


def test_known_hot_key_is_salted_regardless_of_size(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    labels_df = spark.range(0, 1000, 2).selectExpr("id AS key", "string(id) AS label")
    assert find_hot_keys(skewed_df, "key") == [0]
    joined_df = salted_join(skewed_df, labels_df, ["key"], "left", [0], "id")
    assert_same_rows(joined_df, skewed_df.join(labels_df, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 30_000
    )


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("broadcast_limit", ["1MB", "-1"])
def test_fan_out_join_distributes_hot_key_output_across_tasks(
    spark, configure, broadcast_limit
):
    configure(
        {
            f"spark.sql.{prefix}autoBroadcastJoinThreshold": broadcast_limit
            for prefix in ("", "adaptive.")
        }
    )
    left_df = spark.range(60).selectExpr("IF(id < 50, 0, id) AS key", "id AS a")
    right_df = left_df.toDF("key", "b")
    joined_rows = (
        fan_out_join(left_df, right_df, ["key"], "b")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [
        (a, b) for a in range(60) for b in range(60) if a == b or max(a, b) < 50
    ]
    assert sorted((row.a, row.b) for row in joined_rows) == expected
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 3


def test_connected_components_handles_long_chain_large_group_and_isolated_nodes(
    spark, chance
):
    chain = chance.sample(range(1000, 1200), 200)
    rows = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "crowd") for node in range(300)] * 2 + [
        (5000, None),
        (5001, None),
        (5002, "alone"),
    ]
    components_df = graph.connected_components(
        make_df(spark, rows, "node long, shared string"), "node", ["shared"]
    )
    expected = [(node, 1000, 200) for node in chain] + [
        (node, 0, 300) for node in range(300)
    ]
    assert_same_rows(
        components_df, expected + [(node, node, 1) for node in (5000, 5001, 5002)]
    )


def test_find_roots_handles_deep_and_wide_trees(spark):
    edges = (
        [(node, node - 1) for node in range(1, 20)]
        + [(node, 100) for node in range(101, 150)]
        + [(100, None)]
    )
    roots_df = graph.find_roots(
        make_df(spark, edges, "node long, parent long"), "node", "parent"
    )
    assert_same_rows(
        roots_df,
        [(node, 0, node) for node in range(1, 20)]
        + [(node, 100, 1) for node in range(101, 150)],
    )


def test_nearest_source_prefers_fewest_hops_then_lowest_id(spark):
    chain = [(node, node + offset) for node in range(9) for offset in (0, 1)]
    memberships_df = make_df(spark, [*chain, (50, 3), (60, 99)], "node long, club long")
    nearest_df = graph.find_nearest_sources(
        memberships_df, make_df(spark, [(0,), (8,), (70,)], "node long"), "node", "club"
    )
    expected = [(node, min(node, 8 - node), 0 if node <= 4 else 8) for node in range(9)]
    assert_same_rows(nearest_df, [*expected, (50, 3, 0), (70, 0, 70)])


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [3, 1000])
def test_edit_distance_join_finds_all_pairs_regardless_of_bucket_splitting(
    spark, chance, crowd
):
    def generate_rows():
        short_names = [
            "".join(chance.choices("abé𐐨", k=chance.randrange(8))) for _ in range(120)
        ]
        similar_names = [f"fund {chance.randrange(2000)} l.p." for _ in range(60)]
        return [
            (chance.choice(["x", "x", "y", None]), name)
            for name in short_names + similar_names
        ] + [("x", None)]

    left, right = generate_rows(), generate_rows()
    pairs = {
        (key_a, a, b)
        for key_a, a in left
        for key_b, b in right
        if key_a == key_b and None not in (key_a, a, b)
    }
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := _edit_distance(*pair[1:])) <= 2
    ]
    input_dfs = (
        make_df(spark, rows, "place string, name string") for rows in (left, right)
    )
    assert_same_rows(
        edit_distance_join(*input_dfs, ["place"], "name", 2, crowd), expected
    )


@pytest.mark.parametrize("slack", [1.0, 1.1])
def test_nearest_neighbours_are_within_approximation_factor(spark, chance, slack):
    def sample_point(low, high):
        return tuple(
            chance.choice([float(high), chance.uniform(low, high)]) for _ in range(3)
        )

    candidates = [
        (i, chance.choice(["hot", f"person {i}"]), *sample_point(0, 80))
        for i in range(1500)
    ]
    queries = [
        (i, chance.choice(["hot", "other"]), *sample_point(60, 100)) for i in range(60)
    ]
    schema = "number long, person string, x double, y double, z double"
    input_dfs = make_df(spark, queries, schema), make_df(spark, candidates, schema)
    neighbours_df = find_nearest_neighbours(
        *input_dfs, ["x", "y", "z"], "person", 5, slack
    )
    rows_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect(), key=lambda row: row.list_position):
        rows_by_query[row.number].append(row)
    for query_id, person, *coords in queries:
        exact_distances = sorted(
            math.dist(coords, candidate[2:])
            for candidate in candidates
            if candidate[1] != person
        )
        assert (
            len({row.neighbour.number for row in rows_by_query[query_id]})
            == len(rows_by_query[query_id])
            == 5
        )
        for row, exact_distance in zip(rows_by_query[query_id], exact_distances):
            assert row.neighbour.person != person
            assert row.distance == pytest.approx(math.dist(coords, row.neighbour[2:]))
            assert row.distance <= slack * exact_distance + 1e-9


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = lineage.materialize(spark.range(3))
    with lineage.scratch_scope(spark):
        scoped_path = lineage.materialize(spark.range(3)).inputFiles()[0]
        assert lineage.get_checkpoint_dir(spark).removeprefix("file:") in scoped_path
    parent_dir, _, filename = scoped_path.rpartition("/")
    assert not Folder(spark, parent_dir).holds(filename)
    assert unscoped_df.count() == 3


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = lineage.materialize(source_df)
    folder = Folder(spark, materialized_df.inputFiles()[0].rpartition("/")[0])
    lineage.release(source_df, materialized_df)
    assert folder.names() == [] and source_df.count() == 3


def test_row_numbers_and_previous_rows_in_groups_spanning_blocks(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 13)
    rows = [
        (chance.choice([None, None, "a", f"g{key % 40}"]), key) for key in range(500)
    ]
    keys_by_group = defaultdict(lambda: [None])
    expected_row_numbers = []
    expected_previous = []
    for group, key in rows:
        expected_row_numbers.append((len(keys_by_group[group]), group, key))
        expected_previous.append((key, keys_by_group[group][-1]))
        keys_by_group[group].append(key)
    df = make_df(spark, chance.sample(rows, len(rows)), "part string, key long")
    assert_same_rows(with_group_row_number(df, ["part"], ["key"]), expected_row_numbers)
    lagged_df = with_previous_row(df, ["part"], ["key"], ["key"])
    assert_same_rows(
        lagged_df.selectExpr("key", "previous.key AS before"), expected_previous
    )


def test_top_k_uses_multiple_stages_for_large_k(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20"})
    df = spark.range(400_000).selectExpr("id", "id % 1000 = 0 AS is_rare")
    top_k_df = top_k_per_group(df, ["is_rare"], ["id"], 1001)
    assert get_final_plan(top_k_df).count("Window ") == 3
    expected = [(key, False) for key in range(1, 1003) if key != 1000] + [
        (key * 1000, True) for key in range(400)
    ]
    assert_same_rows(top_k_df.drop("list_position"), expected)


def test_percentiles_handle_single_row_and_null_groups_with_many_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "1000"})
    df = spark.range(20_000).selectExpr("id AS x", "IF(id < 3, id, NULL) AS part")
    ranked_df = with_percentiles(df, {"px": "x"}, ["part"])
    assert (
        ranked_df.filter("px = IF(x < 3, 100, (x - 2) / 19997 * 100)").count() == 20_000
    )
