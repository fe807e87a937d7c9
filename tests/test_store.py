"""Tests that store changes take effect only on commit and that layer compaction preserves read results."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stakesignal.operators import joins
from stakesignal.sources import store as store_module
from stakesignal.sources.store import Store, Table
from tests.support import get_final_plan, make_df, to_sorted_tuples

PLAIN_TABLE = Table("plain")
PARTITIONED_TABLE = Table("parts", partition_by="key")
SORTED_TABLE = Table("sorted", sort_by="value")
KEYED_TABLE = Table("keyed", keys=("key",))
SUMS_TABLE = Table(
    "sums", merge=lambda df: df.groupBy("key").agg(F.sum("value").alias("value"))
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, "key string, value long").coalesce(1)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


def test_uncommitted_changes_are_invisible_and_old_files_are_retained(rows, reopen):
    store = reopen()
    store.replace(PLAIN_TABLE, rows(("a", 1)))
    store.commit(step=1)
    first_version_df = store.read(PLAIN_TABLE)
    store.replace(PLAIN_TABLE, rows(("lost", 2)))
    store.append(SUMS_TABLE, rows(("lost", 2)))

    reopened_store = reopen()
    assert (
        to_sorted_tuples(reopened_store.read(PLAIN_TABLE)),
        reopened_store.progress,
    ) == ([("a", 1)], {"step": 1})
    assert SUMS_TABLE not in reopened_store and reopened_store.superseded() == []
    reopened_store.replace(PLAIN_TABLE, rows(("b", 3)))
    reopened_store.commit()
    assert to_sorted_tuples(reopen().read(PLAIN_TABLE)) == [("b", 3)]
    assert len(reopen().superseded()) == 2
    assert to_sorted_tuples(first_version_df) == [("a", 1)]


def test_concurrent_commit_is_rejected(reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_replace_overwrites_only_specified_partitions(rows, reopen):
    store = reopen()
    store.append(PARTITIONED_TABLE, rows(("a", 1), ("b", 2), ("c", 3)))
    store.append(PARTITIONED_TABLE, rows(("a", 4), ("b", 5)))
    assert to_sorted_tuples(
        store.replace(PARTITIONED_TABLE, rows(("b", 6)), ["b", "c"])
    ) == [("a", 1), ("a", 4), ("b", 6)]
    assert to_sorted_tuples(store.replace(PARTITIONED_TABLE, rows(), ["a", "b"])) == []


def test_compaction_preserves_upserts_deletes_and_merges(rows, reopen, monkeypatch):
    monkeypatch.setattr(store_module, "LAYERS_PER_FOLD", 2)
    batches = [
        ([("a", 9), ("b", 9), ("c", 9)], []),
        ([("a", 1)], []),
        ([], ["b"]),
        ([("d", 4)], ["c", "d"]),
        ([("c", 5)], []),
        ([("e", None)], ["d"]),
        ([], []),
    ]
    for changes, replaced_keys in batches:
        store = reopen()
        store.upsert(
            KEYED_TABLE,
            rows(*changes),
            replacing=rows(*((key, 0) for key in replaced_keys)).select("key"),
        )
        store.append(SUMS_TABLE, rows(*changes))
        store.commit()
    assert to_sorted_tuples(store.read(KEYED_TABLE)) == [
        ("a", 1),
        ("c", 5),
        ("e", None),
    ]
    assert to_sorted_tuples(
        store.read(SUMS_TABLE, matching=rows(("a", 0), ("c", 0)).select("key"))
    ) == [("a", 10), ("c", 14)]
    assert len(store.locations(SUMS_TABLE)) == 3


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["keys", "bloom filter"]
)
def test_lookup_prunes_partitions_and_filters_before_shuffle(
    spark, reopen, no_broadcasts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    state_df = spark.range(900_000).selectExpr(
        "concat('part', id % 3) AS key", "xxhash64(id) AS value"
    )
    store = reopen()
    store.append(PARTITIONED_TABLE, state_df)
    counts_df = (
        store.read(PARTITIONED_TABLE, matching=state_df.filter("id % 6 = 0"))
        .groupBy("key")
        .count()
    )
    plan_above_scan, scan = re.search(
        r"(?s)(.*?)(FileScan[^\n]*)", get_final_plan(counts_df)
    ).groups()
    assert re.findall(r"Exchange|\w+Join", plan_above_scan)[-1] == "BroadcastHashJoin"
    assert re.search(r"PartitionFilters: \[[^]]*part0", scan)
    assert to_sorted_tuples(counts_df) == [("part0", 150_000)]


def test_lookup_in_sorted_layers_pushes_down_key_range(
    rows, reopen, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    store = reopen()
    store.append(SORTED_TABLE, rows(("c", 3), ("a", 1), ("none", None), ("b", 2)))
    store.append(SORTED_TABLE, rows(("g", 7), ("f", 6), ("e", 5), ("d", 4)))
    values_per_file = [
        pq.ParquetFile(path).read()["value"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert [None, 1, 2, 3] in values_per_file and [4, 5, 6, 7] in values_per_file

    def look_up(*values):
        return store.read(
            SORTED_TABLE,
            matching=rows(*(("", value) for value in values)).select("value"),
        )

    matched_df = look_up(4, 6, None)
    assert "GreaterThanOrEqual(value,4), LessThanOrEqual(value,6)" in get_final_plan(
        matched_df
    )
    assert to_sorted_tuples(matched_df) == [("d", 4), ("f", 6)]
    assert to_sorted_tuples(look_up()) == to_sorted_tuples(look_up(None)) == []


def test_bucketed_table_compacts_correctly_and_rejects_bucket_count_change(
    rows, reopen, monkeypatch
):
    monkeypatch.setattr(store_module, "LAYERS_PER_FOLD", 2)
    store = reopen()
    bucketed_table = replace(SUMS_TABLE, bucket_by="key")
    for batch in ([("a", 1), ("b", 2)], [], [("a", 3), (None, 4)]):
        assert to_sorted_tuples(
            store.append(bucketed_table, rows(*batch))
        ) == to_sorted_tuples(batch)
    matched_df = store.read(bucketed_table, matching=rows(("a", 0)).select("key"))
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket", get_final_plan(matched_df)
    ) and to_sorted_tuples(matched_df) == [("a", 4)]
    assert to_sorted_tuples(store.read(bucketed_table)) == [
        ("a", 4),
        ("b", 2),
        (None, 4),
    ]
    monkeypatch.setattr(store_module, "BUCKETS", 8)
    with pytest.raises(ValueError, match="divided in another way"):
        store.read(bucketed_table)
