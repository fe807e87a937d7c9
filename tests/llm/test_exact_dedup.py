import duckdb
import pytest
from pyspark.sql import functions as F

from stakesignal.definitions import sql_definition
from stakesignal.llm.exact_dedup import (
    KEY_BITS,
    build_directory,
    build_index,
    drop_exact_duplicates,
    exact_duplicates,
)
from stakesignal.llm.queries import exact_duplicate_groups
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_workers,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples

ROWS = [
    (3, "a b"),
    (1, "a\t\r\n b"),
    (2, "a\nb"),
    (4, " a b"),
    (5, "a\u00a0b"),
    (6, "A b"),
    (7, "a\v\fb"),
    (8, "a \nb"),
    (None, "a b"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "!"),
    *((100 + i, generate_text(i % 20, 8)) for i in range(50)),
    *((200 + i // 2, generate_text(77, 2000)) for i in range(120)),
    *EDGE_CASE_ROWS,
]


def run_reference_sql(docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        return connection.sql(sql_definition("exact_duplicate_groups")).to_arrow_table()


@pytest.mark.parametrize(
    "settings", [{}, {"key_bits": 2}, {"bucket_bytes": 2000}], ids=str
)
def test_groups_match_sql_definition_despite_hash_collisions_or_bucket_overflow(
    spark, settings
):
    docs_df = documents(spark, ROWS)
    groups_df = exact_duplicates(docs_df, **settings).drop("row_key")
    assert not uses_python_workers(groups_df)
    assert_same_rows(groups_df, run_reference_sql(docs_df))


def test_report_matches_sql_definition(spark, data_root):
    expected = run_reference_sql(
        spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    )
    report_df = exact_duplicate_groups(spark, str(data_root / "sf0.01"))
    assert report_df.columns == expected.column_names
    assert_same_rows(report_df, expected)


def test_directory_doubling_splits_only_overflowing_buckets(spark):
    slot_width = 2 ** (KEY_BITS - 3)
    keys = [
        *range(3),
        *range(slot_width, slot_width + 3),
        2 * slot_width,
        7 * slot_width,
    ]
    key_sizes_df = make_df(
        spark,
        [(key, 10**9 if key == 7 * slot_width else 10) for key in keys],
        "key bigint, bytes bigint",
    )
    directory = to_sorted_tuples(
        build_directory(key_sizes_df, page_bytes=10).select("slot", "bucket", "depth")
    )
    assert directory == [
        (0, 0, 3),
        (1, 1, 3),
        (2, 2, 2),
        (3, 2, 2),
        *((slot, 3, 1) for slot in range(4, 8)),
    ]


def test_hot_key_is_distributed_across_owners(spark):
    docs_df = spark.range(9600, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS doc_id",
        "IF(id % 2 = 0, 'same', string(id)) AS text",
    )
    owner_counts_df = (
        build_index(docs_df).filter("row_key.no_id").groupBy("owner").count()
    )
    assert max(count for _, count in owner_counts_df.collect()) <= 4800 / 3
    duplicate_counts_df = (
        exact_duplicates(docs_df)
        .filter("doc_id IS NULL")
        .groupBy("group_size", "kept")
        .count()
    )
    assert_same_rows(duplicate_counts_df, [(4800, True, 1), (4800, False, 4799)])


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (2, "x  y", "en", "a", 4),
        (1, "x\ny", None, None, None),
        (5, "z", "de", "b", 1),
        (5, "z", "de", "b", 1),
    ]
    docs_df = documents(spark, [*rows, (None, None), (None, "z")]).withColumn(
        "tags", F.create_map(F.lit(1), F.lit(2))
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select(docs_df.columns[:5]), [rows[1], rows[2], (None,) * 5]
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
