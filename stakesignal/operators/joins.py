"""Join strategies for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.session import shuffle_partitions

# A key is hot if it reaches the minimum row count in a sample of this fraction. Only the hottest keys are salted.
HOT_KEY_SAMPLE_FRACTION = 0.001
HOT_KEY_MIN_SAMPLE_ROWS = 10
MAX_HOT_KEYS = 100

# Size limit for explicit broadcasts, measured as uncompressed text.
BROADCAST_BYTES = 32 << 20
# Bloom filter size for tables too large to broadcast: 8 MB, enough for about ten million keys.
BLOOM_FILTER_WORDS = 1 << 20
# A join key that produces more row pairs than this is split across multiple tasks.
PAIRS_PER_TILE = 10_000
# Limits tiling to the largest keys. Any other key then produces less than a tenth of an average task's rows.
TILED_KEYS_PER_TASK = 10
# A key with a large join output has at least a hundred rows, so a sample of this fraction detects it.
HEAVY_KEY_SAMPLE_FRACTION = 0.05

_table_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark only splits a skewed partition if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That rules out the most common case, joining rows to an
    aggregate on the same key. Adding a hash of the keys to the join condition gives the join its own
    partitioning and lets the sort compare numbers instead of strings. The hash is not stored as a column
    because its eight bytes wouldn't compress in a shuffle.

    Inner joins can be split on either side. Left outer, semi and anti joins are split on the left side
    only, so ``right`` should then be reduced to a few rows per key. A side that Spark measures as small
    is broadcast as usual.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched:
        raise TypeError(f"join keys differ in type: {', '.join(mismatched)}")
    aliases = {key: f"_right_{key}" for key in keys}
    cond = [
        F.xxhash64(*keys) == F.xxhash64(*aliases.values()),
        *(F.col(key) == F.col(aliases[key]) for key in keys),
    ]
    non_key_cols = (
        f"`{name.replace('`', '``')}`" for name in left.columns if name not in keys
    )
    return (
        left.select(*keys, *non_key_cols)
        .join(right.withColumnsRenamed(aliases), cond, how)
        .drop(*aliases.values())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table fits in ``BROADCAST_BYTES``. Scans it once, only if its files are small."""
    if table not in _table_size_cache:
        size = int(str(table._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        if size <= BROADCAST_BYTES:
            size = (
                table.coalesce(1)
                .agg(F.sum(F.octet_length(F.struct("*").cast("string"))))
                .collect()[0][0]
                or 0
            )
        _table_size_cache[table] = size
    return _table_size_cache[table] <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a materialized table, broadcasting it if it fits and using ``skew_join`` otherwise.

    AQE alone would shuffle the rows before discovering that the table is small.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return skew_join(rows, table, keys, how)


def sparse_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or semi ``lookup_join`` where few rows match, avoiding a shuffle of the unmatched rows.

    If the table is too large to broadcast, the rows are prefiltered with a fixed-size Bloom filter.
    """
    return lookup_join(
        rows if fits_broadcast(table) else bloom_join(rows, table, keys),
        table,
        keys,
        how,
    )


def sparse_anti_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an anti ``lookup_join`` where few rows match, shuffling only the possible matches."""
    if fits_broadcast(table):
        return lookup_join(rows, table, keys, "left_anti")
    false_positives = skew_join(bloom_join(rows, table, keys), table, keys, "left_anti")
    return false_positives.unionByName(bloom_join(rows, table, keys, "left_anti"))


def bloom_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join against a fixed-size Bloom filter of the table's keys, without shuffling ``rows``.

    The semi join keeps all matching rows plus some false positives; the anti join keeps exactly the
    remaining rows. Rows with equal keys always get the same result.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.expr("1L"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bloom_filter), may_match, how)


def with_bloom_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the semi ``bloom_join`` would keep each row."""
    return (
        bloom_join(rows, table, keys, "left")
        .withColumn(flag_col, F.isnotnull("_word"))
        .drop("_word", "_bits")
    )


def tiled_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    details: DataFrame | None = None,
) -> DataFrame:
    """Left-join two DataFrames, splitting each key by its *output* size (left rows times right rows).

    Both sides of a heavy key are split into blocks, and each pair of blocks forms a tile assigned to a task.
    Every other key is a single tile, so its rows are not replicated. Blocks are assigned by input position,
    which distributes even duplicate rows. Both sides must therefore be read directly from files, so that a retried
    task sees the same row order. ``details``, with a few rows per key, is left-joined using the same partitioning.
    """
    keys, num_partitions = list(keys), shuffle_partitions(left.sparkSession)
    tile_plan = _plan_tile_grids(left, right, keys, num_partitions)
    if not len(tile_plan):
        joined = left.join(right, keys, "left")
        return joined if details is None else joined.join(details, keys, "left")
    grids = F.broadcast(left.sparkSession.createDataFrame(tile_plan))

    def assign_tiles(rows: DataFrame, num_copies_sql: str, tile_sql: str) -> DataFrame:
        return (
            rows.withColumn("_own", F.hash(F.monotonically_increasing_id()))
            .join(grids, keys, "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn("_copy", F.expr(f"explode(sequence(0, {num_copies_sql} - 1))"))
            .selectExpr(*rows.columns, f"{tile_sql} AS _tile", "_columns > 1 AS _split")
            .withColumn(
                "_task",
                F.expr(
                    f"int(pmod(bigint(hash({', '.join(keys)})) + _tile, {num_partitions}))"
                ),
            )
            .repartitionById(num_partitions, "_task")
        )

    join_keys = ["_task", "_tile", *keys]
    left_tiled = assign_tiles(left, "_columns", "pmod(_own, _rows) * _columns + _copy")
    right_tiled = assign_tiles(
        right, "_rows", "_copy * _columns + pmod(_own, _columns)"
    ).withColumnRenamed("_split", "_matched")
    # A key whose right side is split always has matches, so drop the unmatched rows caused by an empty block.
    joined = left_tiled.join(right_tiled, join_keys, "left").filter(
        "_matched OR NOT _split"
    )
    if details is not None:
        joined = joined.join(
            assign_tiles(details, "_rows * _columns", "_copy").drop("_split"),
            join_keys,
            "left",
        )
    return joined.drop("_task", "_tile", "_split", "_matched")


def _plan_tile_grids(
    left: DataFrame, right: DataFrame, keys: list[str], num_partitions: int
) -> pa.Table:
    """Return a grid of ``_rows`` by ``_columns`` tiles for each key whose output is too large for one task."""
    all_keys = (
        left.selectExpr(*keys, "true AS is_left")
        .union(right.selectExpr(*keys, "false"))
        .dropna()
    )
    key_counts = all_keys.groupBy(*keys).agg(
        F.expr("greatest(count_if(is_left), 1D) AS lefts"),
        F.expr("greatest(count_if(NOT is_left), 1D) AS rights"),
    )
    heavy_keys = key_counts.filter(f"lefts * rights > {PAIRS_PER_TILE}")
    grids = (
        heavy_keys.orderBy(F.expr("-lefts * rights"))
        .limit(TILED_KEYS_PER_TASK * num_partitions)
        .selectExpr(
            *keys,
            f"least(lefts * rights / {PAIRS_PER_TILE}, {2 * num_partitions}) AS tiles",
            "int(ceil(least(sqrt(tiles * lefts / rights), tiles))) AS _rows",
            "int(ceil(tiles / _rows)) AS _columns",
        )
    )
    return grids.drop("tiles").toArrow()


def copartitioned_join(
    left: DataFrame, right: DataFrame, key: str, within: Sequence[str]
) -> DataFrame:
    """Left-join on ``key`` and the ``within`` columns, requiring both sides to be partitioned by ``key`` only.

    The ``within`` columns use range predicates because, as equi-join keys, they would make Spark reshuffle
    both sides. All row pairs for a key are therefore compared, so each key must have few rows.
    """
    aliases = {name: f"_right_{name}" for name in (key, *within)}
    range_conds = (
        F.col(name).between(F.col(aliases[name]), F.col(aliases[name]))
        for name in within
    )
    right = right.withColumnsRenamed(aliases).hint("merge")
    return left.join(
        right, [F.col(key) == F.col(aliases[key]), *range_conds], "left"
    ).drop(*aliases.values())


def find_heavy_keys(
    key: str, multiplied: Sequence[DataFrame], added: Sequence[DataFrame] = ()
) -> list:
    """Return the key values too costly for one task, estimated from a sample. Only the heaviest are collected.

    A value's cost is the product of its row counts in the ``multiplied`` tables, plus its row counts in ``added``.
    """
    samples = [
        rows.select(key, F.lit(i).alias("_table")).sample(
            HEAVY_KEY_SAMPLE_FRACTION, seed=i
        )
        for i, rows in enumerate([*multiplied, *added])
    ]
    count_exprs = [
        f"greatest(count_if(_table = {i}) / {HEAVY_KEY_SAMPLE_FRACTION}D, 1D)"
        for i in range(len(samples))
    ]
    cost_sql = " + ".join(
        [" * ".join(count_exprs[: len(multiplied)]), *count_exprs[len(multiplied) :]]
    )
    key_costs = (
        reduce(DataFrame.union, samples)
        .dropna()
        .groupBy(key)
        .agg(F.expr(f"{cost_sql} AS _work"))
    )
    heavy_keys = key_costs.filter(f"_work > {PAIRS_PER_TILE}").orderBy(F.desc("_work"))
    return [
        row[key]
        for row in heavy_keys.take(
            TILED_KEYS_PER_TASK * shuffle_partitions(heavy_keys.sparkSession)
        )
    ]


def find_hot_keys(rows: DataFrame, column: str) -> list:
    """Return the column's most frequent values (about 10,000 rows or more), estimated from a sample."""
    counts = (
        rows.select(column)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .dropna()
        .groupBy(column)
        .count()
    )
    hot_keys = (
        counts.filter(f"count >= {HOT_KEY_MIN_SAMPLE_ROWS}")
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row[column] for row in hot_keys]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Sequence,
    salt_by: str,
) -> DataFrame:
    """Run a ``skew_join`` with known hot keys salted, so they are split even below Spark's skew threshold.

    Left rows whose first join key is in ``hot_keys`` are salted by their ``salt_by`` column, and the
    few right rows for those keys are replicated to every salt. No other rows are replicated.
    """
    if not hot_keys:
        return skew_join(left, right, keys, how)
    num_salts = F.when(
        F.col(keys[0]).isin(list(hot_keys)), 4 * shuffle_partitions(left.sparkSession)
    ).otherwise(1)
    left = left.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return skew_join(left, right, [*keys, "_salt"], how).drop("_salt")


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner-join on keys that have a small input but a large *output*.

    AQE only sees input sizes, so the keys are split explicitly. Right rows are salted by their
    ``salt_by`` column and each left row is replicated only to the salts present for its key, so a
    left row never has more copies than matches.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    right = right.withColumn(
        "_salt", F.pmod(F.hash(*keys, salt_by), F.lit(num_partitions))
    )
    left = skew_join(left, right.select(*keys, "_salt").distinct(), keys)
    # Use the salt as the partition ID. Hashing it again would let several salts collide in one task.
    left, right = (
        side.repartitionById(num_partitions, "_salt") for side in (left, right)
    )
    return left.join(right, ["_salt", *keys]).drop("_salt")
