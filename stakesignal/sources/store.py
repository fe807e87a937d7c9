"""A versioned table store with atomic commits across multiple tables.

Spark writes every change to a new directory, ``<table>/write=<id>``, called a layer. A small commit
file then lists the layers that make up each table, along with the job's progress. Readers only
see the latest commit, so a job that fails mid-step leaves the previous state intact and can rerun
the step. Files are never deleted; ``superseded`` lists the layers a retention policy may remove.
A store supports a single writer at a time. ``stakesignal.current`` reads the commits without Spark.
"""

import json
import logging
from collections.abc import Callable, Collection
from copy import copy
from dataclasses import dataclass
from hashlib import sha256
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakesignal.current import COMMITS_DIR
from stakesignal.operators.joins import sparse_join
from stakesignal.operators.lineage import PARQUET_OPTIONS, materialize, scratch_path
from stakesignal.sources.files import Folder

log = logging.getLogger(__name__)

# Spreadsheet-compatible CSV that round-trips any text: quotes are doubled and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Number of same-tier layers compacted into one. After n appends, a table has about
# log(n) layers and each row has been rewritten about log(n) times.
LAYERS_PER_FOLD = 10

# Part of the on-disk layout of ``bucket_by`` tables. Spark lists up to 32 directories without launching a job.
BUCKETS = 32


@dataclass(frozen=True)
class Table:
    """Storage layout and merge behavior of a table.

    ``merge`` combines rows for the same key across appends. Its result must not depend on how the
    rows are batched, because it runs both on read and during compaction.
    ``keys`` is the primary key used by ``upsert``. Each file is sorted by ``sort_by``, the lookup
    column, so that Parquet statistics allow data skipping. A table with lookups on scattered keys
    is hash-bucketed on ``bucket_by`` instead of partitioned by a column.
    """

    name: str
    partition_by: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    keys: tuple[str, ...] = ()
    file_format: str = "parquet"
    sort_by: str | None = None
    bucket_by: str | None = None

    @property
    def bucket(self) -> Column:
        return F.pmod(F.hash(self.bucket_by), F.lit(BUCKETS)).alias("bucket")

    @property
    def layout(self) -> str | None:
        return self.bucket_by and f"{BUCKETS} by {self.bucket_by}"

    @property
    def options(self) -> dict[str, str]:
        return CSV_DIALECT if self.file_format == "csv" else PARQUET_OPTIONS


class Layer(TypedDict):
    """The active directories of one write, and the number of appends compacted into it."""

    paths: list[str]
    steps: int


class Store:
    """The tables under ``root``. Changes are visible to this instance immediately, and to others after ``commit``.

    If ``root`` is omitted, the store uses a scratch directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_path(spark))
        self._commits = self.folder / COMMITS_DIR
        self.version = self._latest_version()
        state = (
            json.loads(self._commits.read_text(_commit_file_name(self.version)))
            if self.version
            else {}
        )
        self.progress: dict[str, Any] = state.get("progress", {})
        self._tables: dict[str, dict] = state.get("tables", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows.

        ``matching`` holds distinct values of some key columns. It filters rows during the scan, so
        only the requested rows are shuffled. If it includes the table's partition or bucket column,
        other directories are pruned. If it includes the sort column, row groups outside its range
        are skipped too, so a batch of recent ids avoids reading older layers.
        """
        if table not in self:
            raise LookupError(f"{self.folder.path} holds no table named {table.name}")
        self._check_layout(table)
        layers = self._layers(table)
        rows = self._scan(table, layers)
        if matching is not None:
            matching = materialize(matching)
            if table.partition_by in matching.columns:
                filter_values = [
                    value
                    for (value,) in matching.select(table.partition_by)
                    .distinct()
                    .collect()
                ]
                rows = rows.filter(F.col(table.partition_by).isin(filter_values))
            if table.bucket_by in matching.columns:
                filter_values = [
                    bucket
                    for (bucket,) in matching.select(table.bucket).distinct().collect()
                ]
                rows = rows.filter(F.col("bucket").isin(filter_values))
            if table.sort_by in matching.columns:
                min_value, max_value = matching.agg(
                    F.min(table.sort_by), F.max(table.sort_by)
                ).first()
                rows = rows.filter(
                    F.col(table.sort_by).between(F.lit(min_value), F.lit(max_value))
                )
            rows = sparse_join(rows, matching, matching.columns, "left_semi").select(
                rows.columns
            )
        rows = _drop_bucket_column(table, rows)
        if len(layers) > 1:
            rows = _merged(table, rows)
        return rows.filter("_live").drop("_version", "_live") if table.keys else rows

    def snapshot(self) -> "Store":
        """Return a point-in-time view for reading, unaffected by later changes."""
        view = copy(self)
        view._tables = dict(self._tables)
        return view

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the given partitions, and return the stored table."""
        retained_layers = []
        if partitions is not None:
            replaced_dirs = {f"{table.partition_by}={value}" for value in partitions}
            for layer in self._layers(table):
                paths = [
                    path
                    for path in layer["paths"]
                    if path.rpartition("/")[2] not in replaced_dirs
                ]
                retained_layers += [{**layer, "paths": paths}] if paths else []
        self._set(table, rows.schema, [*retained_layers, self._write(table, rows)])
        return self.read(table)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows without checking existing data, and return only the new rows as stored.

        If the table defines ``merge``, the input batch must already be merged.
        """
        self._check_layout(table)
        layers = self._folded_layers(table)
        new_layer = self._write(table, rows)
        self._set(table, rows.schema, [*layers, new_layer])
        return _drop_bucket_column(table, self._scan(table, [new_layer]))

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        delete_flag: str | None = None,
    ) -> None:
        """Insert or update rows by key. Call at most once per table per commit.

        ``replacing`` holds distinct values of some key columns: stored rows that match it and are
        not in ``rows`` are deleted. Keys whose ``delete_flag`` column is true are also deleted.
        """
        if delete_flag:
            changes = rows.withColumn("_live", ~F.col(delete_flag)).drop(delete_flag)
        else:
            changes = rows.withColumn("_live", F.lit(True))
        version = F.lit(self.version + 1)
        changes = changes.withColumn("_version", version)
        if replacing is not None and table in self:
            tombstones = self.read(table, replacing).select(
                *table.keys, F.lit(False).alias("_live"), version.alias("_version")
            )
            changes = _merged(
                table, changes.unionByName(tombstones, allowMissingColumns=True)
            )
        self.append(table, changes)

    def save(self, table: Table, write_fn: Callable[[str], None]) -> None:
        """Overwrite an artifact that has its own writer, such as a fitted model."""
        path = self._new_layer_path(table)
        write_fn(f"{self.folder.path}/{path}")
        self._set(table, StructType(), [{"paths": [path], "steps": 1}])

    def commit(self, **progress: Any) -> None:
        """Atomically commit all pending changes along with the job's progress metadata."""
        self.version += 1
        self.progress.update(progress)
        state = {"progress": self.progress, "tables": self._tables}
        self._commits.create(
            _commit_file_name(self.version), json.dumps(state).encode()
        )
        log.info(
            "committed version %d of %s %s",
            self.version,
            self.folder.path,
            progress or "",
        )

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def locations(self, table: Table) -> list[str]:
        """Return the table's current data directories, for external readers."""
        return self._paths(self._layers(table))

    def files(self, table: Table) -> list[str]:
        """Return the table's current data files. Files from a single sorted write are listed in row order."""
        names = self._tables[table.name].get("files") or self._file_names(
            self._layers(table)
        )
        return [f"{self.folder.path}/{name}" for name in names]

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash that changes whenever any of the tables is written to."""
        return sha256(
            json.dumps([self._layers(table) for table in tables]).encode()
        ).hexdigest()

    def superseded(self) -> list[str]:
        """List layers that were replaced or never committed, excluding those of an in-progress step."""
        next_write = f"write={self.version + 1:010d}"
        unreferenced = []
        for name, entry in self._tables.items():
            referenced = {
                path.split("/")[1]
                for layer in entry["layers"]
                for path in layer["paths"]
            }
            folder = self.folder / name
            layer_dirs = (
                layer_dir
                for layer_dir in folder.names()
                if "write=" < layer_dir < next_write
            )
            unreferenced += [
                f"{folder.path}/{layer_dir}"
                for layer_dir in layer_dirs
                if layer_dir not in referenced
            ]
        return unreferenced

    def _latest_version(self) -> int:
        """Find the latest commit version by exponential search, which relies on versions being contiguous."""
        version, stride = 0, 1
        while stride:
            if self._commits.holds(_commit_file_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def _layers(self, table: Table) -> list[Layer]:
        return self._tables.get(table.name, {}).get("layers", [])

    def _check_layout(self, table: Table) -> None:
        """Raise on a bucket layout mismatch, which would make bucket pruning silently miss rows."""
        if (
            table.bucket_by
            and table in self
            and self._tables[table.name].get("buckets") != table.layout
        ):
            raise ValueError(
                f"{table.name} in {self.folder.path} is divided in another way; start a new output folder"
            )

    def _paths(self, layers: list[Layer]) -> list[str]:
        return [
            f"{self.folder.path}/{path}" for layer in layers for path in layer["paths"]
        ]

    def _set(self, table: Table, schema: StructType, layers: list[Layer]) -> None:
        self._tables[table.name] = {
            "schema": schema.jsonValue(),
            "layers": layers,
            "buckets": table.layout,
        }
        if table.file_format == "csv":
            self._tables[table.name]["files"] = self._file_names(layers)

    def _file_names(self, layers: list[Layer]) -> list[str]:
        paths = (path for layer in layers for path in layer["paths"])
        return [
            f"{path}/{name}" for path in paths for name in (self.folder / path).names()
        ]

    def _new_layer_path(self, table: Table) -> str:
        return f"{table.name}/write={self.version + 1:010d}-{uuid4().hex}"

    def _write(self, table: Table, rows: DataFrame, steps: int = 1) -> Layer:
        path = self._new_layer_path(table)
        partition_col = table.partition_by
        if table.bucket_by:
            # Rebalance by bucket to avoid small files; adaptive query execution splits oversized buckets.
            rows = rows.select("*", table.bucket).hint("rebalance", "bucket")
            partition_col = "bucket"
        if table.sort_by:
            rows = rows.sortWithinPartitions(
                *filter(None, (partition_col, table.sort_by))
            )
        writer = rows.write.format(table.file_format).options(**table.options)
        writer.save(f"{self.folder.path}/{path}", partitionBy=partition_col)
        if table.partition_by:
            return {
                "paths": [
                    f"{path}/{partition}" for partition in (self.folder / path).names()
                ],
                "steps": steps,
            }
        return {"paths": [path], "steps": steps}

    def _scan(self, table: Table, layers: list[Layer]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        if table.bucket_by:
            schema.add("bucket", "integer")
        paths = self._paths(layers)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        options = {**table.options, "basePath": f"{self.folder.path}/{table.name}"}
        return self.spark.read.load(
            paths, table.file_format, schema, **options
        ).selectExpr(schema.names)

    def _folded_layers(self, table: Table) -> list[Layer]:
        layers = self._layers(table)
        while (
            len(layers) >= LAYERS_PER_FOLD
            and layers[-LAYERS_PER_FOLD]["steps"] <= layers[-1]["steps"]
        ):
            layers, layers_to_compact = (
                layers[:-LAYERS_PER_FOLD],
                layers[-LAYERS_PER_FOLD:],
            )
            rows = _merged(
                table, _drop_bucket_column(table, self._scan(table, layers_to_compact))
            )
            layers.append(
                self._write(
                    table, rows, sum(layer["steps"] for layer in layers_to_compact)
                )
            )
        return layers


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _drop_bucket_column(table: Table, rows: DataFrame) -> DataFrame:
    return rows.drop("bucket") if table.bucket_by else rows


def _merged(table: Table, rows: DataFrame) -> DataFrame:
    """Merge rows across layers by keeping the latest version of each key or applying the table's ``merge``."""
    if table.keys:
        order_cols = ["_version", "_live"]
        value_cols = [
            name for name in rows.columns if name not in (*table.keys, *order_cols)
        ]
        latest = F.max(F.struct(*order_cols, *value_cols)).alias("newest")
        return (
            rows.groupBy(*table.keys)
            .agg(latest)
            .select(*table.keys, "newest.*")
            .select(rows.columns)
        )
    return table.merge(rows).select(rows.columns) if table.merge else rows


def publish(rows: DataFrame, table: Table, output_dir: str | None = None) -> DataFrame:
    """Overwrite a table in the output directory, commit, and return the stored table."""
    store = Store(rows.sparkSession, output_dir)
    stored_rows = store.replace(table, rows)
    store.commit()
    return stored_rows
