"""Truncate lineage by materializing tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, and Spark knows its actual size when planning the next join.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stakesignal.sources.files import TemporaryFolder

# Zstd files are about a third smaller than with Spark's default codec, Snappy.
PARQUET_OPTIONS = {"compression": "zstd"}

_current_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_application_folders: dict[str, TemporaryFolder] = {}
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stakesignal-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is valid until the current ``scratch_scope`` or the application ends."""
    return f"{_scratch_folder(spark).path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Long-running jobs must wrap each step in one."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _current_scratch_scope.set(folder)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write the rows to Parquet and return a DataFrame that reads them back without recomputation.

    ``partition_by`` enables partition pruning on that column. Without it, a table already materialized
    by this function is returned unchanged.
    """
    if rows in _materialized_tables and not partition_by:
        return rows
    spark = rows.sparkSession
    folder, name = _scratch_folder(spark), uuid4().hex
    rows.write.options(**PARQUET_OPTIONS).parquet(
        f"{folder.path}/{name}", partitionBy=partition_by
    )
    table = spark.read.schema(rows.schema).parquet(f"{folder.path}/{name}")
    if partition_by:
        table = table.select(rows.columns)
    with _lock:
        _materialized_tables[table] = folder, name
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``, which must no longer be in use. Others are ignored."""
    with _lock:
        locations = [
            _materialized_tables.pop(table)
            for table in tables
            if table in _materialized_tables
        ]
    for folder, name in locations:
        folder.remove_entry(name)


def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return _current_scratch_scope.get() or _application_folder(spark)


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = TemporaryFolder(
                spark, get_checkpoint_dir(spark)
            )
        return _application_folders[app_id]
