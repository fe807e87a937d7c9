"""Helpers for running NumPy code over Arrow batches on the executors."""

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import stakesignal
from stakesignal.llm.corpus import text_or_empty
from stakesignal.operators.lineage import get_checkpoint_dir
from stakesignal.sources.files import TemporaryFolder

# Texts are processed in chunks of about this size to bound worker memory. A text is never split across chunks.
CHUNK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

_prepared_applications: set[str] = set()
_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _prepared_applications:
            folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
            name = f"stakesignal-{uuid4().hex}.zip"
            folder.create(name, _build_library_archive())
            sc.addPyFile(f"{folder.path}/{name}")
            _prepared_applications.add(sc.applicationId)


def distribute_table(rows: DataFrame) -> tuple[str, ...]:
    """Write rows to the checkpoint directory, distribute the files to every executor and return their names.

    The files are kept until the application ends because replacement executors also need to fetch them.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark)) / "table"
    rows.write.parquet(folder.path)
    file_names = tuple(folder.names())
    for name in file_names:
        spark.sparkContext.addFile(f"{folder.path}/{name}")
    return file_names


def read_distributed_table(file_names: Iterable[str]) -> pa.Table:
    """Read the files written by ``distribute_table`` into an Arrow table on an executor."""
    return pa.concat_tables(
        pq.ParquetFile(SparkFiles.get(name)).read(use_threads=False)
        for name in file_names
    )


def utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to binary so that malformed UTF-8 can't fail a task. Nulls become empty bytes."""
    return text_or_empty(name).cast("binary").alias(name)


def chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def hand_back_memory() -> None:
    """Release unused memory to the OS. Idle workers stay alive and would otherwise hold on to their peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def handing_back_memory(
    task: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Wrap a ``mapInArrow`` function to call ``hand_back_memory`` after its last batch."""

    @wraps(task)
    def wrapper(*args) -> Iterator[pa.RecordBatch]:
        yield from task(*args)
        hand_back_memory()

    return wrapper


def apply_text_udf(
    spark: SparkSession, compute: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``compute`` to the ``text`` column as an Arrow UDF. It maps a chunk of texts to one value per text."""
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [compute(chunk) for chunk in chunks(texts.to_pylist())]
        )
        hand_back_memory()
        return values

    # Mark the UDF nondeterministic so it is evaluated once even if its result is both filtered on and selected.
    return F.arrow_udf(apply, result_type).asNondeterministic()(utf8_bytes())


def _build_library_archive() -> bytes:
    root = Path(stakesignal.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for path in root.rglob("*.py"):
            archive.write(path, path.relative_to(root.parent))
    return buffer.getvalue()
