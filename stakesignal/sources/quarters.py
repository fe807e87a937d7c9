"""Detect which quarters' input has changed since a job last read it.

A quarter's rows land in many batches, some long after later quarters have begun, so a job can't
track progress as a list of processed quarters. Instead it stores a *fingerprint* per quarter: a hash
of each row's source file metadata and row index. Adding, rewriting or removing a file changes only
the fingerprints of the quarters with rows in that file.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.sources.store import Store
from stakesignal.sources.tables import MissingColumnError

_ROW_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time", "row_index")
_INITIAL_PROGRESS = {"files": None, "until": -(2**62), "marks": {}}
# Matches the string representation of a Hadoop FileStatus.
_FILE_STATUS = re.compile(
    r"path=(.*?); isDirectory=false; length=(\d+);.*? modification_time=(-?\d+)"
)


class _FileStatus(NamedTuple):
    written_at: int
    path: str
    size: int


def compute_quarter_fingerprints(
    store: Store, name: str, tables: Sequence[DataFrame]
) -> dict[str, int]:
    """Fingerprint each quarter in tables read directly from Parquet. Only the quarter column is scanned.

    Results are cached in the store's progress under a key derived from ``name``. If the files they cover
    are unchanged on the next run, only newer files are read.
    """
    listings = list(map(_list_input_files, tables))
    progress_key = f"{name}_scanned"
    files = sorted(chain(*listings)) if all(listings) else []
    last_scan = store.progress.get(progress_key, _INITIAL_PROGRESS)
    if last_scan["files"] != _digest(
        [file for file in files if file.written_at <= last_scan["until"]]
    ):
        last_scan = _INITIAL_PROGRESS
    fingerprints = dict(last_scan["marks"])
    if last_scan["files"] != _digest(files):
        row_hashes = reduce(
            DataFrame.union,
            (_hash_row_locations(df, last_scan["until"]) for df in tables),
        )
        for quarter, fingerprint in (
            row_hashes.groupBy("archive_quarter").agg(F.bit_xor("origin")).collect()
        ):
            fingerprints[quarter] = fingerprints.get(quarter, 0) ^ fingerprint
    if None in fingerprints:
        raise MissingColumnError("this job needs archive_quarter on every row")
    if files:
        store.progress[progress_key] = {
            "files": _digest(files),
            "until": files[-1].written_at,
            "marks": dict(fingerprints),
        }
    return fingerprints


def _hash_row_locations(rows: DataFrame, modified_after: int) -> DataFrame:
    """Return each row's quarter and a hash of its source location. Spark prunes older files when planning the scan."""
    if not rows.inputFiles():
        return (
            rows.groupBy(*rows.columns)
            .count()
            .select("archive_quarter", F.xxhash64("*").alias("origin"))
        )
    row_hash = F.xxhash64(
        *(f"_metadata.{name}" for name in _ROW_METADATA_FIELDS)
    ).alias("origin")
    hashed = rows.select(
        "archive_quarter",
        row_hash,
        F.unix_millis("_metadata.file_modification_time").alias("at"),
    )
    return hashed.filter(F.col("at") > modified_after).drop("at")


def _list_input_files(rows: DataFrame) -> list[_FileStatus]:
    """List the input files from Spark's file index, so the result matches what the scan will read."""
    if not rows.inputFiles():
        return []
    file_index = (
        rows._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .location()
    )
    matches = _FILE_STATUS.findall(file_index.allFiles().toString())
    return [
        _FileStatus(int(written_at), path, int(size))
        for path, size, written_at in matches
    ]


def _digest(files: list[_FileStatus]) -> str:
    return sha256(json.dumps(files).encode()).hexdigest()


def find_changed_quarters(
    fingerprints: Mapping[str, int], processed: Mapping[str, int]
) -> list[str]:
    """Return the quarters whose fingerprints are new or differ from those in ``processed``, oldest first.

    Quarters with no remaining input are excluded, so stored results are retained after raw data is deleted.
    """
    return sorted(
        quarter
        for quarter, fingerprint in fingerprints.items()
        if fingerprint != processed.get(quarter)
    )
