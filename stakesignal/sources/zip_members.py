"""Executor-side helpers to list, validate and parse the members of a ZIP archive.

Members are decompressed as streams and rows are emitted in bounded batches, so task memory doesn't
depend on member size. The module imports nothing from the rest of the package and is pickled by
value with the task, so the package need not be installed on executors.
"""

import csv
import io
import lzma
import struct
import sys
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BATCH = 10_000

# Exceptions the standard library raises on corrupt, encrypted or incorrectly encoded input.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    csv.Error,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

ArchiveReader = Callable[[bytes], Iterable[Sequence]]


def normalize_header(name: str) -> str:
    """Normalize a column name, e.g. `` Trans Code `` to ``trans_code``."""
    return name.strip().lower().replace(" ", "_")


def list_entries(content: bytes) -> list[tuple]:
    """Return each entry's position, name and uncompressed size, or a placeholder row if there are none."""
    archive = _try_open_zip(content)
    entries = archive.infolist() if archive else []
    rows = [
        (position, entry.orig_filename, entry.file_size)
        for position, entry in enumerate(entries, 1)
    ]
    return rows or [(0, None, None)]


def unpack(
    content: bytes,
    required: Mapping[str, Sequence[str]],
    selected_cols: Mapping[str, Sequence[str]],
) -> Iterator[tuple]:
    """Parse and validate an archive in one pass, yielding (member, position, fields, fault, header fields).

    Data rows come first, projected to ``selected_cols``. The last row has no member and holds the validation
    result: the error, if any, and the headers of the ``required`` members. An error invalidates the data rows.
    """
    archive, headers, error = _try_open_zip(content), {}, None
    if archive is None:
        error = "unreadable"
    elif not set(required) <= set(archive.namelist()):
        error = "missing_member"
    else:
        try:
            for member in required:
                headers[member] = yield from _read_member(
                    archive, member, selected_cols.get(member)
                )
        except _CORRUPT_ARCHIVE_ERRORS:
            headers, error = {}, "malformed"
    header_fields = [
        (member, position, name, normalize_header(name))
        for member, header in headers.items()
        for position, name in enumerate(header, 1)
    ]
    input_cols = {(member, name) for member, _, _, name in header_fields}
    if not error and any(
        (member, name) not in input_cols
        for member, names in required.items()
        for name in names
    ):
        error = "missing_column"
    yield None, None, None, error, header_fields or None


def expand_batches(
    batches: Iterable[pa.RecordBatch], read_fn: ArchiveReader, row_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Replace the ``zip_bytes`` column with the rows ``read_fn`` parses from it, for use with ``mapInArrow``."""
    for batch in batches:
        passthrough = batch.drop_columns("zip_bytes")
        source_indices, rows = [], []
        for source_index, content in enumerate(batch.column("zip_bytes")):
            for row in read_fn(content.as_py()):
                source_indices.append(source_index)
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield _append_columns(
                        passthrough.take(source_indices), rows, row_schema
                    )
                    source_indices, rows = [], []
        if rows:
            yield _append_columns(passthrough.take(source_indices), rows, row_schema)


def _append_columns(
    batch: pa.RecordBatch, rows: list[Sequence], row_schema: pa.Schema
) -> pa.RecordBatch:
    for field, values in zip(row_schema, zip(*rows)):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch


def _try_open_zip(content: bytes) -> ZipFile | None:
    try:
        return ZipFile(io.BytesIO(content))
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def _read_member(
    archive: ZipFile, member: str, columns: Sequence[str] | None
) -> Generator[tuple, None, list[str]]:
    """Yield each row's ``columns``, if any, and return the header. Raise if a row is longer than the header."""
    records = _iter_records(archive, member)
    header = next(records, None)
    if header is None:
        raise csv.Error(f"{member} has no header")
    names = [normalize_header(name) for name in header]
    col_indices = [
        names.index(name) if name in names else len(names) for name in columns or ()
    ]
    padding = [None] * (len(names) + 1)
    for position, fields in enumerate(records, 1):
        if len(fields) > len(names):
            raise csv.Error(f"{member} has a row longer than its header")
        if col_indices:
            fields += padding[len(fields) :]
            yield member, position, [fields[index] for index in col_indices], None, None
    return header


def _iter_records(archive: ZipFile, member: str) -> Iterator[list[str]]:
    """Yield the fields of each non-empty line of a TSV member, including the header."""
    csv.field_size_limit(2**31 - 1)
    at_eof = False

    def iter_lines() -> Iterator[str]:
        nonlocal at_eof
        with archive.open(member) as stream:
            yield from io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")
        at_eof = True

    for fields in csv.reader(iter_lines(), delimiter="\t"):
        # The reader only returns a record after EOF if a quoted field is unterminated.
        if at_eof:
            raise csv.Error(f"{member} ends inside quotes")
        if fields:
            yield fields
