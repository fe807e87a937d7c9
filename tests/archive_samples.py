"""Made-up archives, and a single-process reading of archives to compare the jobs with."""

import io
import re
import zipfile
from collections.abc import Sequence

import pandas as pd

from stakesignal.functions.text import MISSING_TOKENS
from stakesignal.plans.archives.inspection import SCORING_COLUMNS
from stakesignal.schemas import FILING_TABLES
from tests.support import at, read_rows, make_zip


def make_archive_members(
    submissions: Sequence[dict] = (),
    owners: Sequence[dict] = (),
    lines: Sequence[dict] = (),
) -> dict:
    """The text of the three members that hold these rows."""
    members = {}
    for (member, columns), rows in zip(
        SCORING_COLUMNS.items(), (submissions, owners, lines)
    ):
        table = [
            [name.upper() for name in columns],
            *([row.get(name) or "" for name in columns] for row in rows),
        ]
        members[member] = "".join("\t".join(fields) + "\n" for fields in table)
    return members


def make_fetch(
    archive_id: int,
    content: dict | bytes,
    path: str = "",
    quarter: str = "2026q1",
    hour: int = 0,
) -> dict:
    return {
        "archive_id": archive_id,
        "archive_path": path or f"raw/batch-{archive_id}/{quarter}_form345.zip",
        "fetched_at": at(hours=hour),
        "zip_bytes": content if isinstance(content, bytes) else make_zip(content),
    }


def read_with_pandas(data_dir: str) -> list[dict]:
    """Each fetch with its ``quarter`` and ``status`` and, where readable, ``headers`` and ``rows`` per member."""
    fetches = sorted(
        read_rows(data_dir, "quarter_archives"),
        key=lambda row: (row["fetched_at"], row["archive_id"]),
    )
    loaded = set()
    for found in fetches:
        named = re.fullmatch(
            r"(?:.*/)?(\d{4}q[1-4])_form345\.zip", found["archive_path"]
        )
        found.update(quarter=named and named[1], headers={}, rows={})
        found["status"] = _read_members(found) if named else "bad_name"
        if found["status"] == "ok":
            found["status"] = "repeat" if found["archive_path"] in loaded else "ok"
            loaded.add(found["archive_path"])
    return fetches


def _read_members(found: dict) -> str:
    if not zipfile.is_zipfile(io.BytesIO(found["zip_bytes"])):
        return "unreadable"
    archive = zipfile.ZipFile(io.BytesIO(found["zip_bytes"]))
    if not set(SCORING_COLUMNS) <= set(archive.namelist()):
        return "missing_member"
    as_text = {"sep": "\t", "header": None, "dtype": str, "na_filter": False}
    try:
        grids = [pd.read_csv(archive.open(name), **as_text) for name in SCORING_COLUMNS]
    except ValueError:
        return "malformed"
    status = "ok"
    for table, grid in zip(FILING_TABLES, grids):
        raw_names, *data = grid.values.tolist()
        names = ["_".join(name.lower().strip().split(" ")) for name in raw_names]
        found["headers"][table.member] = list(zip(raw_names, names))
        found["rows"][table.member] = [
            {
                name: None if field in MISSING_TOKENS else field
                for name, field in reversed(list(zip(names, fields)))
            }
            for fields in data
        ]
        if not set(table.required) <= set(names):
            status = "missing_column"
    return status
