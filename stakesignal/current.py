"""Locate the current files in an output directory using only the standard library, without Spark.

``_commits`` contains numbered JSON files, and the last by name is the current commit. For a CSV table it
lists the part files under ``tables.<name>.files``, in row order and relative to the output directory. Each
part starts with the header. Committed files are immutable, so readers never see a partial write.

    python -m stakesignal.current OUTPUT                      # list the scored CSV's part files
    python -m stakesignal.current OUTPUT --join > scores.csv  # merge them into one file
"""

import argparse
import json
import shutil
import sys
from collections.abc import Sequence
from pathlib import Path
from typing import BinaryIO

COMMITS_DIR = "_commits"
SCORED_CSV = "scores_csv"


def current_files(output_dir: str | Path, table: str = SCORED_CSV) -> list[Path]:
    """Return the ordered part files of a CSV table in a local or mounted output directory."""
    latest_commit = max(Path(output_dir, COMMITS_DIR).glob("[0-9]*.json"), default=None)
    if latest_commit is None:
        raise FileNotFoundError(f"nothing has been published in {output_dir}")
    tables = json.loads(latest_commit.read_bytes())["tables"]
    files = {name: entry["files"] for name, entry in tables.items() if "files" in entry}
    if table not in files:
        raise FileNotFoundError(
            f"{output_dir} holds no CSV named {table}, only: {', '.join(sorted(files)) or 'none'}"
        )
    return [Path(output_dir, name) for name in files[table]]


def merge_csv_parts(parts: Sequence[Path], target: BinaryIO) -> None:
    """Concatenate CSV part files into one file with a single header."""
    for index, part in enumerate(parts):
        with part.open("rb") as source:
            if index:
                source.readline()
            shutil.copyfileobj(source, target)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="python -m stakesignal.current", description=__doc__.splitlines()[0]
    )
    parser.add_argument("output", help="the output folder of a job")
    parser.add_argument("--table", default=SCORED_CSV)
    parser.add_argument(
        "--join",
        action="store_true",
        help="print the table itself instead of its parts' paths",
    )
    args = parser.parse_args(argv)
    try:
        parts = current_files(args.output, args.table)
        if args.join:
            merge_csv_parts(parts, sys.stdout.buffer)
        else:
            sys.stdout.writelines(f"{part}\n" for part in parts)
    except FileNotFoundError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
