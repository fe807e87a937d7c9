"""CSV format of the scored table, used to pass scores to screening and for exports."""

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stakesignal.current import SCORED_CSV
from stakesignal.functions.numbers import parse_number
from stakesignal.functions.score import score_order
from stakesignal.operators.lineage import materialize
from stakesignal.schemas import LONG, MEASURES, SCORED_COLUMNS, SCORES_SCHEMA, TEXT
from stakesignal.sources.files import read_header_line
from stakesignal.sources.store import CSV_DIALECT, Store, Table
from stakesignal.sources.tables import MissingColumnError, UnusableInputError

SCORES_CSV = Table(SCORED_CSV, file_format="csv")
EXPORT_CSV = Table("export_csv", file_format="csv")


class MalformedScoresError(UnusableInputError):
    """Raised when a row of a scored CSV can't be parsed."""


def sort_by_score(scores: DataFrame) -> DataFrame:
    """Return the 22 scored columns, highest score first. When written, part file names preserve this order."""
    return scores.select(*SCORED_COLUMNS).orderBy(*score_order())


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read a scored CSV file, a directory of part files, or a scoring job's output directory.

    The schema is explicit, so an owner named ``None`` or ``Nan`` stays a string, and a malformed row fails the
    query that reads it. Columns may be in any order, and extra columns are ignored. Each file's line separator
    (LF or CRLF) is detected from its header; line breaks inside quoted fields are preserved.
    """
    return _scan(spark, path, SCORES_SCHEMA)


def load_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_scores_csv``, but eagerly parse and validate every field and materialize the result for reuse.

    Raises ``FileNotFoundError`` for a missing CSV, ``MissingColumnError`` for a missing column, and
    ``MalformedScoresError`` for an empty or malformed number or a row with the wrong number of fields.
    Error messages identify the offending file, column and record where applicable.
    """
    string_schema = StructType(
        [StructField(name, TEXT) for name in (*SCORED_COLUMNS, "unreadable")]
    )
    raw = _scan(
        spark,
        path,
        string_schema,
        "_metadata.file_path",
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="unreadable",
    )
    numeric_cols = {
        field.name: _number(field) for field in SCORES_SCHEMA if field.dataType != TEXT
    }
    numeric_checks = [
        f"nvl2(numbers.{name}, NULL, '{name} is no number: \"' || nvl({name}, '') || '\"')"
        for name in numeric_cols
    ]
    error_expr = f"coalesce(nvl2(unreadable, 'the number of fields is wrong', NULL), {', '.join(numeric_checks)})"
    location_expr = "' in the record of ' || nvl(person_name, '?') || ' at ' || nvl(company_name, '?') || ' in ' || file_path"
    typed_cols = (
        f"numbers.{name}" if name in numeric_cols else name for name in SCORED_COLUMNS
    )
    parsed = raw.withColumn(
        "numbers", F.struct(*(col.alias(name) for name, col in numeric_cols.items()))
    )
    scores = materialize(
        parsed.selectExpr(*typed_cols, f"{error_expr} || {location_expr} AS fault")
    )
    malformed_count, sample_error = scores.agg(F.count("fault"), F.min("fault")).first()
    if malformed_count:
        raise MalformedScoresError(f"{malformed_count} damaged row(s); {sample_error}")
    return scores.drop("fault")


def _number(field: StructField) -> Column:
    """Parse a numeric column, returning null if malformed. Measures that overflowed to infinity are preserved."""
    text = F.col(field.name)
    if field.dataType == LONG:
        return text.try_cast(LONG)
    overflowed = text.isin("Infinity", "-Infinity") & F.lit(field.name in MEASURES)
    return F.when(overflowed, text.cast("double")).otherwise(parse_number(field.name))


def _scan(
    spark: SparkSession, path: str, schema: StructType, *extra_cols: str, **options: str
) -> DataFrame:
    """Read the CSV files in groups that share a header and line separator, and union the results."""
    files_by_header = defaultdict(list)
    for file in _list_csv_files(spark, path):
        files_by_header[read_header_line(spark, file)].append(file)
    scans = []
    for header, files in files_by_header.items():
        names = next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")]), [])
        if missing_cols := [name for name in SCORED_COLUMNS if name not in names]:
            raise MissingColumnError(
                f"{files[0]} lacks the column(s) {', '.join(missing_cols)}"
            )
        fields = [
            schema[name] if name in SCORED_COLUMNS else StructField(f"_{i}", TEXT)
            for i, name in enumerate(names)
        ]
        dialect = CSV_DIALECT | {
            "lineSep": "\r\n" if header.endswith("\r\n") else "\n",
            "enforceSchema": "true",
        }
        df = spark.read.load(
            files,
            "csv",
            StructType([*fields, *schema[len(SCORED_COLUMNS) :]]),
            **dialect | options,
        )
        scans.append(df.select(*schema.names, *extra_cols))
    return reduce(DataFrame.union, scans)


def _list_csv_files(spark: SparkSession, path: str) -> list[str]:
    store = Store(spark, path)
    if SCORES_CSV in store:
        return store.files(SCORES_CSV)
    if store.folder.is_file():
        return [path]
    if files := [
        f"{store.folder.path}/{name}" for name in store.folder.names() if ".csv" in name
    ]:
        return files
    raise FileNotFoundError(f"there is no scored CSV at {path}")
