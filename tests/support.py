"""Helpers for building small input datasets and comparing results."""

import io
import math
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakesignal import schemas
from stakesignal.definitions import sql_definition

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.InputTable)
}
START = datetime(2025, 1, 6, 12, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def _make_landed_row(accession: str | None, fields: dict) -> dict:
    received_at = fields.get("received_at", START)
    quarter = f"{received_at.year}q{(received_at.month + 2) // 3}"
    return {
        "accession_number": accession,
        "archive_quarter": quarter,
        "received_at": received_at,
        **fields,
    }


def header(
    accession: str | None,
    name: str | None = "ACME CORP",
    symbol: str | None = "acme",
    **fields,
) -> dict:
    return _make_landed_row(
        accession, {"issuername": name, "issuertradingsymbol": symbol, **fields}
    )


def owner(
    accession: str | None,
    name: str | None,
    relationship: str | None = "Director",
    **fields,
) -> dict:
    return _make_landed_row(
        accession,
        {"rptownername": name, "rptowner_relationship": relationship, **fields},
    )


def line(
    accession: str | None,
    key: int,
    code: str | None,
    shares: str | None,
    price: str | None,
    **fields,
) -> dict:
    values = {
        "nonderiv_trans_sk": key,
        "trans_code": code,
        "trans_shares": shares,
        "trans_pricepershare": price,
    }
    return _make_landed_row(accession, {**values, **fields})


def append_parquet_file(data_dir: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLES[table_name].schema)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every input table and return the data directory. Unspecified tables are written empty."""
    for name in TABLES:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so that no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against a data directory."""
    return run_sql(data_dir, sql_definition(name))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as plain tuples, in a sort order that tolerates small floating-point differences."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | datetime)
        ]
        return exact_values, [
            (index, value)
            for index, value in enumerate(row)
            if isinstance(value, float | datetime)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared to about twelve digits."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL definition."""
    actual = result_df.toArrow()
    expected = run_sql_definition(name, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-15)
    return got == wanted


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scans(plans: Iterable[str], name: str) -> int:
    """Count the file scans in the plans that reference the given column or table name."""
    return len(re.findall(rf"FileScan .*\b{name}\b", "\n".join(plans)))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
