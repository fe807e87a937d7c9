"""Batch and streaming readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from stakesignal.schemas import FILING_TABLES, InputTable
from stakesignal.session import run_concurrently
from stakesignal.sources.store import Store, Table
from stakesignal.sources.zip_members import normalize_header


class UnusableInputError(ValueError):
    """Raised when a job cannot process its input."""


class MissingColumnError(UnusableInputError):
    """Raised when an input table is missing a required column."""


class Filings(NamedTuple):
    """The three filing tables, which share the join key ``accession_number``."""

    submissions: DataFrame
    owners: DataFrame
    transactions: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Filings":
        return Filings(*map(transform, self))

    def landed_in(self, quarters: list[str]) -> "Filings":
        in_quarters = F.col("archive_quarter").isin(quarters)
        return self.map(lambda df: df.filter(in_quarters))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns such as `` Trans Code `` to ``trans_code``."""
    names = [normalize_header(name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(
    df: DataFrame, table: InputTable, extra_cols: Iterable[str] = ()
) -> DataFrame:
    """Normalize column names and cast the columns to the table's declared schema.

    Missing optional columns are filled with null; missing required columns raise an error.
    Undeclared columns are dropped unless listed in ``extra_cols``.
    """
    df = normalize_headers(df)
    input_cols = set(df.columns)
    missing_cols = [name for name in table.required if name not in input_cols]
    if missing_cols:
        raise MissingColumnError(
            f"{table.name} lacks the required column(s) {', '.join(missing_cols)}"
        )
    cast_exprs = []
    for field in table.schema:
        source = field.name if field.name in input_cols else "NULL"
        cast_exprs.append(
            f"try_cast({source} AS {field.dataType.simpleString()}) AS {field.name}"
        )
    return df.selectExpr(*cast_exprs, *extra_cols)


def landed_table(table: InputTable) -> Table:
    """Return the store table definition that ingest jobs use for a filing table."""
    return Table(table.name, partition_by="archive_quarter")


def table_exists(store: Store, table: InputTable) -> bool:
    """Return whether ``read_table`` can find the table in the store's directory."""
    return landed_table(table) in store or store.folder.holds(f"{table.name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: InputTable) -> DataFrame:
    """Read a table from a data directory or an ingest job's store, conformed to its declared schema."""
    store = Store(spark, data_dir)
    store_table = landed_table(table)
    df = (
        store.read(store_table)
        if store_table in store
        else spark.read.parquet(f"{data_dir}/{table.name}.parquet")
    )
    return conform_to_schema(df, table)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: InputTable
) -> list[DataFrame]:
    """Read several tables from the data directory, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, table) for table in tables)
    )


def read_filings(spark: SparkSession, data_dir: str) -> Filings:
    return Filings(*read_tables(spark, data_dir, *FILING_TABLES))


def stream_table(
    reader: DataStreamReader, spark: SparkSession, data_dir: str, table: InputTable
) -> DataFrame:
    """Stream the table's existing and newly arriving files using its declared schema.

    The table must exist, even as an empty directory, and any existing files must have the required columns.
    """
    store = Store(spark, data_dir)
    name = f"{table.name}.parquet"
    if landed_table(table) in store:
        raise UnusableInputError(
            f"{data_dir} is a store, whose files get rewritten; run a batch job on it instead"
        )
    if not store.folder.holds(name):
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    raw_names = {}
    if spark.read.schema(table.schema).parquet(f"{data_dir}/{name}").inputFiles():
        existing_rows = spark.read.parquet(f"{data_dir}/{name}")
        conform_to_schema(existing_rows, table)
        raw_names = {
            normalize_header(column): column for column in existing_rows.columns
        }
    schema = StructType(
        [
            StructField(raw_names.get(field.name, field.name), field.dataType)
            for field in table.schema
        ]
    )
    # Use a glob so the path can match either a single file or a directory.
    return normalize_headers(reader.schema(schema).parquet(f"{data_dir}/{{{name}}}"))


def list_landed_quarters(tables: Iterable[DataFrame]) -> list[str]:
    """Collect the distinct quarters across the tables, oldest first. There are only four per year of data."""
    labels = reduce(DataFrame.union, (df.select("archive_quarter") for df in tables))
    quarters = [row.archive_quarter for row in labels.distinct().collect()]
    if None in quarters:
        raise MissingColumnError("this job needs archive_quarter on every row")
    return sorted(quarters)
