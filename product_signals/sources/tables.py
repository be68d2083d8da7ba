"""Read tables from a data folder. Each table is a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import map_concurrently
from product_signals.functions.expressions import literal
from product_signals.sources.files import Folder
from product_signals.sources.schemas import SCHEMAS, SchemaError, column_types
from product_signals.sources.staging import StagedFolder

# Required in a valid record, but missing entirely from some extracts, in which case they are read as null.
OPTIONAL_COLUMNS = ("engagement_rate",)


class MissingTableError(SchemaError):
    """Raised when a table has no data files."""

    def __init__(self, table: str, path: str) -> None:
        super().__init__(f"table {table} is missing: no Parquet data at {path}")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{table}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with the schema inferred from its files."""
    path = table_path(data_dir, table)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        if (committed_path := StagedFolder(spark, path).readable_path()) == path:
            raise MissingTableError(table, path) from error
        return spark.read.parquet(committed_path)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the table's declared schema. Raise ``SchemaError`` if required ones are missing.

    Values that cannot be cast become null; use ``validate_table`` to report such rows instead.
    """
    fields = SCHEMAS[table]
    actual_types = df.dtypes
    if actual_types == [(field.name, field.data_type) for field in fields]:
        return df
    present_columns = dict(actual_types)
    require_columns(table, [*present_columns, *OPTIONAL_COLUMNS])
    source_exprs = {
        field: field.name if field.name in present_columns else literal(field.default)
        for field in fields
    }
    return df.selectExpr(
        *(
            f"try_cast({source_exprs[field]} AS {field.data_type}) AS {field.name}"
            for field in fields
        )
    )


def conform_tables(
    dfs_by_table: Mapping[str, DataFrame], tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the requested tables from ``dfs_by_table``, each conformed to its declared schema."""
    try:
        return {
            table: conform_to_schema(dfs_by_table[table], table) for table in tables
        }
    except KeyError as error:
        raise SchemaError(f"table {error.args[0]} is missing") from None


def require_columns(table: str, present_columns: Iterable[str]) -> None:
    """Raise a ``SchemaError`` if any of the table's required columns are missing."""
    available_columns = set(present_columns)
    missing_columns = [
        field.name
        for field in SCHEMAS[table]
        if not field.optional and field.name not in available_columns
    ]
    if missing_columns:
        raise SchemaError(
            f"table {table} lacks the columns: {', '.join(missing_columns)}"
        )


def require_types(table: str, actual_types: Mapping[str, str]) -> None:
    """Raise a ``SchemaError`` if any declared column is present with a different type."""
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.data_type}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name, "void").removesuffix("_ntz")
        not in (field.data_type, "void")
    ]
    if mismatches:
        raise SchemaError(
            f"table {table} has columns of other types: {'; '.join(mismatches)}"
        )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and conform it to its declared schema."""
    return conform_to_schema(read_raw_table(spark, data_dir, table), table)


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, listing files and checking schemas concurrently."""
    table_names = list(dict.fromkeys(tables))
    return dict(
        zip(
            table_names,
            map_concurrently(
                spark, lambda table: read_table(spark, data_dir, table), table_names
            ),
        )
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read a job's output table with the given schema, or return an empty DataFrame if it does not exist yet."""
    if Folder(spark, path).is_folder():
        return spark.read.schema(to_ddl(schema)).parquet(path)
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items())
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    Raises a ``SchemaError`` if the files present at startup lack a required column, which would otherwise read as null.
    """
    with suppress(MissingTableError):
        require_columns(
            table, [*read_raw_table(spark, data_dir, table).columns, *OPTIONAL_COLUMNS]
        )
    # By default the file source skips files a week older than the newest, but late files must still be processed.
    reader = spark.readStream.schema(to_ddl(column_types(table))).option(
        "maxFileAge", "36500d"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    path = table_path(data_dir, table)
    if Folder(spark, path).is_folder():
        return reader.parquet(path)
    if not Folder(spark, str(data_dir)).has(f"{table}.parquet"):
        raise MissingTableError(table, path)
    # The file source accepts only folders and globs, so read a single file through a glob that matches only that file.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
