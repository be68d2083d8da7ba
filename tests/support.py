"""Helpers for building test data and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import map_concurrently
from product_signals.sources.schemas import (
    FEED,
    MODEL_RUNS,
    PREDICTIONS,
    RAW_TABLES,
    column_types,
)

CUTOFF = dt.date(2024, 3, 31)
NAN, INF = math.nan, math.inf
STORED_TABLES = (*RAW_TABLES, FEED, MODEL_RUNS, PREDICTIONS)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def ago(days: int) -> dt.date:
    """Return the date ``days`` days before ``CUTOFF``."""
    return CUTOFF - dt.timedelta(days=days)


def make_feed_record(
    record_id: int, second: int, target_table: str, **members
) -> tuple:
    """Build a connector feed record received ``second`` seconds into the day after ``CUTOFF``."""
    received_at = dt.datetime(2024, 4, 1, tzinfo=dt.UTC) + dt.timedelta(seconds=second)
    return record_id, received_at, target_table, json.dumps(members, default=str)


def make_arrow_table(dtypes: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in dtypes.items()])
    return pa.Table.from_pylist(
        [dict(zip(dtypes, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a declared table name or a DDL string such as ``"id string, n bigint"``."""
    dtypes = (
        dict(column.split() for column in schema.split(","))
        if " " in schema
        else column_types(schema)
    )
    return spark.createDataFrame(make_arrow_table(dtypes, rows))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all stored tables to ``data_dir`` and return its path. Tables not in ``tables`` are written empty."""
    for table in STORED_TABLES:
        append_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def append_file(data_dir: Path | str, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Readers skip names with a leading underscore, so a running stream never sees a partially written file.
    pq.write_table(make_arrow_table(column_types(table), rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle in a physical plan executed with AQE disabled."""
    children = node.children()
    counts = [
        count
        for index in range(children.size())
        for count in get_shuffle_row_counts(children.apply(index))
    ]
    if node.nodeName() == "Exchange":
        counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


def count_scanned_rows(df: DataFrame, data_dir: str) -> int:
    """Execute ``df`` and count the Parquet rows scanned under ``data_dir``. It must be planned with AQE disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    matching_scans = (
        scan
        for scan in scans
        if data_dir in scan.relation().location().rootPaths().toString()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table in STORED_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in _strip_time_zones(rows).columns))
    return [tuple(row) for row in rows]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(to_tuples(expected), key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        mismatches = [
            (i, a, b)
            for i, (a, b) in enumerate(zip(row, expected_row, strict=True))
            if not _values_match(a, b)
        ]
        assert not mismatches, f"(position, found, expected) = {mismatches} in {row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, column order, types and rows as the reference query."""
    actual = _strip_time_zones(result_df.toArrow())
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows_equal(actual, expected)


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, sql: str, data_dirs: Iterable[str]
) -> None:
    """Check a job with ``assert_matches_sql`` on each dataset. The datasets are small enough to run concurrently."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(job(spark, data_dir), sql, data_dir)
        except AssertionError as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    map_concurrently(spark, check_dataset, data_dirs)


def _strip_time_zones(table: pa.Table) -> pa.Table:
    naive_type = pa.timestamp("us")
    fields = [
        field.with_type(naive_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
