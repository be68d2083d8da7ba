"""Load a job's input tables and resolve its cutoff date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import run_concurrently
from product_signals.features.family import FeatureFamily, Tables
from product_signals.operators.timeseries import DateLike, as_date
from product_signals.sources.footers import DateSpan, read_date_span
from product_signals.sources.schemas import SEARCH
from product_signals.sources.tables import (
    conform_to_schema,
    read_raw_table,
    read_tables,
)


def load_tables_with_cutoff(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    cutoff: DateLike | None,
) -> tuple[Tables, dt.date | None]:
    """Return the named tables and the cutoff date, which defaults to the latest search date.

    If the search table has no dates, the default cutoff is ``None``, which selects no rows.
    """
    if cutoff is not None:
        cutoff_date = as_date(cutoff)
        return read_tables(spark, data_dir, table_names), cutoff_date
    tables, search_span = load_tables_with_span(spark, data_dir, table_names)
    return tables, search_span.last


def load_tables_with_span(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> tuple[Tables, DateSpan]:
    """Return the search table and the named tables, plus the search date range from the Parquet footers."""
    raw_search = read_raw_table(spark, data_dir, SEARCH)
    search = conform_to_schema(raw_search, SEARCH)
    other_names = [name for name in table_names if name != SEARCH]
    search_span, other_tables = run_concurrently(
        spark,
        lambda: read_date_span(raw_search, data_dir, SEARCH),
        lambda: read_tables(spark, data_dir, other_names),
    )
    return {SEARCH: search, **other_tables}, search_span


def compute_family_at_cutoff(
    spark: SparkSession, data_dir: str, family: FeatureFamily, cutoff: DateLike | None
) -> DataFrame:
    """Compute a feature family as of the cutoff, reading only the required tables from ``data_dir``."""
    return family.at(*load_tables_with_cutoff(spark, data_dir, family.tables, cutoff))
