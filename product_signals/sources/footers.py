"""Read a table's date range and row counts from Parquet footer statistics, without scanning any rows."""

from __future__ import annotations

import datetime as dt
import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from product_signals.sources.tables import table_path

# Only Spark's DataSource V2 Parquet reader supports aggregate pushdown.
_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_SPAN_AGGREGATES = ("min(date)", "max(date)", "count(*)", "count(date)")

log = logging.getLogger(__name__)


class DateSpan(NamedTuple):
    """A table's minimum and maximum date, total row count, and count of rows with a non-null date."""

    first: dt.date | None
    last: dt.date | None
    rows: int
    dated_rows: int


def read_date_span(raw_df: DataFrame, data_dir: str, table: str) -> DateSpan:
    """Return the date span of a table, given ``raw_df``, the table as read with its on-disk schema.

    Falls back to a scan only if the dates are stored as another type, or if a row group has no statistics for them.
    """
    if dict(raw_df.dtypes).get("date") == "date":
        try:
            return DateSpan(
                *build_span_query(raw_df, table_path(data_dir, table)).collect()[0]
            )
        except (PySparkException, Py4JJavaError):
            # If the failure is unrelated to the statistics, the fallback scan raises the same error.
            log.warning(
                "The footers of %s do not give its dates, so they are scanned", table
            )
    return DateSpan(
        *raw_df.selectExpr("try_cast(date AS date) AS date")
        .selectExpr(*_SPAN_AGGREGATES)
        .collect()[0]
    )


def build_span_query(raw_df: DataFrame, path: str) -> DataFrame:
    """Build the footer statistics query in a separate session, so its config does not affect concurrent queries."""
    session = raw_df.sparkSession.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**raw_df.sparkSession.conf.getAll, **_PUSHDOWN_CONF}.items():
        if inherited_conf.get(key) != value and (
            session.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    return (
        session.read.schema(raw_df.schema).parquet(path).selectExpr(*_SPAN_AGGREGATES)
    )
