"""Data quality reports on the input tables, used to diagnose missing or misleading features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import map_concurrently
from product_signals.features.family import WINDOWS
from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.operators.frames import inline_table, stack_tables, union_all
from product_signals.operators.timeseries import (
    DateLike,
    distinct_products,
    gaps,
    drop_null_keys,
    date_window_clause,
)
from product_signals.plans.inputs import load_tables_with_cutoff
from product_signals.sources.footers import DateSpan, read_date_span
from product_signals.sources.quarantine import validate_and_store
from product_signals.sources.schemas import (
    DATED_TABLES,
    HISTORIES,
    PRICING,
    PRODUCTS,
    RAW_TABLES,
    REVIEWS,
    SEARCH,
    SOCIAL,
)
from product_signals.sources.tables import (
    read_raw_table,
    read_table,
    read_tables,
    table_path,
)
from product_signals.sources.workspace import resolve_output_folder

DAILY_TABLES = (SEARCH, REVIEWS, SOCIAL, PRICING)
MIN_GAP_DAYS = min(WINDOWS)


def validate_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every raw table against its schema, and count its rows by which columns have missing values.

    Valid rows are written to ``valid/``, which other jobs can use as their data directory, and the rest to
    ``quarantine/``. Each source is read once, and its valid rows are counted during the write.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "validated")

    def validate_table(table: str) -> tuple[int, DataFrame]:
        paths = (
            table_path(f"{folder}/{subfolder}", table)
            for subfolder in ("valid", "quarantine")
        )
        return validate_and_store(read_raw_table(spark, data_dir, table), table, *paths)

    valid_counts, quarantine_dfs = zip(
        *map_concurrently(spark, validate_table, RAW_TABLES)
    )
    rejected_df = stack_tables(
        dict(zip(RAW_TABLES, quarantine_dfs)), "missing_columns", "1L AS rows"
    )
    valid_counts_df = inline_table(
        spark,
        rejected_df.columns,
        ((table, "", count) for table, count in zip(RAW_TABLES, valid_counts)),
    )
    return (
        rejected_df.union(valid_counts_df.filter("rows > 0"))
        .groupBy("table_name", "missing_columns")
        .agg(*to_aliased_columns(valid="missing_columns = ''", row_count="sum(rows)"))
    )


def history_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated table's date range and row count from its Parquet footers. Cheap enough to poll."""

    def read_span_row(table: str) -> tuple:
        return table, *read_date_span(
            read_raw_table(spark, data_dir, table), data_dir, table
        )

    return inline_table(
        spark,
        ["table_name", *DateSpan._fields],
        map_concurrently(spark, read_span_row, DATED_TABLES),
    ).selectExpr(
        "table_name",
        "date(first) AS first_date",
        "date(last) AS latest_date",
        "bigint(rows) AS row_count",
        "bigint(rows - dated_rows) AS undated_rows",
    )


def history_freshness(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Return each dated table's row count, product count and date range, and how far it leads or lags the cutoff."""
    tables, cutoff_date = load_tables_with_cutoff(spark, data_dir, DATED_TABLES, cutoff)
    product_aggregates = to_aliased_columns(
        rows="count(*)",
        first="min(date)",
        latest="max(date)",
        after_cutoff=f"count_if(date > {literal(cutoff_date)})",
    )
    table_aggregates = to_aliased_columns(
        row_count="sum(rows)",
        product_count="count(product_id)",
        first_date="min(first)",
        latest_date="max(latest)",
        days_after_cutoff=f"datediff(max(latest), {literal(cutoff_date)})",
        rows_after_cutoff="sum(after_cutoff)",
    )
    table_stats_df = (
        stack_tables(tables, "product_id", "date")
        .groupBy("table_name", "product_id")
        .agg(*product_aggregates)
        .groupBy("table_name")
        .agg(*table_aggregates)
    )
    return (
        inline_table(spark, ["table_name"], zip(DATED_TABLES))
        .join(table_stats_df, "table_name", "left")
        .fillna(0, ["row_count", "product_count", "rows_after_cutoff"])
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product in any source is in the catalog, and which history tables it is missing from."""
    tables = read_tables(spark, data_dir, [*HISTORIES, PRODUCTS])
    bitmasks = {name: 1 << position for position, name in enumerate(tables)}
    missing_sources_sql = ", ".join(
        f"IF(sources & {bitmasks[name]} = 0, '{name}', NULL)"
        for name in sorted(HISTORIES)
    )
    return (
        union_all(
            distinct_products(df).selectExpr("*", f"{bitmasks[name]} AS source")
            for name, df in tables.items()
        )
        .groupBy("product_id")
        .agg(*to_aliased_columns(sources="bit_or(source)"))
        .selectExpr(
            "product_id",
            f"sources & {bitmasks[PRODUCTS]} != 0 AS in_catalog",
            f"bit_count(sources & ~{bitmasks[PRODUCTS]}) AS source_count",
            f"concat_ws(',', {missing_sources_sql}) AS missing_sources",
        )
    )


def history_gaps(
    spark: SparkSession, data_dir: str, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Find per-product date gaps in the daily tables that are long enough to empty the shortest feature window."""
    observed_dates_df = stack_tables(
        read_tables(spark, data_dir, DAILY_TABLES), "product_id", "date"
    )
    gaps_df = gaps(observed_dates_df, min_gap_days, ("product_id", "table_name"))
    return gaps_df.selectExpr(
        "table_name", "product_id", "gap_start", "gap_end", "missing_days"
    )


def review_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a cumulative review count decreased, and flag whether the next observation recovered."""
    window_clause = date_window_clause()
    return (
        drop_null_keys(read_table(spark, data_dir, REVIEWS))
        .filter("total_reviews IS NOT NULL")
        .groupBy("product_id", "date")
        .agg(*to_aliased_columns(total_reviews="max(total_reviews)"))
        .selectExpr(
            "product_id",
            "date",
            f"lag(date) {window_clause} AS previous_date",
            f"lag(total_reviews) {window_clause} AS previous_count",
            "total_reviews",
            f"lead(total_reviews) {window_clause} >= lag(total_reviews) {window_clause} AS recovered",
        )
        .filter("total_reviews < previous_count")
    )
