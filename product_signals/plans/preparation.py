"""Backfill, clean and export raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import map_concurrently, run_concurrently
from product_signals.functions.expressions import (
    clamp,
    finite_or_null,
    literal,
    to_aliased_columns,
)
from product_signals.operators.frames import union_all
from product_signals.operators.grouping import aggregate_by_key
from product_signals.operators.preparation import (
    SCORE_BOUNDS,
    Bounds,
    with_clipped_scores,
    with_cpc_bands,
    with_landed_cost,
    with_profit_label,
)
from product_signals.operators.timeseries import DateLike, trailing_window
from product_signals.plans.inputs import load_tables_with_cutoff
from product_signals.sources.schemas import COSTS, PPC, PROFITS, SEARCH
from product_signals.sources.sinks import write_snapshot
from product_signals.sources.tables import read_table, table_path
from product_signals.sources.workspace import resolve_output_folder

EXPORT_DAYS = 30


def landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed cost of each cost row, falling back to goods + freight + duties when none is quoted."""
    costs_df = with_landed_cost(read_table(spark, data_dir, COSTS))
    return costs_df.selectExpr(
        "product_id", "date", "derived_landed", "landed", "was_filled"
    )


def cpc_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 70th and 90th percentile cost per click (CPC) of each row from its median alone."""
    bands_df = with_cpc_bands(read_table(spark, data_dir, PPC))
    return bands_df.selectExpr(
        "product_id", "keyword", "date", "cpc_p50", "est_p70", "est_p90"
    )


def profit_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the booked profits with a binary profitability label."""
    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir, "labelled"), PROFITS
    )
    return write_snapshot(with_profit_label(read_table(spark, data_dir, PROFITS)), path)


def clip_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables with ratings, shares and scores clipped to their bounds, and count the changes per product."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "clipped")

    def clip_table(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        write_snapshot(
            with_clipped_scores(df, SCORE_BOUNDS[table]), table_path(folder, table)
        )
        return _clipping_report(df, SCORE_BOUNDS[table])

    return union_all(map_concurrently(spark, clip_table, SCORE_BOUNDS))


def compact_search_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the search history deduplicated by product, keyword and date, collapsing double loads and restatements.

    The maximum volume per key is kept. Rows with a null key column are written to ``quarantine/``.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "compacted")
    search_df = read_table(spark, data_dir, SEARCH)
    keys_not_null = (
        "product_id IS NOT NULL AND keyword IS NOT NULL AND date IS NOT NULL"
    )
    aggregates = to_aliased_columns(
        search_volume="max(search_volume)", source_rows="count(*)"
    )
    deduplicated_df = aggregate_by_key(
        search_df.filter(keys_not_null), ["product_id", "keyword", "date"], aggregates
    )
    snapshot_df, _ = run_concurrently(
        spark,
        lambda: write_snapshot(deduplicated_df, table_path(folder, SEARCH)),
        lambda: write_snapshot(
            search_df.filter(f"NOT ({keys_not_null})"),
            table_path(f"{folder}/quarantine", SEARCH),
        ),
    )
    return snapshot_df


def trailing_window_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: DateLike | None = None,
    days: int = EXPORT_DAYS,
) -> DataFrame:
    """Export the unmodified search rows in the trailing window up to the cutoff, overwriting the previous export."""
    tables, cutoff_date = load_tables_with_cutoff(spark, data_dir, [SEARCH], cutoff)
    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir, "extract"), SEARCH
    )
    return write_snapshot(trailing_window(tables[SEARCH], cutoff_date, days), path)


def _clipping_report(rows: DataFrame, bounds: Bounds) -> DataFrame:
    column_stats_sql = ", ".join(
        f"""struct(
            '{name}' AS column_name,
            product_id,
            count_if({finite_or_null(name)} IS NULL) AS null_count,
            count_if({finite_or_null(name)} < {literal(low)}) AS raised,
            count_if({finite_or_null(name)} > {literal(high)}) AS lowered,
            avg({clamp(finite_or_null(name), low, high)}) AS mean_clipped)"""
        for name, (low, high) in bounds.items()
    )
    product_stats_df = (
        rows.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*to_aliased_columns(tallies=f"array({column_stats_sql})"))
    )
    return product_stats_df.selectExpr("inline_outer(tallies)")
