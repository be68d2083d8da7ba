"""Validate stored model runs and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from product_signals.functions.expressions import to_aliased_columns
from product_signals.operators.frames import nullify_non_finite
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.sources.schemas import (
    MODEL_RUNS,
    PREDICTIONS,
    SCHEMAS,
    column_names,
)
from product_signals.sources.tables import conform_to_schema, require_types
from product_signals.sources.workspace import materialize

IS_VALID = "status = 'valid'"


def check_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate runs and add each row's occurrence count (``copies``) and validation ``status``.

    The status is the first match of ``missing_value``, ``conflict`` (another complete run has the same id) and ``valid``.
    """
    return _flag_conflicts(
        materialize(_deduplicate_with_status(runs, MODEL_RUNS)), ["run_id"]
    )


def check_predictions(predictions: DataFrame, valid_runs: DataFrame) -> DataFrame:
    """Deduplicate predictions and add each row's occurrence count (``copies``) and validation ``status``.

    The status is the first match of ``missing_value``, ``out_of_range`` (a probability outside [0, 1], or a median above
    the 90th percentile), ``no_valid_run``, ``conflict`` (another otherwise valid row has the same run, product and date)
    and ``valid``.
    """
    status_expr = f"""CASE
        WHEN NOT {IS_VALID} THEN status
        WHEN p_profit NOT BETWEEN 0 AND 1 OR net_profit_p50 > net_profit_p90 THEN 'out_of_range'
        WHEN registered IS NULL THEN 'no_valid_run'
        ELSE status
    END AS status"""
    deduped_df = _deduplicate_with_status(predictions, PREDICTIONS)
    registered_runs = valid_runs.selectExpr("run_id", "true AS registered")
    joined_df = salted_join(
        deduped_df,
        registered_runs,
        ["run_id"],
        find_hot_keys(predictions, "run_id"),
        "product_id",
        "left",
    )
    checked_df = materialize(
        joined_df.selectExpr(*column_names(PREDICTIONS), "copies", status_expr)
    )
    return _flag_conflicts(checked_df, ["run_id", "product_id", "date"])


def _deduplicate_with_status(df: DataFrame, table: str) -> DataFrame:
    require_types(table, dict(df.dtypes))
    has_missing_value = " OR ".join(
        f"{field.name} IS NULL" for field in SCHEMAS[table] if not field.nullable
    )
    deduped_df = (
        nullify_non_finite(conform_to_schema(df, table))
        .groupBy(*column_names(table))
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    return deduped_df.selectExpr(
        "*", f"IF({has_missing_value}, 'missing_value', 'valid') AS status"
    )


def _flag_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag all valid rows with a duplicate key as conflicts, since there is no way to tell which one is correct."""
    duplicate_keys = df.filter(IS_VALID).groupBy(*keys).count().filter("count > 1")
    status_expr = f"IF({IS_VALID} AND count IS NOT NULL, 'conflict', status) AS status"
    return df.join(duplicate_keys, list(keys), "left").selectExpr(
        *df.drop("status").columns, status_expr
    )
