"""Validate typed tables against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from product_signals.functions.expressions import finite_or_null, literal
from product_signals.functions.parsing import parse_text
from product_signals.sources.schemas import SCHEMAS, Field
from product_signals.sources.tables import require_columns


def validate_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid rows, cast to the declared schema, and rejected rows with their original values.

    A row is rejected if a non-nullable column is null, NaN or infinite, or if any value cannot be cast losslessly
    to its declared type. ``missing_columns`` lists the failing columns in schema order. Missing optional columns
    use their defaults; any other missing column raises ``SchemaError``. Value ranges and keys are not checked.
    """
    cast_exprs, invalid_exprs = _build_column_checks(df, table)
    is_rejected = " OR ".join(invalid_exprs.values())
    reasons = ", ".join(
        f"IF({is_invalid}, '{name}', NULL)"
        for name, is_invalid in invalid_exprs.items()
    )
    valid_df = df.filter(f"NOT ({is_rejected})").selectExpr(
        *(f"{cast_expr} AS {field.name}" for field, cast_expr in cast_exprs.items())
    )
    rejected_df = df.filter(is_rejected).selectExpr(
        "*", f"concat_ws(',', {reasons}) AS missing_columns"
    )
    return valid_df, rejected_df


def with_validation_verdict(df: DataFrame, table: str) -> DataFrame:
    """Like ``validate_table``, but return one DataFrame with a ``verdict`` of valid or rejected and no rejection reasons.

    The columns must already have their declared types, because rejected rows keep their original values.
    """
    cast_exprs, invalid_exprs = _build_column_checks(df, table)
    is_rejected = " OR ".join(invalid_exprs.values())
    input_cols = df.columns
    select_exprs = (
        f"IF({is_rejected}, {field.name if field.name in input_cols else cast_expr}, {cast_expr}) AS {field.name}"
        for field, cast_expr in cast_exprs.items()
    )
    return df.selectExpr(
        *select_exprs, f"IF({is_rejected}, 'rejected', 'valid') AS verdict"
    )


def _build_column_checks(
    df: DataFrame, table: str
) -> tuple[dict[Field, str], dict[str, str]]:
    """Build a SQL cast expression and an invalid-value predicate for each declared column."""
    source_types = dict(df.dtypes)
    require_columns(table, source_types)
    cast_exprs = {
        field: _cast_expr(field, source_types.get(field.name))
        for field in SCHEMAS[table]
    }
    return cast_exprs, {
        field.name: _is_invalid_expr(field, source_types.get(field.name), cast_expr)
        for field, cast_expr in cast_exprs.items()
    }


def _cast_expr(field: Field, source_type: str | None) -> str:
    """Build SQL that casts the column to its declared type, yielding null for invalid values."""
    if source_type is None:
        return f"CAST({literal(field.default)} AS {field.data_type})"
    if source_type == field.data_type:
        return _raw_value_expr(field, source_type)
    if field.data_type == "date" and source_type.startswith("timestamp"):
        return f"date({field.name})"
    return parse_text(f"string({_raw_value_expr(field, source_type)})", field.data_type)


def _raw_value_expr(field: Field, source_type: str) -> str:
    return (
        finite_or_null(field.name) if source_type in ("double", "float") else field.name
    )


def _is_invalid_expr(field: Field, source_type: str | None, cast_expr: str) -> str:
    if source_type is None or (field.nullable and source_type == field.data_type):
        return "false"
    if field.nullable:
        return f"({_raw_value_expr(field, source_type)} IS NOT NULL AND {cast_expr} IS NULL)"
    return f"{cast_expr} IS NULL"
