"""Helpers for combining, cleaning and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from product_signals.functions.expressions import (
    finite_or_null,
    literal,
    to_aliased_columns,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must have the same columns, in any order."""
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several tables, recording each row's source in ``table_name``."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", *columns)
        for name, df in tables.items()
    )


def union_with_missing_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    column_lists = [df.columns for df in dfs]
    all_columns = dict.fromkeys(
        column for df_columns in column_lists for column in df_columns
    )
    return union_all(
        df.selectExpr(
            *(
                column if column in df_columns else f"NULL AS {column}"
                for column in all_columns
            )
        )
        for df, df_columns in zip(dfs, column_lists)
    )


def merge_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that have one row per key, partitioning the result by the first key.

    Implemented as a union and an aggregation, which needs a single shuffle instead of one per join.
    """
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_with_missing_columns(dfs)
    aggregates = to_aliased_columns(
        **{
            column: f"max({column})"
            for column in union_df.columns
            if column not in keys
        }
    )
    return union_df.repartition(keys[0]).groupBy(*keys).agg(*aggregates)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity in double columns with null, this library's representation of missing values."""
    return df.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


def inline_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literals inlined in the query plan, so that producing it runs no tasks."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS constants({', '.join(columns)})")
