"""Aggregation by high-cardinality, nearly unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from product_signals.functions.expressions import literal
from product_signals.operators.joins import find_hot_keys, key_slot_expr, task_count


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)`` with bounded memory per task. Scans ``df`` several times.

    When few keys repeat, Spark's map-side partial aggregation saves nothing and holds a whole file split in memory.
    Rows are therefore repartitioned into fixed-size tasks first, and only hot keys are aggregated map-side.
    """
    row_count = df.count()
    num_tasks = task_count(df.sparkSession, row_count)

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    if not num_tasks:
        return aggregate(df)
    slot_expr = key_slot_expr(keys, row_count)
    hot_slots = find_hot_keys(df.selectExpr(f"{slot_expr} AS slot"), "slot")
    if not hot_slots:
        return aggregate(df.repartition(num_tasks, *keys))
    is_hot = f"{slot_expr} IN ({', '.join(map(literal, hot_slots))})"
    return aggregate(
        df.filter(f"NOT {is_hot}").repartition(num_tasks, *keys)
    ).unionByName(aggregate(df.filter(is_hot)))
