"""Joins that keep partitions balanced under key skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from product_signals.functions.expressions import literal

# Keys with fewer rows than this are not worth salting.
MIN_ROWS_PER_SLICE = 10_000
# Salt at most this many of the largest keys. Any other key holds under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000
# Maximum number of parameter table rows to inline in a query plan.
MAX_INLINE_ROWS = 256

# A task can sort or group this many narrow rows in about 100 MB.
ROWS_PER_TASK = 500_000

# Small enough that no hash slot exceeds the hot-key threshold by chance.
_ROWS_PER_SLOT = MIN_ROWS_PER_SLICE // 4

HotKeys = Mapping[str, int]


def find_hot_keys(
    rows: DataFrame, key: str, min_rows: int = MIN_ROWS_PER_SLICE
) -> HotKeys:
    """Return the keys that exceed one task's share of the rows, each mapped to its number of salt buckets."""
    counts_df = (
        rows.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .filter(f"count > {min_rows}")
    )
    top_counts = dict(counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS))
    rows_per_bucket = max(min_rows, sum(top_counts.values()) / _shard_count(rows))
    return {
        value: math.ceil(count / rows_per_bucket)
        for value, count in top_counts.items()
        if count > rows_per_bucket
    }


def key_slot_expr(keys: Iterable[str], row_count: int) -> str:
    """Return SQL that hashes a nearly unique key into slots, since counting per key would cost as much as the join.

    Thousands of keys share a slot, so there are few slots to count, and a hot key shows up as a hot slot.
    """
    return f"pmod(xxhash64({', '.join(keys)}), {1 + row_count // _ROWS_PER_SLOT})"


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return enough tasks to use all cores with at most ``ROWS_PER_TASK`` rows each, or ``None`` if one suffices."""
    min_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return (
        max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else None
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    salt_by: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Inner or left join on ``keys``, salting the ``hot_keys`` values of the first key to spread them across tasks.

    A hot key's rows are bucketed by the hash of the ``salt_by`` expression, and its lookup rows are replicated to
    every bucket. The salt is deterministic, so a retried task sends each row to the same partition.

    If ``tasks`` is set, use a sort-merge join with that many partitions. Otherwise Spark chooses the join strategy.
    """

    def join_on(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on).hint("merge")
        return left.join(right, on, how)

    if not hot_keys:
        return join_on(rows, lookup_df, list(keys))
    hot_keys_sql = ", ".join(map(literal, hot_keys))
    map_entries = ", ".join(
        f"{literal(value)}, {count}" for value, count in hot_keys.items()
    )
    bucket_count = (
        f"IF({keys[0]} IN ({hot_keys_sql}), map({map_entries})[{keys[0]}], 1)"
    )
    salted_df = rows.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by}), {bucket_count})) AS salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {bucket_count} - 1)) AS salt"
    )
    return join_on(salted_df, replicated_df, [*keys, "salt"]).drop("salt")


def cross_join_parameters(
    rows: DataFrame, parameters_df: DataFrame, shard_by: str
) -> DataFrame:
    """Cross join with a parameter table. If that table is empty, keep each row once with null parameters.

    Parameter tables hold configuration and are usually small enough to inline in the query plan, which avoids a
    shuffle. A larger one is replicated to each shard of ``rows`` instead.
    """
    parameter_rows = parameters_df.take(MAX_INLINE_ROWS + 1)
    if len(parameter_rows) <= MAX_INLINE_ROWS:
        values = ", ".join(
            f"struct({', '.join(map(literal, row))})" for row in parameter_rows
        )
        return rows.selectExpr(
            "*",
            f"inline_outer(CAST(array({values}) AS array<{parameters_df.schema.simpleString()}>))",
        )
    num_shards = _shard_count(rows)
    sharded_df = rows.selectExpr(
        "*", f"int(pmod(xxhash64({shard_by}), {num_shards})) AS shard"
    )
    replicated_df = parameters_df.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    return sharded_df.join(replicated_df, "shard", "left").drop("shard")


def _shard_count(rows: DataFrame) -> int:
    """Return a multiple of the shuffle partition count, so that shards hash evenly across partitions."""
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
