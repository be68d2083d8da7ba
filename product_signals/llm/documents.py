"""Shared helpers for corpus operators: text expressions, row keys, deduplication and joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from product_signals.functions.expressions import literal
from product_signals.llm.bloom import BloomFilter
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.sources.workspace import materialize

WHITESPACE = r"\x20\x09-\x0D"
TEXT_SQL = "coalesce(string(text), '')"
WORD_COUNT_SQL = f"bigint(regexp_count({TEXT_SQL}, {literal(f'[^{WHITESPACE}]+')}))"

# Identifies rows even when ids are null or duplicated. Rows with the same key are duplicates of one document.
# The cast matches the key's type after materialization; otherwise a join would cast it and trigger another shuffle.
ROW_KEY_SQL = f"CAST(struct(doc_id, xxhash64({TEXT_SQL})) AS struct<doc_id: bigint, variant: bigint>)"

# Rows may contain a full text, so salting a key pays off at a much lower row count than in other tables.
HOT_KEY_ROW_THRESHOLD = 256
# Maximum size of a broadcast Bloom filter of row keys, in 64-bit words. Enough for four million keys.
MAX_KEY_FILTER_WORDS = 1 << 20


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra expressions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_SQL} AS text", *extra_exprs
    )


def select_keyed_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the row key as ``row``, a non-null ``text`` and any extra expressions."""
    return docs.selectExpr(f"{ROW_KEY_SQL} AS row", f"{TEXT_SQL} AS text", *extra_exprs)


def null_safe_key(value_sql: str) -> str:
    """Build SQL for a string grouping or join key that treats null as a distinct value."""
    return f"coalesce(concat('=', {value_sql}), '')"


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, for each ``leader`` in ``groups``.

    ``groups`` maps each ``row`` key to its ``leader`` and its number of ``repeats``. Only rows that may be dropped or
    duplicated are shuffled. Ties between duplicates are broken by a hash of the other columns, so the result does not
    depend on row order. Spark prunes duplicates before the shuffle, and the join reuses that shuffle.
    """
    affected_keys = materialize(
        groups.filter("row != leader OR repeats > 1").selectExpr(
            "row", "row != leader AS dropped"
        )
    )
    candidates_df, unaffected_df = split_by_bloom_filter(docs, affected_keys)
    key_col = get_unused_column_name(docs, "row")
    rank_col = get_unused_column_name(docs, "rank")
    tiebreak_cols = [
        _quoted_column(name) for name in docs.columns if name.lower() != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct(*tiebreak_cols).cast("string"))
    )
    ranked_df = candidates_df.withColumn(key_col, F.expr(ROW_KEY_SQL)).withColumn(
        rank_col, F.row_number().over(dedup_window)
    )
    dropped_keys = affected_keys.filter("dropped").selectExpr(f"row AS {key_col}")
    return (
        ranked_df.filter(f"{rank_col} = 1")
        .join(dropped_keys, key_col, "left_anti")
        .drop(key_col, rank_col)
        .union(unaffected_df)
    )


def left_join_with_bloom_filter(
    docs: DataFrame, lookup_df: DataFrame, key_sql: str = ROW_KEY_SQL
) -> DataFrame:
    """Left join ``docs`` to a materialized lookup table on its ``row`` key, adding the table's other columns.

    Only rows that may have a match are shuffled for the join, and duplicates of a row are spread across many tasks.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(docs, lookup_df, key_sql)
    packed_df = candidates_df.selectExpr(
        "struct(*) AS fields",
        f"{key_sql} AS row",
        "monotonically_increasing_id() AS number",
    )
    hashed_dfs = (
        df.selectExpr("*", "xxhash64(row) AS hashed")
        for df in (materialize(packed_df), lookup_df)
    )
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in lookup_df.drop("row").schema
    }
    joined_df = join_balanced(*hashed_dfs, ["hashed", "row"], "number", "left")
    return joined_df.select("fields.*", *null_columns).union(
        unmatched_df.withColumns(null_columns)
    )


def split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame, key_sql: str = ROW_KEY_SQL
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose key may be in the ``row`` column of ``keys`` and rows whose key definitely is not.

    ``keys`` should be materialized. A size-bounded Bloom filter classifies the rows without shuffling them.
    """
    return BloomFilter.of(keys, "xxhash64(row)", MAX_KEY_FILTER_WORDS).split(
        docs, f"xxhash64({key_sql})"
    )


def sample_training_rows(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``doc_id``. Only about twice that many rows are ever shuffled."""
    fraction = min(1.0, (2 * max_rows + 100) / max(rows.count(), 1))
    hash_sql = "shiftrightunsigned(xxhash64(bigint(doc_id)), 11)"
    return (
        rows.filter(f"{hash_sql} < {int(fraction * 2**53)}")
        .orderBy(F.expr(hash_sql))
        .limit(max_rows)
    )


def join_balanced(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join with salting on the hot values of the first join key. ``rows`` is read twice, so it should be materialized."""
    return salted_join(
        rows,
        lookup,
        keys,
        find_hot_keys(rows, keys[0], HOT_KEY_ROW_THRESHOLD),
        spread_by,
        how,
    )


def add_exclusive_prefix_sum(
    rows: DataFrame, order_by: Sequence[Column | str], value_sql: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_sql`` over all preceding rows, without moving the data to a single partition.

    The rows are range-partitioned. Only one total per range, at most one per shuffle partition, is collected.
    """
    partition_col = get_unused_column_name(rows, "part")
    partitioned_df = materialize(
        rows.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    partition_totals = dict(
        partitioned_df.groupBy(partition_col).agg(F.sum(F.expr(value_sql))).collect()
    )
    offsets = [0]
    for partition_id in range(max(partition_totals, default=0)):
        offsets.append(offsets[-1] + partition_totals.get(partition_id, 0))
    preceding_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(F.expr(value_sql)).over(preceding_window), F.lit(0))
    return partitioned_df.withColumn(
        output_col,
        local_sum + F.expr(f"{long_array_literal(offsets)}[{partition_col}]"),
    ).drop(partition_col)


def long_array_literal(values: Sequence[int]) -> str:
    """Build SQL for an array of integers. The values are parsed as a single string literal regardless of their count."""
    return f"CAST(array_remove(split('{','.join(map(str, values))}', ','), '') AS array<bigint>)"


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
