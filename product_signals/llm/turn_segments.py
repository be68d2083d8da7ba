"""Sort conversation turns, flag their defects, and group them into segments of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.llm.documents import (
    HOT_KEY_ROW_THRESHOLD,
    TEXT_SQL,
    join_balanced,
    null_safe_key,
    add_exclusive_prefix_sum,
)
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.sources.workspace import materialize

SEGMENT_BYTES = 4 << 20
# Fixed overhead added to each turn's size, which also bounds the number of turns in a segment.
TURN_OVERHEAD_BYTES = 4 << 10

_SORT_COLUMNS = ("turn", "role", "text")
_TURN_SIZE_EXPR = (
    f"bigint(octet_length(text) + octet_length(role)) + {TURN_OVERHEAD_BYTES}"
)
_LAST_CHARACTER_EXPR = (
    f"right(rtrim({literal(' ' + ''.join(map(chr, range(9, 14))))}, text), 1)"
)
_DEFECT_EXPR = f"""CASE WHEN {_LAST_CHARACTER_EXPR} = '' THEN 'blank' WHEN seen THEN 'duplicate'
    WHEN {_LAST_CHARACTER_EXPR} NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""


def segment_conversations(
    turns: DataFrame, segment_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the conversations that fit in one segment, and the segments of longer ones (None if there are none).

    Both have ``conv_id``, a non-null ``key`` derived from it, and ``turns`` annotated with their ``fault``. Rows of
    long conversations also have a ``segment`` number, increasing from 0, and ``is_last``. A long conversation is
    never collected in a single task.
    """
    rows = turns.selectExpr(
        f"{null_safe_key('string(conv_id)')} AS key",
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        f"{TEXT_SQL} AS text",
    )
    conversation_sizes = rows.groupBy("key").agg(
        *to_aliased_columns(total=f"sum({_TURN_SIZE_EXPR})")
    )
    long_conversations = materialize(
        conversation_sizes.filter(f"total > {segment_bytes}")
    )
    if long_conversations.isEmpty():
        return _group_short_conversations(rows), None
    hot_keys = find_hot_keys(rows, "key", HOT_KEY_ROW_THRESHOLD)
    # Duplicate rows differ only in this id. Materializing it keeps their partitioning deterministic on task retries.
    indexed_df = materialize(
        rows.selectExpr("*", "monotonically_increasing_id() AS number")
    )
    joined_df = salted_join(
        indexed_df, long_conversations, ["key"], hot_keys, "number", "left"
    )
    return _group_short_conversations(
        joined_df.filter("total IS NULL")
    ), _split_long_conversations(joined_df.filter("total IS NOT NULL"), segment_bytes)


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    is_duplicate_expr = (
        "row_number() OVER (PARTITION BY key, role, text ORDER BY turn) > 1 AS seen"
    )
    return (
        rows.repartition("key")
        .selectExpr("*", is_duplicate_expr)
        .groupBy("key", "conv_id")
        .agg(*to_aliased_columns(turns=_sorted_turns_expr()))
    )


def _split_long_conversations(rows: DataFrame, segment_bytes: int) -> DataFrame:
    offsets_df = add_exclusive_prefix_sum(
        rows, ["key", *_SORT_COLUMNS, "number"], _TURN_SIZE_EXPR, "place"
    )
    hashed_df = materialize(
        offsets_df.selectExpr(
            "*", "sha2(to_json(array(key, role, text)), 256) AS content"
        )
    )
    first_occurrences = hashed_df.groupBy("key", "content").agg(
        *to_aliased_columns(first_place="min(place)")
    )
    conversation_starts = hashed_df.groupBy("key").agg(
        *to_aliased_columns(origin="min(place)")
    )
    lookup_df = join_balanced(
        materialize(first_occurrences), conversation_starts, ["key"], "content"
    ).drop("key")
    return materialize(
        join_balanced(hashed_df, lookup_df, ["content"], "place")
        .selectExpr(
            "*",
            "place > first_place AS seen",
            f"(place - origin) div {segment_bytes} AS segment",
        )
        .groupBy("key", "conv_id", "segment")
        .agg(
            *to_aliased_columns(
                turns=_sorted_turns_expr(),
                is_last=f"bool_or(place - origin + {_TURN_SIZE_EXPR} = total)",
            )
        )
    )


def _sorted_turns_expr() -> str:
    """Return SQL that collects turns into a sorted array. Among identical rows, the one not flagged ``seen`` is first."""
    return f"sort_array(collect_list(struct({', '.join(_SORT_COLUMNS)}, seen, {_DEFECT_EXPR})))"
