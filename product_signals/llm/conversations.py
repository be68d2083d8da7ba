"""Repair conversation structure with minimum-cost edits and record an audit trail of every edit.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs. Roles are
identified by their first letter. Each turn has at most one fault, the first that applies: ``blank``; ``duplicate``
(same role and text as an earlier turn); or ``truncated`` (does not end a sentence). Blank and duplicate turns must be
deleted.

Only roles and faults are passed to the parser. A conversation too long for one task is parsed in segments, with the
same result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm import role_parser as parser
from product_signals.llm.role_parser import EditCosts
from product_signals.llm.segment_routes import resolve_segment_states
from product_signals.llm.turn_segments import SEGMENT_BYTES, segment_conversations
from product_signals.llm.workers import map_batches, ship_package
from product_signals.operators.frames import union_all

FAULT_TYPES = ("blank", "duplicate", "truncated")
# Allowed pairs of consecutive roles, identified by their first letters.
VALID_TRANSITIONS = ("su", "ua", "au")

_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_ROLE_NAMES = {parser.USER: "user", parser.ASSISTANT: "assistant"}
_STEP_TYPE = pa.struct({"edit": pa.string(), "source": pa.int32(), "role": pa.string()})
_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)

_ROLE_SYMBOLS = parser.SYSTEM, parser.USER, parser.ASSISTANT
_ROLE_SYMBOL_SQL = (
    f"IF(left(one.role, 1) IN {_ROLE_SYMBOLS}, left(one.role, 1), '{parser.OTHER}')"
)
_TOKENS_SQL = f"""array_join(transform(turns, one -> CASE WHEN one.fault IS NULL THEN {_ROLE_SYMBOL_SQL}
    WHEN one.fault = 'truncated' THEN upper({_ROLE_SYMBOL_SQL}) ELSE '{parser.WASTE}' END), '')
    || IF(is_last, '{parser.END}', '') AS tokens"""


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return the repaired turns: ``conv_id``, an increasing ``position``, ``turn``, ``role``, ``text`` and ``edit``.

    The input must have ``conv_id``, ``turn``, ``role`` and ``text``. ``edit`` is K (kept), R (role reassigned) or I
    (inserted, with a null ``turn`` and empty text). If the best repair deletes every turn, the conversation has no rows.

    Turns are ordered by turn number, nulls first, with ties broken by role and text. Null roles and texts are treated
    as empty, so a null text is blank. Repeated rows count as duplicates. Long texts are compared and kept in full. Rows
    with a null id form their own conversation. Other columns are ignored, and empty input returns an empty result.
    Only ``position`` depends on ``segment_bytes``.
    """
    return (
        union_all(_repair_segments(turns, costs, segment_bytes))
        .selectExpr("conv_id", "segment", "posexplode_outer(repaired) AS (place, one)")
        .where("place IS NOT NULL")
        .selectExpr("conv_id", "shiftleft(segment, 32) + place AS position", "one.*")
    )


def repair_report(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Summarize the faults and edits of ``repair_conversations`` per ``conv_id``, with the same edge-case handling.

    The report counts ``gaps`` in the turn numbers (null on 64-bit overflow), turns with each fault type and ``illegal``
    role transitions. ``audit`` lists the initial of each edit in order (Keep, Rerole, Delete, Insert); among repairs
    with the minimum ``cost``, the lexicographically smallest is chosen. ``repaired_sha256`` is the hash of the repaired
    ``role:text`` lines.

    The digest must be computed sequentially, so all repaired segments of a long conversation stream through one task.
    """
    unsplit_df, *split_dfs = map(
        _summarize_segments, _repair_segments(turns, costs, segment_bytes)
    )
    report = unsplit_df.selectExpr(
        "conv_id",
        *_COUNT_COLUMNS,
        "audit",
        "sha2(array_join(lines, '\\n'), 256) AS repaired_sha256",
    )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        segments = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_segments in groupby(
            segments, lambda segment: segment["conv_id"]
        ):
            yield [
                [value] for value in (conv_id, *_merge_segment_summaries(conv_segments))
            ]

    for segments in split_dfs:
        sorted_segments = segments.repartition("key").sortWithinPartitions(
            "key", "segment"
        )
        report = report.unionByName(
            map_batches(sorted_segments, merge_summaries, report.schema)
        )
    return report


def _repair_segments(
    turns: DataFrame, costs: EditCosts, segment_bytes: int
) -> list[DataFrame]:
    """Return per-segment ``turns`` and ``repaired`` turns: one DataFrame for unsplit conversations, one for any split."""
    if min(costs) < 0 or costs.insert < 1:
        raise ValueError(
            "no edit may have a negative cost, and an insertion must have a positive one"
        )
    ship_package(turns.sparkSession)

    def plan_repairs(
        tokens: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        rows = zip(
            tokens.to_pylist(), entry_states.to_pylist(), exit_states.to_pylist()
        )
        return pa.array([_plan_repair(*row, costs) for row in rows], _PLAN_TYPE)

    def apply_repairs(segments: DataFrame) -> DataFrame:
        source_sql = "get(turns, step.source)"
        repaired_sql = f"""transform(plan.steps, step -> struct({source_sql}.turn, coalesce(step.role, {source_sql}.role) AS role,
            coalesce({source_sql}.text, '') AS text, step.edit)) AS repaired"""
        planned_df = segments.withColumn(
            "plan",
            F.arrow_udf(plan_repairs, from_arrow_type(_PLAN_TYPE))(
                "tokens", "entry", "exit"
            ),
        )
        return planned_df.selectExpr(
            "key",
            "conv_id",
            "segment",
            "turns",
            "plan.cost",
            "plan.audit",
            repaired_sql,
        )

    unsplit_df, split_df = segment_conversations(turns, segment_bytes)
    boundary_exprs = (
        "0L AS segment",
        "true AS is_last",
        f"{parser.START} AS entry",
        f"{parser.ACCEPTED} AS exit",
    )
    segment_dfs = [
        unsplit_df.selectExpr("*", *boundary_exprs).selectExpr("*", _TOKENS_SQL)
    ]
    if split_df is not None:
        split_df = split_df.selectExpr("*", _TOKENS_SQL)
        segment_dfs.append(
            split_df.join(resolve_segment_states(split_df, costs), ["key", "segment"])
        )
    return [apply_repairs(segments) for segments in segment_dfs]


def _plan_repair(
    tokens: str, entry_state: int, exit_state: int, costs: EditCosts
) -> tuple:
    """Return the best path's cost and audit, and an (edit, source index, new role) step for each output turn."""
    (path,) = (
        path
        for path in parser.ways(tokens, entry_state, costs)
        if path.exit == exit_state
    )
    source_indices = accumulate(
        (edit != parser.INSERT for edit in path.audit), initial=0
    )
    steps = [
        (
            edit,
            None if edit == parser.INSERT else source_index,
            None if edit == parser.KEEP else _ROLE_NAMES[role],
        )
        for edit, source_index, role in zip(path.audit, source_indices, path.roles)
        if edit != parser.DELETE
    ]
    return path.cost, path.audit, steps


def _summarize_segments(segments: DataFrame) -> DataFrame:
    """Compute each segment's counts, its repaired ``lines`` and the boundary turns needed to merge adjacent segments."""
    turn_numbers_sql = "array_compact(turns.turn)"
    transitions_sql = "zip_with(turns.role, slice(turns.role, 2, size(turns)), (one, next) -> left(one, 1) || left(next, 1))"
    span_sql = (
        f"try_subtract(array_max({turn_numbers_sql}), array_min({turn_numbers_sql}))"
    )
    columns = {
        "gaps": f"IF(size({turn_numbers_sql}) = 0, 0L, {span_sql} - (size(array_distinct({turn_numbers_sql})) - 1))",
        **{
            fault: f"bigint(size(filter(turns.fault, fault -> fault = '{fault}')))"
            for fault in FAULT_TYPES
        },
        "illegal": f"bigint(size(filter({transitions_sql}, step -> step NOT IN {VALID_TRANSITIONS})))",
        "lines": "transform(repaired, one -> one.role || ':' || one.text)",
        "ends": "transform(array(turns[0], element_at(turns, -1)), one -> struct(one.turn, one.role))",
    }
    return segments.select(
        "key", "conv_id", "segment", "cost", "audit", *to_aliased_columns(**columns)
    )


def _merge_segment_summaries(segments: Iterable[dict]) -> tuple:
    """Merge the ordered segment summaries of one conversation into its report values."""
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    prev_turn = None
    for segment in segments:
        counts.update(
            {
                name: 2**63 if segment[name] is None else segment[name]
                for name in _COUNT_COLUMNS
            }
        )
        audits.append(segment["audit"])
        first_turn = segment["ends"][0]
        if prev_turn:
            counts["illegal"] += (
                prev_turn["role"][:1] + first_turn["role"][:1] not in VALID_TRANSITIONS
            )
            counts["gaps"] += (
                0
                if prev_turn["turn"] is None
                else max(first_turn["turn"] - prev_turn["turn"] - 1, 0)
            )
        for line in segment["lines"]:
            digest.update((separator + line).encode())
            separator = "\n"
        prev_turn = segment["ends"][1]
    return (
        *(counts[name] if counts[name] < 2**63 else None for name in _COUNT_COLUMNS),
        "".join(audits),
        digest.hexdigest(),
    )
