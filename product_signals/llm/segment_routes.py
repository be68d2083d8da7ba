"""Combine the per-segment parses of a long conversation into its minimum-cost overall parse.

Each segment stores its best edit path between every pair of parser states. Adjacent segments are merged into groups by
tree aggregation until one group remains. Its path from the start state to the accepting state is then propagated back
down to select the path for every segment.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm.role_parser import (
    ACCEPTED,
    STABLE_STATES,
    START,
    EditCosts,
    ways,
)
from product_signals.sources.workspace import materialize

SEGMENTS_PER_GROUP = 256

# Paths are sorted by audit string, so a path's list index can replace its audit string as the tie-breaker.
# ``stops`` holds the parser states before, between and after the members of a group.
_STATE_TYPE = pa.int32()
_EDIT_PATHS_TYPE = pa.list_(
    pa.struct(
        {
            "entry": _STATE_TYPE,
            "exit": _STATE_TYPE,
            "cost": pa.int64(),
            "stops": pa.list_(_STATE_TYPE),
        }
    )
)


def resolve_segment_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return the ``entry`` and ``exit`` parser states for each ``key`` and ``segment``, given its ``tokens``."""

    def find_edit_paths(tokens: str) -> list[tuple]:
        paths = (path for entry in STABLE_STATES for path in ways(tokens, entry, costs))
        return [
            (path.entry, path.exit, path.cost, None)
            for path in sorted(paths, key=lambda path: path.audit)
        ]

    def parse_segments(tokens: pa.Array) -> pa.Array:
        return pa.array(map(find_edit_paths, tokens.to_pylist()), _EDIT_PATHS_TYPE)

    return _resolve_states(
        segments.withColumn(
            "ways",
            F.arrow_udf(parse_segments, from_arrow_type(_EDIT_PATHS_TYPE))("tokens"),
        )
    )


def _resolve_states(segments: DataFrame) -> DataFrame:
    def compose_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            (_compose_paths(group.as_py()) for group in groups), _EDIT_PATHS_TYPE
        )

    path_costs_expr = (
        "transform(ways, way -> struct(way.entry, way.exit, way.cost)) AS ways"
    )
    groups = materialize(
        segments.groupBy(
            "key", *to_aliased_columns(group=f"segment div {SEGMENTS_PER_GROUP}")
        )
        .agg(
            *to_aliased_columns(
                parts=f"sort_array(collect_list(struct(segment, {path_costs_expr})))"
            )
        )
        .select(
            "key",
            "group",
            "parts.segment",
            F.arrow_udf(compose_groups, from_arrow_type(_EDIT_PATHS_TYPE))(
                "parts.ways"
            ),
        )
        .toDF("key", "segment", "members", "ways")
    )
    if groups.where("segment > 0").isEmpty():
        resolved_groups = groups.selectExpr(
            "*", f"{START} AS entry", f"{ACCEPTED} AS exit"
        )
    else:
        resolved_groups = groups.join(_resolve_states(groups), ["key", "segment"])
    boundary_states_expr = (
        "filter(ways, way -> way.entry = entry AND way.exit = exit)[0].stops AS stops"
    )
    member_states_expr = "transform(members, (segment, at) -> struct(segment, stops[at] AS entry, stops[at + 1] AS exit))"
    return resolved_groups.selectExpr(
        "key", "members", boundary_states_expr
    ).selectExpr("key", f"inline({member_states_expr})")


def _compose_paths(paths_by_segment: Sequence[Sequence[dict]]) -> list[tuple]:
    """Return the best paths through consecutive segments per entry and exit, by cost then audit as in the parser."""
    best_paths = {(state, state): (0, (), (state,)) for state in STABLE_STATES}
    for segment_paths in paths_by_segment:
        extended_paths = [
            (cost + path["cost"], (*ranks, rank), (*states, path["exit"]))
            for cost, ranks, states in best_paths.values()
            for rank, path in enumerate(segment_paths)
            if path["entry"] == states[-1]
        ]
        best_paths = {
            (states[0], states[-1]): (cost, ranks, states)
            for cost, ranks, states in sorted(extended_paths, reverse=True)
        }
    return [
        (states[0], states[-1], cost, states)
        for cost, _, states in sorted(best_paths.values(), key=lambda path: path[1])
    ]
