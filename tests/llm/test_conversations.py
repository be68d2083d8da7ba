"""Test conversation repair against a search-based reference implementation. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest

from product_signals.llm.conversations import repair_conversations, repair_report
from product_signals.llm.role_parser import END, START, EditCosts, ways
from product_signals.llm.turn_segments import (
    SEGMENT_BYTES,
    TURN_OVERHEAD_BYTES,
    segment_conversations,
)
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.llm.plain_repair import (
    group_by_conversation,
    find_min_cost_repair,
    build_repair_report,
)
from tests.support import assert_rows_equal, frame, session_settings, to_tuples


def make_turns_df(spark, rows):
    turns_df = frame(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return with_conflicting_columns(turns_df).repartition(3)


def make_edge_case_turns():
    rng = random.Random(4)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "agent",
        "User",
        "tool",
        "",
        " ",
        None,
    ]
    texts = [
        "Same.",
        "Same.",
        "cut off",
        "Spaced?\t\x0b\n",
        "No-break. ",
        "é😀!",
        "",
        " \r\n",
        None,
    ]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 2 * turn, 1, None]),
            rng.choice(roles),
            rng.choice([text, f"Nr {turn}."]),
        )
        for conv_id in [None, *range(150)]
        for turn, text in enumerate(
            rng.choices(texts, k=rng.choice([1, 2, 3, 5, 8, 30]))
        )
    ]
    extreme_rows = [
        (-1, -(2**63), "user", generate_text(1, 40_000)),
        (-1, 2**63 - 1, "user", generate_text(1, 40_000)),
    ]
    return (
        rows + rng.sample(rows, 60) + extreme_rows + [(-2, None, "user", "Again.")] * 9
    )


def test_parser_matches_reference_cost_and_tie_break_for_all_short_sequences():
    for tokens in (
        tokens for length in range(6) for tokens in product("suaoxUA", repeat=length)
    ):
        turns = [
            (n, token.lower(), "" if token == "x" else f"{n}{'.' * token.islower()}")
            for n, token in enumerate(tokens)
        ]
        (repair,) = ways("".join(tokens) + END, START, EditCosts())
        assert (repair.cost, repair.audit) == find_min_cost_repair(turns)[:2], tokens


@pytest.mark.parametrize(
    ("tokens", "costs", "cost", "audit"),
    [
        ("sua", EditCosts(), 0, "KKK"),
        ("su", EditCosts(), 2, "RR"),
        ("uau", EditCosts(), 2, "KKD"),
        ("uuaua", EditCosts(), 2, "DKKKK"),
        ("uA", EditCosts(), 4, "DD"),
        ("uxu", EditCosts(rerole=9, delete=9, insert=1), 11, "KDIKI"),
        ("s", EditCosts(rerole=9, delete=9, insert=1), 2, "KII"),
    ],
)
def test_parser_matches_hand_computed_repairs(tokens, costs, cost, audit):
    assert [
        (repair.cost, repair.audit) for repair in ways(tokens + END, START, costs)
    ] == [(cost, audit)]


@pytest.mark.parametrize(
    "segment_bytes",
    [SEGMENT_BYTES, 3 * TURN_OVERHEAD_BYTES],
    ids=["whole", "in segments"],
)
def test_edge_case_turns_match_reference(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr("product_signals.llm.segment_routes.SEGMENTS_PER_GROUP", 4)
    turns_df = make_turns_df(spark, make_edge_case_turns())
    conversations = group_by_conversation(make_edge_case_turns())
    report = repair_report(turns_df, segment_bytes=segment_bytes)
    assert_rows_equal(
        report,
        [
            (conv_id, *build_repair_report(turns))
            for conv_id, turns in conversations.items()
        ],
    )
    repaired = sorted(
        to_tuples(repair_conversations(turns_df, segment_bytes=segment_bytes)),
        key=lambda row: row[1],
    )
    for conv_id, turns in conversations.items():
        assert (
            tuple(row[2:] for row in repaired if row[0] == conv_id)
            == find_min_cost_repair(turns)[2]
        )


def test_low_insert_cost_adds_empty_turns_including_at_segment_boundaries(spark):
    turns_df = make_turns_df(
        spark,
        [(1, 0, "assistant", "Hi."), (1, 1, "user", "One?"), (1, 2, "user", "Two?")],
    )
    repaired = repair_conversations(
        turns_df, EditCosts(rerole=9, delete=9, insert=1), TURN_OVERHEAD_BYTES
    ).orderBy("position")
    assert [row[2:] for row in to_tuples(repaired)] == [
        (None, "user", "", "I"),
        (0, "assistant", "Hi.", "K"),
        (1, "user", "One?", "K"),
        (None, "assistant", "", "I"),
        (2, "user", "Two?", "K"),
        (None, "assistant", "", "I"),
    ]


def test_segment_size_is_bounded_for_skewed_conversation(spark):
    rows = [(1, None, "user", "The same.")] * 20_000 + [
        (2, turn, "user", f"{turn}.") for turn in range(3)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unsplit_sizes, split_sizes = (
            to_tuples(df.selectExpr("size(turns)"))
            for df in segment_conversations(make_turns_df(spark, rows), SEGMENT_BYTES)
        )
    assert (
        unsplit_sizes == [(3,)]
        and sum(size for (size,) in split_sizes) == 20_000
        and max(split_sizes) <= (1_024,)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        repair_report(make_turns_df(spark, [])).collect()
        == repair_conversations(make_turns_df(spark, [])).collect()
        == []
    )
