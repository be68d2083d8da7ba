"""Parser-free reference for conversation repair: uniform-cost search over edit scripts, validated with a regex."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

from tests.llm.corpora import nulls_first

ROLES = ("user", "assistant")


def find_violations(turns):
    for index, (_, role, text) in enumerate(turns):
        if not (stripped := text.strip(" \t\n\x0b\x0c\r")):
            yield "blank"
        elif (role, text) in (previous[1:] for previous in turns[:index]):
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"


def find_min_cost_repair(turns):
    """Return the cost, audit string and repaired turns. Each (turn index, last role) state is expanded only once."""
    violations = list(find_violations(turns))
    heap = [(0, "", "", 0, ())]
    visited = set()
    while True:
        cost, audit, role_codes, index, repaired = heapq.heappop(heap)
        if (index, role_codes[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((index, role_codes[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, repaired
        edits = [(5, 0, (None, role, "", "I")) for role in ROLES]
        if index < len(turns):
            heapq.heappush(
                heap, (cost + 2, audit + "D", role_codes, index + 1, repaired)
            )
            turn, role, text = turns[index]
            if violations[index] in (None, "truncated"):
                penalty = 5 if violations[index] else 0
                edits += [
                    (penalty, 1, (turn, role, text, "K")),
                    *((penalty + 1, 1, (turn, r, text, "R")) for r in ROLES),
                ]
        for edit_cost, step, row in edits:
            next_role_codes = role_codes + (row[1][:1] or "?")
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + row[3],
                    next_role_codes,
                    index + step,
                    (*repaired, row),
                ),
            )


def group_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda row: (nulls_first(row[0]), *row[1:]))
        for conv_id, turns in grouped.items()
    }


def build_repair_report(turns):
    violations = list(find_violations(turns))
    turn_numbers = {turn for turn, *_ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for _, role, text, _ in repaired).encode()
    ).hexdigest()
    violation_counts = map(violations.count, ("blank", "duplicate", "truncated"))
    return (
        gaps if gaps < 2**63 else None,
        *violation_counts,
        invalid_transitions,
        cost,
        audit,
        digest,
    )
