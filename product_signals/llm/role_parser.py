"""Find the minimum-cost edits that make a role sequence a valid conversation, by GLR parsing (Tomita, 1985).

    conversation := END | dialogue END
    dialogue     := exchange | SYSTEM exchange | dialogue exchange
    exchange     := USER ASSISTANT

Each turn can be kept, assigned another role or deleted, and turns can be inserted before it. Each choice forks the
parse stack, and the forks share all nodes below their heads. In this grammar a head's state alone determines what can
follow, so heads with the same state are merged, keeping the lowest by cost and then audit string. At most four heads
are active at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
# OTHER is any unrecognised role, WASTE is a turn that must be deleted, and END follows the last turn.
SYSTEM, USER, ASSISTANT, OTHER, WASTE, END = "suaox$"

(
    START,
    PROMPTED,
    ASKED,
    DIALOGUE,
    ACCEPTED,
    _ANSWERED,
    _FIRST_EXCHANGE,
    _FURTHER_EXCHANGE,
) = range(8)
# States that a stack head can be in between two turns.
STABLE_STATES = (START, PROMPTED, ASKED, DIALOGUE)

_TRANSITIONS = {
    START: {
        SYSTEM: PROMPTED,
        USER: ASKED,
        END: ACCEPTED,
        "exchange": _FIRST_EXCHANGE,
        "dialogue": DIALOGUE,
    },
    PROMPTED: {USER: ASKED, "exchange": _FURTHER_EXCHANGE},
    ASKED: {ASSISTANT: _ANSWERED},
    DIALOGUE: {USER: ASKED, END: ACCEPTED, "exchange": _FURTHER_EXCHANGE},
}
# Maps each state that completes a rule to the nonterminal it produces and the number of nodes to pop.
_REDUCTIONS = {
    _ANSWERED: ("exchange", 2),
    _FIRST_EXCHANGE: ("dialogue", 1),
    _FURTHER_EXCHANGE: ("dialogue", 2),
}


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated turn. Keeping a turn otherwise costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class EditPath(NamedTuple):
    """The minimum-cost edit sequence between two states. ``roles`` holds the resulting symbol of each edit."""

    entry: int
    exit: int
    cost: int
    audit: str
    roles: str


class _StackNode(NamedTuple):
    state: int
    below: _StackNode | None = None


class _StackHead(NamedTuple):
    cost: int
    audit: str
    roles: str
    node: _StackNode


@lru_cache(maxsize=4096)
def ways(tokens: str, entry: int, costs: EditCosts) -> tuple[EditPath, ...]:
    """Return the minimum-cost edit path to each reachable state. Upper-case tokens mark truncated turns.

    Turns are inserted only before a token, so the paths for consecutive runs of tokens can be concatenated.
    """
    root = _StackNode(START)
    heads = [_StackHead(0, "", "", root if entry == START else _StackNode(entry, root))]
    for token in tokens:
        # A third insertion would only revisit a state that is already reachable at a lower cost.
        for _ in range(2):
            inserted = (
                new_head
                for head in heads
                for new_head in _shift_and_reduce(
                    head, USER + ASSISTANT, INSERT, costs.insert
                )
            )
            heads = _merge_heads([*heads, *inserted])
        heads = _merge_heads(
            new_head for head in heads for new_head in _expand_head(head, token, costs)
        )
    return tuple(
        EditPath(entry, head.node.state, head.cost, head.audit, head.roles)
        for head in heads
    )


def _expand_head(
    head: _StackHead, token: str, costs: EditCosts
) -> Iterator[_StackHead]:
    if token == END:
        yield from _shift_and_reduce(head, END, "", 0)
        return
    yield _StackHead(
        head.cost + costs.delete, head.audit + DELETE, head.roles + WASTE, head.node
    )
    if token != WASTE:
        penalty = costs.truncated if token.isupper() else 0
        yield from _shift_and_reduce(head, token.lower(), KEEP, penalty)
        yield from _shift_and_reduce(
            head, USER + ASSISTANT, REROLE, penalty + costs.rerole
        )


def _shift_and_reduce(
    head: _StackHead, symbols: str, edit: str, cost: int
) -> Iterator[_StackHead]:
    """Yield a new head for each symbol that the grammar allows in this state, with all reductions applied."""
    for symbol in symbols:
        if symbol in _TRANSITIONS[head.node.state]:
            node = _StackNode(_TRANSITIONS[head.node.state][symbol], head.node)
            while node.state in _REDUCTIONS:
                nonterminal, pop_count = _REDUCTIONS[node.state]
                for _ in range(pop_count):
                    node = node.below
                node = _StackNode(_TRANSITIONS[node.state][nonterminal], node)
            yield _StackHead(
                head.cost + cost, head.audit + edit, head.roles + symbol, node
            )


def _merge_heads(heads: Iterable[_StackHead]) -> list[_StackHead]:
    best_by_state: dict[int, _StackHead] = {}
    for head in sorted(heads, key=lambda head: (head.cost, head.audit)):
        best_by_state.setdefault(head.node.state, head)
    return list(best_by_state.values())
