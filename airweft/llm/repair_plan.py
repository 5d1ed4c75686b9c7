"""Find the minimum-cost edits that turn a string of role symbols into a valid conversation.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
This is a four-state automaton in which consuming one turn is a transition cost matrix. The matrices
multiply in the min-plus semiring, so a run of n identical turns takes log n products.

A symbol is the role's initial (``s``, ``u`` or ``a``), or ``o`` for any other role. It is uppercase
if the turn is truncated, and ``x`` if the turn must be deleted.
"""

from itertools import groupby
from typing import NamedTuple

import numpy as np

KEEP_COST = 0
REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATED_COST = 5

# A state is the role of the last turn. Each state can be followed by either user or assistant, never both.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_STATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Cost of inserting the turns needed to complete a conversation that ends in each state.
TERMINAL_COSTS = (0.0, 2.0 * INSERT_COST, 1.0 * INSERT_COST, 0.0)
MIN_PLUS_IDENTITY = np.where(np.eye(len(STATES)), 0, np.inf)


class Edit(NamedTuple):
    """An edit operation: its one-letter code, resulting state and cost."""

    edit: str
    state: int
    cost: int


class RepairPlan(NamedTuple):
    """The ordered edits, with the source index and new role (if any) of each output turn."""

    audit: str
    cost: int
    sources: list[int | None]
    roles: list[str | None]
    state: int


def times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the min-plus product of a matrix with a matrix or vector."""
    return (left + right.T[..., None, :]).min(axis=-1).T


class RepairPlanner:
    """Plans repairs, caching the powers of each symbol's transition matrix across calls."""

    def __init__(self):
        self._powers: dict[str, list[np.ndarray]] = {}

    def advance(self, symbol: str, count: int, costs: np.ndarray) -> np.ndarray:
        """Return the per-state costs before ``count`` identical turns, given the costs after them."""
        powers = self._powers.setdefault(symbol, [])
        for bit in range(count.bit_length()):
            if bit == len(powers):
                powers.append(
                    times(powers[-1], powers[-1])
                    if powers
                    else _transition_matrix(symbol)
                )
            if count >> bit & 1:
                costs = times(powers[bit], costs)
        return costs

    def crossing(self, symbols: str) -> np.ndarray:
        """Return the minimum cost of consuming these turns for every start and end state."""
        costs = MIN_PLUS_IDENTITY
        for symbol, count in reversed(_run_length_encode(symbols)):
            costs = self.advance(symbol, count, costs)
        return costs

    def plan(
        self,
        symbols: str,
        state: int = START,
        later_costs=TERMINAL_COSTS,
        is_last: bool = True,
    ) -> RepairPlan:
        """Return the minimum-cost plan from ``state``, breaking ties lexicographically by edit code.

        ``later_costs`` is the cost of the rest of the conversation from each state.
        """
        runs = _run_length_encode(symbols)
        costs = [np.array(later_costs)]
        for symbol, count in reversed(runs):
            costs.append(self.advance(symbol, count, costs[-1]))
        edits, costs_before = [], costs.pop()
        for (symbol, count), costs_after_run in zip(runs, reversed(costs)):
            for remaining in reversed(range(count)):
                costs_after = self.advance(symbol, remaining, costs_after_run)
                edits += _first_optimal_edits(symbol, state, costs_before, costs_after)
                state, costs_before = edits[-1].state, costs_after
        while is_last and TERMINAL_COSTS[state]:
            edits.append(_insertion_edit(state))
            state = edits[-1].state
        return _build_plan(edits, state)


def _run_length_encode(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(run))) for symbol, run in groupby(symbols)]


def _insertion_edit(state: int) -> Edit:
    return Edit("I", NEXT_STATE[state], INSERT_COST)


def _consuming_edits(symbol: str, state: int) -> list[Edit]:
    """Return the edits that consume one input turn."""
    edits = [Edit("D", state, DELETE_COST)]
    if symbol != "x":
        next_state = NEXT_STATE[state]
        penalty = TRUNCATED_COST * symbol.isupper()
        edits.append(Edit("R", next_state, REROLE_COST + penalty))
        if symbol.lower() == ROLES[next_state][0]:
            edits.append(Edit("K", next_state, KEEP_COST + penalty))
        elif symbol.lower() == "s" and state == START:
            edits.append(Edit("K", SYSTEM, KEEP_COST + penalty))
    return edits


def _transition_matrix(symbol: str) -> np.ndarray:
    """Return the costs of consuming one turn after up to two insertions; a third is never optimal."""
    insert_costs = MIN_PLUS_IDENTITY.copy()
    consume_costs = np.full_like(MIN_PLUS_IDENTITY, np.inf)
    for state in STATES:
        insert_costs[state, NEXT_STATE[state]] = INSERT_COST
        for edit in _consuming_edits(symbol, state):
            consume_costs[state, edit.state] = min(
                consume_costs[state, edit.state], edit.cost
            )
    return times(insert_costs, times(insert_costs, consume_costs))


def _first_optimal_edits(
    symbol: str, state: int, costs_before: np.ndarray, costs_after: np.ndarray
) -> list[Edit]:
    """Return any insertions plus the edit for one turn, given the per-state costs before and after it."""
    edit = min(
        edit
        for edit in (_insertion_edit(state), *_consuming_edits(symbol, state))
        if edit.cost + (costs_before if edit.edit == "I" else costs_after)[edit.state]
        == costs_before[state]
    )
    remaining_edits = (
        _first_optimal_edits(symbol, edit.state, costs_before, costs_after)
        if edit.edit == "I"
        else []
    )
    return [edit, *remaining_edits]


def _build_plan(edits: list[Edit], state: int) -> RepairPlan:
    sources, roles, source_index = [], [], 0
    for op, next_state, _ in edits:
        if op != "D":
            sources.append(None if op == "I" else source_index)
            roles.append(None if op == "K" else ROLES[next_state])
        source_index += op != "I"
    audit = "".join(edit.edit for edit in edits)
    cost = sum(edit.cost for edit in edits)
    return RepairPlan(audit, cost, sources, roles, state)
