"""State machine for valid chat turn order, and minimum-cost repair of conversations against it.

A valid conversation has an optional system turn followed by pairs of user and assistant turns. The
state is the role of the current turn. A sequence of turns has a small matrix of state-to-state
transition costs. These matrices compose by min-plus products, so a conversation of any length can
be split into parts and still be solved exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# The start state doubles as the sentinel for a missing or unrecognized role.
UNKNOWN = START
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
FINAL_STATE = ASSISTANT


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit type. Merging turns of different roles also incurs the relabel cost."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0


class Edit(NamedTuple):
    """The edit applied to one turn for a given state transition."""

    cost: float
    merged: bool
    inserted: tuple[int, ...]


def find_filler_turns(state: int, role: int) -> tuple[int, ...] | None:
    """Return the fewest empty turns needed before ``role``, or None if it is unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, successor)
            for successor in ALLOWED_TRANSITIONS[path[-1]]
            if successor not in path
        ]
    return None


def find_closing_turns(state: int) -> tuple[int, ...]:
    """Return the empty turns needed to reach the final state."""
    return (
        ()
        if state == FINAL_STATE
        else (*find_filler_turns(state, FINAL_STATE), FINAL_STATE)
    )


def find_min_cost_edit(costs: RepairCosts, role: int, state: int, target: int) -> Edit:
    """Return the minimum-cost edit from ``state`` to ``target``; on a tie, prefer not to merge."""
    relabel_cost = costs.relabel * (role != target)
    filler_turns = find_filler_turns(state, target)
    edits = [Edit(np.inf, False, ())]
    if filler_turns is not None:
        edits.append(
            Edit(relabel_cost + costs.insert * len(filler_turns), False, filler_turns)
        )
    if state == target != START:
        edits.append(Edit(relabel_cost + costs.merge, True, ()))
    return min(edits)


class ChatRepairer:
    """Finds minimum-cost repairs by dynamic programming over the state machine."""

    def __init__(self, costs: RepairCosts):
        self.edits = [
            [
                [find_min_cost_edit(costs, role, state, target) for target in STATES]
                for state in STATES
            ]
            for role in STATES
        ]
        self.turn_costs = np.array(
            [[[e.cost for e in row] for row in m] for m in self.edits]
        )
        self.closing_costs = np.array(
            [costs.insert * len(find_closing_turns(s)) for s in STATES]
        )

    @staticmethod
    def combined(step_costs: Sequence[np.ndarray]) -> np.ndarray:
        """Return the min-plus product of the cost matrices of consecutive steps."""
        return reduce(lambda a, b: (a[:, :, None] + b).min(axis=1), step_costs)

    def cheapest_states(
        self, step_costs: np.ndarray, entry_state: int, exit_state: int | None
    ) -> list[int]:
        """Return the minimum-cost (Viterbi) path: the state before each step and after the last.

        An ``exit_state`` of None marks the end of the conversation, so closing costs apply. Ties
        are broken by the lower state at the last position where the paths differ.
        """
        path_costs = [np.where(np.array(STATES) == entry_state, 0, np.inf)]
        for matrix in step_costs:
            path_costs.append((path_costs[-1][:, None] + matrix).min(axis=0))
        final_costs = path_costs.pop() + self.closing_costs
        states = [int(final_costs.argmin()) if exit_state is None else exit_state]
        for matrix in step_costs[::-1]:
            states.append(int((path_costs.pop() + matrix[:, states[-1]]).argmin()))
        return states[::-1]
