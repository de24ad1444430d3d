"""Minimum-cost repair of conversation roles, using the Viterbi algorithm over a state machine.

A valid conversation has an optional system message, then alternates user and assistant, and ends with the
assistant. The state is the role of the last message. A turn is represented by a transition cost matrix, as is any
sequence of turns, so segments of a long conversation can be solved independently.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# Sentinel for a turn with an unrecognised role.
UNKNOWN = len(STATES)
# The roles that may follow each state.
_ALLOWED_NEXT_ROLES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

Matrix = Sequence[Sequence[float]]


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. By default, relabelling a turn is the most expensive."""

    merge: int = 1
    insertion: int = 2
    relabel: int = 4


class Transition(NamedTuple):
    """A state transition: the turn is ``merged`` into the previous message or follows ``inserted`` empty messages."""

    cost: float
    merged: bool = False
    inserted: tuple[int, ...] = ()


class RoleRepair:
    """The role state machine, with transitions weighted by repair cost."""

    def __init__(self, costs: RepairCosts = RepairCosts()):
        self.moves = [
            [_min_cost_transition(source, target, costs) for target in STATES]
            for source in STATES
        ]
        # The empty messages needed to complete a conversation from each state.
        self.endings = [
            (
                ()
                if state == ASSISTANT
                else (*_roles_to_insert(state, ASSISTANT), ASSISTANT)
            )
            for state in STATES
        ]
        self.ending_costs = [costs.insertion * len(ending) for ending in self.endings]
        self.turn_costs = [
            [
                [
                    move.cost + costs.relabel * (target != role)
                    for target, move in enumerate(row)
                ]
                for row in self.moves
            ]
            for role in range(UNKNOWN + 1)
        ]

    def cheapest_states(
        self, steps: Sequence[Matrix], start: int = START, end: int | None = None
    ) -> list[int]:
        """Return the minimum-cost state path through ``steps`` from ``start`` to ``end``, including both endpoints.

        If ``end`` is None, the conversation ends after these steps and its completion cost is included. Ties are
        broken in favour of lower-numbered states, working backwards from the last.
        """
        path_costs = [[0 if state == start else math.inf for state in STATES]]
        for step in steps:
            path_costs.append(_viterbi_step(path_costs[-1], step))
        states = [
            _min_cost_state(path_costs[-1], self.ending_costs) if end is None else end
        ]
        for step, prev_costs in zip(
            reversed(steps), reversed(path_costs[:-1]), strict=True
        ):
            states.append(
                _min_cost_state(prev_costs, [row[states[-1]] for row in step])
            )
        return states[::-1]


def chain(steps: Sequence[Matrix]) -> Matrix:
    """Compose the cost matrices in order using the (min, +) matrix product."""
    return reduce(
        lambda left, right: [_viterbi_step(row, right) for row in left], steps
    )


def _viterbi_step(path_costs: Sequence[float], step: Matrix) -> list[float]:
    return [
        min([path_costs[source] + step[source][target] for source in STATES])
        for target in STATES
    ]


def _min_cost_state(path_costs: Sequence[float], extra_costs: Sequence[float]) -> int:
    return min(STATES, key=lambda state: path_costs[state] + extra_costs[state])


def _min_cost_transition(source: int, target: int, costs: RepairCosts) -> Transition:
    candidates = (
        [Transition(costs.merge, merged=True)] if source == target != START else []
    )
    if (inserted := _roles_to_insert(source, target)) is not None:
        candidates.append(
            Transition(costs.insertion * len(inserted), inserted=inserted)
        )
    return min(candidates, default=Transition(math.inf))


def _roles_to_insert(source: int, target: int) -> tuple[int, ...] | None:
    """Return the fewest roles to insert between ``source`` and ``target``, or None if ``target`` is unreachable."""
    paths = [(source,)]
    for path in paths:
        if target in _ALLOWED_NEXT_ROLES[path[-1]]:
            return path[1:]
        paths += [
            (*path, role) for role in _ALLOWED_NEXT_ROLES[path[-1]] if role not in path
        ]
    return None
