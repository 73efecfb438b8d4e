"""State machine for valid conversation role sequences, with minimum-cost repair.

A state is the role of the last emitted turn. Each input turn maps to a matrix of state transition
costs, and a sequence of turns maps to the min-plus product of those matrices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ROLES = ["start", "system", "user", "assistant", "tool"]
START, SYSTEM, USER, ASSISTANT, TOOL = range(len(ROLES))
# The roles that may follow each state. A conversation must end with an assistant turn.
ALLOWED_TRANSITIONS = {
    START: [SYSTEM, USER],
    SYSTEM: [USER],
    USER: [ASSISTANT],
    ASSISTANT: [USER, TOOL],
    TOOL: [ASSISTANT],
}


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous one, inserting an empty turn and relabelling."""

    merge: float = 2.0
    insert: float = 3.0
    relabel: float = 6.0


def find_filler_turns(state: int, role: int) -> list[int] | None:
    """Return the fewest empty turns needed between `state` and `role`, or None if unreachable."""
    paths = [[state]]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            [*path, next_role]
            for next_role in ALLOWED_TRANSITIONS[path[-1]]
            if next_role not in path
        ]
    return None


def find_closing_turns(state: int) -> list[int]:
    return (
        [] if state == ASSISTANT else [*find_filler_turns(state, ASSISTANT), ASSISTANT]
    )


class RepairAutomaton:
    """Weighted automaton where `steps[r, s, t]` is the cost of going from state s to t on role r.

    A self-transition merges the turn. A turn of unknown role has r = START and must be relabelled.
    """

    def __init__(self, costs: RepairCosts):
        states = range(len(ROLES))
        transition_costs = np.full((len(ROLES), len(ROLES)), np.inf)
        for state in states:
            for role in states[1:]:
                if role == state:
                    transition_costs[state, role] = costs.merge
                elif (filler_turns := find_filler_turns(state, role)) is not None:
                    transition_costs[state, role] = costs.insert * len(filler_turns)
        self.steps = (
            transition_costs + costs.relabel * (1 - np.eye(len(ROLES)))[:, None, :]
        )
        self.endings = np.array(
            [costs.insert * len(find_closing_turns(state)) for state in states]
        )

    def cheapest_states(
        self, matrices: Sequence[np.ndarray], start_state: int, end_state: int | None
    ) -> list[int]:
        """Return a minimum-cost path: `start_state`, followed by the state after each matrix.

        The path ends in `end_state`. If that is None, it may end in any state and includes the cost
        of closing the conversation. Ties go to the role listed first in `ROLES`.
        """
        is_end_state = np.arange(len(ROLES)) == end_state
        remaining_costs = (
            self.endings if end_state is None else np.where(is_end_state, 0, np.inf)
        )
        best_transitions = []
        for matrix in reversed(matrices):
            path_costs = matrix + remaining_costs
            best_transitions.append(path_costs.argmin(axis=1))
            remaining_costs = path_costs.min(axis=1)
        states = [start_state]
        for next_states in reversed(best_transitions):
            states.append(int(next_states[states[-1]]))
        return states


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the min-plus product of `matrices`: the minimum path cost for each pair of states."""
    product = matrices[0]
    for matrix in matrices[1:]:
        product = (product[:, :, None] + matrix).min(axis=1)
    return product
