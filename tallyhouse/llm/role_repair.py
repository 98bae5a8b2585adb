"""Minimum-cost repair of invalid chat role sequences using dynamic programming."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import inf
from typing import NamedTuple

# Initial state of the automaton. Every other state is the role of the previous message.
START = ""

_ALLOWED_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
# Role aliases commonly found in chat exports.
_ROLE_ALIASES = {
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}


class RepairAction(NamedTuple):
    """A repair for one turn: prepend any `inserted` empty messages and assign the turn `role`."""

    cost: float
    role: str
    inserted: tuple[str, ...] = ()
    merged: bool = False
    relabelled: bool = False


# Maps each state to its candidate actions. An action's `role` is the next state.
Step = Mapping[str, Sequence[RepairAction]]


def viterbi_forward(
    initial_state: str, steps: Sequence[Step]
) -> tuple[dict[str, float], list[dict]]:
    """Return the minimum cost of each reachable final state and the backpointers for each step.

    Ties are broken in favour of the actions listed first.
    """
    costs, backpointers = {initial_state: 0.0}, []
    for step in steps:
        next_costs, predecessors = {}, {}
        for state, path_cost in costs.items():
            for action in step[state]:
                if path_cost + action.cost < next_costs.get(action.role, inf):
                    next_costs[action.role], predecessors[action.role] = (
                        path_cost + action.cost,
                        (state, action),
                    )
        costs = next_costs
        backpointers.append(predecessors)
    return costs, backpointers


def find_min_cost_path(
    initial_state: str, steps: Sequence[Step], exit_costs: Mapping[str, float]
) -> tuple[float, list[RepairAction]]:
    """Return the minimum total cost, including the exit cost, and the action for each step."""
    costs, backpointers = viterbi_forward(initial_state, steps)
    state = min(
        costs,
        key=lambda final_state: costs[final_state] + exit_costs.get(final_state, inf),
    )
    total_cost = costs[state] + exit_costs.get(state, inf)
    actions = []
    for predecessors in reversed(backpointers):
        state, action = predecessors[state]
        actions.append(action)
    return total_cost, actions[::-1]


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles and repair costs.

    Merging appends a turn to the previous message, relabelling changes its role, and insertion
    adds an empty message. Turns with an unknown role must be relabelled.
    """

    followers: Mapping[str, Sequence[str]] = field(
        default_factory=_ALLOWED_TRANSITIONS.copy
    )
    aliases: Mapping[str, str] = field(default_factory=_ROLE_ALIASES.copy)
    last_roles: Sequence[str] = ("assistant",)
    merge_cost: float = 3
    insert_cost: float = 4
    relabel_cost: float = 5

    def _insertions(self, state: str) -> dict[str, tuple[str, ...]]:
        """Map each role reachable from `state` to the shortest sequence of intermediate roles."""
        insertions, queue = {}, [(state, ())]
        for current_role, path in queue:
            for role in self.followers[current_role]:
                if role not in insertions:
                    insertions[role] = path
                    queue.append((role, (*path, role)))
        return insertions

    def _moves(self, state: str, input_role: str | None) -> list[RepairAction]:
        actions = [
            RepairAction(self.insert_cost * len(inserted), role, inserted)
            for role, inserted in self._insertions(state).items()
        ]
        if state != START:
            actions.append(RepairAction(self.merge_cost, state, merged=True))
        relabelled = [
            action._replace(cost=action.cost + self.relabel_cost, relabelled=True)
            for action in actions
            if action.role != input_role
        ]
        return [action for action in actions if action.role == input_role] + relabelled

    @cached_property
    def _steps(self) -> dict[str | None, Step]:
        roles = [None, *filter(None, self.followers)]
        return {
            role: {state: self._moves(state, role) for state in self.followers}
            for role in roles
        }

    def step(self, role: str | None) -> Step:
        """Return a turn's candidate actions, ignoring case and surrounding whitespace in `role`."""
        name = (role or "").strip().lower()
        return self._steps.get(self.aliases.get(name, name), self._steps[None])

    @cached_property
    def endings(self) -> dict[str, tuple[str, ...]]:
        """Map each state that can reach a valid final role to the empty messages needed to do so."""
        endings = {}
        for state in self.followers:
            insertions = self._insertions(state)
            paths = [
                (*insertions[role], role)
                for role in self.last_roles
                if role in insertions
            ]
            if paths := [()] if state in self.last_roles else paths:
                endings[state] = min(paths, key=len)
        return endings

    @cached_property
    def ending_costs(self) -> dict[str, float]:
        """Map each state in `endings` to the cost of inserting its closing messages."""
        return {
            state: self.insert_cost * len(roles)
            for state, roles in self.endings.items()
        }
