"""Minimum-cost repair of invalid chat role sequences, using dynamic programming.

The automaton's state is the role of the latest message. Each input turn is one transition: the turn
is kept as is, merged into the latest message, relabelled, or preceded by inserted empty messages.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

START_STATE = "start"
# The roles that may follow each state. Ties in repair cost go to the role listed first.
ALLOWED_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
STATES = tuple(ALLOWED_TRANSITIONS)
ROLES = STATES[1:]


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit. Relabelling costs the most by default because it reattributes text."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 4.0


class RepairAction(NamedTuple):
    """The repair for one turn: prepend an empty message per `inserted` role, then assign `role`."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    merged: bool


class Path(NamedTuple):
    cost: float
    before: "Path | None"
    move: RepairAction | None

    def moves(self) -> list[RepairAction]:
        path, actions = self, []
        while path.move:
            actions.append(path.move)
            path = path.before
        return actions[::-1]


def _find_shortest_paths(state: str) -> dict[str, tuple[str, ...]]:
    """Return the shortest valid role sequence from `state` to each reachable role."""
    routes = {}
    queue = [(role,) for role in ALLOWED_TRANSITIONS[state]]
    for route in queue:
        if route[-1] not in routes:
            routes[route[-1]] = route
            queue += [(*route, role) for role in ALLOWED_TRANSITIONS[route[-1]]]
    return routes


class Automaton:
    def __init__(self, costs: RepairCosts, final_roles: Iterable[str]):
        self.costs = costs
        self.final_roles = tuple(final_roles)
        self.routes = {state: _find_shortest_paths(state) for state in STATES}
        if not set(self.final_roles) & set(self.routes["user"]):
            raise ValueError("final_roles must hold user, assistant or tool")
        self.moves = {
            (state, role): self._moves(state, role)
            for state in STATES
            for role in (*ROLES, None)
        }

    def _moves(self, state: str, input_role: str | None) -> list[RepairAction]:
        def relabel_cost(role: str) -> float:
            return self.costs.relabel * (role != input_role)

        actions = [
            RepairAction(
                self.costs.insert * (len(route) - 1) + relabel_cost(role),
                route[:-1],
                role,
                False,
            )
            for role, route in self.routes[state].items()
        ]
        if state != START_STATE:
            actions.append(
                RepairAction(self.costs.merge + relabel_cost(state), (), state, True)
            )
        return actions

    def cheapest_paths(
        self, roles: Iterable[str | None], initial_state: str
    ) -> dict[str, Path]:
        """Return the minimum-cost repair path to each state. None in `roles` is an unknown role."""
        paths = {initial_state: Path(0.0, None, None)}
        for input_role in roles:
            next_paths = {}
            for state in filter(paths.__contains__, STATES):
                for action in self.moves[state, input_role]:
                    cost = paths[state].cost + action.cost
                    if (
                        action.role not in next_paths
                        or cost < next_paths[action.role].cost
                    ):
                        next_paths[action.role] = Path(cost, paths[state], action)
            paths = next_paths
        return paths

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the roles of the fewest empty messages that lead from `state` to a final role."""
        if state in self.final_roles:
            return ()
        routes = self.routes[state]
        return min(
            (routes[role] for role in routes if role in self.final_roles), key=len
        )

    def best_exit(self, costs: dict[str, float]) -> str:
        """Return the end state with the lowest total cost, given the cost of reaching each."""

        def total_cost(state: str) -> float:
            return costs.get(state, math.inf) + self.costs.insert * len(
                self.ending(state)
            )

        return min(ROLES, key=total_cost)
