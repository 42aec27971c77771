"""Find the minimum-cost edits that make turns alternate, using depth-first branch and bound.

A valid conversation is either empty or an optional system turn followed by user-assistant pairs.
Each edit is encoded by its first letter: Delete, Insert, Keep or Rerole (reassign the role). The
resulting edit script is the *audit* string. Ties on cost go to the lexicographically smallest audit.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

# The state tracks the last turn of the repaired prefix. The first two states are never re-entered.
DIALOGUE_STATES = EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. ``truncated`` is an extra penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost at least 1, and a truncated turn at least 0"
            )


class Move(NamedTuple):
    """A state transition within a step: its audit string, cost and resulting state."""

    audit: str
    cost: int
    state: int


Step = Sequence[Sequence[Move]]
"""The moves from each state, sorted by audit string. Each state's audit strings are prefix-free."""


def get_next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def build_turn_step(role_initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build the transition table for one turn from its role's first letter and its fault.

    Redundant moves are omitted: two consecutive insertions leave the expected role unchanged, and
    an insertion before a deletion is equivalent to one after it.
    """
    penalty = costs.truncated if fault == "truncated" else 0

    def generate_moves(state: int) -> Iterator[Move]:
        yield Move("D", costs.delete, state)
        if fault in ("blank", "duplicate"):
            return
        if state == EMPTY and role_initial == "s":
            yield Move("K", penalty, AFTER_SYSTEM)
        for prefix, prefix_cost, prefix_state in (
            ("", 0, state),
            ("I", costs.insert, get_next_turn(state)[1]),
        ):
            role, next_state = get_next_turn(prefix_state)
            edit, edit_cost = (
                ("K", 0) if role_initial == role[0] else ("R", costs.rerole)
            )
            yield Move(prefix + edit, prefix_cost + edit_cost + penalty, next_state)

    return [sorted(generate_moves(state)) for state in DIALOGUE_STATES]


def closings(costs: EditCosts) -> dict[int, tuple[int, str]]:
    """Map each state to the cost and audit of the insertions that complete the conversation."""
    missing_turns = {EMPTY: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return {
        state: (count * costs.insert, "I" * count)
        for state, count in missing_turns.items()
    }


def compute_suffix_bounds(steps: Sequence[Step]) -> list[int]:
    """Return a lower bound on the cost of the remaining steps at each position.

    The steps are split into single steps and adjacent pairs, each costed from its cheapest start
    state. Pairs tighten the bound, since adjacent turns with the same role need at least one edit.
    """
    bounds, next_min_costs = [0] * (len(steps) + 2), [0] * len(DIALOGUE_STATES)
    for i in reversed(range(len(steps))):
        min_costs = [min(move.cost for move in moves) for moves in steps[i]]
        pair_cost = min(
            move.cost + next_min_costs[move.state]
            for moves in steps[i]
            for move in moves
        )
        bounds[i], next_min_costs = (
            max(min(min_costs) + bounds[i + 1], pair_cost + bounds[i + 2]),
            min_costs,
        )
    return bounds[:-1]


def find_min_cost_path(
    steps: Sequence[Step],
    start: int,
    end_states: Mapping[int, tuple[int, str]],
    bounds: Sequence[int],
) -> tuple[float, str]:
    """Return the minimum (cost, audit) over all paths from ``start`` to any of ``end_states``.

    The cost is infinite if no path exists. Prefixes are visited in audit order, so one that reaches
    a node at no lower cost than an earlier prefix is dominated and can be pruned. A node is only
    reopened for a strictly lower cost.
    """
    max_state = max(end_states) if max(end_states) < AFTER_USER else AFTER_ASSISTANT
    incumbent = _find_greedy_path(steps, start, end_states)
    best_costs = [[math.inf] * len(DIALOGUE_STATES) for _ in bounds]
    path, stack = [], [(0, Move("", 0, start))]
    while stack:
        depth, (audit, cost, state) = stack.pop()
        if (
            cost + bounds[depth] > incumbent[0]
            or cost >= best_costs[depth][state]
            or state > max_state
        ):
            continue
        best_costs[depth][state] = cost
        path[depth:] = [audit]
        if depth < len(steps):
            moves = reversed(steps[depth][state])
            stack += [
                (depth + 1, (move.audit, cost + move.cost, move.state))
                for move in moves
            ]
        elif state in end_states:
            incumbent = min(
                incumbent,
                (cost + end_states[state][0], "".join(path) + end_states[state][1]),
            )
    return incumbent


def _find_greedy_path(
    steps: Sequence[Step], state: int, end_states: Mapping[int, tuple[int, str]]
) -> tuple[float, str]:
    """Find an initial incumbent using greedy search with one-step lookahead."""
    cost, path = 0, []
    for step, next_step in zip(steps, [*steps[1:], [()] * len(DIALOGUE_STATES)]):
        lookahead_costs = [
            min((move.cost for move in moves), default=0) for moves in next_step
        ]
        audit, edit_cost, state = min(
            step[state], key=lambda move: move.cost + lookahead_costs[move.state]
        )
        cost += edit_cost
        path.append(audit)
    edit_cost, closing_audit = end_states.get(state, (math.inf, ""))
    return cost + edit_cost, "".join(path) + closing_audit


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose ``steps`` into one step with the optimal move for each reachable pair of states."""
    bounds = compute_suffix_bounds(steps)
    moves_by_state = [[] for _ in DIALOGUE_STATES]
    for start, end in product(DIALOGUE_STATES, DIALOGUE_STATES):
        cost, audit = find_min_cost_path(steps, start, {end: (0, "")}, bounds)
        if cost < math.inf:
            moves_by_state[start].append(Move(audit, cost, end))
    return [sorted(moves) for moves in moves_by_state]


def replay_edits(
    audit: str, role_initials: Sequence[str], state: int
) -> Iterator[tuple]:
    """Yield (source index, new role) for each repaired turn.

    The index is None for inserted turns, and the role is None for turns kept unchanged.
    """
    source_indices = iter(range(len(role_initials)))
    for edit in audit:
        source_index = None if edit == "I" else next(source_indices)
        if edit != "D":
            role, state = get_next_turn(state)
            if edit == "K" and role_initials[source_index] == "s":
                state = AFTER_SYSTEM
            yield source_index, None if edit == "K" else role
