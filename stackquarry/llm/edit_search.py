"""Find the minimum-cost edits that repair a conversation's role order, using depth-first branch-and-bound.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Each turn is
encoded as one letter, its *kind*: ``s`` (system), ``u`` (user), ``a`` (assistant) or ``o`` (any other role), in
upper case if the text is truncated, or ``x`` if the turn must be deleted.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)
OPEN_STATES = range(CLOSED)
# The expected role and the resulting state for each open state.
_EXPECTED_TURN_BY_STATE = (
    ("u", AFTER_USER),
    ("u", AFTER_USER),
    ("a", AFTER_ASSISTANT),
    ("u", AFTER_USER),
)
_STEPS_PER_SEARCH = 16


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for keeping a ``truncated`` turn. Keeping any other turn is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No cost may be negative, and inserting a turn must cost something."
            )


class Move(NamedTuple):
    """A transition to ``state``. ``audit`` is its edit script, where each R and I is followed by the role's initial."""

    cost: int
    audit: str
    state: int


# The available moves, indexed by open state.
Step = Sequence[Sequence[Move]]


def build_steps(kinds: str, costs: EditCosts, closes: bool) -> list[Step]:
    """Build one step per turn, plus a final end-of-conversation step if ``closes`` is true."""
    step_by_kind = {
        kind: [_candidate_moves(kind, state, costs) for state in OPEN_STATES]
        for kind in set(kinds)
    }
    closing_step = [
        [Move(audit.count("I") * costs.insert, audit, CLOSED)]
        for audit in ("", "IuIa", "Ia", "")
    ]
    return [step_by_kind[kind] for kind in kinds] + [closing_step] * closes


def _candidate_moves(kind: str, state: int, costs: EditCosts) -> list[Move]:
    """Return the candidate moves for one turn from ``state``, cheapest first.

    Two insertions before a turn are never optimal, and insert-then-delete sorts after the equivalent
    delete-then-insert, so neither is generated.
    """
    moves = [Move(costs.delete, "D", state)]
    if kind == "x":
        return moves
    role = kind.lower()
    keep_cost = costs.truncated * kind.isupper()
    if role == "s" and state == OPENING:
        moves.append(Move(keep_cost, "K", AFTER_SYSTEM))
    inserted_role, after_insertion = _EXPECTED_TURN_BY_STATE[state]
    for prefix in Move(keep_cost, "", state), Move(
        keep_cost + costs.insert, f"I{inserted_role}", after_insertion
    ):
        expected_role, next_state = _EXPECTED_TURN_BY_STATE[prefix.state]
        cost, edit = (
            (0, "K") if role == expected_role else (costs.rerole, f"R{expected_role}")
        )
        moves.append(Move(prefix.cost + cost, prefix.audit + edit, next_state))
    return sorted(moves)


def find_cheapest_move(steps: Sequence[Step], start: int, goal: int) -> Move | None:
    """Return the cheapest move through all steps from ``start`` to ``goal``, or None. Ties are broken by audit."""
    return branch_and_bound(_condense_steps(steps), start, goal)


def collapse_steps(steps: Sequence[Step]) -> Step:
    """Merge steps into one that holds the cheapest move for each pair of states. An optimal repair uses no others."""
    steps = _condense_steps(steps)
    goals = sorted({move.state for moves in steps[-1] for move in moves})
    return [
        sorted(filter(None, (branch_and_bound(steps, start, goal) for goal in goals)))
        for start in OPEN_STATES
    ]


def _condense_steps(steps: Sequence[Step]) -> Sequence[Step]:
    """Collapse long sequences in chunks. Lower bounds loosen with distance, so chunking keeps the work linear."""
    while len(steps) > _STEPS_PER_SEARCH:
        steps = [
            collapse_steps(steps[i : i + _STEPS_PER_SEARCH])
            for i in range(0, len(steps), _STEPS_PER_SEARCH)
        ]
    return steps


def branch_and_bound(steps: Sequence[Step], start: int, goal: int) -> Move | None:
    """Search depth-first, cheapest move first, pruning paths that are dominated or cannot beat the incumbent.

    Audits of the same turns are prefix-free, so when two partial paths reach the same node, the smaller one stays
    smaller under any continuation. The incumbent is optimal once the stack is empty.
    """
    bounds = suffix_lower_bounds(steps)
    unreached = (math.inf, "")
    incumbent = unreached
    best_at = {}
    stack = [(0, start, 0, "")]
    while stack:
        position, state, cost, audit = stack.pop()
        if (cost + bounds[position], audit) >= incumbent or (
            cost,
            audit,
        ) >= best_at.get((position, state), unreached):
            continue
        best_at[position, state] = cost, audit
        if position < len(steps):
            moves = reversed(steps[position][state])
            stack += [
                (position + 1, move.state, cost + move.cost, audit + move.audit)
                for move in moves
            ]
        elif state == goal:
            incumbent = cost, audit
    return None if incumbent is unreached else Move(*incumbent, goal)


def suffix_lower_bounds(steps: Sequence[Step]) -> list[int]:
    """Return a lower bound on the cost of each suffix, by letting each step or pair of steps start in any state."""
    bounds, next_min_costs = [0] * (len(steps) + 2), [0] * (CLOSED + 1)
    for position, step in reversed(list(enumerate(steps))):
        min_costs = [moves[0].cost for moves in step]
        min_pair_cost = min(
            move.cost + next_min_costs[move.state] for moves in step for move in moves
        )
        bounds[position] = max(
            min(min_costs) + bounds[position + 1], min_pair_cost + bounds[position + 2]
        )
        next_min_costs = min_costs
    return bounds
