"""Find minimum-cost edits that make turns alternate, using iterative-deepening A* (Korf, 1985).

A run encodes consecutive rows with one letter each: ``s``, ``u`` or ``a`` for the role, ``o`` for
any other role, and ``x`` for a row that must be deleted. Uppercase marks a truncated row. An edit
script has one letter per edit: Delete, Insert, Keep or Rerole. Roles are implicit, since the
current state determines the next one.
"""

import math
from collections.abc import Iterator, Sequence

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1

# State of the repaired conversation: no turns yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = STATES = "-sua"

# Sentinel end state that matches any state in which a conversation is complete.
COMPLETE = "$"

_ENDS = {COMPLETE: (START, ASSISTANT), **{state: (state,) for state in STATES}}
_LEAST_FIX = min(INSERT_COST, REROLE_COST, DELETE_COST - TRUNCATED_COST)

Node = tuple[int, str]


def find_min_cost_script(
    run: str, start: str = START, end: str = COMPLETE
) -> tuple[int, str] | None:
    """Find the minimum-cost edit script for ``run`` from state ``start`` to state ``end``.

    Ties are broken by ASCII order. Only a script that completes the conversation may have trailing
    insertions; otherwise they are deferred to the next row.

    Each iteration runs a depth-first search in ASCII order, pruning paths whose cost plus a lower
    bound on the remaining cost exceeds the current bound. When a node fails, its improved lower
    bound is stored in a transposition table, so it is only revisited with a larger budget. The
    root's entry becomes the bound for the next iteration.

    Returns:
        ``(cost, script)``, or None if no valid script exists.
    """
    lower_bounds = _floors(run, end)
    cached_bounds: dict[Node, float] = {}

    def estimate_remaining_cost(node: Node) -> float:
        position, state = node
        # Before the first turn, one system row can still be kept without a fix.
        return cached_bounds.get(
            node, max(lower_bounds[position] - DELETE_COST * (state == START), 0)
        )

    root = (0, start)
    while (bound := estimate_remaining_cost(root)) < math.inf:
        path = [("", 0, root, _moves(run, root, end))]
        while path:
            _, path_cost, node, pending_moves = path[-1]
            if node[0] == len(run) and node[1] in _ENDS[end]:
                return path_cost, "".join(step[0] for step in path)
            for edit, cost, successor in pending_moves:
                if path_cost + cost + estimate_remaining_cost(successor) <= bound:
                    path.append(
                        (edit, path_cost + cost, successor, _moves(run, successor, end))
                    )
                    break
            else:
                estimates = (
                    cost + estimate_remaining_cost(successor)
                    for _, cost, successor in _moves(run, node, end)
                )
                cached_bounds[node] = min(estimates, default=math.inf)
                path.pop()
    return None


def steps_by_row(run: str, script: str, start: str) -> list[tuple[str, str]]:
    """Split a script into each row's edits and the role initials of the resulting turns.

    Insertions are assigned to the following row, and trailing insertions to the last row.
    """
    steps, edits, roles, state = [], "", "", start
    for edit in script:
        if edit != "D":
            state = run[len(steps)].lower() if edit == "K" else _next_role(state)
            roles += state
        edits += edit
        if edit != "I":
            steps.append((edits, roles))
            edits = roles = ""
    steps[-1] = (steps[-1][0] + edits, steps[-1][1] + roles)
    return steps


def crossings(run: str, is_last: bool) -> list[tuple[str, str, int]]:
    """Return a run's feasible ``(start, end, min_cost)`` transitions, in ASCII order of script."""
    end_states = COMPLETE if is_last else STATES
    solutions = {
        (start, end): find_min_cost_script(run, start, end)
        for start in STATES
        for end in end_states
    }
    transitions = sorted(
        (best[1], *states, best[0]) for states, best in solutions.items() if best
    )
    return [transition[1:] for transition in transitions]


def choose_boundary_states(
    run_transitions: Sequence[Sequence[tuple[str, str, int]]],
) -> Iterator[tuple[str, str]]:
    """Yield the optimal start and end states of a conversation's runs from their :func:`crossings`.

    No script for a run is a prefix of another, so the first run in which two paths differ
    determines their order. The result therefore matches a search over the whole conversation.
    """
    suffix_costs = [{COMPLETE: 0}]
    for transitions in reversed(run_transitions):
        totals = [
            (cost + suffix_costs[-1][end], start)
            for start, end, cost in transitions
            if end in suffix_costs[-1]
        ]
        suffix_costs.append(
            {start: total for total, start in sorted(totals, reverse=True)}
        )
    state = START
    for transitions in run_transitions:
        min_cost, next_costs = suffix_costs.pop()[state], suffix_costs[-1]
        start = state
        state = next(
            dst
            for src, dst, cost in transitions
            if src == start and next_costs.get(dst) == min_cost - cost
        )
        yield start, state


def _next_role(state: str) -> str:
    return ASSISTANT if state == USER else USER


def _moves(run: str, node: Node, end: str) -> Iterator[tuple[str, int, Node]]:
    """Yield ``(edits, cost, successor)`` for each move that consumes the next row, in ASCII order.

    An insertion is combined with the following edit, which keeps the search graph acyclic. Two
    cases are redundant and skipped: inserting before a deletion (the reverse is equivalent and
    sorts earlier) and inserting twice before a row (the next expected role is unchanged).
    """
    position, state = node
    if position == len(run):
        if end == COMPLETE and state in (SYSTEM, USER):
            n_missing = 1 if state == USER else 2
            yield "I" * n_missing, n_missing * INSERT_COST, (position, ASSISTANT)
        return
    yield "D", DELETE_COST, (position + 1, state)
    role = run[position].lower()
    if role == "x" or end == START:
        return
    truncation_cost = TRUNCATED_COST * run[position].isupper()
    expected_role = _next_role(state)
    if end != SYSTEM:
        edits, cost = (
            ("IK", 0) if role == _next_role(expected_role) else ("IR", REROLE_COST)
        )
        yield edits, INSERT_COST + cost + truncation_cost, (
            position + 1,
            _next_role(expected_role),
        )
    if (role == expected_role and end != SYSTEM) or (state, role) == (START, SYSTEM):
        yield "K", truncation_cost, (position + 1, role)
    if role != expected_role and end != SYSTEM:
        yield "R", REROLE_COST + truncation_cost, (position + 1, expected_role)


def _floors(run: str, end: str) -> list[int]:
    """Compute a lower bound on the remaining cost at each position.

    The bound is the unavoidable deletion and truncation costs, plus one fix for each row that is
    neither user nor assistant, and one for each disjoint pair of adjacent rows with the same role.
    """
    if end in (START, SYSTEM):
        return [DELETE_COST * n_rows for n_rows in range(len(run), -1, -1)]
    lower_bounds, unpaired_role = [0], None
    for letter in reversed(run):
        role = letter.lower()
        cost = DELETE_COST if role == "x" else TRUNCATED_COST * letter.isupper()
        if role in ("s", "o", unpaired_role):
            cost, unpaired_role = cost + _LEAST_FIX, None
        elif role != "x":
            unpaired_role = role
        lower_bounds.append(lower_bounds[-1] + cost)
    return lower_bounds[::-1]
