"""Pure-Python reference implementation of conversation repair, used to verify the operator."""

import hashlib
import heapq
import re
from itertools import pairwise

ROLES = {"u": "user", "a": "assistant"}


def find_min_cost_repair(role_codes, faults):
    """Return the cost, edits and role codes of the cheapest repair, using uniform-cost search."""
    queue, visited = [(0, "", "", 0)], set()
    while True:
        cost, edits, result, position = heapq.heappop(queue)
        if position == len(role_codes) and re.fullmatch("(s?(ua)+)?", result):
            return cost, edits, result
        if (position, result[-1:]) in visited:
            continue
        visited.add((position, result[-1:]))
        transitions = [(2, "I", role, 0) for role in ROLES]
        if position < len(role_codes):
            transitions.append((3, "D", "", 1))
            if faults[position] in (None, "truncated"):
                penalty = faults[position] == "truncated"
                transitions += [(2 + penalty, "R", role, 1) for role in ROLES]
                transitions.append((penalty, "K", role_codes[position] or "?", 1))
        for edit_cost, edit, role, step in transitions:
            if re.fullmatch("s?(ua)*u?", result + role):
                heapq.heappush(
                    queue,
                    (cost + edit_cost, edits + edit, result + role, position + step),
                )


def repair(conversation):
    """Return the audit record and the repaired turns for (turn, role, text) rows."""
    sorted_rows = sorted(
        conversation, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    turns = [row[1:] for row in sorted_rows]
    faults = []
    for i, (role, text) in enumerate(turns):
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault_checks = [
            not non_whitespace,
            (role, text) in turns[:i],
            non_whitespace[-1:] not in ".!?",
            True,
        ]
        faults.append(
            ["blank", "duplicate", "truncated", None][fault_checks.index(True)]
        )
    role_codes = [role[:1] for role, _ in turns]
    cost, edits, result = find_min_cost_repair(role_codes, faults)

    repaired, remaining = [], iter(turns)
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(remaining)
        if edit != "D":
            repaired.append(
                (role if edit == "K" else ROLES[result[len(repaired)]], text)
            )
    turn_numbers = {row[0] for row in sorted_rows} - {None}
    audit = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ["blank", "duplicate", "truncated"]),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)),
        cost,
        edits,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
    return audit, repaired
