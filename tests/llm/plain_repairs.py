"""Reference conversation repair using exhaustive enumeration, or dynamic programming for long inputs."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

from stackquarry.llm.edit_search import EditCosts

SPACE = " \t\n\v\f\r"
ROLES = ("user", "assistant")


def detect_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        checks = {
            "blank": not text.strip(SPACE),
            "duplicate": (role, text) in seen,
            "truncated": not text.rstrip(SPACE).endswith((".", "!", "?")),
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def list_candidate_edits(
    row: tuple, fault: str | None, costs: EditCosts
) -> list[tuple[int, str, tuple]]:
    """Return the cost, audit code and resulting turns of each candidate edit for a row."""
    _, role, text = row
    keep_cost = costs.truncated * (fault == "truncated")
    keep_edits = [
        (keep_cost, "K", ((role, text),)),
        *((keep_cost + costs.rerole, "R", ((new_role, text),)) for new_role in ROLES),
    ]
    return [(costs.delete, "D", ())] + keep_edits * (
        fault not in ("blank", "duplicate")
    )


def format_role_initials(turns: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def is_open(roles: str) -> bool:
    return bool(re.fullmatch("s?(ua)*u?", roles))


def enumerate_repairs(
    rows: list[tuple], costs: EditCosts, keep_best: bool
) -> Iterator[tuple[int, str, tuple]]:
    """Enumerate valid repairs with up to two insertions per position.

    With ``keep_best``, prune after each row to the cheapest partial repair for each final role.
    """
    single_inserts = [(costs.insert, "I", ((role, ""),)) for role in ROLES]
    insertions = [
        (0, "", ()),
        *single_inserts,
        *(
            (2 * costs.insert, "II", a[2] + b[2])
            for a in single_inserts
            for b in single_inserts
        ),
    ]
    stages = [insertions]
    for row, fault in zip(rows, detect_faults(rows)):
        stages += [list_candidate_edits(row, fault, costs), insertions]
    repairs = [(0, "", (), "")]
    for edits in stages:
        candidates = (
            (
                total_cost + cost,
                audit + codes,
                turns + new_turns,
                roles + format_role_initials(new_turns),
            )
            for total_cost, audit, turns, roles in repairs
            for cost, codes, new_turns in edits
        )
        repairs = [repair for repair in candidates if is_open(repair[3])]
        if keep_best and edits is not insertions:
            repairs = list(
                {
                    repair[3][-1:]: repair for repair in sorted(repairs, reverse=True)
                }.values()
            )
    return (repair[:3] for repair in repairs if re.fullmatch("(s?(ua)+)?", repair[3]))


def reference_repair_summary(
    rows: list[tuple], costs: EditCosts = EditCosts(), keep_best: bool = True
) -> tuple:
    """Return the expected ``summarize_repairs`` row, without its ID column, for ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    fault_counts = Counter(detect_faults(rows))
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
        for previous, current in pairwise(rows)
    )
    cost, audit, turns = min(enumerate_repairs(rows, costs, keep_best))
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()
    return (
        n_gaps,
        fault_counts["blank"],
        fault_counts["duplicate"],
        fault_counts["truncated"],
        n_illegal,
        cost,
        audit,
        digest,
    )
