"""Repairing the order of speakers in conversations, at the lowest cost.

A usable conversation starts with a system turn or none, and then user and assistant take turns,
the assistant last. Damaged ones lost turns, hold turns twice, or have turns under a wrong role.
The repair edits the turns from first to last, one letter per edit:

    D  delete a turn               4; blank and repeated turns have to go
    I  insert an empty turn        3
    K  keep a turn                 0
    R  give a turn another role    3

A turn that breaks off in mid-sentence costs 3 more unless it is deleted.

Each way to repair the rest of a conversation is weighed by one integer. Its high digits hold the
cost. Its low digits, a fixed number of them, hold the edits' letters from the first one on, with
zeros behind the last. So the smaller of two integers is the cheaper repair or, at equal cost, the
one whose letters come first in the alphabet, and a plain minimum over the turns, from the last to
the first, finds the best repair.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.rows import map_rows

BLANK = " \t\n\x0b\x0c\r"
LETTERS = "DIKR"
DIGIT_BITS = 3
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# What may follow in a usable conversation: at its start, after the system turn, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
# Conversations with the same roles and faults have the same repair.
PATTERNS_KEPT = 20_000


@lru_cache(PATTERNS_KEPT)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the best repair.

    `roles` has each turn's first letter, `faults` one of `b` (blank), `d` (duplicate),
    `t` (truncated) or `-` per turn.
    """
    digits = 3 * len(roles) + 2  # a letter for each turn, and at most two inserted turns at each gap
    width = DIGIT_BITS * digits
    letters = (1 << width) - 1

    def edit(letter: str, cost: int, rest: int) -> int:
        first = LETTERS.index(letter) + 1 << width - DIGIT_BITS
        return (rest >> width) + cost << width | first | (rest & letters) >> DIGIT_BITS

    best = dict.fromkeys(ENDS, 0)
    for i in range(len(roles), -1, -1):
        if i < len(roles):
            role, fault = roles[i], faults[i]
            more = TRUNCATED if fault == "t" else 0
            here: dict[int, list[int]] = {state: [] for state in NEXT}
            for state, turns in NEXT.items():
                if state in best:
                    here[state].append(edit("D", DELETE, best[state]))
                if fault in "bd":
                    continue
                for turn, after in turns.items():
                    if after in best and turn == role:
                        here[state].append(edit("K", more, best[after]))
                    elif after in best and turn != "s":
                        here[state].append(edit("R", REROLE + more, best[after]))
            best = {state: min(ways) for state, ways in here.items() if ways}
        # Two inserted turns lead from any state to any that a further one could reach.
        without = best
        for _ in range(2):
            ways = {state: [without[state]] if state in without else [] for state in NEXT}
            for state, turns in NEXT.items():
                ways[state] += [edit("I", INSERT, best[to]) for turn, to in turns.items() if turn != "s" and to in best]
            best = {state: min(found) for state, found in ways.items() if found}
    value = best[START]
    marks = [value >> DIGIT_BITS * i & (1 << DIGIT_BITS) - 1 for i in reversed(range(digits))]
    return value >> width, "".join(LETTERS[m - 1] for m in marks if m)


def repaired(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits. Each turn's place decides which role an edit gives it."""
    result: list[tuple[str, str]] = []
    state = START
    rest = iter(turns)
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        turn = role[0] if letter == "K" else "a" if state == USER else "u"
        state = NEXT[state][turn]
        result.append((role if letter == "K" else ROLES[turn], text))
    return result


def _repair(key: object, turns: list[dict]) -> tuple:
    said = [(t["role"], t["text"]) for t in turns]
    seen: set[tuple[str, str]] = set()
    faults = ""
    for turn in said:
        words = turn[1].rstrip(BLANK)
        faults += "b" if not words else "d" if turn in seen else "-" if words[-1] in ".!?" else "t"
        seen.add(turn)
    roles = [role[:1] for role, _ in said]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, edits = cheapest_edits("".join(r or " " for r in roles), faults)
    numbers = {t["turn"] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return key, gaps, *map(faults.count, "bdt"), illegal, cost, edits, repaired(said, edits)


def repair_turns(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: what is wrong with it, and its turns after the cheapest repair.

    (key, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired). gaps counts turn
    numbers missing between the smallest and the largest. Each turn counts for one fault at most:
    blank, else duplicate (an earlier turn has its role and text), else truncated (its last
    character isn't one of .!?). illegal counts neighbours whose roles can't follow each other.
    audit has a letter per edit, and repaired the turns as (role, text).

    Turns are taken by number, those without one first, then by role and text. A NULL role or
    text counts as one blank. A conversation is one training example and has to fit in a task.
    """
    said = F.struct(
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    whole = turns.groupBy(key).agg(F.array_sort(F.collect_list(said)).alias("_turns"))
    key_type = whole.schema[0].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return map_rows(
        whole, _repair, f"`{key}` {key_type}, {counts}, audit string, repaired array<struct<role: string, text: string>>"
    )


def transcript(turns: Column) -> Column:
    """Turns of (role, text) as lines of `role:text`."""
    return F.array_join(F.transform(turns, lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
