"""Repair of damaged conversations at the least cost.

A sound conversation is a system turn, if any, and then turns of user and assistant by turns, ending with
the assistant. Turns that are blank or repeat an earlier one must go; other turns may stay, change their
role or go, and empty turns may be put in. Each edit has its cost.

The cheapest edits are found by a depth-first branch and bound. Branches are tried in the order of their
letters, so of edits that cost the same the first ones found are the least in ASCII order. A branch ends if
its cost and a lower bound for the turns to come exceed the best repair so far, or if the same place was
reached before for no more: the bound counts what faulty turns cost in any case, and an edit for each two
neighbours that can't stand together, no turn counted twice.

A conversation is one training example, so one task repairs it as a whole; a batch of conversations is
handed to Python at once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.tables import WHITESPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
SYSTEM, USER, ASSISTANT, START, END = "s", "u", "a", "start", "end"
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What may follow what in a sound conversation, by the initials of roles.
FOLLOWS = {START: (SYSTEM, USER, END), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER, END)}
# The role that a new or changed turn gets after each.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate of an earlier turn, truncated, or none."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITESPACE)
        if not text:
            out.append(BLANK)
        elif turn in seen:
            out.append(DUPLICATE)
        else:
            out.append(SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return out


def must_go(fault: str) -> bool:
    return fault in (BLANK, DUPLICATE)


def lower_bounds(initials: list[str], faults: list[str]) -> list[int]:
    """For each place the least that all turns from there on can cost."""
    faulty, misfits, misfits_after, following = 0, 0, 0, END
    bounds = [0]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if must_go(fault):
            faulty += DELETE_COST
        else:
            faulty += TRUNCATED_COST if fault else 0
            # Neighbours that don't fit need an edit; each turn is in one such pair at most.
            fits = following in FOLLOWS.get(initial, ())
            misfits, misfits_after = (misfits if fits else max(misfits, misfits_after + 1)), misfits
            following = initial
        bounds.append(faulty + misfits * min(REROLE_COST, INSERT_COST, DELETE_COST - TRUNCATED_COST))
    return bounds[::-1]


def first_repair(initials: list[str], faults: list[str]) -> int:
    """The cost of a plain repair: put in a turn where two don't fit, and change roles that never do."""
    cost, last = 0, START
    for initial, fault in zip(initials, faults):
        if must_go(fault):
            cost += DELETE_COST
            continue
        cost += TRUNCATED_COST if fault else 0
        if initial in FOLLOWS[last]:
            last = initial
        elif initial in ROLES:  # the turn put in before it is what it can follow
            cost, last = cost + INSERT_COST * (2 if last == START else 1), initial
        else:
            cost, last = cost + REROLE_COST, NEXT[last]
    while END not in FOLLOWS[last]:
        cost, last = cost + INSERT_COST, NEXT[last]
    return cost


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """The least cost of a repair and its edits, one letter each; the least in ASCII order of several."""
    bounds, best, edits = lower_bounds(initials, faults), first_repair(initials, faults), None
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, START, 0, ())]
    while stack:
        at, last, cost, trail = stack.pop()
        # A later branch that costs the same is greater in ASCII order, so it can't be better.
        if cost + bounds[at] + (edits is not None) > best or cost >= reached.get((at, last), best + 1):
            continue
        reached[at, last] = cost
        if at == len(initials) and END in FOLLOWS[last]:
            best, edits = cost, trail
            continue
        # Branches come off the stack in the order of their letters, so the last letter goes on it first.
        new = NEXT[last]
        if at < len(initials) and not must_go(faults[at]):
            kept = cost + (TRUNCATED_COST if faults[at] else 0)
            stack.append((at + 1, new, kept + REROLE_COST, (REROLE, trail)))
            if initials[at] in FOLLOWS[last]:
                stack.append((at + 1, initials[at], kept, (KEEP, trail)))
        stack.append((at, new, cost + INSERT_COST, (INSERT, trail)))
        if at < len(initials):
            stack.append((at + 1, last, cost + DELETE_COST, (DELETE, trail)))
    letters = []
    while edits:
        letter, edits = edits
        letters.append(letter)
    return best, "".join(reversed(letters))


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    left, last, out = iter(turns), START, []
    for edit in edits:
        role, text = (ROLES[NEXT[last]], "") if edit == INSERT else next(left)
        if edit == REROLE:
            role = ROLES[NEXT[last]]
        if edit != DELETE:
            out.append((role, text))
            last = role[:1]
    return out


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults, cost, edits and repaired turns of one conversation."""
    faults, initials = find_faults(turns), [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits(initials, faults)
    repaired = apply_edits(turns, edits)
    return {
        **{fault: faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(b not in FOLLOWS.get(a, ()) for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": edits, "roles": [r for r, _ in repaired], "texts": [t for _, t in repaired],
    }


REPAIRED = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles array<string>, texts array<string>"


def repair_conversations(
    rows: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``gaps`` (turn numbers left out), ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, ``illegal`` neighbours, the ``cost`` of the repair, its edits
    as ``audit``, and ``repaired``, the array of its roles and texts.

    Turns go by number, null first, then by role and text. A null role or text counts as one space. Rows
    without a conversation id are one conversation. ``conversations`` may name further ids; those without
    rows get zeros and no turns. An empty table gives an empty result.
    """
    spaced = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    own = F.struct(F.col(turn).cast("long").alias("turn"), spaced(role).alias("role"), spaced(text).alias("text"))
    told = rows.select(F.col(conv).alias("conv"), own.alias("own"))
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col(conv).alias("conv")).distinct(), allowMissingColumns=True)
    told = told.groupBy("conv").agg(F.array_sort(F.collect_list("own")).alias("own"))

    def repair_all(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([repair(list(zip(r, t))) for r, t in zip(roles, texts)], columns=[c.split()[0] for c in REPAIRED.split(", ")])

    found = told.select("conv", F.array_distinct(F.filter("own.turn", lambda t: t.isNotNull())).alias("turns"), F.pandas_udf(repair_all, REPAIRED)("own.role", "own.text").alias("found"))
    gaps = F.coalesce(F.array_max("turns") - F.array_min("turns") + 1 - F.size("turns"), F.lit(0)).cast("long").alias("gaps")
    counts = [f"found.{name}" for name in (BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit")]
    turns = F.arrays_zip(F.col("found.roles").alias("role"), F.col("found.texts").alias("text")).alias("repaired")
    return found.select(F.col("conv").alias(conv), gaps, *counts, turns)
