"""Repaired conversations against all possible edits."""

import itertools
import random
import re

import pytest

from crawlsift.llm.conversation_repair import cheapest_edits, repair, repair_conversations

SOUND_ORDER = re.compile("(s?(ua)+)?")
# Made-up turns.
TURNS = [("user", "Why?"), ("user", "Because."), ("assistant", "So."), ("assistant", "And then"), ("system", "Be brief."), ("user", " "), (" ", "Who?"), ("user", "cut of")]


def brute_repair(turns):
    """The least (cost, edits) of all edits with up to as many new turns as could ever help."""
    faults, seen = [], set()
    for turn in turns:
        faults.append("D" if not turn[1].strip() or turn in seen else "" if turn[1].rstrip()[-1] in ".!?" else "T")
        seen.add(turn)
    best = None
    options = [("D",) if f == "D" else ("D", "K", "Ru", "Ra") for f in faults]
    slots = [("", "Iu", "Ia", "Iu Ia", "Ia Iu")] * (len(turns) + 1)
    for edits in itertools.product(*options):
        cost = sum({"D": 3, "K": 0}.get(e, 2) + (f == "T" and e != "D") for e, f in zip(edits, faults))
        for new in itertools.product(*slots) if best is None or cost <= best[0] else ():
            total = cost + 2 * sum(len(n.split()) for n in new)
            if best and total > best[0]:
                continue
            steps = new[0].split()
            for edit, more in zip(edits, new[1:]):
                steps += [edit, *more.split()]
            rows = iter(turns)
            order = ""
            for step in steps:
                own = next(rows)[0][0] if step[0] != "I" else ""
                order += "" if step == "D" else own if step == "K" else step[1]
            if SOUND_ORDER.fullmatch(order):
                found = (total, "".join(s[0] for s in steps))
                best = min(best, found) if best else found
    return best


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_edits_of_all(seed):
    rng = random.Random(seed)
    turns = rng.choices(TURNS, k=rng.randint(0, 4))
    found = repair(turns)
    assert (found["cost"], found["audit"]) == brute_repair(turns)
    assert SOUND_ORDER.fullmatch("".join(r[0] for r in found["roles"])) and len(found["texts"]) == len(found["roles"])


def plain_search(initials, faults):
    """Least cost by place and last role, with the least edits; for longer conversations."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def with_new(best):
        for _ in range(3):
            for last, (cost, edits) in list(best.items()):
                new = "a" if last == "u" else "u"
                best[new] = min(best.get(new, (1e9, "")), (cost + 2, edits + "I"))
        return best

    for initial, fault in zip(initials, faults):
        after = {}
        for last, (cost, edits) in with_new(best).items():
            steps = [(last, 3, "D")]
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                steps += [("a" if last == "u" else "u", 2 + cut, "R")] + [(initial, cut, "K")] * (initial in follows[last])
            for to, more, letter in steps:
                after[to] = min(after.get(to, (1e9, "")), (cost + more, edits + letter))
        best = after
    return min(found for last, found in with_new(best).items() if last in ("", "a"))


@pytest.mark.parametrize("length", [10, 300, 3000])
def test_long_conversations(length):
    rng = random.Random(length)
    initials = [("u" if i % 2 == 0 else "a") if rng.random() < 0.8 else rng.choice("uas ") for i in range(length)]
    faults = rng.choices(["", "truncated", "blank", "duplicate"], [8, 1, 1, 1], k=length)
    assert cheapest_edits(initials, faults) == plain_search(initials, faults)


def test_rows_of_conversations(spark):
    rows = [(1, 3, "assistant", "Yes."), (1, 0, "user", "Is it?"), (1, 3, "assistant", "Yes."), (2, None, None, None), (2, 5, "user", "x"), (None, 1, "system", "Hm.")]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table.repartition(3), ids).collect()}
    assert got == {
        1: (2, 0, 1, 0, 1, 3, "KKD", [("user", "Is it?"), ("assistant", "Yes.")]),
        2: (0, 1, 0, 1, 1, 6, "DD", []),
        None: (0, 0, 0, 0, 0, 3, "D", []),
        9: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert repair_conversations(table.limit(0)).count() == 0
