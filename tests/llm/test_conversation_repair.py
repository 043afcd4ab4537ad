"""Conversation repair against brute force.  All turns are made up for the test."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from moodflow.llm import conversation_repair as repair


def _brute_force(turns):
    """Faults, the cheapest edits and the repaired turns of sorted ``(role, text)``, by trying states one turn at a time."""
    seen, faults = set(), []
    for role, text in turns:
        last = re.findall("[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    # Per last role: cost, edits, turns; every list of options is ordered by cost and edits.
    best = {"": (0, "", ())}

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, edits, out) in list(best.items()):
                for role in after[state].replace("s", ""):
                    name = {"u": "user", "a": "assistant"}[role]
                    option = (cost + 2, edits + "I", (*out, (name, "")))
                    best[role] = min(best.get(role, option), option)
        return best

    for (role, text), fault in zip(turns, faults):
        options = defaultdict(list)
        for state, (cost, edits, out) in with_inserts(best).items():
            options[state].append((cost + 3, edits + "D", out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] and role[:1] in after[state]:
                    options[role[:1]].append((cost + extra, edits + "K", (*out, (role, text))))
                for r in after[state].replace("s", ""):
                    options[r].append((cost + 2 + extra, edits + "R", (*out, ({"u": "user", "a": "assistant"}[r], text))))
        best = {state: min(found) for state, found in options.items()}
    cost, edits, out = min(found for state, found in with_inserts(best).items() if state in ("", "a"))
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, edits, out


def _conversations():
    rng = random.Random(4)
    rows = []
    for i in range(150):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["yes.", "no!", "why", "", " \n", "a?\x0b", None, f"text {turn}.", f"text {turn}"])
            rows += [(i, rng.choice([turn, turn, turn + 1, None]), role, text)] * rng.choice([1, 1, 1, 2])
    for turn in range(400):
        rows.append((1000, turn, rng.choice(["user", "assistant"]), f"{turn % 90}."))
    return rows + [(None, 1, "user", "a."), (None, 1, "user", "a."), (2000, 0, "user", " ")]


@pytest.fixture(params=[repair.MAX_TURNS, 7])
def max_turns(request, monkeypatch):
    """Once with conversations in one piece, once cut into many."""
    monkeypatch.setattr(repair, "MAX_TURNS", request.param)


def test_repairs_match_brute_force(spark, max_turns):
    rows = _conversations()
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r["conv_id"]: r for r in repair.repair_report(turns).collect()}
    repaired = defaultdict(list)
    for r in repair.repair_conversations(turns).orderBy("conv_id", "turn").collect():
        assert r["turn"] == len(repaired[r["conv_id"]])
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    groups = defaultdict(list)
    for conv_id, turn, role, text in rows:
        role, text = (" " if x is None else x for x in (role, text))
        groups[conv_id].append((turn is not None, turn or 0, role, hashlib.sha256(text.encode()).digest(), text))
    assert got.keys() == groups.keys()
    for conv_id, group in groups.items():
        group.sort()
        faults, cost, edits, out = _brute_force([(g[2], g[4]) for g in group])
        r = got[conv_id]
        assert [r["blank"], r["duplicate"], r["truncated"]] == faults
        assert (r["cost"], r["audit"]) == (cost, edits)
        assert repaired[conv_id] == list(out)
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()
        numbers = {g[1] for g in group if g[0]}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r["illegal"] == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(group))


def test_grammar_restores_its_strings():
    rng = random.Random(5)
    strings = ["".join(rng.choices(repair.SYMBOLS, [9, 9, 9, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 30))) for _ in range(300)]
    strings += ["u" * 501, "ua" * 300]
    compressed, rules = repair.re_pair(strings)

    def spelled(k):
        return repair.SYMBOLS[k] if k < len(repair.SYMBOLS) else "".join(map(spelled, rules[k - len(repair.SYMBOLS)]))

    assert ["".join(map(spelled, c)) for c in compressed] == strings
    assert rules and sum(map(len, compressed)) < sum(map(len, strings)) / 2


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(nothing).count() == repair.repair_conversations(nothing).count() == 0
