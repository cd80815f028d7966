import random
import re
from functools import lru_cache

import pytest

from ledgerlake.llm import conversation_repair as cr

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost and ASCII-least audit by trying every edit; ``turns`` are (role initial, mark)."""
    initials = {0: "su", 1: "u", 2: "a", 3: "u"}
    after = {"s": 1, "u": 2, "a": 3}

    @lru_cache(None)
    def go(i, state, inserted):
        new = after["a" if state == 2 else "u"]
        options = []
        if i == len(turns):
            options += [(0, "")] if state in (0, 3) else []
        else:
            initial, mark = turns[i]
            steps = [("D", 3, state)]
            if mark != "x":
                late = mark == "t"
                steps.append(("R", 2 + late, new))
                if initial in initials[state]:
                    steps.append(("K", late, after[initial]))
            for edit, cost, to in steps:
                rest = go(i + 1, to, 0)
                options.append((cost + rest[0], edit + rest[1]))
        if inserted < 3:
            rest = go(i, new, inserted + 1)
            options.append((2 + rest[0], "I" + rest[1]))
        return min(options, default=(10**6, ""))

    return go(0, 0, 0)


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_equal_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK", block)
    rnd = random.Random(block)
    # Made-up chat turns for the test, many of them faulty on purpose.
    roles, texts = ["user", "assistant", "assistant", "user", "system", None], ["Yes.", "No", "Why? ", "So!\n", "", " ", None, "end", "a.b"]
    rows = [(conv, rnd.choice([None, t, t, t + 2]), rnd.choice(roles), rnd.choice(texts) if rnd.random() < .6 else f"Turn {t}.")
            for conv in range(60) for t in range(rnd.randrange(1, 12))]
    faults = cr.find_faults(spark.createDataFrame(rows, TURNS).repartition(3)).cache()
    plans = cr.plan_repairs(faults).cache()
    repaired = {}
    for r in sorted(cr.repaired_turns(faults, plans).collect(), key=lambda r: (r["conv_id"], r["place"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    by_conversation = {}
    for r in sorted(faults.collect(), key=lambda r: (r["conv_id"], r["place"])):
        by_conversation.setdefault(r["conv_id"], []).append(r)
    assert plans.count() == len(by_conversation) == 60
    for plan in plans.collect():
        turns = by_conversation[plan["conv_id"]]
        seen, marks = set(), []
        for t in turns:
            fault = ("blank" if not t["text"].strip() else "duplicate" if (t["role"], t["text"]) in seen
                     else None if t["text"].strip()[-1] in ".!?" else "truncated")
            assert t["fault"] == fault
            seen.add((t["role"], t["text"]))
            marks.append({None: "-", "truncated": "t"}.get(fault, "x"))
        initials = [t["role"][0] for t in turns]
        numbers = [t["turn"] for t in turns if t["turn"] is not None]
        assert (plan["cost"], plan["audit"]) == cheapest(tuple(zip(initials, marks)))
        assert plan["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert plan["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert plan["blank"] + plan["duplicate"] == marks.count("x") and plan["truncated"] == marks.count("t")
        result = repaired.get(plan["conv_id"], [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in result))
        assert len(result) == sum(edit != "D" for edit in plan["audit"])


def test_long_conversations_and_empty_tables(spark):
    # A made-up conversation of 9,000 sound turns, one of them lost.
    rows = [(None, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(9000) if t != 5000]
    faults = cr.find_faults(spark.createDataFrame(rows, TURNS))
    plan, = cr.plan_repairs(faults).collect()
    assert (plan["gaps"], plan["illegal"], plan["cost"]) == (1, 1, 2) and plan["audit"].count("I") == 1
    assert cr.plan_repairs(cr.find_faults(spark.createDataFrame([], TURNS))).count() == 0
