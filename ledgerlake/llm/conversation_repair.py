"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of turn.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant; an empty one is sound too.  The
cheapest edits that reach this form are found by Hirschberg's divide and
conquer: the costs of every state are carried forward from the start and
backward from the end until they meet in the middle, the crossing is fixed, and
each half is solved alone, so no table of all turns and states is kept.

Long conversations are cut into blocks of turns.  What a block costs between
any two states is worked out first; these small tables join the blocks of one
conversation, and then every block is solved in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.texts import SPACE, stored
from ledgerlake.operators.sequence import dense_sequence

BLOCK = 4096
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
#: The state after an inserted or reroled turn: a user turn, or an assistant turn after a user turn.
FOLLOWS = (2, 2, 3, 2)
#: The state after a kept turn, by state and initial of its role.
KEEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
NEVER = 1 << 40


def _inserting(onward: list) -> list:
    """The costs onward if turns may first be inserted here."""
    for _ in range(2):
        onward = [min(onward[s], INSERT + onward[FOLLOWS[s]]) for s in STATES]
    return onward


#: The costs after the last turn: it must be an assistant turn, or there is none.
END = _inserting([0, NEVER, NEVER, 0])


def _edits(turn: str, state: int) -> list:
    """Edits of one turn, ``(initial, cost, next state)``; ``turn`` is the role's initial and a mark: fine, truncated or to delete."""
    initial, mark = turn
    found = [("D", DELETE, state)]
    if mark != "x":
        late = TRUNCATED if mark == "t" else 0
        if (state, initial) in KEEPS:
            found.append(("K", late, KEEPS[state, initial]))
        found.append(("R", REROLE + late, FOLLOWS[state]))
    return found


def _backward(turns: list, onward: list) -> list:
    """The costs of each state before ``turns``, given those after them."""
    for turn in reversed(turns):
        onward = _inserting([min(cost + onward[to] for _, cost, to in _edits(turn, s)) for s in STATES])
    return onward


def _forward(turns: list, reached: list) -> list:
    """The costs of arriving in each state after ``turns``, given those before them."""
    for turn in turns:
        for _ in range(2):
            for s in STATES:
                reached[FOLLOWS[s]] = min(reached[FOLLOWS[s]], reached[s] + INSERT)
        after = [NEVER] * 4
        for s in STATES:
            for _, cost, to in _edits(turn, s):
                after[to] = min(after[to], reached[s] + cost)
        reached = after
    return reached


def _start(state: int) -> list:
    return [0 if s == state else NEVER for s in STATES]


def cheapest_edits(turns: list, state: int, onward: list) -> tuple[str, int]:
    """The initials of the cheapest edits from ``state``, the ASCII-least of equal ones, and the state reached."""
    if not turns:
        return "", state
    if len(turns) > 1:
        half = len(turns) // 2
        ahead = _backward(turns[half:], onward)
        total = [a + b for a, b in zip(_forward(turns[:half], _start(state)), ahead)]
        crossings = [b if t == min(total) else NEVER for b, t in zip(ahead, total)]
        left, state = cheapest_edits(turns[:half], state, crossings)
        right, state = cheapest_edits(turns[half:], state, onward)
        return left + right, state
    costs, edits = _backward(turns, onward), ""
    while True:
        options = [(e, to, False) for e, cost, to in _edits(turns[0], state) if cost + onward[to] == costs[state]]
        if INSERT + costs[FOLLOWS[state]] == costs[state]:
            options.append(("I", FOLLOWS[state], True))
        edit, state, more = min(options)
        edits += edit
        if not more:
            return edits, state


def _pairs(initials: str, marks: str) -> list:
    return list(zip(initials, marks))


def _illegal(initials: str) -> int:
    return sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def _block_costs(initials: str, marks: str) -> list:
    """What the block costs from every state to every state, row by row."""
    return [c for s in STATES for c in _forward(_pairs(initials, marks), _start(s))]


def _onward_costs(blocks: list) -> list:
    """For the blocks of one conversation, the costs after each one."""
    onward, found = END, []
    for block in reversed(blocks):
        found.append((block["block"], onward))
        table = block["costs"]
        onward = [min(table[4 * s + t] + onward[t] for t in STATES) for s in STATES]
    return found


def _solve(block: int, initials: str, marks: str, onward: list) -> list:
    """The cheapest edits of a block from every state it may start in."""
    return [cheapest_edits(_pairs(initials, marks), s, onward) for s in (STATES if block else [0])]


def _chain(blocks: list) -> dict:
    """Follow the states from block to block: edits of each block, total cost, gaps in the turn numbers and illegal neighbours."""
    state, found, audit, illegal, distinct, last = 0, [], "", 0, 0, None
    for block in blocks:
        edits, after = block["solved"][state]
        if block["block"] == blocks[-1]["block"]:
            edits += "I" * (END[after] // INSERT)
        found.append((block["block"], block["initials"], state, edits))
        audit, state = audit + edits, after
        illegal += block["illegal"] + (_illegal(last["initials"][-1] + block["initials"][0]) if last else 0)
        distinct += block["numbers"] - bool(last and block["numbers"] and last["high"] == block["low"])
        last = block
    numbered = [b for b in blocks if b["numbers"]]
    gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0
    cost = min(c + o for c, o in zip(blocks[0]["costs"], blocks[0]["onward"]))
    return {"gaps": gaps, "illegal": illegal, "cost": cost, "audit": audit, "blocks": found}


def _remaining(block: int, initials: str, state: int, edits: str) -> list:
    """The turns that stay, in order: number of the old turn or None if inserted, and new role or None if kept."""
    at, found = 0, []
    for edit in edits:
        if edit in "IR":
            state = FOLLOWS[state]
            role = "user" if state == 2 else "assistant"
            found.append((BLOCK * block + at if edit == "R" else None, role))
        elif edit == "K":
            state = KEEPS[state, initials[at]]
            found.append((BLOCK * block + at, None))
        at += edit != "I"
    return found


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in the order of their conversation (``place``, from 0), each with its first ``fault``.

    ``blank`` turns hold white space only, ``duplicate`` ones have role and text
    of an earlier turn, and ``truncated`` ones don't end in ``.``, ``!`` or ``?``.
    Turns are ordered by ``turn``, NULL first, and equal ones by role and text.
    A NULL role or text counts as one space.  Only ``conv_id``, ``turn``,
    ``role`` and ``text`` are kept.
    """
    spaced = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = dense_sequence(turns.select("conv_id", "turn", spaced("role"), spaced("text")), ["conv_id"], ["turn", "role", "text"], "place")
    rows = rows.withColumns({"place": F.col("place") - 1, "_said": F.md5(F.to_json(F.struct("role", "text")))})
    first = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("_said").alias("_same")).agg(F.min("place").alias("_first"))
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_said") == F.col("_same")))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE[1:-1]}]"), "blank").when(F.col("place") > F.col("_first"), "duplicate")
             .when(~F.col("text").rlike(f"[.!?]{SPACE}*\\z"), "truncated"))
    return rows.select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row per conversation of :func:`find_faults`: its faults counted, and the cheapest edits that mend it.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    can't follow each other.  ``audit`` has one letter per edit: Keep (free), Rerole to user or
    assistant (2), Delete (3; the only choice for blank and duplicate turns) and Insert an empty turn (2); a truncated turn that
    stays costs 1 more.  Of equally cheap edits, the ASCII-least are taken.  ``blocks`` has the edits per block of turns,
    for :func:`repaired_turns`.
    """
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("-")
    turn = F.struct("place", "turn", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), mark.alias("mark"))
    joined = lambda field: F.array_join(F.transform("_turns", lambda t: t[field]), "")
    faulty = ("blank", "duplicate", "truncated")
    blocks = (faults.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(turn)).alias("_turns"), F.min("turn").alias("low"), F.max("turn").alias("high"),
                   *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in faulty])
              .withColumns({"initials": joined("initial"), "marks": joined("mark"), "numbers": F.size(F.array_distinct(
                  F.filter(F.col("_turns.turn"), lambda t: t.isNotNull()))).cast("long")}).drop("_turns"))
    costs = F.udf(_block_costs, "array<long>", useArrow=True)
    blocks = stored(blocks.withColumn("costs", costs("initials", "marks")), "conversation-blocks")

    onward = F.udf(_onward_costs, "array<struct<_block: long, onward: array<long>>>", useArrow=True)
    ahead = (blocks.groupBy(F.col("conv_id").alias("_conv")).agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("b"))
             .select("_conv", F.inline(onward("b"))))
    solve = F.udf(_solve, "array<struct<edits: string, state: int>>", useArrow=True)
    illegal = F.udf(_illegal, "long", useArrow=True)
    solved = (blocks.join(ahead, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
              .withColumns({"solved": solve("block", "initials", "marks", "onward"), "illegal": illegal("initials")}))
    chain = F.udf(_chain, "gaps long, illegal long, cost long, audit string, "
                          "blocks array<struct<block: long, initials: string, state: int, edits: string>>", useArrow=True)
    fields = ("block", "initials", "low", "high", "numbers", "illegal", "costs", "onward", "solved")
    whole = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("b"),
                                          *[F.sum(f).alias(f) for f in faulty])
    return whole.withColumn("c", chain("b")).select("conv_id", *faulty, "c.*")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``place`` (sorts a conversation's turns), old ``turn`` or NULL, ``role``, ``text``."""
    remaining = F.udf(_remaining, "array<struct<old: long, new_role: string>>", useArrow=True)
    blocks = plans.select(F.col("conv_id").alias("_conv"), F.inline("blocks"))
    staying = blocks.select("_conv", "block", F.posexplode(remaining("block", "initials", "state", "edits")).alias("at", "t"))
    staying = staying.select("_conv", F.struct("block", "at").alias("_place"), "t.*")
    old = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("old"))
    return staying.join(faults, old, "left").select(
        F.col("_conv").alias("conv_id"), F.col("_place").alias("place"), "turn", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
