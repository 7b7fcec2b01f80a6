"""Chat transcripts repaired into legal turn orders at least cost, then rendered.

A legal conversation is an optional system turn followed by user and assistant turns that
alternate and end with the assistant. Turns out of order are merged with the turn before, given
another role, or preceded by empty turns, whichever repairs the whole conversation at the least
total cost. The choice is a shortest path over (turn, role spoken last), found by dynamic
programming.

Paths through consecutive stretches of turns combine, so long conversations are cut into parts of
bounded length: each part is summed up by its cost between every pair of states, the states at
the cuts are chosen from these sums, and each part is then repaired on its own.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: The states of the automaton: nothing said yet, or the role that spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE_COST, INSERT_COST, RELABEL_COST, LABEL_COST = 2, 3, 6, 1
TURNS_PER_PART = 256
#: Parts whose costs are combined in one step; more are combined level by level.
PARTS_PER_STEP = 1024
#: Parts that hold the turns without a number, dealt by a hash.
UNNUMBERED_PARTS = 16


def _insertions(state: int, target: int) -> tuple[int, ...] | None:
    """The fewest turns to insert so that ``target`` may follow ``state``; None if it never may."""
    paths = [()]
    for _ in NEXT:
        for path in paths:
            if target in NEXT[path[-1] if path else state]:
                return path
        paths = [(*path, step) for path in paths for step in NEXT[path[-1] if path else state]]
    return None


def _moves(role: int) -> list[tuple[int, int, int, bool, tuple[int, ...]]]:
    """Every way to place a turn: state before, state after, cost, whether merged, turns inserted before it."""
    found = []
    for state, target in product(range(4), (SYSTEM, USER, ASSISTANT)):
        label = 0 if role == target else RELABEL_COST if role else LABEL_COST
        if state == target:
            found.append((state, target, label + MERGE_COST, True, ()))
        if (inserted := _insertions(state, target)) is not None:
            found.append((state, target, label + INSERT_COST * len(inserted), False, inserted))
    return found


#: By role: 0 stands for a missing or unknown one, which any role may replace cheaply.
MOVES = [_moves(role) for role in range(4)]
ENDINGS = [INSERT_COST * len(_insertions(s, ASSISTANT) + (ASSISTANT,)) if s != ASSISTANT else 0 for s in range(4)]


def repair(roles, entry: int = START, leave: int | None = None) -> tuple[int, list[tuple]]:
    """The cheapest moves through ``roles`` from state ``entry`` to ``leave``, with their cost.

    Without ``leave`` the conversation ends here, and completing it counts too. Among equal costs
    the first move in order of states wins, so results repeat.
    """
    costs, steps = {entry: 0}, []
    for role in roles:
        best: dict[int, tuple] = {}
        for move in MOVES[role]:
            if move[0] in costs and (move[1] not in best or costs[move[0]] + move[2] < best[move[1]][0]):
                best[move[1]] = (costs[move[0]] + move[2], move)
        costs = {state: cost for state, (cost, _) in best.items()}
        steps.append(best)
    state = min(costs, key=lambda s: costs[s] + ENDINGS[s]) if leave is None else leave
    total = costs[state] + (ENDINGS[state] if leave is None else 0)
    path = []
    for best in reversed(steps):
        path.append(best[state][1])
        state = path[-1][0]
    return total, path[::-1]


def _part_costs(roles) -> np.ndarray:
    """The cost of a part from each state (row) to each state (column)."""
    table = np.full((4, 4), np.inf)
    np.fill_diagonal(table, 0)
    for role in roles:
        step = np.full((4, 4), np.inf)
        for before, after, cost, *_ in MOVES[role]:
            step[before, after] = min(step[before, after], cost)
        table = (table[:, :, None] + step[None]).min(axis=1)
    return table


def _sum_up_roles(roles: pd.Series) -> pd.Series:
    return pd.Series([_part_costs(r).ravel() for r in roles])


def _sum_up_parts(costs: pd.Series) -> pd.Series:
    def combined(tables) -> np.ndarray:
        total = tables[0].reshape(4, 4)
        for table in tables[1:]:
            total = (total[:, :, None] + table.reshape(4, 4)[None]).min(axis=1)
        return total.ravel()

    return pd.Series([combined(t) for t in costs])


def _states_between(costs: pd.Series, entry: pd.Series, leave: pd.Series) -> pd.Series:
    """The states at the cuts of consecutive parts, both ends included."""

    def walk(tables, first: int, last: int) -> list[int]:
        reached, back = np.full(4, np.inf), []
        reached[first] = 0
        for table in tables:
            total = reached[:, None] + table.reshape(4, 4)
            back.append(total.argmin(axis=0))
            reached = total.min(axis=0)
        states = [int(np.argmin(reached + ENDINGS)) if last < 0 else last]
        for best in reversed(back):
            states.append(int(best[states[-1]]))
        return states[::-1]

    return pd.Series([walk(*x) for x in zip(costs, entry, leave)])


def _cut_states(parts: DataFrame) -> DataFrame:
    """For each part (``conv``, ``part``, ``costs``) its states ``entry`` and ``leave``, and whether it is the ``last``."""
    groups = parts.groupBy("conv", F.expr(f"part div {PARTS_PER_STEP}").alias("step")).agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    groups = groups.withColumn("costs", F.col("parts.costs"))
    if (parts.agg(F.max("part")).first()[0] or 0) < PARTS_PER_STEP:
        groups = groups.withColumns({"entry": F.lit(START), "leave": F.lit(-1), "last": F.lit(True)})
    else:
        above = _cut_states(groups.select("conv", F.col("step").alias("part"), F.pandas_udf(_sum_up_parts, "array<double>")("costs").alias("costs")))
        groups = groups.join(above.withColumnRenamed("part", "step"), ["conv", "step"])
    between = F.pandas_udf(_states_between, "array<int>")
    cuts = groups.withColumn("states", between("costs", "entry", "leave")).select("conv", "parts", "states", "last", F.posexplode("parts.part").alias("k", "part"))
    return cuts.select("conv", "part", F.expr("states[k]").alias("entry"), F.expr("states[k + 1]").alias("leave"), (F.col("last") & (F.col("k") == F.size("parts") - 1)).alias("last"))


def _render(roles: pd.Series, texts: pd.Series, entry: pd.Series, leave: pd.Series, last: pd.Series) -> pd.DataFrame:
    """Write parts as marked-up turns; a turn is closed where the next begins, so that it may go on in the next part."""
    rows = []
    for role, text, first, to, ends in zip(roles, texts, entry, leave, last):
        cost, moves = repair(role, first, None if ends else to)
        out, merged, relabelled, inserted = [], 0, 0, 0
        for said, (before, target, _, joined, gaps), words in zip(role, moves, text):
            for state in () if joined else (*gaps, target):
                out.append(("" if before == START else "<|end|>\n") + f"<|{ROLES[state - 1]}|>\n")
                before = state
            out.append(("\n" if joined else "") + (words or "").replace("<|", "< |"))
            merged, relabelled, inserted = merged + joined, relabelled + (said != target), inserted + len(gaps)
        if ends:
            state = moves[-1][1]
            missing = () if state == ASSISTANT else (*_insertions(state, ASSISTANT), ASSISTANT)
            out += [f"<|end|>\n<|{ROLES[s - 1]}|>\n" for s in missing] + ["<|end|>\n"]
            inserted += len(missing)
        rows.append(("".join(out), cost, merged, relabelled, inserted))
    return pd.DataFrame(rows, columns=["text", "cost", "merged", "relabelled", "inserted"])


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations.

    ``turns`` needs ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; other columns are
    not read. Returns one row per conversation of up to 256 turn numbers, and one row per 256
    numbers of a longer one: ``conv_id``, ``part``, ``turns`` (source turns), ``cost``, ``merged``,
    ``relabelled``, ``inserted`` and the marked-up ``text``. The texts of a conversation's parts,
    in order and joined without a gap, are the whole conversation.

    Turns are ordered by number, then role and text. Turns without a number, or with a negative
    one, come first. Rows equal in number, role and text are one turn; equal turns without a number are
    all kept. A missing text is empty; missing and
    unknown roles are given whichever role costs least. Turns without a conversation are rendered
    each as one of their own. ``<|`` inside a text gets a space, so texts cannot forge turns.
    """
    numbered = F.col("turn") >= 0
    order = F.pmod(F.xxhash64("role", "text"), F.lit(UNNUMBERED_PARTS))
    role = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role"))), F.lit(0)).cast("int")
    rows = turns.select(
        F.struct("conv_id", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("own")).alias("conv"),
        F.when(numbered, F.expr(f"turn div {TURNS_PER_PART}") + UNNUMBERED_PARTS).otherwise(order).alias("part"),
        F.struct(F.when(numbered, F.col("turn")).alias("turn"), role.alias("role"), "text").alias("said"),
    )
    numbers = F.col("said.turn").isNotNull()
    said = F.concat(F.collect_set(F.when(numbers, F.col("said"))), F.collect_list(F.when(~numbers, F.col("said"))))
    parts = rows.groupBy("conv", "part").agg(F.sort_array(said).alias("said"))
    cuts = _cut_states(parts.select("conv", "part", F.pandas_udf(_sum_up_roles, "array<double>")("said.role").alias("costs")))
    render = F.pandas_udf(_render, "text string, cost int, merged int, relabelled int, inserted int")
    repaired = parts.join(cuts, ["conv", "part"]).withColumn("out", render("said.role", "said.text", "entry", "leave", "last"))
    return repaired.select("conv.conv_id", (F.col("part") - UNNUMBERED_PARTS).alias("part"), F.size("said").alias("turns"), "out.cost", "out.merged", "out.relabelled", "out.inserted", "out.text")
