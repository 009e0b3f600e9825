"""Repair and prefix tree of conversations on small made-up turns, odd rows included."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from keelson.llm import conversation_repair as repair
from keelson.llm import prefix_tree as tree

TURNS = "conv_id long, turn long, role string, text string"


def least_edits(role, doomed, cut, order):
    """All edit lists up to a length, the cheapest and then first one."""
    allowed, best = order.allowed(), None
    made, letters = order.made_states(), order.letters
    stack = [(0, "", 0, 0, ())]
    while stack:
        cost, audit, row, state, states = stack.pop()
        if best and (cost, audit) > best[:2] and cost >= best[0] or cost > 4 * len(role) + 6:
            continue
        if row == len(role) and (state == 0 or letters[state] in order.last):
            if best is None or (cost, audit) < best[:2]:
                best = (cost, audit, states)
            continue
        for to in made:
            if allowed[state, to]:
                stack.append((cost + 3, audit + "I", row, to, (*states, to)))
        if row == len(role):
            continue
        stack.append((cost + 4, audit + "D", row + 1, state, (*states, state)))
        if not doomed[row]:
            extra = 3 * int(cut[row])
            if role[row] and allowed[state, role[row]]:
                stack.append((cost + extra, audit + "K", row + 1, role[row], (*states, role[row])))
            for to in made:
                if allowed[state, to]:
                    stack.append((cost + extra + 3, audit + "R", row + 1, to, (*states, to)))
    return best


WITH_TOOLS = repair.RoleOrder(
    after=(("", "su"), ("s", "u"), ("u", "at"), ("t", "a"), ("a", "u")), made=("assistant", "user", "tool"))


@pytest.mark.parametrize("order", [repair.CHAT, WITH_TOOLS])
def test_edits_equal_all_edit_lists(order):
    draw = random.Random(5)
    counts = [draw.randrange(0, 5) for _ in range(60)]
    n = sum(counts)
    role = np.array([draw.randrange(len(order.letters)) for _ in range(n)])
    doomed = np.array([draw.random() < 0.2 for _ in range(n)])
    cut = np.array([draw.random() < 0.2 for _ in range(n)]) & ~doomed
    edits = repair.cheapest_edits(np.array(counts), role, doomed, cut, order)
    at = 0
    for i, count in enumerate(counts):
        rows = slice(at, at + count)
        cost, audit, _ = least_edits(role[rows], doomed[rows], cut[rows], order)
        got = edits.letters[edits.first[i] : edits.first[i + 1]]
        assert (edits.cost[i], "".join(repair.EDITS[x] for x in got)) == (cost, audit)
        at += count


def test_repair_of_odd_rows(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"), (2, None, None, None),
            (None, 5, "assistant", "Well."), (3, 1, "system", "Be kind."), (3, 3, "user", "Why?")]
    turns = spark.createDataFrame([(*r, 9, "x") for r in rows], TURNS + ", cost int, plan string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
             for r in repair.repair_report(turns).collect()}
    assert found == {1: (0, 0, 1, 1, 1, 7, "KDK"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "IK"),
                     3: (1, 0, 0, 0, 0, 3, "KKI")}
    repaired = repair.repair(turns).where("conv_id = 3").orderBy("place").collect()
    assert [(r.edit, r.role, r.text) for r in repaired] == [
        ("K", "system", "Be kind."), ("K", "user", "Why?"), ("I", "assistant", "")]
    assert repair.repair_report(turns.limit(0)).count() == 0
    named = turns.select(turns.conv_id.cast("string").alias("conv_id"), "turn", "role", "text")
    assert repair.repair_report(named).where("conv_id = '1'").first().audit == "KDK"


def test_a_very_long_conversation(spark):
    turns = spark.range(60_000).selectExpr(
        "7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    row = repair.repair_report(turns).first()
    assert (row.cost, row.audit) == (0, "K" * 60_000)


def test_extend_equals_a_scan():
    draw = np.random.default_rng(2)
    values = draw.integers(0, 4, 50)
    levels = tree.sparse_table(values)
    for start, least, step in itertools.product(range(51), range(5), (1, -1)):
        scan, at = 0, start
        while 0 <= at < 50 and values[at] >= least:
            scan, at = scan + 1, at + step
        assert tree.extend(levels, np.array([start]), np.array([least]), step)[0] == scan


def test_tree_over_several_ranges(spark):
    # Made-up turns: conversations over two letters share most of their beginnings.
    draw = random.Random(8)
    convs = {i: [("user", draw.choice("ab")) for _ in range(draw.randrange(0, 7))] for i in range(1, 300)}
    rows = [(conv, place, *turn, "x") for conv, turns in convs.items() for place, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "a", "x")],
                                  "conv_id long, place int, role string, text string, part string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = {(r.conv_id, r.depth): r for r in tree.prefix_tree(turns, ids).collect()}
    members = {}
    for conv, path in convs.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(conv)
    assert len(found) == len(members)
    for path, inside in members.items():
        node = found[min(inside), len(path)]
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[: len(p)] == p and q != p for q in members)]
        assert node.n_convs == len(inside)
        assert node.parent_conv_id == (min(members[path[:-1]]) if path else None)
        assert node.n_children == sum(len(p) == len(path) + 1 for p in below)
        assert node.n_leaves == len(leaves)
        assert node.saved_tokens == sum(len(members[p]) - 1 for p in below if p)
    assert tree.prefix_tree(turns.limit(0), ids.limit(0)).count() == 0
    assert tree.prefix_tree(turns.limit(0), ids).collect()[0].n_convs == len(convs)
