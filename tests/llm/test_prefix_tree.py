"""The tree of shared openings against brute force, on conversations made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tarmac.llm import prefix_tree


def brute_force(turns, conversations):
    said = defaultdict(list, {c: [] for c in conversations})
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(rows)] for c, rows in said.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        found.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children),
                   len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("branch", [10_000, 4])
def test_tree_equals_brute_force(spark, monkeypatch, branch):
    monkeypatch.setattr(prefix_tree, "BRANCH_CONVERSATIONS", branch)
    draw = np.random.default_rng(4)
    turns = [(conv, turn, "user" if turn % 2 else "bot", f"é{draw.integers(3)}" * (turn + 1))
             for conv in range(60) for turn in range(draw.integers(1, 6))]
    turns += [(conv, turn, "user", "same") for conv in range(100, 140) for turn in range(3)]
    turns += [(200, None, None, None), (200, 0, "bot", ""), (201, 3, "", None), (-5, 1, "user", "same"), (None, 1, "a", "b")]
    turns += [(202, turn, "user", f"{turn}") for turn in range(400)]
    known = [*range(60), 100, 300, 301, 301, None]
    found = prefix_tree.prefix_tree(
        spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(7),
        spark.createDataFrame([(c,) for c in known], "conv_id int")).collect()
    assert len({(r.conv_id, r.depth) for r in found}) == len(found)
    assert {tuple(r) for r in found} == brute_force(turns, [c for c in known if c is not None])


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(none).count() == 0


def test_node_table_has_a_slot_for_each_code():
    a, b = np.random.default_rng(2).integers(-2**63, 2**63, (2, 5000))
    a[:100] = a[0]
    table = prefix_tree.NodeTable(a, b)
    assert sorted(table.slots(a, b)) == list(range(5000))
    assert (table.slots(b, a) == -1).all()
