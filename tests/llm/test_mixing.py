"""Mixing sources: targets by hand, exact shares, and a tree that deals every block once."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm import mixing


def targets_by_hand(sizes, weights, share, most):
    """Water poured by weight; what runs over goes to the rest."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    given, rest = {}, share * sum(sizes.values())
    while len(given) < len(names):
        open_names = [s for s in names if s not in given]
        unit = rest / sum(weight[s] for s in open_names)
        full = [s for s in open_names if weight[s] * unit > most * sizes[s]]
        for s in full or open_names:
            given[s] = most * sizes[s] if full else weight[s] * unit
        rest = share * sum(sizes.values()) - sum(given.values())
    return given


@pytest.fixture(scope="module")
def docs():
    draw = np.random.default_rng(3)
    rows = [(k, "word " * int(draw.integers(0, 300)), f"s{min(int(draw.pareto(1)), 4)}") for k in range(800)]
    odd = [(None, "null id\x0bhere", "s1"), (7, None, "s0"), (8, "", "empty"), (9, "a b", None), (9, "a b", None),
           (10, "é " * 40_000, "long"), (11, "漢 字", "\U0001f600"), (12, "x", "￿")]
    return rows + odd


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.mark.parametrize("block, shard", [(2048, 5000), (50, 100)])
def test_each_source_gives_its_target(spark, docs, monkeypatch, block, shard):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", block)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", shard)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, row string")
    found, mix = mixing.mix_sources(table.repartition(5), [3.0, 1.0, 2.0], 1.5, 2.0)
    found, mix = found.collect(), mix.collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in found) == Counter((k, s, size(t)) for k, t, s in docs)

    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    want = targets_by_hand(sizes, [3, 1, 2], 1.5, 2)
    assert target == pytest.approx(want)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 2 + want[source] / 500

    # No word of a source is taken more than once above another.
    source, times = {r.row: (r.source, r["size"]) for r in found}, defaultdict(Counter)
    for m in mix:
        times[m.row].update(range(m.start, m.start + m.words))
    for name in sizes:
        counts = {times[row][k] for row, (s, n) in source.items() if s == name for k in range(n)}
        assert not counts or max(counts) - min(counts) <= 1
    places = defaultdict(list)
    for m in mix:
        places[m.shard].append(m.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())

    again, _ = mixing.mix_sources(table.repartition(3, "text"), [3.0, 1.0, 2.0], 1.5, 2.0)
    key = lambda r: (r.doc_id, r.source, r["size"], r.taken)
    assert Counter(map(key, again.collect())) == Counter(map(key, found))


def test_tree_deals_every_draw_to_one_shard():
    quotas = np.array([1000, 0, 37, 4])
    dealt = [mixing.shard_quotas(quotas, 13, k, 5) for k in range(13)]
    for source, quota in enumerate(quotas):
        ranges = [(int(first[source]), int(count[source])) for first, count in dealt]
        assert sorted(d for a, n in ranges for d in range(a, a + n)) == list(range(quota))
    assert {int(count.sum()) for _, count in dealt} <= {79, 80, 81}
    # A shard's share of a source is drawn by chance: its mean and spread are those of a shuffled deck.
    counts = [mixing.shard_quotas(quotas, 4, 1, seed)[1][2] for seed in range(400)]
    assert abs(np.mean(counts) - 37 / 4) < 0.6 and 5 < np.var(counts) < 9


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permuted_is_an_order(size):
    assert sorted(mixing.permuted(np.arange(size), size, 3)) == list(range(size))


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert [t.count() for t in mixing.mix_sources(none, [1.0], 1.5, 2.0)] == [0, 0]
    blank = spark.createDataFrame([(1, None, "a"), (2, "", None)], none.schema)
    assert [r.taken for r in mixing.mix_sources(blank, [1.0], 1.5, 2.0)[0].collect()] == [0, 0]
