"""Ranked search against a direct reading of its rules, on small rows made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, text, best):
    """Every document scored in full, highest first."""
    held = [(k, Counter(terms(t))) for k, t in docs if terms(t)]
    words = sum(sum(c.values()) for _, c in held)
    found = []
    for k, counts in held:
        share, score = 25 + 75 * sum(counts.values()) * len(held) // words, 0
        for t in terms(text):
            df = sum(t in c for _, c in held)
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1)))
            score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * share)) if counts[t] else 0
        if score > 0:
            found.append((-score, k is None, k or 0))
    return [(rank, None if none else k, -score) for rank, (score, none, k) in enumerate(sorted(found)[:best], 1)]


@pytest.fixture(scope="module")
def docs():
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{min(int(x), 40)}" for x in draw.pareto(0.7, size=draw.integers(1, 60))) for _ in range(300)]
    odd = [None, "", " .,! ", "Zeta ALPHA-zeta", "ÉTÉ été Été", "w1 " * 5000, "漢字 w2_w3\x7fw4"]
    return [*enumerate(texts + texts[:40] + [texts[7]] * 30 + odd), (None, texts[3]), (5, texts[9])]


QUERIES = ["w0 w1 w2", "w5 w5 W9 zeta", "été ÉTÉ", None, "", "nowhere", "w0", "w3 w7 w11 w19 w23 alpha w2 w2", "漢字"]


@pytest.mark.parametrize("places, queries", [(1 << 25, 500), (700, 4)])
def test_search_equals_full_scores(spark, docs, monkeypatch, places, queries):
    monkeypatch.setattr(search, "BLOCK_PLACES", places)
    monkeypatch.setattr(search, "QUERY_BLOCK", queries)
    monkeypatch.setattr(search, "SECTION_BYTES", 100)
    monkeypatch.setattr(search, "FIRST_READ", 4)
    table = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, row string").repartition(3)
    asked = spark.createDataFrame([*enumerate(QUERIES)], "item_id int, text string")
    found = {k: [] for k in range(len(QUERIES))}
    for r in search.search(table, asked).collect():
        found[r.item_id].append((r.rank, r.doc_id, r.score))
    assert {k: sorted(v) for k, v in found.items()} == {k: ranked(docs, q, 10) for k, q in enumerate(QUERIES)}


def test_search_reads_only_part_of_the_lists():
    draw = np.random.default_rng(1)
    ids, impacts = np.arange(5000), draw.integers(1, 1000, 10_000)
    docs = np.concatenate((ids, ids))
    lists = search.ImpactLists(ids, docs, np.repeat([0, 1], 5000), impacts, 2)
    looked_up = []

    class Places(np.ndarray):
        def __getitem__(self, key):
            looked_up.append(np.size(key[1]))
            return np.asarray(self)[key]

    lists.place = lists.place.view(Places)
    scores, found = lists.best(np.array([0, 1]), np.array([1, 2]), 3, *[np.zeros(0, np.int64)] * 2)
    full = impacts[:5000] + 2 * impacts[5000:]
    order = np.lexsort((ids, -full))[:3]
    assert found.tolist() == order.tolist() and scores.tolist() == full[order].tolist()
    assert sum(looked_up) < 2000


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.search(none, asked).count() == 0
    assert search.search(spark.createDataFrame([(1, "a")], none.schema), asked.limit(0)).count() == 0
