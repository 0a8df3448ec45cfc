"""Time-range window means checked against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators.windows import range_window_means, rolling_mean, slot_window_means

T0 = dt.datetime(2018, 3, 1, 9, 0, 0)


def brute_mean(rows, i, lo, hi, order_idx, key_idx, val_idx):
    r = rows[i]
    if r[order_idx] is None:
        return None
    vals = [x[val_idx] for x in rows
            if x[key_idx] == r[key_idx] and x[order_idx] is not None
            and r[order_idx] + lo <= x[order_idx] <= r[order_idx] + hi and x[val_idx] is not None]
    return sum(vals) / len(vals) if vals else None


@pytest.mark.parametrize("lo,hi,bucket", [(-3600, -1, 3600), (0, 11, 5), (-5, 5, 3), (-20, 0, 7)])
def test_range_window_means_matches_brute_force(spark, lo, hi, bucket):
    rng = random.Random(lo * 31 + hi)
    rows = []
    for i in range(300):
        key = rng.choice(["HUB", "HUB", "HUB", "B", "C", None])
        order = None if rng.random() < 0.05 else rng.randint(0, 20000 if lo < -100 else 60)
        val = None if rng.random() < 0.1 else float(rng.randint(-20, 90))
        rows.append((i, key, order, val))
    rows += [rows[3], rows[3], rows[10]]  # repeated rows each count
    df = spark.createDataFrame(rows, "rid int, k string, o bigint, v double")
    out = range_window_means(df, ["k"], "o", {"m": F.col("v")}, lo, hi, bucket)
    got = sorted((r["rid"], r["m"]) for r in out.collect())
    want = sorted((rows[i][0], brute_mean(rows, i, lo, hi, 2, 1, 3)) for i in range(len(rows)))
    assert len(got) == len(want)
    for (ra, a), (rb, b) in zip(got, want):
        assert ra == rb
        assert (a is None and b is None) or abs(a - b) < 1e-9, (ra, a, b)


def test_trailing_hour_excludes_same_second_and_edges(spark):
    t = T0
    rows = [("X", t, 100.0), ("X", t, 5.0), ("X", t - dt.timedelta(seconds=1), 1.0),
            ("X", t - dt.timedelta(seconds=3600), 2.0), ("X", t - dt.timedelta(seconds=3601), 50.0),
            ("X", None, 7.0)]
    df = spark.createDataFrame(rows, "origin string, dep_time timestamp, dep_delay double")
    out = rolling_mean(df, "origin", "dep_time", {"avg": "dep_delay"})
    at_t = [r["avg"] for r in out.collect() if r["dep_time"] == t]
    assert at_t == [1.5, 1.5]
    assert [r["avg"] for r in out.collect() if r["dep_time"] is None] == [None]


def _slot_case(spark, align):
    rows = [("A", dt.datetime(2018, 1, 1, 10, 2), 10.0), ("A", dt.datetime(2018, 1, 1, 10, 4), 0.0),
            ("A", dt.datetime(2018, 1, 1, 10, 30), 20.0), ("A", dt.datetime(2018, 1, 1, 11, 1), 60.0)]
    df = spark.createDataFrame(rows, "origin string, wheels_off timestamp, dep_delay double")
    out = slot_window_means(df, "origin", "wheels_off", {"m": "dep_delay"}, align=align)
    return [r["m"] for r in out.orderBy("wheels_off").collect()]


def test_leading_slot_window_skips_zero(spark):
    assert _slot_case(spark, "leading") == [15.0, 15.0, 40.0, 60.0]


def test_trailing_slot_window(spark):
    assert _slot_case(spark, "trailing") == [10.0, 10.0, 15.0, 40.0]


def test_rows_without_a_time_are_kept_and_see_nothing(spark):
    rows = [("A", None, 5.0)] * 3 + [("A", 10, 1.0), ("A", 12, 3.0), ("B", None, None)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    out = range_window_means(df, ["k"], "t", {"m": F.col("v")}, -5, -1, 5)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(*r, 1.0 if r[1] == 12 else None) for r in rows], key=str)
