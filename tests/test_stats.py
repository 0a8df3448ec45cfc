"""Delay statistics checked against pandas on the typed flights."""

from __future__ import annotations

import math

import numpy as np

from tarmac.operators import stats
from tarmac.plans import exploration
from tarmac.plans.inputs import flights


def test_conditional_quantile_is_exact(spark, small_dir):
    pdf = flights(spark, small_dir).toPandas()
    out = stats.conditional_quantile(flights(spark, small_dir), stats.TAIL_PROBABILITY, 10).collect()
    assert out
    for r in out:
        vals = np.sort(pdf.loc[(pdf.dep_delay == r["dep_delay"]) & pdf.arr_delay.notna(), "arr_delay"].values)
        n = len(vals)
        assert n == r["numflights"]
        k = math.ceil(stats.TAIL_PROBABILITY * n)
        assert r["arrival_delay"] == vals[k - 1]


def test_support_trimmed_fit(spark, small_dir):
    pdf = flights(spark, small_dir).toPandas()
    g = pdf[pdf.dep_delay.notna()].groupby("dep_delay").agg(
        n=("arr_delay", "count"), m=("arr_delay", "mean")).reset_index()
    out = {r["thresh"]: r for r in exploration.support_trimmed_fit_job(spark, small_dir).collect()}
    for t in (0, 10, 50):
        keep = g[g.n > t]
        assert out[t]["num_removed"] == len(pdf) - keep.n.sum()
        want = (keep.m * keep.n).mean() / (keep.dep_delay * keep.n).mean()
        assert abs(out[t]["lm"] - round(want, 2)) <= 0.0100001


def test_bayes_table_brute_force(spark, mid_dir):
    from tarmac.operators.splits import join_train_days
    df = join_train_days(flights(spark, mid_dir), train=True)
    edges = [31.0, 600.0, 1000.0, 1400.0]
    out = {(r["band"], r["delay_thresh"]): r for r in stats.bayes_table(df, edges).collect()}
    pdf = df.toPandas()
    pdf = pdf[pdf.dep_delay.notna() & pdf.distance.notna()]
    for (b, k), r in out.items():
        hi = edges[b + 1] if b + 1 < len(edges) else float("inf")
        cell = pdf[(pdf.distance >= edges[b]) & (pdf.distance < hi)
                   & (pdf.dep_delay >= k) & (pdf.dep_delay < k + 1)]
        assert len(cell) == r["num_flights"]
        assert math.isclose((cell.arr_delay < 15).mean(), r["frac_ontime"])
    thresholds = stats.bayes_thresholds(stats.bayes_table(df, edges)).collect()
    assert len(thresholds) == len({b for b, _ in out})


def test_contingency_cells_sum_to_total(spark, mid_dir):
    for r in exploration.contingency_sweep_job(spark, mid_dir).collect():
        assert r["true_positives"] + r["false_positives"] + r["false_negatives"] \
            + r["true_negatives"] == r["total"]


def test_ontime_by_hour_odd_clocks(spark):
    # Made-up flights: a 2400 clock, a clock that is not a number, a NULL
    # carrier, a NULL arrival and an arrival exactly at the 15-minute limit.
    rows = [("AA", "2400", 3.0), ("AA", "0015", 20.0), ("AA", "0905", 15.0),
            ("AA", "0959", -4.0), ("AA", "xx05", 1.0), (None, "0905", 0.0),
            ("DL", "0905", None), ("DL", "1730", 14.9)]
    df = spark.createDataFrame(rows, "unique_carrier string, crs_dep_time string, arr_delay double")
    got = {(r["unique_carrier"], r["dep_hour"]): (r["num_flights"], r["num_ontime"], r["frac_ontime"])
           for r in stats.ontime_by_hour(df).collect()}
    assert got == {("AA", 0): (2, 1, 0.5), ("AA", 9): (2, 1, 0.5), ("AA", None): (1, 1, 1.0),
                   (None, 9): (1, 1, 1.0), ("DL", 17): (1, 1, 1.0)}
