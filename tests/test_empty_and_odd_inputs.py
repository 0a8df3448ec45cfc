"""Empty tables, months that become empty, and malformed lines of any length."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators import evaluate, stats


def test_sweeps_over_nothing_keep_their_rows(spark):
    none = spark.createDataFrame([], "dep_delay double, arr_delay double, taxi_out double, taxi_in double, distance double")
    sweep = stats.contingency_sweep(none)
    assert [r.total for r in sweep.collect()] == [0] * len(stats.SWEEP_THRESHOLDS)
    assert [r.accuracy for r in stats.contingency_rates(sweep).collect()] == [None] * len(stats.SWEEP_THRESHOLDS)
    assert [(r.num_removed, r.lm) for r in stats.support_trimmed_fit(none).collect()] == [(0, None)] * len(stats.SUPPORT_CUTS)
    assert {(r.column_name, r["count"], r.q50) for r in stats.describe_columns(none).collect()} == {(c, 0, None) for c in none.columns}
    scored = spark.createDataFrame([], "p double, y double")
    assert [r.num_1_as_1 for r in evaluate.confusion_sweep(scored, (0.5, 0.7)).collect()] == [0, 0]


def test_airports_ranked_by_delay(spark):
    rows = [("AAA", 10.0, 1.0)] * 120 + [("BBB", 30.0, 1.0)] * 110 + [("CCC", 99.0, 1.0)] * 5
    table = spark.createDataFrame(rows, "origin string, dep_delay double, arr_delay double").withColumn("fl_date", F.lit("2018-05-01").cast("date"))
    found = stats.airport_delay_ranking(table, min_flights=100).collect()
    assert [r[0] for r in found] == ["BBB", "AAA"]
