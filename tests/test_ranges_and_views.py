"""Range joins against brute force, and flights offered to SQL users."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tarmac.operators.joins import join_ranges
from tarmac.plans.exploration import delay_cohort_counts_job
from tarmac.plans.sql_views import delayed_flights_job

OPEN = float("inf")


def pairs_by_hand(values, ranges):
    return Counter((k, n) for k, v in values for n, low, high in ranges
                   if v is not None and (-OPEN if low is None else low) <= v < (OPEN if high is None else high))


@pytest.mark.parametrize("ranges", [
    [], [(0, None, None)], [(0, 5.0, 5.0), (1, 9.0, 3.0), (2, None, 5.0), (3, 5.0, None)],
    [(k, float(k), k + 1.0) for k in range(300)] + [(300, None, 0.0), (301, 300.0, None), (302, 10.0, 250.0)],
    [(0, 1.0, 1e12), (1, 2.0, 3.0), (2, 2.5, 2.75)]])
def test_range_join_equals_brute_force(spark, ranges):
    values = [*enumerate([None, -1.0, 0.0, 2.5, 5.0, 5.0, 299.5, 300.0, 1e12, 1e300, *np.arange(0, 310, 7.5).tolist()])]
    found = join_ranges(spark.createDataFrame(values, "k int, v double"), "v",
                        spark.createDataFrame(ranges, "n int, low double, high double"), "low", "high")
    assert Counter((r.k, r.n) for r in found.collect()) == pairs_by_hand(values, ranges)


def test_range_join_of_many_bands(spark):
    edges = np.sort(np.random.default_rng(6).gamma(2.0, 100.0, 10_001))
    edges[::50] = edges[::50].round()
    edges.sort()
    bands = [(k, None if k == 0 else float(a), None if k == 9999 else float(b)) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    values = np.concatenate((edges[::7], np.linspace(-10, 3000, 5000)))
    found = join_ranges(spark.createDataFrame([*enumerate(values.tolist())], "k int, v double"), "v",
                        spark.createDataFrame(bands, "n int, low double, high double"), "low", "high").collect()
    want = np.clip(np.searchsorted(edges, values, side="right") - 1, 0, 9999)
    assert {(r.k, r.n) for r in found} == set(enumerate(want.tolist())) and len(found) == len(values)


def test_delayed_flights_through_views_and_function(spark, small_dir):
    found = delayed_flights_job(spark, small_dir)
    counts = {r["min_dep_delay"]: r["count"] for r in found.groupBy("min_dep_delay").count().collect()}
    assert counts == {r.minutes: r.num_flights for r in delay_cohort_counts_job(spark, small_dir).collect()}
    for minutes in (10, 15, 20):
        view = spark.table(f"delayed_{minutes}")
        rows = found.where(found.min_dep_delay == minutes).drop("min_dep_delay")
        assert Counter(map(tuple, view.collect())) == Counter(map(tuple, rows.collect()))
        assert "PushedFilters: [IsNotNull(dep_delay), GreaterThanOrEqual(dep_delay,10.0)" in view._jdf.queryExecution().toString()
    by_function = spark.sql("SELECT * FROM delayed_by(15)")
    assert Counter(map(tuple, by_function.collect())) == Counter(map(tuple, spark.table("delayed_15").collect()))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1

    # Once the stored flights are replaced, the same names show the new rows.
    before = spark.table("delayed_10").count()
    delayed_flights_job(spark, small_dir.replace("sf0.001", "sf0.01"))
    assert spark.table("delayed_10").count() > before
