"""The flight board, aircraft in the taxi queue, decision methods and drift of requests.

All flights and requests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.operators.evaluate import compare_decisions, input_drift
from tarmac.operators.stats import band_threshold
from tarmac.operators.windows import count_under_way
from tarmac.streaming import board

START = dt.datetime(2018, 3, 1)
EVENT = ("msg_id long, event_type string, event_time timestamp, fl_date date, unique_carrier string, origin string, "
         "dest string, crs_dep_time timestamp, dep_delay double, taxi_out double, arr_delay double")


def test_board_is_the_same_for_any_order_and_after_a_repeated_batch(spark, tmp_path):
    draw = np.random.default_rng(4)
    rows = []
    for k in range(300):
        flight, stage = int(draw.integers(0, 60)), int(draw.integers(0, 4))
        date = None if flight == 7 else (START + dt.timedelta(days=flight % 5 * 20)).date()
        rows.append((k, [*board.STAGES, "other"][stage], START + dt.timedelta(minutes=int(draw.integers(0, 9))), date,
                     "AA", "X", None if flight == 8 else "Y", START + dt.timedelta(hours=flight), float(k), None, float(-k)))
    flights = defaultdict(list)
    for r in rows:
        if r[1] in board.STAGES:
            flights[r[3:8]].append((board.STAGES.index(r[1]), r[2], r[0], r[8], r[9], r[10]))
    expected = {(*key, board.STAGES[max(found)[0]], max(found)[1], *max(found)[3:], len(found)) for key, found in flights.items()}
    for name, order in (("a", rows), ("b", rows[::-1])):
        write = board.board_writer(f"{tmp_path}/{name}")
        for batch in (0, 1, 1, 2):  # the second batch runs twice, as after a restart
            write(spark.createDataFrame(order[batch * 100:(batch + 1) * 100], EVENT), batch)
        found = board.read_board(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert board.read_board(spark, f"{tmp_path}/none").count() == 0


def test_count_under_way_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = []
    for _ in range(500):
        start = START + dt.timedelta(minutes=int(draw.integers(0, 3000)))
        rows.append(("HUB" if draw.random() < 0.6 else "XY"[draw.integers(2)], start,
                     start + dt.timedelta(minutes=int(draw.choice([-5, 0, 1, 20, 2000])))))
    rows += rows[:20]
    found = count_under_way(spark.createDataFrame(rows + [("HUB", None, START)], "origin string, off timestamp, up timestamp"),
                            "origin", "off", "up", "others")
    assert Counter(map(tuple, found.collect())) == Counter(
        (*r, sum(o[0] == r[0] and o[1] <= r[1] < o[2] for k, o in enumerate(rows) if k != n)) for n, r in enumerate(rows))


def test_decisions_by_rule_and_by_band(spark):
    flights = spark.createDataFrame([(100.0, 20.0, 30.0), (100.0, 20.0, 0.0), (100.0, 5.0, 15.0), (900.0, 20.0, 14.0),
                                     (5000.0, 99.0, 99.0), (10.0, 99.0, 99.0)], "distance double, dep_delay double, arr_delay double")
    bands = spark.createDataFrame([(50.0, 900.0, 4), (900.0, 1000.0, 21), (5000.0, None, 99)],
                                  "dist_lo double, dist_hi double, delay_thresh long")
    cancels = {"rule": flights.dep_delay >= 16, "none": flights.dep_delay > 1000}
    assert {tuple(r) for r in compare_decisions(flights, cancels).collect()} == {
        ("rule", 6, 0, 1, 2, 3, 0.0, 0.6), ("none", 6, 2, 4, 0, 0, 2 / 6, None)}
    assert Counter(r.delay_thresh for r in band_threshold(flights, bands).collect()) == {4: 3, 21: 1, 99: 1, None: 1}
    assert tuple(compare_decisions(flights.limit(0), cancels).first())[1:] == (0, 0, 0, 0, 0, None, None)


def test_drift_of_numbers_and_texts(spark):
    train = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b"), (None, "b")], "n double, t string")
    live = spark.createDataFrame([(2.0, "a"), (9.0, "c"), (9.0, None)], "n double, t string")
    drift = lambda *sides: {r.feature: tuple(r)[1:] for r in input_drift(*sides, ["n"], ["t"]).collect()}
    found = drift(train, live)
    assert found["n"] == (3, 3, 1, 0, pytest.approx(2 / 3), None)
    assert found["t"] == (4, 2, 0, 1, pytest.approx(0.5), 1)
    assert drift(train, train) == {"n": (3, 3, 1, 1, 0.0, None), "t": (4, 4, 0, 0, 0.0, 0)}
    assert drift(train, live.limit(0)) == {"n": (3, 0, 1, 0, None, None), "t": (4, 0, 0, 0, None, 0)}
