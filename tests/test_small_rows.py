"""Features, score profiles and airport views on small rows with known results."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter

import pytest

from tarmac.operators import clean, evaluate, features, stats
from tarmac.streaming.jobs import latest_airport_delays


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def scored(spark):
    # Label, probability, departure delay, origin, with a tie, a missing delay and a repeated row.
    return spark.createDataFrame(
        [(1.0, 0.9, 1.5, "AAA"), (1.0, 0.9, 1.5, "AAA"), (0.0, 0.7, 2.4, "BBB"), (1.0, 0.504, -1.5, "BBB"),
         (0.0, 0.66, None, "AAA"), (0.0, 0.2, 30.0, None)],
        "y double, p double, dep_delay double, origin string")


def test_scaled_inputs_are_clipped_and_keep_nulls(spark):
    rows = spark.createDataFrame([(15.0, 500.0, 30.0), (-90.0, None, None)],
                                 "dep_delay double, distance double, taxi_out double")
    assert counted(features.scale_and_clip(rows)) == Counter([(0.5, -0.5, 1.0), (-1.0, None, None)])


def test_dayparts_follow_the_local_hour(spark):
    hours = {5: (1, 0, 0), 6: (0, 1, 0), 10: (0, 0, 1), 16: (0, 0, 1), 17: (0, 0, 0), 20: (0, 0, 0), 21: (1, 0, 0)}
    rows = [(dt.datetime(2018, 5, 1) + dt.timedelta(hours=h + 5), -5 * 3600.0) for h in hours] + [(None, 0.0)]
    found = features.daypart(spark.createDataFrame(rows, "dep_time timestamp, dep_airport_tzoffset double"))
    assert counted(found.select("local_hour", "night", "morning", "midday")) == Counter(
        [(h, *flags) for h, flags in hours.items()] + [(None, None, None, None)])


def test_calendar_of_a_sunday_and_a_missing_time(spark):
    rows = spark.createDataFrame([(dt.datetime(2018, 5, 6, 23),), (dt.datetime(2018, 5, 7, 0),), (None,)],
                                 "dep_time timestamp")
    assert counted(features.calendar_features(rows).drop("dep_time")) == Counter(
        [(23, 1, 0), (0, 2, 1), (None, None, None)])


def test_route_cells_count_edges(spark):
    rows = spark.createDataFrame([(4, 20.0, -120.0, 51.0, -60.0), (None, 19.0, -121.0, None, -70.0)],
                                 "dep_hour long, dep_airport_lat double, dep_airport_lon double,"
                                 " arr_airport_lat double, arr_airport_lon double")
    found = features.route_cells(rows).select("hour_bucket", "dep_cell", "arr_cell", "route")
    assert counted(found) == Counter([(2, "1_1", "5_5", "1_1_5_5"), (None, "0_0", None, None)])


def test_crosses_with_a_missing_part_are_null(spark):
    rows = spark.createDataFrame([(9, 1.0, "AAA"), (9, None, "AAA"), (0, 0.0, None)],
                                 "dep_hour long, is_weekday double, origin string")
    found = features.feature_crosses(rows).select("hour_day", "hour_origin", "day_origin", "all3")
    assert counted(found) == Counter([("3_weekday", "3_AAA", "weekday_AAA", "3_weekday_AAA"),
                                      (None, "3_AAA", None, None), ("1_weekend", None, None, None)])


def test_each_airport_code_is_hashed_once(spark):
    rows = spark.createDataFrame([("AAA", "BBB"), ("BBB", None), ("AAA", "BBB")], "origin string, dest string")
    assert counted(features.hash_codes(rows, buckets=1000)) == Counter(
        (c, int(hashlib.md5(c.encode()).hexdigest()[:8], 16) % 1000) for c in ("AAA", "BBB"))


def test_categories_rank_by_count_then_name(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "origin string")
    assert {r.origin: r["index"] for r in features.category_index(rows, "origin").collect()} == {"c": 0, "a": 1, "b": 2}
    found = rows.select(features.vocabulary_index("origin", ["b", "a"]))
    assert sorted(r[0] for r in found.collect()) == [0, 1, 2, 2, 2]


def test_decision_metrics_by_outcome_and_near_the_threshold(scored):
    found = evaluate.decision_metrics_by_outcome(scored).first()
    # A probability of exactly 0.7 counts as late here and as kept near the threshold.
    assert tuple(found)[:4] == (1.0, 2, 1.0, 3)
    assert found.rmse == pytest.approx((sum((0.1 ** 2, 0.1 ** 2, 0.7 ** 2, 0.496 ** 2, 0.66 ** 2, 0.2 ** 2)) / 6) ** 0.5)
    assert tuple(evaluate.near_threshold_metrics(scored).first()) == (1, 1.0, 1, 0.0)


def test_score_profiles(scored):
    by_score = {r.prob_bin: (r.num_rows, r["mean"], r.stddev)
                for r in evaluate.features_by_score(scored, ("dep_delay",)).collect()}
    assert by_score == {0.9: (2, 1.5, 0.0), 0.7: (1, 2.4, None), 0.5: (1, -1.5, None), 0.66: (0, None, None),
                        0.2: (1, 30.0, None)}
    found = {r.value: (r.num_rows, r.prob_ontime) for r in evaluate.score_by_feature(scored).collect()}
    assert found == {2.0: (3, pytest.approx(2.5 / 3)), -2.0: (1, 0.504), 30.0: (1, 0.2)}
    # 0.504 rounds to 0.5, which predicts late.
    wrong = {r.prob_ontime: (r.wrong, r.correct) for r in evaluate.error_profile(scored).collect()}
    assert wrong == {0.9: (None, 1.5), 0.7: (2.4, None), 0.5: (-1.5, None), 0.66: (None, None), 0.2: (None, 30.0)}
    pivot = evaluate.score_pivot(scored, ["BBB", "AAA"])
    assert pivot.columns == ["dep_delay", "BBB", "AAA"]
    assert counted(pivot) == Counter([(2.0, 0.7, 0.9), (-2.0, 0.504, None), (30.0, None, None)])


def test_missing_airport_values_before_and_after_dates_are_read(spark):
    rows = spark.createDataFrame(
        [(1, "", "9/1/2006 12:00:00 AM", "soon"), (2, None, "13/45/2006 1:00:00 AM", "")],
        "airport_id long, name string, airport_start_date string, airport_thru_date string")
    assert [r[0] for r in clean.format_airports(rows).select("airport_start_date").collect()] == [
        dt.date(2006, 9, 1), None]
    assert counted(clean.null_profile(rows)) == Counter(
        [("airport_id", 2, 0, 0), ("name", 2, 2, 1), ("airport_start_date", 2, 0, 1), ("airport_thru_date", 2, 1, 2)])


def test_newest_statistics_join_the_current_airport(spark):
    at = [dt.datetime(2018, 5, 1, h) for h in (1, 2)]
    windows = spark.createDataFrame(
        [("AAA", at[0], 1.0, 1.0, 5, at[0], at[0]), ("AAA", at[1], None, 2.0, 1, at[1], at[1]),
         ("BBB", at[0], 1.0, 1.0, 1, at[0], at[0]), ("CCC", at[0], 1.0, 1.0, 1, at[0], at[0])],
        "airport string, window_start timestamp, avg_arr_delay double, avg_dep_delay double, num_flights long,"
        " start_time timestamp, end_time timestamp")
    airports = spark.createDataFrame(
        [("AAA", 1, 1, 41.0, -87.0), ("AAA", 2, 1, 41.97, -87.9), ("AAA", 3, 0, 0.0, 0.0), ("BBB", 4, 1, None, 1.0),
         ("CCC", 5, 0, 1.0, 1.0)],
        "airport string, airport_seq_id long, airport_is_latest long, latitude double, longitude double")
    found = {r.airport: (r.location, r.latest[0].num_flights, len(r.latest))
             for r in latest_airport_delays(windows, airports).collect()}
    assert found == {"AAA": ("41.97,-87.9", 1, 1), "BBB": (None, 1, 1)}


def test_distance_edges_are_values_of_the_right_rank(spark):
    rows = spark.createDataFrame([(float(k),) for k in range(1, 101)] + [(None,)], "distance double")
    edges = [r.edge for r in stats.quantile_edges(rows).orderBy("prob").collect()]
    assert edges == sorted(edges) and all(abs(e - r) <= 2 for e, r in zip(edges, (1, 20, 40, 60, 80)))
