"""Take-offs written once when their hour is complete, and predictions joined with arrivals.

All flights are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from tarmac.streaming import jobs
from tarmac.streaming.hours import HourlyEvents

START = dt.datetime(2018, 3, 1)
FIELDS = "msg_id long, event_time timestamp, wheels_off timestamp, origin string, dep_delay double, taxi_out double"


def flights(count: int) -> list[tuple]:
    draw = np.random.default_rng(8)
    rows = []
    for k in range(count):
        off = START + dt.timedelta(seconds=int(draw.integers(0, 40 * 3600)))
        delay, taxi = (None if draw.random() < 0.1 else float(draw.integers(0, 30)) for _ in range(2))
        rows.append((k, off, off, "HUB" if draw.random() < 0.5 else "XYZ"[draw.integers(3)], delay, taxi))
    return sorted(rows, key=lambda r: r[1] + dt.timedelta(minutes=int(draw.integers(0, 100))))


def hour_means(rows: list[tuple], row: tuple) -> tuple:
    slot = int(row[2].replace(tzinfo=dt.timezone.utc).timestamp()) // 300 * 300
    window = [r for r in rows if r[3] == row[3]
              and slot <= r[2].replace(tzinfo=dt.timezone.utc).timestamp() < slot + 3600]
    kept = [[r[c] for r in window if r[c]] for c in (4, 5)]
    return tuple(round(math.fsum(v) / len(v), 6) if v else None for v in kept)


@pytest.fixture()
def folder(tmp_path):
    return lambda name: f"{tmp_path}/{name}"


def take(spark, folder, input_ended):
    hours = HourlyEvents(spark, folder("hours"), 2 * 3600, lambda closed: closed)
    stream = spark.readStream.schema(FIELDS).option("maxFilesPerTrigger", 1).parquet(folder("in") + "/*")
    hours.run(stream, folder("checkpoint"), "hours_test", input_ended)
    return hours.read(spark).collect()


def test_each_takeoff_is_written_once_with_its_whole_hour(spark, folder):
    rows = flights(600)

    def land(k):
        part = rows[k * 60:(k + 1) * 60]
        # Some messages come twice, in the same file and in the next one.
        spark.createDataFrame(part + part[:5] + rows[max(0, k * 60 - 5):k * 60], FIELDS).coalesce(1).write.parquet(folder(f"in/{k}"))

    for k in range(5):
        land(k)
    first = take(spark, folder, input_ended=False)
    assert 100 < len(first) < 300
    for k in range(5, 10):
        land(k)
    found = take(spark, folder, input_ended=True)
    assert Counter(r.msg_id for r in found) == Counter(r[0] for r in rows)
    assert len({r.batch_id for r in found}) > 5
    assert {r.msg_id: r.batch_id for r in first}.items() <= {r.msg_id: r.batch_id for r in found}.items()
    means = {r.msg_id: tuple(None if v is None else round(v, 6) for v in (r.avg_dep_delay, r.avg_taxi_out)) for r in found}
    assert means == {r[0]: hour_means(rows, r) for r in rows}

    # After the end of the input a late take-off still gets its hour, and nothing comes twice.
    late = (9000, rows[-1][1], rows[-1][2], "HUB", 7.0, 7.0)
    spark.createDataFrame([late], FIELDS).write.parquet(folder("in/late"))
    again = take(spark, folder, input_ended=True)
    assert len(again) == 601
    assert [round(r.avg_dep_delay, 6) for r in again if r.msg_id == 9000] == [hour_means([*rows, late], late)[0]]


def test_outcomes_match_whichever_side_comes_first(spark, folder):
    minutes = lambda m: START + dt.timedelta(minutes=m)
    scored = "event_time timestamp, carrier string, origin string, dest string, prob_ontime double"
    landed = ("msg_id long, unique_carrier string, origin string, dest string, wheels_off timestamp, "
              "arr_time timestamp, arr_delay double")
    takeoffs = [(minutes(10 * k), "AA", "HUB", "XYZ", k / 100) for k in range(60)] + [(minutes(0), None, "HUB", "XYZ", 0.5)]
    arrivals = [(k, "AA", "HUB", "XYZ", minutes(10 * k), minutes(10 * k + (0, 90, 1440, 1441)[k % 4]), (None, 20.0, 3.0)[k % 3])
                for k in range(0, 60, 2)]
    arrivals += [(100, None, "HUB", "XYZ", minutes(0), minutes(5), 1.0), (101, "AA", "HUB", "ABC", minutes(0), minutes(5), 1.0),
                 (102, "AA", "HUB", "XYZ", minutes(10), minutes(9), 1.0), (103, "AA", "HUB", "XYZ", minutes(20), minutes(25), 1.0)]

    def run():
        left = spark.readStream.schema(scored).parquet(folder("scored") + "/*").withWatermark("event_time", "6 hours")
        right = spark.readStream.schema(landed).parquet(folder("landed") + "/*").withWatermark("arr_time", "4 hours")
        pairs = jobs.prediction_outcomes(left, right)
        jobs.run_available(pairs.writeStream.format("parquet").option("path", folder("pairs"))
                           .option("checkpointLocation", folder("checkpoint")), "outcomes_test")
        return spark.read.schema(pairs.schema).parquet(folder("pairs"))

    # First the arrivals of later take-offs, then the rest of both sides after a restart.
    spark.createDataFrame(arrivals[:15], landed).write.parquet(folder("landed/1"))
    spark.createDataFrame(takeoffs[:10], scored).write.parquet(folder("scored/1"))
    early = run().count()
    spark.createDataFrame(takeoffs[10:], scored).write.parquet(folder("scored/2"))
    spark.createDataFrame(arrivals[15:], landed).write.parquet(folder("landed/2"))
    found = run()
    assert 0 < early < found.count()
    day = dt.timedelta(hours=24)
    want = [(t[0], "AA", "HUB", "XYZ", a[5], a[6], 0.0 if (a[6] or 0) >= 15 else 1.0, t[4])
            for t in takeoffs for a in arrivals
            if t[1] and t[1:4] == a[1:4] and t[0] == a[4] and dt.timedelta(0) <= a[5] - t[0] <= day]
    assert Counter(map(tuple, found.collect())) == Counter(want)
    assert run().count() == len(want)
