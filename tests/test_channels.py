"""Messages by channel, restarts in the middle of a replay, and streams with clocks of their own."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from tarmac.plans.inputs import utc_flights
from tarmac.plans.pipeline import delivery_schedule_job, replay_events, route_events_job
from tarmac.sources.tables import path_exists
from tarmac.session import table_path
from tarmac.streaming import channels, jobs


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_replay_goes_on_after_a_stop_and_sends_nothing_twice(spark, small_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(channels, "SLICE_ROWS", 2000)
    path = next(replay_events(spark, small_dir, "routed_uniform", jitter="uniform"))
    first = spark.read.parquet(path).count()
    found = route_events_job(spark, small_dir, jitter="uniform")
    want = delivery_schedule_job(spark, small_dir, jitter="uniform").select(
        "event_type", F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss"), "event_data", "notify_time")
    assert 0 < first < want.count()
    assert counted(found) == counted(want)
    assert route_events_job(spark, small_dir, jitter="uniform").count() == want.count()
    assert path_exists(spark, f"{table_path(spark, 'routed_uniform', small_dir)}/parts/000001")

    query = (channels.subscribe(spark, path, "arrived").writeStream.format("noop")
             .option("checkpointLocation", f"{tmp_path}/arrived").trigger(availableNow=True).start())
    query.awaitTermination()
    read = sum(p["numInputRows"] for p in query.recentProgress)
    assert read == want.where("event_type = 'arrived'").count()


def test_a_replay_keeps_one_row_for_each_airport_and_slot(spark):
    # Made-up events: one departure without a delay, two arrivals in one slot, one in the next.
    at = lambda minute: dt.datetime(2018, 5, 1, 10, minute)
    events = spark.createDataFrame(
        [("departed", "AAA", "BBB", at(1), None, None), ("arrived", "BBB", "AAA", at(2), 3.0, 10.0),
         ("arrived", "CCC", "AAA", at(4), 3.0, 20.0), ("arrived", "CCC", "AAA", at(5), 3.0, 60.0)],
        "event_type string, origin string, dest string, event_time timestamp, dep_delay double, arr_delay double")
    slots = jobs.slot_totals(events)
    assert slots.count() == 2
    assert counted(jobs.sliding_stats(slots)) == counted(jobs.window_stats(events))


def test_stored_parts_hold_fields_and_channels_hold_payloads(spark, small_dir):
    for path in replay_events(spark, small_dir, "fields_test"):
        part = spark.read.parquet(f"{path}/../parts/000000")
    assert "event_data" not in part.columns and "payload" not in part.columns
    assert spark.read.parquet(path).where("payload is null").count() == 0


def test_a_stream_may_lag_behind_the_other(spark, tmp_path):
    # Made-up flights: departures run four hours ahead of arrivals, one file an hour.
    start = dt.datetime(2018, 5, 1)
    departed, arrived = "event_type string, origin string, event_time timestamp, dep_delay double", \
        "event_type string, dest string, event_time timestamp, arr_delay double"
    for hour in range(12):
        time = lambda minute: start + dt.timedelta(hours=hour, minutes=minute)
        spark.createDataFrame([("departed", "AAA", time(m), float(m)) for m in range(0, 60, 7)], departed).coalesce(1).write.parquet(f"{tmp_path}/d/{hour:02d}")
    for hour in range(12):
        time = lambda minute: start + dt.timedelta(hours=hour, minutes=minute)
        spark.createDataFrame([("arrived", "AAA", time(m), float(m)) for m in range(0, 60, 9)], arrived).coalesce(1).write.parquet(f"{tmp_path}/a/{hour:02d}")
    ahead = spark.readStream.schema(departed).option("maxFilesPerTrigger", 3).parquet(f"{tmp_path}/d/*")
    behind = spark.readStream.schema(arrived).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/a/*")
    add = {"origin": F.lit(None).cast("string"), "dep_delay": F.lit(None).cast("double")}
    stats = jobs.window_stats(channels.union_streams(
        ahead.withColumns({"dest": F.lit(None).cast("string"), "arr_delay": F.lit(None).cast("double")}), behind, lateness="1 hour"))
    jobs.write_window_stats(stats, f"{tmp_path}/out", f"{tmp_path}/checkpoint", name="lag_test")
    whole = spark.read.parquet(f"{tmp_path}/d/*").unionByName(spark.read.parquet(f"{tmp_path}/a/*"), allowMissingColumns=True)
    assert counted(jobs.read_window_stats(spark, f"{tmp_path}/out")) == counted(jobs.window_stats(whole.withColumns(
        {c: F.coalesce(c, v) for c, v in add.items()})).select(*jobs.STATS_COLUMNS))
