"""Streaming jobs agree with their batch counterparts and restart cleanly."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tarmac.operators.features import event_examples
from tarmac.operators.windows import slot_window_means
from tarmac.sources.tables import read_input
from tarmac.streaming import jobs
from tarmac.streaming.messages import deduplicate, parse_messages


def same_rows(a, b) -> bool:
    cols = a.columns
    return Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.select(*cols).collect())


def _batch_events(spark, data_dir):
    return parse_messages(deduplicate(read_input(spark, data_dir, "event_messages")))


def test_archive_is_exactly_once_and_restartable(spark, small_dir):
    first = jobs.archive_event_stream_job(spark, small_dir)
    n1 = first.count()
    again = jobs.archive_event_stream_job(spark, small_dir)
    assert again.count() == n1
    assert again.select("msg_id").distinct().count() == n1
    batch = _batch_events(spark, small_dir)
    assert same_rows(again, batch)


def test_bad_messages_are_dropped(spark):
    # Made-up message bodies for the test: one valid, one cut off, one without event time.
    rows = [(1, "arrived", "2018-01-01 10:00:00",
             '{"EVENT_TYPE":"arrived","EVENT_TIME":"2018-01-01T10:00:00","DISTANCE":"312.0",'
             '"ARR_DELAY":5,"CANCELLED":false}'),
            (2, "arrived", "2018-01-01 10:00:00", '{"EVENT_TYPE":"arrived","EVENT_TI'),
            (3, "arrived", "2018-01-01 10:00:00", '{"EVENT_TYPE":"arrived"}')]
    df = spark.createDataFrame(rows, "msg_id long, topic string, event_timestamp string, body string")
    df = df.withColumn("publish_time", F.col("event_timestamp").cast("timestamp"))
    out = parse_messages(df).collect()
    assert [r["msg_id"] for r in out] == [1]
    assert out[0]["distance"] == 312.0 and out[0]["arr_delay"] == 5.0
    assert out[0]["cancelled"] is False


def test_stream_statistics_equal_batch(spark, small_dir):
    streamed = jobs.streaming_airport_delays_job(spark, small_dir)
    batch = jobs.airport_window_stats(_batch_events(spark, small_dir))
    assert same_rows(streamed, batch)
    rerun = jobs.streaming_airport_delays_job(spark, small_dir)
    assert rerun.count() == streamed.count()


def test_one_departure_fills_twelve_windows(spark):
    rows = [(1, "departed", "KFB", "XYZ", 5.0, None, "2018-01-01 10:02:00")]
    df = spark.createDataFrame(rows, "msg_id long, event_type string, origin string, dest string, "
                                     "dep_delay double, arr_delay double, event_time string")
    out = jobs.airport_window_stats(df.withColumn("event_time", F.col("event_time").cast("timestamp")))
    got = out.collect()
    assert len(got) == 12
    assert all(r["avg_arr_delay"] is None and r["avg_dep_delay"] == 5.0 for r in got)


def test_streamed_predictions_use_the_means_of_a_batch_job(spark, small_dir):
    batch = jobs.takeoffs(_batch_events(spark, small_dir), "wheelsoff")
    means = slot_window_means(batch, "origin", "wheels_off", {"avg_dep_delay": "dep_delay", "avg_taxi_out": "taxi_out"})
    want = event_examples(means, for_training=False, extra=("msg_id",)).select("msg_id", "avg_dep_delay", "avg_taxi_out")
    found = jobs.scored_takeoffs(spark, small_dir).read(spark)
    assert found.count() == want.count() > 0
    assert same_rows(found.select(*want.columns), want)


def test_closed_windows_ignore_late_rows(spark):
    import datetime as dt
    import tempfile

    from tarmac.streaming.messages import EVENT_COLUMNS
    src = tempfile.mkdtemp(prefix="events-")
    out = tempfile.mkdtemp(prefix="closed-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    schema = parse_messages(spark.createDataFrame(
        [], "msg_id long, topic string, event_timestamp string, publish_time timestamp, body string")).schema

    def write_batch(name, rows):
        full = [dict(zip(EVENT_COLUMNS, [None] * len(EVENT_COLUMNS)), **r) for r in rows]
        spark.createDataFrame([tuple(r[c] for c in EVENT_COLUMNS) for r in full], schema) \
            .write.mode("overwrite").parquet(f"{src}/{name}")

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{src}/*")
        stats = jobs.airport_window_stats(stream, lateness="10 minutes")
        jobs.write_window_stats(stats, out, ckpt, mode="append", name="closed_test")
        return jobs.read_window_stats(spark, out, "append")

    t = dt.datetime(2018, 1, 1, 10, 2)
    write_batch("b1", [{"msg_id": 1, "event_type": "departed", "origin": "AAA", "dest": "BBB",
                        "event_time": t, "dep_delay": 10.0, "publish_time": t}])
    write_batch("b2", [{"msg_id": 2, "event_type": "departed", "origin": "CCC", "dest": "BBB",
                        "event_time": t + dt.timedelta(hours=5), "dep_delay": 1.0,
                        "publish_time": t + dt.timedelta(hours=5)}])
    first = run()
    closed = {(r["airport"], r["window_start"]): r["num_flights"] for r in first.collect()}
    assert len([k for k in closed if k[0] == "AAA"]) == 12
    # A row for the closed hour arrives late: the emitted windows stay as they were.
    write_batch("b3", [{"msg_id": 3, "event_type": "departed", "origin": "AAA", "dest": "BBB",
                        "event_time": t, "dep_delay": 50.0, "publish_time": t + dt.timedelta(hours=6)}])
    second = run()
    again = {(r["airport"], r["window_start"]): r["num_flights"] for r in second.collect()}
    assert {k: v for k, v in again.items() if k[0] == "AAA"} == \
        {k: v for k, v in closed.items() if k[0] == "AAA"}
    assert run().count() == second.count()
