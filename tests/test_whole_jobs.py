"""Jobs that run from landed files or past years to stored results, on small tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tarmac.operators.clean import airport_versions_by_date
from tarmac.operators.splits import time_split
from tarmac.plans import modeling, pipeline, training
from tarmac.plans.reference_sql import query_sql
from tarmac.session import BATCH_BYTES_KEY, table_path
from tarmac.sources.tables import read_input
from tarmac.streaming import jobs as live
from tests.conftest import duckdb_frame


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_landed_files_refresh_every_table_and_repeat_safely(spark, small_dir):
    first = counted(pipeline.refresh_from_landed_job(spark, small_dir))
    assert counted(pipeline.refresh_from_landed_job(spark, small_dir)) == first
    good = pipeline.load_landed_csv_job(spark, small_dir)
    months = good.groupBy((F.col("year").cast("long") * 100 + F.col("month").cast("long")).alias("ym")).count()
    assert {row[0]: row[1] for row in first} == {r[0]: r[1] for r in months.collect()}
    # Every flight that was not cancelled and has a departure clock departs once.
    departed = good.where("trim(coalesce(cancelled, '')) != '1.00' and trim(dep_time) != ''").count()
    assert sum(row[2] for row in first) == departed > 0


def test_landed_months_feed_the_raw_table_once(spark, small_dir):
    rows = pipeline.load_landed_csv_job(spark, small_dir, feed_raw=True).count()
    pipeline.load_landed_csv_job(spark, small_dir, feed_raw=True)
    assert spark.read.parquet(pipeline.raw_table_path(spark, small_dir)).count() == rows


def test_version_in_force_on_the_flight_date(spark):
    flights = spark.createDataFrame(
        [("2018-01-31", "10", "20"), ("2018-02-01", " 10", "99"), ("2017-01-01", "10", None), (None, "10", "20")],
        "fl_date string, origin_airport_id string, dest_airport_id string").withColumns(
            {"fl_date": F.to_date("fl_date"), **{c: F.lit("x") for c in (
                "reporting_airline", "flight_number_reporting_airline", "origin", "dest",
                "origin_airport_seq_id", "dest_airport_seq_id")}})
    airports = spark.createDataFrame(
        [(10, 101, "2018-01-01", "2018-02-01", 1.0, 2.0), (10, 102, "2018-02-01", None, None, 3.0),
         (10, 103, "2018-02-01", "2018-02-01", 4.0, 5.0), (10, 104, None, None, 6.0, 7.0),
         (20, 201, "2010-01-01", None, 8.0, 9.0)],
        "airport_id long, airport_seq_id long, airport_start_date string, airport_thru_date string,"
        " latitude double, longitude double").withColumns(
            {c: F.to_date(c) for c in ("airport_start_date", "airport_thru_date")})
    found = airport_versions_by_date(flights, airports).select(
        F.col("fl_date").cast("string"), "origin_version", "dest_version", "dep_airport_lat", "arr_airport_lon")
    assert counted(found) == Counter([
        ("2018-01-31", 101, 201, 1.0, 9.0), ("2018-02-01", 103, None, 4.0, None),
        ("2017-01-01", None, None, None, None), (None, None, None, None, None)])


def test_time_split_starts_testing_on_the_given_day(spark):
    days = spark.createDataFrame([("2018-12-31",), ("2019-01-01",), (None,)], "d string").select(
        F.to_date("d").alias("fl_date"))
    assert [r[0] for r in days.select(time_split("2019-01-01", 100)).collect()] == ["TRAIN", "TEST", None]


def test_model_of_past_years_beats_a_constant(spark, small_dir):
    scored = modeling.train_on_past_years_job(spark, small_dir)
    stored = spark.read.parquet(table_path(spark, "model_inputs/past_years", small_dir))
    rate = stored.where("data_split = 'TRAIN'").agg(F.avg("ontime")).first()[0]
    error, constant, first_day, rows = scored.agg(
        F.avg((F.col("ontime") - F.col("prob_ontime")) ** 2), F.avg((F.col("ontime") - rate) ** 2),
        F.min(F.year("fl_date")), F.count("*")).first()
    assert error < constant and first_day == 2019
    assert rows == stored.where("data_split = 'TEST'").count()


def test_mean_taxi_out_covers_all_flights(spark, small_dir):
    found = training.taxi_out_by_origin_job(spark, small_dir).select("origin", F.round("avg_taxi_out", 9)).distinct()
    means = duckdb_frame(small_dir, "SELECT origin, avg(taxi_out) AS mean FROM ("
                         + query_sql("canonical_flights").rstrip().rstrip(";") + ") GROUP BY origin")
    expected = {o: None if m != m else m for o, m in zip(means["origin"], means["mean"])}
    rows = found.collect()
    assert rows
    for origin, mean in rows:
        assert (mean is None) == (expected[origin] is None)
        assert mean is None or abs(mean - expected[origin]) < 1e-6


def test_stream_in_small_batches_equals_one_batch(spark, small_dir, tmp_path):
    messages = read_input(spark, small_dir, "event_messages")
    copy = f"{tmp_path}/event_messages.parquet"
    # File streams read files by age: one part for each third of the messages, oldest first.
    edges = messages.approxQuantile("msg_id", [0.33, 0.66], 0.0)
    low, high = edges
    for part in (F.col("msg_id") <= low, F.col("msg_id").between(low + 1, high), F.col("msg_id") > high):
        messages.where(part).coalesce(1).write.mode("append").parquet(copy)
    whole = counted(live.archive_event_stream_job(spark, small_dir))
    spark.conf.set(BATCH_BYTES_KEY, "1")
    try:
        assert counted(live.archive_event_stream_job(spark, str(tmp_path))) == whole
    finally:
        spark.conf.unset(BATCH_BYTES_KEY)
    batches = live.read_archive(spark, live.archive_path(spark, str(tmp_path))).select("batch_id").distinct()
    assert batches.count() == 3


def test_second_start_of_scoring_does_not_fit_again(spark, small_dir, monkeypatch):
    first = live.score_stream_job(spark, small_dir)
    assert first.where("prob_ontime between 0 and 1").count() == first.count() > 0
    monkeypatch.setattr(modeling, "fit_event_model", None)
    assert counted(live.score_stream_job(spark, small_dir)) == counted(first)
