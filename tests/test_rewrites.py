"""Rerunning a job on other input leaves no old rows, and loses no late ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tarmac.operators.clean import sample_rows
from tarmac.operators.models import linear_attributions
from tarmac.plans.modeling import CALENDAR_TRANSFORM
from tarmac.sources.export import write_splits
from tarmac.sources.tables import replace_table
from tarmac.streaming.jobs import archive_event_stream_job


def test_replaced_table_keeps_no_old_partition(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    replace_table(rows, spark, "rewrite_check", partition_by=["part"])
    left = replace_table(rows.where("n = 1"), spark, "rewrite_check", partition_by=["part"])
    assert [tuple(r) for r in left.collect()] == [(1, "a")]


def test_split_without_rows_loses_its_files(spark, tmp_path):
    rows = spark.createDataFrame([(1, "TRAIN"), (2, "TEST")], "n int, data_split string")
    write_splits(rows, str(tmp_path))
    write_splits(rows.where("n = 1"), str(tmp_path))
    assert spark.read.option("header", "true").csv(f"{tmp_path}/splits").count() == 1


def test_archive_takes_older_messages_that_land_later(spark, tmp_path):
    def message(k: int) -> tuple:  # made up for the test
        at = dt.datetime(2019, 5, 1) + dt.timedelta(hours=k)
        return (k, "departed", str(at), at, json.dumps({"EVENT_TYPE": "departed", "EVENT_TIME": str(at)}))

    schema = "msg_id long, topic string, event_timestamp string, publish_time timestamp, body string"
    path = f"{tmp_path}/event_messages.parquet"
    spark.createDataFrame([message(k) for k in (40, 41, 41)], schema).write.parquet(path)
    assert archive_event_stream_job(spark, str(tmp_path)).count() == 2
    spark.createDataFrame([message(k) for k in (1, 2, 40)], schema).write.mode("append").parquet(path)
    assert sorted(r.msg_id for r in archive_event_stream_job(spark, str(tmp_path)).collect()) == [1, 2, 40, 41]


def test_sample_does_not_depend_on_how_files_are_split(spark, mid_dir):
    def sample():
        return sample_rows(spark.read.parquet(f"{mid_dir}/flight_records.parquet"), 0.01)

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = sample().agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    split = sample().agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole == split and whole[0] > 0


def test_crosses_without_a_time_are_null(spark):
    rows = spark.createDataFrame([(None, "ABC"), (dt.datetime(2019, 5, 4, 9), "ABC")], "dep_time timestamp, origin string")
    rows.createOrReplaceTempView("crossed_rows")
    found = spark.sql(CALENDAR_TRANSFORM.replace("__THIS__", "crossed_rows")).orderBy("dep_time").collect()
    assert [(r.hour_day, r.day_origin) for r in found] == [(None, None), ("3_weekend", "weekend_ABC")]


def test_attributions_of_one_input_are_its_whole_effect(spark):
    rows = spark.createDataFrame([(2.0, 1.0)], "a double, b double")
    found = linear_attributions(rows, ["a", "b"], [1.0, 3.0], 0.0, {"a": 0.0, "b": 1.0}).first()
    assert found.attr_b == 0 and abs(found.attr_a - (found.prob_ontime - found.baseline_prob)) < 1e-12
