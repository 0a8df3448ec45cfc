"""A live board of flights: one row per flight with the last stage it reached.

A message may come at any time, however late, so no watermark could ever end a
flight. The board therefore lives in a table and not in the stream's state. Each
micro-batch reads the months of flights that its messages speak of, merges them with
the messages and writes these months anew into a folder of the batch. The newest folder
that holds a month is in force. So a repeated batch replaces its own output, a batch
costs as much as the months it touches, and the board can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import path_exists

#: Event types in the order in which a flight reaches them.
STAGES = ["departed", "wheelsoff", "arrived"]
FLIGHT = ["fl_date", "unique_carrier", "origin", "dest", "crs_dep_time"]
STORED = """fl_date date, unique_carrier string, origin string, dest string, crs_dep_time timestamp,
    newest struct<stage: int, status_time: timestamp, msg_id: long, dep_delay: double, taxi_out: double,
                  arr_delay: double>,
    num_messages long, batch_id long, month date"""


def flight_states(events: DataFrame) -> DataFrame:
    """The furthest message of each flight and how many there are; other event types don't count.

    Of messages with the same stage, the latest event counts, then the largest msg_id.
    """
    stage = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("event_type")).cast("int")
    newest = F.struct(stage.alias("stage"), F.col("event_time").alias("status_time"), "msg_id",
                      "dep_delay", "taxi_out", "arr_delay")
    return events.where(F.col("event_type").isin(STAGES)).groupBy(*FLIGHT).agg(
        F.max(newest).alias("newest"), F.count(F.lit(1)).alias("num_messages"))


def months_in_force(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Stored flights of the newest version of each month, of the batches ``before`` one if given."""
    held = spark.read.schema(STORED).parquet(path)
    if before is not None:
        held = held.where(F.col("batch_id") < before)
    newest = held.groupBy(F.col("month").alias("_month")).agg(F.max("batch_id").alias("_batch"))
    return held.join(newest, held.month.eqNullSafe(F.col("_month")) & (F.col("batch_id") == F.col("_batch"))).select(
        *FLIGHT, "newest", "num_messages", "month")


def board_writer(path: str):
    """Merge a micro-batch of events into the board at ``path``; each event must come in one batch only."""
    def write(batch: DataFrame, batch_id: int) -> None:
        states, month = flight_states(batch), F.trunc("fl_date", "month")
        if batch_id:
            touched = states.select(month.alias("_month")).distinct()
            held = months_in_force(batch.sparkSession, path, batch_id)
            held = held.join(touched, held.month.eqNullSafe(F.col("_month")), "left_semi")
            states = states.unionByName(held.drop("month")).groupBy(*FLIGHT).agg(
                F.max("newest").alias("newest"), F.sum("num_messages").alias("num_messages"))
        (states.withColumn("month", month).hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("month").parquet(f"{path}/batch_id={batch_id}"))
    return write


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """The board as it stands: a flight's status, its time, the delays known by then and its messages."""
    held = months_in_force(spark, path) if path_exists(spark, path) else spark.createDataFrame([], STORED)
    return held.select(
        *FLIGHT, F.element_at(F.array(*[F.lit(s) for s in STAGES]), F.col("newest.stage")).alias("status"),
        "newest.status_time", "newest.dep_delay", "newest.taxi_out", "newest.arr_delay", "num_messages")
