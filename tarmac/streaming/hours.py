"""Take-offs with their origin's window means, each written once, when its hour is complete.

An hour starts in a take-off's 5-minute slot. It is complete when the newest event is
``lateness`` past its end, or when the input has ended. Every micro-batch keeps what
later hours may still need in a table of its own, and the next one starts from that
table. So the means come from the same skew-safe windows as in a batch job, the state
is a few hours of events whatever the length of the stream, and a repeated batch
replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import epoch_seconds
from tarmac.operators.windows import slot_window_means
from tarmac.sources.tables import remove_folder

SLOT, HOUR = 300, 3600


class HourlyEvents:
    """Writes a stream of take-offs to ``<path>/closed``, each in one batch only.

    The rows have msg_id (copies are dropped), origin, event_time, wheels_off (not null),
    dep_delay and taxi_out; other columns pass through. A row whose wheels_off is more
    than ``lateness`` seconds behind the newest event of earlier batches comes too late
    and is left out. ``finish`` turns rows and their avg_dep_delay and avg_taxi_out into
    what is written.
    """

    def __init__(self, spark: SparkSession, path: str, lateness: int, finish: Callable[[DataFrame], DataFrame]):
        self.path, self.lateness, self.finish = path, lateness, finish
        self.marks, self.made = f"{path}/marks", []
        self._mark(spark, [])

    def _mark(self, spark: SparkSession, rows: list) -> None:
        spark.createDataFrame(rows, "input_ended boolean").coalesce(1).write.mode("append").parquet(self.marks)

    def run(self, events: DataFrame, checkpoint: str, name: str, input_ended: bool = True) -> None:
        """Take everything new, then end the input, which completes the hours still open.

        More input may follow later: take-offs already written count in its means, and
        aren't written again. With ``input_ended=False`` open hours wait for the next run.
        """
        spark = events.sparkSession
        for end in (False, True)[:1 + input_ended]:
            if end:
                self._mark(spark, [(True,)])
            marks = spark.readStream.schema("input_ended boolean").parquet(self.marks)
            query = (events.unionByName(marks, allowMissingColumns=True).writeStream.foreachBatch(self.step)
                     .option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName(name).start())
            query.awaitTermination()

    def _state(self, batch_id: int) -> str:
        return f"{self.path}/state/batch_id={batch_id}"

    def _open(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, int | None]:
        """A batch's state with ``ready`` (the hour is complete), and the time before which rows are late."""
        rows = spark.read.parquet(self._state(batch_id))
        newest, ended = rows.agg(F.max(epoch_seconds("event_time")), F.bool_or("input_ended")).first()
        limit = None if newest is None else newest - self.lateness
        hour_end = F.floor(epoch_seconds("wheels_off") / SLOT) * SLOT + HOUR
        ready = F.lit(True) if ended else F.coalesce(hour_end <= F.lit(limit), F.lit(False))
        return rows.where("input_ended is null").drop("input_ended").withColumn("ready", ready), limit

    def step(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch to the state and write the take-offs whose hour it completes."""
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["msg_id", "input_ended"]).withColumn("written", F.lit(False))
        if batch_id:
            held, limit = self._open(spark, batch_id - 1)
            if limit is not None:
                off, newest = epoch_seconds("wheels_off"), epoch_seconds("event_time") == limit + self.lateness
                held = held.withColumn("written", F.col("written") | F.col("ready")).where(
                    ~F.col("written") | (off >= limit - SLOT) | newest)
                rows = rows.where((off >= limit) | F.col("input_ended")).join(held.select("msg_id"), "msg_id", "left_anti")
                rows = rows.unionByName(held.drop("ready"), allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(self._state(batch_id))
        self.made.append(batch_id)

        state, _ = self._open(spark, batch_id)
        means = slot_window_means(state, "origin", "wheels_off", {"avg_dep_delay": "dep_delay", "avg_taxi_out": "taxi_out"})
        closed = means.where("ready and not written").drop("ready", "written")
        self.finish(closed).write.mode("overwrite").parquet(f"{self.path}/closed/batch_id={batch_id}")
        for old in [b for b in self.made if b < batch_id - 1]:
            remove_folder(spark, self._state(old))
            self.made.remove(old)

    def read(self, spark: SparkSession) -> DataFrame:
        """All take-offs written so far, with the batch_id that wrote them."""
        return spark.read.parquet(f"{self.path}/closed")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The written take-offs as a stream. Start it after ``run``, which may replace an unfinished batch."""
        return spark.readStream.schema(self.read(spark).schema).parquet(f"{self.path}/closed")
