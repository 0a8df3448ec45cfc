"""Streaming jobs over the flight event messages.

Each job runs as a Structured Streaming query with a checkpoint under the
cluster's checkpoint folder and ``availableNow`` triggers, so rerunning it
processes only new input: a restart neither repeats nor loses rows.

Aggregating queries write in update mode through ``foreachBatch``: each
micro-batch is written to its own ``batch_id`` folder (a retried batch
replaces its own folder), and readers take the newest version of each key.
That keeps every window visible even when the input ends before the
watermark closes it, while the watermark still bounds the state.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import features as fx
from tarmac.operators import models as ml
from tarmac.operators.joins import join_small
from tarmac.plans.modeling import event_model
from tarmac.plans.pipeline import replay_events
from tarmac.session import checkpoint_path, prepare, table_path
from tarmac.sources.tables import read_input, stream_input
from tarmac.streaming import board, channels
from tarmac.streaming.hours import HourlyEvents
from tarmac.streaming.messages import EVENT_COLUMNS, deduplicate, parse_messages

LATENESS = "4 hours"
LATENESS_SECONDS = 4 * 3600
#: Predictions follow their take-off once its hour is complete, so they come in an hour later.
PREDICTION_LATENESS = "6 hours"


def run_available(query_builder, name: str) -> None:
    """Start a streaming write, process everything available, and wait for it to stop."""
    q = query_builder.trigger(availableNow=True).queryName(name).start()
    q.awaitTermination()


def archive_path(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, "events_archive", data_dir)


def archive_event_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages in, parse them, drop bad ones, and add each message once to the
    events archive, however late its file lands."""
    prepare(spark)
    path = archive_path(spark, data_dir)
    messages = stream_input(spark, data_dir, "event_messages")
    writer = (messages.writeStream.foreachBatch(_archive_writer(path))
              .option("checkpointLocation", checkpoint_path(spark, "events_archive", data_dir)))
    run_available(writer, "events_archive")
    return read_archive(spark, path).select(*EVENT_COLUMNS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived events, with the batch that added them and their publish date."""
    columns = parse_messages(spark.createDataFrame(
        [], "msg_id long, publish_time timestamp, body string")).schema
    return spark.read.schema(columns.add("batch_id", "long").add("publish_date", "date")).parquet(path)


def _archive_writer(path: str):
    """Write a batch's new messages to a folder of its own, which a repeated batch replaces.

    A copy of a message repeats its publish time, so only the archive's
    partitions of the same dates can hold it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        events = parse_messages(batch.dropDuplicates(["msg_id"])).withColumn(
            "publish_date", F.to_date("publish_time"))
        if batch_id:
            dates = [r[0] for r in batch.select(F.to_date("publish_time")).distinct().collect()]
            held = read_archive(batch.sparkSession, path).where(
                F.col("publish_date").isin(dates) & (F.col("batch_id") < batch_id))
            events = events.join(held.select("msg_id"), "msg_id", "left_anti")
        (events.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("publish_date").parquet(f"{path}/batch_id={batch_id}"))
    return write


def flight_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live flight board: new archived events, streamed into a table with one row per flight."""
    archive_event_stream_job(spark, data_dir)
    archive, path = archive_path(spark, data_dir), table_path(spark, "flight_board", data_dir)
    events = spark.readStream.schema(read_archive(spark, archive).schema).parquet(archive)
    run_available(events.writeStream.foreachBatch(board.board_writer(path)).option(
        "checkpointLocation", checkpoint_path(spark, "flight_board", data_dir)), "flight_board")
    return board.read_board(spark, path)


def event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events streamed from the message source (copies not yet removed).

    Consumers remove copies under the same event-time watermark that bounds
    their own windows, since one streaming query has a single watermark.
    """
    prepare(spark)
    return parse_messages(stream_input(spark, data_dir, "event_messages"))


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def newest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest written version of each key across update-mode batches."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def airport_window_stats(events: DataFrame, size: str = "60 minutes", every: str = "5 minutes",
                         lateness: str = LATENESS) -> DataFrame:
    """Per airport and sliding window: mean delays of departures and arrivals, event count,
    and first and last event time, one event per message id.  Works on batch
    and streaming frames alike."""
    return window_stats(deduplicate(events.where(F.col("event_type").isin("departed", "arrived")),
                                    "event_time", lateness), size, every)


def window_stats(events: DataFrame, size: str = "60 minutes", every: str = "5 minutes") -> DataFrame:
    """``airport_window_stats`` of departed and arrived events that each count."""
    ev = events.withColumn("airport", F.when(F.col("event_type") == "departed", F.col("origin"))
                       .otherwise(F.col("dest")))
    g = ev.groupBy("airport", F.window("event_time", size, every).alias("w")).agg(
        F.avg(F.when(F.col("event_type") == "arrived", F.col("arr_delay"))).alias("avg_arr_delay"),
        F.avg(F.when(F.col("event_type") == "departed", F.col("dep_delay"))).alias("avg_dep_delay"),
        F.count(F.lit(1)).alias("num_flights"),
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"))
    return g.select("airport", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_arr_delay", "avg_dep_delay", "num_flights", "start_time", "end_time")


def slot_totals(events: DataFrame, every: str = "5 minutes") -> DataFrame:
    """Sums per airport and time slot, from which ``sliding_stats`` makes the windows.

    An event is in one slot but in many sliding windows, so a stream keeps and writes
    far fewer rows this way.
    """
    departed = F.col("event_type") == "departed"
    delays = {"arr": F.when(~departed, F.col("arr_delay")), "dep": F.when(departed, F.col("dep_delay"))}
    totals = events.groupBy(F.when(departed, F.col("origin")).otherwise(F.col("dest")).alias("airport"),
                            F.window("event_time", every).alias("_w")).agg(
        *[f(c).alias(f"{k}_{n}") for k, c in delays.items() for n, f in (("sum", F.sum), ("count", F.count))],
        F.count(F.lit(1)).alias("num_flights"), F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"))
    return totals.withColumn("slot", F.col("_w.start")).drop("_w")


def sliding_stats(slots: DataFrame, size: str = "60 minutes", every: str = "5 minutes") -> DataFrame:
    """The rows of ``window_stats``, from the totals of its events' slots; ``size`` is a multiple of ``every``."""
    starts = F.expr(f"sequence(slot - interval {size} + interval {every}, slot, interval {every})")
    mean = lambda k: F.try_divide(F.sum(f"{k}_sum"), F.sum(f"{k}_count")).alias(f"avg_{k}_delay")
    return slots.withColumn("window_start", F.explode(starts)).groupBy("airport", "window_start").agg(
        mean("arr"), mean("dep"), F.sum("num_flights").alias("num_flights"), F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time")).withColumn(
        "window_end", F.col("window_start") + F.expr(f"interval {size}")).select(*STATS_COLUMNS)


STATS_COLUMNS = ["airport", "window_start", "window_end", "avg_arr_delay", "avg_dep_delay",
                 "num_flights", "start_time", "end_time"]


def write_window_stats(stats: DataFrame, path: str, checkpoint: str, mode: str = "update",
                       name: str = "streaming_delays") -> None:
    """Run a windowed statistics stream into ``path``.

    ``update`` writes every changed window in each micro-batch (one folder per
    batch; read with ``newest_versions``), so open windows are visible too.
    ``append`` writes each window once, after the watermark has closed it,
    through an exactly-once file sink; rows arriving behind the watermark are
    dropped and never change an emitted window.
    """
    if mode == "update":
        writer = stats.writeStream.outputMode("update").foreachBatch(_batch_writer(path))
    elif mode == "append":
        writer = stats.writeStream.outputMode("append").format("parquet").option("path", path)
    else:
        raise ValueError("mode must be 'update' or 'append'")
    run_available(writer.option("checkpointLocation", checkpoint), name)


def read_window_stats(spark: SparkSession, path: str, mode: str = "update") -> DataFrame:
    if mode == "append":
        return spark.read.parquet(path).select(*STATS_COLUMNS)
    return newest_versions(spark, path, ["airport", "window_start"]).select(*STATS_COLUMNS)


def streaming_airport_delays_job(spark: SparkSession, data_dir: str,
                                 mode: str = "update") -> DataFrame:
    """Live airport statistics over sliding hours, appended to the streaming delays table."""
    stats = airport_window_stats(event_stream(spark, data_dir))
    name = "streaming_delays" if mode == "update" else "streaming_delays_closed"
    path = table_path(spark, name, data_dir)
    write_window_stats(stats, path, checkpoint_path(spark, name, data_dir), mode, name)
    return read_window_stats(spark, path, mode)


def closed_airport_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport statistics of windows the watermark has closed, each emitted once (append mode)."""
    return streaming_airport_delays_job(spark, data_dir, mode="append")


def replay_live_delays_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The airport statistics that the live dashboard would have shown for past flights.

    The flights' events go out in time order, to one channel for each type. The live side
    takes the departures and the arrivals as two streams and merges them. Each period has
    channels of its own, so a rerun sends nothing again.
    """
    name = "replay_" + "_".join(re.sub(r"\W", "-", str(t)) for t in (start, end))
    slots = table_path(spark, f"{name}_slots", data_dir)
    for path in replay_events(spark, data_dir, name, start, end):
        departed, arrived = (parse_messages(channels.subscribe(spark, path, kind).select(
            F.lit(None).cast("long").alias("msg_id"), F.col("notify_time").alias("publish_time"),
            F.col("payload").alias("body"))) for kind in ("departed", "arrived"))
        write_window_stats(slot_totals(channels.union_streams(departed, arrived, lateness=LATENESS)),
                           slots, checkpoint_path(spark, f"{name}_slots", data_dir), name=f"{name}_slots")
    return sliding_stats(newest_versions(spark, slots, ["airport", "slot"]))


def latest_airport_delays(stats: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport: 'lat,lon' location of its current version and its newest window statistics."""
    current = (airports.where(F.col("airport_is_latest") == 1)
               .groupBy("airport")
               .agg(F.max_by(F.struct("latitude", "longitude"), F.col("airport_seq_id")).alias("_a")))
    location = F.when(F.col("_a.latitude").isNotNull() & F.col("_a.longitude").isNotNull(),
                      F.concat(F.col("_a.latitude").cast("string"), F.lit(","),
                               F.col("_a.longitude").cast("string")))
    newest = stats.groupBy("airport").agg(F.max_by(
        F.struct("avg_arr_delay", "avg_dep_delay", "num_flights", "start_time", "end_time",
                 "window_start"), F.col("window_start")).alias("_s"))
    return (join_small(newest, current, "airport")
            .select("airport", location.alias("location"), F.array(F.col("_s")).alias("latest")))


def latest_airport_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's location and newest sliding-window statistics."""
    return latest_airport_delays(streaming_airport_delays_job(spark, data_dir),
                                 read_input(spark, data_dir, "airports"))


def top_events_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k earliest archived events (ties by message id)."""
    arch = archive_event_stream_job(spark, data_dir)
    return (arch.orderBy(F.asc("event_time"), F.asc("msg_id")).limit(k)
            .select("msg_id", "event_type", "event_time", "origin", "dest"))


# Columns that a take-off carries until its hour is complete.
TAKEOFF_FIELDS = ["msg_id", "event_time", "fl_date", "unique_carrier", "origin", "dest", "dep_time", "wheels_off",
                  "dep_delay", "taxi_out", "arr_delay", "dep_airport_lat", "dep_airport_lon", "arr_airport_lat",
                  "arr_airport_lon"]


def takeoffs(events: DataFrame, kind: str) -> DataFrame:
    """Messages of one event type about flights that took off, neither cancelled nor diverted."""
    flown = [~F.coalesce(c, F.lit(False)) for c in ("cancelled", "diverted")]
    return events.where((F.col("event_type") == kind) & flown[0] & flown[1]
                        & F.col("wheels_off").isNotNull()).select(*TAKEOFF_FIELDS)


SERVING_COLUMNS = ["event_time", "dep_delay", "taxi_out", "distance", "origin", "dest", "dep_hour",
                   "is_weekday", "carrier", "dep_airport_lat", "dep_airport_lon", "arr_airport_lat",
                   "arr_airport_lon", "avg_dep_delay", "avg_taxi_out"]


def scored_takeoffs(spark: SparkSession, data_dir: str) -> HourlyEvents:
    """Score all new take-offs with the saved model, each once its hour of window means is complete."""
    model = event_model(spark, data_dir)

    def score(closed: DataFrame) -> DataFrame:
        rows = fx.event_examples(closed, for_training=False, time_col="wheels_off", extra=("msg_id",))
        scored = ml.predict(model, rows.withColumn("dep_hour", F.col("dep_hour").cast("double")))
        return scored.withColumn("dep_hour", F.col("dep_hour").cast("bigint")).select(
            *SERVING_COLUMNS, "prob_ontime", "msg_id")

    hours = HourlyEvents(spark, table_path(spark, "live_predictions", data_dir), LATENESS_SECONDS, score)
    hours.run(takeoffs(event_stream(spark, data_dir), "wheelsoff"),
              checkpoint_path(spark, "live_predictions", data_dir), "live_predictions")
    return hours


def score_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score take-offs as they stream in with live window means; append predictions to a table.

    The saved model of take-off events is used; only the first start fits it.
    """
    return scored_takeoffs(spark, data_dir).read(spark).select(*SERVING_COLUMNS, "prob_ontime")


def stream_training_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled example for each flight that arrived, added to a training table as messages
    stream in. An arrival tells of a take-off up to a day earlier, so hours stay open for a day."""
    hours = HourlyEvents(
        spark, table_path(spark, "live_examples", data_dir), 24 * 3600,
        lambda closed: fx.event_examples(closed, for_training=True, extra=("msg_id", "wheels_off")))
    hours.run(takeoffs(event_stream(spark, data_dir), "arrived"),
              checkpoint_path(spark, "live_examples", data_dir), "live_examples")
    features = [c for c in SERVING_COLUMNS if c != "event_time"]
    return hours.read(spark).select("msg_id", "wheels_off", "ontime", *features, "data_split")


def prediction_outcomes(predictions: DataFrame, arrivals: DataFrame, within: str = "24 hours") -> DataFrame:
    """Each scored take-off with the arrival of the same flight, up to ``within`` later.

    Works on streams with a watermark on event_time and on arr_time, and on tables. A
    pair comes out as soon as both sides are there, whichever came first. Spark forgets
    a take-off once no arrival within the range can follow, and an arrival once its
    take-off would be too late. A flight is told by carrier, airports and take-off time;
    a null in any of them matches nothing.
    """
    arrived = arrivals.select("unique_carrier", F.col("origin").alias("from"), F.col("dest").alias("to"),
                              F.unix_micros("wheels_off").alias("off"), "arr_time", "arr_delay")
    # The time is compared as a number: as a key, its watermark would drop take-offs before they land.
    same = ((F.col("carrier") == F.col("unique_carrier")) & (F.col("origin") == F.col("from"))
            & (F.col("dest") == F.col("to")) & (F.unix_micros("event_time") == F.col("off")))
    in_time = (F.col("arr_time") >= F.col("event_time")) & (F.col("arr_time") <= F.col("event_time") + F.expr(f"interval {within}"))
    return predictions.select("event_time", "carrier", "origin", "dest", "prob_ontime").join(arrived, same & in_time).select(
        "event_time", "carrier", "origin", "dest", "arr_time", "arr_delay",
        fx.ontime_number(null_on_time=True).alias("ontime"), "prob_ontime")


def live_prediction_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live predictions beside what happened: scored take-offs joined with later arrival messages."""
    scored = scored_takeoffs(spark, data_dir).stream(spark).withWatermark("event_time", PREDICTION_LATENESS)
    arrived = event_stream(spark, data_dir).where("event_type = 'arrived' and arr_time is not null")
    outcomes = prediction_outcomes(scored, deduplicate(arrived, "arr_time", LATENESS))
    path = table_path(spark, "prediction_outcomes", data_dir)
    writer = outcomes.writeStream.outputMode("append").format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint_path(spark, "prediction_outcomes", data_dir))
    run_available(writer, "prediction_outcomes")
    return spark.read.schema(outcomes.schema).parquet(path)
