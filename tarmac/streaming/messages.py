"""Parsing flight event messages and archiving them exactly once.

Message bodies are JSON with upper-case keys.  Every key is read as text
(Spark keeps the JSON text of a number or boolean) and then cast, so quoted
numbers and plain numbers both parse.  A body that is not valid JSON, or
lacks a parsable event time, is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_KEYS = ["crs_dep_time", "dep_time", "wheels_off", "wheels_on", "crs_arr_time", "arr_time",
             "event_time"]
NUMBER_KEYS = ["dep_delay", "taxi_out", "taxi_in", "arr_delay", "distance", "dep_airport_lat",
               "dep_airport_lon", "dep_airport_tzoffset", "arr_airport_lat", "arr_airport_lon",
               "arr_airport_tzoffset"]
BOOL_KEYS = ["cancelled", "diverted"]
TEXT_KEYS = ["unique_carrier", "origin_airport_seq_id", "origin", "dest_airport_seq_id", "dest",
             "event_type"]

# Output columns of an archived event, in order.
EVENT_COLUMNS = ["msg_id", "publish_time", "event_type", "event_time", "fl_date", "unique_carrier",
                 "origin_airport_seq_id", "origin", "dest_airport_seq_id", "dest", "crs_dep_time",
                 "dep_time", "dep_delay", "taxi_out", "wheels_off", "wheels_on", "taxi_in",
                 "crs_arr_time", "arr_time", "arr_delay", "cancelled", "diverted", "distance",
                 "dep_airport_lat", "dep_airport_lon", "dep_airport_tzoffset", "arr_airport_lat",
                 "arr_airport_lon", "arr_airport_tzoffset"]

BODY_KEYS = ["fl_date"] + TEXT_KEYS + TIME_KEYS + NUMBER_KEYS + BOOL_KEYS
BODY_SCHEMA = T.StructType([T.StructField(k.upper(), T.StringType()) for k in BODY_KEYS]
                           + [T.StructField("_corrupt", T.StringType())])


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed events from raw messages; unparsable messages are dropped."""
    body = F.from_json(F.col("body"), BODY_SCHEMA,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    df = messages.select("msg_id", "publish_time", body.alias("_b"))
    cols = {"msg_id": F.col("msg_id"), "publish_time": F.col("publish_time")}
    for k in TEXT_KEYS:
        cols[k] = F.col(f"_b.{k.upper()}")
    for k in TIME_KEYS:
        cols[k] = F.trim(F.col(f"_b.{k.upper()}")).try_cast("timestamp")
    for k in NUMBER_KEYS:
        cols[k] = F.trim(F.col(f"_b.{k.upper()}")).try_cast("double")
    for k in BOOL_KEYS:
        t = F.lower(F.trim(F.col(f"_b.{k.upper()}")))
        cols[k] = F.when(t == "true", True).when(t == "false", False)
    cols["fl_date"] = F.try_to_date(F.col("_b.FL_DATE"), "yyyy-MM-dd")
    ok = F.col("_b").isNotNull() & F.col("_b._corrupt").isNull()
    parsed = df.where(ok).select(*[v.alias(k) for k, v in cols.items()])
    return parsed.where(F.col("event_time").isNotNull()).select(*EVENT_COLUMNS)


def deduplicate(events: DataFrame, time_col: str = "publish_time", delay: str = "1 hour") -> DataFrame:
    """Keep one row per ``msg_id`` (raw messages or parsed events).

    A redelivered message repeats the whole row, times included, so a
    watermark on ``time_col`` bounds the state: ids are forgotten once the
    stream has moved ``delay`` past them, and a copy arriving later than that
    is dropped as late.  On a batch frame this is a plain ``dropDuplicates``.
    """
    if events.isStreaming:
        return events.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(["msg_id"])
    return events.dropDuplicates(["msg_id"])
