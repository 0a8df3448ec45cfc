"""Channels: one stream of messages written by event type, and readers that take only some types.

A channel is a partition of one stored table. Spark's file sink lists in a log which
files belong to the table, so a restarted sender adds nothing twice, and a reader
opens only the files of the channels that it subscribes to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import path_exists

MESSAGE = "channel string, event_timestamp string, payload string, notify_time timestamp"
#: Replayed events that go out in one micro-batch. Readers hold the state of about one such part.
SLICE_ROWS = 5_000_000


def send(messages: DataFrame, path: str, checkpoint: str, name: str) -> None:
    """Write all new messages of a stream to the channel that each one names."""
    query = (messages.writeStream.format("parquet").option("compression", "zstd")
             .option("path", path).option("checkpointLocation", checkpoint)
             .partitionBy("channel").trigger(availableNow=True).queryName(name).start())
    query.awaitTermination()


def subscribe(spark: SparkSession, path: str, *channels: str) -> DataFrame:
    """The messages of the given channels as a stream."""
    return spark.readStream.schema(MESSAGE).parquet(path).where(F.col("channel").isin(*channels))


def union_streams(*streams: DataFrame, time_col: str = "event_time", lateness: str = "4 hours") -> DataFrame:
    """One stream of several, each with a clock of its own.

    Columns go by name; those that a stream lacks are null. Spark follows the slowest
    clock (``spark.sql.streaming.multipleWatermarkPolicy`` is ``min`` by default), so
    a stream that lags behind the others loses no rows.
    """
    merged = streams[0].withWatermark(time_col, lateness)
    for other in streams[1:]:
        merged = merged.unionByName(other.withWatermark(time_col, lateness), allowMissingColumns=True)
    return merged


def replay(events: Callable[[int | None, int | None], DataFrame], message: Callable[[DataFrame], DataFrame],
           cuts: list[int], folder: str, checkpoint: str, name: str) -> Iterator[str]:
    """Send stored events in time order, cut into parts; gives the channels' path after each part.

    ``events`` gives those from one epoch second (None: the first) to before another
    (None: the last), and ``message`` makes messages of them. Every part is one
    micro-batch for the sender, and for readers that run between the parts. A part that
    an earlier run has stored isn't stored again, so no message is sent twice. Payloads
    are built as they are sent, so only their fields are stored.
    """
    path, edges = f"{folder}/channels", [None, *sorted(set(cuts)), None]
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        part, stored = events(low, high), f"{folder}/parts/{k:06d}"
        spark = part.sparkSession
        if not path_exists(spark, f"{stored}/_SUCCESS"):
            part.sortWithinPartitions("event_time").write.mode("overwrite").option("compression", "zstd").parquet(stored)
        send(message(spark.readStream.schema(part.schema).parquet(f"{folder}/parts/*")), path, checkpoint, name)
        yield path
