"""Intermediate tables and files in the storage that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root
from tarmac.sources.tables import remove_folder

#: ``monotonically_increasing_id`` keeps the partition above these bits.
ROW_BITS = 33


def new_folder(spark: SparkSession) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"


#: For each open ``working_tables`` block, the folders that it deletes.
_working: list[list[str]] = []
_kept: dict = {}


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block when it ends, but for those marked as lasting."""
    _working.append([])
    try:
        yield
    finally:
        for path in _working.pop():
            remove_folder(spark, path)


def stage(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that later steps start from files.

    A ``lasting`` table outlives the innermost ``working_tables`` block.
    """
    path = new_folder(df.sparkSession)
    block = len(_working) - 1 - lasting
    if block >= 0:
        _working[block].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_rows(df: DataFrame, lasting: bool = False) -> DataFrame:
    """``stage`` with a unique number for each row in column ``row``.

    The numbers are stored with the rows and so stay the same however often the
    table is read. They tell repeated rows apart, and their high bits name the
    bounded slice of the table that ``running_total`` sums on its own.
    """
    return stage(df.withColumn("row", F.monotonically_increasing_id()), lasting)


class RowFlags:
    """A set of rows of a staged table, stored as bits, which tasks look up without a join.

    A task reads only the bits of its own slices of the table.
    """

    def __init__(self, rows: DataFrame):
        """Store the flags of the numbers in column ``row``."""
        self.path, self.part, self.flags = new_folder(rows.sparkSession), None, {}
        if _working:
            _working[-1].append(self.path)
        part = F.shiftright("row", ROW_BITS)
        place = F.col("row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
        words = rows.groupBy(part.alias("slice"), F.shiftright(place, 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(row & 63 as int))")).alias("bits"))
        words.withColumn("part", F.shiftright("slice", 6)).repartition("part").write.partitionBy("part").parquet(self.path)

    def __getstate__(self) -> dict:
        return {"path": self.path, "part": None, "flags": {}}

    def of_slice(self, number: int) -> np.ndarray:
        if number >> 6 != self.part:
            self.part, self.flags = number >> 6, {}
            system, path = file_system(f"{self.path}/part={self.part}")
            if system.get_file_info(path).type == pyarrow.fs.FileType.Directory:
                held = pyarrow.parquet.read_table(path, filesystem=system, partitioning=None)
                slices, words, bits = (held[c].to_numpy() for c in ("slice", "word", "bits"))
                for one in np.unique(slices):
                    mine = slices == one
                    flags = np.zeros(words[mine].max() + 1, np.int64)
                    flags[words[mine]] = bits[mine]
                    self.flags[int(one)] = flags
        return self.flags.get(number, np.zeros(1, np.int64))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Whether each row is in the set."""
        found, slices, places = np.zeros(len(rows), bool), rows >> ROW_BITS, rows & (1 << ROW_BITS) - 1
        for number in np.unique(slices):
            mine, flags = slices == number, self.of_slice(int(number))
            word = places[mine] >> 6
            known = np.where(word < len(flags), flags[np.minimum(word, len(flags) - 1)], 0)
            found[mine] = known >> (places[mine] & 63) & 1 != 0
        return found


def kept_in_worker(key: str, build: Callable):
    """What a Python worker keeps from task to task: one thing only, so that the next kind of work frees it."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def running_total(rows: DataFrame, value: str, *by: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows, within each group of ``by``.

    Each slice of the staged table is summed alone and starts at the total of
    the slices before it, so no task sorts more than one slice even when a
    single group holds most rows.
    """
    rows = rows.withColumn("slice", F.shiftright("row", ROW_BITS))
    totals = rows.groupBy("slice", *by).agg(F.sum(value).alias("total"))
    order = Window.partitionBy(*by).orderBy("slice")
    bases = totals.select(
        "slice", *by, F.coalesce(F.sum("total").over(
            order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    inside = Window.partitionBy("slice", *by).orderBy("row")
    within = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("before", F.coalesce(within, F.lit(0)))
            .join(bases, ["slice", *by])
            .withColumn("before", F.col("before") + F.col("base"))
            .drop("slice", "base"))


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a Spark path and the path within it, for use inside tasks."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)
