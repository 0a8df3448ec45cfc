"""Exports: sharded JSON lines and CSV files per dataset split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.events import JSON_TIME_FORMAT


def write_jsonl(df: DataFrame, path: str, rows_per_file: int = 300000) -> None:
    """Write rows as JSON lines with upper-case keys; NULL columns are left out."""
    upper = df.select(*[F.col(c).alias(c.upper()) for c in df.columns])
    (upper.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
     .option("timestampFormat", JSON_TIME_FORMAT).option("dateFormat", "yyyy-MM-dd")
     .option("ignoreNullFields", "true").json(path))


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON lines written by ``write_jsonl`` back with the lower-case schema."""
    from pyspark.sql.types import StructField, StructType
    upper = StructType([StructField(f.name.upper(), f.dataType, True) for f in schema.fields])
    df = (spark.read.schema(upper).option("timestampFormat", JSON_TIME_FORMAT)
          .option("dateFormat", "yyyy-MM-dd").json(path))
    return df.select(*[F.col(f.name.upper()).alias(f.name) for f in schema.fields])


def file_row_counts(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Rows per written file, by file name."""
    df = spark.read.format(fmt).load(path)
    name = F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    return df.groupBy(name.alias("file_name")).agg(F.count(F.lit(1)).alias("num_rows"))


def shuffle_rows(df: DataFrame, seed: int = 13, partitions: int | None = None) -> DataFrame:
    """Mix rows globally in a repeatable order.

    Rows are spread by a seeded hash of their content and sorted by another
    within each partition, so a retried task rebuilds the same order
    (a random number generator would not).
    """
    h = F.xxhash64(F.lit(seed), *df.columns)
    h2 = F.xxhash64(F.lit(seed + 1), *df.columns)
    mixed = df.repartition(partitions, h) if partitions else df.repartition(h)
    return mixed.sortWithinPartitions(h2)


def write_splits(df: DataFrame, path: str, split_col: str = "data_split",
                 spark: SparkSession | None = None) -> DataFrame:
    """Write CSV with a header for all rows under ``ALL`` and for each split under its name.

    ALL is written once; the per-split files are then written from the
    stored ALL files rather than from the original plan, which is not
    recomputed.
    """
    spark = spark or df.sparkSession
    all_path = f"{path}/ALL"
    df.write.mode("overwrite").option("header", "true").csv(all_path)
    stored = spark.read.schema(df.schema).option("header", "true").csv(all_path)
    (stored.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("header", "true").partitionBy(split_col).csv(f"{path}/splits"))
    return stored
