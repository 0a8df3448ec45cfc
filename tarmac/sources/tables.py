"""Reading the input tables and writing named output tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tarmac.session import BATCH_BYTES_KEY, table_path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_partitions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread a scan over the cluster when it yields fewer partitions than cores.

    A small input stored as one file with one row group is read by a single
    task, which leaves the per-row work (time-zone conversion, JSON building)
    on one core.  Large inputs split into many more partitions than cores and
    pass through untouched, so this adds no shuffle at scale.  Hash
    partitioning on ``keys`` keeps the row placement deterministic for
    retried tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table read as a file stream.

    File streams need a folder or a glob, so the file name is given as a glob
    that matches exactly that file. A large backlog is read in several
    batches, so that watermarks advance and drop old state on the way.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parque[t]"
    schema = read_input(spark, data_dir, name).schema
    batch_bytes = spark.conf.get(BATCH_BYTES_KEY, str(16 << 30))
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def replace_table(df: DataFrame, spark: SparkSession, name: str,
                  data_dir: str | None = None, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the named table, replacing any earlier version, and read it back.

    Reading the written files back cuts the lineage, so later steps start from
    stored data rather than recomputing the plan.
    """
    path = table_path(spark, name, data_dir)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists; any other fault of the storage is an error."""
    try:
        spark.read.text(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any storage that Spark writes to; only for folders made in the same run."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(hadoop, True)


def append_table(df: DataFrame, spark: SparkSession, name: str,
                 data_dir: str | None = None) -> DataFrame:
    """Append ``df`` to the named table, creating it when needed."""
    path = table_path(spark, name, data_dir)
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)
