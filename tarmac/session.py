"""Session set-up and the storage locations jobs write to.

Jobs never name a fixed folder.  Output tables go under ``output_root``:
the ``spark.tarmac.outputDir`` setting when present, else the session's
warehouse folder.  Lineage cuts and streaming checkpoints go under the
cluster's ``spark.checkpoint.dir``; only when that is unset does the library
pick a folder below the output root, which is shared storage on a cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tarmac.outputDir"
#: How many bytes of new files one micro-batch of a stream takes.
BATCH_BYTES_KEY = "spark.tarmac.batchBytes"


def build_session(app: str = "tarmac", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session clock, adaptive plans."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _clean(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return _clean(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, set below the output root if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = output_root(spark) + "/_checkpoints"
        sc.setCheckpointDir(root)
    return _clean(root)


def dataset_key(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.md5(_clean(data_dir).encode("utf-8")).hexdigest()[:10]


def table_path(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """Location of a named output table, tagged by the input folder when given."""
    base = output_root(spark) + "/tarmac"
    if data_dir is not None:
        base += "/" + dataset_key(data_dir)
    return f"{base}/{name}"


def checkpoint_path(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """Checkpoint location for a named streaming query or lineage cut.

    The location is keyed by the table the query writes (its output folder
    and input folder), so a checkpoint is only ever resumed against the
    output it belongs to.
    """
    owner = table_path(spark, name, data_dir)
    return f"{checkpoint_root(spark)}/tarmac/{dataset_key(owner)}/{name}"
