"""Readers for delimited, JSON and zipped files, and table and view helpers.

All readers return DataFrames over the files; nothing is loaded on the
driver.  Zipped monthly files are expanded by a grouped map over the
archives, one archive per task, since a ZIP member cannot be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_typed(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Positional CSV load with a declared schema; the header is skipped, and a line with
    extra trailing fields keeps its row (extra fields are ignored)."""
    return (spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
            .option("quote", '"').option("escape", '"').csv(paths))


def read_csv_inferred(spark: SparkSession, path, infer: bool = True) -> DataFrame:
    """CSV with names from the header; types inferred, or every column left as text."""
    return spark.read.option("header", "true").option("inferSchema", str(infer).lower()).csv(path)


def read_csv_defaults(spark: SparkSession, paths, schema: T.StructType,
                      defaults: dict) -> DataFrame:
    """CSV whose empty fields take per-column defaults; malformed records are skipped."""
    df = (spark.read.schema(schema).option("header", "true").option("mode", "DROPMALFORMED")
          .csv(paths))
    return df.fillna(defaults)


def read_jsonl(spark: SparkSession, paths, schema: T.StructType | None = None) -> DataFrame:
    """Sharded newline-delimited JSON, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def external_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   fmt: str = "csv", header: bool = True) -> DataFrame:
    """Make files queryable by name without loading them (a temporary view over the files)."""
    df = spark.read.schema(schema).format(fmt).option("header", str(header).lower()).load(path)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def read_table(spark: SparkSession, name: str | None = None, query: str | None = None,
               args: dict | None = None) -> DataFrame:
    """A named table or view, or the result of a (parameterised) SQL query, as pipeline input."""
    if (name is None) == (query is None):
        raise ValueError("give exactly one of name and query")
    return spark.table(name) if name is not None else spark.sql(query, args=args or {})


def inline_rows(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A literal relation, for lookups and what-if scoring."""
    return spark.createDataFrame(rows, schema)


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Register (or replace) a named session view; views may stack on other views."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def zipped_csv_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Lines of the first member of every ZIP archive matching ``glob``.

    Archives are listed by the binary-file source and expanded by a grouped
    map over archive paths, so archives are processed in parallel, one task
    each.  Returns ``file_name, line_no, line`` (line numbers from 1), the
    shape the landed-CSV parser reads.
    """
    files = spark.read.format("binaryFile").load(glob).select("path", "content")

    def expand(pdf):
        import io
        import zipfile

        import pandas as pd
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                member = zf.namelist()[0]
                text = zf.read(member).decode("utf-8", errors="replace")
            for i, line in enumerate(text.splitlines(), start=1):
                out.append((member, i, line))
        return pd.DataFrame(out, columns=["file_name", "line_no", "line"])

    return files.groupBy("path").applyInPandas(
        expand, "file_name string, line_no long, line string")


def write_csv(df: DataFrame, path: str, header: bool = True, gzip: bool = False,
              shards: int | None = None) -> None:
    """Delimited export, optionally compressed and with a fixed number of files."""
    out = df.repartition(shards) if shards else df
    writer = out.write.mode("overwrite").option("header", str(header).lower())
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)


def reset_table(spark: SparkSession, name: str, drop: bool = False) -> None:
    """Empty a catalog table between runs, or drop it."""
    if drop:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    else:
        spark.sql(f"TRUNCATE TABLE {name}")


def save_table(df: DataFrame, name: str, append: bool = False) -> DataFrame:
    """Create or replace a catalog table from a query, or append to it (creating it if needed)."""
    df.write.mode("append" if append else "overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def text_fields(spark: SparkSession, path: str, positions=(0, 21, 26),
                contains: str | None = None) -> DataFrame:
    """Pick fields by position from quoted CSV lines of a text file, optionally keeping
    only lines containing a text (filtered before parsing)."""
    lines = spark.read.text(path)
    if contains is not None:
        lines = lines.where(F.col("value").contains(contains))
    n = max(positions) + 1
    schema = ", ".join(f"f{i} string" for i in range(n))
    parsed = lines.select(F.from_csv(F.col("value"), schema).alias("r"))
    return parsed.select(*[F.col(f"r.f{i}").alias(f"field_{i}") for i in positions])
