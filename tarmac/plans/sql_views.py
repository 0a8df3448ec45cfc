"""Typed flights for SQL users: a table, views of late departures, and a function for any limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.pipeline import canonical_flights_job
from tarmac.plans.sql_tools import sql_function, sql_with_params
from tarmac.session import table_path


def offer_table(spark: SparkSession, name: str, path: str) -> None:
    """Make stored Parquet files the catalog table ``name``, or point it to them if it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")


def offer_flights(spark: SparkSession, path: str) -> None:
    """Offer the flights stored in ``path`` to SQL, in the current database.

    The table is ``flights``. Views delayed_10, delayed_15 and delayed_20 hold the flights
    that left so many minutes late or more, each made from the one before. The function
    delayed_by(minutes) gives those of any limit, also of one that a joined table holds.
    """
    offer_table(spark, "flights", path)
    source = "flights"
    for minutes in (10, 15, 20):
        spark.sql(f"CREATE OR REPLACE VIEW delayed_{minutes} AS SELECT * FROM {source} WHERE dep_delay >= {minutes}")
        source = f"delayed_{minutes}"
    columns = ", ".join(f"{c} {kind}" for c, kind in spark.table("flights").dtypes)
    sql_function(spark, "delayed_by", "minutes DOUBLE", columns, "SELECT * FROM flights WHERE dep_delay >= minutes")


def delayed_flights_job(spark: SparkSession, data_dir: str, limits: tuple[int, ...] = (10, 15, 20)) -> DataFrame:
    """The flights that left at least so many minutes late, once for each limit that they reach.

    Rebuilds the table of flights and all that ``offer_flights`` describes. The function is
    joined with the limits, so the flights are read once, however many limits there are.
    """
    canonical_flights_job(spark, data_dir)
    offer_flights(spark, table_path(spark, "flights", data_dir))
    return sql_with_params(spark, """
        SELECT cast(minutes AS BIGINT) AS min_dep_delay, late.*
        FROM (SELECT explode(:limits) AS minutes), LATERAL delayed_by(minutes) AS late""", {"limits": F.array(*map(F.lit, limits))})
