"""Shared inputs of the jobs: typed flights, airports with zones, UTC flights.

Each is a lazy plan over the input files, so a job that needs a few columns
reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.clean import canonical_flights, format_airports
from tarmac.operators.timezones import airport_timezones, correct_timezones
from tarmac.session import prepare
from tarmac.sources.tables import read_input, spread_partitions

# Columns whose hash spreads flights evenly over partitions.
SPREAD_KEYS = ["fl_date", "unique_carrier", "origin", "dest", "crs_dep_time"]


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_input(spark, data_dir, "flight_records")


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 19-column flights."""
    return canonical_flights(raw_flights(spark, data_dir))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_input(spark, data_dir, "airports")


def polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "tz_polygons")


def airport_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport version with its coordinates and zone name."""
    return airport_timezones(airports(spark, data_dir), polygons(spark, data_dir))


def formatted_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_airports(airports(spark, data_dir))


def utc_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with UTC clocks, coordinates and zone offsets."""
    # The per-row zone conversions are the CPU-heavy part; spread a coarse scan first.
    spread = spread_partitions(flights(spark, data_dir), SPREAD_KEYS)
    return correct_timezones(spread, airport_zones(spark, data_dir),
                             locations_bound=airports(spark, data_dir))


def busiest_origin(df: DataFrame) -> str | None:
    """Code with the most rows as origin (ties to the smaller code); one small aggregate."""
    row = (df.groupBy("origin").count().orderBy(F.desc("count"), F.asc("origin")).limit(1).first())
    return None if row is None else row["origin"]
