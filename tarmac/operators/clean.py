"""Typed flights and airports from the raw text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import blank_to_null, clock_text, text_to_double

# The six local clocks, in the order of the flights table.
CLOCKS = ["crs_dep_time", "dep_time", "wheels_off", "wheels_on", "crs_arr_time", "arr_time"]
# Minute and mile columns read as doubles.
NUMBERS = ["dep_delay", "taxi_out", "taxi_in", "arr_delay", "distance"]
# Columns of the typed flights table, in order.
FLIGHT_COLUMNS = ["fl_date", "unique_carrier", "origin_airport_seq_id", "origin",
                  "dest_airport_seq_id", "dest", "crs_dep_time", "dep_time", "wheels_off",
                  "wheels_on", "crs_arr_time", "arr_time", "dep_delay", "taxi_out",
                  "taxi_in", "arr_delay", "cancelled", "diverted", "distance"]

AIRPORT_DATE_FORMAT = "M/d/yyyy h:mm:ss a"


def flag_true(c) -> F.Column:
    """A '1.00' flag as true; anything else, NULL included, as false."""
    return F.coalesce(F.trim(F.col(c)) == "1.00", F.lit(False))


def canonical_flights(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 19-column typed flights table from raw records.

    Picks and renames columns, pads clocks to four digits, reads numbers from
    trimmed text and sets the two flags true only for '1.00'.  Blank text
    becomes NULL everywhere.  Repeated rows are kept, as are ``extra`` columns.
    """
    cols = {
        "fl_date": F.col("fl_date"),
        "unique_carrier": blank_to_null("reporting_airline"),
        "origin_airport_seq_id": blank_to_null("origin_airport_seq_id"),
        "origin": blank_to_null("origin"),
        "dest_airport_seq_id": blank_to_null("dest_airport_seq_id"),
        "dest": blank_to_null("dest"),
    }
    for c in CLOCKS:
        cols[c] = clock_text(c)
    for c in ["dep_delay", "taxi_out", "taxi_in", "arr_delay"]:
        cols[c] = text_to_double(c)
    cols["cancelled"] = flag_true("cancelled")
    cols["diverted"] = flag_true("diverted")
    cols["distance"] = text_to_double("distance")
    return raw.select(*[v.alias(k) for k, v in cols.items()], *extra)


def normal_operations(df: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted; a missing flag counts as false."""
    return df.where(~F.coalesce(F.col("cancelled"), F.lit(False))
                    & ~F.coalesce(F.col("diverted"), F.lit(False)))


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every listed column is known."""
    return df.dropna(subset=cols)


def time_slice(df: DataFrame, col: str, start=None, end=None, closed: bool = True) -> DataFrame:
    """Rows with ``start <= col <= end`` (closed) or ``start <= col < end``; a None bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & ((F.col(col) <= F.lit(end)) if closed else (F.col(col) < F.lit(end)))
    return df.where(cond)


def airport_date(c) -> F.Column:
    """US 12-hour date-time text ('9/1/2006 12:00:00 AM') as a date; bad text gives NULL."""
    t = F.trim(F.col(c))
    return F.when((t == "") | t.isNull(), F.lit(None).cast("date")).otherwise(
        F.to_date(F.try_to_timestamp(t, F.lit(AIRPORT_DATE_FORMAT))))


def format_airports(airports: DataFrame) -> DataFrame:
    """The airport file with its validity dates as real dates; every other column unchanged."""
    out = []
    for name in airports.columns:
        if name in ("airport_start_date", "airport_thru_date"):
            out.append(airport_date(name).alias(name))
        else:
            out.append(F.col(name))
    return airports.select(*out)


def airport_versions_by_date(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Raw flights with the version of both airports in force on their date.

    ``airports`` has real dates. Of several versions in force the latest started wins, then the
    largest id; where none is, the version and its coordinates are NULL. Versions are
    gathered per airport first, so the join neither loses nor repeats a flight.
    """
    versions = airports.where(F.col("airport_start_date").isNotNull()).groupBy("airport_id").agg(
        F.collect_list(F.struct("airport_start_date", "airport_seq_id", "airport_thru_date",
                                "latitude", "longitude")).alias("versions"))

    def in_force(versions: F.Column) -> F.Column:
        return F.array_max(F.filter(versions, lambda v: (v["airport_start_date"] <= F.col("fl_date")) & (
            v["airport_thru_date"].isNull() | (v["airport_thru_date"] >= F.col("fl_date")))))

    for end in ("origin", "dest"):
        ids = versions.select(F.col("airport_id").alias(f"_{end}_id"), F.col("versions").alias(f"_{end}_versions"))
        raw = raw.join(ids, F.trim(f"{end}_airport_id").try_cast("bigint") == F.col(f"_{end}_id"), "left")
    found = raw.withColumns({"_dep": in_force(F.col("_origin_versions")), "_arr": in_force(F.col("_dest_versions"))})
    return found.select(
        "fl_date", "reporting_airline", "flight_number_reporting_airline", "origin", "dest",
        "origin_airport_seq_id", "dest_airport_seq_id",
        F.col("_dep.airport_seq_id").alias("origin_version"), F.col("_arr.airport_seq_id").alias("dest_version"),
        F.col("_dep.latitude").alias("dep_airport_lat"), F.col("_dep.longitude").alias("dep_airport_lon"),
        F.col("_arr.latitude").alias("arr_airport_lat"), F.col("_arr.longitude").alias("arr_airport_lon"))


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column of the airport file before and after formatting.

    Both sides come from one pass over the raw table: the formatted values are
    a per-row projection of the raw ones, so no join is needed.  Text columns
    count empty strings as missing on the raw side.
    """
    types = dict(raw.dtypes)
    formatted = {n: (airport_date(n) if n in ("airport_start_date", "airport_thru_date")
                     else F.col(n)) for n in raw.columns}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, name in enumerate(raw.columns):
        before = F.col(name).isNull()
        if types[name] == "string":
            before = before | (F.col(name) == "")
        aggs.append(F.count_if(before).alias(f"b{i}"))
        aggs.append(F.count_if(formatted[name].isNull()).alias(f"a{i}"))
    stack = ", ".join(f"'{n}', b{i}, a{i}" for i, n in enumerate(raw.columns))
    return raw.agg(*aggs).selectExpr(
        f"stack({len(raw.columns)}, {stack}) as (column_name, nulls_before, nulls_after)",
        "__rows as rows",
    ).select("column_name", F.col("rows").cast("bigint"),
             F.col("nulls_before").cast("bigint"), F.col("nulls_after").cast("bigint"))


def find_airports(airports: DataFrame, name_like: str | None = None,
                  code: str | None = None) -> DataFrame:
    """Airport versions whose name matches a LIKE pattern, or whose code is exactly ``code``."""
    if (name_like is None) == (code is None):
        raise ValueError("give exactly one of name_like and code")
    cond = (F.col("display_airport_name").like(name_like) if name_like is not None
            else F.col("airport") == F.lit(code))
    return airports.where(F.coalesce(cond, F.lit(False))).select(
        "airport_seq_id", "airport", "display_airport_name", "display_airport_city_name_full",
        "latitude", "longitude", "airport_is_latest")


def current_airports(airports: DataFrame, country: str = "United States",
                     latest: bool = True) -> DataFrame:
    """One country's airports, optionally only their current versions."""
    cond = F.col("airport_country_name") == F.lit(country)
    if latest:
        cond = cond & (F.col("airport_is_latest") == 1)
    return airports.where(cond).select("airport_seq_id", "airport_id", "airport", "latitude",
                                       "longitude", "airport_is_closed")


def sample_rows(df: DataFrame, fraction: float = 0.001, seed: int = 13) -> DataFrame:
    """Bernoulli sample of a file scan: each row kept with probability ``fraction``.

    A hash of the seed, the file's name and the row's place in it decides, so
    repeated rows are drawn on their own and the way files are split is no matter.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(draw, F.lit(10 ** 9)) < fraction * 10 ** 9)


def monthly_counts(raw: DataFrame) -> DataFrame:
    """Rows per file period (year and month texts read as integers)."""
    y = F.trim(F.col("year")).try_cast("bigint")
    m = F.trim(F.col("month")).try_cast("bigint")
    return (raw.select(y.alias("year"), m.alias("month"))
            .where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("num_rows")))
