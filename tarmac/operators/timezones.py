"""Time zones of airports and UTC flight times.

Zone lookup is a spatial join: zone polygons are cut into grid cells, points
are equi-joined to the cells that may contain them, and a ray-casting test
over the polygon's edges (a higher-order ``aggregate``) decides containment.
Flights are then joined to the airport versions and their clocks converted
with ``to_utc_timestamp`` per row, all in native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.clean import CLOCKS
from tarmac.operators.joins import broadcast_if_small

# Location used for a flight whose airport sequence id is unknown: latitude,
# longitude and zone of a central US point.
FALLBACK_LAT = 37.41
FALLBACK_LON = -92.35
FALLBACK_ZONE = "America/Chicago"

DEPARTURE_CLOCKS = ["crs_dep_time", "dep_time", "wheels_off"]
ARRIVAL_CLOCKS = ["wheels_on", "crs_arr_time", "arr_time"]
ROLLED_CLOCKS = ["wheels_off", "wheels_on", "crs_arr_time", "arr_time"]

_POINT_IN_POLYGON = """
aggregate(
  sequence(0, size(vertex_lats) - 1), false,
  (acc, i) -> acc != coalesce(
     ((vertex_lats[i] > {lat}) != (vertex_lats[(i + size(vertex_lats) - 1) % size(vertex_lats)] > {lat}))
     AND ({lon} < vertex_lons[i] + try_divide(
            (vertex_lons[(i + size(vertex_lats) - 1) % size(vertex_lats)] - vertex_lons[i]) * ({lat} - vertex_lats[i]),
            vertex_lats[(i + size(vertex_lats) - 1) % size(vertex_lats)] - vertex_lats[i])),
     false))
"""


def polygon_cells(polygons: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """The grid cells that each zone polygon's bounding box touches, by zone id."""
    c = F.lit(cell_deg)
    return (polygons
            .withColumn("_cy", F.explode(F.sequence(
                F.floor(F.array_min("vertex_lats") / c), F.floor(F.array_max("vertex_lats") / c))))
            .withColumn("_cx", F.explode(F.sequence(
                F.floor(F.array_min("vertex_lons") / c), F.floor(F.array_max("vertex_lons") / c))))
            .select("_cy", "_cx", "zone_id"))


def assign_timezone(points: DataFrame, polygons: DataFrame, key: str,
                    lat: str = "latitude", lon: str = "longitude",
                    cell_deg: float = 1.0) -> DataFrame:
    """Add ``tz_name`` to each point: the zone whose polygon contains it, else NULL.

    Coordinates are plane coordinates; the polygon ring closes back to its
    first vertex.  If a point on a shared edge falls in two shapes, the one
    with the smaller ``zone_id`` wins.  ``key`` must identify a point row.
    """
    c = F.lit(cell_deg)
    located = (points.select(key, lat, lon)
               .where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
               .withColumn("_cy", F.floor(F.col(lat) / c))
               .withColumn("_cx", F.floor(F.col(lon) / c)))
    # Only ids repeat per cell; each shape, with all its vertices, is sent once.
    cells = broadcast_if_small(polygon_cells(polygons, cell_deg))
    shapes = broadcast_if_small(polygons.select("zone_id", "tz_name", "vertex_lats", "vertex_lons"))
    hits = (located.join(cells, ["_cy", "_cx"]).join(shapes, "zone_id")
            .where(F.expr(_POINT_IN_POLYGON.format(lat=f"`{lat}`", lon=f"`{lon}`")))
            .groupBy(key)
            .agg(F.min_by("tz_name", "zone_id").alias("tz_name")))
    # At most one row per point, so the point table bounds its size.
    return points.join(broadcast_if_small(hits, bound=points), key, "left")


def airport_timezones(airports: DataFrame, polygons: DataFrame) -> DataFrame:
    """Every airport version with its zone name from the zone polygons."""
    return assign_timezone(airports, polygons, "airport_seq_id").select(
        "airport_seq_id", "airport", "latitude", "longitude", "tz_name")


def local_midnight_utc(date_col, zone_col) -> F.Column:
    """UTC instant of local midnight of a date in a zone (session clock must be UTC)."""
    zone = F.col(zone_col) if isinstance(zone_col, str) else zone_col
    return F.to_utc_timestamp(F.col(date_col).cast("timestamp"), zone)


def clock_offset(clock_col) -> F.Column:
    """An ``hhmm`` clock as a day-time interval; '2400' is 24 hours."""
    hh = F.substring(F.col(clock_col), 1, 2).try_cast("int")
    mm = F.substring(F.col(clock_col), 3, 2).try_cast("int")
    return F.make_dt_interval(F.lit(0), hh, mm, F.lit(0))


def local_to_utc(date_col: str, clock_col: str, zone_col, dst: str = "midnight") -> F.Column:
    """UTC time of a local ``hhmm`` clock on a date.

    ``dst='midnight'`` takes the zone offset at local midnight and adds the
    clock, so on a daylight-saving change day later times keep the midnight
    offset; ``dst='wall'`` converts the full local wall time instead.  A NULL
    clock or zone gives NULL.
    """
    zone = F.col(zone_col) if isinstance(zone_col, str) else zone_col
    if dst == "wall":
        local = F.col(date_col).cast("timestamp") + clock_offset(clock_col)
        return F.to_utc_timestamp(local, zone)
    return local_midnight_utc(date_col, zone) + clock_offset(clock_col)


def correct_timezones(flights: DataFrame, locations: DataFrame, on_missing: str = "default",
                      dst: str = "midnight", locations_bound: DataFrame | None = None,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Flights with UTC clocks, airport coordinates and zone offsets.

    ``locations`` holds ``airport_seq_id, latitude, longitude, tz_name`` (one
    row per airport version).  Departure clocks use the origin zone and
    arrival clocks the destination zone; times earlier than the actual
    departure are moved 24 hours later once.  An airport id missing from
    ``locations`` takes a fallback location (``on_missing='default'``), drops
    the flight (``'drop'``) or fails the job (``'error'``).  Offsets are those
    at local midnight, and 0 when the clock that sets them is missing.
    ``locations_bound`` is a table with at least as many rows as
    ``locations`` (the airport file), used for the broadcast size check.
    Columns named in ``extra`` are kept.

    Both ends look up the same broadcast table under two aliases, so Spark
    builds and ships it once.
    """
    lookup = broadcast_if_small(
        locations.select("airport_seq_id", "latitude", "longitude", "tz_name",
                         F.lit(True).alias("known")),
        bound=locations_bound)
    o, d = lookup.alias("o"), lookup.alias("d")
    df = (flights
          .withColumn("_o_key", F.trim("origin_airport_seq_id").try_cast("bigint"))
          .withColumn("_d_key", F.trim("dest_airport_seq_id").try_cast("bigint"))
          .join(o, F.col("_o_key") == F.col("o.airport_seq_id"), "left")
          .join(d, F.col("_d_key") == F.col("d.airport_seq_id"), "left")
          .withColumns({"_o_lat": F.col("o.latitude"), "_o_lon": F.col("o.longitude"),
                        "_o_tz": F.col("o.tz_name"), "_o_known": F.col("o.known"),
                        "_d_lat": F.col("d.latitude"), "_d_lon": F.col("d.longitude"),
                        "_d_tz": F.col("d.tz_name"), "_d_known": F.col("d.known")}))
    o_known, d_known = F.col("_o_known").isNotNull(), F.col("_d_known").isNotNull()
    if on_missing == "drop":
        df = df.where(o_known & d_known)
    elif on_missing == "error":
        df = df.withColumn("_o_known", F.when(o_known & d_known, F.col("_o_known")).otherwise(
            F.raise_error(F.concat(F.lit("unknown airport in flight from "),
                                   F.coalesce(F.col("origin_airport_seq_id"), F.lit("?")),
                                   F.lit(" to "),
                                   F.coalesce(F.col("dest_airport_seq_id"), F.lit("?"))))))
    elif on_missing != "default":
        raise ValueError("on_missing must be 'default', 'drop' or 'error'")

    def pick(known, value, fallback):
        return F.when(known, F.col(value)).otherwise(F.lit(fallback))

    df = df.withColumns({
        "dep_airport_lat": pick(o_known, "_o_lat", FALLBACK_LAT).cast("double"),
        "dep_airport_lon": pick(o_known, "_o_lon", FALLBACK_LON).cast("double"),
        "_o_zone": pick(o_known, "_o_tz", FALLBACK_ZONE),
        "arr_airport_lat": pick(d_known, "_d_lat", FALLBACK_LAT).cast("double"),
        "arr_airport_lon": pick(d_known, "_d_lon", FALLBACK_LON).cast("double"),
        "_d_zone": pick(d_known, "_d_tz", FALLBACK_ZONE),
    })
    if dst == "wall":
        utc = {c: local_to_utc("fl_date", c, "_o_zone", dst) for c in DEPARTURE_CLOCKS}
        utc.update({c: local_to_utc("fl_date", c, "_d_zone", dst) for c in ARRIVAL_CLOCKS})
        df = df.withColumns({"_o_mid": local_midnight_utc("fl_date", "_o_zone"),
                             "_d_mid": local_midnight_utc("fl_date", "_d_zone")}).withColumns(utc)
    else:
        # One zone conversion per airport end; every clock is that midnight plus hh:mm.
        df = df.withColumns({"_o_mid": local_midnight_utc("fl_date", "_o_zone"),
                             "_d_mid": local_midnight_utc("fl_date", "_d_zone")})
        utc = {c: F.col("_o_mid") + clock_offset(c) for c in DEPARTURE_CLOCKS}
        utc.update({c: F.col("_d_mid") + clock_offset(c) for c in ARRIVAL_CLOCKS})
        df = df.withColumns(utc)
    day = F.make_dt_interval(F.lit(1))
    df = df.withColumns({c: F.when(F.col(c) < F.col("dep_time"), F.col(c) + day)
                         .otherwise(F.col(c)) for c in ROLLED_CLOCKS})
    day_start = F.unix_seconds(F.col("fl_date").cast("timestamp"))

    def offset(mid, clock):
        secs = (day_start - F.unix_seconds(F.col(mid))).cast("double")
        return F.when(F.col(clock).isNotNull() & F.col(mid).isNotNull(), secs).otherwise(F.lit(0.0))

    df = df.withColumns({
        "dep_airport_tzoffset": offset("_o_mid", "wheels_off"),
        "arr_airport_tzoffset": offset("_d_mid", "arr_time"),
    })
    return df.select(*TZCORR_COLUMNS, *extra)


TZCORR_COLUMNS = ["fl_date", "unique_carrier", "origin_airport_seq_id", "origin",
                  "dest_airport_seq_id", "dest"] + CLOCKS + [
    "dep_delay", "taxi_out", "taxi_in", "arr_delay", "cancelled", "diverted", "distance",
    "dep_airport_lat", "dep_airport_lon", "dep_airport_tzoffset",
    "arr_airport_lat", "arr_airport_lon", "arr_airport_tzoffset"]
