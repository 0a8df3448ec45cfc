"""Zone lookup by polygon and conversion of local clocks to UTC."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators.clean import canonical_flights
from tarmac.operators.timezones import assign_timezone, correct_timezones, local_to_utc

NY = "America/New_York"


def _utc(spark, day, clock, dst="midnight", zone=NY):
    df = spark.createDataFrame([(dt.date.fromisoformat(day), clock, zone)],
                               "fl_date date, c string, z string")
    return df.select(local_to_utc("fl_date", "c", "z", dst).alias("t")).first()["t"]


def test_midnight_clock_is_next_day(spark):
    assert _utc(spark, "2015-01-10", "2400") == dt.datetime(2015, 1, 11, 5, 0)


@pytest.mark.parametrize("day,midnight_hour,wall_hour", [("2015-03-08", 17, 16), ("2015-11-01", 16, 17)])
def test_daylight_saving_days(spark, day, midnight_hour, wall_hour):
    assert _utc(spark, day, "1200").hour == midnight_hour
    assert _utc(spark, day, "1200", dst="wall").hour == wall_hour


def test_missing_clock_or_zone_gives_null(spark):
    assert _utc(spark, "2015-01-10", None) is None
    assert _utc(spark, "2015-01-10", "1200", zone=None) is None


def test_point_in_polygon_lookup(spark):
    # Invented shapes for the test: a square and a triangle side by side.
    polys = spark.createDataFrame([
        (1, "Zone/Square", [30.0, 30.0, 40.0, 40.0], [-100.0, -90.0, -90.0, -100.0]),
        (2, "Zone/Triangle", [30.0, 40.0, 30.0], [-90.0, -90.0, -80.0]),
    ], "zone_id long, tz_name string, vertex_lats array<double>, vertex_lons array<double>")
    pts = spark.createDataFrame([
        (1, 35.0, -95.0), (2, 31.0, -85.0), (3, 39.0, -81.0), (4, 50.0, -95.0), (5, None, -95.0),
        (6, 35.0, None)], "id long, latitude double, longitude double")
    got = {r["id"]: r["tz_name"] for r in assign_timezone(pts, polys, "id", cell_deg=3.0).collect()}
    assert got == {1: "Zone/Square", 2: "Zone/Triangle", 3: None, 4: None, 5: None, 6: None}


RAW_COLS = ["fl_date", "reporting_airline", "origin_airport_seq_id", "origin", "dest_airport_seq_id",
            "dest", "crs_dep_time", "dep_time", "wheels_off", "wheels_on", "crs_arr_time", "arr_time",
            "dep_delay", "taxi_out", "taxi_in", "arr_delay", "cancelled", "diverted", "distance"]


def _flights(spark, rows):
    schema = ", ".join(["fl_date date"] + [f"{c} string" for c in RAW_COLS[1:]])
    return canonical_flights(spark.createDataFrame(rows, schema))


def _locations(spark):
    return spark.createDataFrame([(1, 40.6, -73.8, NY), (2, 41.9, -87.9, "America/Chicago"),
                                  (3, 10.0, 10.0, None)],
                                 "airport_seq_id long, latitude double, longitude double, tz_name string")


def _row(day, o, d, crs_dep, dep, woff, won, crs_arr, arr, cancelled="0.00"):
    return (dt.date.fromisoformat(day), "AA", o, "OOO", d, "DDD", crs_dep, dep, woff, won, crs_arr,
            arr, "1.00", "10.00", "5.00", "0.00", cancelled, "0.00", " 700.00")


def test_correct_timezones_cases(spark):
    rows = [
        _row("2015-01-10", "1", "2", "2330", "2330", "2345", "0100", "0130", "0130"),  # overnight
        _row("2015-01-10", "1", "2", "2350", "0020", "0030", "0200", "0230", "0210"),  # late past midnight
        _row("2015-01-10", "1", "2", "0900", "", "", "", "1100", "", cancelled="1.00"),  # cancelled
        _row("2015-01-10", "99", "2", "0900", "0900", "0910", "1000", "1030", "1030"),  # unknown origin
        _row("2015-01-10", "3", "2", "0900", "0900", "0910", "1000", "1030", "1030"),  # no zone
    ]
    out = correct_timezones(_flights(spark, rows), _locations(spark)).collect()
    over, late, canc, unknown, nozone = out
    # Arrival clock earlier than departure moves to the next day.
    assert over["dep_time"] == dt.datetime(2015, 1, 11, 4, 30)
    assert over["arr_time"] == dt.datetime(2015, 1, 11, 7, 30)
    assert over["dep_airport_tzoffset"] == -18000.0 and over["arr_airport_tzoffset"] == -21600.0
    # Departure after midnight keeps the flight date (it is never rolled).
    assert late["dep_time"] == dt.datetime(2015, 1, 10, 5, 20)
    assert canc["dep_time"] is None and canc["arr_time"] is None
    assert canc["dep_airport_tzoffset"] == 0.0 and canc["arr_airport_tzoffset"] == 0.0
    assert canc["crs_dep_time"] == dt.datetime(2015, 1, 10, 14, 0)
    assert (unknown["dep_airport_lat"], unknown["dep_airport_lon"]) == (37.41, -92.35)
    assert unknown["dep_time"] == dt.datetime(2015, 1, 10, 15, 0)
    assert nozone["dep_time"] is None and nozone["dep_airport_lat"] == 10.0
    assert nozone["dep_airport_tzoffset"] == 0.0


def test_unknown_airport_drop_and_error(spark):
    rows = [_row("2015-01-10", "99", "2", "0900", "0900", "0910", "1000", "1030", "1030"),
            _row("2015-01-10", "1", "2", "0900", "0900", "0910", "1000", "1030", "1030")]
    flights = _flights(spark, rows)
    assert correct_timezones(flights, _locations(spark), on_missing="drop").count() == 1
    with pytest.raises(Exception):
        correct_timezones(flights, _locations(spark), on_missing="error").collect()


def test_zone_lookup_on_real_tables(spark, small_dir):
    from tarmac.plans.inputs import airport_zones, airports
    zones = airport_zones(spark, small_dir)
    assert zones.count() == airports(spark, small_dir).count()
    assert zones.where(F.col("latitude").isNull() & F.col("tz_name").isNotNull()).count() == 0


def test_zone_shape_with_many_corners_over_many_cells(spark):
    turns = [2 * math.pi * k / 5000 for k in range(5000)]
    ring = (1, "Etc/UTC", [20 * math.sin(a) for a in turns], [20 * math.cos(a) for a in turns])
    zones = spark.createDataFrame([ring], "zone_id long, tz_name string, vertex_lats array<double>, "
                                           "vertex_lons array<double>")
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 13.0, 14.0), (3, 15.0, 15.0), (4, None, 1.0)],
                                   "id long, latitude double, longitude double")
    found = {r.id: r.tz_name for r in assign_timezone(points, zones, "id").collect()}
    assert found == {1: "Etc/UTC", 2: "Etc/UTC", 3: None, 4: None}
