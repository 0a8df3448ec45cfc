"""Flight events, payloads and replay schedules."""

from __future__ import annotations

import datetime as dt
import json
from tarmac.plans.inputs import utc_flights


def test_event_examples_count_missing_arrival_on_time(spark):
    import datetime as dt

    from tarmac.operators.features import event_examples
    t = dt.datetime(2018, 1, 1, 10, 0)
    rows = [(dt.date(2018, 1, 1), "AA", "X", "Y", t, t, 5.0, 10.0, None, 40.0, -90.0, 41.0, -91.0, 1.0, 1.0),
            (dt.date(2018, 1, 1), "AA", "X", "Y", t, t, 5.0, 10.0, 20.0, 40.0, -90.0, 41.0, -91.0, 1.0, 1.0),
            (dt.date(2018, 1, 1), "AA", "X", "Y", t, t, 5.0, 10.0, 3.0, 40.0, -90.0, None, -91.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "fl_date date, unique_carrier string, origin string, dest string, "
                                     "dep_time timestamp, wheels_off timestamp, dep_delay double, "
                                     "taxi_out double, arr_delay double, dep_airport_lat double, "
                                     "dep_airport_lon double, arr_airport_lat double, arr_airport_lon double, "
                                     "avg_dep_delay double, avg_taxi_out double")
    out = event_examples(df).collect()
    assert sorted(r["ontime"] for r in out) == [0.0, 1.0]
