"""Column expressions shared by the jobs; all are native Spark functions."""

from tarmac.functions.columns import (
    blank_to_null, clock_text, haversine_miles, md5_bucket, md5_unit, md5_value,
    round_half_away, text_to_double,
)
