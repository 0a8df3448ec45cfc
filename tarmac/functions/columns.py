"""Scalar column helpers.

Everything here builds a ``Column`` from built-in functions, so it stays
inside whole-stage code generation; none of it calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres and miles per kilometre, as used for the
# great-circle distance of a route.
EARTH_RADIUS_KM = 6371.0
MILES_PER_KM = 0.621371

TWO_POW_32 = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Text with NULL for empty or all-blank values; other text is kept as is."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def text_to_double(c) -> Column:
    """Decimal text ('-5', '-5.00', '  882.00') as a double; blank or bad text gives NULL."""
    return _try_cast(F.trim(_col(c)), "double")


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)


def clock_text(c) -> Column:
    """An ``hhmm`` clock trimmed and left-padded with zeros ('930' gives '0930')."""
    t = F.trim(_col(c))
    return F.when((t == "") | t.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(F.length(t) < 4, F.lpad(t, 4, "0")).otherwise(t))


def md5_value(text) -> Column:
    """First 8 hex digits of the MD5 of the text, as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(_col(text).cast("string")), 1, 8), 16, 10).cast("bigint")


def md5_bucket(text, n: int) -> Column:
    """Stable bucket in [0, n) of a text value; NULL text gives NULL."""
    return md5_value(text) % F.lit(n)


def md5_unit(text) -> Column:
    """Stable pseudo-random number in [0, 1) from a text value."""
    return md5_value(text) / F.lit(TWO_POW_32)


def date_text(c) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def round_half_away(c, places: int = 0) -> Column:
    """Round to ``places`` decimals with halves away from zero (Spark's HALF_UP)."""
    return F.round(_col(c), places)


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in miles between two points in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM * MILES_PER_KM) * F.asin(F.sqrt(a))


def epoch_seconds(c) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(_col(c).cast("timestamp"))


def logistic(margin: Column) -> Column:
    """The logistic function 1 / (1 + e^-margin)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
