"""Repeatable dataset splits keyed by a hash of the flight date.

The split of a date is a pure function of the date text, so it never
depends on other rows, partitioning or retries, and no day straddles two
splits.  Flights get their split by computing the same expression per row,
which avoids joining a day table at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import date_text, md5_bucket, md5_unit
from tarmac.operators.joins import join_small


def day_bucket(col: str = "fl_date", n: int = 100) -> F.Column:
    """Bucket in [0, n) of a date: the MD5 of its ``yyyy-MM-dd`` text, modulo n."""
    return md5_bucket(date_text(col), n)


def is_train_day(col: str = "fl_date", percent: int = 70) -> F.Column:
    """True for dates whose bucket is below ``percent``."""
    return day_bucket(col) < F.lit(percent)


def train_days(flights: DataFrame, percent: int = 70) -> DataFrame:
    """One row per distinct flight date with its training-day flag."""
    return (flights.select("fl_date").where(F.col("fl_date").isNotNull()).distinct()
            .withColumn("is_train_day", is_train_day("fl_date", percent)))


def join_train_days(flights: DataFrame, days: DataFrame | None = None,
                    percent: int = 70, train: bool | None = None) -> DataFrame:
    """Flights with ``is_train_day``, optionally keeping one side of the split.

    With no day table the flag is computed per row from the date, which
    equals the inner join with ``train_days``; an external day table is
    joined instead, broadcast after a size check.
    """
    if days is None:
        out = (flights.where(F.col("fl_date").isNotNull())
               .withColumn("is_train_day", is_train_day("fl_date", percent)))
    else:
        out = join_small(flights, days.select("fl_date", "is_train_day"), "fl_date")
    if train is not None:
        out = out.where(F.col("is_train_day") == F.lit(train))
    return out


def split_label(bucket: F.Column, cuts=(60, 80)) -> F.Column:
    """TRAIN below the first cut, VALIDATE below the second, else TEST."""
    c1, c2 = cuts
    return (F.when(bucket < F.lit(c1), F.lit("TRAIN"))
            .when(bucket < F.lit(c2), F.lit("VALIDATE"))
            .when(bucket.isNotNull(), F.lit("TEST")))


def split_by_day(flights: DataFrame, cuts=(60, 80)) -> DataFrame:
    """One row per distinct date: its bucket and TRAIN / VALIDATE / TEST split."""
    days = flights.select("fl_date").where(F.col("fl_date").isNotNull()).distinct()
    b = day_bucket("fl_date")
    return days.select("fl_date", b.alias("bucket"), split_label(b, cuts).alias("data_split"))


def time_split(test_from: str = "2019-01-01", train: int = 95, col: str = "fl_date") -> F.Column:
    """TEST for dates from ``test_from`` on, else TRAIN or VALIDATE by hash; NULL for NULL."""
    return (F.when(F.col(col) >= F.lit(test_from).cast("date"), F.lit("TEST"))
            .when(day_bucket(col) < F.lit(train), F.lit("TRAIN"))
            .when(F.col(col).isNotNull(), F.lit("VALIDATE")))


def split_by_time(flights: DataFrame, test_from: str = "2019-01-01", train: int = 95) -> DataFrame:
    """Dates from ``test_from`` on are TEST; earlier dates are TRAIN or VALIDATE by hash."""
    days = flights.select("fl_date").where(F.col("fl_date").isNotNull()).distinct()
    return days.select("fl_date", time_split(test_from, train).alias("data_split"))


def holdout_flag(col: str = "fl_date", fraction: float = 0.2, seed: int = 13) -> F.Column:
    """True for a repeatable ``fraction`` of dates, salted by ``seed``."""
    key = F.concat(F.lit(f"{seed}:"), date_text(col))
    return md5_unit(key) < F.lit(fraction)


def holdout_days(days: DataFrame, fraction: float = 0.2, seed: int = 13) -> DataFrame:
    """Training days with a flag holding out a repeatable fraction of them for validation."""
    return (days.where(F.col("is_train_day"))
            .select("fl_date", holdout_flag("fl_date", fraction, seed).alias("holdout")))
