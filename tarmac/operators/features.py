"""Model inputs: labelled examples, calendar and day-part features, cells,
crosses and category encodings, all as native column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import haversine_miles, md5_bucket
from tarmac.operators.clean import normal_operations
from tarmac.operators.splits import day_bucket, join_train_days, split_label

COORDS = ["dep_airport_lat", "dep_airport_lon", "arr_airport_lat", "arr_airport_lon"]


def ontime_text(limit: float = 15) -> F.Column:
    """'ontime' when the arrival delay is under ``limit``, else 'late' (NULL counts late)."""
    return F.when(F.col("arr_delay") < F.lit(limit), F.lit("ontime")).otherwise(F.lit("late"))


def ontime_number(limit: float = 15, null_on_time: bool = False) -> F.Column:
    """1.0 when the arrival delay is under ``limit``, else 0.0.

    A NULL delay counts late by default; the event-based training set counts
    it on time (``null_on_time``), as its serving code does.
    """
    late = F.col("arr_delay") >= F.lit(limit)
    if null_on_time:
        return F.when(late, F.lit(0.0)).otherwise(F.lit(1.0))
    return F.when(F.col("arr_delay") < F.lit(limit), F.lit(1.0)).otherwise(F.lit(0.0))


def basic_examples(tzcorr: DataFrame, airports: bool = False, days: DataFrame | None = None) -> DataFrame:
    """Label, departure delay, taxi-out, distance and evaluation-day flag; optionally the airports."""
    df = join_train_days(normal_operations(tzcorr), days)
    na = F.lit(None).cast("string")
    return df.select(ontime_text().alias("ontime"), "dep_delay", "taxi_out", "distance",
                     (~F.col("is_train_day")).alias("is_eval_day"),
                     (F.col("origin") if airports else na).alias("origin"),
                     (F.col("dest") if airports else na).alias("dest"))


def utc_hour(ts: str = "dep_time") -> F.Column:
    """UTC hour of a timestamp (the session clock is UTC)."""
    return F.hour(F.col(ts)).cast("bigint")


def utc_weekday_flag(ts: str = "dep_time") -> F.Column:
    """1 for Monday to Friday in UTC, else 0; NULL for a NULL time."""
    dow = F.dayofweek(F.col(ts))
    return F.when(dow.isNull(), F.lit(None)).when(dow.between(2, 6), F.lit(1)).otherwise(F.lit(0)) \
        .cast("bigint")


def full_examples(tzcorr: DataFrame, cuts=(60, 70)) -> DataFrame:
    """The full feature table with TRAIN (below 60), VALIDATE (60 to 69) and TEST splits."""
    df = normal_operations(tzcorr)
    return df.select(ontime_number().alias("ontime"), "dep_delay", "taxi_out", "distance",
                     "origin", "dest", utc_hour().alias("dep_hour"),
                     utc_weekday_flag().alias("is_weekday"),
                     F.col("unique_carrier").alias("carrier"), *COORDS,
                     split_label(day_bucket("fl_date"), cuts).alias("data_split"))


def event_examples(windowed: DataFrame, for_training: bool = True, split: F.Column | None = None,
                   time_col: str = "wheels_off", extra: tuple[str, ...] = ()) -> DataFrame:
    """Features of a take-off event with its window means, as used for training and serving.

    Distance is the great-circle distance between the airports.  Rows
    lacking the departure time or a coordinate are dropped.  Training adds
    the label (a missing arrival delay counts on time) and the split, by a hash
    of the date unless ``split`` gives another;
    serving keeps the event time instead.
    """
    df = windowed.where(F.col("dep_time").isNotNull()
                        & F.col("dep_airport_lat").isNotNull() & F.col("dep_airport_lon").isNotNull()
                        & F.col("arr_airport_lat").isNotNull() & F.col("arr_airport_lon").isNotNull())
    feats = [F.col("dep_delay"), F.col("taxi_out"),
             haversine_miles(*COORDS).alias("distance"), F.col("origin"), F.col("dest"),
             utc_hour().alias("dep_hour"), utc_weekday_flag().cast("double").alias("is_weekday"),
             F.col("unique_carrier").alias("carrier"), *[F.col(c) for c in COORDS],
             F.col("avg_dep_delay"), F.col("avg_taxi_out")]
    if for_training:
        return df.select(ontime_number(null_on_time=True).alias("ontime"), *feats,
                         (split_label(day_bucket("fl_date")) if split is None else split).alias("data_split"),
                         *extra)
    return df.select(F.col(time_col).alias("event_time"), *feats, *extra)


def clip_unit(c: F.Column) -> F.Column:
    """The value clipped to [-1, 1]; NULL stays NULL, which ``least`` alone would skip."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))


def scale_and_clip(df: DataFrame) -> DataFrame:
    """Departure delay, distance and taxi-out scaled to about [-1, 1] and clipped there."""
    return df.select(clip_unit(F.col("dep_delay") / 30.0).alias("dep_delay_s"),
                     clip_unit(F.col("distance") / 1000.0 - 1.0).alias("distance_s"),
                     clip_unit(F.col("taxi_out") / 10.0 - 1.0).alias("taxi_out_s"))


def daypart(df: DataFrame, ts: str = "dep_time", offset: str = "dep_airport_tzoffset") -> DataFrame:
    """Local hour and three day-part flags: night (before 6 or after 20), morning (6-9),
    midday (10-16); evening has all three at 0."""
    shifted = F.unix_seconds(F.col(ts)) + F.coalesce(F.col(offset), F.lit(0.0)).cast("bigint")
    local = F.hour(F.timestamp_seconds(shifted)).cast("bigint")
    h = F.col("local_hour")

    def flag(cond):
        return F.when(h.isNull(), F.lit(None)).when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    return (df.withColumn("local_hour", local)
            .withColumns({"night": flag((h < 6) | (h > 20)), "morning": flag((h >= 6) & (h < 10)),
                          "midday": flag((h >= 10) & (h < 17))}))


def calendar_features(df: DataFrame, ts: str = "dep_time") -> DataFrame:
    """UTC departure hour, day of week (Sunday 1) and weekday flag."""
    dow = F.dayofweek(F.col(ts)).cast("bigint")
    return df.select(F.col(ts).alias("dep_time"), utc_hour(ts).alias("dep_hour"),
                     dow.alias("day_of_week"),
                     F.when(dow.isNull(), F.lit(None)).when(dow.between(2, 6), F.lit(1))
                     .otherwise(F.lit(0)).cast("bigint").alias("is_weekday"))


# Hour boundaries of the hour buckets.
HOUR_EDGES = (0, 4, 8, 12, 16, 20)


def count_edges(c: F.Column, edges) -> F.Column:
    """Number of edges at or below the value (0 to len(edges)); NULL for NULL."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(c >= F.lit(e), 1).otherwise(0)
    return F.when(c.isNull(), F.lit(None)).otherwise(total).cast("bigint")


def even_edges(lo: float, hi: float, n: int) -> list[float]:
    """n evenly spaced values from lo to hi inclusive."""
    if n == 1:
        return [float(lo)]
    return [lo + (hi - lo) * i / (n - 1) for i in range(n)]


def route_cells(df: DataFrame, n: int = 5) -> DataFrame:
    """Hour bucket, latitude-by-longitude cells of both airports, and the route crossing them."""
    lat_edges, lon_edges = even_edges(20.0, 50.0, n), even_edges(-120.0, -70.0, n)

    def cell(lat, lon):
        return F.concat(count_edges(F.col(lat), lat_edges).cast("string"), F.lit("_"),
                        count_edges(F.col(lon), lon_edges).cast("string"))

    dep_cell, arr_cell = cell("dep_airport_lat", "dep_airport_lon"), cell("arr_airport_lat", "arr_airport_lon")
    return df.withColumns({
        "hour_bucket": count_edges(F.col("dep_hour"), HOUR_EDGES),
        "dep_cell": dep_cell, "arr_cell": arr_cell,
        "route": F.concat(dep_cell, F.lit("_"), arr_cell)})


def feature_crosses(df: DataFrame) -> DataFrame:
    """Crosses of hour bucket, day type and origin; any NULL part gives NULL."""
    hb = count_edges(F.col("dep_hour"), HOUR_EDGES).cast("string")
    day = (F.when(F.col("is_weekday").isNull(), F.lit(None).cast("string"))
           .when(F.col("is_weekday") == 1, F.lit("weekday")).otherwise(F.lit("weekend")))
    o = F.col("origin")
    return df.withColumns({
        "hour_day": F.concat(hb, F.lit("_"), day),
        "hour_origin": F.concat(hb, F.lit("_"), o),
        "day_origin": F.concat(day, F.lit("_"), o),
        "all3": F.concat(hb, F.lit("_"), day, F.lit("_"), o)})


def hash_codes(df: DataFrame, cols=("origin", "dest"), buckets: int = 1000) -> DataFrame:
    """Each distinct code of the given columns with its hash bucket."""
    codes = df.select(F.explode(F.array(*cols)).alias("code"))
    return (codes.where(F.col("code").isNotNull()).distinct()
            .withColumn("bucket", md5_bucket(F.col("code"), buckets)))


def vocabulary_index(col: str, vocabulary: list[str]) -> F.Column:
    """Position of the value in the vocabulary from 0; others and NULL get len(vocabulary)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in vocabulary]), F.col(col))
    return F.when(F.col(col).isNull() | (pos == 0), F.lit(len(vocabulary))) \
        .otherwise(pos - 1).cast("bigint")


def category_index(train: DataFrame, col: str) -> DataFrame:
    """Category numbers learned on training rows: by descending count, ties by value, from 0.

    The per-value table has one row per category (airports here), so the
    single ordered window over it is small.
    """
    counts = (train.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("num_train_rows")))
    w = Window.orderBy(F.desc("num_train_rows"), F.asc(col))
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("bigint"))
