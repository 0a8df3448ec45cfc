"""Training-set jobs: day splits, labelled examples, window features and
feature encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import features as fx
from tarmac.operators.clean import normal_operations
from tarmac.operators.splits import (holdout_days, join_train_days, split_by_day, split_by_time,
                                     time_split, train_days)
from tarmac.operators.windows import attach_group_mean, count_under_way, rolling_mean, slot_window_means
from tarmac.plans.inputs import busiest_origin, flights, utc_flights
from tarmac.session import table_path
from tarmac.sources.export import shuffle_rows, write_splits
from tarmac.sources.tables import replace_table


def train_days_job(spark: SparkSession, data_dir: str, percent: int = 70) -> DataFrame:
    """Each flight date marked as training or evaluation day, written as the train-day table."""
    return replace_table(train_days(flights(spark, data_dir), percent), spark, "trainday", data_dir)


def split_by_day_job(spark: SparkSession, data_dir: str, cuts=(60, 80)) -> DataFrame:
    """Each date's TRAIN / VALIDATE / TEST split by date hash."""
    return split_by_day(flights(spark, data_dir), cuts)


def split_by_time_job(spark: SparkSession, data_dir: str, test_from: str = "2019-01-01",
                      train: int = 95) -> DataFrame:
    """Later dates TEST; earlier ones TRAIN or VALIDATE by date hash."""
    return split_by_time(flights(spark, data_dir), test_from, train)


def holdout_days_job(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                     seed: int = 13) -> DataFrame:
    """A repeatable fifth of the training days held out for validation."""
    return holdout_days(train_days(flights(spark, data_dir)), fraction, seed)


def basic_examples_job(spark: SparkSession, data_dir: str, airports: bool = False) -> DataFrame:
    """Labelled rows: label, departure delay, taxi-out, distance, evaluation-day flag."""
    return fx.basic_examples(utc_flights(spark, data_dir), airports)


def full_examples_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.full_examples(utc_flights(spark, data_dir))


def full_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table with its splits, written as CSV for all rows and per split."""
    return write_splits(full_examples_frame(spark, data_dir),
                        table_path(spark, "full_examples", data_dir), spark=spark)


def scale_and_clip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay, distance and taxi-out scaled and clipped to [-1, 1]."""
    return fx.scale_and_clip(normal_operations(utc_flights(spark, data_dir)))


def daypart_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local departure hour as night, morning and midday flags."""
    df = fx.daypart(normal_operations(utc_flights(spark, data_dir)))
    return df.select("dep_time", "local_hour", "night", "morning", "midday")


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC departure hour, day of week and weekday flag."""
    return fx.calendar_features(normal_operations(utc_flights(spark, data_dir)))


def route_cells_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Hour bucket, airport cells and route cell of each example."""
    return fx.route_cells(full_examples_frame(spark, data_dir), n).select(
        "dep_hour", "hour_bucket", "dep_cell", "arr_cell", "route")


def feature_crosses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosses of hour bucket, day type and origin, with their row counts."""
    crossed = fx.feature_crosses(full_examples_frame(spark, data_dir))
    return (crossed.groupBy("all3", "hour_day", "hour_origin", "day_origin")
            .agg(F.count(F.lit(1)).alias("num_rows"))
            .select("all3", "hour_day", "hour_origin", "day_origin", "num_rows"))


def hash_airports_job(spark: SparkSession, data_dir: str, buckets: int = 1000) -> DataFrame:
    """Origin and destination codes hashed into a fixed number of buckets."""
    return fx.hash_codes(full_examples_frame(spark, data_dir), ("origin", "dest"), buckets)


def default_vocabulary(df: DataFrame, col: str = "carrier", size: int = 14) -> list[str]:
    """The first ``size`` codes of the data in ascending order (a bounded, sorted take)."""
    rows = (df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
            .limit(size).collect())
    return [r[0] for r in rows]


def carrier_vocabulary_job(spark: SparkSession, data_dir: str,
                           vocabulary: list[str] | None = None) -> DataFrame:
    """Carriers encoded against a fixed vocabulary, with row counts per code."""
    ex = full_examples_frame(spark, data_dir)
    vocab = vocabulary if vocabulary is not None else default_vocabulary(ex)
    return (ex.groupBy("carrier").agg(F.count(F.lit(1)).alias("num_rows"))
            .select("carrier", fx.vocabulary_index("carrier", vocab).alias("carrier_index"),
                    "num_rows"))


def airport_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin airports indexed on training rows; unseen ones share the extra slot."""
    ex = basic_examples_job(spark, data_dir, airports=True)
    learned = fx.category_index(ex.where(~F.col("is_eval_day")), "origin")
    # The learned table has one row per airport; its size is the extra slot.
    n_learned = learned.count()
    origins = ex.select("origin").distinct()
    return (origins.join(learned, "origin", "left")
            .select("origin",
                    F.coalesce(F.col("index"), F.lit(n_learned)).cast("bigint").alias("origin_index"),
                    F.coalesce(F.col("num_train_rows"), F.lit(0)).cast("bigint")
                    .alias("num_train_rows")))


def rolling_delay_job(spark: SparkSession, data_dir: str, airport: str | None = None,
                      day: str | None = None) -> DataFrame:
    """For one airport and day (the busiest by default), each departure with the previous
    hour's mean delays there."""
    tz = utc_flights(spark, data_dir)
    if airport is None:
        airport = busiest_origin(flights(spark, data_dir))
    if day is None:
        row = (flights(spark, data_dir).where(F.col("origin") == airport).groupBy("fl_date").count()
               .orderBy(F.desc("count"), F.asc("fl_date")).limit(1).first())
        day = str(row["fl_date"])
    sel = tz.where((F.col("origin") == airport) & (F.col("fl_date") == F.lit(day).cast("date")))
    out = rolling_mean(sel, "origin", "dep_time",
                       {"dep_delay_1h": "dep_delay", "arr_delay_1h": "arr_delay"})
    return out.select("dep_time", "dep_delay_1h", "arr_delay_1h")


def rolling_delay_by_origin_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    tz = normal_operations(utc_flights(spark, data_dir))
    return rolling_mean(tz, "origin", "dep_time", {"avg_dep_delay": "dep_delay"})


def rolling_delay_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight with its origin's mean departure delay over the previous hour."""
    return rolling_delay_by_origin_frame(spark, data_dir).select(
        "origin", "dep_time", "dep_delay", "avg_dep_delay")


def attach_taxi_out(spark: SparkSession, data_dir: str, rows: DataFrame, purpose: str) -> DataFrame:
    """Rows with their origin's mean taxi-out over all flights, kept in a table of ``purpose``'s own."""
    return attach_group_mean(
        rows, "origin", "taxi_out", "avg_taxi_out", fit_on=flights(spark, data_dir),
        store=lambda means: replace_table(means, spark, f"taxi_out_means/{purpose}", data_dir))


def taxi_out_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight with its origin's mean taxi-out over all flights."""
    tz = utc_flights(spark, data_dir)
    out = attach_taxi_out(spark, data_dir, normal_operations(tz), "taxi_out_by_origin")
    return out.select("origin", "dep_time", "taxi_out", "avg_taxi_out")


def taxi_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runway congestion: how many other aircraft taxied out at the origin when each flight left its gate."""
    columns = ["unique_carrier", "origin", "dest", "dep_time", "wheels_off", "taxi_out"]
    departures = utc_flights(spark, data_dir).select(*columns).dropna(subset=["dep_time", "wheels_off"])
    # Stored, since the count reads the departures twice and the time correction is costly.
    departures = replace_table(departures, spark, "taxi_times", data_dir)
    return count_under_way(departures, "origin", "dep_time", "wheels_off", "num_taxiing").select(*columns, "num_taxiing")


def window_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the previous-hour departure delay and mean taxi-out of the origin."""
    rolled = rolling_delay_by_origin_frame(spark, data_dir)
    rows = join_train_days(attach_taxi_out(spark, data_dir, rolled, "window_examples"))
    return rows.select(fx.ontime_text().alias("ontime"), "dep_delay", "avg_dep_delay", "taxi_out",
                       "avg_taxi_out", "distance", "origin", "dest",
                       (~F.col("is_train_day")).alias("is_eval_day"))


def window_stats_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-offs with the origin's mean departure delay and taxi-out over the hour that
    starts in their 5-minute slot."""
    tz = normal_operations(utc_flights(spark, data_dir)).where(F.col("wheels_off").isNotNull())
    return slot_window_means(tz, "origin", "wheels_off",
                             {"avg_dep_delay": "dep_delay", "avg_taxi_out": "taxi_out"},
                             align="leading", skip_zero=True)


def window_stats_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-offs with leading-window means of departure delay and taxi-out at the origin."""
    return window_stats_frame(spark, data_dir)


def event_training_examples_job(spark: SparkSession, data_dir: str, seed: int = 13,
                                test_from: str | None = None) -> DataFrame:
    """Windowed training set from the serving feature code, shuffled and written as CSV
    under ALL and each split: by a hash of the date, or with all dates from ``test_from`` on as TEST."""
    ex = fx.event_examples(window_stats_frame(spark, data_dir), for_training=True,
                           split=time_split(test_from) if test_from else None)
    return write_splits(shuffle_rows(ex, seed), table_path(spark, "event_examples", data_dir),
                        spark=spark)
