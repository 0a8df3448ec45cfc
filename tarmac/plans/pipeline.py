"""Load, clean, time-correct and event jobs: the data pipeline from landed
files to UTC flights and flight events."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import epoch_seconds
from tarmac.operators import clean, events as ev
from tarmac.operators.timezones import correct_timezones
from tarmac.plans.inputs import (airport_zones, airports, busiest_origin, flights,
                                 formatted_airports, raw_flights, utc_flights)
from tarmac.session import checkpoint_path, prepare, table_path
from tarmac.sources import export, ingest
from tarmac.sources.landed import RAW_COLUMNS, load_landed_csv
from tarmac.sources.tables import path_exists, read_input, replace_table
from tarmac.streaming import channels


def canonical_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 19-column flights table, written as the flights table (replacing it)."""
    return replace_table(flights(spark, data_dir), spark, "flights", data_dir)


def monthly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load audit: raw rows per year and month of the file they came in."""
    return clean.monthly_counts(raw_flights(spark, data_dir))


def raw_table_path(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, "flights_raw", data_dir)


def _first_period(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    ym = ingest.earliest_period(raw_flights(spark, data_dir))
    return ym // 100, ym % 100


def ingest_month_job(spark: SparkSession, data_dir: str, year: int | None = None,
                     month: int | None = None) -> DataFrame:
    """Replace one month of the month-partitioned raw table (the earliest file period by default)."""
    if year is None or month is None:
        year, month = _first_period(spark, data_dir)
    return ingest.ingest_month(spark, raw_flights(spark, data_dir),
                               raw_table_path(spark, data_dir), year, month)


def ingest_next_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar month after the latest one held in the raw table."""
    return ingest.ingest_next_month(spark, raw_flights(spark, data_dir),
                                    raw_table_path(spark, data_dir))


def backfill_months_job(spark: SparkSession, data_dir: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Load an inclusive range of months (all file periods present by default)."""
    raw = raw_flights(spark, data_dir)
    if start is None or end is None:
        row = raw.agg(F.min(ingest.file_period(raw)), F.max(ingest.file_period(raw))).first()
        start = start or f"{row[0] // 100:04d}-{row[0] % 100:02d}"
        end = end or f"{row[1] // 100:04d}-{row[1] % 100:02d}"
    return ingest.backfill_months(spark, raw, raw_table_path(spark, data_dir), start, end)


def load_landed_csv_job(spark: SparkSession, data_dir: str, feed_raw: bool = False) -> DataFrame:
    """Parse landed CSV lines; quarantine bad lines and write good ones into month partitions.

    With ``feed_raw`` they also replace their months in the raw table of the monthly loads.
    """
    prepare(spark)
    good, bad = load_landed_csv(read_input(spark, data_dir, "landed_lines"))
    replace_table(bad, spark, "landed_quarantine", data_dir)
    stored = replace_table(good.withColumn("ym", ingest.file_period(good)), spark,
                           "landed_raw", data_dir, partition_by=["ym"])
    if feed_raw:
        ingest.write_months(stored.select(*RAW_COLUMNS), raw_table_path(spark, data_dir))
    return stored.drop("ym")


def refresh_from_landed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take landed files all the way: raw months, typed flights, UTC flights and events.

    The landed months are replaced in a raw table of the job's own, so landing files
    again changes nothing. Bad lines, and those without a month, go to quarantine.
    Returns the rows and events of each landed month.
    """
    prepare(spark)
    good, bad = load_landed_csv(read_input(spark, data_dir, "landed_lines"), dated=True)
    replace_table(bad, spark, "landed_months/quarantine", data_dir)
    landed = replace_table(good.select(*RAW_COLUMNS), spark, "landed_months/good", data_dir)
    months = [row.ym for row in landed.select(ingest.file_period(landed).alias("ym")).distinct().collect()]
    path = table_path(spark, "landed_months/raw", data_dir)
    if not months:
        return ingest.month_counts(spark, path, []).selectExpr(
            "ym", "num_rows", "0L as num_departed", "0L as num_wheelsoff", "0L as num_arrived")
    ingest.write_months(landed, path)
    raw = spark.read.parquet(path).where(F.col("ym").isin(months)).withColumn("ym", F.col("ym").cast("bigint"))
    typed = replace_table(clean.canonical_flights(raw, extra=("ym",)), spark, "landed_months/flights", data_dir)
    utc = replace_table(correct_timezones(typed, airport_zones(spark, data_dir), extra=("ym",),
                                          locations_bound=airports(spark, data_dir)),
                        spark, "landed_months/flights_utc", data_dir)
    events = replace_table(ev.flight_events(utc, extra=("ym",)), spark, "landed_months/events", data_dir)
    made = events.groupBy("ym").agg(*[F.count_if(F.col("event_type") == kind).alias(f"num_{kind}")
                                      for kind, _ in ev.EVENT_CLOCKS])
    return ingest.month_counts(spark, path, months).join(made, "ym", "left").fillna(0)


def airport_versions_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight with the versions of its airports in force on its date, whatever sequence ids it names."""
    found = clean.airport_versions_by_date(raw_flights(spark, data_dir), formatted_airports(spark, data_dir))
    return replace_table(found, spark, "airport_versions_by_date", data_dir)


def format_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed airport rows with ISO validity dates, written as the airports dimension table."""
    out = replace_table(formatted_airports(spark, data_dir), spark, "airports", data_dir)
    return out.select(*airports(spark, data_dir).columns)


def airport_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per airport column before and after formatting."""
    return clean.null_profile(airports(spark, data_dir))


def airport_search_job(spark: SparkSession, data_dir: str, name_like: str | None = "%Regional%",
                       code: str | None = None) -> DataFrame:
    """Airport versions by name pattern (default names containing 'Regional') or by exact code."""
    if code is not None:
        name_like = None
    return clean.find_airports(airports(spark, data_dir), name_like, code)


def current_airports_job(spark: SparkSession, data_dir: str, country: str = "United States",
                         latest: bool = True) -> DataFrame:
    """One country's airports, by default only their current versions."""
    return clean.current_airports(airports(spark, data_dir), country, latest)


def airport_timezones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport version with the zone whose polygon contains it."""
    return airport_zones(spark, data_dir)


def sample_flights_job(spark: SparkSession, data_dir: str, fraction: float = 0.001,
                       seed: int = 13) -> DataFrame:
    """A repeatable Bernoulli sample of typed flights.

    Each row is drawn by a hash of its file and its place there, so the same
    seed on the same files gives the same rows however the files are split.
    """
    prepare(spark)
    raw = read_input(spark, data_dir, "flight_records")
    return clean.canonical_flights(clean.sample_rows(raw, fraction, seed))


def correct_timezones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC flights, written as a table and exported as sharded JSON lines."""
    stored = replace_table(utc_flights(spark, data_dir), spark, "flights_tzcorr", data_dir)
    export.write_jsonl(stored, table_path(spark, "flights_tzcorr_json", data_dir))
    return stored


def export_flights_json_job(spark: SparkSession, data_dir: str,
                            rows_per_file: int = 300000) -> DataFrame:
    """UTC flights as sharded JSON lines; one row per file with its line count."""
    path = table_path(spark, "flights_json", data_dir)
    export.write_jsonl(utc_flights(spark, data_dir), path, rows_per_file)
    return export.file_row_counts(spark, path)


def flight_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departed, wheels-off and arrived events with JSON payloads, written as the events table."""
    return replace_table(ev.flight_events(utc_flights(spark, data_dir)), spark,
                         "flights_simevents", data_dir)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flight_events(utc_flights(spark, data_dir))


def delayed_at_airport_job(spark: SparkSession, data_dir: str, airport: str | None = None,
                           minutes: float = 15) -> DataFrame:
    """Events showing flights leaving or reaching an airport late (the busiest origin by default)."""
    if airport is None:
        airport = busiest_origin(flights(spark, data_dir))
    return ev.delayed_at_airport(_events(spark, data_dir), airport, minutes)


def delivery_schedule_job(spark: SparkSession, data_dir: str, start=None, end=None,
                          jitter: str = "none") -> DataFrame:
    """Replay plan: events of a time range with their delivery times."""
    return ev.delivery_schedule(_events(spark, data_dir), start, end, jitter)


def replay_events(spark: SparkSession, data_dir: str, name: str, start=None, end=None,
                  jitter: str = "none") -> Iterator[str]:
    """Send each scheduled event once to the channel of its type, in time order.

    Gives the channels' path whenever another part has gone out. ``name`` tells one
    replay from another: a rerun under the same name sends nothing again.
    """
    most = len(ev.EVENT_CLOCKS) * raw_flights(spark, data_dir).count()
    parts = most // channels.SLICE_ROWS + 1
    clocks = [epoch_seconds(clock) for _, clock in ev.EVENT_CLOCKS]
    # Stored by time, so that each part reads only the files of its own flights.
    utc = utc_flights(spark, data_dir).withColumns({"_first": F.least(*clocks), "_last": F.greatest(*clocks)})
    utc = utc.repartitionByRange(parts * spark.sparkContext.defaultParallelism, "_first") if parts > 1 else utc
    utc = replace_table(utc, spark, f"{name}/flights", data_dir)
    cuts = []
    if parts > 1:
        # Kept, as another run may find slightly different ones and would send events near them twice.
        if not path_exists(spark, table_path(spark, f"{name}/cuts/_SUCCESS", data_dir)):
            shares = [k / parts for k in range(1, parts)]
            replace_table(utc.agg(F.percentile_approx("_first", shares).alias("cuts")), spark, f"{name}/cuts", data_dir)
        cuts = spark.read.parquet(table_path(spark, f"{name}/cuts", data_dir)).first()[0]

    def events(low: int | None, high: int | None) -> DataFrame:
        near = utc if low is None else utc.where(F.col("_last") >= low)
        near = near if high is None else near.where(F.col("_first") < high)
        found = ev.scheduled(ev.flight_events(near, with_payload=False), start, end, jitter)
        found = found if low is None else found.where(epoch_seconds("event_time") >= low)
        return found if high is None else found.where(epoch_seconds("event_time") < high)

    def message(found: DataFrame) -> DataFrame:
        return ev.event_payload(found, ev.PAYLOAD_COLUMNS).select(
            F.col("event_type").alias("channel"), F.date_format("event_time", ev.JSON_TIME_FORMAT).alias("event_timestamp"),
            F.col("event_data").alias("payload"), "notify_time")

    return channels.replay(events, message, cuts or [], table_path(spark, name, data_dir), checkpoint_path(spark, name, data_dir), name)


def route_events_job(spark: SparkSession, data_dir: str, jitter: str = "none") -> DataFrame:
    """Each scheduled event sent once to the channel of its type, with its timestamp attribute."""
    for path in replay_events(spark, data_dir, f"routed_{jitter}", jitter=jitter):
        pass
    return spark.read.schema(channels.MESSAGE).parquet(path).select("channel", "event_timestamp", "payload", "notify_time")
