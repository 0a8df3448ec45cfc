"""Exploration and dashboard jobs over the typed flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import stats
from tarmac.operators.clean import time_slice
from tarmac.operators.splits import join_train_days
from tarmac.plans.inputs import flights
from tarmac.sources.tables import replace_table


def contingency_sweep_job(spark: SparkSession, data_dir: str,
                          thresholds=stats.SWEEP_THRESHOLDS) -> DataFrame:
    """Contingency table of each departure-delay threshold as a predictor of on-time arrival."""
    return stats.contingency_sweep(flights(spark, data_dir), thresholds)


def contingency_rates_job(spark: SparkSession, data_dir: str,
                          thresholds=stats.SWEEP_THRESHOLDS) -> DataFrame:
    """Which departure-delay threshold best predicts a late arrival: accuracy and error rates."""
    return stats.contingency_rates(contingency_sweep_job(spark, data_dir, thresholds))


def delay_cohort_counts_job(spark: SparkSession, data_dir: str, start=None, end=None,
                            minutes=(10, 15, 20)) -> DataFrame:
    """Flights in a date range that departed at least 10, 15 or 20 minutes late."""
    return stats.delay_cohort_counts(time_slice(flights(spark, data_dir), "fl_date", start, end),
                                     minutes)


def carrier_delays_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Dashboard delay figures per carrier over a date range (whole span by default)."""
    return stats.carrier_delays(time_slice(flights(spark, data_dir), "fl_date", start, end))


def delay_trend_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Trend line of mean arrival against mean departure delay across carriers."""
    return stats.delay_trend(carrier_delays_job(spark, data_dir, start, end))


def late_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of late arrivals overall and in each departure-delay cohort."""
    return stats.late_share(flights(spark, data_dir))


def busiest_airports_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k busiest origin airports."""
    return stats.busiest_airports(flights(spark, data_dir), k)


def airport_delay_ranking_job(spark: SparkSession, data_dir: str, min_flights: int | None = None,
                              year: int | None = None, month: int | None = None) -> DataFrame:
    """Origins with enough arrivals ranked by mean departure delay, optionally for one month.

    The default cut is 3650 known arrivals over the whole span and 310 for a
    single month.
    """
    df = flights(spark, data_dir)
    one_month = year is not None and month is not None
    if one_month:
        df = df.where((F.year("fl_date") == year) & (F.month("fl_date") == month))
    if min_flights is None:
        min_flights = 310 if one_month else 3650
    return stats.airport_delay_ranking(df, min_flights)


def fraction_delayed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of known arrivals that were 15 or more minutes late."""
    return stats.fraction_delayed(flights(spark, data_dir))


def ontime_by_hour_job(spark: SparkSession, data_dir: str, limit: float = 15) -> DataFrame:
    """On-time arrival share per carrier and scheduled local departure hour (dashboard view)."""
    return stats.ontime_by_hour(flights(spark, data_dir), limit)


def describe_delays_job(spark: SparkSession, data_dir: str,
                        columns=("dep_delay", "taxi_out", "taxi_in", "arr_delay", "distance")) -> DataFrame:
    """Summary statistics of the main numeric flight columns."""
    return stats.describe_columns(flights(spark, data_dir), columns)


def conditional_delay_stats_job(spark: SparkSession, data_dir: str, min_support: int = 370) -> DataFrame:
    """Mean and spread of arrival delay for each well supported departure delay."""
    return stats.conditional_delay_stats(flights(spark, data_dir), min_support)


def support_trimmed_fit_job(spark: SparkSession, data_dir: str,
                            supports=stats.SUPPORT_CUTS) -> DataFrame:
    """Rows dropped and slope through the origin for several support cuts."""
    return stats.support_trimmed_fit(flights(spark, data_dir), supports)


def normal_tail_delay_job(spark: SparkSession, data_dir: str, min_support: int = 370,
                          z: float = 0.52) -> DataFrame:
    """Arrival delay exceeded 30% of the time at each departure delay, under normality."""
    return stats.normal_tail_delay(conditional_delay_stats_job(spark, data_dir, min_support), z)


def conditional_quantile_job(spark: SparkSession, data_dir: str, train_only: bool = False,
                             min_support: int = 370) -> DataFrame:
    """Empirical arrival delay exceeded 30% of the time at each departure delay."""
    df = flights(spark, data_dir)
    if train_only:
        df = join_train_days(df, train=True)
    return stats.conditional_quantile(df, stats.TAIL_PROBABILITY, min_support)


def decision_threshold_job(spark: SparkSession, data_dir: str, limit: float = 15) -> DataFrame:
    """Smallest departure delay whose 30%-exceeded arrival delay reaches 15 minutes."""
    return stats.decision_threshold(flights(spark, data_dir), limit)


def evaluate_rule_job(spark: SparkSession, data_dir: str, thresh: float = 16) -> DataFrame:
    """The rule 'cancel when departure delay is at least 16 minutes' on held-out days."""
    return stats.evaluate_rule(join_train_days(flights(spark, data_dir), train=False), thresh)


def delay_distribution_job(spark: SparkSession, data_dir: str, width: float = 5) -> DataFrame:
    """Arrival-delay distribution for early and late departures: bins and quartiles."""
    return stats.delay_distribution(flights(spark, data_dir), width)


def density_2d_job(spark: SparkSession, data_dir: str, gridsize: int = 20) -> DataFrame:
    """Flight counts per hexagonal cell of distance against departure delay."""
    return stats.density_2d(flights(spark, data_dir), "distance", "dep_delay", gridsize)


def _bayes_input(spark: SparkSession, data_dir: str, train: bool) -> DataFrame:
    return join_train_days(flights(spark, data_dir), train=train)


def quantile_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency distance band edges over training-day flights."""
    df = _bayes_input(spark, data_dir, True).where(F.col("dep_delay").isNotNull())
    return stats.quantile_edges(df, "distance")


def _band_edges(spark: SparkSession, data_dir: str) -> list[float]:
    # Five scalars come back to the driver; the last edge is dropped so the top band is open.
    rows = quantile_edges_job(spark, data_dir).orderBy("prob").collect()
    return [float(r["edge"]) for r in rows][:-1]


def bayes_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time fraction per distance band and one-minute departure-delay cell on training days."""
    edges = _band_edges(spark, data_dir)
    return stats.bayes_table(_bayes_input(spark, data_dir, True), edges)


def bayes_thresholds_job(spark: SparkSession, data_dir: str, target: float = 0.7) -> DataFrame:
    """Per distance band, the delay cell nearest a 70% on-time fraction, written as the lookup table."""
    table = stats.bayes_thresholds(bayes_table_job(spark, data_dir), target)
    return replace_table(table, spark, "bayes_thresholds", data_dir)


def evaluate_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of right and wrong cancel decisions per band on held-out days."""
    return stats.evaluate_bayes(_bayes_input(spark, data_dir, False), bayes_thresholds_job(spark, data_dir))
