"""Evaluation jobs over the TEST split of the full feature table, scored by
the fixed stand-in logistic score so that every metric is reproducible
without a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import evaluate as ev
from tarmac.plans.training import full_examples_frame
from tarmac.sources.tables import replace_table


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST rows of the full feature table with label ``y`` and stand-in score ``p``."""
    return ev.stand_in_score(full_examples_frame(spark, data_dir), "TEST")


def decision_metrics_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Size and hit rate of the predicted cancel and keep groups at the threshold."""
    return ev.decision_metrics(scored_test_rows(spark, data_dir), threshold)


def decision_metrics_by_outcome_job(spark: SparkSession, data_dir: str,
                                    threshold: float = 0.7) -> DataFrame:
    """Cancel rate over actually late flights, keep rate, and probability RMSE."""
    return ev.decision_metrics_by_outcome(scored_test_rows(spark, data_dir), threshold)


def near_threshold_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision metrics on flights scored strictly between 0.65 and 0.75."""
    return ev.near_threshold_metrics(scored_test_rows(spark, data_dir))


def probability_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared gap between on-time label and probability."""
    return ev.probability_rmse(scored_test_rows(spark, data_dir))


def classification_report_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and ROC AUC at the threshold."""
    return ev.classification_report(
        scored_test_rows(spark, data_dir), threshold,
        store=lambda counts: replace_table(counts, spark, "score_counts", data_dir))


def prediction_marginals_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Actual and predicted class totals and their ratios."""
    return ev.prediction_marginals(scored_test_rows(spark, data_dir), threshold)


def confusion_sweep_job(spark: SparkSession, data_dir: str, fine: bool = False) -> DataFrame:
    """Confusion counts and fractions at 0.5, 0.7 and 0.8 (or 101 thresholds when ``fine``)."""
    return ev.confusion_sweep(scored_test_rows(spark, data_dir), ev.sweep_thresholds(fine))


def features_by_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of key features per probability rounded to two places."""
    return ev.features_by_score(scored_test_rows(spark, data_dir))


def score_by_feature_job(spark: SparkSession, data_dir: str, col: str = "dep_delay") -> DataFrame:
    """Mean probability per rounded value of a feature."""
    return ev.score_by_feature(scored_test_rows(spark, data_dir), col)


def error_profile_job(spark: SparkSession, data_dir: str, col: str = "dep_delay") -> DataFrame:
    """A feature's mean among wrong and among right predictions, per rounded probability."""
    return ev.error_profile(scored_test_rows(spark, data_dir), col)


def score_pivot_by_origin_job(spark: SparkSession, data_dir: str,
                              codes: list[str] | None = None) -> DataFrame:
    """Mean probability per rounded departure delay with a column per origin
    (the two busiest origins of the scored rows by default)."""
    scored = scored_test_rows(spark, data_dir)
    if codes is None:
        top = (scored.groupBy("origin").count().orderBy(F.desc("count"), F.asc("origin"))
               .limit(2).collect())
        codes = [r["origin"] for r in top]
    return ev.score_pivot(scored, codes)


def score_by_carrier_job(spark: SparkSession, data_dir: str, at: float = 20) -> DataFrame:
    """Mean probability per carrier and rounded delay, carriers ranked at one delay."""
    return ev.score_by_carrier(scored_test_rows(spark, data_dir), at)
