"""Evaluation of on-time probabilities: decision metrics, error rates,
classification metrics, sweeps and score profiles.

Every function takes a scored table with a label column ``y`` (1.0 on
time, 0.0 late) and a probability column ``p``, and runs as one or two
grouped passes.  Sweeps first reduce rows to counts per distinct
probability, then cross that small table with the thresholds.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import logistic, round_half_away
from tarmac.operators.stats import with_empty_group

# Coefficients of the fixed stand-in score used to exercise evaluation
# without a fitted model: margin = 5.5 - 0.25 dep_delay - 0.15 taxi_out.
STAND_IN_INTERCEPT = 5.5
STAND_IN_DEP_DELAY = -0.25
STAND_IN_TAXI_OUT = -0.15


def stand_in_score(examples: DataFrame, split: str | None = "TEST") -> DataFrame:
    """Rows of a split with label ``y`` and the fixed logistic score ``p`` (6 places).

    Rows without a score (a NULL input) are left out.
    """
    df = examples if split is None else examples.where(F.col("data_split") == F.lit(split))
    margin = (F.lit(STAND_IN_INTERCEPT) + F.lit(STAND_IN_DEP_DELAY) * F.col("dep_delay")
              + F.lit(STAND_IN_TAXI_OUT) * F.col("taxi_out"))
    return (df.withColumn("y", F.col("ontime").cast("double"))
            .withColumn("p", F.round(logistic(margin), 6))
            .where(F.col("p").isNotNull()))


def _share(num, den) -> F.Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def decision_metrics(scored: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Size and hit rate of the predicted cancel (p < t) and keep (p >= t) groups; empty scores 0."""
    cancel = F.col("p") < F.lit(threshold)
    late, on = F.col("y") == 0, F.col("y") == 1
    agg = scored.agg(F.count_if(cancel).alias("tc"), F.count_if(cancel & late).alias("cc"),
                     F.count_if(~cancel).alias("tk"), F.count_if(~cancel & on).alias("ck"))
    return agg.select(F.col("tc").cast("bigint").alias("total_cancel"),
                      F.coalesce(_share(F.col("cc"), F.col("tc")), F.lit(0.0)).alias("correct_cancel"),
                      F.col("tk").cast("bigint").alias("total_noncancel"),
                      F.coalesce(_share(F.col("ck"), F.col("tk")), F.lit(0.0)).alias("correct_noncancel"))


def decision_metrics_by_outcome(scored: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Cancel rate over actually late flights, keep rate over predicted on-time ones, and RMSE."""
    pred_on = F.col("p") > F.lit(threshold)
    late, on = F.col("y") == 0, F.col("y") == 1
    agg = scored.agg(F.count_if(late).alias("tc"), F.count_if(late & ~pred_on).alias("cc"),
                     F.count_if(pred_on).alias("tk"), F.count_if(on & pred_on).alias("ck"),
                     F.sqrt(F.avg(F.pow(F.col("y") - F.col("p"), 2))).alias("rmse"))
    return agg.select(_share(F.col("cc"), F.col("tc")).alias("correct_cancel"),
                      F.col("tk").cast("bigint").alias("total_noncancel"),
                      _share(F.col("ck"), F.col("tk")).alias("correct_noncancel"),
                      F.col("tc").cast("bigint").alias("total_cancel"), "rmse")


def near_threshold_metrics(scored: DataFrame, lo: float = 0.65, hi: float = 0.75,
                           threshold: float = 0.7) -> DataFrame:
    """Decision metrics on rows whose probability lies strictly between lo and hi."""
    return decision_metrics(scored.where((F.col("p") > F.lit(lo)) & (F.col("p") < F.lit(hi))),
                            threshold)


def probability_rmse(scored: DataFrame) -> DataFrame:
    """Row count and root mean squared gap between label and probability."""
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("num_rows"),
                      F.sqrt(F.avg(F.pow(F.col("y") - F.col("p"), 2))).alias("rmse"))


def running_sum_below(df: DataFrame, order: str, value: str, out: str,
                      ranges: int | None = None, rows_per_range: int = 2_000_000,
                      max_ranges: int = 16_384) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows whose ``order`` is strictly smaller.

    ``order`` must be unique per row (NULL at most once; it sorts first).  A
    window ordered over the whole table would run in a single task, so the
    rows are cut into about ``ranges`` equal-count ranges of ``order`` at
    approximate quantile edges (only those edges reach the driver).  The sum
    runs inside each range, and each range adds the total of all ranges
    before it, taken from a table of at most ``ranges + 1`` rows.

    Without ``ranges`` the table is counted and cut so that a range holds
    about ``rows_per_range`` rows (at most ``max_ranges`` ranges), so the
    work of one window task stays bounded as the input grows.
    """
    if ranges is None:
        ranges = min(max_ranges, max(1, math.ceil(df.count() / rows_per_range)))
    probs = [i / ranges for i in range(1, ranges)]
    found = df.approxQuantile(order, probs, 1.0 / (4 * ranges)) if probs else []
    edges = sorted({e for e in found if math.isfinite(e)})
    # The range index counts the edges at or below the value (a binary search
    # in the JVM); NULL gets -1 so it sorts first.
    if edges:
        splits = [-math.inf, *edges, math.inf]
        df = Bucketizer(splits=splits, inputCol=order, outputCol="_bucket",
                        handleInvalid="keep").transform(df)
        idx = F.col("_bucket").cast("int")
    else:
        idx = F.lit(0)
    ranged = (df.withColumn("_range", F.when(F.col(order).isNull(), F.lit(-1)).otherwise(idx))
              .drop("_bucket"))
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0))
                            .alias("_offset"))
    inside = (Window.partitionBy("_range").orderBy(F.asc_nulls_first(order))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), "_range")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_range", "_offset", "_local"))


def classification_report(scored: DataFrame, threshold: float = 0.7, eps: float = 1e-15,
                          store: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and ROC AUC, positive class on time.

    Rows are reduced to positive and negative counts per distinct
    probability; every metric, the AUC included, is computed from that table.
    A model's probabilities are close to unique per row, so that table can
    be as large as the input; the count of negatives below each probability
    is a distributed running sum (see ``running_sum_below``). ``store`` may write
    the counts and read them back, so that the rows are scored only once.
    """
    pos = F.col("y") == 1
    per_p = scored.groupBy("p").agg(F.count_if(pos).alias("np"), F.count_if(~pos).alias("nn"))
    per_p = running_sum_below(store(per_p), "p", "nn", "below")
    pred = F.col("p") >= F.lit(threshold)
    pc = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    npos, nneg = F.col("np"), F.col("nn")
    agg = per_p.agg(
        F.sum(F.when(pred, npos).otherwise(0)).alias("tp"),
        F.sum(F.when(pred, nneg).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred, npos).otherwise(0)).alias("fn"),
        F.sum(F.when(~pred, nneg).otherwise(0)).alias("tn"),
        F.sum(npos + nneg).alias("rows"),
        F.sum(-(npos * F.log(pc) + nneg * F.log(1 - pc))).alias("ll"),
        F.sum(npos * (F.col("below") + 0.5 * nneg)).alias("num"),
        F.sum(npos).alias("pos_total"), F.sum(nneg).alias("neg_total"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision, recall = _share(tp, tp + fp), _share(tp, tp + fn)
    return agg.select(precision.alias("precision"), recall.alias("recall"),
                      _share(tp + tn, F.col("rows")).alias("accuracy"),
                      F.try_divide(2 * precision * recall, precision + recall).alias("f1_score"),
                      _share(F.col("ll"), F.col("rows")).alias("log_loss"),
                      F.when((F.col("pos_total") > 0) & (F.col("neg_total") > 0),
                             F.col("num") / (F.col("pos_total") * F.col("neg_total")))
                      .alias("roc_auc"))


def prediction_marginals(scored: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Actual and predicted class totals at the threshold and the ratios between them."""
    on, pred_on = F.col("y") > 0.5, F.col("p") > F.lit(threshold)
    agg = scored.agg(F.count_if(on).alias("a1"), F.count_if(~on).alias("a0"),
                     F.count_if(pred_on).alias("p1"), F.count_if(~pred_on).alias("p0"))
    a1, a0, p1, p0 = (F.col(c) for c in ("a1", "a0", "p1", "p0"))
    return agg.select(F.lit(float(threshold)).alias("thresh"), a1.cast("bigint").alias("num_ontime"),
                      a0.cast("bigint").alias("num_late"), p1.cast("bigint").alias("num_pred_ontime"),
                      p0.cast("bigint").alias("num_pred_late"),
                      _share(p1, a1).alias("frac_1_as_1"), _share(p0, a1).alias("frac_1_as_0"),
                      _share(p1, a0).alias("frac_0_as_1"), _share(p0, a0).alias("frac_0_as_0"))


SWEEP_DEFAULT = (0.5, 0.7, 0.8)


def sweep_thresholds(fine: bool = False) -> tuple:
    """The default thresholds, or the 101 values k/100."""
    return tuple(k / 100 for k in range(101)) if fine else SWEEP_DEFAULT


def confusion_sweep(scored: DataFrame, thresholds=SWEEP_DEFAULT) -> DataFrame:
    """Confusion counts (strict p > t) and row fractions, one row per threshold.

    Rows are first counted by how many thresholds they exceed, so only one row
    per interval between thresholds is compared with each of them.
    """
    cuts = F.array(*[F.lit(x) for x in sorted({float(x) for x in thresholds})])
    exceeded = F.when(F.col("p").isNotNull(), F.size(F.filter(cuts, lambda t: F.col("p") > t)))
    intervals = scored.groupBy(exceeded.alias("exceeded")).agg(
        F.count_if(F.col("y") > 0.5).alias("n1"), F.count_if(F.col("y") <= 0.5).alias("n0"))
    above = F.col("exceeded") > F.col("at")
    s = (with_empty_group(intervals, "n1", "n0").select("*", F.posexplode(cuts).alias("at", "thresh")).groupBy("thresh")
         .agg(F.sum(F.when(above, F.col("n1")).otherwise(0)).alias("a"),
              F.sum(F.when(~above, F.col("n1")).otherwise(0)).alias("b"),
              F.sum(F.when(above, F.col("n0")).otherwise(0)).alias("c"),
              F.sum(F.when(~above, F.col("n0")).otherwise(0)).alias("d")))
    a, b, c, d = (F.col(x) for x in "abcd")
    return s.select("thresh", a.cast("bigint").alias("num_1_as_1"), b.cast("bigint").alias("num_1_as_0"),
                    c.cast("bigint").alias("num_0_as_1"), d.cast("bigint").alias("num_0_as_0"),
                    round_half_away(_share(a, a + b), 2).alias("frac_1_as_1"),
                    round_half_away(_share(b, a + b), 2).alias("frac_1_as_0"),
                    round_half_away(_share(c, c + d), 2).alias("frac_0_as_1"),
                    round_half_away(_share(d, c + d), 2).alias("frac_0_as_0"))


def features_by_score(scored: DataFrame, cols=("dep_delay", "taxi_out", "distance")) -> DataFrame:
    """Count, mean and sample deviation of features per probability rounded to 2 places."""
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols)
    long = scored.select(round_half_away(F.col("p"), 2).alias("prob_bin"), *cols).selectExpr(
        "prob_bin", f"stack({len(cols)}, {stack}) as (column_name, v)")
    return (long.groupBy("prob_bin", "column_name")
            .agg(F.count("v").alias("num_rows"), F.avg("v").alias("mean"),
                 F.stddev_samp("v").alias("stddev")))


def score_by_feature(scored: DataFrame, col: str = "dep_delay") -> DataFrame:
    """Mean probability per value of a feature rounded to a whole number."""
    v = round_half_away(F.col(col).cast("double"), 0)
    return (scored.where(F.col(col).isNotNull()).groupBy(v.alias("value"))
            .agg(F.count(F.lit(1)).alias("num_rows"), F.avg("p").alias("prob_ontime")))


def error_profile(scored: DataFrame, col: str = "dep_delay") -> DataFrame:
    """Per probability rounded to 2 places, a feature's mean over wrong and over right predictions."""
    q = round_half_away(F.col("p"), 2)
    wrong = ((F.col("y") > 0.5) & (F.col("q") <= 0.5)) | ((F.col("y") <= 0.5) & (F.col("q") > 0.5))
    return (scored.withColumn("q", q).groupBy(F.col("q").alias("prob_ontime"))
            .agg(F.avg(F.when(wrong, F.col(col))).alias("wrong"),
                 F.avg(F.when(~wrong, F.col(col))).alias("correct")))


def score_pivot(scored: DataFrame, codes: list[str], by: str = "origin") -> DataFrame:
    """Mean probability per rounded departure delay, one column per listed code."""
    v = round_half_away(F.col("dep_delay").cast("double"), 0)
    base = scored.where(F.col("dep_delay").isNotNull()).withColumn("dep_delay", v)
    aggs = [F.avg(F.when(F.col(by) == F.lit(c), F.col("p"))).alias(c) for c in codes]
    if not aggs:
        return base.select("dep_delay").distinct()
    return base.groupBy("dep_delay").agg(*aggs)


def score_by_carrier(scored: DataFrame, at: float = 20) -> DataFrame:
    """Mean probability per carrier and rounded delay; carriers ranked at one delay value."""
    v = round_half_away(F.col("dep_delay").cast("double"), 0)
    g = (scored.where(F.col("dep_delay").isNotNull())
         .groupBy("carrier", v.alias("dep_delay"))
         .agg(F.count(F.lit(1)).alias("num_rows"), F.avg("p").alias("prob_ontime")))
    at_v = F.col("dep_delay") == F.lit(float(at))
    w = Window.partitionBy("dep_delay").orderBy(F.asc("prob_ontime"), F.asc("carrier"))
    return g.withColumn("rank_at", F.when(at_v, F.row_number().over(w)).cast("bigint"))


def compare_decisions(flights: DataFrame, cancels: dict[str, F.Column], limit: float = 15) -> DataFrame:
    """One row per method: how its decisions to cancel or keep turned out, all in one pass.

    ``cancels`` maps a method's name to its condition, which must not be null. A flight
    is late when arr_delay is at least ``limit``. A rate over no flights is null.
    """
    late = F.col("arr_delay") >= F.lit(limit)
    counts = F.array(*[F.struct(
        F.lit(name).alias("method"), F.count(F.lit(1)).alias("num_flights"),
        F.count_if(~cancel & ~late).alias("correct_nocancel"), F.count_if(~cancel & late).alias("wrong_nocancel"),
        F.count_if(cancel & ~late).alias("wrong_cancel"), F.count_if(cancel & late).alias("correct_cancel"))
        for name, cancel in cancels.items()])
    return flights.agg(counts.alias("methods")).select(F.inline("methods")).withColumns({
        f"{kind}_rate": _share(F.col(f"correct_{kind}"), F.col(f"correct_{kind}") + F.col(f"wrong_{kind}"))
        for kind in ("nocancel", "cancel")})


def input_drift(train: DataFrame, live: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """How far each input of live requests has moved from the training rows: one row per input.

    ``gap`` lies between 0 (same distribution) and 1 (nothing in common), over known
    values, and is null if a side has none. For numbers it is the largest difference
    between the shares of values up to any limit; for texts, half the sum of the
    differences in share. ``num_unseen`` counts live texts that no training row has.
    Rows are first counted per value, so only an input's distinct values are put in order.
    """
    def values(rows: DataFrame, train_count: int, live_count: int) -> DataFrame:
        return rows.select(F.inline(F.array(*[F.struct(
            F.lit(c).alias("feature"), (F.col(c) if c in numbers else F.lit(None)).cast("double").alias("number"),
            (F.col(c) if c in texts else F.lit(None)).cast("string").alias("text"))
            for c in numbers + texts]))).withColumns({"train": F.lit(train_count), "live": F.lit(live_count)})

    # A row of nulls that counts for neither side keeps inputs without any rows in the result.
    empty = train.sparkSession.range(1).select(*[F.lit(None).alias(c) for c in numbers + texts])
    counts = values(train, 1, 0).unionByName(values(live, 0, 1)).unionByName(values(empty, 0, 0)).groupBy(
        "feature", "number", "text").agg(F.sum("train").alias("train"), F.sum("live").alias("live"))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    is_text = F.col("feature").isin(texts)
    whole = Window.partitionBy("feature")
    sides = {}
    for side in ("train", "live"):
        found = F.when(known, F.col(side)).otherwise(0)
        total = F.sum(found).over(whole)
        sides[f"{side}_known"] = found
        sides[f"{side}_share"] = _share(found, total)
        sides[f"{side}_until"] = _share(F.sum(found).over(whole.orderBy("number")), total)
    unseen = F.when(is_text & (F.col("train") == 0), F.col("live_known")).when(is_text, 0)
    return counts.withColumns(sides).groupBy("feature").agg(
        F.sum("train_known").alias("num_train"), F.sum("live_known").alias("num_requests"),
        F.sum(F.col("train") - F.col("train_known")).alias("null_train"),
        F.sum(F.col("live") - F.col("live_known")).alias("null_requests"),
        F.when(F.first(is_text), F.sum(F.abs(F.col("train_share") - F.col("live_share"))) / 2).otherwise(
            F.max(F.abs(F.col("train_until") - F.col("live_until")))).alias("gap"),
        F.sum(unseen).alias("num_unseen"))
