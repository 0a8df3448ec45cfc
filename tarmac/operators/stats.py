"""Delay statistics: contingency tables, dashboard figures, conditional
delay curves and the Bayes lookup table.

Sweeps over thresholds or cuts never multiply the flight rows: flights are
first reduced to a small table (per delay value, per label), and only that
table is crossed with the parameter list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import round_half_away
from tarmac.operators.joins import broadcast_if_small, join_ranges


def _values(name: str, values, dtype: str) -> F.Column:
    return F.explode(F.array(*[F.lit(v).cast(dtype) for v in values])).alias(name)


def _ratio(num, den, places: int | None = None) -> F.Column:
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return round_half_away(r, places) if places is not None else r


def with_empty_group(counts: DataFrame, *zero: str) -> DataFrame:
    """Add a row that counts nothing, so that a sweep over an empty table has all its rows too.

    The columns in ``zero`` are 0 there, all others null.
    """
    nothing = counts.sparkSession.range(1).select(*[F.lit(0).cast("bigint").alias(c) for c in zero])
    return counts.unionByName(nothing, allowMissingColumns=True)


# Default departure-delay thresholds of the contingency sweep (minutes).
SWEEP_THRESHOLDS = (5, 10, 11, 12, 13, 15, 20)


def contingency_sweep(flights: DataFrame, thresholds=SWEEP_THRESHOLDS,
                      limit: float = 15) -> DataFrame:
    """Contingency table of 'departs under t' predicting 'arrives under limit', per t.

    Positive means on time.  Flights are reduced to counts per departure
    delay and arrival label, which is then crossed with the thresholds.
    """
    base = (flights.where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
            .groupBy("dep_delay", (F.col("arr_delay") < F.lit(limit)).alias("_ontime"))
            .agg(F.count(F.lit(1)).alias("_n")))
    t = F.col("thresh")
    early = F.col("dep_delay") < t
    on = F.col("_ontime")
    n = F.col("_n")
    return (with_empty_group(base, "_n").select("*", _values("thresh", thresholds, "bigint"))
            .groupBy("thresh")
            .agg(F.sum(F.when(early & on, n).otherwise(0)).cast("bigint").alias("true_positives"),
                 F.sum(F.when(early & ~on, n).otherwise(0)).cast("bigint").alias("false_positives"),
                 F.sum(F.when(~early & on, n).otherwise(0)).cast("bigint").alias("false_negatives"),
                 F.sum(F.when(~early & ~on, n).otherwise(0)).cast("bigint").alias("true_negatives"),
                 F.sum(n).cast("bigint").alias("total")))


def contingency_rates(sweep: DataFrame) -> DataFrame:
    """Accuracy and four error rates of each contingency row, to two places."""
    tp, fp = F.col("true_positives"), F.col("false_positives")
    fn, tn = F.col("false_negatives"), F.col("true_negatives")
    return sweep.select(
        "thresh", "true_positives", "false_positives", "false_negatives", "true_negatives",
        "total",
        _ratio(tp + tn, F.col("total"), 2).alias("accuracy"),
        _ratio(fn, tp + fn, 2).alias("fnr"),
        _ratio(fp, tn + fp, 2).alias("fpr"),
        _ratio(fp, tp + fp, 2).alias("fdr"),
        _ratio(fn, fn + tn, 2).alias("fo_r"))


def carrier_delays(flights: DataFrame) -> DataFrame:
    """Per carrier: count, sum and mean of known departure and arrival delays."""
    return (flights.groupBy("unique_carrier")
            .agg(F.count("dep_delay").alias("dep_count"), F.count("arr_delay").alias("arr_count"),
                 F.sum("dep_delay").alias("dep_sum"), F.sum("arr_delay").alias("arr_sum"))
            .withColumn("avg_dep_delay", _ratio(F.col("dep_sum"), F.col("dep_count")))
            .withColumn("avg_arr_delay", _ratio(F.col("arr_sum"), F.col("arr_count"))))


def delay_trend(carrier_means: DataFrame) -> DataFrame:
    """Least-squares line of mean arrival delay on mean departure delay, one point per carrier."""
    pts = carrier_means.where(F.col("avg_dep_delay").isNotNull()
                              & F.col("avg_arr_delay").isNotNull())
    y, x = F.col("avg_arr_delay"), F.col("avg_dep_delay")
    agg = pts.agg(F.count(F.lit(1)).alias("num_points"),
                  F.regr_slope(y, x).alias("_slope"),
                  F.regr_intercept(y, x).alias("_intercept"),
                  F.var_pop(x).alias("_vx"))
    ok = (F.col("num_points") >= 2) & (F.col("_vx") > 0)
    return agg.select(F.col("num_points").cast("bigint"),
                      F.when(ok, F.col("_slope")).alias("slope"),
                      F.when(ok, F.col("_intercept")).alias("intercept"))


def delay_cohort_counts(flights: DataFrame, minutes=(10, 15, 20)) -> DataFrame:
    """How many flights departed at least m minutes late, for each m, beside the total."""
    aggs = [F.count(F.lit(1)).alias("total_flights")]
    aggs += [F.count_if(F.col("dep_delay") >= F.lit(m)).alias(f"c{i}") for i, m in enumerate(minutes)]
    stack = ", ".join(f"cast({m} as bigint), c{i}" for i, m in enumerate(minutes))
    return flights.agg(*aggs).selectExpr(
        f"stack({len(minutes)}, {stack}) as (minutes, num_flights)", "total_flights"
    ).select("minutes", F.col("num_flights").cast("bigint"),
             F.col("total_flights").cast("bigint"))


def late_share(flights: DataFrame, cohorts=(None, 10, 15, 20), limit: float = 15) -> DataFrame:
    """Count and share of late arrivals (NULL counts late) in each departure-delay cohort."""
    late = ~F.coalesce(F.col("arr_delay") < F.lit(limit), F.lit(False))
    aggs = []
    for i, m in enumerate(cohorts):
        member = F.lit(True) if m is None else F.coalesce(F.col("dep_delay") >= F.lit(m), F.lit(False))
        aggs += [F.count_if(member).alias(f"n{i}"), F.count_if(member & late).alias(f"l{i}")]
    stack = ", ".join(f"cast({'NULL' if m is None else m} as bigint), n{i}, l{i}"
                      for i, m in enumerate(cohorts))
    return flights.agg(*aggs).selectExpr(
        f"stack({len(cohorts)}, {stack}) as (min_dep_delay, num_flights, num_late)"
    ).select("min_dep_delay", F.col("num_flights").cast("bigint"),
             F.col("num_late").cast("bigint"),
             _ratio(F.col("num_late"), F.col("num_flights")).alias("late_share"))


def busiest_airports(flights: DataFrame, k: int = 5) -> DataFrame:
    """The k origins with the most flights, ties to the smaller code; rank 1 is busiest.

    Counts are combined map-side per origin; the ordered rank window then
    sees only the k kept rows.
    """
    top = (flights.groupBy("origin").agg(F.count(F.lit(1)).alias("num_flights"))
           .orderBy(F.desc("num_flights"), F.asc("origin")).limit(k))
    w = Window.orderBy(F.desc("num_flights"), F.asc("origin"))
    return top.withColumn("rank", F.row_number().over(w).cast("bigint"))


def airport_delay_ranking(flights: DataFrame, min_flights: int = 3650) -> DataFrame:
    """Origins with more than ``min_flights`` known arrivals, worst mean departure delay first.

    The single ordered rank window runs over one row per origin (airports
    number in the hundreds), after the per-origin partial aggregation.
    """
    per = (flights.groupBy("origin")
           .agg(F.avg("dep_delay").alias("dep_delay"), F.avg("arr_delay").alias("arr_delay"),
                F.count("arr_delay").alias("num_flights"))
           .where(F.col("num_flights") > F.lit(min_flights)))
    w = Window.orderBy(F.desc_nulls_last("dep_delay"), F.asc("origin"))
    return per.withColumn("rank", F.row_number().over(w).cast("bigint"))


def fraction_delayed(flights: DataFrame, limit: float = 15) -> DataFrame:
    """Share of known arrival delays that are at least ``limit`` minutes."""
    return flights.agg(F.count("arr_delay").alias("num_known"),
                       F.count_if(F.col("arr_delay") >= F.lit(limit)).alias("num_late")).select(
        F.col("num_known").cast("bigint"), F.col("num_late").cast("bigint"),
        _ratio(F.col("num_late"), F.col("num_known")).alias("fraction"))


def ontime_by_hour(flights: DataFrame, limit: float = 15) -> DataFrame:
    """Share of on-time arrivals per carrier and scheduled local departure hour.

    The hour is the first two digits of the scheduled local departure clock,
    with 2400 folded onto hour 0; a clock that is not a number gives a NULL
    hour, kept as its own group like a NULL carrier.  Only flights with a
    known arrival delay count.  Partial counts are combined map-side, so a
    carrier holding most of the rows adds no shuffle weight.
    """
    hour = F.pmod(F.substring(F.col("crs_dep_time"), 1, 2).try_cast("int"), F.lit(24))
    return (flights.where(F.col("arr_delay").isNotNull())
            .groupBy("unique_carrier", hour.cast("bigint").alias("dep_hour"))
            .agg(F.count(F.lit(1)).alias("num_flights"),
                 F.count_if(F.col("arr_delay") < F.lit(limit)).alias("num_ontime"))
            .select("unique_carrier", "dep_hour", F.col("num_flights").cast("bigint"),
                    F.col("num_ontime").cast("bigint"),
                    _ratio(F.col("num_ontime"), F.col("num_flights")).alias("frac_ontime")))


def describe_columns(df: DataFrame, columns=("dep_delay", "taxi_out", "taxi_in", "arr_delay",
                                             "distance")) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of numeric columns.

    The columns are unpivoted so one grouped pass computes every statistic;
    ``percentile`` keeps a count per distinct value, so its memory follows the
    number of distinct values, not rows.
    """
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, v)")
    # A null for each column keeps its row when the table is empty.
    long = long.unionByName(df.sparkSession.range(1).select(_values("column_name", columns, "string")), allowMissingColumns=True)
    q = F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (long.groupBy("column_name")
            .agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                 F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"),
                 F.max("v").alias("max"), q.alias("_q"))
            .select("column_name", F.col("count").cast("bigint"), "mean", "stddev", "min", "max",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def conditional_delay_stats(flights: DataFrame, min_support: int = 370) -> DataFrame:
    """Mean, sample deviation and count of arrival delay per departure delay value."""
    return (flights.where(F.col("dep_delay").isNotNull())
            .groupBy("dep_delay")
            .agg(F.avg("arr_delay").alias("arrival_delay"),
                 F.stddev_samp("arr_delay").alias("stddev_arrival_delay"),
                 F.count("arr_delay").alias("numflights"))
            .where(F.col("numflights") > F.lit(min_support)))


# Support cuts of the trimmed fit.
SUPPORT_CUTS = (0, 10, 50, 100, 370, 500, 1000, 3650, 5000)


def support_trimmed_fit(flights: DataFrame, supports=SUPPORT_CUTS) -> DataFrame:
    """Rows dropped and slope through the origin of arrival on departure delay, per support cut.

    One grouped pass builds the per-delay table (with the NULL-delay group kept
    for the row total); the cuts are then applied to that small table.
    """
    g = (flights.groupBy("dep_delay")
         .agg(F.count(F.lit(1)).alias("_all"), F.count("arr_delay").alias("numflights"),
              F.avg("arr_delay").alias("arrival_delay")))
    t = F.col("thresh")
    keep = F.col("dep_delay").isNotNull() & (F.col("numflights") > t)
    out = (with_empty_group(g, "_all", "numflights").select("*", _values("thresh", supports, "bigint"))
           .groupBy("thresh")
           .agg(F.sum("_all").alias("_total"),
                F.sum(F.when(keep, F.col("numflights")).otherwise(0)).alias("_kept"),
                F.avg(F.when(keep, F.col("arrival_delay") * F.col("numflights"))).alias("_num"),
                F.avg(F.when(keep, F.col("dep_delay") * F.col("numflights"))).alias("_den")))
    return out.select("thresh", (F.col("_total") - F.col("_kept")).cast("bigint").alias("num_removed"),
                      round_half_away(F.try_divide(F.col("_num"), F.col("_den")), 2).alias("lm"))


def normal_tail_delay(stats: DataFrame, z: float = 0.52) -> DataFrame:
    """Arrival delay exceeded 30% of the time if arrival delays were normal."""
    return stats.select("dep_delay", "arrival_delay", "stddev_arrival_delay",
                        (F.col("arrival_delay") + F.lit(z) * F.col("stddev_arrival_delay"))
                        .alias("arr_delay_30"))


# The 70th of 101 equally spaced quantiles.
TAIL_PROBABILITY = 70 / 101


def conditional_quantile(flights: DataFrame, p: float = TAIL_PROBABILITY,
                         min_support: int = 370) -> DataFrame:
    """Exact p-quantile (smallest value with at least p of the group at or below it)
    of arrival delay per departure delay value, for well supported values."""
    q = F.expr(f"percentile_disc({p!r}) within group (order by arr_delay)")
    return (flights.where(F.col("dep_delay").isNotNull())
            .groupBy("dep_delay")
            .agg(q.alias("arrival_delay"), F.count("arr_delay").alias("numflights"))
            .where(F.col("numflights") > F.lit(min_support))
            .select("dep_delay", F.col("arrival_delay").cast("double"), "numflights"))


def decision_threshold(flights: DataFrame, limit: float = 15, min_support: int = 370,
                       z: float = 0.52, p: float = TAIL_PROBABILITY) -> DataFrame:
    """Smallest non-negative departure delay whose 30%-exceeded arrival delay reaches ``limit``,
    by the normal curve and by the empirical one."""
    q = F.expr(f"percentile_disc({p!r}) within group (order by arr_delay)")
    curves = (flights.where(F.col("dep_delay").isNotNull())
              .groupBy("dep_delay")
              .agg(F.avg("arr_delay").alias("m"), F.stddev_samp("arr_delay").alias("s"),
                   q.alias("e"), F.count("arr_delay").alias("n"))
              .where((F.col("n") > F.lit(min_support)) & (F.col("dep_delay") >= 0)))
    normal = F.col("m") + F.lit(z) * F.col("s")
    return curves.agg(
        F.min(F.when(normal >= F.lit(limit), F.col("dep_delay"))).alias("normal"),
        F.min(F.when(F.col("e") >= F.lit(limit), F.col("dep_delay"))).alias("empirical"),
    ).selectExpr("stack(2, 'normal', normal, 'empirical', empirical) as (method, thresh)")


def evaluate_rule(flights: DataFrame, thresh: float = 16, limit: float = 15) -> DataFrame:
    """Right and wrong cancel decisions of 'cancel when departure delay >= thresh'.

    'all' counts every row with both delays; 'marginal' only departure delays
    of exactly thresh - 1 (kept) and thresh (cancelled).  Both modes come
    from one pass over the rows.
    """
    dep, arr = F.col("dep_delay"), F.col("arr_delay")
    known = dep.isNotNull() & arr.isNotNull()
    on = arr < F.lit(limit)
    modes = (("all", dep < F.lit(thresh), dep >= F.lit(thresh)),
             ("marginal", dep == F.lit(thresh - 1), dep == F.lit(thresh)))
    aggs = []
    for i, (_, keep_cond, cancel_cond) in enumerate(modes):
        aggs += [F.count_if(known & keep_cond & on).alias(f"cn{i}"),
                 F.count_if(known & keep_cond & ~on).alias(f"wn{i}"),
                 F.count_if(known & cancel_cond & on).alias(f"wc{i}"),
                 F.count_if(known & cancel_cond & ~on).alias(f"cc{i}")]
    stack = ", ".join(f"'{m}', cn{i}, wn{i}, wc{i}, cc{i}" for i, (m, _, _) in enumerate(modes))
    both = flights.agg(*aggs).selectExpr(
        f"stack({len(modes)}, {stack}) as (mode, correct_nocancel, wrong_nocancel, wrong_cancel, "
        "correct_cancel)")
    cn, wn = F.col("correct_nocancel"), F.col("wrong_nocancel")
    cc, wc = F.col("correct_cancel"), F.col("wrong_cancel")
    return both.select("mode", cn.cast("bigint").alias("correct_nocancel"),
                       wn.cast("bigint").alias("wrong_nocancel"),
                       wc.cast("bigint").alias("wrong_cancel"),
                       cc.cast("bigint").alias("correct_cancel"),
                       _ratio(cn, cn + wn).alias("nocancel_rate"),
                       _ratio(cc, cc + wc).alias("cancel_rate"))


def delay_distribution(flights: DataFrame, width: float = 5, split: float = 10) -> DataFrame:
    """Binned arrival delays and quartiles for flights departing under ``split`` minutes late or not."""
    base = (flights.where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
            .select((F.col("dep_delay") < F.lit(split)).alias("is_early"), "arr_delay"))
    q = F.percentile(F.col("arr_delay"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    groups = base.groupBy("is_early").agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    bins = (base.groupBy("is_early",
                         (F.floor(F.col("arr_delay") / F.lit(width)) * F.lit(width))
                         .cast("double").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("num_flights")))
    # At most two groups, so the group table is broadcast without a size check.
    return (bins.join(F.broadcast(groups), "is_early")
            .select("is_early", "bin_start", "num_flights",
                    (F.col("num_flights") / F.col("_n")).alias("share"),
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def density_2d(flights: DataFrame, x: str = "distance", y: str = "dep_delay",
               gridsize: int = 20) -> DataFrame:
    """Flight counts per hexagonal cell of ``x`` against ``y`` (the data of a hexbin plot).

    The grid spans the data extent with ``gridsize`` hexagons across; each
    point goes to the nearer centre of two offset rectangular lattices, which
    is the nearest hexagon centre.  Only one scalar aggregate (the extent) is
    brought to the driver.
    """
    pts = flights.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    ext = pts.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    if ext is None or ext[0] is None:
        return pts.select(F.lit(None).cast("double").alias("hex_x"),
                          F.lit(None).cast("double").alias("hex_y"),
                          F.lit(0).cast("bigint").alias("num_flights")).limit(0)
    xmin, xmax, ymin, ymax = (float(v) for v in ext)
    nx = gridsize
    ny = max(1, int(round(gridsize / 3 ** 0.5)))
    sx = (xmax - xmin) / nx or 1.0
    sy = (ymax - ymin) / ny or 1.0
    gx = (F.col("_x") - F.lit(xmin)) / F.lit(sx)
    gy = (F.col("_y") - F.lit(ymin)) / F.lit(sy)
    ix1, iy1 = F.round(gx), F.round(gy)
    ix2, iy2 = F.floor(gx) + 0.5, F.floor(gy) + 0.5
    d1 = F.pow(gx - ix1, 2) + 3.0 * F.pow(gy - iy1, 2)
    d2 = F.pow(gx - ix2, 2) + 3.0 * F.pow(gy - iy2, 2)
    cx = F.when(d1 <= d2, ix1).otherwise(ix2)
    cy = F.when(d1 <= d2, iy1).otherwise(iy2)
    return (pts.select((F.lit(xmin) + cx * F.lit(sx)).alias("hex_x"),
                       (F.lit(ymin) + cy * F.lit(sy)).alias("hex_y"))
            .groupBy("hex_x", "hex_y").agg(F.count(F.lit(1)).alias("num_flights")))


# Probabilities of the equal-frequency distance edges.
EDGE_PROBABILITIES = (0.0, 0.2, 0.4, 0.6, 0.8)


def quantile_edges(flights: DataFrame, col: str = "distance", probs=EDGE_PROBABILITIES,
                   rel_error: float = 0.02, accuracy: int | None = None) -> DataFrame:
    """Approximate quantiles of ``col`` as band edges, one row per probability.

    ``percentile_approx`` keeps a bounded sketch per partition; its rank error
    is at most 1/accuracy of the row count, and the default accuracy is far
    tighter than ``rel_error``.
    """
    acc = accuracy or max(10000, int(round(1 / rel_error)))
    arr = F.percentile_approx(F.col(col), F.array(*[F.lit(float(p)) for p in probs]), acc)
    stack = ", ".join(f"cast({p!r} as double), cast(_e[{i}] as double)" for i, p in enumerate(probs))
    return (flights.where(F.col(col).isNotNull()).agg(arr.alias("_e"))
            .selectExpr(f"stack({len(probs)}, {stack}) as (prob, edge)"))


def band_of(col: str, edges: list[float]) -> F.Column:
    """Index m of the half-open band [e_m, e_m+1) holding the value; the last band is open."""
    expr = F.lit(None).cast("bigint")
    for m in range(len(edges)):
        expr = F.when(F.col(col) >= F.lit(edges[m]), F.lit(m).cast("bigint")).otherwise(expr)
    return F.when(F.col(col).isNotNull(), expr)


# Departure-delay cells of the Bayes table: [k, k + 1) for k = 10..18.
DELAY_CELLS = tuple(range(10, 19))


def bayes_table(flights: DataFrame, distance_edges: list[float], delay_cells=DELAY_CELLS,
                limit: float = 15) -> DataFrame:
    """On-time fraction per distance band and one-minute departure-delay cell, in one grouped pass."""
    edges = [float(e) for e in distance_edges]
    hi = edges[1:] + [None]
    lo_cell, hi_cell = min(delay_cells), max(delay_cells) + 1
    df = (flights.where(F.col("dep_delay").isNotNull())
          .withColumn("band", band_of("distance", edges))
          .withColumn("delay_thresh", F.floor("dep_delay").cast("bigint"))
          .where(F.col("band").isNotNull()
                 & (F.col("dep_delay") >= F.lit(lo_cell)) & (F.col("dep_delay") < F.lit(hi_cell))
                 & F.col("delay_thresh").isin(list(delay_cells))))
    ontime = F.when(F.col("arr_delay") < F.lit(limit), 1.0).otherwise(0.0)
    lo_expr = F.element_at(F.array(*[F.lit(e) for e in edges]), F.col("band").cast("int") + 1)
    hi_expr = F.element_at(F.array(*[F.lit(h).cast("double") for h in hi]),
                           F.col("band").cast("int") + 1)
    return (df.groupBy("band", "delay_thresh")
            .agg(F.count(F.lit(1)).alias("num_flights"), F.avg(ontime).alias("frac_ontime"))
            .select("band", lo_expr.alias("dist_lo"), hi_expr.alias("dist_hi"), "delay_thresh",
                    "num_flights", "frac_ontime"))


def bayes_thresholds(table: DataFrame, target: float = 0.7) -> DataFrame:
    """Per band, the delay cell whose on-time fraction is nearest ``target`` (ties to the lower cell)."""
    score = F.abs(F.col("frac_ontime") - F.lit(target))
    w = Window.partitionBy("band").orderBy(F.col("score"), F.col("delay_thresh"))
    return (table.withColumn("score", score)
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("band", "dist_lo", "dist_hi", "delay_thresh", "frac_ontime", "score"))


def band_threshold(flights: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``delay_thresh``: that of the band that holds the flight's distance, null outside all bands.

    ``bands`` has dist_lo, dist_hi (null: no upper end) and delay_thresh, and don't overlap.
    Each distinct distance is looked up once.
    """
    distances = flights.select("distance").distinct()
    found = join_ranges(distances, "distance", bands.select("dist_lo", "dist_hi", "delay_thresh"), "dist_lo", "dist_hi")
    return flights.join(broadcast_if_small(found.select("distance", "delay_thresh")), "distance", "left")


def evaluate_bayes(flights: DataFrame, thresholds: DataFrame, limit: float = 15,
                   open_end: int = 100000) -> DataFrame:
    """Per distance band, shares of right and wrong cancel decisions under the band's threshold.

    ``thresholds`` has band, dist_lo, dist_hi (null for the open band) and delay_thresh.
    Rows with NULL delays stay in each band's total.
    """
    bands = thresholds.select("band", "dist_lo", "dist_hi", "delay_thresh")
    df = join_ranges(flights.select("distance", "dep_delay", "arr_delay"), "distance", bands, "dist_lo", "dist_hi")
    keep, on = F.col("dep_delay") < F.col("delay_thresh"), F.col("arr_delay") < F.lit(limit)
    n = F.count(F.lit(1))

    def share(cond):
        return round_half_away(F.count_if(F.coalesce(cond, F.lit(False))) / n, 2)

    low, high = (round_half_away(c).cast("long") for c in ("dist_lo", "dist_hi"))
    label = F.concat(low.cast("string"), F.lit("-"), F.coalesce(high, F.lit(open_end)).cast("string"), F.lit(" miles"))
    return (df.groupBy("band", label.alias("bin"))
            .agg(share(keep & on).alias("correct_nocancel"),
                 share(~keep & on).alias("false_positive"),
                 share(keep & ~on).alias("false_negative"),
                 share(~keep & ~on).alias("correct_cancel"),
                 n.alias("total_flights")))
