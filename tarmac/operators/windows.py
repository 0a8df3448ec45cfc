"""Time-range window statistics per airport, safe under key skew.

A frame such as 'the previous hour of departures at this origin' is usually
written as a window partitioned by origin.  One hub airport can hold a large
share of all flights, which would put that share in a single task.  Here the
window is partitioned by origin *and* a time bucket instead; each row is
also copied, with only the columns the frame needs, into the neighbouring
buckets whose rows can see it.  Every partition then holds a bucket of one
airport plus a margin, whatever the skew, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import epoch_seconds

#: Over how many buckets of its key a row without an order may fall.
UNORDERED_BUCKETS = 4096


def range_window_means(df: DataFrame, keys: list[str], order: str, values: dict[str, F.Column],
                       lo: int, hi: int, bucket: int) -> DataFrame:
    """Add, per row, the mean of each value over rows of the same ``keys`` whose ``order``
    lies in ``[order + lo, order + hi]``.

    ``order`` is an integer column; ``values`` maps output names to value
    expressions (NULL values are skipped; a mean over nothing is NULL).  Rows
    whose order is NULL get NULL means and are seen by no other row.
    ``bucket`` is the partition width in ``order`` units; it must be positive,
    and the copies per row are about ``(hi - lo) / bucket + 1``.
    """
    if bucket <= 0 or lo > hi:
        raise ValueError("need bucket > 0 and lo <= hi")
    names = list(values)
    vcols = {f"_v{i}": expr for i, expr in enumerate(values.values())}
    base = df.withColumns({"_o": F.col(order).cast("bigint"), **vcols})
    # Rows without an order see nothing, so any bucket will do: a hash spreads them.
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(UNORDERED_BUCKETS))
    own_b = F.coalesce(F.floor(F.col("_o") / F.lit(bucket)), spread)
    # A row at s is seen by rows at t with t + lo <= s <= t + hi, i.e. t in [s - hi, s - lo].
    first_b = F.floor((F.col("_o") - F.lit(hi)) / F.lit(bucket))
    last_b = F.floor((F.col("_o") - F.lit(lo)) / F.lit(bucket))
    buckets = F.when(F.col("_o").isNull(), F.array(own_b)).otherwise(
        F.array_union(F.array(own_b), F.sequence(first_b, last_b)))
    # One pass: each row is expanded to its own bucket plus the buckets that can see it.
    # Copies outside the own bucket carry only the keys, the order and the values.
    expanded = base.withColumn("_b", F.explode(buckets))
    is_own = F.col("_b").eqNullSafe(own_b)
    carried = set(keys) | {"_o", "_b"} | set(vcols)
    expanded = expanded.select(
        *[F.col(c) if c in carried else F.when(is_own, F.col(c)).alias(c) for c in base.columns],
        "_b", is_own.alias("_own"))
    w = Window.partitionBy(*keys, "_b").orderBy("_o").rangeBetween(lo, hi)
    out = expanded.withColumns({
        n: F.when(F.col("_o").isNotNull(), F.avg(F.col(f"_v{i}")).over(w))
        for i, n in enumerate(names)})
    return out.where(F.col("_own")).drop("_o", "_b", "_own", *vcols)


def rolling_mean(df: DataFrame, key: str, ts: str, values: dict[str, str],
                 seconds: int = 3600) -> DataFrame:
    """Mean of each value over the same key's rows in ``[t - seconds, t - 1]`` (whole epoch seconds).

    The row itself and rows at the same second are excluded.
    """
    exprs = {out: F.when(F.col(ts).isNotNull(), F.col(src)) for out, src in values.items()}
    keyed = df.withColumn("_secs", epoch_seconds(ts))
    keys = [key] if isinstance(key, str) else list(key)
    return range_window_means(keyed, keys, "_secs", exprs, -seconds, -1, seconds).drop("_secs")


def slot_window_means(df: DataFrame, key: str, ts: str, values: dict[str, str],
                      slot_seconds: int = 300, window_seconds: int = 3600,
                      align: str = "leading", skip_zero: bool = True,
                      bucket_slots: int = 288) -> DataFrame:
    """Mean of each value over the same key's rows in the window of the row's time slot.

    Slots are ``floor(epoch / slot_seconds)``.  ``align='leading'`` uses the
    window that starts in the row's slot (it sees the following hour);
    ``'trailing'`` the window that ends with the row's slot.  With
    ``skip_zero`` a value of 0 is left out of the means like a NULL.
    """
    span = window_seconds // slot_seconds - 1
    lo, hi = (0, span) if align == "leading" else (-span, 0)
    exprs = {}
    for out, src in values.items():
        v = F.col(src)
        if skip_zero:
            v = F.when(v != 0, v)
        exprs[out] = v
    slotted = df.withColumn("_slot", F.floor(epoch_seconds(ts) / F.lit(slot_seconds)))
    keys = [key] if isinstance(key, str) else list(key)
    return range_window_means(slotted, keys, "_slot", exprs, lo, hi, bucket_slots).drop("_slot")


def count_under_way(df: DataFrame, key: str, start: str, end: str, out: str) -> DataFrame:
    """Add how many other rows of the same ``key`` are under way when a row starts.

    A row is under way from its time ``start`` (included) to ``end`` (excluded), however
    long that is. Rows without a key or one of the times are left out. The number
    changes only where rows start or end. These changes are summed per time and per day,
    so a running sum orders one airport's day at most, and starts from the days before it.
    """
    df = df.dropna(subset=[key, start, end])
    own = (F.col(end) > F.col(start)).cast("bigint")
    changes = df.select(key, F.inline(F.array(
        F.struct(F.col(start).alias("_at"), own.alias("_change")),
        F.struct(F.col(end).alias("_at"), (-own).alias("_change")))))
    changes = changes.groupBy(key, "_at").agg(F.sum("_change").alias("_change")).withColumn("_day", F.to_date("_at"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy(key, "_day").agg(F.sum("_change").alias("_sum")).select(
        key, "_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    until = F.sum("_change").over(Window.partitionBy(key, "_day").orderBy("_at"))
    running = changes.withColumn("_until", until).join(days, [key, "_day"]).select(
        key, F.col("_at").alias(start), (F.col("_before") + F.col("_until")).alias("_running"))
    return df.join(running, [key, start]).withColumn(out, F.col("_running") - own).drop("_running")


def attach_group_mean(df: DataFrame, key: str, col: str, out: str, store: Callable[[DataFrame], DataFrame],
                      fit_on: DataFrame | None = None) -> DataFrame:
    """Join the mean of ``col`` per ``key`` (over ``fit_on``, default ``df``) onto each row.

    The per-key table has one row per key (airports here), partial
    aggregation absorbs any hot key before the shuffle. ``store`` writes that
    table and reads it back: Spark then knows its size and broadcasts it if small,
    without a second pass over the rows.
    """
    source = df if fit_on is None else fit_on
    means = source.groupBy(key).agg(F.avg(col).alias(out))
    return df.join(store(means), key, "left")
