"""Join helpers: size-checked broadcasts and lookups against small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.  Dimension
# tables here (airport versions, zone shapes, carriers, per-airport means)
# stay far below it; anything larger is joined by shuffling both sides.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       bound: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` holds at most ``max_rows`` rows.

    ``bound`` is an optional table known to have at least as many rows as
    ``df`` (for instance the input of a lookup built one row per input
    row); counting a plain table scan is answered from file footers.  The
    check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; a larger table is returned without a
    hint and Spark joins it with a shuffle.
    """
    n = (df if bound is None else bound).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting the lookup when its size allows."""
    return big.join(broadcast_if_small(small, max_rows), on, how)


def join_ranges(rows: DataFrame, value: str, ranges: DataFrame, low: str, high: str) -> DataFrame:
    """Each row with every range that holds its value: ``low <= value < high``.

    A null end is open; a null value is in no range. The span of all ends is cut into
    cells about as wide as a range on average, so all ranges together cover at most
    three cells each. Rows meet only the ranges of their own cell, in an equi-join
    that Spark can broadcast, spread and split like any other. ``rows`` and
    ``ranges`` must not share column names.
    """
    ends = ranges.agg(*[f(g(F.col(low).cast("double"), F.col(high).cast("double"))) for f, g in ((F.min, F.least), (F.max, F.greatest))])
    first, last = ends.first()
    if first is None:
        first = last = 0.0

    def within(c: F.Column) -> F.Column:
        return F.least(F.greatest(c.cast("double"), F.lit(first)), F.lit(last))

    start, end = (within(F.coalesce(F.col(c).cast("double"), F.lit(edge))) for c, edge in ((low, first), (high, last)))
    width = ranges.agg(F.avg(F.greatest(end - start, F.lit(0.0)))).first()[0] or 1.0

    def cell(c: F.Column) -> F.Column:
        return F.floor((c - F.lit(first)) / F.lit(width)).cast("long")

    some = F.col(low).isNull() | F.col(high).isNull() | (F.col(low) < F.col(high))
    spread = ranges.where(some).withColumn("_cell", F.explode(F.sequence(cell(start), cell(end))))
    inside = (F.col(low).isNull() | (F.col(value) >= F.col(low))) & (F.col(high).isNull() | (F.col(value) < F.col(high)))
    placed = rows.where(F.col(value).isNotNull()).withColumn("_cell", cell(within(F.col(value))))
    return placed.join(broadcast_if_small(spread), "_cell").where(inside).drop("_cell")
