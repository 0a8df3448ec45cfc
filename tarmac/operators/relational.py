"""Small relational building blocks used across jobs: column replacement,
semi-join lookups, unions, ordered previews and class-probability unnesting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small


def replace_columns(df: DataFrame, drop: list[str] = (), derived: dict | None = None) -> DataFrame:
    """All columns except ``drop``, plus derived columns (SQL's ``* EXCEPT`` with additions)."""
    return df.drop(*drop).withColumns(derived or {})


def filter_by_lookup(df: DataFrame, flags: DataFrame, key: str) -> DataFrame:
    """Rows whose key appears in a side table (semi join; the side table is broadcast
    when its size allows)."""
    return df.join(broadcast_if_small(flags.select(key).distinct()), key, "left_semi")


def union_all(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Bag union by column name; with ``allow_missing`` absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def sort_rows(df: DataFrame, keys: list) -> DataFrame:
    """Total order by several keys (columns, casts or struct fields), NULLs last."""
    cols = [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys]
    return df.orderBy(*cols)


def top_rows(df: DataFrame, by: list[str], k: int, descending: bool = False) -> DataFrame:
    """The first k rows by ``by`` (the last key should break ties); Spark plans a top-k."""
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in by]
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 5, offset: int = 0) -> DataFrame:
    """A slice of an ordered result: skip ``offset`` rows, keep ``n``."""
    return df.offset(offset).limit(n) if offset else df.limit(n)


def class_probability(preds: DataFrame, label: str, col: str = "predicted_label_probs") -> DataFrame:
    """Unnest an array of (label, prob) structs and keep the probability of one label."""
    return (preds.select("*", F.inline(F.col(col)))
            .where(F.col("label") == F.lit(label)).drop(col, "label"))
