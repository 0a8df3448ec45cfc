"""Dealing documents to shards with balanced bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stage_rows

#: Bundles for each shard: the smaller a bundle, the closer the shards' sizes.
BUNDLES = 256
MEASURES = ("size", "tokens", "rows")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place groups of equal texts in shards by vector bin packing.

    ``docs`` has doc_id and text. Each group of equal texts is a vector of bytes,
    tokens (words between white space) and rows. Small groups are first bundled
    by hash, so that a table of bounded size (``BUNDLES`` vectors a shard, plus
    the groups larger than a bundle) reaches the driver. There each vector, from
    large to small, goes where its dot product with the residual capacity is
    highest. Equal texts stay in one shard, unless a group is larger than a
    shard: such a group is dealt in slices.

    Returns doc_id, size, text_crc32, shard and slot, which counts a shard's rows
    from 0. A null text has no bytes; repeated rows each get their own slot.
    """
    text = F.coalesce("text", F.lit(""))
    measured = stage_rows(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.lit(1).alias("rows"), F.xxhash64(text).alias("copies")))
    totals = measured.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]).first()
    bundle = [max(1.0, totals[m] / (shards * BUNDLES)) for m in MEASURES]

    # Groups above a bundle's size are few: no more than bundles for each measure.
    groups = measured.groupBy("copies").agg(*[F.sum(m).alias(m) for m in MEASURES])
    slices = F.ceil(F.greatest(*[F.col(m) / b for m, b in zip(MEASURES, bundle)]))
    large = groups.select("copies", slices.alias("slices")).where("slices > 1")
    unit = F.when(F.col("slices").isNull(), F.struct(
        F.pmod("copies", F.lit(shards * BUNDLES)).alias("item"), F.lit(-1).cast("long").alias("slice")
    )).otherwise(F.struct(
        F.col("copies").alias("item"),
        F.pmod(F.xxhash64("row"), F.col("slices")).alias("slice")))
    dealt = measured.join(large, "copies", "left").withColumn("unit", unit)
    units = dealt.groupBy("unit").agg(*[F.sum(m).alias(m) for m in MEASURES])
    rows = units.select("unit.item", "unit.slice", *MEASURES).orderBy("item", "slice").collect()

    placed = docs.sparkSession.createDataFrame(
        place_units(rows, [totals[m] / shards for m in MEASURES], shards),
        "item long, slice long, shard int, first long")
    places = placed.select(F.struct("item", "slice").alias("unit"), "shard", "first")
    order = Window.partitionBy("unit").orderBy("row")
    return (dealt.withColumn("nth", F.row_number().over(order))
            .join(F.broadcast(places), "unit")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("nth") - 1).alias("slot")))


def place_units(units: list[tuple], capacity: list[float], shards: int) -> list[tuple]:
    """Choose a shard and first slot for each unit (item, slice, size, tokens, rows).

    The slices of an item stay together unless the item exceeds a shard's capacity.
    """
    if not units:
        return []
    full = np.maximum(np.array(capacity, float), 1)
    items: dict[tuple, list[int]] = {}
    sizes = np.array([u[2:] for u in units], float) / full
    weight: dict[tuple, np.ndarray] = {}
    for k, (item, part, *_) in enumerate(units):
        key = (item, part >= 0)
        items.setdefault(key, []).append(k)
        weight[key] = weight.get(key, 0) + sizes[k]
    groups = []
    for key, members in items.items():
        whole = weight[key].max() <= 1
        groups += [(weight[key], members)] if whole else [(sizes[k], [k]) for k in members]
    groups.sort(key=lambda g: -g[0].max())
    left, shard_of = np.ones((shards, 3)), np.zeros(len(units), int)
    for vector, members in groups:
        best = int(np.argmax(left @ vector))
        left[best] -= vector
        shard_of[members] = best
    slots, placed = [0] * shards, []
    for (item, part, _, _, rows), shard in zip(units, shard_of.tolist()):
        placed.append((item, part, shard, slots[shard]))
        slots[shard] += rows
    return placed
