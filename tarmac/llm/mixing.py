"""Mixing sources to target weights, in output shards that can be written on their own.

Each source is cut into blocks of words. A tree deals the blocks that every
source owes to the output shards: each node draws how many blocks of each source
go to its left half, as if all blocks had been shuffled and cut in two. So every
shard knows its own blocks without reading those of any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stage, stage_rows

#: Words in a block, about.
BLOCK_WORDS = 2048
#: Blocks that the mix may have in all, a limit of the random draws; beyond it blocks are longer.
MOST_BLOCKS = 500_000_000
SHARD_BLOCKS = 5000
#: Documents of one source are summed in so many slices.
SLICES = 4096
ROUNDS = 4


def word_count(text: Column) -> Column:
    """Runs of other than white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target``: the words that each source gives to the mix.

    ``sizes`` has source and source_size, one row each. Sources in the order of
    their names, null last, weigh ``weights`` in turn and divide ``share`` of all
    words by weight. None gives over ``most`` times its words: the others share
    what it can't give by weight, until none has too much.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = stage(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
                 .withColumn("limit", most * F.col("source_size")))
    total = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    unit = 0.0
    while True:
        full = F.col("weight") * unit > F.col("limit")
        given, open_weight = rows.agg(F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
                                      F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight or (total - given) / open_weight <= unit:
            return rows.select("source", "source_size", F.least("limit", F.col("weight") * unit).alias("target"))
        unit = (total - given) / open_weight


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a random order of ``size`` blocks, the same for one ``key``, has each of its places.

    A few rounds mix the halves of a number against each other, which maps no two
    numbers to one. Results outside the range go through again.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    found = places.astype(np.uint64)
    open_places = np.arange(len(found))
    while len(open_places):
        now = found[open_places]
        left, right = now >> np.uint64(half), now & low
        for k in range(ROUNDS):
            code = (right + np.uint64(key * ROUNDS + k + 1)) * np.uint64(0x9E3779B97F4A7C15)
            code = (code ^ code >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (code >> np.uint64(32)) & low
        found[open_places] = left << np.uint64(half) | right
        open_places = open_places[found[open_places] >= size]
    return found.astype(np.int64)


def shard_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of each source's draws a shard gets: the first one, and how many.

    Follows the tree from the root to the shard. A node's draws depend only on its
    range of shards, so every shard sees the same tree.
    """
    low, high, first, left_over = 0, shards, np.zeros(len(quotas), np.int64), quotas
    while high - low > 1:
        middle = (low + high) // 2
        total = int(left_over.sum())
        taken = total * (middle - low) // (high - low)
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(left_over, taken, method="marginals")
        if shard < middle:
            high, left_over = middle, left
        else:
            low, first, left_over = middle, first + left, left_over - left
    return first, left_over


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float,
                seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that each source gives the words that its weight earns.

    ``docs`` has doc_id, text and source; other columns are ignored. See
    ``source_targets`` for the targets. A source whose target exceeds its words gives
    whole passes over itself and a random part of one more, so no word is taken more
    than once above another.

    Returns two tables. The first has a row for each document: doc_id, source, size
    (words), source_size, target, taken (words that the mix takes, repeats counted) and
    row, which names the document. The second is the mix: shard, place (the order in the
    shard), row, start and words (a run of the document's words). Null and empty texts
    have no words and are in the first table alone. Repeated rows count each. The same
    documents give the same mix, however they are stored.
    """
    rows = stage_rows(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                  F.xxhash64("doc_id", "text", "source").alias("code")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sizes, weights, share, most))

    wanted = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    length = max(BLOCK_WORDS, int(wanted // MOST_BLOCKS) + 1)
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = stage(targets.where("target > 0").select(
        "source", "source_size", "target", number.alias("number"),
        F.greatest(F.lit(1), F.floor(F.col("source_size") / length)).alias("blocks")))
    # One row for each source reaches the driver and every task.
    known = sources.orderBy("number").collect()
    blocks = np.array([r.blocks for r in known], np.int64)
    owed = np.array([r.target / r.source_size * r.blocks for r in known])
    quotas = np.ceil(np.round(owed, 6)).astype(np.int64)
    shards = max(1, int(quotas.sum()) // SHARD_BLOCKS)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                first, count = shard_quotas(quotas, shards, shard, seed)
                number = np.repeat(np.arange(len(count)), count)
                draws = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, a + n) for a, n in zip(first, count))])
                drawn = [permuted(np.arange(a, a + n) % size, int(size), seed + k)
                         for k, (a, n, size) in enumerate(zip(first, count, blocks))]
                # Of its last block a source gives only what is still owed.
                part = np.minimum(1, owed[number] - draws)
                places = np.random.default_rng([seed, shard]).permutation(len(number))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(number), shard)), pa.array(places), pa.array(number), pa.array(part),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *drawn]))],
                    ["shard", "at", "number", "part", "block"])

    # Stored, so that Spark knows how large it is before the join.
    drawn = stage(docs.sparkSession.range(0, shards, 1, min(shards, 10_000)).mapInArrow(
        draw, "shard long, at long, number long, part double, block long"))
    order = Window.partitionBy("shard").orderBy("at", "first")
    left = F.round(F.col("part") * F.col("length")).cast("long") - F.col("first")
    mix = stage(drawn.join(document_blocks(rows, sources), ["number", "block"])
                .withColumn("words", F.least("words", left)).where("words > 0")
                .select("shard", (F.row_number().over(order) - 1).alias("place"), "row", "start", "words"))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    found = rows.join(F.broadcast(targets), rows.source.eqNullSafe(targets.source)).select(
        "doc_id", rows.source, "size", "source_size", "target", "row")
    return found.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0))), mix


def document_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Cut documents at the bounds of their source's blocks.

    A source's documents stand in the order of their codes. Slices of that order are
    summed on their own, so that a source with most of the documents is no single task.
    Returns number and block, the block's length, where in it the part begins (first),
    and the part of the document: row, start and words.
    """
    rows = rows.where("size > 0").join(F.broadcast(sources), rows.source.eqNullSafe(sources.source)).select(
        "number", "blocks", "source_size", "row", "size", "code",
        F.pmod(F.shiftright("code", 40), F.lit(SLICES)).alias("slice"))
    totals = rows.groupBy("number", "slice").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("number", "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("number", "slice").orderBy("code", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        bases, ["number", "slice"]).withColumn("before", F.col("base") + F.col("within"))

    # The first blocks have one word more than the others where the words don't divide evenly.
    placed = placed.withColumn("short", F.expr("source_size div blocks")).withColumn("longer", F.expr("source_size % blocks"))
    block = "if({0} < longer * (short + 1), {0} div (short + 1), longer + ({0} - longer * (short + 1)) div short)".format
    cut = placed.withColumn("block", F.explode(F.sequence(
        F.expr(block("before")), F.expr(block("(before + size - 1)")))))
    begin = F.col("block") * F.col("short") + F.least("block", "longer")
    length = F.col("short") + F.when(F.col("block") < F.col("longer"), 1).otherwise(0)
    start = F.greatest(F.lit(0), begin - F.col("before"))
    end = F.least("size", begin + length - F.col("before"))
    return cut.select("number", "block", length.alias("length"), (F.col("before") + start - begin).alias("first"),
                      "row", start.alias("start"), (end - start).alias("words"))
