"""A tree of the openings that conversations share, with totals for each branch.

Every distinct opening is a node. What one conversation alone goes on with needs no
counting; shared nodes are totalled in flat arrays, one shard of whole branches at
a time, and the few branches with very many conversations last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.near_duplicates import mixed
from tarmac.llm.storage import stage
from tarmac.operators.joins import broadcast_if_small

#: Nodes with more conversations are totalled after all others.
BRANCH_CONVERSATIONS = 10_000
SHARD_NODES = 1_000_000
KEY, PARENT = ["a", "b"], ["parent_a", "parent_b"]


def places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each code falls among ``size`` places of a level."""
    code = mixed(a.view(np.uint64) + mixed(b.view(np.uint64) + np.uint64(level)))
    return (code % np.uint64(size)).astype(np.int64)


class NodeTable:
    """A minimal perfect hash table of distinct 128-bit codes, given as two arrays.

    On each level the codes that meet no other take the next free slots, and the
    rest go on. A slot keeps its code, so a code that isn't in the table is told.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels, self.a, self.b = [], np.empty_like(a), np.empty_like(b)
        filled, left = 0, np.arange(len(a))
        while len(left):
            place = places(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, filled + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            found = slots[place]
            self.a[found[found >= 0]], self.b[found[found >= 0]] = a[left[found >= 0]], b[left[found >= 0]]
            filled, left = filled + int(alone.sum()), left[found < 0]

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each code, -1 for one that isn't in the table."""
        found, open_codes = np.full(len(a), -1), np.arange(len(a))
        for level, slots in enumerate(self.levels):
            found[open_codes] = slots[places(a[open_codes], b[open_codes], level, len(slots))]
            open_codes = open_codes[found[open_codes] < 0]
        held = found >= 0
        held[held] = (self.a[found[held]] == a[held]) & (self.b[found[held]] == b[held])
        return np.where(held, found, -1)


def total_branches(nodes: pa.Table) -> pa.Table:
    """Add up leaves and saved from the deepest nodes to the top ones.

    ``nodes`` has the codes of each node and its parent, depth, and what lies below
    it outside the table (leaves, saved, with its own savings). A node without
    anything below is a leaf.
    """
    a, b, parent_a, parent_b, depth, leaves, saved = (nodes[c].to_numpy() for c in (*KEY, *PARENT, "depth", "leaves", "saved"))
    table = NodeTable(a, b)
    slot, above = table.slots(a, b), table.slots(parent_a, parent_b)
    leaf_count, saving, up = (np.empty(len(a), np.int64) for _ in range(3))
    leaf_count[slot], saving[slot], up[slot] = leaves, saved, above
    order = slot[np.argsort(-depth, kind="stable")]
    ends = np.flatnonzero(np.diff(np.sort(-depth))) + 1
    for level in np.split(order, ends):
        leaf_count[level] = np.maximum(leaf_count[level], 1)
        inner = level[up[level] >= 0]
        np.add.at(leaf_count, up[inner], leaf_count[inner])
        np.add.at(saving, up[inner], saving[inner])
    return pa.table({"a": a, "b": b, "leaves": leaf_count[slot], "saved": saving[slot]})


def totals(nodes: DataFrame) -> DataFrame:
    """``total_branches`` of each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield from total_branches(pa.Table.from_batches(held)).to_batches()

    return nodes.select(*KEY, *PARENT, "depth", "leaves", "saved").mapInArrow(
        run, "a long, b long, leaves long, saved long")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct openings of the conversations, one row each.

    ``turns`` has conv_id, turn, role and text, ordered by turn, null first; equal
    turns have a fixed order. ``conversations`` adds those without turns. Null roles
    and texts count as empty, rows without conv_id are left out, other columns are
    ignored. The root is the opening of no turns; no conversations give no rows.

    Returns conv_id (the smallest conversation that starts so), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (openings at and below this one that
    nobody continues), saved_tokens (characters of last turns, at and below this one,
    that need no second reading when conversations share them) and ends_sha256 (hash
    of the comma-joined ids, ascending, of the conversations that end here).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    spoken = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("spoken"), "turn", F.length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = known.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()

    order = Window.partitionBy("conv_id").orderBy("spoken", F.asc_nulls_first("turn"), "a", "b")
    steps = spoken.unionByName(roots.withColumn("spoken", F.lit(0)), allowMissingColumns=True).withColumn(
        "depth", F.row_number().over(order).cast("long") - 1)
    steps = steps.select("conv_id", "depth", F.coalesce("chars", F.lit(0)).alias("chars"),
                         *[F.xxhash64("depth", c).alias(f"step_{c}") for c in KEY])

    # An opening's code joins those of its turns, each with its place, so no text is read again.
    along = Window.partitionBy("conv_id").orderBy("depth")
    paths = stage(steps.select(
        "*", F.lead("depth").over(along).isNull().alias("last"),
        *[F.bit_xor(f"step_{c}").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in KEY]))
    nodes = stage(paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.first("chars").alias("chars"), F.count_if("last").alias("ends"),
        *[F.first(F.col(c).bitwiseXOR(F.col(f"step_{c}"))).alias(p) for c, p in zip(KEY, PARENT)]))

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    alone = F.col("n_leaves").isNull()
    return (nodes.join(total_shared(paths, nodes), KEY, "left").join(end_hashes(paths), KEY, "left")
            .join(parents, PARENT, "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs",
                F.when(alone, 1 - F.col("ends")).otherwise(F.col("n_children")).alias("n_children"),
                F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def total_shared(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """n_children, n_leaves and saved_tokens of the root and of all nodes with several conversations."""
    children = nodes.groupBy(*PARENT).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("leaves")).toDF(*KEY, "n_children", "leaves")
    shared = stage(nodes.where("n_convs > 1 or depth = 0").join(children, KEY, "left").fillna(0, ["n_children", "leaves"])
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))
    crowded = (F.col("n_convs") > BRANCH_CONVERSATIONS) | (F.col("depth") == 0)
    crown, rest = shared.where(crowded), shared.where(~crowded)

    # The first node on a conversation's path that isn't crowded names its branch.
    tops = paths.join(broadcast_if_small(crown.select(*KEY)), KEY, "left_anti").groupBy("conv_id").agg(
        F.min(F.struct("depth", *KEY)).alias("top"))
    shards = rest.count() // SHARD_NODES + nodes.sparkSession.sparkContext.defaultParallelism
    branches = stage(totals(rest.join(tops, "conv_id").repartition(shards, "top")))
    below = rest.select(*KEY, *PARENT).join(branches, KEY).groupBy(*PARENT).agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")).toDF(*KEY, "more_leaves", "more_saved")
    crown = crown.join(below, KEY, "left").fillna(0, ["more_leaves", "more_saved"]).withColumns({
        "leaves": F.col("leaves") + F.col("more_leaves"), "saved": F.col("saved") + F.col("more_saved")})
    found = branches.unionByName(totals(crown.coalesce(1))).toDF(*KEY, "n_leaves", "saved_tokens")
    return shared.select(*KEY, "n_children").join(found, KEY)


def end_hashes(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the hash of their ids.

    Sorted ranges of ids become long texts first. So the task that hashes a node where
    most conversations end reads a few texts one by one.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        for batch in batches:
            a, b, ids = (batch[c].to_numpy() for c in (*KEY, "conv_id"))
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[:len(a)]
            texts = [",".join(map(str, group.tolist())) for group in np.split(ids, starts[1:])][:len(starts)]
            yield pa.RecordBatch.from_arrays([
                pa.array(a[starts]), pa.array(b[starts]), pa.array(part + np.arange(len(starts))), pa.array(texts, pa.string())],
                [*KEY, "part", "ids"])
            part += len(starts)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in (*KEY, "ids"))):
                if (a, b) == now:
                    state.update(b"," + ids.encode())
                    continue
                if now:
                    found.append((*now, state.hexdigest()))
                now, state = (a, b), hashlib.sha256(ids.encode())
            yield rows(found)
        if now:
            yield rows([(*now, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], kind) for k, kind in enumerate(kinds)],
                                          [*KEY, "ends_sha256"])

    ended = paths.where("last").select(*KEY, "conv_id")
    parts = ended.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInArrow(
        join_ids, "a long, b long, part long, ids string")
    return parts.repartition(*KEY).sortWithinPartitions(*KEY, "part").mapInArrow(
        digest, "a long, b long, ends_sha256 string")
