"""Groups of near-duplicate documents, by shared runs of words.

Documents with equal sets of word runs are one vertex. MinHash signatures in
bands propose pairs of vertices, the signature and then the full sets confirm
them, and alternating star steps join the confirmed links to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.storage import RowFlags, stage, stage_rows, working_tables

#: Two sets with similarity 0.8 share a band in all but one of 14,000 cases.
BANDS, BAND_HASHES = 24, 5
#: A signature keeps 4 bits of each hash function's minimum, 16 to a number.
SIGNATURE = BANDS * BAND_HASHES // 16 + 1
#: After the minima come so many numbers of parity bits, then the size of the set.
PARITY = 16
#: Pairs whose estimated similarity is so far below the wanted one aren't compared in full.
MARGIN = 0.16
BLOCK = 4096

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 32, BANDS * BAND_HASHES, np.uint32)[:, None] | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, BANDS * BAND_HASHES, np.uint32)[:, None]
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ values >> np.uint64(32)) * MIX
    return (values ^ values >> np.uint64(29)) * MIX


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted 64-bit codes of the distinct runs of ``length`` words, in lower case.

    A text with fewer words is one run; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        runs = mixed(runs + codes[k:len(codes) - length + 1 + k])
    return np.unique(runs)


def minima(runs: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    least = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), BLOCK):
        np.minimum(least, (short[start:start + BLOCK] * FACTORS + OFFSETS).min(1), out=least)
    return least


def band_codes(least: np.ndarray) -> np.ndarray:
    """One code for each band of the signature."""
    codes = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_HASHES).T:
        codes = mixed(codes + column)
    return codes.view(np.int64)


def signature(least: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The lowest 4 bits of each minimum, the parity bits and the size of a set, as 64-bit numbers.

    Each run flips one parity bit. Runs that two sets share flip the same bits, so
    the sets differ in at least as many runs as their parity bits do.
    """
    parts = np.zeros((SIGNATURE, 16), np.uint64)
    parts.reshape(-1)[:len(least)] = least & np.uint32(15)
    odd = np.bincount((runs & np.uint64(PARITY * 64 - 1)).astype(np.int64), minlength=PARITY * 64) & 1
    return np.concatenate([
        np.bitwise_or.reduce(parts << np.arange(0, 64, 4, dtype=np.uint64), axis=1).view(np.int64),
        np.packbits(odd.astype(np.uint8)).view(np.int64), [len(runs)]])


def signatures_agree(a: str, b: str, similarity: float) -> Column:
    """Whether two signature columns differ in few enough places for similar sets.

    The minima estimate the similarity. The parity bits bound it, and so part the
    many copies of one text that differ from each other a little too much.
    """
    differ = F.lit(0)
    for k in range(SIGNATURE):
        bits = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        differ = differ + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    odd = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SIGNATURE, SIGNATURE + PARITY)), F.lit(0))
    both = F.col(a)[SIGNATURE + PARITY] + F.col(b)[SIGNATURE + PARITY]
    return ((differ <= (1 - similarity + MARGIN) * 15 / 16 * BANDS * BAND_HASHES)
            & (odd <= both * ((1 - similarity) / (1 + similarity)) + 1e-6))


def fingerprint(docs: DataFrame, length: int) -> DataFrame:
    """Stage ``docs`` as column document, with runs (set size), set, signature, bands and row."""
    schema = T.StructType([
        T.StructField("document", docs.schema), T.StructField("runs", T.LongType()), T.StructField("set", T.BinaryType()),
        *[T.StructField(name, T.ArrayType(T.LongType())) for name in ("signature", "bands")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signatures, bands = [], [], [], []
            for text in batch["document"].field("text"):
                runs = shingles(text.as_py(), length)
                least = minima(runs)
                sizes.append(len(runs))
                sets.append(xxhash.xxh3_128_digest(runs.tobytes()) if len(runs) else None)
                signatures.append(signature(least, runs))
                bands.append(band_codes(least))
            yield pa.RecordBatch.from_arrays([
                batch["document"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                pa.array(signatures, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))], schema.names)

    return stage_rows(docs.select(F.struct(*docs.columns).alias("document")).mapInArrow(run, schema), lasting=True)


def find_groups(docs: DataFrame, length: int = 5, similarity: float = 0.8) -> DataFrame:
    """For each document the one that stands for its group.

    ``docs`` has doc_id and text, and any other columns. Documents are linked if
    their sets of word runs have at least ``similarity`` of their union in common,
    and a group is what links connect. A null text, or one without words, is linked
    with nothing. Repeated rows are documents of their own.

    Returns document (a struct of all columns of ``docs``), runs (the size of its set),
    row, which names the document, and first, a struct (unnamed, doc_id, row): the group's
    smallest doc_id and, for repeated ids, the first of those rows.
    """
    marked, firsts = group_rows(docs, length, similarity)
    return marked.select("row", "document", "runs").join(firsts, "row")


def one_of_each_group(docs: DataFrame, length: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents that stand for their group in ``find_groups``, as they are in ``docs``.

    Tasks look up which rows stay, so the texts aren't shuffled.
    """
    marked, firsts = group_rows(docs, length, similarity)
    stays = RowFlags(firsts.where("row = first.row").select("row"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(stays(batch["row"].to_numpy())))

    rows = marked.select("row", "document")
    return rows.mapInArrow(keep, rows.schema).select("document.*")


def group_rows(docs: DataFrame, length: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The staged documents with their fingerprints, and for each row the first document of its group."""
    with working_tables(docs.sparkSession):
        marked = fingerprint(docs, length)
        sets = marked.where("set is not null").groupBy("set").agg(F.min("row").alias("node"))
        members = stage(marked.select("row", "set").join(sets, "set", "left").select(
            "row", F.coalesce("node", "row").alias("node")))
        links = confirmed_links(marked, members, length, similarity)
        parts = members.join(links.select(F.col("a").alias("node"), "b"), "node", "left").select(
            "row", F.coalesce("b", "node").alias("part"))
        rank = F.struct(F.isnull("document.doc_id").alias("unnamed"), F.col("document.doc_id"), "row")
        parts = stage(marked.select("row", rank.alias("rank")).join(parts, "row"))
        firsts = parts.groupBy("part").agg(F.min("rank").alias("first"))
        return marked, stage(parts.join(firsts, "part").select("row", "first"), lasting=True)


def confirmed_links(marked: DataFrame, members: DataFrame, length: int, similarity: float) -> DataFrame:
    """Each node in a group of several (a) and the smallest node of its group (b)."""
    nodes = members.where("row = node").select("row")
    banded = marked.where("set is not null").select("row", "bands").join(nodes, "row", "left_semi")
    places = banded.select("row", F.explode("bands").alias("band"))
    sizes = places.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(places.join(sizes, "band"))

    # An original shares its bands with most of its copies. Every node is compared with the
    # node of that kind in each of its bands, and with the lowest one: never all with all.
    weights = shared.groupBy("row").agg(F.sum("n").alias("weight"))
    ends = shared.join(weights, "row").groupBy("band").agg(
        F.max(F.struct("weight", "row"))["row"].alias("centre"), F.min("row").alias("low"))
    shared = stage(shared.select("row", "band").join(ends, "band"))
    signatures = marked.select("row", "signature")
    pairs = shared.select(F.col("row").alias("a"), F.explode(F.array("centre", "low")).alias("b")).where("a != b")
    near = similar_pairs(pairs.distinct().join(signatures.toDF("a", "of_a"), "a").join(
        signatures.toDF("b", "of_b"), "b"), marked, length, similarity)
    groups = components(near)

    # What a band holds beside the group of its centre is compared with the rest of the band.
    part = groups.select(F.col("a").alias("row"), F.col("b").alias("part"))
    centre = groups.select(F.col("a").alias("centre"), F.col("b").alias("centre_part"))
    placed = stage(shared.where("row != centre and row != low").join(part, "row", "left").join(
        centre, "centre", "left").select(
            "band", "row", F.coalesce("part", "row").alias("part"),
            F.coalesce("centre_part", "centre").alias("centre_part")))
    mixed_bands = placed.where("part != centre_part").select("band").distinct()
    within = placed.join(mixed_bands, "band").join(signatures, "row").select(
        "band", F.col("row").alias("a"), F.col("signature").alias("of_a"), "part", "centre_part")
    apart = within.where("part != centre_part").select(
        "band", F.col("a").alias("b"), F.col("of_a").alias("of_b"), F.col("part").alias("other_part"))
    rest = within.join(apart, "band").where("part != other_part")
    more = similar_pairs(rest, marked, length, similarity)
    if more.isEmpty():
        return groups
    return components(groups.unionByName(more))


def similar_pairs(pairs: DataFrame, marked: DataFrame, length: int, similarity: float) -> DataFrame:
    """Pairs (a, b) whose signatures (of_a, of_b) agree well enough and whose full sets are similar."""
    candidates = stage(pairs.where(signatures_agree("of_a", "of_b", similarity)).select("a", "b").distinct())
    sets = stage(run_sets(candidates.select("a").union(candidates.select("b")), marked, length))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["of_a"], batch["of_b"]):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = np.concatenate((a, b))
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(common >= similarity * (len(both) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stage(candidates.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
                 .mapInArrow(confirm, "a long, b long"))


def run_sets(rows: DataFrame, marked: DataFrame, length: int) -> DataFrame:
    """The sorted runs of the given rows as bytes."""
    wanted = RowFlags(rows.toDF("row"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch["row"].to_numpy())))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(
                [shingles(t.as_py(), length).tobytes() for t in batch["text"]], pa.binary())], ["row", "runs"])

    return marked.select("row", F.col("document.text").alias("text")).mapInArrow(build, "row long, runs binary")


def components(links: DataFrame) -> DataFrame:
    """Join links (a, b) to stars: each node (a) and the smallest node it reaches (b).

    A large-star step links a node's larger neighbours to the smallest one, a
    small-star step its smaller neighbours. They alternate until nothing changes.
    """
    state, before = links, None
    while True:
        both = state.select("a", "b").union(state.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        state = stage(small.union(low.select("a", "low")).distinct())
        after = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            return state
        before = after
