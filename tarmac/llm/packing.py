"""Packing token sequences: every window is filled by a few whole pieces, or by cutting."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import running_total, stage_rows
from tarmac.llm.tokens import text_encoder

#: Lengths are counted in steps of so many ids: the most that a piece leaves unused.
GRAIN = 8
STEPS = 20_000


def combinations(steps: int) -> np.ndarray:
    """All ways to fill a window of ``steps`` with one to three lengths; 0 pads a row."""
    found = [(steps, 0, 0)]
    found += [(a, steps - a, 0) for a in range((steps + 1) // 2, steps)]
    found += [(a, b, steps - a - b) for a in range(1, steps)
              for b in range((steps - a + 1) // 2, min(a, steps - a - 1) + 1)]
    return np.array(found)


def repeat_counts(histogram: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram.

    Each step moves the one count that lowers the squared gap most, never below
    zero, so few patterns get a count.
    """
    gap = histogram.astype(float)
    gap[0] = 0
    used = (patterns > 0).astype(float)
    # A length that occurs twice or three times in a pattern weighs more.
    norm = np.array([(np.unique(p[p > 0], return_counts=True)[1] ** 2).sum() for p in patterns])
    counts = np.zeros(len(patterns))
    for _ in range(STEPS):
        move = np.maximum((gap[patterns] * used).sum(1) / norm, -counts)
        best = int(np.argmax(move * move * norm))
        if abs(move[best]) < 0.5:
            break
        counts[best] += move[best]
        np.subtract.at(gap, patterns[best][patterns[best] > 0], move[best])
    return counts


def plan_windows(histogram: np.ndarray, steps: int) -> list[tuple[int, list[int]]]:
    """Whole repeats of patterns that the histogram can serve: (repeats, lengths)."""
    patterns = combinations(steps)
    counts = repeat_counts(histogram, patterns)
    left, plan = histogram.astype(int).copy(), []
    for k in np.argsort(-counts, kind="stable"):
        lengths, need = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        repeats = int(min(round(counts[k]), (left[lengths] // need).min()))
        if counts[k] < 0.5:
            break
        if repeats > 0:
            left[lengths] -= repeats * need
            plan.append((repeats, [int(x) for x in patterns[k] if x]))
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` ids.

    A document of ``window`` ids or more first fills whole sequences. What is
    left of each document is one piece: non-negative least squares chooses how
    often to use each combination of up to three lengths that fills a window.
    Pieces that no combination takes are laid end to end and cut where a
    sequence is full. So only combinations leave a few ids unused (under
    ``GRAIN`` a piece), and the last sequence.

    ``docs`` has doc_id and text; ``end_id`` follows each text, so a null or empty
    text is one id. Returns for each piece doc_id, doc_tokens, start, length,
    sequence_id, offset and ids (little-endian unsigned 32-bit integers).
    """
    from tokenizers import Tokenizer

    wide = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) > 1 << 16
    kind = "<u4" if wide else "<u2"
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(t.as_py()) + end, "<u4") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(i) for i in ids], pa.int64()),
                pa.array([i.astype(kind).tobytes() for i in ids], pa.binary())],
                ["doc_id", "doc_tokens", "ids"])

    tokens = stage_rows(docs.select(F.col("doc_id").cast("long"), "text")
                        .mapInArrow(encode, "doc_id long, doc_tokens long, ids binary"))
    placed = place_pieces(tokens.select("row", "doc_tokens"), window)
    pieces = placed.groupBy("row").agg(F.collect_list(
        F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, ids, parts in zip(batch["doc_id"].to_pylist(), batch["ids"], batch["pieces"]):
                ids = np.frombuffer(ids.as_py(), kind)
                for p in parts.as_py():
                    own = ids[p["start"]:p["start"] + p["length"]].astype("<u4").tobytes()
                    found.append({"doc_id": doc, "doc_tokens": len(ids), **p, "ids": own})
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([(n, pa.int64()) for n in (
        "doc_id", "doc_tokens", "start", "length", "sequence_id", "offset")] + [("ids", pa.binary())])
    return tokens.select("row", "doc_id", "ids").join(pieces, "row").select(
        "doc_id", "ids", "pieces").mapInArrow(cut, ", ".join(
            f"{f.name} {'binary' if f.name == 'ids' else 'long'}" for f in schema))


def place_pieces(lengths: DataFrame, window: int) -> DataFrame:
    """Cut documents of ``doc_tokens`` ids and give each piece a sequence and an offset.

    ``lengths`` is a staged table of row and doc_tokens. Only the histogram of
    piece lengths, at most ``window / GRAIN`` rows, reaches the driver.
    """
    spark, steps = lengths.sparkSession, window // GRAIN
    full = F.floor(F.col("doc_tokens") / window)
    whole = running_total(lengths.select("row", full.alias("windows")).where("windows > 0"), "windows")
    whole = whole.select("row", "before", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("k"))
    whole = whole.select("row", (F.col("k") * window).alias("start"), F.lit(window).cast("long").alias("length"),
                         (F.col("before") + F.col("k")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    tails = lengths.select(
        "row", (full * window).alias("start"), (F.col("doc_tokens") - full * window).alias("length"),
        F.lit(1).alias("one")).where("length > 0").withColumn("steps", F.ceil(F.col("length") / GRAIN))
    counts = {r.steps: r.n for r in tails.groupBy("steps").agg(F.count("*").alias("n")).collect()}
    histogram = np.zeros(steps + 1, int)
    for length, n in counts.items():
        histogram[length] = n

    taken, runs = np.zeros(steps + 1, int), []
    next_sequence = lengths.agg(F.coalesce(F.sum(full), F.lit(0))).first()[0]
    for repeats, parts in plan_windows(histogram, steps):
        for place, length in enumerate(parts):
            runs.append((length, int(taken[length]), int(taken[length]) + repeats, next_sequence, place))
            taken[length] += repeats
        next_sequence += repeats
    runs = spark.createDataFrame(runs, "steps long, first long, last long, sequence long, place int")
    used = spark.createDataFrame([(k, int(n)) for k, n in enumerate(taken)], "steps long, used long")

    ranked = running_total(tails, "one", "steps").withColumnRenamed("before", "nth")
    ranked = ranked.join(F.broadcast(used), "steps")
    run = (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("last"))
    fitted = ranked.where("nth < used").join(F.broadcast(runs), "steps").where(run)
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    fitted = fitted.withColumn("sequence_id", F.col("sequence") + F.col("nth") - F.col("first")).select(
        "row", "start", "length", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))

    rest = running_total(ranked.where("nth >= used").select("row", "start", "length"), "length")
    room = F.least("length", window - F.pmod("before", F.lit(window)))
    halves = rest.select("row", F.explode(F.array(
        F.struct("start", room.alias("length"), F.col("before").alias("at")),
        F.struct((F.col("start") + room).alias("start"), (F.col("length") - room).alias("length"),
                 (F.col("before") + room).alias("at")))).alias("p")).where("p.length > 0")
    cut = halves.select("row", "p.start", "p.length",
                        (F.floor(F.col("p.at") / window) + next_sequence).alias("sequence_id"),
                        F.pmod("p.at", F.lit(window)).alias("offset"))
    return whole.unionByName(fitted).unionByName(cut)
