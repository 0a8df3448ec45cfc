"""Token ids in binary files: each id in the fewest bits that the vocabulary needs.

A file holds blocks of ``BLOCK_IDS`` packed ids, then its index: the ids of its
documents, where each document starts, and where each block starts. A reader
fetches the index, then only the blocks that hold the wanted ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import file_system, new_folder, stage
from tarmac.llm.tokens import text_encoder

MAGIC = b"TOKBITS1"
TRAILER = struct.Struct("<8sIIQQQ")  # magic, bits, ids in a block, documents, ids, index offset
BLOCK_IDS = 1 << 16
LANES = 32
READ_IDS = 1 << 21


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each; 32 ids fill ``bits`` 32-bit words."""
    groups = -(-len(ids) // LANES)
    lanes = np.zeros(groups * LANES, np.uint64)
    lanes[:len(ids)] = ids
    lanes = lanes.reshape(groups, LANES).T.copy()
    words = np.zeros((bits + 1, groups), np.uint64)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 32)
        values = values << np.uint64(shift)
        words[word] |= values & np.uint64(0xFFFFFFFF)
        words[word + 1] |= values >> np.uint64(32)
    return words[:bits].T.astype("<u4").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    words = np.frombuffer(packed, "<u4").reshape(-1, bits).T.astype(np.uint64)
    words = np.vstack([words, np.zeros((1, words.shape[1]), np.uint64)])
    ids = np.empty((LANES, words.shape[1]), "<u4")
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 32)
        both = words[word] | words[word + 1] << np.uint64(32)
        ids[lane] = both >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return ids.T.reshape(-1)[:count]


class TokenWriter:
    """Writes one file, holding no more than a block of ids and the index in memory."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.waiting, self.waiting_ids, self.blocks = [], 0, [0]
        self.documents, self.ends = [], [0]

    def add(self, document: int | None, ids: np.ndarray) -> None:
        """Append a document's ids."""
        self.documents.append(document)
        self.ends.append(self.ends[-1] + len(ids))
        self.waiting.append(ids)
        self.waiting_ids += len(ids)
        if self.waiting_ids >= BLOCK_IDS:
            self._flush(self.waiting_ids // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        for start in range(0, count, BLOCK_IDS):
            packed = pack_ids(ids[start:min(start + BLOCK_IDS, count)], self.bits)
            self.stream.write(packed)
            self.blocks.append(self.blocks[-1] + len(packed))
        self.waiting, self.waiting_ids = [ids[count:]], len(ids) - count

    def close(self) -> None:
        """Write what is left, then the index."""
        self._flush(self.waiting_ids)
        known = np.array([d is not None for d in self.documents], "u1")
        named = np.array([d or 0 for d in self.documents], "<i8")
        for part in (named, known, np.array(self.ends, "<u8"), np.array(self.blocks, "<u8")):
            self.stream.write(part.tobytes())
        self.stream.write(TRAILER.pack(MAGIC, self.bits, BLOCK_IDS, len(self.documents),
                                       self.ends[-1], self.blocks[-1]))
        self.stream.close()


class TokenReader:
    """Random access to the ids of a file by document or position."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        magic, self.bits, self.block, count, self.total, index = TRAILER.unpack(
            file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        data = file.read_at(size - TRAILER.size - index, index)
        self.documents = np.frombuffer(data, "<i8", count)
        self.known = np.frombuffer(data, "u1", count, 8 * count)
        self.ends = np.frombuffer(data, "<u8", count + 1, 9 * count).astype(np.int64)
        self.blocks = np.frombuffer(data, "<u8", -1, 17 * count + 8).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, counted over the whole file."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block + 1
        data = self.file.read_at(int(self.blocks[last] - self.blocks[first]),
                                 int(self.blocks[first]))
        count = min(last * self.block, self.total) - first * self.block
        return unpack_ids(data, self.bits, count)[start - first * self.block:
                                                  stop - first * self.block]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts in ascending ``doc_id`` order into files; return their list.

    Each partition of the ordered table becomes one file. The list (path, part,
    n_docs, n_ids) is a stored table: a file of a lost or repeated task that isn't
    in it doesn't count. A null text has no ids but the end id; null ids come
    first; repeated ids each keep their own entry.
    """
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    bits = max(1, (size - 1).bit_length())
    folder = new_folder(docs.sparkSession)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path = text_encoder(tokenizer), None, ""
        for batch in batches:
            if writer is None:
                files, root = file_system(folder)
                files.create_dir(root, recursive=True)
                path = f"{root}/{uuid.uuid4().hex}.tokens"
                writer = TokenWriter(files.open_output_stream(path), bits)
            for document, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                writer.add(document, np.frombuffer(encoder.encode(text.as_py()) + end, "<u4"))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{path.rpartition('/')[2]}"],
                "part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                "n_docs": pa.array([len(writer.documents)], pa.int64()),
                "n_ids": pa.array([writer.ends[-1]], pa.int64())})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stage(ordered.mapInArrow(write, "path string, part long, n_docs long, n_ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document: doc_id, start (ids before it in all files) and ids.

    ``ids`` are little-endian unsigned 32-bit integers. The list of files has one
    row for each, so the running count of ids over it is small.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first"].to_pylist()):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    reader = TokenReader(file)
                    yield from _documents(reader, first)

    return (placed.repartition(max(1, files.count())).select("path", "first")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def _documents(reader: TokenReader, first: int) -> Iterator[pa.RecordBatch]:
    """Batches of whole documents with about ``READ_IDS`` ids each."""
    at = 0
    while at < len(reader.documents):
        to = max(at + 1, int(np.searchsorted(reader.ends, reader.ends[at] + READ_IDS, "right")) - 1)
        ids = reader.ids(int(reader.ends[at]), int(reader.ends[to]))
        cuts = reader.ends[at:to + 1] - reader.ends[at]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(reader.documents[at:to], pa.int64(), mask=reader.known[at:to] == 0),
            "start": pa.array(first + reader.ends[at:to], pa.int64()),
            "ids": pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})
        at = to
