"""Ranked search of documents by terms, with impact lists and best positions.

Queries go through in blocks. For each, an index stores how often every document
holds the terms in use. Each task then builds impact lists for blocks of its own
documents and reads them only as far as the best scores need.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import running_total, stage, stage_rows

#: Terms are runs of ASCII letters, digits and all other than ASCII characters; only A-Z lose their case.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SECTION_BYTES = 1 << 20
#: Queries that are answered in one pass over the index.
QUERY_BLOCK = 500
#: A block of documents has at most so many places for the position of a document in a term's list.
BLOCK_PLACES = 1 << 25
FIRST_READ = 64
NO_ID = np.iinfo(np.int64).max


def term_sections(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a bounded part of a long text at a time."""
    plain, start = (text or "").encode("utf-8", "replace").translate(PLAIN), 0
    while start < len(plain):
        end = plain.find(b" ", start + SECTION_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def search(docs: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` highest-scoring documents for each query, ranked from 1.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are
    ignored. A term that few documents hold weighs more, and one that fills much of
    a short document too. Returns item_id, rank, doc_id and score. Equal scores go
    by doc_id, documents without an id last. A null or empty text has no terms: such
    a document is never found, such a query finds nothing. Repeated rows of ``docs``
    are ranked each, repeated queries are answered each.
    """
    asked = stage_rows(queries.select("item_id", "text", F.lit(1).alias("one")))
    asked = stage(running_total(asked, "one").withColumn("block", F.floor(F.col("before") / QUERY_BLOCK)))
    result = docs.sparkSession.createDataFrame([], "row long, doc_id long, score long, rank int")
    for block in range((asked.agg(F.max("block")).first()[0] or 0) + 1):
        result = result.unionByName(search_block(docs, asked.where(F.col("block") == block), best))
    return asked.select("row", "item_id").join(result, "row").select("item_id", "rank", "doc_id", "score")


def search_block(docs: DataFrame, queries: DataFrame, best: int) -> DataFrame:
    """``search`` for at most ``QUERY_BLOCK`` queries; ``row`` names the query."""
    wanted = [(r.row, Counter(t for part in term_sections(r.text) for t in part)) for r in queries.collect()]
    terms = {t: k for k, t in enumerate(sorted({t for _, held in wanted for t in held}))}
    rows = np.array([row for row, _ in wanted], np.int64)
    wanted = [(np.array([terms[t] for t in held], np.int64), np.array([*held.values()], np.int64)) for _, held in wanted]

    index = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index_texts(terms), "doc_id long, length long, terms binary, counts binary").where("length > 0"))
    documents, words = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for term, n in index.mapInArrow(holders(len(terms)), "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for ids, lengths, docs_at, held_terms, counts in document_blocks(batches, max(1, BLOCK_PLACES // max(1, len(terms)))):
            share = 25 + 75 * lengths * documents // words
            gains = 1_000_000_000 * counts // (1000 * counts + 8 * share[docs_at])
            lists = ImpactLists(ids, docs_at, held_terms, weights[held_terms] * gains, len(terms))
            leaders = [lists.best(*asked, best, *kept) for asked, kept in zip(wanted, leaders)]
        sizes = [len(scores) for scores, _ in leaders]
        ids = np.concatenate([np.zeros(0, np.int64), *(ids for _, ids in leaders)])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(rows, sizes)), pa.array(ids, mask=ids == NO_ID),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(scores for scores, _ in leaders)]))],
            ["row", "doc_id", "score"])

    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (index.where("octet_length(terms) > 0").mapInArrow(rank, "row long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))


def index_texts(terms: dict[bytes, int]):
    """For each text its number of terms and which of ``terms`` it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch["text"]:
                length, found = 0, Counter()
                for part in term_sections(text.as_py()):
                    length += len(part)
                    found.update(filter(terms.__contains__, part))
                lengths.append(length)
                held.append(np.fromiter(map(terms.get, found), np.int32, len(found)).tobytes())
                counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(held, pa.binary()),
                pa.array(counts, pa.binary())], ["doc_id", "length", "terms", "counts"])

    return run


def joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def holders(terms: int):
    """How many documents of a task hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(joined(batch["terms"]), minlength=terms)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(held[found])], ["term", "n"])

    return run


def document_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of up to ``size`` documents: ids and lengths, then for each entry its document, term and count."""
    def block(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        table = pa.Table.from_batches(parts).combine_chunks()
        sizes = np.array([len(t) // 4 for t in table["terms"].to_pylist()], np.int64)
        return (table["doc_id"].fill_null(NO_ID).to_numpy(), table["length"].to_numpy(),
                np.repeat(np.arange(len(sizes)), sizes), joined(table["terms"]).astype(np.int64),
                joined(table["counts"]).astype(np.int64))

    waiting, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - count)
            batch = batch.slice(part.num_rows)
            waiting.append(part)
            count += part.num_rows
            if count == size:
                yield block(waiting)
                waiting, count = [], 0
    if waiting:
        yield block(waiting)


class ImpactLists:
    """For each term the documents of a block that hold it, greatest impact first."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, count: int):
        order = np.lexsort((ids[docs], -impacts, terms))
        self.ids, self.docs, terms = ids, docs[order], terms[order]
        self.starts = np.searchsorted(terms, np.arange(count + 1))
        # The last entry stands for documents that aren't in a list.
        self.impacts = np.append(impacts[order], 0)
        self.place = np.full((count, len(ids)), len(order), np.int32)
        self.place[terms, self.docs] = np.arange(len(order))

    def best(self, terms: np.ndarray, repeats: np.ndarray, count: int,
             scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best of these documents and of those given, as scores and ids.

        Each round reads further down the lists and looks up every new document in all
        of them. A list's best position ends its unbroken run of documents seen so far,
        by reading or by lookup. No unseen document scores more than the impacts at the
        best positions together. Reading stops once that is strictly below the score of
        the last of the best, for an equal score with a smaller id would still count.
        """
        starts, ends = self.starts[terms], self.starts[terms + 1]
        seen = np.zeros(len(self.ids), bool)
        read, step, at = starts, FIRST_READ, starts.copy()
        while True:
            until = np.minimum(read + step, ends)
            new = np.unique(np.concatenate([self.docs[a:b] for a, b in zip(read, until)] or [np.zeros(0, np.int64)]))
            new = new[~seen[new]]
            seen[new] = True
            found = repeats @ self.impacts[self.place[terms[:, None], new]]
            scores, ids = np.concatenate((scores, found)), np.concatenate((ids, self.ids[new]))
            if len(scores) > count:
                order = np.lexsort((ids, -scores))[:count]
                scores, ids = scores[order], ids[order]
            read, step = until, step * 2
            if (read == ends).all():
                break
            for k, end in enumerate(ends):
                unseen = ~seen[self.docs[at[k]:end]]
                at[k] = at[k] + unseen.argmax() if unseen.any() else end
            most = repeats @ np.where(at < ends, self.impacts[np.maximum(at - 1, starts)], 0)
            if len(scores) == count and most < scores[-1]:
                break
        some = scores > 0
        return scores[some], ids[some]
