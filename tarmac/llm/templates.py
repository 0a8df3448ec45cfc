"""Finding benchmark questions in documents, also with other numbers, names or units.

Words become a template: numbers, names and units turn into typed placeholders.
Runs of words with equal templates are candidates. A question counts as found if
its names and units mostly stand for the same words, or if most of it is verbatim.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tarmac.llm.storage import stage

#: Words in a window, and how many of them must not be placeholders.
WINDOW, LEAST_PLAIN = 8, 4
#: Share of a question's windows that a document must hold.
LEAST_SHARE = 0.3
#: The filter that documents are first tested with has ``1 << FILTER_BITS`` places.
FILTER_BITS = 22
KEPT_WORDS = 500_000

NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*(st|nd|rd|th|%)?")
UNITS = frozenset("""mm cm km kg mg ml inch inches foot feet yard yards mile miles metre metres meter meters
    gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters second seconds minute
    minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents
    percent degree degrees""".split())
EDGES = "\"'`.,;:!?()[]{}<>*#&%|…“”‘’«»-–—"


def template(word: str) -> tuple[str, bool]:
    """A word's template, and whether it is a placeholder."""
    bare = word.strip(EDGES)
    if NUMBER.fullmatch(bare):
        return "<number>", True
    if bare.lower() in UNITS:
        return "<unit>", True
    if bare[:1].isupper():
        return "<name>", True
    return bare, False


class TemplateCodes(dict):
    """The 64-bit code of each word's template; the lowest bit tells a plain word."""

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        name, slot = template(word)
        code = self[word] = xxhash.xxh3_64_intdigest(name.encode("utf-8", "replace")) & ~1 | (not slot)
        return code


class WordCodes(dict):
    """The 64-bit code of each word itself, whatever its case and the signs around it."""

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word.strip(EDGES).lower().encode("utf-8", "replace"))
        return code


def window_codes(words: list[str], codes: dict[str, int], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The code of each window of ``size`` words, and whether it has enough plain words."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    each = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    plain = np.concatenate(([0], np.cumsum(each & np.uint64(1), dtype=np.int64)))
    found = np.zeros(count, np.uint64)
    for k in range(size):
        found = found * np.uint64(0x9E3779B97F4A7C15) + each[k:k + count]
        found ^= found >> np.uint64(29)
    return found, plain[size:] - plain[:-size] >= LEAST_PLAIN


def template_windows(texts: DataFrame, name: str, seen: np.ndarray | None = None) -> DataFrame:
    """Windows of each text: its id, position ``at``, code and the placeholders' words, with null for plain words.

    With ``seen``, a table of flags by code, only windows whose flag is set.
    """
    shift = np.uint64(64 - FILTER_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = TemplateCodes()
        for batch in batches:
            for key, text in zip(batch[name].to_pylist(), batch["text"]):
                words = (text.as_py() or "").split()
                found, enough = window_codes(words, codes)
                if seen is not None:
                    enough &= seen[found >> shift]
                places = np.flatnonzero(enough)
                if len(places):
                    slots = [[w.strip(EDGES).lower() if template(w)[1] else None for w in words[k:k + WINDOW]]
                             for k in places]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([key] * len(places), pa.int64()), pa.array(places, pa.int64()),
                        pa.array(found[places].view(np.int64)), pa.array(slots, pa.list_(pa.string()))],
                        [name, "at", "code", "slots"])

    return texts.select(F.col(name).cast("long"), "text").mapInArrow(
        run, f"{name} long, at long, code long, slots array<string>")


def code_filter(windows: DataFrame) -> np.ndarray:
    """Flags of the codes that occur, gathered as at most ``2 ** FILTER_BITS / 32`` numbers."""
    place = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    words = windows.groupBy(F.shiftright(place, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - FILTER_BITS}) & 31 as int))")).alias("bits"))
    flags = np.zeros((1 << FILTER_BITS) // 32, "<u4")
    for word, bits in words.collect():
        flags[word] = bits
    return np.unpackbits(flags.view(np.uint8), bitorder="little").astype(bool)


def find_whole_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Documents that hold, word for word, an item without a window of its own; None if there is no such item.

    These items are short or consist mostly of numbers, names and units.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, own = TemplateCodes(), WordCodes()
        for batch in batches:
            found = []
            for key, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = (text or "").split()
                if words and not window_codes(words, codes)[1].any():
                    code = window_codes(words, own, len(words))[0].view(np.int64)[0]
                    found.append({"item_id": key, "size": len(words), "code": int(code)})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                ("item_id", pa.int64()), ("size", pa.int64()), ("code", pa.int64())]))

    items = stage(benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        whole, "item_id long, size long, code long"))
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    if not sizes:
        return None
    seen, shift = code_filter(items), np.uint64(64 - FILTER_BITS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WordCodes()
        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or "").split()
                for size in sizes:
                    found = np.unique(window_codes(words, own, size)[0])
                    found = found[seen[found >> shift]]
                    if len(found):
                        yield pa.RecordBatch.from_arrays([
                            pa.array([key] * len(found), pa.int64()), pa.array([size] * len(found), pa.int64()),
                            pa.array(found.view(np.int64))], ["doc_id", "size", "code"])

    held = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, size long, code long")
    return held.join(items, ["size", "code"]).select("doc_id", "item_id").distinct()


def same_question(windows: list[Row]) -> bool:
    """Whether a passage asks an item's question, from its windows with the words in the placeholders of both.

    Each name or unit of the item must stand for one word at more than half of its
    places. Numbers may change freely, as equal ones can count different things.
    A passage that is verbatim in most placeholders or windows is found in any case.
    """
    places = {(w["item_at"] + k, s["item"], s["doc"])
              for w in windows for k, s in enumerate(w["slots"]) if s["item"] is not None}
    words: defaultdict = defaultdict(Counter)
    for _, item, doc in places:
        if not NUMBER.fullmatch(item):
            words[item][doc] += 1
    return (all(2 * max(found.values()) > found.total() for found in words.values())
            or 2 * sum(item == doc for _, item, doc in places) > len(places)
            or 2 * sum(all(s["item"] == s["doc"] for s in w["slots"]) for w in windows) > len(windows))


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold: one row for each doc_id and item_id.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A document holds
    an item if it has at least ``LEAST_SHARE`` of the item's windows, counting
    only passages that ask the ``same_question``. ``reworded`` tells that some
    numbers, names or units differ.
    An item without a window, such as a short one, counts as one window that must
    be verbatim. Null and empty texts match nothing. Rows with the same doc_id count as one document.
    """
    items = stage(template_windows(benchmark, "item_id"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("item_windows"))
    found = template_windows(docs, "doc_id", code_filter(items))
    item = items.select("item_id", "code", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    pairs = found.join(item, "code").select(
        "doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
        F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc")).alias("slots"))
    # A passage is a run of windows at one distance; its size is bounded by the item's.
    passages = pairs.groupBy("doc_id", "item_id", "shift").agg(
        F.collect_set(F.struct("item_at", "slots")).alias("windows"))
    slots = F.flatten("windows.slots")
    held = passages.where(F.udf(same_question, "boolean", useArrow=False)("windows")).groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("windows.item_at")))).alias("windows"),
        F.min(F.exists(slots, lambda s: ~s["item"].eqNullSafe(s["doc"]))).alias("reworded"))
    result = held.join(sizes, "item_id").where(F.col("windows") >= LEAST_SHARE * F.col("item_windows")).select(
        "doc_id", "item_id", "windows", "item_windows", "reworded")
    if (whole := find_whole_items(docs, benchmark)) is None:
        return result
    return result.union(whole.select("doc_id", "item_id", F.lit(1), F.lit(1).cast("long"), F.lit(False)))
