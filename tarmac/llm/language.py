"""Language of a text, by which languages' filters hold its character n-grams.

One table of bit masks serves 64 languages: bit ``k`` of an entry belongs to the
Bloom filter of language ``k``. Further languages have further tables. Looking up an n-gram at a few places and joining
the masks with AND gives all languages that hold it at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stage
from tarmac.operators.joins import broadcast_if_small

#: Learning reads about so many documents, dealt by a hash of their ids.
SAMPLE_DOCUMENTS = 20_000
#: N-grams kept for each language, the most frequent first.
MOST_NGRAMS = 60_000
TABLE_BITS = 20
FACTORS = tuple(np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
UNKNOWN = "und"
#: A text in a language that was learned has at least this share of its n-grams in that language's filter.
#: Held-out documents had 0.65 or more, almost all in languages left out of learning less than 0.5.
LEAST_KNOWN = 0.5


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Codes of all runs of four characters in lower case, other signs as one space.

    Empty if the text has no letter.
    """
    points = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = letters()[points]
    if not letter.any():
        return np.zeros(0, np.uint64)
    points = np.where(letter, points, 32)
    keep = letter | np.concatenate(([True], letter[:-1]))
    keep[1] = True
    points = points[keep].astype(np.uint64)
    found = points[:-3]
    for k in range(1, 4):
        found = found * np.uint64(0x100000001B3) + points[k:len(points) - 3 + k]
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order of their bits, a table of masks for each 64 of them, and each filter's false positives."""

    languages: list[str]
    tables: np.ndarray
    errors: np.ndarray

    def places(self, codes: np.ndarray) -> list[np.ndarray]:
        """Where the tables hold the codes."""
        return [codes * f >> np.uint64(64 - TABLE_BITS) for f in FACTORS]

    def predict(self, text: str | None, least_known: float = 0.0) -> tuple[str, float]:
        """The language whose filter holds most n-grams, and its share among all languages.

        Counts are corrected for the false positives expected of each filter. If that
        filter holds less than ``least_known`` of the n-grams, the language is unknown.
        """
        codes = ngrams(text or "")
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        places = self.places(codes)
        masks = [np.bitwise_and.reduce([table[p] for p in places]) for table in self.tables]
        counts = np.array([np.count_nonzero(masks[k // 64] & np.uint64(1 << k % 64)) for k in range(len(self.languages))])
        counts = np.maximum((counts - len(codes) * self.errors) / (1 - self.errors), 0)
        best = int(np.argmax(counts))
        if counts[best] < least_known * len(codes):
            return UNKNOWN, 0.0
        return self.languages[best], float(counts[best] / total) if (total := counts.sum()) else 0.0


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fill the filters from documents with doc_id, text and lang; nulls teach nothing.

    A language holds an n-gram that is at least half as frequent in it as in any
    other language. The most common languages come first.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = stage(known.groupBy("lang").agg(F.count("*").alias("size")))
    total, languages = sizes.agg(F.sum("size"), F.count("*")).first()
    # Each language gets its part of the sample, so that rare ones are learned from large tables too.
    share = F.greatest(F.lit(SAMPLE_DOCUMENTS / (total or 1)), F.lit(SAMPLE_DOCUMENTS / max(1, languages)) / F.col("size"))
    sample = known.join(broadcast_if_small(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.to_pandas()
            for lang, group in texts.groupby("lang"):
                codes, n = np.unique(np.concatenate([ngrams(t) for t in group["text"]]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)),
                     pa.array(n, pa.int64())], ["lang", "code", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
    counts = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).where("n > 1")
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    own = counts.withColumn("rate", rate).withColumn("most", F.max("rate").over(Window.partitionBy("code")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    kept = own.where("rate >= 0.5 * most").withColumn("rank", rank).where(F.col("rank") <= MOST_NGRAMS)
    kept = stage(kept.select("lang", "code", "n"))
    common = kept.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").collect()

    languages = [r.lang for r in common]
    tables = np.zeros((-(-len(languages) // 64), 1 << TABLE_BITS), np.uint64)
    model = LanguageModel(languages, tables, np.zeros(len(languages)))
    for word, table in enumerate(tables):
        own = languages[64 * word:64 * word + 64]
        found = kept.where(F.col("lang").isin(own)).select("lang", "code").toPandas()
        for k, lang in enumerate(own):
            codes = found.loc[found["lang"] == lang, "code"].to_numpy(np.int64).view(np.uint64)
            for places in model.places(codes):
                table[places] |= np.uint64(1 << k)
            model.errors[64 * word + k] = np.mean(table & np.uint64(1 << k) != 0) ** len(FACTORS)
    return model


def language_of(spark, model: LanguageModel, least_known: float = 0.0) -> Callable[[str], Column]:
    """A function that turns a text column into a struct of ``lang`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is one of whose
    n-grams the best language holds less than ``least_known``.
    """
    shared = spark.sparkContext.broadcast(model)  # 8 MB of masks for each 64 languages

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t, least_known) for t in texts], columns=["lang", "score"])

    return predict
