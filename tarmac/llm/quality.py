"""Quality of texts without hand-made labels.

Simple labellers vote on each text and often disagree. Expectation-maximisation
estimates from all votes how reliable each labeller is and how likely each text
is good. Those likelihoods then train a linear scorer on hashed features of the
text, which also judges texts on which the labellers are silent.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import kept_in_worker, stage

#: The driver fits the scorer to about so many documents of the whole table, and at most as many of rare votes.
SAMPLE_DOCUMENTS = 4_000
#: Into so many parts a hash deals the documents, of which the sample takes some.
PARTS = 1 << 40
FEATURES = 512
ROUNDS, STEPS = 200, 12
KEPT_WORDS = 500_000
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Letters become a or A, digits 0; bytes beyond ASCII are mostly lower-case letters.
KINDS = bytes(ord("a") if b > 127 or 97 <= b < 123 else ord("A") if 65 <= b < 91 else
              ord("0") if 48 <= b < 58 else b for b in range(256))
CHARACTERS, REPEAT = frozenset(b"aA0"), re.compile(rb"(.)\1+", re.DOTALL)
BAD, SILENT, GOOD = 0, 1, 2

#: Each labeller judges one share: bad above the first bound, good below the second.
#: Any fault should concern two of them: agreement is what tells that they are reliable.
LABELLERS = {
    "symbols": (0.3, 0.02),      # symbols a word
    "shouting": (0.5, 0.1),      # exclamation marks a word
    "capitals": (0.3, 0.12),     # capitals among letters
    "repetition": (0.75, 0.5),   # words that occurred before
    "stutter": (0.2, 0.02),      # words equal to the one before
    "loose_signs": (0.2, 0.02),  # words without a letter or digit
    "mixed_words": (0.2, 0.02),  # words with both letters and symbols
}
VOTES = np.array([3 ** k for k in range(len(LABELLERS))])


class ShapeCodes(dict):
    """The feature of each word's shape (runs of letters, digits and signs) and two flags, below a code of the word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        text = REPEAT.sub(rb"\1", word.translate(KINDS))[:12]
        spoken = not CHARACTERS.isdisjoint(text)
        mixed = spoken and len(word.translate(None, SYMBOLS)) < len(word)
        feature = xxhash.xxh3_64_intdigest(text) % (FEATURES - 24)
        own = xxhash.xxh3_64_intdigest(word) >> 12
        code = self[word] = own << 11 | feature << 2 | mixed << 1 | (not spoken)
        return code


def shape_codes() -> ShapeCodes:
    """One table for all tasks of a Python worker."""
    return kept_in_worker("shapes", ShapeCodes)


def traits(text: str | None, codes: ShapeCodes) -> tuple[int, np.ndarray]:
    """The labellers' votes as one number, and the features of a text.

    A null text, or one without words, gets no votes and no features.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    features = np.zeros(FEATURES)
    if not words:
        return int(VOTES.sum() * SILENT), features
    shapes = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    features[:FEATURES - 24] = np.sqrt(np.bincount(shapes >> 2 & 511, minlength=FEATURES - 24) / len(words))
    letters = len(data.translate(None, NOT_LETTERS))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    again = 1 - len(np.unique(shapes)) / len(words)
    same = np.count_nonzero(shapes[1:] == shapes[:-1]) / len(words)
    shares = np.array([
        (len(data) - len(data.translate(None, SYMBOLS))) / len(words), data.count(b"!") / len(words),
        capitals / max(1, letters), again if len(words) >= 30 else 0.6, same, (shapes & 1).mean(),
        (shapes >> 1 & 1).mean()])
    features[FEATURES - 24 + min(11, int(again * 12)) if len(words) >= 30 else FEATURES - 24] = 1
    features[FEATURES - 12 + min(11, int(same * 12))] = 1
    bad, good = np.array(list(LABELLERS.values())).T
    return int(np.where(shares > bad, BAD, np.where(shares < good, GOOD, SILENT)) @ VOTES), features


def estimate_labels(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The likelihood that texts with each set of votes are good.

    ``votes`` has a row for each set and a column for each labeller. At first, any bad
    vote makes a text unlikely to be good. It then alternates between how often each labeller votes what on good
    and on bad texts, and how likely each set of votes then is good. A text without a bad vote stays likely
    good: where bad texts are rare, they would otherwise be joined by those on which a labeller is silent.
    """
    accused = (votes == BAD).any(1)
    good = np.where(accused, 0.1, 0.9)
    for _ in range(ROUNDS):
        chance = []
        for belief in (good, 1 - good):
            weight = belief * counts
            of = np.array([[weight[votes[:, k] == v].sum() + 1 for v in range(3)] for k in range(votes.shape[1])])
            of /= of.sum(1, keepdims=True)
            chance.append(np.log((weight.sum() + 1) / (counts.sum() + 2))
                          + sum(np.log(of[k, votes[:, k]]) for k in range(votes.shape[1])))
        new = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -50, 50)))
        new = np.where(accused, new, np.maximum(new, 0.9))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return new


def learn_quality(docs: DataFrame) -> np.ndarray:
    """Weights of the scorer, the last being its constant, from doc_id and text alone.

    The votes of all documents tell how reliable the labellers are. The scorer is
    fitted to a bounded sample that holds documents of every set of votes, so that
    it also learns rare faults. Repeated rows teach it once. An empty table, or one
    of equally good texts, gives a scorer that accepts all.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [traits(t.as_py(), shape_codes())[0] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(votes, pa.int64())], ["key", "votes"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [traits(t.as_py(), shape_codes()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                pa.array([v for v, _ in found], pa.int64()),
                pa.array([f.astype(np.float32).tobytes() for _, f in found], pa.binary())], ["votes", "features"])

    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    voted = stage(texts.mapInArrow(vote, "key long, votes long"))
    found = voted.groupBy("votes").count().orderBy("votes").collect()  # at most 3 ** 7 rows
    if not found:
        return np.append(np.zeros(FEATURES), 10.0)
    sets, counts = np.array([r.votes for r in found]), np.array([r["count"] for r in found], float)
    good = estimate_labels(sets[:, None] // VOTES % 3, counts)
    if good.min() > 0.5 or good.max() < 0.5:
        return np.append(np.zeros(FEATURES), 10.0)  # no two kinds of texts to tell apart
    share = np.minimum(1, np.maximum(SAMPLE_DOCUMENTS / counts.sum(), SAMPLE_DOCUMENTS / len(sets) / counts))
    shares = docs.sparkSession.createDataFrame(
        [(int(v), int(s * PARTS)) for v, s in zip(sets, share)], "votes long, parts long")
    drawn = voted.join(F.broadcast(shares), "votes").where(F.pmod("key", F.lit(PARTS)) < F.col("parts"))
    sample = texts.join(F.broadcast(drawn.select("key").distinct()), "key", "left_semi").dropDuplicates(["key"])
    sample = sample.select("text").mapInArrow(describe, "votes long, features binary").toArrow()
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit_scorer(features, good[np.searchsorted(sets, sample["votes"].to_numpy())])


def fit_scorer(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression on likelihoods instead of labels, by Newton steps."""
    weights, keep = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 0.01)
    for _ in range(STEPS):
        slope, bend = keep * weights, np.diag(keep)
        for start in range(0, len(features), 500):  # few rows at a time need double precision
            part = features[start:start + 500].astype(float)
            part = np.hstack([part, np.ones((len(part), 1))])
            chance = 1 / (1 + np.exp(-np.clip(part @ weights, -50, 50)))
            slope += part.T @ (chance - good[start:start + 500])
            bend += (part.T * (chance * (1 - chance) + 1e-6)) @ part
        weights -= np.linalg.solve(bend, slope)
    return weights


def quality_of(spark, weights: np.ndarray) -> Callable[[str], Column]:
    """A function that turns a text column into its quality from 0 to 1."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = np.array([traits(t, shape_codes())[1] @ shared.value[:-1] for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(found + shared.value[-1], -50, 50))))

    return score
