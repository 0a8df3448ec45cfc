"""Quality rules: every rule runs once, and policies then read the stored results.

The ledger keeps, for each document, the measurements behind the rules and one
bit for each rule that the document fails. A policy is a set of those bits, so a
new version, or the question what a rule alone removes, needs no text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")

#: Name and failing condition of each rule. A rule's bit is its place; add new rules at the end.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
)
#: Rules that each version of the policy applies.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols"),
    "v2": tuple(name for name, _ in RULES),
}


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    data = text.encode("utf-8", "replace")
    words = data.split()  # bytes split at ASCII white space only
    blanks = len(data) - len(data.translate(None, BLANK))
    lines = [line for line in data.split(b"\n") if line.strip(BLANK)]
    return (len(words), len(text) - blanks, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), len(lines), repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words which occurs twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, runs, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True,
                                return_counts=True)
    again = counts[runs] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed``, one bit for each failed rule.

    A null or empty text has no words. Repeated rows each keep a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(t.as_py() or "") for t in batch["text"]], np.int64)
            found = found.reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c) for c in found.T)], ["doc_id", *MEASURES])

    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, (_, rule) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that fail it alone.

    The ledger is first counted by its bits, so the rest works on at most one row
    for each set of rules that fail together.
    """
    hit = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.groupBy(hit.alias("hit")).agg(F.count("*").alias("n"))
    names = [name for name, _ in RULES]
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).cast("long").alias("bit"))
                      for n in POLICIES[policy]])
    each = counts.select("hit", "n", F.explode(rules).alias("r"))
    failing = F.col("hit").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy("r.rule").agg(
        F.sum(F.when(failing, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone"))
