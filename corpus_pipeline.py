"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before kept, and its result is
stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import jobs, language, near_duplicates, quality, templates
from tarmac.llm.storage import stage, working_tables
from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.tables import read_input


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents of low quality. Texts without words may stay; the next stage removes them."""
    score = quality.quality_of(spark, quality.learn_quality(docs))
    return docs.where(score("text") >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents in no language that the labelled documents teach."""
    predict = language.language_of(spark, language.learn_languages(docs), language.LEAST_KNOWN)
    return docs.where(predict("text")["lang"] != language.UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and every text without words."""
    return near_duplicates.one_of_each_group(docs)


def remove_benchmark_questions(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold benchmark questions.

    Documents go by a code of id and text, so another text with the same id, or
    without one, stays.
    """
    code = F.xxhash64("doc_id", "text")
    texts = docs.select(code.alias("doc_id"), "text")
    found = stage(templates.find_questions(texts, read_input(spark, data_dir, "benchmark"))
                  .select(F.col("doc_id").alias("found")).distinct())
    return docs.join(broadcast_if_small(found), code == found.found, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark questions", remove_benchmark_questions),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``.

    What a stage has stored for its own work goes once its result is stored.
    """
    docs = read_input(spark, data_dir, "documents")
    for _, apply in STAGES:
        with working_tables(spark):
            docs = stage(apply(spark, docs, data_dir), lasting=True)
    return docs
