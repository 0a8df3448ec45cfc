"""Corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import archives, extraction, language, mixing, near_duplicates, packing, quality, rules
from tarmac.llm import search, sharding, templates, token_files
from tarmac.llm.tokens import default_tokenizer
from tarmac.sources.tables import read_input


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, copies as revisits, and read every record back."""
    pages = archives.mark_revisits(read_input(spark, data_dir, "pages"), least_bytes=1000)
    return archives.read_archives(archives.write_archives(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of nearly equal bytes."""
    return sharding.assign_shards(read_input(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences of 2048."""
    return packed(read_input(spark, data_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in sequences of 2048 tokens, with checksums of their ids."""
    pieces = packing.pack_documents(docs, default_tokenizer(), end_id=1, window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def rule_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the quality rules, with the measurements behind each verdict."""
    ledger = rules.rule_ledger(read_input(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rules.passes("base")).alias("base_failed"), rules.passes("v2").alias("kept"), "failed")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extraction.extract_text(read_input(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers, names or units."""
    return templates.find_questions(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))


def document_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    predict = language.language_of(spark, language.learn_languages(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", predict("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all near-duplicate documents by runs of four words."""
    groups = near_duplicates.find_groups(read_input(spark, data_dir, "documents").select("doc_id", "text"), length=4)
    own, first = F.col("document.doc_id"), F.col("first.doc_id")
    return groups.select(own.alias("doc_id"), F.col("runs").alias("n_shingles"), first.alias("component_id"),
                         own.eqNullSafe(first).alias("kept"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents to packed files and read them back."""
    files = token_files.write_token_files(read_input(spark, data_dir, "documents"), default_tokenizer(), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def text_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents without hand-made labels."""
    docs = read_input(spark, data_dir, "documents")
    score = quality.quality_of(spark, quality.learn_quality(docs))
    return docs.select("doc_id", score("text").alias("score")).withColumn("kept", F.col("score") >= 0.5)


def search_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark question best."""
    return search.search(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"), best=10)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, no source more than twice."""
    found, _ = mixing.mix_sources(read_input(spark, data_dir, "documents"), weights=[3.0, 1.0, 2.0], share=1.5, most=2.0)
    return found.select("doc_id", "size", "source_size", "target", "taken")
