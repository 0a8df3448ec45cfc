"""All stages on a small table, with columns named like those that the stages add."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from tarmac.session import checkpoint_root


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The smallest tables, with made-up extra columns, exact copies and odd rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).selectExpr("*", "doc_id as row", "'x' as first", "1 as runs")
    good = docs.where("lang is not null and length(text) > 500").limit(20)
    odd = spark.createDataFrame([(900_001, None), (900_002, ""), (900_003, " \n"), (None, None)], "doc_id long, text string")
    docs = docs.unionByName(good.selectExpr("* except (doc_id)", "doc_id + 1000000 as doc_id")).unionByName(odd, allowMissingColumns=True)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_run_to_sequences(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, folder)
        assert docs.columns == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0
    ids = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert max(ids.values()) == 1 and not ids.keys() & {900_001, 900_002, 900_003, None}
    assert not {i + 1_000_000 for i in ids} & ids.keys()

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == ids.keys()
    held = Counter()
    for r in pieces:
        held[r.doc_id] += r.length
    assert held == {r.doc_id: r.doc_tokens for r in pieces}


def test_run_leaves_only_results_behind(spark, folder):
    path = f"{checkpoint_root(spark)}/corpus".removeprefix("file:")
    before = set(os.listdir(path)) if os.path.isdir(path) else set()
    corpus_pipeline.run(spark, folder)
    left = [n for n in set(os.listdir(path)) - before if not n.startswith(".")]
    assert len(left) == len(corpus_pipeline.STAGES)


def test_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
