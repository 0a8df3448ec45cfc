"""Readers, relational helpers and SQL tools on small tables built here."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.relational import (class_probability, filter_by_lookup, preview,
                                         replace_columns, top_rows, union_all)
from tarmac.plans.sql_tools import set_variable, sql_function, sql_with_params
from tarmac.sources import readers


def test_typed_csv_keeps_ragged_rows(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write('A,B\n1,"x, y"\n2,z,extra\n')
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    rows = readers.read_csv_typed(spark, d, schema).orderBy("a").collect()
    assert [(r.a, r.b) for r in rows] == [(1, "x, y"), (2, "z")]


def test_csv_defaults_and_json(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("a,b\n1,\n,2.5\n")
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())])
    rows = readers.read_csv_defaults(spark, d, schema, {"a": -1.0, "b": 0.0}).collect()
    assert sorted((r.a, r.b) for r in rows) == [(-1.0, 2.5), (1.0, 0.0)]
    j = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(j, "p.json"), "w") as f:
        f.write('{"x": 1}\n{"x": 2}\n')
    assert readers.read_jsonl(spark, j).count() == 2


def test_zipped_csv_lines(spark):
    d = tempfile.mkdtemp(prefix="zip-")
    for month in (1, 2):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(f"ontime_2018_{month:02d}.csv", "H1,H2\n1,2\n3,4\n")
        with open(os.path.join(d, f"m{month}.zip"), "wb") as f:
            f.write(buf.getvalue())
    lines = readers.zipped_csv_lines(spark, os.path.join(d, "*.zip"))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert len(got) == 6 and got[0] == ("ontime_2018_01.csv", 1, "H1,H2")


def test_external_table_and_read_table(spark):
    d = tempfile.mkdtemp(prefix="ext-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("code,name\nAAA,One\nBBB,Two\n")
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType())])
    readers.external_table(spark, "ext_airports", d, schema)
    out = readers.read_table(spark, query="SELECT name FROM ext_airports WHERE code = :c",
                             args={"c": "BBB"}).collect()
    assert [r.name for r in out] == ["Two"]


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", 3.0), (3, "c", None)], "id int, k string, v double")
    assert replace_columns(df, ["v"], {"w": F.col("id") * 2}).columns == ["id", "k", "w"]
    flags = spark.createDataFrame([("a",), ("c",), ("c",)], "k string")
    assert sorted(r.id for r in filter_by_lookup(df, flags, "k").collect()) == [1, 3]
    other = spark.createDataFrame([(9, "z")], "id int, k string")
    assert union_all([df, other], allow_missing=True).count() == 4
    assert [r.id for r in top_rows(df, ["v", "id"], 2, descending=True).collect()] == [2, 1]
    assert [r.id for r in preview(df.orderBy("id"), 1, offset=1).collect()] == [2]


def test_class_probability(spark):
    preds = spark.createDataFrame(
        [(1, [("ontime", 0.8), ("late", 0.2)])],
        "id int, predicted_label_probs array<struct<label:string,prob:double>>")
    assert class_probability(preds, "late").first()["prob"] == 0.2


def test_sql_tools(spark):
    spark.createDataFrame([(1.0, 5.0), (2.0, 7.0), (3.0, None)], "d double, a double") \
        .createOrReplaceTempView("tool_rows")
    assert sql_with_params(spark, "SELECT count(*) c FROM tool_rows WHERE d >= :m",
                           {"m": 2.0}).first()["c"] == 2
    set_variable(spark, "tool_limit", "DOUBLE", "SELECT max(d) FROM tool_rows")
    assert spark.sql("SELECT tool_limit AS v").first()["v"] == 3.0
    sql_function(spark, "tool_stats", "lo DOUBLE", "n BIGINT, mean_a DOUBLE",
                 "SELECT count(a), avg(a) FROM tool_rows WHERE d >= lo")
    r = spark.sql("SELECT * FROM tool_stats(1.5)").first()
    assert (r["n"], r["mean_a"]) == (1, 7.0)


def test_text_fields_filter_then_parse(spark):
    d = tempfile.mkdtemp(prefix="txt-")
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write('1,"A, B",x\n2,"C",y\n')
    out = readers.text_fields(spark, d, positions=(0, 1), contains="A, B").collect()
    assert [(r.field_0, r.field_1) for r in out] == [("1", "A, B")]
