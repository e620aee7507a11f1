"""JSON payload helpers: types, dotted paths, redaction and refused vectors."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from vectorbay.functions import payload, vectors
from vectorbay.operators import ingest


def test_keys_with_dots_are_listed_but_filters_follow_objects(spark):
    text = '{"a.b": 1, "a": {"b": "x", "c.d": 3}, "e.f": true}'
    df = spark.createDataFrame([(text,)], "payload string")
    listed = df.select(F.explode(payload.types_by_path(F.col("payload"))).alias("p")).select("p.path", "p.type").collect()
    assert [tuple(r) for r in listed] == [("a.b", "integer"), ("a", "object"), ("a.c.d", "integer"), ("e.f", "boolean")]
    pm = payload.paths_map(payload.payload_paths(F.col("payload")))
    got = df.select(*[payload.value_at(pm, F.lit(k))["json"].alias(k.replace(".", "_")) for k in ("a.b", "e.f", "a.c.d")])
    assert tuple(got.first()) == ('"x"', None, None)


def test_declared_names_with_dots_are_found(spark):
    schema = json.dumps({"fields": {"a.b": {"type": "integer", "required": True},
                                    "a": {"type": "object", "fields": {"b": {"type": "string", "required": True}}}}})
    rows = [(1, '{"a.b": 1, "a": {"b": "x"}}'), (2, '{"a": {"b": "x"}}'), (3, '{"a.b": "x", "a": {"b": 1}}')]
    df = spark.createDataFrame([(i, p, schema) for i, p in rows], "i int, payload string, payload_schema string")
    got = ingest.with_violations(df).select("i", F.explode("violations").alias("v")).select("i", "v.field", "v.code").collect()
    assert [tuple(r) for r in got] == [(2, "a.b", "REQUIRED_FIELD_MISSING"), (3, "a.b", "TYPE_MISMATCH"),
                                       (3, "a.b", "TYPE_MISMATCH")]


def test_a_filter_on_violations_checks_each_payload_once(spark):
    checks = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        checks.add(1)
        return text

    schema = json.dumps({"fields": {"a": {"type": "array", "element_type": "string"}, "b": {"type": "object", "required": True}}})
    df = spark.createDataFrame([('{"a": ["x", 1, null], "b": {}}', schema), (None, schema), ("[]", schema), ('{"b": 1}', None)],
                               "payload string, payload_schema string").withColumn("payload", seen("payload"))
    bad = ingest.with_violations(df).where(F.size("violations") > 0)
    got = bad.select(F.explode("violations").alias("v")).select("v.field", "v.code", "v.actual", "v.idx").collect()
    assert sorted(map(tuple, got)) == [("a[1]", "ARRAY_ELEMENT_TYPE_MISMATCH", "integer", 1), ("a[2]", "ARRAY_ELEMENT_TYPE_MISMATCH", "null", 2),
                                       ("b", "REQUIRED_FIELD_MISSING", None, -1)]
    assert checks.value == 4


def test_refused_vectors_name_the_first_fault(spark):
    nan = float("nan")
    rows = [(None,), ([],), ([1.0, nan, 2.0],), ([nan, 1.0],), ([1.0, None],), ([1.0, 2.0],)]
    df = spark.createDataFrame(rows, "v array<double>").select(vectors.refusal(F.col("v"), F.lit(2)).alias("r"))
    assert [r.r for r in df.collect()] == ["VECTOR_MISSING", "VECTOR_MISSING", "VECTOR_DIMENSION", "VECTOR_NOT_FINITE",
                                           "VECTOR_NOT_FINITE", None]
