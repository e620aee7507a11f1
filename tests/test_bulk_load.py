"""Loading documents into a collection: every document is loaded or refused, and reruns change nothing."""

from __future__ import annotations

import json

import pytest

from vectorbay.operators import bulk_load
from vectorbay.sources.published import published, publish_tables, read_table


def test_documents_are_loaded_or_refused(spark, scratch_dir):
    inf = float("inf")
    docs = [(1, 'say "é"\n', "en", "web", 9), (2, None, None, None, None), (3, "", "de", "x", 0), (4, "a", "en", "x", 1),
            (5, "a", "en", "x", 1), (6, "a", "en", "x", 1), (7, "a", "en", "x", 1), (-1, "a", "en", "x", 1),
            (2 ** 53, "a", "en", "x", 1), (None, "a", "en", "x", 1)]
    vectors = [(1, [1.0, 2.0], 7), (2, [0.0, 0.0], None), (3, None, 1), (4, [1.0], 1), (5, [1.0, inf], 1), (6, [1.0, None], 1),
               (-1, [1.0, 2.0], 1), (2 ** 53, [1.0, 2.0], 1), (99, [1.0, 2.0], 1)]
    d = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    e = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int")
    points = {r.point_id: (list(r.vector), json.loads(r.payload)) for r in bulk_load.import_documents(
        d, e, scratch_dir, dimension=2).collect()}
    assert points == {
        "1": ([1.0, 2.0], {"text": 'say "é"\n', "lang": "en", "source": "web", "n_chars": 9, "label": 7}),
        "2": ([0.0, 0.0], {"text": None, "lang": None, "source": None, "n_chars": None, "label": None})}
    refused = {r.doc_id: r.reason for r in read_table(spark, scratch_dir, "refused").collect()}
    assert refused == {3: "VECTOR_MISSING", 4: "VECTOR_DIMENSION", 5: "VECTOR_NOT_FINITE", 6: "VECTOR_NOT_FINITE",
                       7: "NO_EMBEDDING", -1: "INVALID_ID", 2 ** 53: "INVALID_ID", None: "INVALID_ID"}
    assert read_table(spark, scratch_dir, "collection").first()["dimension"] == 2
    bulk_load.import_documents(d.repartition(3), e, scratch_dir, dimension=2)
    assert published(spark, scratch_dir).first()["version"] == 1


def test_a_failed_run_leaves_the_last_version(spark, scratch_dir):
    good = spark.range(5)
    assert publish_tables({"a": good, "b": good}, scratch_dir)
    bad = spark.range(3).selectExpr("assert_true(id < 2) as id")
    with pytest.raises(Exception):
        publish_tables({"a": spark.range(9), "b": bad}, scratch_dir)
    assert read_table(spark, scratch_dir, "a").count() == 5
    assert publish_tables({"a": spark.range(9), "b": good}, scratch_dir)
    assert (read_table(spark, scratch_dir, "a").count(), read_table(spark, scratch_dir, "b").count()) == (9, 5)
