"""Loads a table of documents and their embeddings into a new collection.

The collection's registry entry, its points and the refused documents are
published in one step, so a run that fails leaves no half-loaded collection
and a run that is repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorbay.functions import ids, vectors
from vectorbay.sources.published import publish_tables, read_table

PAYLOAD_FIELDS = ("text", "lang", "source", "n_chars", "label")  # keys of a loaded point's payload

REASONS = (
    "INVALID_ID", "NO_EMBEDDING", "VECTOR_MISSING", "VECTOR_DIMENSION", "VECTOR_NOT_FINITE",
)  # why a document is refused, in the order they are checked


def judged_documents(documents: DataFrame, embeddings: DataFrame, dimension: int) -> DataFrame:
    """Every document as a point (point_id, vector, payload) with the first ``reason`` to refuse it, or null."""
    e = embeddings.select("vec_id", F.col("embedding").alias("vector"), "label")
    d = documents.select("doc_id", "text", "lang", "source", "n_chars")
    d = d.join(e, d["doc_id"] == e["vec_id"], "left")
    valid = F.col("doc_id").between(0, ids.MAX_INT_ID)
    reason = (F.when(~F.coalesce(valid, F.lit(False)), "INVALID_ID").when(F.col("vec_id").isNull(), "NO_EMBEDDING")
              .otherwise(vectors.refusal(F.col("vector"), F.lit(dimension))))
    return d.select("doc_id", F.col("doc_id").cast("string").alias("point_id"), "vector",
                    F.to_json(F.struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"}).alias("payload"),
                    reason.alias("reason"))


def import_documents(documents: DataFrame, embeddings: DataFrame, folder: str, name: str = "documents",
                     dimension: int = 64, metric: str = "cosine") -> DataFrame:
    """Publish the collection ``name`` under ``folder``; returns its points.

    The tables are ``collection`` with the registry entry, ``points``, and
    ``refused`` with the reason for each document left out. Embeddings without
    a document are ignored; documents with equal texts stay separate points.
    """
    if metric not in vectors.METRICS:
        raise ValueError(f"unknown metric {metric}")
    judged = judged_documents(documents, embeddings, dimension)
    entry = documents.sparkSession.createDataFrame([(name, dimension, metric)], "name string, dimension int, distance string")
    publish_tables({"collection": entry,
                    "points": judged.where("reason is null").select("point_id", "vector", "payload"),
                    "refused": judged.where("reason is not null").select("doc_id", "reason")}, folder)
    return read_table(documents.sparkSession, folder, "points")
