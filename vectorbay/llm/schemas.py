"""Schemas and column names of results that keep the columns of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def extended(schema: StructType, added: str) -> StructType:
    """A new schema: the fields of ``schema``, then those that ``added`` lists in DDL."""
    return StructType([*schema.fields, *StructType.fromDDL(added).fields])


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns other than doc_id and text under names that no operator uses.

    ``result.toDF(*docs.columns)`` gives the names back.
    """
    return docs.toDF(*[c if c in ("doc_id", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)])
