"""Upsert ingest: from the raw point-write feed to current collection state.

A write row is accepted when

* its (workspace, collection) is a registered collection (null workspace
  equal to null),
* its id canonicalises (see :mod:`vectorbay.functions.ids`),
* its vector is present, has the collection's dimension and only finite
  elements,
* its payload is null or a JSON object, and
* strict schema enforcement did not refuse it: under ``strict`` one row that
  breaks its collection's payload schema refuses every row that its
  ``batch_id`` holds for that collection, and none of the batch's other
  collections; ``warn`` and ``off`` (also a null mode) let rows through.

Among accepted rows the highest ``(batch_id, pos)`` per (workspace,
collection, canonical id) wins and replaces the whole point. Rows that are
exact copies (same ``write_id``) collapse, so replaying a batch changes
nothing.

Plan shape: the registry side is tiny and is broadcast by the planner; the
feed is scanned once, checked in a projection, and reduced by one hash
aggregate on the point key with partial aggregation before the shuffle.
Strict refusals are found by a separate aggregate over only the rows of
strict collections, so the payload helper runs on those rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorbay.functions import ids, vectors
from vectorbay.functions import payload as pl

POINT_COLUMNS = ["workspace", "collection", "point_id", "vector", "payload",
                 "batch_id", "pos", "written_at"]

REASONS = (
    "UNKNOWN_COLLECTION", "INVALID_ID", "VECTOR_MISSING", "VECTOR_DIMENSION",
    "VECTOR_NOT_FINITE", "PAYLOAD_NOT_OBJECT", "SCHEMA_VIOLATION", "BATCH_REJECTED",
)  # refusal reasons of the upsert feed, in the order they are checked


def collection_registry(scopes: DataFrame) -> DataFrame:
    """Registered collections with canonical metric, mode and declared schema fields.

    One row per (workspace, name); a duplicated registry entry resolves to
    its lowest scope_id.
    """
    s = scopes.where(F.col("kind") == "collection")
    first = s.groupBy("workspace", "name").agg(F.min("scope_id").alias("scope_id"))
    s = s.join(first, ["scope_id"], "left_semi")
    return s.select(
        "scope_id", "tenant_id", F.col("workspace").alias("s_workspace"),
        F.col("name").alias("s_name"), "dimension",
        vectors.canonical_metric(F.col("distance")).alias("metric"),
        F.coalesce(F.col("enforcement"), F.lit("off")).alias("mode"),
        "payload_schema",
    )


def payload_is_object(payload: Column) -> Column:
    """True for a null payload or JSON text of an object."""
    return payload.isNull() | (
        F.try_parse_json(payload).isNotNull() & payload.rlike(r"^\s*\{"))


def annotate(writes: DataFrame, scopes: DataFrame) -> DataFrame:
    """Write rows with their scope's config, canonical id and first per-row problem.

    ``row_reason`` is the first of the reasons UNKNOWN_COLLECTION through
    PAYLOAD_NOT_OBJECT that applies, or null; schema checks come later.
    """
    reg = collection_registry(scopes)
    w = writes.join(
        reg,
        writes["workspace"].eqNullSafe(reg["s_workspace"]) & (writes["collection"] == reg["s_name"]),
        "left",
    )
    refused = vectors.refusal(F.col("vector"), F.col("dimension"))
    reason = (
        F.when(F.col("scope_id").isNull(), F.lit("UNKNOWN_COLLECTION"))
        .when(ids.id_kind(F.col("point_id")) == "invalid", F.lit("INVALID_ID"))
        .when(refused.isNotNull(), refused)
        .when(~payload_is_object(F.col("payload")), F.lit("PAYLOAD_NOT_OBJECT"))
    )
    return w.select(
        writes["*"],
        ids.canonical_id(F.col("point_id")).alias("cid"),
        "scope_id", "tenant_id", "dimension", "metric", "mode", "payload_schema",
        reason.alias("row_reason"),
    )


def with_violations(rows: DataFrame) -> DataFrame:
    """Add ``violations`` to rows that carry ``payload`` and ``payload_schema``, see :func:`payload.schema_violations`.

    The schema comes from the registry join, so payloads are parsed after it,
    and only where a schema is declared.
    """
    return rows.withColumn("violations", pl.schema_violations(F.col("payload"), F.col("payload_schema")))


def _strict_schema(annotated: DataFrame) -> DataFrame:
    """Annotated rows whose ``payload_schema`` is null where nothing enforces it."""
    return annotated.withColumn("payload_schema", F.when(F.col("mode") == "strict", F.col("payload_schema")))


def strict_refusals(annotated: DataFrame) -> DataFrame:
    """(batch_id, scope_id) pairs whose rows strict enforcement refuses.

    Rows of :func:`checked_rows` are not checked again.
    """
    strict = _strict_schema(annotated).where(F.col("payload_schema").isNotNull())
    checked = strict if "violations" in annotated.columns else with_violations(strict)
    return checked.where(F.size("violations") > 0).select("batch_id", "scope_id").distinct()


def checked_rows(writes: DataFrame, scopes: DataFrame) -> DataFrame:
    """Annotated write rows with their ``violations`` of schemas that strict enforcement applies."""
    return with_violations(_strict_schema(annotate(writes, scopes)))


def classify(writes: DataFrame, scopes: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Every write row with its final ``reason`` (null when accepted).

    ``strict_rejected`` tells whether strict enforcement refused the rows
    that the row's batch holds for the row's collection. ``checked`` is
    :func:`checked_rows` of the writes when the caller has stored it; the
    rows are read twice, once to find the refused batches.
    """
    a = checked_rows(writes, scopes) if checked is None else checked
    refused = strict_refusals(a).withColumn("_refused", F.lit(True))
    a = a.join(refused, ["batch_id", "scope_id"], "left")
    reason = (F.when(F.col("row_reason").isNotNull(), F.col("row_reason"))
              .when(F.size("violations") > 0, F.lit("SCHEMA_VIOLATION"))
              .when(F.col("_refused"), F.lit("BATCH_REJECTED")))
    return a.withColumn("reason", reason).withColumn(
        "strict_rejected", F.coalesce(F.col("_refused"), F.lit(False))).drop("violations", "_refused")


def accepted_rows(writes: DataFrame, scopes: DataFrame) -> DataFrame:
    """Accepted write rows, copies included, with canonical id and scope config."""
    a = annotate(writes, scopes)
    ok = a.where(F.col("row_reason").isNull())
    return ok.join(strict_refusals(a), ["batch_id", "scope_id"], "left_anti")


def latest_per_point(rows: DataFrame, keys: list[str], order: list[str],
                     id_col: str = "cid") -> DataFrame:
    """The row with the highest ``order`` per ``keys`` + ``id_col`` (one hash aggregate)."""
    cols = [c for c in rows.columns if c not in keys and c != id_col]
    win = F.max_by(F.struct(*cols), F.struct(*order)).alias("_w")
    return rows.groupBy(*keys, id_col).agg(win).select(*keys, id_col, "_w.*")


def current_points(accepted: DataFrame) -> DataFrame:
    """Current state from accepted rows: one row per point, the latest write winning."""
    slim = accepted.select("workspace", "collection", "cid", "vector", "payload",
                           "batch_id", "pos", "written_at")
    latest = latest_per_point(slim, ["workspace", "collection"], ["batch_id", "pos"])
    return latest.select("workspace", "collection", F.col("cid").alias("point_id"),
                         "vector", "payload", "batch_id", "pos",
                         F.col("written_at").cast("timestamp").alias("written_at"))


def collection_upsert(writes: DataFrame, scopes: DataFrame) -> DataFrame:
    """Current points of every collection after the whole upsert feed."""
    return current_points(accepted_rows(writes, scopes))


def upsert_quarantine(writes: DataFrame, scopes: DataFrame) -> DataFrame:
    """Every distinct refused write row with the first reason that applies."""
    c = classify(writes, scopes).where(F.col("reason").isNotNull())
    return (c.select("write_id", "batch_id", "pos", "workspace", "collection", "point_id", "reason")
            .dropDuplicates(["write_id"]))


def upsert_report(writes: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per batch: distinct rows, how many were saved and failed, and strict refusal.

    ``strict_rejected`` is true when strict enforcement refused the batch's
    rows of at least one collection.
    """
    c = classify(writes, scopes).dropDuplicates(["write_id"])
    return c.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("reason").isNull()).alias("saved"),
        F.count_if(F.col("reason").isNotNull()).alias("failed"),
        F.bool_or(F.col("strict_rejected")).alias("strict_rejected"),
    )


def collection_growth(writes: DataFrame, scopes: DataFrame) -> DataFrame:
    """Daily first writes and rewrites of points, over accepted rows.

    Two aggregates with partial aggregation: the day of each point's first
    write (by batch_id, pos), counted per day, and all rows per day; the
    rewrites are the difference. A point written very many times never has
    its rows meet in one task.
    """
    a = accepted_rows(writes, scopes).dropDuplicates(["write_id"]).select(
        "workspace", "collection", "cid", "batch_id", "pos", F.to_date("written_at").alias("day"))
    firsts = (a.groupBy("workspace", "collection", "cid")
              .agg(F.min_by("day", F.struct("batch_id", "pos")).alias("day"))
              .groupBy("workspace", "collection", "day")
              .agg(F.count(F.lit(1)).alias("new_points")))
    rows = a.groupBy("workspace", "collection", "day").agg(F.count(F.lit(1)).alias("_rows"))
    f = firsts.select(F.col("workspace").alias("_ws"), F.col("collection").alias("_coll"),
                      F.col("day").alias("_day"), "new_points")
    j = rows.join(f, rows["workspace"].eqNullSafe(f["_ws"]) & (rows["collection"] == f["_coll"])
                  & rows["day"].eqNullSafe(f["_day"]), "left")
    new = F.coalesce(F.col("new_points"), F.lit(0).cast("long"))
    return j.select("workspace", "collection", "day", new.alias("new_points"),
                    (F.col("_rows") - new).alias("rewrites"))
