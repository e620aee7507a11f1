"""Payload schema profiling: what the current points actually hold, and what to declare.

The profile counts every current point, with no sampling: one pass that
explodes each payload into (path, type) pairs and one hash aggregate per
(collection, path, type) with partial aggregation, so a hot collection
splits across tasks like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorbay.functions import payload as pl
from vectorbay.operators import ingest
from vectorbay.operators.common import sized_broadcast
from vectorbay.session import reliable_checkpoint_dir
from vectorbay.sources.published import publish_tables, read_table

REQUIRED_PRESENCE = 0.95  # a path present in at least this share of points is suggested as required


def schema_profile(points: DataFrame) -> DataFrame:
    """Per collection, path and type: presence of the path and share of the type."""
    totals = points.groupBy("workspace", "collection").agg(F.count(F.lit(1)).alias("_all"))
    typed = points.select("workspace", "collection",
                          F.explode(pl.types_by_path(F.col("payload"))).alias("p")) \
        .where(F.col("p.type") != "null") \
        .select("workspace", "collection", F.col("p.path").alias("path"), F.col("p.type").alias("type"))
    counts = typed.groupBy("workspace", "collection", "path", "type").agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("workspace", "collection", "path")
    counts = counts.withColumn("_present", F.sum("_n").over(w)) \
        .withColumn("_types", F.count(F.lit(1)).over(w))
    t = totals.withColumnRenamed("workspace", "_ws").withColumnRenamed("collection", "_coll")
    j = counts.join(t, counts["workspace"].eqNullSafe(t["_ws"])
                    & (counts["collection"] == t["_coll"]))
    return j.select("workspace", "collection", "path", "type",
                    (F.col("_present") / F.col("_all")).alias("presence"),
                    (F.col("_n") / F.col("_present")).alias("type_share"),
                    (F.col("_types") > 1).alias("mixed_types"))


def schema_suggest(profile: DataFrame) -> DataFrame:
    """One suggested type per path (largest share, ties alphabetical) and a required flag."""
    g = profile.groupBy("workspace", "collection", "path").agg(
        F.min_by("type", F.struct((-F.col("type_share")).alias("s"), F.col("type").alias("t")))
        .alias("type"),
        F.first("presence").alias("presence"))
    return g.select("workspace", "collection", "path", "type",
                    (F.col("presence") >= F.lit(REQUIRED_PRESENCE)).alias("required"), "presence")


def schema_drift(points: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per declared top-level field: declared and observed type, presence and violating points."""
    reg = ingest.collection_registry(scopes).where(F.col("payload_schema").isNotNull()) \
        .withColumn("_fields", pl.schema_fields(F.col("payload_schema")))
    declared = reg.select("s_workspace", "s_name", F.explode("_fields").alias("f")) \
        .where(F.col("f.parent").isNull()) \
        .select(F.col("s_workspace").alias("workspace"), F.col("s_name").alias("collection"),
                F.col("f.path").alias("field"), F.col("f.type").alias("declared_type"),
                F.col("f.required").alias("declared_required"))
    reg = sized_broadcast(reg.select("s_workspace", "s_name", "payload_schema", "_fields"))
    owned = points.join(reg, points["workspace"].eqNullSafe(reg["s_workspace"])
                        & (points["collection"] == reg["s_name"]))
    checked = ingest.with_violations(owned)
    tops = checked.select(
        "workspace", "collection", "point_id",
        F.explode(F.array_distinct(F.transform(
            "violations", lambda v: F.element_at(F.col("_fields"), v["ord"] + 1)["top"]))).alias("field"))
    viol = tops.groupBy("workspace", "collection", "field").agg(
        F.count(F.lit(1)).alias("violating_points"))
    sugg = schema_suggest(schema_profile(points)).select(
        "workspace", "collection", F.col("path").alias("field"), F.col("type").alias("suggested_type"),
        "presence")
    key = ["workspace", "collection", "field"]

    def on(a, b):
        return (a["workspace"].eqNullSafe(b["workspace"]) & (a["collection"] == b["collection"])
                & (a["field"] == b["field"]))

    j = declared.join(sugg, on(declared, sugg), "left").select(
        *[declared[c] for c in key], "declared_type", "declared_required", "suggested_type",
        F.coalesce(sugg["presence"], F.lit(0.0)).alias("presence"))
    j = j.join(viol, on(j, viol), "left").select(
        *[j[c] for c in key], "declared_type", "declared_required", "suggested_type", "presence",
        F.coalesce(viol["violating_points"], F.lit(0).cast("long")).alias("violating_points"))
    return j


def observed_schemas(points: DataFrame) -> DataFrame:
    """Per collection with points, ``observed``: the payload schema that its points suggest.

    Every key that is non-null in some point is a field of its commonest type
    (ties by name), required from :data:`REQUIRED_PRESENCE` of all points on.
    Arrays name their element type if all elements share one, objects their
    own fields.
    """
    coll = ["workspace", "collection"]
    typed = points.select(*coll, F.explode(pl.payload_shape(F.col("payload"))).alias("p")).where("p.type != 'null'").select(
        *coll, "p.place", "p.type", F.array_min("p.elem_types").alias("low"), F.array_max("p.elem_types").alias("high"))
    counts = typed.groupBy(*coll, "place", "type").agg(F.count("*").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    common = F.min(F.struct((-F.col("n")).alias("n"), "type", "low", "high")).alias("t")
    fields = counts.groupBy(*coll, "place").agg(F.sum("n").alias("present"), common)
    totals = points.groupBy(F.col("workspace").alias("_ws"), F.col("collection").alias("_coll")).agg(F.count("*").alias("total"))
    same = F.col("workspace").eqNullSafe(F.col("_ws")) & (F.col("collection") == F.col("_coll"))
    uniform = (F.col("t.type") == "array") & (F.col("t.low") == F.col("t.high")) & (F.col("t.low") != "null")
    field = F.struct("place", "t.type", (F.col("present") >= REQUIRED_PRESENCE * F.col("total")).alias("required"),
                     F.when(uniform, F.col("t.low")).alias("element_type"))
    listed = totals.join(fields, same, "left").groupBy("_ws", "_coll").agg(
        F.collect_list(F.when(F.col("place").isNotNull(), field)).alias("fields"))
    return listed.select(F.col("_ws").alias("workspace"), F.col("_coll").alias("collection"),
                         pl.nested_schema(F.col("fields")).alias("observed"))


def adopt_schemas(points: DataFrame, scopes: DataFrame) -> DataFrame:
    """Registry rows of collections with points, with their observed schema as ``payload_schema``.

    ``schema_version`` goes up by one where the schema differs from the stored
    one as a JSON value. ``failing_points`` counts the points that break it.
    """
    observed = observed_schemas(points).checkpoint()
    o = observed.select(F.col("workspace").alias("_ws"), F.col("collection").alias("_coll"), "observed")
    same = F.col("workspace").eqNullSafe(F.col("_ws")) & (F.col("collection") == F.col("_coll"))
    failing = (ingest.with_violations(points.select("workspace", "collection", "payload").join(sized_broadcast(o), same)
                                      .withColumnRenamed("observed", "payload_schema"))
               .groupBy("_ws", "_coll").agg(F.count_if(F.size("violations") > 0).alias("failing_points")))
    f = failing.toDF("f_ws", "f_coll", "failing_points")
    named = scopes.where("kind = 'collection'").withColumnRenamed("name", "collection")
    kept = pl.comparable_json(F.col("payload_schema")).eqNullSafe(pl.comparable_json(F.col("observed")))
    return named.join(sized_broadcast(o), same).join(
        f, F.col("workspace").eqNullSafe(F.col("f_ws")) & (F.col("collection") == F.col("f_coll"))).select(
        "scope_id", "workspace", "collection", F.col("observed").alias("payload_schema"),
        F.when(kept, F.col("schema_version")).otherwise(F.coalesce("schema_version", F.lit(0)) + 1).cast("int").alias("schema_version"), "failing_points")


def publish_adopted(points: DataFrame, scopes: DataFrame, folder: str) -> DataFrame:
    """Adopt the observed schemas and publish ``scopes`` with them, and the ``adopted`` rows, which are returned."""
    spark = points.sparkSession
    reliable_checkpoint_dir(spark)
    adopted = adopt_schemas(points, scopes).checkpoint()
    new = adopted.select(F.col("scope_id").alias("_id"), F.col("payload_schema").alias("_schema"), F.col("schema_version").alias("_version"))
    changed = {"payload_schema": "_schema", "schema_version": "_version"}
    registry = scopes.join(new, F.col("scope_id") == F.col("_id"), "left").select(
        *[F.when(F.col("_id").isNotNull(), F.col(changed[c])).otherwise(F.col(c)).alias(c) if c in changed else c for c in scopes.columns])
    publish_tables({"scopes": registry, "adopted": adopted}, folder)
    return read_table(spark, folder, "adopted")
