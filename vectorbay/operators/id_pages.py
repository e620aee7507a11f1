"""Points stored in id order, so that paged reads open only what they return.

Each collection's points are numbered in id order and lie in chunks of equal
length, one folder for each. The list of chunks holds the first id of each
and where it stands. A read finds its cursor's chunk in that list, its place
inside the chunk, and then takes the next places by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorbay.functions import ids
from vectorbay.operators.common import global_positions, sized_broadcast
from vectorbay.session import reliable_checkpoint_dir
from vectorbay.sources.published import part_path, publish, published, write_part

CHUNK = 16_384  # points in a chunk

_COLL = ["workspace", "collection"]


def sorting_text(canonical: Column) -> Column:
    """A text that sorts as ids do: integers by value, then UUIDs."""
    return F.when(ids.id_is_uuid(canonical), F.concat(F.lit("u"), canonical)).otherwise(F.lpad(canonical, 16, "0"))


def write_pages(points: DataFrame, folder: str, chunk: int = CHUNK) -> None:
    """Publish ``points`` (workspace, collection, point_id, payload) in id order under ``folder``."""
    spark = points.sparkSession
    sorted_by = points.select(*_COLL, "point_id", "payload", sorting_text(F.col("point_id")).alias("sort"))
    placed = global_positions(sorted_by, [F.col("sort")], _COLL).withColumn("chunk", F.floor(F.col("position") / chunk)).checkpoint()
    listed = placed.groupBy(*_COLL, "chunk").agg(
        F.min("sort").alias("first"), F.min("position").alias("start"), F.count("*").alias("points"))
    listed = listed.withColumn("unit", F.row_number().over(Window.orderBy(*_COLL, "chunk"))).checkpoint()  # one row a chunk
    units = listed.select(F.col("workspace").alias("_ws"), F.col("collection").alias("_coll"), F.col("chunk").alias("_chunk"), "unit")
    same = F.col("workspace").eqNullSafe(F.col("_ws")) & (F.col("collection") == F.col("_coll")) & (F.col("chunk") == F.col("_chunk"))
    rows = placed.join(sized_broadcast(units), same).select("unit", "position", "sort", "point_id", "payload")
    part = write_part(rows.repartition("unit").sortWithinPartitions("unit", "position"), folder, ["unit"])
    publish(listed.withColumn("part", F.lit(part)), folder)


def read_units(chunks: DataFrame, folder: str) -> DataFrame:
    """Points of the chunks listed in ``chunks`` (part, unit); no other file is opened.

    The list of folders comes to the driver. It has one entry for each chunk.
    """
    spark = chunks.sparkSession
    found = chunks.select("part", "unit").distinct().collect()
    if not found:
        return spark.createDataFrame([], "unit int, position bigint, sort string, point_id string, payload string")
    parts = {r["part"] for r in found}  # one version has one part
    return spark.read.option("basePath", part_path(folder, parts.pop())).parquet(
        *[f"{part_path(folder, r['part'])}/unit={r['unit']}" for r in found])


def page_reads(cursors: DataFrame, folder: str, size: int = 10) -> DataFrame:
    """Pages of ``size`` points from each cursor on, out of the points in ``folder``.

    ``cursors`` holds edit_id, workspace, collection and a canonical
    ``cursor`` id, which needn't exist. Returns edit_id, position, point_id,
    payload and next_cursor, the first id after the page or null. Equal
    cursors are looked up once.
    """
    if size <= 0:
        raise ValueError("page size must be positive")
    spark: SparkSession = cursors.sparkSession
    reliable_checkpoint_dir(spark)
    chunks = published(spark, folder)
    if chunks is None:
        raise ValueError(f"no published points in {folder}")
    chunks = chunks.checkpoint()
    length = chunks.agg(F.max("points")).first()[0] or 1  # all chunks but each collection's last are this long
    asked = cursors.select(*_COLL, sorting_text(F.col("cursor")).alias("sort")).distinct()

    # a collection's chunks by their first ids: a cursor belongs to the last one that starts at or before it
    by_first = Window.partitionBy(*_COLL).orderBy("sort", "is_cursor").rowsBetween(Window.unboundedPreceding, 0)
    bounds = chunks.select(*_COLL, F.col("first").alias("sort"), F.lit(0).alias("is_cursor"), "unit")
    met = bounds.unionByName(asked.withColumn("is_cursor", F.lit(1)).withColumn("unit", F.lit(None).cast("int")))
    homes = met.withColumn("unit", F.last("unit", ignorenulls=True).over(by_first)).where("is_cursor = 1").drop("is_cursor").checkpoint()

    # its place is that of the first point at or after it
    opened = read_units(chunks.join(homes.where("unit is not null").select("unit").distinct(), "unit", "left_semi"), folder)
    ahead = Window.partitionBy("unit").orderBy("sort", F.desc("is_cursor")).rowsBetween(0, Window.unboundedFollowing)
    inside = opened.select("unit", "sort", "position", F.lit(0).alias("is_cursor")).unionByName(
        homes.where("unit is not null").select("unit", "sort", F.lit(None).cast("bigint").alias("position"), F.lit(1).alias("is_cursor")).distinct())
    found = inside.withColumn("at", F.first("position", ignorenulls=True).over(ahead)).where("is_cursor = 1").select("unit", "sort", "at")
    after = chunks.select("unit", (F.col("start") + F.col("points")).alias("after"))
    starts = homes.join(found, ["unit", "sort"], "left").join(sized_broadcast(after), "unit", "left").select(
        *_COLL, "sort", F.coalesce("at", "after", F.lit(0)).alias("at"))

    # one place more than the page holds tells the next cursor
    places = starts.select(*_COLL, "sort", F.explode(F.sequence(F.col("at"), F.col("at") + size)).alias("place"), "at")
    listed = chunks.select(F.col("workspace").alias("_ws"), F.col("collection").alias("_coll"), "chunk", "unit", "part")
    placed = places.join(sized_broadcast(listed), F.col("workspace").eqNullSafe(F.col("_ws")) & (F.col("collection") == F.col("_coll"))
                         & (F.floor(F.col("place") / length) == F.col("chunk"))).select(*_COLL, "sort", "at", "place", "unit", "part").checkpoint()
    points = read_units(placed, folder).select("unit", F.col("position").alias("place"), "point_id", "payload")
    rows = placed.join(points, ["unit", "place"]).select(*_COLL, "sort", (F.col("place") - F.col("at")).cast("int").alias("position"), "point_id", "payload")
    pages = rows.groupBy(*_COLL, "sort").agg(
        F.collect_list(F.when(F.col("position") < size, F.struct("position", "point_id", "payload"))).alias("page"),
        F.max(F.when(F.col("position") == size, F.col("point_id"))).alias("next_cursor"))
    c = cursors.select("edit_id", F.col("workspace").alias("_ws"), F.col("collection").alias("_coll"), sorting_text(F.col("cursor")).alias("_sort"))
    same = F.col("workspace").eqNullSafe(F.col("_ws")) & (F.col("collection") == F.col("_coll")) & (F.col("sort") == F.col("_sort"))
    return c.join(pages, same).select("edit_id", F.explode("page").alias("p"), "next_cursor").select(
        "edit_id", "p.position", "p.point_id", "p.payload", "next_cursor")
