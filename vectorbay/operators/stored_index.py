"""An approximate-search index on storage that follows the upsert feed.

Each collection's points lie in cells around centroids, one folder for each
cell, and every version of the index lists its cells with their centroids
(see :mod:`vectorbay.sources.published`). An update takes any accepted rows:
it finds the points that they change, moves those to their nearest cells and
rewrites only the cells that lose or gain a point. A search opens only the
folders of the cells that its requests probe.

Small collections have one cell, which makes their searches exact. When a
collection has outgrown its cells, an update clusters that collection anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorbay.operators import approximate, search
from vectorbay.operators.common import sized_broadcast
from vectorbay.session import reliable_checkpoint_dir
from vectorbay.sources.published import part_path, publish, published, write_part

POINTS_PER_CELL = 256  # a collection gets a cell for each so many points, up to the limit
MAX_CELLS = approximate.SEARCH_CELLS
OUTGROWN = 4  # a collection that should have so many times its cells is clustered anew
FILE_POINTS = 1 << 20  # points of a cell in one file

_COLL = ["workspace", "collection"]
POINT_COLUMNS = [*_COLL, "point_id", "vector", "payload", "batch_id", "pos"]
_CELLS_DDL = ("workspace string, collection string, cell int, centroid array<double>, part string, unit bigint, "
              "points bigint")


def _same_collection(a: DataFrame, b: DataFrame):
    return a["workspace"].eqNullSafe(b["workspace"]) & (a["collection"] == b["collection"])


def _same_point(a: DataFrame, b: DataFrame):
    return _same_collection(a, b) & (a["point_id"] == b["point_id"])


def index_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of the newest index in ``folder``: collection, centroid, place on storage and size."""
    cells = published(spark, folder)
    return spark.createDataFrame([], _CELLS_DDL) if cells is None else cells.drop("version")


def read_cells(cells: DataFrame, folder: str) -> DataFrame:
    """The points of the given cells, with their ``cell``; no other file is opened.

    The list of folders comes to the driver. It has one entry for each cell.
    """
    spark = cells.sparkSession
    paths = [f"{part_path(folder, r['part'])}/unit={r['unit']}" for r in cells.select("part", "unit").distinct().collect()]
    if paths:
        return spark.read.parquet(*paths)
    return spark.createDataFrame([], "workspace string, collection string, point_id string, vector array<float>, "
                                     "payload string, batch_id bigint, pos int, cell int")


def _write_cells(points: DataFrame, centroids: DataFrame, folder: str) -> DataFrame:
    """Write ``points``, which carry their ``cell``, as one folder for each cell; returns the list of cells."""
    spark = points.sparkSession
    numbered = centroids.select(*_COLL, "cell", "centroid", F.row_number().over(
        Window.orderBy(*_COLL, "cell")).cast("bigint").alias("unit"))  # one row for each cell
    sizes = points.groupBy(*_COLL, "cell").agg(F.count("*").alias("points"))
    listed = numbered.join(sizes, _same_collection(numbered, sizes) & (numbered["cell"] == sizes["cell"])).select(
        *[numbered[c] for c in numbered.columns], "points").checkpoint()
    units = sized_broadcast(listed.select(*_COLL, "cell", "unit", "points"))
    rows = points.join(units, _same_collection(points, units) & (points["cell"] == units["cell"])).select(
        *[points[c] for c in [*POINT_COLUMNS, "cell"]], "unit",
        F.pmod(F.xxhash64("point_id"), F.ceil(F.col("points") / FILE_POINTS)).alias("_file"))
    part = write_part(rows.repartition("unit", "_file").drop("_file"), folder, ["unit"])
    return spark.createDataFrame([], _CELLS_DDL).unionByName(listed.withColumn("part", F.lit(part)))


def update_index(points: DataFrame, folder: str, points_per_cell: int = POINTS_PER_CELL,
                 max_cells: int = MAX_CELLS) -> int:
    """Bring the index in ``folder`` up to date with ``points``; returns how many of them it took.

    ``points`` holds one row per point, the newest of the rows that are new.
    A point replaces the stored one if its (batch_id, pos) is higher, so rows
    may arrive in any order and again. The first call writes the index; a call
    that changes nothing writes nothing.
    """
    spark = points.sparkSession
    reliable_checkpoint_dir(spark)
    cells = index_cells(spark, folder).checkpoint()
    stored = read_cells(cells, folder)
    known = stored.select(*_COLL, "point_id", F.struct("batch_id", "pos").alias("_at"), F.col("cell").alias("old_cell"))
    changed = points.select(*POINT_COLUMNS).join(known, _same_point(points, known), "left").where(
        F.col("_at").isNull() | (F.struct("batch_id", "pos") > F.col("_at"))).select(
        *[points[c] for c in POINT_COLUMNS], "old_cell").checkpoint()
    taken = changed.count()
    if not taken:
        return 0

    sizes = (cells.select(*_COLL, "points", F.lit(1).alias("have"))
             .unionByName(changed.where("old_cell is null").select(*_COLL, F.lit(1).cast("bigint").alias("points"), F.lit(0).alias("have")))
             .groupBy(*_COLL).agg(F.sum("points").alias("points"), F.sum("have").alias("have")))
    wanted = F.greatest(F.lit(1), F.least(F.lit(max_cells), F.floor(F.col("points") / points_per_cell)))
    anew = sizes.withColumn("cells", wanted.cast("int")).where(
        (F.col("have") == 0) | (F.col("cells") >= F.col("have") * OUTGROWN)).checkpoint()

    # collections that keep their cells: only the cells that lose or gain a point are written again
    steady = changed.join(sized_broadcast(anew), _same_collection(changed, anew), "left_anti")
    moved = approximate.assign(steady, cells.select(*_COLL, "cell", "centroid")).checkpoint()
    touched = (moved.select(*_COLL, "cell").unionByName(moved.where("old_cell is not null").select(*_COLL, F.col("old_cell").alias("cell")))
               .distinct())
    rewritten = cells.join(touched, _same_collection(cells, touched) & (cells["cell"] == touched["cell"]), "left_semi")
    regrouped = cells.join(anew, _same_collection(cells, anew), "left_semi")

    def remaining(of: DataFrame) -> DataFrame:
        old = read_cells(of, folder)
        return old.join(changed, _same_point(old, changed), "left_anti").select(*POINT_COLUMNS, "cell")

    new = changed.join(sized_broadcast(anew), _same_collection(changed, anew), "left_semi").select(*POINT_COLUMNS)
    whole = new.unionByName(remaining(regrouped).drop("cell"))
    sized = whole.join(sized_broadcast(anew), _same_collection(whole, anew)).select(
        *[whole[c] for c in POINT_COLUMNS], "cells")
    centroids = approximate.sample_centroids(sized, max_cells).checkpoint()
    placed = approximate.assign(whole, centroids).select(*POINT_COLUMNS, "cell")
    rows = placed.unionByName(moved.select(*POINT_COLUMNS, "cell")).unionByName(remaining(rewritten))
    written = _write_cells(rows, centroids.unionByName(rewritten.select(*_COLL, "cell", "centroid")), folder)
    gone = rewritten.unionByName(regrouped).select("part", "unit")
    publish(cells.join(gone, ["part", "unit"], "left_anti").unionByName(written), folder)
    return taken


def search_index(requests: DataFrame, scopes: DataFrame, folder: str,
                 default_nprobe: int = approximate.DEFAULT_NPROBE) -> DataFrame:
    """Hits of every inexact request on a collection, answered from the index in ``folder``.

    A request probes the ``nprobe`` cells nearest to its vector. Filters,
    thresholds, skips and the order of hits are those of exact search.
    """
    spark = requests.sparkSession
    reqs = search.answerable(requests, scopes, "collection", exact=False)
    cells = index_cells(spark, folder)
    probes = approximate.probe_cells(reqs, cells, default_nprobe).select(
        F.col("q_workspace").alias("workspace"), F.col("q_scope").alias("collection"), F.col("_cell").alias("cell")).distinct()
    opened = cells.join(probes, _same_collection(cells, probes) & (cells["cell"] == probes["cell"]), "left_semi")
    hits = approximate.ivf_search(reqs, read_cells(opened, folder), cells, default_nprobe)
    return hits.select("query_id", "rank", "point_id", "score")
