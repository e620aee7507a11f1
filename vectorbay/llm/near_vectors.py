"""Near-duplicate vectors, found by sorting them along random projections.

A pass hashes each vector to the signs of 63 random projections and sorts by
them, first sign first. Close vectors agree on most signs, so they often land
in one window of the sorted order, where all are compared. Other passes draw
other projections; their number follows from the number of vectors, so that
pairs at the threshold are missed as rarely in large tables as in small ones.
Windows only tie vectors into groups; links are then counted inside whole
groups, so no window limits them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorbay.llm.components import connected_components
from vectorbay.llm.simhash import forest
from vectorbay.operators.common import global_positions, sized_broadcast
from vectorbay.session import reliable_checkpoint_dir

SIGNS = 63  # random projections in a key
WINDOW = 1024  # vectors that a window adds; each is compared with at least as many that follow
BLOCK = 1024  # members of a group that a task counts links for at a time
MISSED = 0.005  # share of pairs at the threshold that all passes may miss
SLACK = 1e-6  # radians; vectors this close to a bound are compared


def usable(vector: Column) -> Column:
    """``vector`` if it holds finite components only and not just zeros, else null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(vector, lambda x: x != 0), vector)


def passes_needed(vectors: int, threshold: float, missed: float = MISSED) -> int:
    """Passes after which pairs at the ``threshold`` have missed every common window with odds of ``missed``.

    A pair shares a window if it agrees on as many signs as it takes to tell windows apart.
    """
    agree = 1 - math.acos(threshold) / math.pi
    signs = max(0.0, math.log2(max(vectors, 1) / WINDOW))
    odds = agree ** signs
    return 1 if odds >= 1 - missed else math.ceil(math.log(missed) / math.log1p(-odds))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def add_keys(vectors: DataFrame, passes: int) -> DataFrame:
    """(node, size, keys) for (node, v): one sorting key for each pass."""

    def run(batches):
        drawn = {}
        for b in batches:
            sizes = np.diff(b.column(1).offsets.to_numpy())
            flat = b.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(sizes)
            keys = np.empty((len(sizes), passes), np.int64)
            for size in np.unique(sizes).tolist():
                if size not in drawn:
                    drawn[size] = np.random.default_rng(size).normal(size=(size, passes * SIGNS))
                rows = np.flatnonzero(sizes == size)
                signs = flat[(ends[rows] - size)[:, None] + np.arange(size)] @ drawn[size] > 0
                keys[rows] = signs.reshape(len(rows), passes, SIGNS) @ (1 << np.arange(SIGNS, dtype=np.int64)[::-1])
            starts = pa.array(np.arange(len(sizes) + 1) * passes, pa.int32())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes.astype(np.int32)), pa.ListArray.from_arrays(
                starts, pa.array(keys.ravel()))], ["node", "size", "keys"])

    return vectors.select("node", "v").mapInArrow(run, "node bigint, size int, keys array<bigint>")


def window_links(vectors: DataFrame, threshold: float, passes: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect the vectors of (node, v) linked inside the windows of all passes."""
    keys = add_keys(vectors, passes).select("node", "size", F.posexplode("keys").alias("pass", "key")).checkpoint()
    placed = global_positions(keys, [F.col("key"), F.col("node")], ["pass", "size"])
    own = F.floor(F.col("position") / WINDOW)
    seats = F.array(F.struct(own.alias("window"), F.lit(False).alias("after")),
                    F.struct((own - 1).alias("window"), F.lit(True).alias("after")))
    seated = placed.select("node", "pass", "size", F.explode(seats).alias("s")).select("node", "pass", "size", "s.*")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("after")
        own_rows = table.num_rows - int(np.count_nonzero(table["after"].to_numpy()))
        v, node = _matrix(table["v"]), table["node"].to_numpy()
        a, b = np.nonzero(_cosines(v[:own_rows], v) >= threshold) if own_rows else (np.arange(0),) * 2
        root = forest(len(v), iter([(a[a != b], b[a != b])]))
        tied = root != np.arange(len(root))
        return pa.table({"a": node[tied], "b": node[root[tied]]})

    return seated.join(vectors.select("node", "v"), "node").groupBy("pass", "size", "window").applyInArrow(
        compare, "a bigint, b bigint")


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``n``, the copies of other vectors in its group that are linked to it.

    ``members`` holds node, v, copies and root, the group. Vectors within half
    the threshold's angle of their group's mean are linked to each other, so
    only the others are compared: each with the whole group, in blocks.
    """
    unit = F.transform("v", lambda x: x.cast("double") / F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, y: s + y.cast("double") * y)))
    units = members.withColumn("u", unit)
    means = units.groupBy("root").agg(vector_to_array(Summarizer.mean(array_to_vector("u"))).alias("mean"))
    dot = F.aggregate(F.zip_with("u", "mean", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda s, x: s + x * x))
    angle = F.acos(F.least(F.lit(1.0), dot / length))
    core = F.coalesce(angle <= math.acos(threshold) / 2 - SLACK, F.lit(False))
    told = units.join(sized_broadcast(means), "root").select("node", "v", "copies", "root", core.alias("core")).checkpoint()
    sizes = told.groupBy("root").agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_copies"),
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.ceil(F.count_if(~F.col("core")) / BLOCK).alias("outer_blocks"))
    sized = told.join(sized_broadcast(sizes), "root")
    sure = sized.where("core").select("node", (F.col("core_copies") - F.col("copies")).alias("n"))

    # small groups share a task; the blocks of a large one meet pairwise
    mixed = F.xxhash64("node")
    tasks = F.lit(told.count() // BLOCK + 1)
    shared = F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), tasks))
    open_groups = sized.where("outer_blocks > 0").select(
        "node", "v", "copies", "root", "core", "blocks", "outer_blocks", (F.col("blocks") > 1).alias("large"),
        shared.alias("task"), F.size("v").alias("size"))
    kept = ["node", "v", "copies", "root", "core", "large", "task", "size"]

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    rows = open_groups.select(*kept, F.pmod(mixed, "blocks").alias("i"), each("outer_blocks").alias("j"), F.lit(False).alias("outer"))
    outer = open_groups.where("not core").select(*kept, each("blocks").alias("i"), F.pmod(mixed, "outer_blocks").alias("j"), F.lit(True).alias("outer"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("outer")
        cut = table.num_rows - int(np.count_nonzero(table["outer"].to_numpy()))
        v = _matrix(table["v"])
        node, root, copies, core = (table[c].to_numpy() for c in ("node", "root", "copies", "core"))
        total = np.zeros(len(v), np.int64)
        for start in range(0, cut, BLOCK):
            part = slice(start, min(start + BLOCK, cut))
            linked = (_cosines(v[part], v[cut:]) >= threshold) & (root[part, None] == root[cut:])
            linked &= node[part, None] != node[cut:]
            total[part] = linked @ copies[cut:]
            total[cut:] += (copies[part] * core[part]) @ linked
        return pa.table({"node": node, "n": total})

    compared = rows.unionByName(outer).groupBy("large", "task", "size", "i", "j").applyInArrow(compare, "node bigint, n bigint")
    return sure.unionByName(compared).groupBy("node").agg(F.sum("n").alias("n"))


def near_vectors(rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """All columns of ``rows`` with ``n_links`` and ``component_id``, replacing columns of those names.

    ``rows`` holds vec_id and ``embedding``, an array of numbers. Rows are
    linked when the cosine of their vectors is at least ``threshold``, a
    number above 0. ``n_links`` counts the linked other rows and
    ``component_id`` is the smallest vec_id that links lead to, the row's own
    included. Null, empty and zero vectors and those with a null or non-finite
    component have no links; vectors of different length aren't linked.
    Repeated rows are linked copies, and a null vec_id is never the smallest.
    """
    reliable_checkpoint_dir(rows.sparkSession)
    rows = rows.drop("n_links", "component_id")
    marked = rows.withColumn("_v", usable(F.col("embedding")))
    vectors = (marked.where("_v is not null").groupBy(F.col("_v").alias("v"))
               .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
               .select(F.monotonically_increasing_id().alias("node"), "*").checkpoint())
    edges = window_links(vectors, threshold, passes_needed(vectors.count(), threshold))
    grouped = vectors.join(connected_components(edges), "node").checkpoint()
    links = count_links(grouped.select("node", "v", "copies", "root"), threshold)
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    near = grouped.select("node", "root").join(sized_broadcast(firsts), "root").join(links, "node").select("node", "n", "component_id")
    found = vectors.join(near, "node", "left").select(
        "v", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(found, F.col("_v") == F.col("v"), "left").select(
        *rows.columns, F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
