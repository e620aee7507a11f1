"""Exact top-k inner-product search by pivot-table elimination.

Distances from every vector to a set of pivots are computed once. By the
triangle inequality their largest difference for a query and a candidate is
a lower bound of the distance between the two, and so an upper bound of
their inner product. Each query evaluates candidates in the order of their
bounds and stops at the first bound below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIVOTS = 32
PIVOT_SAMPLE = 2000  # vectors from which the pivots are chosen
CANDIDATES = 32_768  # vectors that one task holds at a time
QUERIES = 2048  # queries that one task answers at a time
EXACT = 2.0 ** 52  # float64 adds integers below this without loss


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far from each other, found one after another."""
    if not len(sample):
        return sample
    chosen = [int(np.argmax(((sample - sample.mean(axis=0)) ** 2).sum(axis=1)))]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if nearest.max() == 0:
            break
        chosen.append(int(np.argmax(nearest)))
    return sample[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
          pivots: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's ``k`` best candidates, ties to the smaller id.

    Vectors hold integers. Where products are too large for exact floats,
    all candidates are evaluated in integers of any size.
    """
    out = []
    largest = max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0))
    exact = float(largest) ** 2 * max(1, vectors.shape[1]) < EXACT
    real, real_queries = vectors.astype(float), queries.astype(float)
    if exact and len(pivots):
        table, query_table = pivot_distances(real, pivots), pivot_distances(real_queries, pivots)
        norms = (real ** 2).sum(axis=1)
    for row, (query_id, q) in enumerate(zip(query_ids, queries)):
        if exact and len(pivots):
            apart = np.abs(table - query_table[row]).max(axis=1)
            bound = (norms + (real_queries[row] ** 2).sum() - apart ** 2) / 2
            bound += 1e-6 * (np.abs(bound) + norms + 1)  # rounding must not lower a bound
            order = np.argsort(-bound)
        else:
            bound, order = np.full(len(ids), np.inf), np.arange(len(ids))
        best_ids, best = np.empty(0, ids.dtype), np.empty(0, np.int64)
        at, step = 0, 16 * k
        while at < len(order) and (len(best) < k or bound[order[at]] >= best[-1]):
            chunk = order[at:at + step]
            chunk = chunk[ids[chunk] != query_id]
            scores = (real[chunk] @ real_queries[row]).astype(np.int64) if exact else (
                vectors[chunk].astype(object) * q.astype(object)).sum(axis=1)
            best_ids, best = np.concatenate([best_ids, ids[chunk]]), np.concatenate([best, scores])
            keep = np.lexsort((best_ids, -best.astype(object) if not exact else -best))[:k]
            best_ids, best = best_ids[keep], best[keep]
            at, step = at + step, step * 2
        out += [(int(query_id), int(i), int(s)) for i, s in zip(best_ids, best)]
    return out


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both inputs hold ``vec_id`` and ``v``, an array of integers. A query
    meets every vector of its own length but those with its own id. Rows
    with a null id or vector or a null component take no part; an id that is repeated
    counts once, with its smallest vector. Queries and candidates meet in
    blocks of bounded size; each block yields k rows a query, and the best
    of those are ranked.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()
                         & ~F.coalesce(F.exists("v", lambda x: x.isNull()), F.lit(False)))
                .groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("size", F.size("v")))

    candidates, asked = usable(vectors), usable(queries)
    n, m = candidates.count(), asked.count()
    slices, groups = max(1, math.ceil(n / CANDIDATES)), max(1, math.ceil(m / QUERIES))
    sample = (candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("size", "v").toPandas())
    pivots = {size: choose_pivots(np.array(g["v"].tolist(), dtype=float).reshape(len(g), size))
              for size, g in sample.groupby("size")}

    def block(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        # both sides need keys of one type: equal numbers of different types are dealt to different tasks
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def meet(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            size = int(key[0])
            found = top_k(left["vec_id"].to_numpy(), np.array(left["v"].tolist(), np.int64).reshape(len(left), size),
                          right["vec_id"].to_numpy(), np.array(right["v"].tolist(), np.int64).reshape(len(right), size),
                          pivots.get(size, np.empty((0, size))), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["size", "query_group", "slice"]
    found = (block(asked, "query_group", groups, "slice", slices).groupBy(*keys)
             .cogroup(block(candidates, "slice", slices, "query_group", groups).groupBy(*keys))
             .applyInPandas(meet, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_integers(vector, factor: int = 1024):
    """Components times ``factor``, rounded down; null where the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))
