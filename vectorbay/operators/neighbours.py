"""Exact k-nearest-neighbour self-join inside groups, computed in blocks.

Every item of a group is compared with every other item of the same group,
which is quadratic work by nature. It is split so that no task ever holds a
whole group and no (item, item) pair is ever a row:

1. each group of ``n`` items is cut into ``ceil(n / block_size)`` blocks by
   a hash of the item id, so a hot group with a third of all rows becomes
   many equal-sized blocks;
2. every item is sent once as a query of its own block and once as a
   candidate to every query block of its group;
3. one Arrow task per (group, query block, candidate block) scores the two
   blocks with matrix products in NumPy and keeps each query's best ``k``
   candidates, so copies of one vector give no more rows than others;
4. a bounded ``row_number`` window merges the per-block lists into the
   final top ``k`` per item, ties broken by ascending neighbour id.

The shuffled volume is ``items x blocks`` rows, not ``items x items`` pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorbay.functions import ids
from vectorbay.operators.block_search import id_places
from vectorbay.operators.common import sized_broadcast

BLOCK_SIZE = 8192  # items per block
QUERIES = 64  # queries of a block that are scored at a time
SLACK = 1e-12  # how far the product of two vectors of length 1 may be from their cosine
RUN = 64  # neighbouring scores of which only the best is looked at first

_HIT_SCHEMA = T.StructType([
    T.StructField("_g", T.LongType()),
    T.StructField("_id", T.StringType()),
    T.StructField("_nb", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def _cosines(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Cosine similarity of each row of ``q`` with the same row of ``c``; 0 where a norm is 0. Equal vectors tie exactly."""
    total, q_length, c_length = np.zeros(len(q)), np.zeros(len(q)), np.zeros(len(q))
    for x, y in zip(q.T, c.T):
        total += x * y
        q_length += x * x
        c_length += y * y
    scale = np.sqrt(q_length) * np.sqrt(c_length)
    return np.divide(total, scale, out=np.zeros_like(total), where=scale != 0)


def _unit(v: np.ndarray) -> np.ndarray:
    """The rows at length 1; zero rows stay."""
    norms = np.linalg.norm(v, axis=1)[:, None]
    return np.divide(v, norms, out=np.zeros_like(v), where=norms != 0)


def _kth_best(s: np.ndarray, k: int) -> np.ndarray:
    """For each row a value that at least its ``k`` best scores reach, and hardly any other.

    Long rows are cut into runs: the ``k``-th best of their maxima is such a value.
    """
    runs = s.shape[1] // RUN
    if runs > k:
        s = s[:, :runs * RUN].reshape(len(s), runs, RUN).max(axis=2)
    if s.shape[1] <= k:
        return np.full(len(s), -np.inf)
    return np.partition(s, -k, axis=1)[:, -k]


def _no_hits() -> pd.DataFrame:
    return pd.DataFrame({"_g": pd.Series([], dtype="int64"), "_id": pd.Series([], dtype=object),
                         "_nb": pd.Series([], dtype=object), "score": pd.Series([], dtype="float64")})


def _block_top(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["_role"] == 0]
        c = pdf[pdf["_role"] == 1]
        if q.empty or c.empty:
            return _no_hits()
        qv = np.stack([np.asarray(v, dtype=np.float64) for v in q["_vec"]])
        cv = np.stack([np.asarray(v, dtype=np.float64) for v in c["_vec"]])
        q_ids, c_ids = q["_id"].to_numpy(), c["_id"].to_numpy()
        own, places = pd.Index(c_ids).get_indexer(q_ids), id_places(c["_id"])
        q_unit, c_unit = _unit(qv), _unit(cv)
        found = []
        for start in range(0, len(qv), QUERIES):
            s = q_unit[start:start + QUERIES] @ c_unit.T
            mine = own[start:start + len(s)]
            s[np.flatnonzero(mine >= 0), mine[mine >= 0]] = -np.inf  # an item is not its own neighbour
            rows, cols = np.nonzero(s >= np.maximum(_kth_best(s, k) - SLACK, -2)[:, None])
            score = _cosines(qv[rows + start], cv[cols])
            order = np.lexsort((places[cols], -score, rows))
            rows, cols, score = rows[order], cols[order], score[order]
            best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            found.append((rows[best] + start, cols[best], score[best]))
        rows, cols, score = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"_g": np.full(len(rows), pdf["_g"].iloc[0], np.int64), "_id": q_ids[rows], "_nb": c_ids[cols],
                             "score": score})
    return run


def knn_self_join(items: DataFrame, group_cols: list[str], id_col: str, vector_col: str,
                  k: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per item, its ``k`` most cosine-similar other items of the same group.

    ``items`` has one row per (group, id). Returns ``group_cols``,
    ``id_col``, ``rank`` (from 1), ``neighbour_id`` and ``score``. Null
    group values are a group of their own.
    """
    groups = items.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    groups = groups.withColumn("_g", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                                  for c in group_cols], F.lit(len(group_cols))))
    groups = groups.withColumn("_blocks", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size)))
                               .cast("int"))
    g = sized_broadcast(groups.select(*[F.col(c).alias(f"_k_{c}") for c in group_cols],
                                      "_g", "_blocks"))
    cond = None
    for c in group_cols:
        e = items[c].eqNullSafe(g[f"_k_{c}"])
        cond = e if cond is None else cond & e
    x = items.join(g, cond).select(
        "_g", "_blocks", F.col(id_col).alias("_id"), F.col(vector_col).alias("_vec"),
        F.pmod(F.xxhash64(F.col(id_col)), F.col("_blocks")).cast("int").alias("_own"))
    blocks = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    # a query meets every candidate block of its group, a candidate every query block,
    # so each (group, query block, candidate block) task is one block pair
    queries = x.select("_g", F.col("_own").alias("_qb"), blocks.alias("_cb"),
                       F.lit(0).alias("_role"), "_id", "_vec")
    cands = x.select("_g", blocks.alias("_qb"), F.col("_own").alias("_cb"),
                     F.lit(1).alias("_role"), "_id", "_vec")
    both = queries.unionByName(cands)
    hits = both.groupBy("_g", "_qb", "_cb").applyInPandas(_block_top(k), _HIT_SCHEMA)
    w = Window.partitionBy("_g", "_id").orderBy(F.col("score").desc(), *ids.id_sort_cols(F.col("_nb")))
    top = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    keys = g.select(*[F.col(f"_k_{c}").alias(c) for c in group_cols], "_g")
    return top.join(keys, ["_g"]).select(
        *group_cols, F.col("_id").alias(id_col), F.col("rank").cast("int").alias("rank"),
        F.col("_nb").alias("neighbour_id"), "score")
