"""Exact search for many requests at once, without a row for each request and candidate.

A task takes a block of candidates and a block of requests of one scope and
keeps each request's best candidates, so what leaves it is bounded by the
requests. Matrix products find the candidates that may be among the best. The
scores of these are then summed element by element, as the column expressions in
:mod:`vectorbay.functions.vectors` do, so equal vectors tie exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorbay.functions import payload as pl
from vectorbay.functions import vectors
from vectorbay.functions.vectors import SIMILARITIES
from vectorbay.operators import ingest, search
from vectorbay.operators.blocks import meet_in_blocks
from vectorbay.operators.common import sized_broadcast
from vectorbay.operators.filter_matrix import ConditionIndex
from vectorbay.session import reliable_checkpoint_dir

CANDIDATES = 65536  # candidates in a block
REQUESTS = 8192  # requests in a block
AT_ONCE = 64  # requests whose products with a block of candidates are held at a time
SLICES = 64  # a bound on the best values comes from the smallest of up to so many values each
PAIRS = 65536  # pairs of a request and a candidate that are scored at a time


def scores(metric: str, vectors: np.ndarray, norms: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Score of each column of ``vectors`` against ``query``; ``norms`` are the columns' lengths."""
    total, length = np.zeros(vectors.shape[1]), 0.0
    for row, q in zip(vectors, query):
        if metric == "manhattan":
            total += np.abs(row - q)
        elif metric == "euclidean":
            total += (row - q) * (row - q)
        else:
            total += row * q
            length += q * q
    if metric == "euclidean":
        return np.sqrt(total)
    if metric != "cosine":
        return total
    scale = norms * np.sqrt(length)
    return np.divide(total, scale, out=np.zeros_like(total), where=scale != 0)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    total = np.zeros(vectors.shape[1])
    for row in vectors:
        total += row * row
    return np.sqrt(total)


def product_columns(metric: str, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What :func:`rough_orders` multiplies with: the columns in single precision, none longer than 1."""
    longest = norms.max() or 1
    if metric == "manhattan":
        return vectors
    if metric == "cosine":
        return (vectors * np.divide(1, norms, out=np.zeros_like(norms), where=norms != 0)).astype(np.float32)
    scaled = vectors / longest
    return (np.vstack([scaled, (norms / longest) ** 2]) if metric == "euclidean" else scaled).astype(np.float32)


def rough_orders(metric: str, vectors: np.ndarray, norms: np.ndarray, queries: np.ndarray,
                 columns: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Values that put the columns of ``vectors`` into nearly the order of :func:`scores`, best first, for each of ``queries``.

    Also returns by how much the values of each query may be wrong. ``columns``
    are :func:`product_columns`, for a caller that asks again and again.
    """
    if metric == "manhattan":
        return np.stack([scores(metric, vectors, norms, q) for q in queries]), np.zeros(len(queries))
    columns = product_columns(metric, vectors, norms) if columns is None else columns
    lengths = np.sqrt((queries * queries).sum(axis=1))[:, None]
    wrong = (queries.shape[1] + 8) * 2.0 ** -23  # twice what rounding each factor, product and sum can add up to
    if metric == "euclidean":  # squared distances without the query's own square, scaled so that no factor exceeds 2
        share = lengths / (norms.max() or 1)
        factors = np.hstack([-2 * queries / (norms.max() or 1), np.ones_like(lengths)]) / (1 + share)
        wrong *= 2
    else:
        factors = -np.divide(queries, lengths, out=np.zeros_like(queries), where=lengths != 0)
    return factors.astype(np.float32) @ columns, np.full(len(queries), wrong)


def may_be_best(rough: np.ndarray, wrong: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the values that may be among the ``bounds`` smallest of their row; infinite ones never are."""
    slices = max(1, min(SLICES, rough.shape[1] // (4 * int(bounds.max()))))
    width = rough.shape[1] // slices
    least = rough[:, :width].copy()
    for start in range(width, slices * width, width):
        np.minimum(least, rough[:, start:start + width], out=least)
    places = np.minimum(bounds, width) - 1
    limits = np.partition(least, np.unique(places), axis=1)[np.arange(len(rough)), places].astype(np.float64) + 2 * wrong
    limits[bounds > width] = np.inf
    limits = np.minimum(np.nextafter(limits.astype(rough.dtype), np.inf, dtype=rough.dtype), np.finfo(rough.dtype).max)
    return np.divmod(np.flatnonzero(rough <= limits[:, None]), rough.shape[1])


def id_places(ids: pd.Series) -> np.ndarray:
    """Place of each canonical id in the order of ids: integers by value, then UUIDs."""
    keys = ids.map(lambda i: (1, i) if len(i) == 36 else (0, i.zfill(16)))
    places = np.empty(len(keys), np.int64)
    places[sorted(range(len(keys)), key=keys.tolist().__getitem__)] = np.arange(len(keys))
    return places


def search_blocks(reqs: DataFrame, cands: DataFrame, scope_col: str, id_col: str, carried: str | None = None,
                  within: str | None = None, apart: bool = False) -> DataFrame:
    """Ranked hits of ``reqs`` among ``cands``, as :func:`search.search` gives them.

    ``reqs`` is :func:`search.answerable`. ``cands`` holds the scope's columns,
    ``id_col``, ``vector``, ``payload`` for filters and the column ``carried``.
    Both may hold a column ``within``, a part of the scope: a request then has
    a row for each part that it searches, and with ``apart`` ranks each part on
    its own. Returns query_id, q_vector, rank, ``id_col``, score, with_payload
    and the named columns. Only numbers of rows travel with the scores; what
    they stand for is fetched for the final hits.
    """
    reliable_checkpoint_dir(reqs.sparkSession)
    parts = [within] if within else []
    reqs = reqs.withColumn("_asked", F.monotonically_increasing_id()).checkpoint()
    told = ["query_id", "_asked", "skip_n", "top_k", "score_threshold", "metric", *parts]
    kept = {"vector": "vector", "payload": "_payload"}.get(carried, "_carried")
    fetched = [F.col(carried).alias(kept)] if carried and kept == "_carried" else []
    known = cands.select(id_col, "workspace", F.col(scope_col).alias("scope"), *parts, "vector", F.col("payload").alias("_payload"),
                         F.monotonically_increasing_id().alias("_row"), *fetched).checkpoint()  # read for block sizes, blocks and hits
    left = known.drop("_carried")
    right = reqs.select(*told, F.col("q_workspace").alias("workspace"), F.col("q_scope").alias("scope"), "q_vector", "f_conds")

    def best(c: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if not len(c) or not len(r):
            return pd.DataFrame({name: [] for name in [*told, id_col, "_row", "score", "_order"]})
        found = []
        vectors = np.ascontiguousarray(np.stack(c["vector"]).astype(np.float64).T)
        norms, places = _lengths(vectors), id_places(c[id_col])
        filtered = [i for i, conds in enumerate(r["f_conds"]) if len(conds)]
        passing = ConditionIndex([r["f_conds"].iloc[i] for i in filtered]).over(list(c["_payload"])) if filtered else None
        column = {row: i for i, row in enumerate(filtered)}
        bounds = (r["skip_n"] + r["top_k"]).to_numpy()
        for metric, alike in r.reset_index(drop=True).groupby("metric"):
            columns = product_columns(metric, vectors, norms)
            for start in range(0, len(alike), AT_ONCE):
                some = alike.iloc[start:start + AT_ONCE]
                queries, asked = np.stack(some["q_vector"]).astype(np.float64), some.index.to_numpy()
                rough, wrong = rough_orders(metric, vectors, norms, queries, columns)
                for i in np.flatnonzero(np.isin(asked, filtered)):
                    rough[i, ~passing(column[asked[i]])] = np.inf
                at, rows = may_be_best(rough, wrong, bounds[asked])
                score = np.concatenate([np.empty(0), *(
                    scores(metric, vectors[:, rows[x:x + PAIRS]], norms[rows[x:x + PAIRS]], queries.T[:, at[x:x + PAIRS]])
                    for x in range(0, len(rows), PAIRS))])
                order = -score if metric in SIMILARITIES else score
                ranked = np.lexsort((places[rows], order, at))
                at = at[ranked]
                first = np.arange(len(at)) - np.searchsorted(at, at) < bounds[asked[at]]
                ranked = ranked[first]
                found.append((asked[at[first]], rows[ranked], score[ranked], order[ranked]))
        asked, rows, score, order = (np.concatenate(x) for x in zip(*found))
        hits = r[told].iloc[asked].reset_index(drop=True)
        return hits.assign(**{id_col: c[id_col].to_numpy()[rows], "_row": c["_row"].to_numpy()[rows], "score": score, "_order": order})

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in reqs.select(*told).schema), f"{id_col} string",
                        "_row bigint", "score double", "_order double"])
    hits = meet_in_blocks(left, right, ["workspace", "scope", *parts], CANDIDATES, REQUESTS, best, schema)
    hits = hits.where(search.passes_threshold(F.col("metric"), F.col("score"), F.expr("nullif(score_threshold, double('NaN'))")))
    bound = search.request_stats(reqs)[1]
    placed = search.ranked(hits, id_col, max(bound, 1), ["query_id", *(parts if apart else [])])
    placed = placed.where("_rn > skip_n and _rn <= skip_n + top_k").select(
        "query_id", "_asked", (F.col("_rn") - F.col("skip_n")).cast("int").alias("rank"), id_col, "score", *parts, "_row")
    if carried:
        placed = placed.join(known.select("_row", F.col(kept).alias(carried)), "_row")
    return placed.join(reqs.select("_asked", "q_vector", "with_payload"), "_asked").drop("_asked", "_row")


def _unfiltered(k: int) -> list[Column]:
    """Request columns that ask for the ``k`` best candidates of all."""
    return [F.lit(k).alias("top_k"), F.lit(0).alias("skip_n"), F.lit(None).cast("double").alias("score_threshold"),
            F.lit(False).alias("with_payload"), F.array().cast(T.ArrayType(pl.COND_TYPE)).alias("f_conds")]


def search_exact(requests: DataFrame, points: DataFrame, scopes: DataFrame) -> DataFrame:
    """Hits of every exact request on a collection: rank, point id, score and optional payload."""
    reqs = search.answerable(requests, scopes, "collection", exact=True)
    hits = search_blocks(reqs, points, "collection", "point_id", "payload")
    return hits.select("query_id", "rank", "point_id", "score", F.when(F.col("with_payload"), F.col("payload")).alias("payload"))


def search_metrics(requests: DataFrame, points: DataFrame, scopes: DataFrame) -> DataFrame:
    """The top-k hits of each exact request, each with its score under all four metrics."""
    reqs = search.answerable(requests, scopes, "collection", exact=True).withColumns(
        {"skip_n": F.lit(0), "score_threshold": F.lit(None).cast("double")})
    hits = search_blocks(reqs, points, "collection", "point_id", "vector")
    v, q = F.col("vector"), F.col("q_vector")
    return hits.select("query_id", "point_id", vectors.cosine(v, q).alias("cosine"), vectors.dot(v, q).alias("dot"),
                       vectors.euclidean(v, q).alias("euclidean"), vectors.manhattan(v, q).alias("manhattan"))


def knn_join_keyed(requests: DataFrame, points: DataFrame, scopes: DataFrame, key: str = "category", k: int = 5) -> DataFrame:
    """For each exact request, the k best points within each string value of a payload key.

    Filter, threshold and offset of the request are not used; values are
    compared as exact strings, and points whose value is missing or not a
    string take no part.
    """
    reliable_checkpoint_dir(points.sparkSession)
    a = search.annotate_requests(requests, scopes)
    reqs = a.where((F.col("s_kind") == "collection") & F.col("exact")
                   & (F.coalesce(F.col("reason"), F.lit("OK")).isin("OK", "FILTER", "BAD_LIMIT")))
    reqs = reqs.select("query_id", F.col("workspace").alias("q_workspace"), F.col("scope").alias("q_scope"),
                       F.col("vector").alias("q_vector"), "metric", *_unfiltered(k))
    cands = points.select("workspace", "collection", "point_id", "vector", F.lit(None).cast("string").alias("payload"),
                          pl.string_at(F.col("payload"), key).alias("category")).where("category is not null").checkpoint()
    values = cands.select(F.col("workspace").alias("_ws"), F.col("collection").alias("_coll"),
                          F.col("category").alias("_value")).distinct()
    each = reqs.join(values, F.col("q_workspace").eqNullSafe(F.col("_ws")) & (F.col("q_scope") == F.col("_coll"))).select(
        *reqs.columns, F.col("_value").alias("category"))
    hits = search_blocks(each, cands, "collection", "point_id", within="category", apart=True)
    return hits.select("query_id", "category", "rank", "point_id", "score")


def search_impact(requests: DataFrame, points: DataFrame, edited: DataFrame, scopes: DataFrame) -> DataFrame:
    """Hits of the exact requests that ``edited`` points lose, gain or move against ``points``, with both ranks."""
    old, new = (search_exact(requests, p, scopes).select("query_id", "point_id", F.col("rank").alias(name))
                for p, name in ((points, "old_rank"), (edited, "new_rank")))
    both = old.join(new, ["query_id", "point_id"], "full").where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
    change = F.when(F.col("new_rank").isNull(), "lost").when(F.col("old_rank").isNull(), "gained").otherwise("moved")
    return both.select("query_id", "point_id", change.alias("change"), "old_rank", "new_rank")


def category_fill(points: DataFrame, scopes: DataFrame, k: int = 10, key: str = "category") -> DataFrame:
    """For each point without a category, the one that most of its ``k`` best labelled points carry.

    A label is a string with more than white space at the payload's top-level
    ``key``. Scores are by the collection's metric. Of equally frequent labels
    the one with the best neighbour wins. Collections without a label give no rows.
    """
    reliable_checkpoint_dir(points.sparkSession)
    label = pl.string_at(F.col("payload"), key)
    known = points.select(
        F.monotonically_increasing_id().alias("query_id"), "workspace", "collection", "point_id", "vector",
        F.when(label.rlike(r"(?U)\S"), label).alias("category")).checkpoint()
    metric = ingest.collection_registry(scopes).select("s_workspace", "s_name", "metric")
    asked = known.where("category is null").join(sized_broadcast(metric), F.col("workspace").eqNullSafe(F.col("s_workspace"))
                                                 & (F.col("collection") == F.col("s_name")))
    reqs = asked.select(
        "query_id", F.col("workspace").alias("q_workspace"), F.col("collection").alias("q_scope"), F.col("vector").alias("q_vector"),
        "metric", *_unfiltered(k))
    labelled = known.where("category is not null").select(
        "workspace", "collection", "point_id", "vector", F.lit(None).cast("string").alias("payload"), "category")
    hits = search_blocks(reqs, labelled, "collection", "point_id", "category")
    votes = hits.groupBy("query_id", "category").agg(F.count("*").cast("int").alias("votes"), F.min("rank").alias("first"))
    best = votes.groupBy("query_id").agg(F.max_by(F.struct("category", "votes"), F.struct("votes", -F.col("first"))).alias("best"))
    return known.select("query_id", "workspace", "collection", "point_id").join(best, "query_id").select(
        "workspace", "collection", "point_id", "best.category", "best.votes")
