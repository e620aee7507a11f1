"""Exact similarity search for a table of requests, and its relatives.

Each request names a scope (a collection or a memory namespace), a query
vector, ``top_k``, ``skip_n``, an optional ``score_threshold`` and an
optional filter. Per request the steps are: filter, score, threshold,
order by score (ties by ascending id, integers numerically before UUIDs),
skip, take.

Plan: requests are joined to the candidate points of their scope on
(workspace, scope name). The request side is broadcast after a size check,
so the point side is scanned in place and never shuffled for the join.
Scores are JVM array expressions. The per-request ranking is a
``row_number`` window bounded by a literal (the largest skip + k over all
requests), which lets Spark keep a partial top-k in every task before the
shuffle on ``query_id``; the exact per-request bounds are applied after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorbay.functions import ids, vectors
from vectorbay.operators import filters
from vectorbay.operators.common import broadcast_if, size_and_max, sized_broadcast


def scope_registry(scopes: DataFrame) -> DataFrame:
    """Collections and namespaces, one row per (workspace, name).

    When a name is registered twice in one workspace the collection, then
    the lowest scope_id, is the one requests resolve to.
    """
    ranked = scopes.withColumn("_r", F.row_number().over(
        Window.partitionBy("workspace", "name").orderBy("kind", "scope_id")))
    return ranked.where(F.col("_r") == 1).select(
        "scope_id", F.col("workspace").alias("s_workspace"), F.col("name").alias("s_name"),
        F.col("kind").alias("s_kind"), F.col("dimension").alias("s_dimension"),
        vectors.canonical_metric(F.col("distance")).alias("metric"))


def annotate_requests(requests: DataFrame, scopes: DataFrame) -> DataFrame:
    """Requests with their scope's kind, metric and dimension, parsed filter and first problem.

    ``reason`` is the first of UNKNOWN_SCOPE, DIMENSION, NOT_FINITE,
    BAD_LIMIT, FILTER that applies, or null for an answerable request.
    """
    reg = scope_registry(scopes)
    r = requests.join(reg, requests["workspace"].eqNullSafe(reg["s_workspace"])
                      & (requests["scope"] == reg["s_name"]), "left")
    r = filters.with_parsed_filter(r)
    reason = (F.when(F.col("scope_id").isNull(), F.lit("UNKNOWN_SCOPE"))
              .when(F.size("vector") != F.col("s_dimension"), F.lit("DIMENSION"))
              .when(~vectors.all_finite(F.col("vector")), F.lit("NOT_FINITE"))
              .when((F.col("top_k") < 1) | (F.col("skip_n") < 0), F.lit("BAD_LIMIT"))
              .when(F.col("f_reason").isNotNull(), F.lit("FILTER")))
    return r.withColumn("reason", reason)


def request_vector_audit(requests: DataFrame, scopes: DataFrame) -> DataFrame:
    """Every request with the first reason it cannot be answered, or null."""
    a = annotate_requests(requests, scopes)
    return a.select("query_id", "reason", F.col("reason").isNull().alias("ok"))


def answerable(requests: DataFrame, scopes: DataFrame, kind: str,
               exact: bool | None = True) -> DataFrame:
    """Answerable requests on scopes of ``kind``; ``exact`` selects the request flag."""
    a = annotate_requests(requests, scopes).where(F.col("reason").isNull() & (F.col("s_kind") == kind))
    if exact is not None:
        a = a.where(F.col("exact") == F.lit(exact))
    return a.select(
        "query_id", F.col("workspace").alias("q_workspace"), F.col("scope").alias("q_scope"),
        F.col("vector").alias("q_vector"), "top_k", "skip_n", "score_threshold",
        "with_payload", "with_vectors", "metric", "f_conds", "nprobe", "oversampling")


def pair_candidates(reqs: DataFrame, cands: DataFrame, scope_col: str,
                    req_bytes: int | None = None) -> DataFrame:
    """Join requests to the candidates of their scope (request side broadcast after a size check).

    ``req_bytes``, the size of the requests when already known, saves the aggregate.
    """
    r = sized_broadcast(reqs) if req_bytes is None else broadcast_if(reqs, req_bytes)
    return r.join(cands, r["q_workspace"].eqNullSafe(cands["workspace"])
                  & (r["q_scope"] == cands[scope_col]))


def score_pairs(pairs: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Add ``score`` under the request's metric and ``_order`` (ascending = better)."""
    s = vectors.score(F.col("metric"), F.col(vector_col), F.col("q_vector"))
    return (pairs.withColumn("score", s)
            .withColumn("_order", vectors.rank_value(F.col("metric"), F.col("score"))))


def passes_threshold(metric: Column, score: Column, threshold: Column) -> Column:
    """No threshold, or a score at least as good: ``>=`` for similarities, ``<=`` for distances."""
    good = F.when(metric.isin(*vectors.SIMILARITIES), score >= threshold).otherwise(score <= threshold)
    return threshold.isNull() | good


def ranked(hits: DataFrame, id_col: str, bound: int, part: list[str] | None = None) -> DataFrame:
    """Add ``_rn``, the 1-based place of each hit within its request, keeping places up to ``bound``."""
    part = part or ["query_id"]
    w = Window.partitionBy(*part).orderBy(F.col("_order").asc(), *ids.id_sort_cols(F.col(id_col)))
    return hits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.lit(bound))


def request_stats(reqs: DataFrame, use_offset: bool = True) -> tuple[int, int]:
    """Number of requests and the largest skip + top_k (top_k alone without offsets)."""
    return size_and_max(reqs, (F.col("skip_n") if use_offset else F.lit(0)) + F.col("top_k"))


def search(reqs: DataFrame, cands: DataFrame | None, *, scope_col: str, id_col: str,
           use_filter: bool = True, use_threshold: bool = True, use_offset: bool = True,
           pairs: DataFrame | None = None, stats: tuple[int, int] | None = None) -> DataFrame:
    """Ranked hits: request columns, candidate columns, ``score`` and ``rank`` from 1.

    ``pairs`` replaces the (request, candidate) pairing when a caller has
    already narrowed the candidates of each request, as an index does.
    ``stats`` is :func:`request_stats` of ``reqs`` when the caller has it.
    """
    req_bytes, bound = stats if stats is not None else request_stats(reqs, use_offset)
    if pairs is None:
        pairs = pair_candidates(reqs, cands, scope_col, req_bytes)
    if use_filter:
        pairs = pairs.where(filters.passes(F.col("f_conds"), F.col("pm")))
    hits = score_pairs(pairs)
    if use_threshold:
        hits = hits.where(passes_threshold(F.col("metric"), F.col("score"), F.col("score_threshold")))
    hits = ranked(hits, id_col, max(bound, 1))
    skip = F.col("skip_n") if use_offset else F.lit(0)
    return (hits.where((F.col("_rn") > skip) & (F.col("_rn") <= skip + F.col("top_k")))
            .withColumn("rank", (F.col("_rn") - skip).cast("int")))


def point_candidates(points: DataFrame, reqs: DataFrame | None = None,
                     scope_col: str = "collection", req_bytes: int | None = None) -> DataFrame:
    """Current points with the payload map used by filters.

    Given the requests, only points of scopes that some request filters are
    parsed, once per point; the other points get an empty map, which every
    filter-free request passes. The scope list is one row per filtered
    scope and is broadcast after a size check.
    """
    if reqs is None:
        return filters.with_paths_map(points)
    need = (reqs.where(F.size("f_conds") > 0)
            .select(F.col("q_workspace").alias("_nws"), F.col("q_scope").alias("_nsc")).distinct()
            .withColumn("_need", F.lit(True)))
    need = sized_broadcast(need) if req_bytes is None else broadcast_if(need, req_bytes)
    p = points.join(need, points["workspace"].eqNullSafe(need["_nws"])
                    & (points[scope_col] == need["_nsc"]), "left")
    return filters.with_paths_map(p, guard=F.col("_need")).drop("_nws", "_nsc", "_need")
