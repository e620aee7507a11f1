"""Reads over current points: filters, counts, scans, pages, lookups and audits.

All of them start from the current-points table of
:func:`vectorbay.operators.ingest.collection_upsert` (columns workspace,
collection, point_id, vector, payload, batch_id, pos, written_at).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorbay.functions import ids, vectors
from vectorbay.functions import payload as pl
from vectorbay.operators import filter_matrix, filters, search
from vectorbay.operators.common import global_positions, size_and_max, sized_broadcast
from vectorbay.session import reliable_checkpoint_dir

# Characters a collection name may not hold: / \ : * ? " < > | and NUL.
RESERVED_NAME_CHARS = ["/", "\\", ":", "*", "?", '"', "<", ">", "|", "\u0000"]
MAX_NAME_LENGTH = 255
SCOPE_NAME_PATTERN = "^[a-zA-Z0-9][a-zA-Z0-9._-]{0,254}$"  # valid namespace and thread names
FRAMING_BYTES = 100  # fixed per-point overhead of the wire-size rule
BYTES_PER_ELEMENT = 18  # wire bytes counted per vector element


def literal_filter(text: str | None) -> Column:
    """A filter known on the driver as a literal condition array for :func:`filters.passes`."""
    parsed = pl.parse_filter_text(text)
    if parsed["reason"] is not None:
        raise ValueError(f"filter refused: {parsed['reason']}")
    structs = [F.struct(*[F.lit(c[f.name]).cast(f.dataType).alias(f.name)
                          for f in pl.COND_TYPE.fields]) for c in parsed["conds"]]
    if not structs:
        return F.array().cast(T.ArrayType(pl.COND_TYPE))
    return F.array(*structs)


def _in_collection(points: DataFrame, workspace: str | None, collection: str) -> DataFrame:
    ws = F.col("workspace").isNull() if workspace is None else (F.col("workspace") == workspace)
    return points.where(ws & (F.col("collection") == collection))


# ------------------------------------------------------------ filters

def request_filters(requests: DataFrame, scopes: DataFrame) -> DataFrame:
    """Requests on collections whose filter is usable, with parsed conditions."""
    a = search.annotate_requests(requests, scopes)
    return a.where((F.col("s_kind") == "collection") & F.col("f_reason").isNull()).select(
        "query_id", F.col("workspace").alias("q_workspace"), F.col("scope").alias("q_scope"),
        "f_conds")


def filter_points(requests: DataFrame, points: DataFrame, scopes: DataFrame) -> DataFrame:
    """(request, matching point) pairs for every request with a usable filter.

    Each different filter of a collection is looked at once, all of them
    together; its matches then go to all requests that name it. Requests
    without a condition take every point of their collection.
    """
    reliable_checkpoint_dir(points.sparkSession)
    points = points.select("workspace", "collection", "point_id", "payload").checkpoint()
    reqs = request_filters(requests, scopes).withColumn("text", F.to_json("f_conds"))
    req_bytes, _ = size_and_max(reqs, F.lit(0))
    matches = filter_matrix.matching_points(reqs.where(F.size("f_conds") > 0), points)
    some = search.pair_candidates(reqs, matches.withColumnRenamed("text", "m_text"), "collection", req_bytes).where("text = m_text")
    every = search.pair_candidates(reqs.where(F.size("f_conds") == 0), points, "collection", req_bytes)
    return some.select("query_id", F.explode("point_ids").alias("point_id")).unionByName(every.select("query_id", "point_id"))


def count_points(requests: DataFrame, points: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per request: points of its scope, and how many pass its filter (null when refused).

    Each different filter of a collection is counted once, all of them together.
    """
    reliable_checkpoint_dir(points.sparkSession)
    points = points.select("workspace", "collection", "point_id", "payload").checkpoint()
    totals = points.groupBy(F.col("workspace").alias("_ws"), F.col("collection").alias("_coll")).agg(
        F.count("*").alias("total"))
    r = filter_matrix.with_counts(requests, filter_matrix.matching_counts(requests, points, scopes), totals)
    total = F.coalesce(F.col("total"), F.lit(0))
    return r.select("query_id", total.alias("total"), F.when(F.col("f_reason").isNull(), F.when(
        F.col("f_n") == 0, total).otherwise(F.coalesce("n", F.lit(0)))).alias("matching"))


# --------------------------------------------------------------- scans

def scan_points(points: DataFrame, workspace: str | None, collection: str,
                filter_text: str | None = None, with_payload: bool = True,
                with_vectors: bool = False) -> DataFrame:
    """Current points of one collection that pass a filter, with the chosen parts."""
    p = _in_collection(points, workspace, collection)
    conds = literal_filter(filter_text)
    if filter_text is not None:
        p = filters.with_paths_map(p).where(filters.passes(conds, F.col("pm")))
    return p.select(
        "point_id",
        (F.col("payload") if with_payload else F.lit(None).cast("string")).alias("payload"),
        (F.col("vector") if with_vectors else F.lit(None).cast("array<float>")).alias("vector"))


def scroll_page(points: DataFrame, workspace: str | None, collection: str,
                filter_text: str | None = None, page_size: int = 10) -> DataFrame:
    """Matching points by ascending id, cut into pages with the cursor of the next page."""
    if page_size <= 0:
        raise ValueError("page size must be positive")
    p = scan_points(points, workspace, collection, filter_text, with_payload=False).select("point_id")
    p = global_positions(p, ids.id_sort_cols(F.col("point_id")))
    page = F.floor(F.col("position") / page_size).cast("long")
    nxt = p.select(F.col("position").alias("_np"), F.col("point_id").alias("next_cursor"))
    last_in_page = (F.col("position") % page_size) == page_size - 1
    out = p.withColumn("page", page).withColumn("_np", F.col("position") + 1)
    out = out.join(nxt, ["_np"], "left")
    return out.select("point_id", "page", "position",
                      F.when(last_in_page, F.col("next_cursor")).alias("next_cursor"))


def project_points(points: DataFrame, with_payload: bool = True,
                   with_vectors: bool = False) -> DataFrame:
    """Chosen parts of every current point; the id is always present."""
    return points.select(
        "workspace", "collection", "point_id",
        (F.col("payload") if with_payload else F.lit(None).cast("string")).alias("payload"),
        (F.col("vector") if with_vectors else F.lit(None).cast("array<float>")).alias("vector"))


def workspace_scan(points: DataFrame, workspace: str | None) -> DataFrame:
    """Current points of one workspace (null is the default workspace), without vectors."""
    ws = F.col("workspace").isNull() if workspace is None else (F.col("workspace") == workspace)
    return points.where(ws).select("workspace", "collection", "point_id", "payload")


def retrieve_points(edits: DataFrame, points: DataFrame) -> DataFrame:
    """Batch lookup: the current point named by each edit that carries an id."""
    e = edits.where(F.col("point_id").isNotNull()).select(
        "edit_id", F.col("workspace").alias("e_ws"), F.col("collection").alias("e_coll"),
        ids.canonical_id(F.col("point_id")).alias("e_cid")).where(F.col("e_cid").isNotNull())
    j = e.join(points, e["e_ws"].eqNullSafe(points["workspace"])
               & (e["e_coll"] == points["collection"]) & (e["e_cid"] == points["point_id"]))
    return j.select("edit_id", "point_id", "payload", "vector")


# -------------------------------------------------------------- counts

def count_estimate(accepted: DataFrame) -> DataFrame:
    """Estimated current points per collection from a distinct-count sketch.

    Works on accepted write rows directly: one HyperLogLog sketch per
    collection is merged across tasks, so no row-level shuffle is needed.
    The sketch is deterministic, so the same input gives the same estimate.
    """
    g = accepted.groupBy("workspace", "collection").agg(
        F.approx_count_distinct("cid", 0.01).alias("estimate"))
    return g.select("workspace", "collection", F.col("estimate").cast("long").alias("estimate"))


def count_by_field(points: DataFrame, key: str = "category") -> DataFrame:
    """Points per JSON value of a payload key, skipping missing, null, empty-string and nested values."""
    p = filters.with_paths_map(points)
    v = pl.value_at(F.col("pm"), F.lit(key))
    keep = v.isNotNull() & v["type"].isin("string", "integer", "float", "boolean") & \
        ~((v["type"] == "string") & (v["text"] == ""))
    return (p.where(keep).groupBy("workspace", "collection", v["json"].alias("value"))
            .agg(F.count(F.lit(1)).alias("points")))


# ------------------------------------------------------------- audits

def collection_lifecycle(scopes: DataFrame) -> DataFrame:
    """The scope registry normalised: canonical metric, name validity and duplicates."""
    name = F.col("name")
    bad_char = F.lit(False)
    for ch in RESERVED_NAME_CHARS:
        bad_char = bad_char | (F.instr(name, ch) > 0)
    collection_ok = (F.length(F.trim(name)) > 0) & (F.length(name) <= MAX_NAME_LENGTH) & ~bad_char
    namespace_ok = name.rlike(SCOPE_NAME_PATTERN)
    name_ok = F.coalesce(F.when(F.col("kind") == "collection", collection_ok)
                         .otherwise(namespace_ok), F.lit(False))
    dup = F.count(F.lit(1)).over(Window.partitionBy("workspace", "kind", "name")) > 1
    metric = vectors.canonical_metric(F.col("distance"))
    out = scopes.select("scope_id", "workspace", "kind", "name", "dimension",
                        metric.alias("metric"), name_ok.alias("name_ok"), dup.alias("duplicate"))
    return out.withColumn("ok", F.col("metric").isNotNull() & F.col("name_ok")
                          & ~F.col("duplicate") & (F.coalesce(F.col("dimension"), F.lit(0)) > 0))


def collection_describe(scopes: DataFrame, points: DataFrame) -> DataFrame:
    """Every registered collection with its config, description and current point count."""
    counts = points.groupBy("workspace", "collection").agg(F.count(F.lit(1)).alias("points"))
    s = scopes.where(F.col("kind") == "collection")
    j = s.join(counts, s["workspace"].eqNullSafe(counts["workspace"])
               & (s["name"] == counts["collection"]), "left")
    return j.select(
        s["workspace"], s["name"], s["dimension"],
        vectors.canonical_metric(s["distance"]).alias("metric"), s["description"],
        F.coalesce(F.col("points"), F.lit(0)).alias("points"),
        s["payload_schema"].isNotNull().alias("has_schema"),
        F.coalesce(s["enforcement"], F.lit("off")).alias("enforcement"))


def wire_bytes(vector: Column, payload: Column) -> Column:
    """Wire size of a point: framing, 18 bytes per element, and the compact payload's UTF-8 bytes."""
    payload_bytes = F.when(payload.isNotNull(), F.octet_length(pl.compact_json(payload)))
    return (F.lit(FRAMING_BYTES) + F.lit(BYTES_PER_ELEMENT) * F.coalesce(F.size(vector), F.lit(0))
            + F.coalesce(payload_bytes, F.lit(0))).cast("long")


def point_sizes(points: DataFrame) -> DataFrame:
    """Per collection: points, total and largest wire size."""
    p = points.withColumn("bytes", wire_bytes(F.col("vector"), F.col("payload")))
    return p.groupBy("workspace", "collection").agg(
        F.count(F.lit(1)).alias("points"), F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"))


def duplicate_vectors(points: DataFrame) -> DataFrame:
    """Points whose vector equals another point's in the same collection, with group facts.

    Group size and first id come from one aggregate per (collection, vector)
    with partial aggregation, so a vector shared by a large share of the
    points never meets in one task; only groups of two or more are joined
    back to the points (broadcast when their number allows).
    """
    p = points.select("workspace", "collection", "point_id", "vector")
    groups = p.groupBy("workspace", "collection", "vector").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min_by(F.col("point_id"), ids.id_sort_key(F.col("point_id"))).alias("first_id"))
    groups = groups.where(F.col("group_size") > 1).select(
        F.col("workspace").alias("_ws"), F.col("collection").alias("_coll"),
        F.col("vector").alias("_v"), "group_size", "first_id")
    g = sized_broadcast(groups)
    j = p.join(g, p["workspace"].eqNullSafe(g["_ws"]) & (p["collection"] == g["_coll"])
               & (p["vector"] == g["_v"]))
    return j.select("workspace", "collection", "point_id", "group_size", "first_id")


def redact_payloads(points: DataFrame) -> DataFrame:
    """Current points with secret-looking payload values masked and long strings cut."""
    return points.select("workspace", "collection", "point_id",
                         pl.redact_json(F.col("payload")).alias("payload"))
