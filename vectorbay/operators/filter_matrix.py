"""Many filters against many points at once, without a row for each filter and point.

Filters of a collection share their conditions, so each point is read once for
all of them: equality is a lookup of the point's value, and ranges are compared
with the numbers of all points at a time. A filter then combines only the points
that its own few conditions hold for. A task takes one block of points and one
sheet of filters, so neither a hot collection nor a large set of requests ends
up in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorbay.functions import jsontext as jt
from vectorbay.operators import filters, search
from vectorbay.operators.blocks import meet_in_blocks
from vectorbay.operators.common import first_of_each, sized_broadcast
from vectorbay.sources.published import publish_tables, read_table

POINTS = 8192  # points in a block
FILTERS = 1024  # filters in a sheet
ROWS = 8192  # payloads whose values are held at a time
SAMPLE = 2048  # points of a collection in its summary: 4.5 standard errors are 5% of the points

_COLL = ["workspace", "collection"]


def _atom(kind: str, value) -> tuple:
    """What equal values of a payload and a condition share."""
    return ("number", float(value)) if kind in filters.NUMERIC else (kind, value)


class ConditionIndex:
    """The different conditions of a list of filters, found by key and value."""

    def __init__(self, conds: list) -> None:
        self.equal: dict[str, dict[tuple, int]] = {}
        self.ranges: dict[int, tuple[str, tuple]] = {}
        numbers: dict[tuple, int] = {}
        self.members: list[list[tuple[str, int]]] = [[] for _ in conds]
        for place, listed in enumerate(conds):
            for c in listed:
                if c["op"] == "match":
                    plain = c["vtype"] in ("string", "boolean")  # the others are numbers, or equal no single value
                    what = ("number", c["vnum"]) if c["vtype"] == "number" else (c["vtype"], jt.load(c["vjson"]) if plain else c["vjson"])
                else:
                    what = tuple(None if pd.isna(c[b]) else c[b] for b in ("gte", "lte", "gt", "lt"))
                number = numbers.setdefault((c["op"], c["key"], what), len(numbers))
                if c["op"] == "match":
                    self.equal.setdefault(c["key"], {})[what] = number
                else:
                    self.ranges[number] = (c["key"], what)
                self.members[place].append((c["clause"], number))

    def over(self, payloads: list[str | None]) -> Callable[[int], np.ndarray]:
        """A function that tells which of ``payloads`` pass the filter at a place of the list.

        Each payload is read once. The payloads that a range holds for are
        looked up in the numbers at its key when a filter asks for them.
        """
        equal: dict[int, list[int]] = {}
        numbers: dict[str, tuple[list[int], list[float]]] = {key: ([], []) for key, _ in self.ranges.values()}
        keys = self.equal.keys() | numbers.keys()
        for row, text in enumerate(payloads if keys else []):
            payload = jt.try_load(text)[1]
            if not isinstance(payload, dict):
                continue
            for key in keys:
                value = jt.value_at(payload, key)
                for x in value if isinstance(value, list) else [value]:
                    if x is None or x is jt.MISSING:
                        continue
                    kind = jt.type_name(x)
                    if kind in ("object", "array", "null"):
                        continue
                    if key in self.equal and (number := self.equal[key].get(_atom(kind, x))) is not None:
                        equal.setdefault(number, []).append(row)
                    if key in numbers and kind in filters.NUMERIC:
                        numbers[key][0].append(row)
                        numbers[key][1].append(float(x))
        found = {number: np.array(rows, np.int64) for number, rows in equal.items()}
        known = {key: (np.array(rows, np.int64), np.array(values, np.float64)) for key, (rows, values) in numbers.items()}

        def holding(number: int) -> np.ndarray:
            if number not in self.ranges:
                return found.get(number, np.empty(0, np.int64))
            key, (gte, lte, gt, lt) = self.ranges[number]
            rows, values = known[key]
            inside = np.ones(len(rows), bool)
            for bound, within in ((gte, np.greater_equal), (lte, np.less_equal), (gt, np.greater), (lt, np.less)):
                if bound is not None:
                    inside &= within(values, bound)
            return rows[inside]

        def passing(place: int) -> np.ndarray:
            passed, chosen = np.ones(len(payloads), bool), None
            for clause, number in self.members[place]:
                if clause == "must_not":
                    passed[holding(number)] = False
                elif clause == "must":
                    held = np.zeros(len(payloads), bool)
                    held[holding(number)] = True
                    passed &= held
                else:
                    chosen = np.zeros(len(payloads), bool) if chosen is None else chosen
                    chosen[holding(number)] = True
            return passed if chosen is None else passed & chosen

        return passing

    def passing(self, payloads: list[str | None]) -> np.ndarray:
        """Which payloads (rows) pass which filters (columns)."""
        out = np.zeros((len(self.members), len(payloads)), bool)
        for start in range(0, len(payloads), ROWS):
            passing = self.over(payloads[start:start + ROWS])
            for place in range(len(self.members)):
                out[place, start:start + ROWS] = passing(place)
        return out.T


def evaluate(points: DataFrame, wanted: DataFrame, result: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], pd.DataFrame],
             schema: str) -> DataFrame:
    """Rows of ``result(points, filters, passing)`` for each block of points and sheet of filters.

    ``points`` holds workspace, collection, point_id and payload; ``wanted``
    holds workspace, collection and parsed ``conds``. Both may hold columns for ``result``.
    """
    def run(p: pd.DataFrame, f: pd.DataFrame) -> pd.DataFrame:
        passing = ConditionIndex(list(f["conds"])).passing(list(p["payload"])) if len(f) else np.zeros((len(p), 0), bool)
        return result(p, f, passing)

    dealt = wanted.select(F.xxhash64(F.to_json("conds")).alias("_mixed"), "*")
    return meet_in_blocks(points.select("point_id", *[c for c in points.columns if c != "point_id"]), dealt, _COLL, POINTS, FILTERS, run, schema)


def requested_filters(requests: DataFrame, scopes: DataFrame) -> DataFrame:
    """Usable filters with a condition, one row per tenant, collection and different filter, ``n`` times requested."""
    usable = search.annotate_requests(requests, scopes).where("s_kind = 'collection' and f_reason is null and f_n > 0")
    return (usable.select("tenant_id", "workspace", F.col("scope").alias("collection"), F.to_json("f_conds").alias("text"), "f_conds")
            .groupBy("tenant_id", *_COLL, "text").agg(F.first("f_conds").alias("conds"), F.count("*").alias("n")))


def filter_composed(requests: DataFrame, points: DataFrame, scopes: DataFrame) -> DataFrame:
    """For each tenant with filters on a collection and each of its points: how many of the filters it passes.

    ``reach`` is all, some or none. Equal filters of several requests count each time.
    """
    wanted = requested_filters(requests, scopes).checkpoint()

    def by_tenant(p: pd.DataFrame, f: pd.DataFrame, passing: np.ndarray) -> pd.DataFrame:
        tenants, column = np.unique(f["tenant_id"].to_numpy(), return_inverse=True)
        weight = np.zeros((len(f), len(tenants)), np.int64)
        weight[np.arange(len(f)), column] = f["n"]
        matched = passing.astype(np.int64) @ weight
        first = p.iloc[0] if len(p) else {"workspace": None, "collection": None}
        return pd.DataFrame({"tenant_id": np.tile(tenants, len(p)), "workspace": first["workspace"],
                             "collection": first["collection"], "point_id": np.repeat(p["point_id"].to_numpy(), len(tenants)),
                             "matched": matched.ravel()})

    found = evaluate(points, wanted, by_tenant, "tenant_id bigint, workspace string, collection string, point_id string, matched bigint")
    found = found.groupBy("tenant_id", *_COLL, "point_id").agg(F.sum("matched").alias("matched"))
    totals = wanted.groupBy(F.col("tenant_id").alias("_t"), F.col("workspace").alias("_ws"), F.col("collection").alias("_coll")).agg(
        F.sum("n").alias("filters"))
    same = (F.col("tenant_id") == F.col("_t")) & F.col("workspace").eqNullSafe(F.col("_ws")) & (F.col("collection") == F.col("_coll"))
    reach = F.when(F.col("matched") == F.col("filters"), "all").when(F.col("matched") == 0, "none").otherwise("some")
    return found.join(sized_broadcast(totals), same).select("tenant_id", *_COLL, "point_id", "filters", "matched", reach.alias("reach"))


def matching_points(reqs: DataFrame, points: DataFrame) -> DataFrame:
    """(workspace, collection, text, point_ids): points that pass each different filter, in lists of bounded length.

    ``reqs`` holds q_workspace, q_scope, parsed ``f_conds`` and their ``text``.
    """
    wanted = reqs.groupBy(F.col("q_workspace").alias("workspace"), F.col("q_scope").alias("collection"), "text").agg(
        F.first("f_conds").alias("conds"))

    def listed(p: pd.DataFrame, f: pd.DataFrame, passing: np.ndarray) -> pd.DataFrame:
        ids = p["point_id"].to_numpy()
        found = f[[*_COLL, "text"]].assign(point_ids=[ids[column] for column in passing.T])
        return found[passing.any(axis=0)]

    return evaluate(points, wanted, listed, "workspace string, collection string, text string, point_ids array<string>")


def deleted_points(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    """Keys of the points of which a delete's filter matches the payload that they hold at that time.

    ``versions`` holds workspace, collection, point_id and a ``payload`` that
    is valid between the edits ``since`` and ``until``; ``deletes`` holds
    workspace, collection, ``edit_id`` and parsed ``conds``.
    """
    def matched(p: pd.DataFrame, f: pd.DataFrame, passing: np.ndarray) -> pd.DataFrame:
        if not len(f):
            return p.iloc[:0][["workspace", "collection", "point_id"]]
        at = f["edit_id"].to_numpy()
        valid = (at > p["since"].to_numpy()[:, None]) & (at < p["until"].to_numpy()[:, None])
        return p[(passing & valid).any(axis=1)][["workspace", "collection", "point_id"]]

    found = evaluate(versions, deletes, matched, "workspace string, collection string, point_id string")
    return found.distinct()


def matching_counts(requests: DataFrame, points: DataFrame, scopes: DataFrame) -> DataFrame:
    """(workspace, collection, text, n): the points that pass each different filter with a condition."""
    wanted = requested_filters(requests, scopes).select(*_COLL, "text", "conds").dropDuplicates([*_COLL, "text"])

    def count(p: pd.DataFrame, f: pd.DataFrame, passing: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"workspace": f["workspace"], "collection": f["collection"], "text": f["text"],
                             "n": passing.sum(axis=0) if len(p) else 0})

    return evaluate(points, wanted, count, "workspace string, collection string, text string, n bigint").groupBy(
        *_COLL, "text").agg(F.sum("n").alias("n"))


def write_summaries(points: DataFrame, folder: str, size: int = SAMPLE) -> None:
    """Publish for each collection its number of points and the payloads of at most ``size`` of them.

    Those with the smallest hashes of their ids are taken, so summaries of
    parts of a collection combine, and the same points give the same summary.
    """
    order = F.struct(F.xxhash64("point_id"), "point_id")
    ranked = first_of_each(points.select(*_COLL, "point_id", "payload"), _COLL, order, size)
    publish_tables({"sampled": ranked, "totals": points.groupBy(*_COLL).agg(F.count("*").alias("total"))}, folder)


def estimate_counts(requests: DataFrame, scopes: DataFrame, folder: str) -> DataFrame:
    """``estimate`` of the points that match each request, from the summaries in ``folder`` alone.

    Null for a refused filter, 0 for an unknown scope. Without a condition,
    and for collections that fit into their summary, the number is exact.
    """
    spark = requests.sparkSession
    sampled, totals = (read_table(spark, folder, t) for t in ("sampled", "totals"))
    kept = sampled.groupBy(*_COLL).agg(F.count("*").alias("kept"))
    sizes = totals.join(kept, totals["workspace"].eqNullSafe(kept["workspace"]) & (totals["collection"] == kept["collection"])).select(
        totals["workspace"].alias("_ws"), totals["collection"].alias("_coll"), "total", "kept")
    return with_counts(requests, matching_counts(requests, sampled, scopes), sizes).select(
        "query_id", F.when(F.col("f_reason").isNull(), F.when(F.col("f_n") == 0, F.coalesce("total", F.lit(0))).otherwise(
            F.coalesce(F.round(F.col("n") * F.col("total") / F.col("kept")), F.lit(0)))).cast("bigint").alias("estimate"))


def with_counts(requests: DataFrame, counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Requests with their parsed filter, ``n`` of :func:`matching_counts` and the columns of their collection's ``sizes``."""
    r = filters.with_parsed_filter(requests.select("query_id", "workspace", "scope", "filter")).withColumn("text", F.to_json("f_conds"))
    r = r.join(sized_broadcast(sizes), F.col("workspace").eqNullSafe(F.col("_ws")) & (F.col("scope") == F.col("_coll")), "left")
    c = counts.select(F.col("workspace").alias("c_ws"), F.col("collection").alias("c_coll"), F.col("text").alias("c_text"), "n")
    return r.join(c, F.col("workspace").eqNullSafe(F.col("c_ws")) & (F.col("scope") == F.col("c_coll"))
                  & (F.col("text") == F.col("c_text")), "left")
