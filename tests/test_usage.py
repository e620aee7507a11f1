"""Wire sizes and per-tenant usage against plain-Python readings of their rules."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest

from tests.test_ingest import ws
from vectorbay.operators import ingest, reads, usage
from vectorbay.sources.tables import read


class Token(str):
    """A JSON number kept as written."""


class Obj(list):
    """A JSON object as its (key, value) pairs in order."""


def compact(text):
    """Compact JSON of ``text``: no white space, keys in order, non-ASCII as is, numbers as sent."""
    value = json.loads(text, parse_int=Token, parse_float=Token,
                       object_pairs_hook=Obj)

    def dump(v):
        if isinstance(v, Token):
            return str(v)
        if isinstance(v, Obj):
            return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + dump(x) for k, x in v) + "}"
        if isinstance(v, list):
            return "[" + ",".join(dump(x) for x in v) + "]"
        return json.dumps(v, ensure_ascii=False)

    return dump(value)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d


def test_point_sizes(spark, folder):
    pts = ingest.collection_upsert(read(spark, folder, "point_writes"), read(spark, folder, "scopes"))
    want = defaultdict(lambda: [0, 0, 0])
    for r in pts.select("workspace", "collection", "vector", "payload").collect():
        b = 100 + 18 * len(r["vector"])
        if r["payload"] is not None:
            b += len(compact(r["payload"]).encode("utf-8"))
        w = want[(ws(r["workspace"]), r["collection"])]
        w[0] += 1
        w[1] += b
        w[2] = max(w[2], b)
    got = {(ws(r["workspace"]), r["collection"]): [r["points"], r["total_bytes"], r["max_bytes"]]
           for r in reads.point_sizes(pts).collect()}
    assert got == dict(want)


def test_usage_stats(spark, folder):
    tenants, scopes = read(spark, folder, "tenants"), read(spark, folder, "scopes")
    log = read(spark, folder, "request_log")
    pts = ingest.collection_upsert(read(spark, folder, "point_writes"), scopes)
    sizes = {(ws(r["workspace"]), r["collection"]): (r["points"], r["total_bytes"])
             for r in reads.point_sizes(pts).collect()}
    srows = [r.asDict() for r in scopes.collect()]
    owner = {}
    for s in sorted(srows, key=lambda s: s["scope_id"]):
        if s["kind"] == "collection":
            owner.setdefault((ws(s["workspace"]), s["name"]), s["tenant_id"])
    colls, points, nbytes = defaultdict(int), defaultdict(int), defaultdict(int)
    for s in srows:
        if s["kind"] == "collection":
            colls[s["tenant_id"]] += 1
    for key, t in owner.items():
        n, b = sizes.get(key, (0, 0))
        points[t] += n
        nbytes[t] += b
    lrows = log.select("tenant_id", "ts").collect()
    month = max(r["ts"].strftime("%Y-%m") for r in lrows)
    reqs = defaultdict(int)
    for r in lrows:
        if r["ts"].strftime("%Y-%m") == month:
            reqs[r["tenant_id"]] += 1

    def pct(used, limit):
        return None if limit is None or limit == 0 else used / limit * 100.0

    got = {r["tenant_id"]: r for r in usage.usage_stats(tenants, scopes, pts, log).collect()}
    trows = tenants.collect()
    assert set(got) == {t["tenant_id"] for t in trows}
    for t in trows:
        tid = t["tenant_id"]
        g = got[tid]
        storage = nbytes[tid] / 1048576
        shares = [pct(colls[tid], t["max_collections"]), pct(points[tid], t["max_points"]),
                  pct(reqs[tid], t["max_requests_month"]), pct(storage, t["max_storage_mb"])]
        assert (g["collections"], g["points"], g["requests"]) == (colls[tid], points[tid], reqs[tid])
        assert math.isclose(g["storage_mb"], storage, rel_tol=1e-12, abs_tol=1e-12)
        for name, want in zip(["collections_pct", "points_pct", "requests_pct", "storage_pct"], shares):
            assert (g[name] is None) == (want is None), name
            if want is not None:
                assert math.isclose(g[name], want, rel_tol=1e-9), name
        assert g["alert"] == any(x is not None and x > 80 for x in shares)
