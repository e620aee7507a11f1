"""Filter reads, counts and pages against a plain-Python filter evaluator."""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter

import pytest

from vectorbay.operators import ingest, reads
from vectorbay.sources.tables import read

CLAUSES = ("must", "must_not", "should")
BOUNDS = ("gte", "lte", "gt", "lt")


def _refuse(name):
    raise ValueError(name)


def load(text):
    return json.loads(text, parse_constant=_refuse)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def condition_ok(c):
    if not isinstance(c, dict) or not isinstance(c.get("key"), str):
        return False
    if set(c) == {"key", "match"}:
        return isinstance(c["match"], dict) and set(c["match"]) == {"value"}
    if set(c) == {"key", "range"}:
        r = c["range"]
        return isinstance(r, dict) and set(r) <= set(BOUNDS) and all(
            is_number(v) for v in r.values())
    return False


def parse_filter(text):
    """(usable, list of (clause, condition)); None text is an empty filter."""
    if text is None:
        return True, []
    try:
        f = load(text)
    except ValueError:
        return False, None
    if not isinstance(f, dict) or any(k not in CLAUSES for k in f):
        return False, None
    if any(f.get(k) is not None and not isinstance(f[k], list) for k in CLAUSES):
        return False, None
    conds = [(k, c) for k in CLAUSES for c in (f.get(k) or [])]
    if not all(condition_ok(c) for _, c in conds):
        return False, None
    return True, conds


def lookup(obj, key):
    v = obj
    for part in key.split("."):
        if not isinstance(v, dict) or part not in v:
            return None
        v = v[part]
    return v


def atom_holds(cond, a):
    if "match" in cond:
        want = cond["match"]["value"]
        if isinstance(want, bool) or isinstance(a, bool):
            return isinstance(want, bool) and isinstance(a, bool) and a == want
        if isinstance(want, str):
            return isinstance(a, str) and a == want
        if is_number(want):
            return is_number(a) and float(a) == float(want)
        return False
    if not is_number(a):
        return False
    r = cond["range"]
    return (("gte" not in r or a >= r["gte"]) and ("lte" not in r or a <= r["lte"])
            and ("gt" not in r or a > r["gt"]) and ("lt" not in r or a < r["lt"]))


def holds(cond, obj):
    v = lookup(obj, cond["key"])
    if v is None:
        return False
    atoms = v if isinstance(v, list) else [v]
    return any(a is not None and atom_holds(cond, a) for a in atoms)


def passes(conds, payload):
    obj = load(payload) if payload is not None else {}
    must = [c for k, c in conds if k == "must"]
    must_not = [c for k, c in conds if k == "must_not"]
    should = [c for k, c in conds if k == "should"]
    return (all(holds(c, obj) for c in must) and not any(holds(c, obj) for c in must_not)
            and (not should or any(holds(c, obj) for c in should)))


def ws(v):
    return "\u0000" if v is None else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def state(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    w, s, r = read(spark, d, "point_writes"), read(spark, d, "scopes"), read(spark, d, "search_requests")
    points = ingest.collection_upsert(w, s)
    plist = [x.asDict() for x in points.select("workspace", "collection", "point_id", "payload").collect()]
    rlist = [x.asDict() for x in r.select("query_id", "workspace", "scope", "filter").collect()]
    kinds = {(ws(x["workspace"]), x["name"]): x["kind"] for x in s.collect()}
    return points, s, r, plist, rlist, kinds


def expected_matches(plist, rlist, kinds):
    by_scope = {}
    for p in plist:
        by_scope.setdefault((ws(p["workspace"]), p["collection"]), []).append(p)
    out = {}
    for q in rlist:
        key = (ws(q["workspace"]), q["scope"])
        ok, conds = parse_filter(q["filter"])
        if not ok:
            out[q["query_id"]] = None
            continue
        cands = by_scope.get(key, []) if "collection" in kinds.get(key, "") or kinds.get(key) is None else []
        out[q["query_id"]] = {p["point_id"] for p in cands if passes(conds, p["payload"])}
    return out, by_scope


def test_filter_points_and_counts(state):
    points, s, r, plist, rlist, kinds = state
    want, by_scope = expected_matches(plist, rlist, kinds)
    got = Counter()
    pairs = set()
    for row in reads.filter_points(r, points, s).collect():
        pairs.add((row["query_id"], row["point_id"]))
        got[row["query_id"]] += 1
    assert len(pairs) == sum(got.values())
    want_pairs = {(q, p) for q, ids in want.items() if ids for p in ids}
    assert pairs == want_pairs
    counts = {row["query_id"]: (row["total"], row["matching"])
              for row in reads.count_points(r, points, s).collect()}
    assert set(counts) == {q["query_id"] for q in rlist}
    for q in rlist:
        total = len(by_scope.get((ws(q["workspace"]), q["scope"]), []))
        m = want[q["query_id"]]
        assert counts[q["query_id"]] == (total, None if m is None else len(m)), q


def test_filtered_requests_are_sized_in_bytes(state, monkeypatch):
    points, s, r, *_ = state
    sizes = []
    monkeypatch.setattr(reads.search, "broadcast_if", lambda df, size: sizes.append(size) or df)
    reads.filter_points(r, points, s)
    reqs = reads.request_filters(r, s)
    least = sum(8 + len(x["q_scope"]) for x in reqs.collect())
    assert len(sizes) == 2 and min(sizes) > least


def test_count_by_field(state):
    points, _s, _r, plist, _rl, _k = state
    want = Counter()
    for p in plist:
        if p["payload"] is None:
            continue
        v = load(p["payload"]).get("category")
        if v is None or v == "" or isinstance(v, (list, dict)):
            continue
        want[(ws(p["workspace"]), p["collection"], json.dumps(v, ensure_ascii=False))] += 1
    got = {(ws(x["workspace"]), x["collection"], x["value"]): x["points"]
           for x in reads.count_by_field(points, "category").collect()}
    assert got == dict(want)


def id_order(pid):
    return (1, 0, pid) if len(pid) == 36 else (0, int(pid), "")


@pytest.mark.parametrize("page_size", [1, 3, 10])
def test_scroll_pages(state, page_size):
    points, _s, _r, plist, _rl, _k = state
    ws_name, coll = Counter((p["workspace"], p["collection"]) for p in plist).most_common(1)[0][0]
    text = '{"must_not": [{"key": "in_stock", "match": {"value": false}}]}'
    _ok, conds = parse_filter(text)
    ids = sorted((p["point_id"] for p in plist if p["workspace"] == ws_name
                  and p["collection"] == coll and passes(conds, p["payload"])), key=id_order)
    got = sorted(reads.scroll_page(points, ws_name, coll, text, page_size).collect(),
                 key=lambda x: x["position"])
    assert [x["point_id"] for x in got] == ids
    assert [x["position"] for x in got] == list(range(len(ids)))
    for i, x in enumerate(got):
        assert x["page"] == i // page_size
        last = i % page_size == page_size - 1 and i + 1 < len(ids)
        assert x["next_cursor"] == (ids[i + 1] if last else None)
    assert all(str(uuid.UUID(p)) == p for p in ids if len(p) == 36)
