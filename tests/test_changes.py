"""Changes between two times against states built by replaying rows and edits one by one."""

from __future__ import annotations

import json
import os

import pytest

from tests.test_ingest import accepted, canonical
from vectorbay.operators import changes, ingest
from vectorbay.sources.tables import read



def value(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def holds(condition, payload):
    at = payload
    for name in condition["key"].split("."):
        at = at.get(name) if isinstance(at, dict) else None
    for x in at if isinstance(at, list) else [at]:
        number = isinstance(x, (int, float)) and not isinstance(x, bool)
        if "match" in condition:
            want = condition["match"]["value"]
            if x is not None and x == want and isinstance(x, bool) == isinstance(want, bool):
                return True
        elif number and all({"gte": x >= b, "lte": x <= b, "gt": x > b, "lt": x < b}[k] for k, b in condition["range"].items()):
            return True
    return False


def usable(f):
    return (isinstance(f, dict) and set(f) <= {"must", "must_not", "should"} and all(isinstance(v, list) for v in f.values())
            and any(f.values()) and all(isinstance(c, dict) and set(c) in ({"key", "match"}, {"key", "range"}) for v in f.values() for c in v))


def passes(f, payload):
    should = f.get("should") or []
    return (all(holds(c, payload) for c in f.get("must") or []) and not any(holds(c, payload) for c in f.get("must_not") or [])
            and (not should or any(holds(c, payload) for c in should)))


def edited(payload, op, path, body):
    """The payload after one edit that keeps its point."""
    base = dict(payload) if isinstance(payload, dict) else {}
    if op in ("set_payload", "overwrite_payload", "set_payload_nested", "merge_metadata"):
        if not isinstance(body, dict):
            return payload
        if op == "overwrite_payload":
            return body
        way = {"set_payload": [], "merge_metadata": ["metadata"], "set_payload_nested": (path or "").split(".") if path else []}[op]
        inner = base
        for name in way:
            inner[name] = dict(inner[name]) if isinstance(inner.get(name), dict) else {}
            inner = inner[name]
        inner.update(body)
        return base
    if not isinstance(body, list) or not isinstance(payload, dict):
        return payload
    base = json.loads(json.dumps(payload))
    for key in body:
        *way, last = ["metadata", key] if op == "delete_metadata_keys" else key.split(".")
        inner = base
        for name in way:
            inner = inner.get(name) if isinstance(inner, dict) else None
        if isinstance(inner, dict):
            inner.pop(last, None)
    return base


def state(rows, edits):
    points = {}
    for cid, r in sorted(rows, key=lambda x: (x[1]["batch_id"], x[1]["pos"])):
        points[r["workspace"], r["collection"], cid] = (tuple(r["vector"]), value(r["payload"]))
    for e in sorted(edits, key=lambda e: e["edit_id"]):
        body, scope = value(e["body"]), (e["workspace"], e["collection"])
        key = (*scope, canonical(e["point_id"]))
        if e["op"] == "delete_filter":
            if usable(body):
                points = {k: v for k, v in points.items() if k[:2] != scope or not passes(body, v[1])}
        elif e["op"] == "delete_points":
            points.pop(key, None)
        elif key in points:
            points[key] = (points[key][0], edited(points[key][1], e["op"], e["path"], body))
    return {k: (v, json.dumps(p, sort_keys=True)) for k, (v, p) in points.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_changes_lead_from_the_old_state_to_the_new(spark, data_root, tables):
    d = os.path.join(data_root, tables)
    writes, scopes, edits = (read(spark, d, t) for t in ("point_writes", "scopes", "point_edits"))
    rows, _ = accepted([r.asDict() for r in writes.collect()], [r.asDict() for r in scopes.collect()])
    feed = [r.asDict() for r in edits.collect()]
    since = sorted(r["written_at"] for _, r in rows)[len(rows) // 2]
    old = state([r for r in rows if r[1]["written_at"] < since], [e for e in feed if e["issued_at"] < since])
    new = state(rows, feed)
    want = {}
    for k in old.keys() | new.keys():
        if k not in old or k not in new:
            want[k] = ("added" if k in new else "removed", None, None)
        elif old[k] != new[k]:
            want[k] = ("changed", old[k][0] != new[k][0], old[k][1] != new[k][1])
    found = changes.point_changes(ingest.accepted_rows(writes, scopes), edits, str(since)).collect()
    assert {tuple(r[:3]): tuple(r[3:6]) for r in found} == want and len(found) == len(want)
    assert {c for c, *_ in want.values()} == {"added", "removed", "changed"}
    for r in found:
        if r.change == "removed":
            assert r.vector is None
        else:
            assert (tuple(r.vector), json.dumps(value(r.payload), sort_keys=True)) == new[tuple(r[:3])]


def test_vectors_are_compared_apart_from_the_edits(spark, monkeypatch):
    # Points and edits made up for this test; each point has a row before and one after the time, or only one of them.
    early, late = "2026-01-01 00:00:00", "2026-02-01 00:00:00"
    rows = [(None, "1", [1.0, 0.0], None, 1, early), (None, "1", [1.0, -0.0], None, 2, late),
            (None, "2", [1.0, 2.0], '{"a": 1}', 1, early), (None, "2", [1.0, 2.0], '{ "a":1}', 2, late),
            ("", "2", [1.0, 2.0], None, 1, early), ("", "2", [1.0, 2.0], "{}", 2, late),
            (None, "3", [3.0, 3.0], '{"a": 1}', 1, early), (None, "3", [3.0, 4.0], '{"a": 1}', 2, late), (None, "3", [3.0, 4.0], '{"a": 1}', 2, late),
            (None, "4", [5.0, 5.0], '{"a": 1}', 1, early), (None, "5", [5.0, 6.0], None, 2, late), (None, "6", [5.0, 7.0], '{"a": 1}', 1, early)]
    accepted_rows = spark.createDataFrame(rows, "workspace string, cid string, vector array<float>, payload string, batch_id bigint, at string"
                                          ).selectExpr("*", "'c' as collection", "0 as pos", "cast(at as timestamp_ntz) as written_at")
    edits = spark.createDataFrame([(1, "3", "set_payload", '{"b": 2}', late), (2, "4", "delete_points", None, late), (3, None, "set_payload", "{}", late)],
                                  "edit_id bigint, point_id string, op string, body string, at string").selectExpr(
        "*", "cast(null as string) as workspace", "'c' as collection", "cast(null as string) as path", "cast(at as timestamp_ntz) as issued_at")
    carried, apply = [], changes.point_edits.apply_edit_feed

    def watched(points, *args, **named):
        carried.extend(points.columns)
        return apply(points, *args, **named)

    monkeypatch.setattr(changes.point_edits, "apply_edit_feed", watched)
    found = changes.point_changes(accepted_rows, edits, "2026-01-15 00:00:00").drop("collection").collect()
    assert "vector" not in carried
    assert sorted(map(tuple, found), key=str) == sorted([
        (None, "1", "changed", True, False, [1.0, -0.0], None), ("", "2", "changed", False, True, [1.0, 2.0], "{}"),
        (None, "3", "changed", True, True, [3.0, 4.0], '{"a":1,"b":2}'), (None, "4", "removed", None, None, None, None),
        (None, "5", "added", None, None, [5.0, 6.0], None)], key=str)
