"""Upsert ingest and payload validation against a plain-Python reading of the rules.

The Python side parses every payload with ``json``, walks the declared
schema and keeps the latest accepted write per point, independently of the
Spark column expressions and Arrow helpers.
"""

from __future__ import annotations

import json
import math
import os
import uuid

import pytest

from vectorbay.operators import ingest
from vectorbay.sources.tables import read

MAX_ID = 2 ** 53 - 1


def _no_constants(name):
    raise ValueError(name)


def parse(text):
    """The JSON value of ``text``; ``ValueError`` when it is not strict JSON."""
    return json.loads(text, parse_constant=_no_constants)


def canonical(raw):
    if raw is None:
        return None
    try:
        v = parse(raw)
    except ValueError:
        return None
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return str(v) if 0 <= v <= MAX_ID and raw == str(v) else None
    if isinstance(v, str):
        core = v
        if core[:9].lower() == "urn:uuid:":
            core = core[9:]
        elif core.startswith("{") and core.endswith("}"):
            core = core[1:-1]
        hexits = core.replace("-", "") if len(core) == 36 else core
        if len(core) == 36 and [len(p) for p in core.split("-")] != [8, 4, 4, 4, 12]:
            return None
        if len(hexits) != 32 or any(c not in "0123456789abcdefABCDEF" for c in hexits):
            return None
        return str(uuid.UUID(hexits))
    return None


def type_name(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def schema_violations(obj, fields, prefix=""):
    out = []
    for name, spec in fields.items():
        path = prefix + name
        v = obj.get(name)
        if v is None:
            if spec.get("required"):
                out.append((path, "REQUIRED_FIELD_MISSING", "required", None))
            continue
        t = type_name(v)
        if t != spec["type"]:
            out.append((path, "TYPE_MISMATCH", spec["type"], t))
        if t == "array" and spec["type"] == "array" and spec.get("element_type"):
            for i, e in enumerate(v):
                if type_name(e) != spec["element_type"]:
                    out.append((f"{path}[{i}]", "ARRAY_ELEMENT_TYPE_MISMATCH",
                                spec["element_type"], type_name(e)))
        if t == "object" and spec.get("fields"):
            out.extend(schema_violations(v, spec["fields"], path + "."))
    return out


def payload_object(text):
    """(is a JSON object or null, the object to check)."""
    if text is None:
        return True, {}
    try:
        v = parse(text)
    except ValueError:
        return False, None
    return isinstance(v, dict), v if isinstance(v, dict) else None


def ws(v):
    return "\u0000" if v is None else v


def registry(scopes):
    best = {}
    for r in scopes:
        if r["kind"] != "collection":
            continue
        k = (ws(r["workspace"]), r["name"])
        if k not in best or r["scope_id"] < best[k]["scope_id"]:
            best[k] = r
    return best


def vector_ok(vec, dim):
    return (vec is not None and len(vec) > 0 and len(vec) == dim
            and all(x is not None and math.isfinite(x) for x in vec))


def accepted(writes, scopes):
    """Distinct accepted rows with their canonical id, and the write ids breaking a schema."""
    reg = registry(scopes)
    rows = list({r["write_id"]: r for r in writes}.values())
    violating, refused = set(), set()
    for r in rows:
        s = reg.get((ws(r["workspace"]), r["collection"]))
        if s is None or s["payload_schema"] is None:
            continue
        ok, obj = payload_object(r["payload"])
        if ok and schema_violations(obj, parse(s["payload_schema"])["fields"]):
            violating.add(r["write_id"])
            if (s["enforcement"] or "off") == "strict":
                refused.add((r["batch_id"], s["scope_id"]))
    ok = []
    for r in rows:
        s = reg.get((ws(r["workspace"]), r["collection"]))
        cid = canonical(r["point_id"])
        if (s is None or cid is None or not vector_ok(r["vector"], s["dimension"])
                or not payload_object(r["payload"])[0] or (r["batch_id"], s["scope_id"]) in refused):
            continue
        ok.append((cid, r))
    return ok, violating


def expected_state(writes, scopes):
    ok, violating = accepted(writes, scopes)
    latest = {}
    for cid, r in ok:
        key = (ws(r["workspace"]), r["collection"], cid)
        if key not in latest or (r["batch_id"], r["pos"]) > (latest[key]["batch_id"], latest[key]["pos"]):
            latest[key] = r
    return latest, violating


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    w, s = read(spark, d, "point_writes"), read(spark, d, "scopes")
    return w, s, [r.asDict() for r in w.collect()], [r.asDict() for r in s.collect()]


def test_current_points_match_python(tables):
    w, s, wrows, srows = tables
    want, _ = expected_state(wrows, srows)
    got = ingest.collection_upsert(w, s).collect()
    got = {(ws(r["workspace"]), r["collection"], r["point_id"]): r for r in got}
    assert set(got) == set(want)
    for k, r in want.items():
        g = got[k]
        assert (g["batch_id"], g["pos"], g["payload"]) == (r["batch_id"], r["pos"], r["payload"]), k
        assert list(g["vector"]) == pytest.approx(list(r["vector"]))


def test_growth_matches_python(tables):
    w, s, wrows, srows = tables
    ok, _ = accepted(wrows, srows)
    first = {}
    for cid, r in ok:
        key = (ws(r["workspace"]), r["collection"], cid)
        if key not in first or (r["batch_id"], r["pos"]) < (first[key]["batch_id"], first[key]["pos"]):
            first[key] = r
    want = {}
    for cid, r in ok:
        day = r["written_at"].date()
        k = (ws(r["workspace"]), r["collection"], day)
        n, rw = want.get(k, (0, 0))
        is_first = first[(ws(r["workspace"]), r["collection"], cid)] is r
        want[k] = (n + 1, rw) if is_first else (n, rw + 1)
    got = {(ws(x["workspace"]), x["collection"], x["day"]): (x["new_points"], x["rewrites"])
           for x in ingest.collection_growth(w, s).collect()}
    assert got == want
