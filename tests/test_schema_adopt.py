"""Adopted payload schemas against schemas built from parsed payloads."""

from __future__ import annotations

import json
from collections import Counter

from tests.test_ingest import parse, schema_violations, type_name
from vectorbay.operators import ingest, schema
from vectorbay.sources.published import read_table
from vectorbay.sources.tables import read


def fields_of(objects, total):
    """Schema fields of the keys in ``objects``, with shares over ``total`` points."""
    out = {}
    for key in {k for o in objects for k in o}:
        values = [o[key] for o in objects if o.get(key) is not None]
        if not values:
            continue
        counts = Counter(map(type_name, values))
        kind = min(counts, key=lambda t: (-counts[t], t))
        out[key] = {"type": kind, "required": len(values) / total >= 0.95}
        if kind == "array":
            inner = {type_name(e) for v in values if isinstance(v, list) for e in v}
            if len(inner) == 1 and inner != {"null"}:
                out[key]["element_type"] = inner.pop()
        inside = fields_of([v for v in values if isinstance(v, dict)], total) if kind == "object" else {}
        if inside:
            out[key]["fields"] = inside
    return out


def check(points, scopes, folder):
    got = {r.scope_id: r for r in schema.publish_adopted(points, scopes, folder).collect()}
    rows, n = points.collect(), 0
    registry = {r.scope_id: r for r in read_table(points.sparkSession, folder, "scopes").collect()}
    for s in scopes.collect():
        mine = [parse(p.payload) if p.payload else {} for p in rows if (p.workspace, p.collection) == (s.workspace, s.name)]
        if s.kind != "collection" or not mine:
            assert s.scope_id not in got and registry[s.scope_id] == s
            continue
        n += 1
        fields, r = fields_of(mine, len(mine)), got[s.scope_id]
        assert json.loads(r.payload_schema) == {"fields": fields}, s.name
        same = s.payload_schema is not None and json.loads(s.payload_schema) == {"fields": fields}
        assert r.schema_version == (s.schema_version if same else (s.schema_version or 0) + 1)
        assert r.failing_points == sum(bool(schema_violations(o, fields)) for o in mine)
        assert registry[s.scope_id].payload_schema == r.payload_schema
    assert n == len(got) > 0


def test_schemas_of_the_feed(spark, sf001, scratch_dir):
    scopes = read(spark, sf001, "scopes")
    check(ingest.collection_upsert(read(spark, sf001, "point_writes"), scopes).cache(), scopes, scratch_dir)


def test_dots_ties_and_mixed_arrays(spark, scratch_dir):
    payloads = ['{"a.b": 1, "a": {"b": 1.5, "c": null}, "t": 1, "l": [1, 2], "m": [1, null], "e": []}', '{"a": {}, "t": "x", "l": [3]}',
                '{"a": 1, "l": "no", "m": [null]}', None]
    points = spark.createDataFrame([(None, "c", str(i), p) for i, p in enumerate(payloads)] + [("w", "c", "0", None)],
                                   "workspace string, collection string, point_id string, payload string")
    stored = '{"fields": {}}'
    scopes = spark.createDataFrame([(1, None, "collection", "c", stored, None), (2, "w", "collection", "c", stored, 4),
                                    (3, None, "namespace", "c", None, None), (4, None, "collection", "d", stored, 1)],
                                   "scope_id bigint, workspace string, kind string, name string, payload_schema string, schema_version int")
    check(points, scopes, scratch_dir)
