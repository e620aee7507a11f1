"""Payload type paths, schema profiles and suggestions against plain Python."""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict

import pytest

from tests.test_ingest import ws
from vectorbay.operators import ingest, schema
from vectorbay.sources.tables import read

INTEGER = re.compile(r"-?(?:0|[1-9][0-9]*)\Z")


class Num(str):
    """A JSON number kept as written."""


def _refuse(name):
    raise ValueError(name)


def type_of(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, Num):
        return "integer" if INTEGER.match(v) else "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def paths(text):
    """{path: type} of a JSON object text, or None when it is not an object."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_int=Num, parse_float=Num, parse_constant=_refuse)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}

    def walk(o, pre):
        for k, v in o.items():
            p = pre + k
            if p in out:
                continue
            out[p] = type_of(v)
            if isinstance(v, dict):
                walk(v, p + ".")

    walk(obj, "")
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d


def test_profile_and_suggestion(spark, folder):
    pts = ingest.collection_upsert(read(spark, folder, "point_writes"), read(spark, folder, "scopes"))
    total = defaultdict(int)
    counts = defaultdict(int)
    for r in pts.select("workspace", "collection", "payload").collect():
        c = (ws(r["workspace"]), r["collection"])
        total[c] += 1
        for p, t in (paths(r["payload"]) or {}).items():
            if t != "null":
                counts[(*c, p, t)] += 1
    present = defaultdict(int)
    ntypes = defaultdict(int)
    for (w_, c, p, _t), n in counts.items():
        present[(w_, c, p)] += n
        ntypes[(w_, c, p)] += 1
    prof = schema.schema_profile(pts)
    got = {(ws(r["workspace"]), r["collection"], r["path"], r["type"]): r
           for r in prof.collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        g = got[k]
        assert math.isclose(g["presence"], present[k[:3]] / total[k[:2]], rel_tol=1e-12)
        assert math.isclose(g["type_share"], n / present[k[:3]], rel_tol=1e-12)
        assert g["mixed_types"] == (ntypes[k[:3]] > 1)
    best = {}
    for (w_, c, p, t), n in counts.items():
        cur = best.get((w_, c, p))
        if cur is None or (-n, t) < (-cur[1], cur[0]):
            best[(w_, c, p)] = (t, n)
    sugg = {(ws(r["workspace"]), r["collection"], r["path"]): (r["type"], r["required"])
            for r in schema.schema_suggest(prof).collect()}
    assert sugg == {k: (t, present[k] / total[k[:2]] >= 0.95) for k, (t, _n) in best.items()}
