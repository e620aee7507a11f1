"""Audit jobs against plain-Python answers: id spellings, repeated vectors and texts, requests."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import pytest

from tests.test_ingest import ws
from tests.test_reads import parse_filter
from vectorbay.operators import ingest, reads, search
from vectorbay.sources.tables import read


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d


def id_key(pid):
    return (1, 0, pid) if len(pid) == 36 else (0, int(pid), "")


def test_duplicate_vectors(spark, folder):
    pts = ingest.collection_upsert(read(spark, folder, "point_writes"), read(spark, folder, "scopes"))
    groups = defaultdict(list)
    for r in pts.select("workspace", "collection", "point_id", "vector").collect():
        groups[(ws(r["workspace"]), r["collection"], tuple(r["vector"]))].append(r["point_id"])
    want = {}
    for (w_, c, _v), members in groups.items():
        if len(members) > 1:
            first = min(members, key=id_key)
            for m in members:
                want[(w_, c, m)] = (len(members), first)
    got = {(ws(r["workspace"]), r["collection"], r["point_id"]): (r["group_size"], r["first_id"])
           for r in reads.duplicate_vectors(pts).collect()}
    assert got == want


def test_duplicate_vectors_with_one_hot_vector(spark):
    # made-up points: most share one vector, a few share another, the rest are unique
    rows = [(None, "c", str(i), [0.0, 1.0]) for i in range(300)]
    rows += [(None, "c", str(1000 + i), [2.0, float(i)]) for i in range(20)]
    rows += [("w", "c", "7", [0.0, 1.0]), ("w", "c", "8", [0.0, 1.0]), (None, "d", "1", [0.0, 1.0])]
    pts = spark.createDataFrame(rows, "workspace string, collection string, point_id string, "
                                      "vector array<float>")
    got = reads.duplicate_vectors(pts).collect()
    by_coll = defaultdict(set)
    for r in got:
        by_coll[(r["workspace"], r["collection"], r["group_size"], r["first_id"])].add(r["point_id"])
    assert by_coll == {(None, "c", 300, "0"): {str(i) for i in range(300)},
                       ("w", "c", 2, "7"): {"7", "8"}}


def normalised(text):
    return re.sub(r"\s+", " ", text, flags=re.ASCII).strip(" ")


def test_request_vector_audit(spark, folder):
    reqs, scopes = read(spark, folder, "search_requests"), read(spark, folder, "scopes")
    reg = {}
    for s in sorted(scopes.collect(), key=lambda s: (s["kind"] != "collection", s["scope_id"])):
        reg.setdefault((ws(s["workspace"]), s["name"]), s)
    want = {}
    for q in reqs.collect():
        s = reg.get((ws(q["workspace"]), q["scope"]))
        v = q["vector"]
        if s is None:
            reason = "UNKNOWN_SCOPE"
        elif len(v) != s["dimension"]:
            reason = "DIMENSION"
        elif not all(x is not None and math.isfinite(x) for x in v):
            reason = "NOT_FINITE"
        elif q["top_k"] < 1 or q["skip_n"] < 0:
            reason = "BAD_LIMIT"
        elif not parse_filter(q["filter"])[0]:
            reason = "FILTER"
        else:
            reason = None
        want[q["query_id"]] = (reason, reason is None)
    got = {r["query_id"]: (r["reason"], r["ok"])
           for r in search.request_vector_audit(reqs, scopes).collect()}
    assert got == want
