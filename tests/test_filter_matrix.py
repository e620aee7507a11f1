"""Filters evaluated together against filters evaluated one by one."""

from __future__ import annotations

import json

import pytest

from tests.test_changes import passes, value
from vectorbay.operators import filter_matrix, ingest, reads
from vectorbay.sources.tables import read


@pytest.fixture(scope="module")
def tables(spark, sf001):
    scopes = read(spark, sf001, "scopes")
    points = ingest.collection_upsert(read(spark, sf001, "point_writes"), scopes).cache()
    return read(spark, sf001, "search_requests"), points, scopes


def test_conditions_of_all_kinds(monkeypatch):
    payloads = ['{"a": 1, "b": {"c": ["x", 2, true]}, "s": "1"}', '{"a": 1.0, "b": {"c": "x"}}', '{"a": null, "b.c": "x"}',
                "[1]", None, '{"a": true, "s": 1, "b": []}', '{"a": [0, 5], "b": {"c": 2}}']
    conds = [{"key": "a", "match": {"value": 1}}, {"key": "a", "match": {"value": True}}, {"key": "b.c", "match": {"value": "x"}},
             {"key": "s", "match": {"value": "1"}}, {"key": "a", "range": {"gte": 1, "lt": 5}}, {"key": "a", "range": {"gt": 1}},
             {"key": "b.c", "range": {"lte": 2}}, {"key": "a", "range": {}}]
    wanted = [{clause: [c]} for c in conds for clause in ("must", "must_not", "should")]
    wanted += [{"must": conds[:1], "must_not": conds[2:3], "should": conds[3:]}, {"should": conds[4:6]}, {"must": [conds[0]] * 2}]
    parsed = [filter_matrix.filters.pl.parse_filter_text(json.dumps(f))["conds"] for f in wanted]
    got = filter_matrix.ConditionIndex(parsed).passing(payloads)
    assert got.tolist() == [[passes(f, value(p)) for f in wanted] for p in payloads]


def test_reach_matches_pairs(spark, tables, monkeypatch):
    monkeypatch.setattr(filter_matrix, "POINTS", 50)
    monkeypatch.setattr(filter_matrix, "FILTERS", 3)
    requests, points, scopes = tables
    named = {(s.workspace, s.name) for s in scopes.where("kind = 'collection'").collect()}
    refused = {r.ref for r in filter_matrix.filters.filter_refusals(requests, spark.createDataFrame(
        [], "edit_id bigint, op string, body string")).collect()}
    by_tenant, rows = {}, points.collect()
    for r in requests.collect():
        f = value(r["filter"])
        if (r.workspace, r.scope) in named and r.query_id not in refused and f and any(f.values()):
            by_tenant.setdefault((r.tenant_id, r.workspace, r.scope), []).append(f)
    want = {}
    for (tenant, ws, coll), listed in by_tenant.items():
        for p in rows:
            if (p.workspace, p.collection) == (ws, coll):
                n = sum(passes(f, value(p.payload)) for f in listed)
                want[tenant, ws, coll, p.point_id] = (len(listed), n, "all" if n == len(listed) else "some" if n else "none")
    got = filter_matrix.filter_composed(requests, points, scopes).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == want and len(got) == len(want) > 0


@pytest.mark.parametrize("size", [40, 2048])
def test_estimates_stay_near_the_counts(tables, scratch_dir, size):
    requests, points, scopes = tables
    filter_matrix.write_summaries(points, scratch_dir, size)
    got = {r.query_id: r.estimate for r in filter_matrix.estimate_counts(requests, scopes, scratch_dir).collect()}
    exact = reads.count_points(requests, points, scopes).collect()
    assert len(got) == len(exact)
    for r in exact:
        if r.matching is None or size == 2048:  # small collections are whole in their summaries
            assert got[r.query_id] == r.matching
        else:
            assert 0 <= got[r.query_id] <= r.total and abs(got[r.query_id] - r.matching) <= max(50, 0.05 * r.total)


def test_payloads_are_read_once_for_all_filters(monkeypatch):
    payloads = [json.dumps({"price": i, "tags": ["x", i % 3]}) for i in range(50)]
    wanted = [{"must": [{"key": "price", "range": {"gte": i, "lt": 2 * i}}], "must_not": [{"key": "tags", "match": {"value": 1}}]}
              for i in range(40)]
    index = filter_matrix.ConditionIndex([filter_matrix.filters.pl.parse_filter_text(json.dumps(f))["conds"] for f in wanted])
    read_texts, load = [], filter_matrix.jt.try_load
    monkeypatch.setattr(filter_matrix.jt, "try_load", lambda text: read_texts.append(text) or load(text))
    passing = index.over(payloads)
    assert [passing(i).nonzero()[0].tolist() for i in range(40)] == [
        [n for n in range(i, min(2 * i, 50)) if n % 3 != 1] for i in range(40)]
    assert read_texts == payloads
