"""Jobs built on block search: filled categories against brute force, and the impact of edits on hits."""

from __future__ import annotations

import numpy as np

from tests.test_changes import value
from vectorbay.functions import payload
from vectorbay.operators import block_search
from vectorbay.sources.tables import read


def test_products_find_all_candidates_that_may_be_best():
    rng = np.random.default_rng(8)
    columns = np.repeat(rng.normal(size=(24, 300)).astype(np.float32).astype(np.float64), 2, axis=1)  # each vector twice, so places tie
    columns[:, :4] = 0
    queries = np.concatenate([rng.normal(size=(5, 24)), np.zeros((1, 24)), columns.T[10:12] * 1e6])
    norms = np.sqrt((columns * columns).sum(axis=0))
    for metric in ("cosine", "dot", "euclidean", "manhattan"):
        rough, wrong = block_search.rough_orders(metric, columns, norms, queries)
        for query, row, slack in zip(queries, rough, wrong):
            exact = block_search.scores(metric, columns, norms, query)
            exact = -exact if metric in block_search.SIMILARITIES else exact
            for k in (1, 7, 50):
                may_be_best = row <= np.partition(row, k - 1)[k - 1] + 2 * slack
                assert may_be_best[exact <= np.partition(exact, k - 1)[k - 1]].all()
                assert may_be_best.sum() <= k + 4 or not query.any()  # the four zero vectors tie, as copies do


def test_bounds_from_slices_keep_every_best_value():
    rng = np.random.default_rng(3)
    rough = rng.integers(0, 400, size=(6, 5003)).astype(np.float32)  # many ties
    rough[1, 3:] = np.inf
    rough[2] = 7
    bounds = np.array([1, 5, 2, 40, 6000, 9])
    rows, columns = block_search.may_be_best(rough, np.zeros(6), bounds)
    found = set(zip(rows.tolist(), columns.tolist()))
    for row, bound in enumerate(bounds):
        limit = np.sort(rough[row])[min(bound, 5003) - 1]
        assert {(row, i) for i in np.flatnonzero((rough[row] <= limit) & (rough[row] < np.inf)).tolist()} <= found
    assert len(rows) == len(found) and (rows == 1).sum() == 3 and (rows == 3).sum() < 400


def test_one_value_is_read_without_listing_paths(spark, monkeypatch):
    def refuse(*_args, **_kwargs):
        raise AssertionError("all paths of a payload")

    monkeypatch.setattr(payload, "payload_paths", refuse)
    texts = ['{"category": "a"}', '{"category": " A\\u00e9"}', '{"category": 7}', '{"category": ["a"]}', '{"x": {"category": "a"}}',
             '{"category": "b", "category": "c"}', '["category"]', "no JSON", None]
    points = spark.createDataFrame([(None, "c", str(i), [1.0, float(i)], t) for i, t in enumerate(texts)],
                                   "workspace string, collection string, point_id string, vector array<float>, payload string")
    asked = spark.createDataFrame([(1, None, "c", [1.0, 0.0], 1, 0, None, None, False, False, True, None, None)],
                                  "query_id bigint, workspace string, scope string, vector array<float>, top_k int, skip_n int, "
                                  "score_threshold double, filter string, with_payload boolean, with_vectors boolean, "
                                  "exact boolean, nprobe int, oversampling double")
    scopes = spark.createDataFrame([(1, 1, None, "collection", "c", 2, None, None, None)],
                                   "scope_id bigint, tenant_id bigint, workspace string, kind string, name string, dimension int, "
                                   "distance string, enforcement string, payload_schema string")
    got = {(r.category, r.point_id) for r in block_search.knn_join_keyed(asked, points, scopes).collect()}
    assert got == {("a", "0"), (" A\u00e9", "1"), ("c", "5")}
