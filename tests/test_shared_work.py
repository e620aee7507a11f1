"""Jobs that answer many requests or edits at once: right over several blocks, and without a row for each pair."""

from __future__ import annotations

import numpy as np
import pytest
from vectorbay.operators import block_search, filter_matrix, filters, reads, search

SCOPES = [(1, None, "c", None), (2, "w", "c", "euclid"), (3, None, "d", "dot")]
PAYLOADS = ['{"category": "a", "n": 1}', '{"category": "A", "n": 2}', '{"category": 7}', None]
FILTER = '{"must": [{"key": "n", "match": {"value": 1}}]}'


@pytest.fixture()
def blocks(monkeypatch):
    for module, names in ((block_search, ("CANDIDATES", "REQUESTS")), (filter_matrix, ("POINTS", "FILTERS", "ROWS"))):
        for name in names:
            monkeypatch.setattr(module, name, 5)


@pytest.fixture(scope="module")
def made_up(spark):
    """Points, requests and scopes made up for these tests."""
    rng = np.random.default_rng(4)
    points = [(ws, name, str(i), rng.integers(-3, 4, size=3).astype(float).tolist(), PAYLOADS[i % 4])
              for _, ws, name, _ in SCOPES for i in range(24)]
    asked = [(i, SCOPES[i % 3][1], SCOPES[i % 3][2], rng.integers(-3, 4, size=3).astype(float).tolist(), 4, 1, None,
              FILTER if i % 2 else None, False, False, i < 12, 2, None) for i in range(18)]
    return points, asked, (
        spark.createDataFrame(points, "workspace string, collection string, point_id string, vector array<float>, payload string"),
        spark.createDataFrame(asked, "query_id bigint, workspace string, scope string, vector array<float>, top_k int, skip_n int, "
                                     "score_threshold double, filter string, with_payload boolean, with_vectors boolean, "
                                     "exact boolean, nprobe int, oversampling double"),
        spark.createDataFrame([(i, 1, w, "collection", n, 3, d, None, None) for i, w, n, d in SCOPES],
                              "scope_id bigint, tenant_id bigint, workspace string, kind string, name string, dimension int, "
                              "distance string, enforcement string, payload_schema string"))


def refuse(*_args, **_kwargs):
    raise AssertionError("a row for each pair")


def test_equal_filters_are_looked_at_once(made_up, blocks, monkeypatch):
    points, asked, (p, r, s) = made_up
    monkeypatch.setattr(filters, "passes", refuse)
    got = sorted(map(tuple, reads.filter_points(r, p, s).collect()))
    assert got == sorted((q[0], x[2]) for q in asked for x in points if x[:2] == q[1:3] and (not q[7] or x[4] == PAYLOADS[0]))
