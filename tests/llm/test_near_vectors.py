"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from vectorbay.llm import near_vectors


def brute_force(vectors: list[np.ndarray | None], ids: list, threshold: float) -> list[tuple]:
    """(links, smallest connected id) of every row."""
    def linked(i, j):
        a, b = vectors[i], vectors[j]
        return (a is not None and b is not None and len(a) == len(b)
                and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= threshold)
    near = [[j for j in range(len(ids)) if j != i and linked(i, j)] for i in range(len(ids))]
    lowest = list(ids)
    for _ in ids:
        lowest = [min((lowest[j] for j in [i, *near[i]] if lowest[j] is not None), default=None) for i in range(len(ids))]
    return [(len(n), low) for n, low in zip(near, lowest)]


@pytest.mark.parametrize("block", [7, 1024])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(25, 16))
    rows = [c + rng.normal(size=16) * s for c in centres for s in (0, .05, .1, .15, .2)]
    rows += [centres[0] + rng.normal(size=16) * .12 for _ in range(40)]  # a large group
    chain = rng.normal(size=(2, 16))
    rows += [chain[0] * np.cos(t) + chain[1] * np.sin(t) for t in np.arange(0, 1.5, .1)]
    rows += [rows[3]] * 6 + [rows[4] * 2, rng.normal(size=3)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16]
    data = [(1000 - i, v.tolist(), "x") for i, v in enumerate(rows)] + [(i, v, None) for i, v in enumerate(odd)]
    data.append((None, rows[0].tolist(), None))
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<double>, root string")
    got = near_vectors.near_vectors(df).collect()
    whole = [*rows, *[None] * len(odd), rows[0]]
    want = brute_force(whole, [i for i, *_ in data], .9)
    assert sorted((r.vec_id or -1, r.n_links, r.component_id) for r in got) == sorted(
        (i or -1, *w) for (i, *_), w in zip(data, want))


def test_recall_over_many_windows(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "WINDOW", 16)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1500, 32))
    noise = rng.normal(size=base.shape)
    noise -= base * (noise * base).sum(1, keepdims=True) / (base ** 2).sum(1, keepdims=True)
    noise *= np.linalg.norm(base, axis=1, keepdims=True) / np.linalg.norm(noise, axis=1, keepdims=True)
    twin = base * .91 + noise * np.sqrt(1 - .91 ** 2)  # cosine 0.91 to its original
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*base, *twin])], "vec_id bigint, embedding array<float>")
    got = near_vectors.near_vectors(df).where("vec_id >= 1500 and n_links = 1 and component_id = vec_id - 1500").count()
    assert got >= 1500 * .98


def test_no_rows(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []
