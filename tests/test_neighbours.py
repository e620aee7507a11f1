"""The best neighbours that one pair of blocks gives."""

from __future__ import annotations

import numpy as np
import pandas as pd

from vectorbay.operators import neighbours


def test_a_pair_of_blocks_gives_only_the_best():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 6))
    vectors[7] = 0
    ids = [str(i) for i in range(len(vectors))]
    block = pd.DataFrame({"_g": 1, "_role": 0, "_id": ids, "_vec": list(vectors)})
    got = neighbours._block_top(5)(pd.concat([block, block.assign(_role=1)]))
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]
    exact = unit @ unit.T
    np.fill_diagonal(exact, -np.inf)
    best = got[got["_id"] != "7"].sort_values("score", ascending=False).groupby("_id").head(5).groupby("_id")["_nb"].agg(set)
    assert all(best[i] == {ids[j] for j in np.argsort(-exact[int(i)])[:5]} for i in ids if i != "7")
    assert got[got["_id"] == "7"]["_nb"].tolist() == ids[:5]  # a zero vector ties with all others
    assert len(got) == 5 * len(vectors)


def test_copies_give_no_more_rows_than_others():
    block = pd.DataFrame({"_g": 1, "_role": 0, "_id": [str(i) for i in range(500)], "_vec": [np.array([0.1, 0.7, 0.3])] * 500})
    got = neighbours._block_top(3)(pd.concat([block, block.assign(_role=1)]))
    assert len(got) == 1500 and got[got["_id"] == "1"]["_nb"].tolist() == ["0", "2", "3"]
