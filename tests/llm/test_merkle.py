"""Merkle manifests against trees built by hand, for sizes around full runs and blocks."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vectorbay.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree and the siblings of each leaf, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = range(p - p % 8, min(p - p % 8 + 8, len(nodes)))
            ways[i] += [nodes[n] for n in run if n != p]
        nodes, at = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [p // 8 for p in at]
    return nodes[0], ways


def test_nodes_lie_where_the_formula_says():
    for leaves in (1, 2, 7, 8, 9, 63, 64, 65, 130, 520):
        names, levels = [str(i) for i in range(leaves)], merkle.levels_above(leaves)
        log = merkle.build_log(names, levels)
        row = names
        for level in range(levels + 1):
            assert [log[merkle.log_place(level, n, leaves)] for n in range(len(row))] == row
            row = [digest(*row[i:i + 8]) for i in range(0, len(row), 8)]
        assert log[-1] == climb(names)[0]


@pytest.mark.parametrize("block_levels", [1, 4])
def test_proofs_match_whole_trees(spark, scratch_dir, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    rows = [(i, "web", "en", 3, f"Text {i}") for i in range(73)] + [(100 + i, None, None, None, None) for i in range(9)]
    rows += [(200, "web", "", 0, ""), (300, "a", "é", 1, "Ж"), (5, "web", "en", 3, "Text 5"), (None, "web", "en", 1, "n")]
    rows += [(400 + i, "x", f"l{i}", 1, "t") for i in range(9)]
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    docs = spark.createDataFrame(rows, schema).withColumn("place", F.lit(1))
    merkle.write_manifest(docs, f"{scratch_dir}/manifest")
    changed = docs.withColumn("text", F.when((F.col("doc_id") % 3 == 0) & (F.col("doc_id") < 73), F.lower("text")).otherwise(F.col("text")))
    found = merkle.read_proofs(spark, f"{scratch_dir}/manifest", changed.where("doc_id != 8 or doc_id is null"))
    got = found.withColumn("folded", merkle.folded(F.col("presented_leaf"), F.col("proof"))).collect()

    trees = {}
    for row in rows:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, digest(*parts)))
    order = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    tops = {k: climb([leaf for *_, leaf in sorted(trees[k])]) for k in order}
    root, above = climb([tops[k][0] for k in order])
    want = []
    for k, up in zip(order, above):
        for (known, doc_id, leaf), way in zip(sorted(trees[k]), tops[k][1]):
            want.append((doc_id if known else None, leaf, tops[k][0], root, way + up))
    flat = [(r.doc_id, r.leaf, r.subroot, r.root, [s for step in r.proof for s in step.siblings]) for r in got]
    assert sorted(flat, key=str) == sorted(want, key=str)
    for r in got:
        if r.doc_id == 8:
            assert r.folded is None
        else:
            text_changed = r.doc_id is not None and r.doc_id < 73 and r.doc_id % 3 == 0
            assert (r.folded == root) != text_changed, r.doc_id


def test_no_rows(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    merkle.write_manifest(docs, f"{scratch_dir}/empty")
    assert merkle.read_proofs(spark, f"{scratch_dir}/empty", docs).collect() == []
