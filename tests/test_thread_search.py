"""Search inside threads and hits of inexact memory requests, against plain readings of their rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vectorbay.operators import thread_search


def score(metric, a, b):
    if metric == "euclidean":
        return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))
    if metric == "manhattan":
        return sum(abs(x - y) for x, y in zip(a, b))
    dot = sum(x * y for x, y in zip(a, b))
    size = math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(x * x for x in b))
    return dot if metric == "dot" else dot / size if size else 0.0


@pytest.mark.parametrize("block_size", [4, 4096])
def test_earlier_messages_match_brute_force(spark, block_size):
    metrics = {"t0": None, "t1": "dot", "t2": "euclid", "t3": "manhattan"}
    threads = spark.createDataFrame(
        [(i, None if i == 0 else "w", t, 2, m) for i, (t, m) in enumerate(metrics.items())],
        "thread_key int, workspace string, thread_name string, dimension int, distance string")
    writes = [(i, None if i % 4 == 0 else "w", f"t{i % 4}", None, [" User", "assistant", "user"][i % 3],
               None if i % 5 == 0 else f"text {i}", [float(i * 7 % 5), float(i * 3 % 4)]) for i in range(120)]
    df = spark.createDataFrame(writes, "write_id bigint, workspace string, thread_name string, message_id string, "
                                       "role string, content string, vector array<double>")
    df = df.withColumn("ts", F.lit(None).cast("double")).withColumn("metadata", F.lit(None).cast("string"))
    got = thread_search.thread_search(df.unionByName(df.limit(9)), threads, k=3, block_size=block_size).collect()
    want = {}
    for q in (w for w in writes if w[4].strip().lower() == "user"):
        metric = {None: "cosine", "euclid": "euclidean"}.get(metrics[q[2]], metrics[q[2]])
        sign = -1 if metric in ("cosine", "dot") else 1
        found = [(sign * score(metric, q[6], c[6]), c[0], c) for c in writes if c[2] == q[2] and c[0] < q[0]]
        for rank, (s, _, c) in enumerate(sorted(found, key=lambda f: f[:2])[:3], 1):
            want[q[0], rank] = (q[1], q[2], sign * s, c[4], c[5] or "")
    assert {(r.query_seq, r["rank"]): (r.workspace, r.thread_name, r.score, r.role, r.content)
            for r in got} == want
    assert len(got) == len(want) and all(r.hit_seq < r.query_seq for r in got)
