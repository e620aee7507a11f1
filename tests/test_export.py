"""Export batches against a sequential greedy pass, with batches crossing chunk boundaries."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from vectorbay.operators import export
from vectorbay.operators.reads import wire_bytes


def greedy(sizes, target):
    out, fill, b = [], 0, -1
    for s in sizes:
        if fill == 0 or fill + s > target:
            b, fill = b + 1, s
        else:
            fill += s
        out.append(b)
    return out


def make_points(spark):
    rng = random.Random(7)
    rows = []
    for coll, n in (("big", 400), ("small", 3)):
        for i in range(n):
            pid = str(i) if i % 5 else f"{rng.getrandbits(128):032x}"
            pid = pid if len(pid) != 32 else f"{pid[:8]}-{pid[8:12]}-{pid[12:16]}-{pid[16:20]}-{pid[20:]}"
            text = "x" * rng.choice([0, 10, 50, 200, 2000])  # one in five points is oversized
            rows.append((None if coll == "small" else "ws", coll, pid, [0.5, 0.25],
                         json.dumps({"t": text}) if i % 7 else None))
    return spark.createDataFrame(rows, "workspace string, collection string, point_id string, "
                                       "vector array<float>, payload string")


def test_export_batches_equal_sequential_greedy(spark):
    pts = make_points(spark)
    sizes = pts.select("collection", "point_id", wire_bytes(F.col("vector"), F.col("payload"))
                       .alias("b")).toPandas()
    for target in (400, 1000, 2136):
        got = export.export_batches(pts, target, chunks=9).toPandas()
        m = sizes.merge(got, on=["collection", "point_id"])
        assert len(m) == len(sizes) == len(got)
        for _, g in m.groupby("collection"):
            g = g.assign(u=g.point_id.str.len() == 36,
                         n=g.point_id.map(lambda p: int(p) if len(p) != 36 else 0))
            g = g.sort_values(["u", "n", "point_id"])
            assert list(g.batch_no) == greedy(list(g.b), target)
