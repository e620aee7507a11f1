"""Pages read from points stored in id order, against sorted lists."""

from __future__ import annotations

import uuid

import pytest

from vectorbay.operators import id_pages
from vectorbay.sources.published import published

SCHEMA = "workspace string, collection string, point_id string, payload string"


def order(point_id):
    return (1, point_id) if len(point_id) == 36 else (0, int(point_id))


@pytest.mark.parametrize("chunk", [5, 16_384])
def test_pages_match_sorted_points(spark, scratch_dir, chunk):
    names = [str(i * 7) for i in range(40)] + [str(2 ** 53 - 1)] + [str(uuid.UUID(int=i * 2 ** 121)) for i in range(12)]
    points = [(w, "c", i, f"{w}{i}") for w in (None, "w") for i in names] + [(None, "small", "3", None)]
    id_pages.write_pages(spark.createDataFrame(points, SCHEMA), scratch_dir, chunk)
    starts = ["0", "1", "7", "266", "274", "9007199254740990", str(uuid.UUID(int=1)), names[-1], str(uuid.UUID(int=2 ** 128 - 1)), "1"]
    asked = [(n, w, c, s) for n, (w, c, s) in enumerate(
        (w, c, s) for w in (None, "w", "other") for c in ("c", "small") for s in starts)]
    cursors = spark.createDataFrame(asked, "edit_id bigint, workspace string, collection string, cursor string")
    for size in (1, 4, 12):
        want = set()
        for n, w, c, s in asked:
            left = sorted((p[2:] for p in points if p[:2] == (w, c) and order(p[2]) >= order(s)), key=lambda p: order(p[0]))
            after = left[size][0] if len(left) > size else None
            want |= {(n, i, *p, after) for i, p in enumerate(left[:size])}
        got = [tuple(r) for r in id_pages.page_reads(cursors, scratch_dir, size).collect()]
        assert set(got) == want and len(got) == len(want)
    chunks = published(spark, scratch_dir)
    one = chunks.where("collection = 'small'")
    assert chunks.count() == (23 if chunk == 5 else 3)
    assert len(id_pages.read_units(one, scratch_dir).inputFiles()) == 1
