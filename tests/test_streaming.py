"""Streaming jobs equal their batch forms, also when input arrives in pieces across restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import same_rows
from vectorbay.operators import ingest, usage
from vectorbay.sources import merged
from vectorbay.sources.tables import read
from vectorbay.streaming import jobs as streams

REGISTRIES = ("scopes", "threads", "tenants")


def split_feed(sf_dir: str, out_dir: str, table: str, pieces: int, order: str,
               keep_together: str | None = None) -> list[tuple]:
    """Copy the registries and cut ``table`` into ``pieces`` files in ``order``.

    Rows equal in ``keep_together`` stay in one piece. Returns (rows, file name) pairs.
    """
    os.makedirs(out_dir, exist_ok=True)
    for t in REGISTRIES:
        pq.write_table(pq.read_table(os.path.join(sf_dir, f"{t}.parquet")),
                       os.path.join(out_dir, f"{t}.parquet"))
    feed = pq.read_table(os.path.join(sf_dir, f"{table}.parquet")).to_pandas()
    feed = feed.sort_values([keep_together, order] if keep_together else [order])
    key = feed[keep_together] if keep_together else feed[order]
    bounds = sorted(key.unique())
    step = -(-len(bounds) // pieces)
    os.makedirs(os.path.join(out_dir, f"{table}.parquet"), exist_ok=True)
    out = []
    for i in range(pieces):
        chosen = set(bounds[i * step:(i + 1) * step])
        rows = pa.Table.from_pandas(feed[key.isin(chosen)], preserve_index=False)
        out.append((rows, os.path.join(out_dir, f"{table}.parquet", f"part-{i:03d}.parquet")))
    return out


def test_stream_upsert_survives_restarts_and_replays(spark, sf001, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    parts = split_feed(sf001, data, "point_writes", 4, "write_id", keep_together="batch_id")
    work = os.path.join(scratch_dir, "work")
    # first run sees two pieces, the second run the rest plus a replay of piece 0
    for tbl, name in parts[:2]:
        pq.write_table(tbl, name)
    streams.upsert_stream(spark, data, work, max_files_per_trigger=1)
    for tbl, name in parts[2:]:
        pq.write_table(tbl, name)
    pq.write_table(parts[0][0], os.path.join(data, "point_writes.parquet", "replay-000.parquet"))
    got = streams.upsert_stream(spark, data, work, max_files_per_trigger=1)
    want = ingest.collection_upsert(read(spark, sf001, "point_writes"), read(spark, sf001, "scopes"))
    cols = ["workspace", "collection", "point_id", "payload", "batch_id", "pos", "written_at"]
    same_rows(got.toPandas(), want.toPandas(), cols)
    g = got.select("point_id", F.col("vector").cast("string").alias("v")).toPandas()
    w = want.select("point_id", F.col("vector").cast("string").alias("v")).toPandas()
    same_rows(g, w, ["point_id", "v"])


def test_stream_upsert_keeps_higher_batch_over_later_arrival(spark, sf001, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    parts = split_feed(sf001, data, "point_writes", 3, "write_id", keep_together="batch_id")
    work = os.path.join(scratch_dir, "work")
    for tbl, name in reversed(parts):  # highest batches arrive first
        pq.write_table(tbl, name)
        streams.upsert_stream(spark, data, work)
    got = streams.upsert_stream(spark, data, work)  # nothing new
    want = ingest.collection_upsert(read(spark, sf001, "point_writes"), read(spark, sf001, "scopes"))
    cols = ["workspace", "collection", "point_id", "batch_id", "pos"]
    same_rows(got.toPandas(), want.toPandas(), cols)


def test_stream_usage_counts_equal_batch_across_restart(spark, sf001, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    parts = split_feed(sf001, data, "request_log", 3, "received_at")
    work = os.path.join(scratch_dir, "work")
    pq.write_table(*parts[0])
    streams.usage_count_stream(spark, data, work)
    for p in parts[1:]:
        pq.write_table(*p)
    got = streams.usage_count_stream(spark, data, work).toPandas()
    want = usage.with_month_limit(usage.monthly_counts(read(spark, sf001, "request_log")),
                                  read(spark, sf001, "tenants")).toPandas()
    same_rows(got, want, ["tenant_id", "month", "requests", "limit", "pct"])


def test_stream_request_rate_counts_rows_on_time(spark, sf001, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    parts = split_feed(sf001, data, "request_log", 3, "received_at")
    for p in parts:
        pq.write_table(*p)
    got = streams.request_rate_stream(spark, data, os.path.join(scratch_dir, "work"),
                                      max_files_per_trigger=1).toPandas()
    log = read(spark, sf001, "request_log")
    tenants = read(spark, sf001, "tenants")
    on_time = log.where(F.col("received_at").cast("timestamp").cast("double")
                        - F.col("ts").cast("timestamp").cast("double") <= usage.LATE_SECONDS)
    upper = usage.over_cap(usage.window_counts(log), tenants).toPandas()
    lower = usage.over_cap(usage.window_counts(on_time), tenants).toPandas()
    key = ["tenant_id", "window_start"]
    up = upper.set_index(key)["requests"].to_dict()
    low = lower.set_index(key)["requests"].to_dict()
    for k, n in got.set_index(key)["requests"].items():
        assert n <= up[k]
    for k, n in low.items():
        assert k in got.set_index(key).index


def test_a_merge_rewrites_changed_buckets_only(spark, scratch_dir):
    ddl = "w string, k int, v string, seq bigint"
    def merge(rows):
        return merged.merge_latest(spark.createDataFrame(rows, ddl), scratch_dir, ["w", "k"], ["seq"], buckets=16)
    assert len(merge([(None, k, "a", 1) for k in range(200)])) == 16
    assert merge([(None, k, "b", 1) for k in range(200)]) == [] and merge([(None, 5, "old", 0)]) == []
    assert len(merge([(None, 5, "c", 2), (None, 6, "old", 0)])) == 1 == len(merge([("", 5, "d", 1)]))
    got = sorted((r.w is not None, r.k, r.v, r.seq) for r in merged.read_merged(
        spark, scratch_dir, spark.createDataFrame([], ddl).schema).collect())
    assert got == [(False, k, "c" if k == 5 else "a", 2 if k == 5 else 1) for k in range(200)] + [(True, 5, "d", 1)]


def test_a_merge_works_its_rows_out_once(spark, scratch_dir):
    ddl = "w string, k int, v string, seq bigint"
    worked_out = spark.sparkContext.accumulator(0)

    def counted(row):
        worked_out.add(1)
        return row

    def merge(rows):
        made = spark.sparkContext.parallelize(rows, 2).map(counted)
        return merged.merge_latest(spark.createDataFrame(made, ddl), scratch_dir, ["w", "k"], ["seq"], buckets=4)
    assert len(merge([(None, k, "a", 1) for k in range(40)])) == 4 and worked_out.value == 40
    assert len(merge([(None, k, "b", 2) for k in range(20)] + [("", 1, "c", 1)])) == 4 and worked_out.value == 61
    got = {(r.w, r.k): r.v for r in merged.read_merged(spark, scratch_dir, spark.createDataFrame([], ddl).schema).collect()}
    assert got == {(None, k): "b" if k < 20 else "a" for k in range(40)} | {("", 1): "c"}


def test_stored_checks_are_not_made_again(spark, sf001):
    writes, scopes = read(spark, sf001, "point_writes"), read(spark, sf001, "scopes")
    checked = ingest.checked_rows(writes, scopes).cache()
    try:
        c = ingest.classify(writes, scopes, checked)
        plan = c._jdf.queryExecution().optimizedPlan().toString()
        assert "InMemoryRelation" in plan and "_violations" not in plan.split("InMemoryRelation")[0]
        reasons = ["write_id", "reason", "strict_rejected"]
        got, want = c.select(*reasons), ingest.classify(writes, scopes).select(*reasons)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        assert got.where("strict_rejected").count() > 0
    finally:
        checked.unpersist()
