"""Streaming jobs: upsert and message ingest, request-rate alerts and monthly usage.

Each job reads its feed folder as a stream and runs with an
``availableNow`` trigger, so one call processes everything present and
stops; calling it again with the same ``work_dir`` resumes from the
checkpoint and processes only new files. Results are read back from the
job's output folders, so they equal the batch jobs over the same input.

Ingest jobs merge each micro-batch into the current table, which rewrites
only the buckets that the batch changes (see :mod:`vectorbay.sources.merged`).
The highest (batch_id, pos) or write_id per key stays, as in the batch
ingest, so a replayed or late-arriving batch never beats a newer row.
"""

from __future__ import annotations

import os
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorbay.operators import ingest, threads, usage
from vectorbay.operators.edits import POINT_KEY
from vectorbay.sources.merged import merge_latest, read_merged
from vectorbay.sources.tables import read, table_path
from vectorbay.streaming.common import (file_stream, read_epochs, run_until_caught_up,
                                        work_folder, write_epoch)

QUARANTINE = "quarantine"  # per-micro-batch folders of refused rows
CURRENT = "current"  # the current table, merged with every micro-batch


def _start(stream: DataFrame, work_dir: str, handle, output_mode: str = "append"):
    return (stream.writeStream.outputMode(output_mode).trigger(availableNow=True)
            .option("checkpointLocation", os.path.join(work_dir, "_checkpoint"))
            .foreachBatch(handle).start())


# ------------------------------------------------------------- upserts

def upsert_stream(spark: SparkSession, data_dir: str, work_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the point-write feed into current collection state under ``work_dir``.

    Each micro-batch is classified like the batch ingest (the rows of
    one batch_id arrive together, so strict refusals are complete). Its
    accepted rows are merged into the current points in ``work_dir/current``,
    which are returned, and refused rows go to their micro-batch's folder.
    """
    scopes = read(spark, data_dir, "scopes")
    writes = file_stream(spark, table_path(data_dir, "point_writes"), max_files_per_trigger)
    current, q_dir = os.path.join(work_dir, CURRENT), os.path.join(work_dir, QUARANTINE)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        checked = ingest.checked_rows(batch, scopes).persist(StorageLevel.DISK_ONLY)  # for refused batches and both tables
        try:
            checked.count()  # stores all rows; two first readers at a time would both work them out
            c = ingest.classify(batch, scopes, checked)
            merge_latest(ingest.current_points(c.where(F.col("reason").isNull())), current, POINT_KEY, ["batch_id", "pos"])
            write_epoch(c.where(F.col("reason").isNotNull()).select(
                "write_id", "batch_id", "pos", "workspace", "collection", "point_id", "reason")
                .dropDuplicates(["write_id"]), q_dir, epoch_id)
        finally:
            checked.unpersist()

    run_until_caught_up(_start(writes, work_dir, handle))
    return read_merged(spark, current, T.StructType([
        T.StructField("workspace", T.StringType()), T.StructField("collection", T.StringType()),
        T.StructField("point_id", T.StringType()), T.StructField("vector", T.ArrayType(T.FloatType())),
        T.StructField("payload", T.StringType()), T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()), T.StructField("written_at", T.TimestampType())]))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current points after streaming the whole point-write feed in a fresh work folder."""
    return upsert_stream(spark, data_dir, work_folder(spark, "stream_upsert"))


# ------------------------------------------------------------ messages

def message_stream(spark: SparkSession, data_dir: str, work_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message feed into the messages table under ``work_dir``.

    A row sent without ts takes the time its micro-batch is processed. The
    table is the highest write_id per message over all micro-batches.
    """
    reg = read(spark, data_dir, "threads")
    writes = file_stream(spark, table_path(data_dir, "message_writes"), max_files_per_trigger)
    current, q_dir = os.path.join(work_dir, CURRENT), os.path.join(work_dir, QUARANTINE)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        a = threads.annotate_messages(batch, reg).cache()
        try:
            now = F.lit(float(time.time()))
            merge_latest(threads.latest_messages(a.where(F.col("reason").isNull()), now), current,
                         ["workspace", "thread_name", "message_id"], ["seq"])
            write_epoch(a.where(F.col("reason").isNotNull()).select(
                "write_id", "workspace", "thread_name", "message_id", "reason"), q_dir, epoch_id)
        finally:
            a.unpersist()

    run_until_caught_up(_start(writes, work_dir, handle))
    return read_merged(spark, current, T.StructType([
        T.StructField("workspace", T.StringType()), T.StructField("thread_name", T.StringType()),
        T.StructField("message_id", T.StringType()), T.StructField("role", T.StringType()),
        T.StructField("content", T.StringType()), T.StructField("ts", T.DoubleType()),
        T.StructField("seq", T.LongType()), T.StructField("metadata", T.StringType())]))


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages table after streaming the whole message feed in a fresh work folder."""
    return message_stream(spark, data_dir, work_folder(spark, "stream_message_ingest"))


# --------------------------------------------------------- request log

def request_rate_stream(spark: SparkSession, data_dir: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Windows over a tenant's per-minute cap, from the request log read as a stream.

    Sliding one-minute windows every 10 seconds on ts with a 10-minute
    watermark; the state keeps only windows the watermark has not passed.
    Each micro-batch writes the windows it updated; a window's final count
    is the largest written, as counts only grow.
    """
    tenants = read(spark, data_dir, "tenants")
    log = file_stream(spark, table_path(data_dir, "request_log"), max_files_per_trigger)
    log = log.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark(
        "ts", f"{usage.LATE_SECONDS} seconds")
    counts = usage.window_counts(log)
    out_dir = os.path.join(work_dir, "windows")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, out_dir, epoch_id)

    run_until_caught_up(_start(counts, work_dir, handle, output_mode="update"))
    schema = T.StructType([
        T.StructField("tenant_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()), T.StructField("requests", T.LongType())])
    final = read_epochs(spark, out_dir, schema).groupBy("tenant_id", "window_start", "window_end") \
        .agg(F.max("requests").alias("requests"))
    return usage.over_cap(final, tenants)


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-cap windows after streaming the whole request log in a fresh work folder."""
    return request_rate_stream(spark, data_dir, work_folder(spark, "stream_request_rate"))


def usage_count_stream(spark: SparkSession, data_dir: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running monthly request totals per tenant, counting every row however late.

    No watermark: the state is one row per (tenant, month), small by
    nature. Each micro-batch writes the totals it changed; the final total
    of a key is the largest written.
    """
    tenants = read(spark, data_dir, "tenants")
    log = file_stream(spark, table_path(data_dir, "request_log"), max_files_per_trigger)
    counts = usage.monthly_counts(log)
    out_dir = os.path.join(work_dir, "months")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, out_dir, epoch_id)

    run_until_caught_up(_start(counts, work_dir, handle, output_mode="update"))
    schema = T.StructType([
        T.StructField("tenant_id", T.LongType()), T.StructField("month", T.StringType()),
        T.StructField("requests", T.LongType())])
    final = read_epochs(spark, out_dir, schema).groupBy("tenant_id", "month").agg(
        F.max("requests").alias("requests"))
    return usage.with_month_limit(final, tenants)


def stream_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals after streaming the whole request log in a fresh work folder."""
    return usage_count_stream(spark, data_dir, work_folder(spark, "stream_usage_counts"))
