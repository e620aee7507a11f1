"""Size-bounded export batches: greedy packing in id order, computed in parallel.

Greedy packing is sequential by definition: a batch closes before the
point that would take it over the target, so where a batch starts depends
on every batch before it. It is still split across tasks, exactly:

1. The points are range-partitioned in (collection, id) order into chunks
   of bounded size, and the chunk of each point is stored once (a
   checkpoint), so every later step sees the same chunks.
2. Per chunk, one Arrow task works out the chunk's answer for every
   possible state carried in from the chunks before it. The state is the
   fill of the open batch. A fill decides where the first batch of the
   chunk starts; from a start, the next start follows from prefix sums,
   and the chain of starts is shared by all fills that meet it. So the
   answer is a short table of fill intervals, each with the number of
   batches the chunk opens and the fill it hands on.
3. Per collection, a fold over its chunk tables in order (one small row
   per chunk and interval) gives each chunk its incoming fill and batch
   count. Only these summaries, never the points, meet in one task.
4. Per chunk, a second Arrow task replays the chain from its incoming
   state and numbers the batches.

No point is ever dropped or split; the result equals a sequential greedy
pass over each collection.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorbay.functions import ids
from vectorbay.operators.reads import wire_bytes
from vectorbay.session import reliable_checkpoint_dir

TARGET_BYTES = 25165824  # 24 MiB upload target per batch

_SUMMARY = T.StructType([
    T.StructField("_wk", T.StringType()), T.StructField("collection", T.StringType()),
    T.StructField("_chunk", T.IntegerType()),
    T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
    T.StructField("opened", T.LongType()), T.StructField("fill_out", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
])

_STATE = T.StructType([
    T.StructField("_wk", T.StringType()), T.StructField("collection", T.StringType()),
    T.StructField("_chunk", T.IntegerType()),
    T.StructField("fill_in", T.DoubleType()), T.StructField("batches_in", T.LongType()),
])

_OUT = T.StructType([
    T.StructField("_wk", T.StringType()), T.StructField("collection", T.StringType()),
    T.StructField("point_id", T.StringType()), T.StructField("batch_no", T.IntegerType()),
])


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["_u", "_n", "_s"], kind="stable").reset_index(drop=True)


def _chain(sizes: np.ndarray, target: float):
    """``next``, chain length and last start from every position of a chunk."""
    m = len(sizes)
    c = np.cumsum(sizes)
    before = np.concatenate([[0.0], c[:-1]])
    nxt = np.searchsorted(c, before + target, side="right")
    nxt = np.maximum(nxt, np.arange(m) + 1)
    cnt = np.zeros(m, dtype=np.int64)
    last = np.zeros(m, dtype=np.int64)
    for i in range(m - 1, -1, -1):
        if nxt[i] >= m:
            cnt[i], last[i] = 1, i
        else:
            cnt[i], last[i] = 1 + cnt[nxt[i]], last[nxt[i]]
    return c, nxt, cnt, last


def _summaries(target: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        sizes = pdf["_bytes"].to_numpy(dtype=np.float64)
        c, _nxt, cnt, last = _chain(sizes, target)
        total = float(c[-1])
        rows = []
        # a fill f > 0 carried in makes the first start the first j with f + c[j] > target,
        # i.e. f in (target - c[j], target - c[j-1]]; f <= target - total starts nothing.
        # Neighbouring intervals whose chains meet are merged.
        for j in range(len(sizes)):
            hi = np.inf if j == 0 else target - c[j - 1]
            if hi <= 0:
                break
            lo = target - c[j]
            out = total - (c[last[j] - 1] if last[j] > 0 else 0.0)
            if rows and rows[-1][2] == cnt[j] and rows[-1][3] == out:
                rows[-1][0] = lo
            else:
                rows.append([lo, hi, int(cnt[j]), float(out)])
        first = pdf.iloc[0]
        return pd.DataFrame({
            "_wk": first["_wk"], "collection": first["collection"], "_chunk": int(first["_chunk"]),
            "lo": [r[0] for r in rows], "hi": [r[1] for r in rows],
            "opened": [r[2] for r in rows], "fill_out": [r[3] for r in rows], "total": total,
        })
    return run


def _fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one collection's chunks in order, carrying the open batch's fill and count."""
    fill, batches = 0.0, 0
    out = []
    for chunk, g in pdf.groupby("_chunk", sort=True):
        out.append((chunk, fill, batches))
        total = float(g["total"].iloc[0])
        if fill == 0.0:
            row = g[g["hi"] == np.inf]
        else:
            row = g[(g["lo"] < fill) & (fill <= g["hi"])]
        if row.empty:  # the whole chunk joins the open batch
            fill += total
        else:
            batches += int(row["opened"].iloc[0])
            fill = float(row["fill_out"].iloc[0])
    first = pdf.iloc[0]
    return pd.DataFrame({"_wk": first["_wk"], "collection": first["collection"],
                         "_chunk": [o[0] for o in out], "fill_in": [o[1] for o in out],
                         "batches_in": [o[2] for o in out]})


def _number(target: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        sizes = pdf["_bytes"].to_numpy(dtype=np.float64)
        c, nxt, _cnt, _last = _chain(sizes, target)
        fill = float(pdf["fill_in"].iloc[0])
        batch = int(pdf["batches_in"].iloc[0]) - 1
        if fill == 0.0:
            start = 0
        else:
            start = int(np.searchsorted(c, target - fill, side="right"))
        numbers = np.empty(len(sizes), dtype=np.int32)
        pos = 0
        while pos < len(sizes):
            if pos == start:
                batch += 1
                start = int(nxt[start])
            numbers[pos] = batch
            pos += 1
        return pd.DataFrame({"_wk": pdf["_wk"], "collection": pdf["collection"],
                             "point_id": pdf["point_id"], "batch_no": numbers})
    return run


def export_batches(points: DataFrame, target_bytes: int = TARGET_BYTES,
                   chunks: int | None = None) -> DataFrame:
    """Batch number of every point: greedy size-bounded packing per collection in id order."""
    spark = points.sparkSession
    reliable_checkpoint_dir(spark)
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = points.select(
        F.coalesce(F.col("workspace"), F.lit("\u0000")).alias("_wk"), "workspace", "collection",
        "point_id", wire_bytes(F.col("vector"), F.col("payload")).alias("_bytes"),
        ids.id_is_uuid(F.col("point_id")).alias("_u"),
        F.when(~ids.id_is_uuid(F.col("point_id")), F.col("point_id").cast("long"))
        .otherwise(F.lit(0)).alias("_n"),
        F.col("point_id").alias("_s"))
    chunked = sized.repartitionByRange(n, "_wk", "collection", "_u", "_n", "_s") \
        .withColumn("_chunk", F.spark_partition_id()).checkpoint(eager=True)
    target = float(target_bytes)
    cols = ["_wk", "collection", "_chunk", "point_id", "_bytes", "_u", "_n", "_s"]
    summ = chunked.select(*cols).groupBy("_wk", "collection", "_chunk").applyInPandas(
        _summaries(target), _SUMMARY)
    state = summ.groupBy("_wk", "collection").applyInPandas(_fold, _STATE)
    withstate = chunked.select(*cols).join(state, ["_wk", "collection", "_chunk"])
    numbered = withstate.groupBy("_wk", "collection", "_chunk").applyInPandas(
        _number(target), _OUT)
    back = chunked.select("_wk", "workspace", "collection", "point_id")
    return numbered.join(back, ["_wk", "collection", "point_id"]).select(
        "workspace", "collection", "point_id", "batch_no")


def write_export(points: DataFrame, batches: DataFrame, out_dir: str) -> None:
    """Write the points under ``out_dir``, one folder per workspace, collection and batch."""
    b = batches.withColumnRenamed("workspace", "_ws").withColumnRenamed(
        "collection", "_coll").withColumnRenamed("point_id", "_pid")
    j = points.join(b, points["workspace"].eqNullSafe(b["_ws"]) & (points["collection"] == b["_coll"])
                    & (points["point_id"] == b["_pid"])).drop("_ws", "_coll", "_pid")
    j.sortWithinPartitions("collection", "batch_no").write.mode("overwrite") \
        .partitionBy("workspace", "collection", "batch_no").parquet(out_dir)
