"""The most similar earlier messages of a thread, for every message a user sent.

Each question is compared with every message before it in its thread. A
thread is cut into blocks by a hash of the message, and one task scores a
block of questions against a block of candidates, keeping the best ``k`` of
each question. So no task holds a whole thread, and no pair of messages is
ever a row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorbay.functions import vectors
from vectorbay.operators.threads import THREAD_KEY, annotate_messages, thread_registry, trimmed
from vectorbay.session import reliable_checkpoint_dir

BLOCK_SIZE = 4096  # messages in a block
ROWS_AT_ONCE = 256  # questions scored at a time


def scores(metric: str, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Score of every row of ``q`` with every row of ``c``.

    Sums run element by element, so equal vectors get equal scores and tie.
    """
    total = np.zeros((len(q), len(c)))
    for a, b in zip(q.T, c.T):
        if metric in vectors.SIMILARITIES:
            total += np.multiply.outer(a, b)
        else:
            apart = np.subtract.outer(a, b)
            total += apart * apart if metric == "euclidean" else np.abs(apart)
    if metric == "euclidean":
        return np.sqrt(total)
    if metric == "cosine":
        norms = np.multiply.outer(*[np.sqrt(sum((x * x for x in v.T), np.zeros(len(v)))) for v in (q, c)])
        return np.divide(total, norms, out=np.zeros_like(total), where=norms != 0)
    return total


def _best_earlier(k: int):
    """The ``k`` best candidates of a block before each of its questions, ties to the smaller seq."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("seq")
        questions, candidates = block[block["asks"]], block[~block["asks"]]
        parts = []
        if len(questions) and len(candidates):
            metric, c = block["metric"].iloc[0], np.array(candidates["vector"].tolist(), dtype=float)
            c_seq = candidates["seq"].to_numpy()
            for at in range(0, len(questions), ROWS_AT_ONCE):
                some = questions.iloc[at:at + ROWS_AT_ONCE]
                q_seq = some["seq"].to_numpy()
                s = scores(metric, np.array(some["vector"].tolist(), dtype=float), c)
                order = np.where(c_seq < q_seq[:, None], -s if metric in vectors.SIMILARITIES else s, np.inf)
                best = np.argsort(order, axis=1, kind="stable")[:, :k]
                parts.append(pd.DataFrame({
                    "query_seq": np.repeat(q_seq, best.shape[1]), "hit_seq": c_seq[best].ravel(),
                    "score": np.take_along_axis(s, best, axis=1).ravel(),
                    "place": np.take_along_axis(order, best, axis=1).ravel()}))
        if not parts:
            return pd.DataFrame({"query_seq": [], "hit_seq": [], "score": [], "place": []})
        hits = pd.concat(parts)
        return hits[hits["hit_seq"] < hits["query_seq"]]
    return run


def thread_search(writes: DataFrame, threads: DataFrame, k: int = 10, block_size: int = BLOCK_SIZE) -> DataFrame:
    """For every stored message with role user, the ``k`` most similar earlier messages of its thread.

    Scores follow the thread's metric. Ties go to the smaller ``seq``, and a
    thread's first message has no hits. A thread whose metric is unknown is
    left out.
    """
    reliable_checkpoint_dir(writes.sparkSession)
    stored = annotate_messages(writes, threads).where(F.col("reason").isNull())
    latest = (stored.groupBy(*THREAD_KEY, "cid")
              .agg(F.max_by(F.struct(F.col("write_id").alias("seq"), "role", "content", "vector"), "write_id").alias("w"))
              .select(*THREAD_KEY, "w.*"))
    registry = thread_registry(threads).where(F.col("metric").isNotNull())
    messages = latest.join(registry, latest["workspace"].eqNullSafe(registry["t_workspace"])
                           & (latest["thread_name"] == registry["t_name"])).select(
        "thread_key", "metric", *THREAD_KEY, "seq", "role", "content", "vector").checkpoint()

    sizes = messages.groupBy("thread_key").agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
    placed = messages.join(sizes, "thread_key").withColumn("own", F.pmod(F.xxhash64("seq"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rest = ["metric", "seq", "vector"]
    questions = placed.where(F.lower(trimmed(F.col("role"))) == "user").select(
        "thread_key", F.col("own").alias("asking"), every.alias("asked"), F.lit(True).alias("asks"), *rest)
    candidates = placed.select(
        "thread_key", every.alias("asking"), F.col("own").alias("asked"), F.lit(False).alias("asks"), *rest)
    hits = questions.unionByName(candidates).groupBy("thread_key", "asking", "asked").applyInPandas(
        _best_earlier(k), "query_seq bigint, hit_seq bigint, score double, place double")
    order = Window.partitionBy("query_seq").orderBy("place", "hit_seq")
    top = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(messages, top["hit_seq"] == messages["seq"]).select(
        *THREAD_KEY, "query_seq", "rank", "hit_seq", "score", "role", F.coalesce("content", F.lit("")).alias("content"))
