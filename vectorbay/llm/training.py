"""Bounded training samples for the text classifiers, and their calibration."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out():
    """True for documents kept out of training: one fifth, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str,
                   max_rows: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``max_rows`` labelled documents.

    The rows with the smallest hashed ids are taken, so every labelled row
    is equally likely and a rerun takes the same ones. Held-out rows and
    rows without an id, a label or a text are left out; a document labelled
    several times counts once, with its highest label. The chosen ids are
    at most ``max_rows``, so they are broadcast and no text is shuffled.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(max_rows)
            .select("text", "label").collect())
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], dtype=float)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-5) -> tuple[float, float]:
    """Slope and intercept of P(y = 1 | x), fitted by Newton steps.

    Falls back to slope 0 and the smoothed base rate when only one class is
    present.
    """
    base = (y.sum() + 1.0) / (len(y) + 2.0)
    intercept = math.log(base / (1 - base))
    if len(y) == 0 or y.min() == y.max():
        return 0.0, intercept
    scale = float(np.std(x)) or 1.0
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    w = np.array([0.0, intercept])
    penalty = np.diag([ridge * len(y), 0.0])

    def loss(v):
        z = design @ v
        return float(np.sum(np.logaddexp(0.0, z) - y * z) + 0.5 * v @ penalty @ v)

    now = loss(w)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        grad = design.T @ (p - y) + penalty @ w
        hess = design.T @ (design * (p * (1 - p))[:, None]) + penalty + 1e-9 * np.eye(2)
        step = np.linalg.solve(hess, grad)
        size = 1.0
        while loss(w - size * step) > now and size > 1e-6:
            size /= 2
        w = w - size * step
        after = loss(w)
        if now - after < 1e-10 * (1 + abs(now)):
            break
        now = after
    return float(w[0] / scale), float(w[1])


def probability(x: float, slope: float, intercept: float) -> float:
    """The fitted probability at ``x``."""
    z = max(-500.0, min(500.0, slope * x + intercept))
    return 1.0 / (1.0 + math.exp(-z))
