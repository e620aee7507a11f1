"""Spark session settings that the jobs are tuned for.

The jobs are correct under any session; these settings make them fast:

* UTC session time zone, so days, hours and months are UTC;
* adaptive execution with skew-join splitting, so a hot collection that
  holds a large share of the rows does not end up in one task;
* a high ``windowGroupLimitThreshold``, so per-request top-k windows keep
  a partial limit below the shuffle for k up to a few thousand;
* Arrow for the Python payload helpers.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_KEY = "spark.vectorbay.shipped"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.pythonUDF.arrow.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "vectorbay", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, overridden by ``conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The Arrow UDFs are pickled by reference to their modules, so executors
    need the package. It is zipped once per session into a fresh local
    folder and handed to ``addPyFile``, which copies it to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="vectorbay-code-"), "vectorbay.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.join("vectorbay", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED_KEY, "true")


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and lineage cuts.

    Read from ``spark.checkpoint.dir``; ``fallback`` is used, and set, only
    when the session names none (as in local tests).
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def reliable_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder for ``DataFrame.checkpoint``, set up for this session.

    Uses ``spark.checkpoint.dir``, else a folder that the caller set on the
    context. Only a session on a local master gets a new local folder where
    neither is set; on a cluster that is an error, because other machines
    could not read it.
    """
    context = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not d:
        local = context.master.startswith("local") and not context.master.startswith("local-cluster")
        return checkpoint_dir(spark, tempfile.mkdtemp(prefix="vectorbay-checkpoints-") if local else None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(d)
    return d
