"""Shared parts of the streaming jobs: sources, idempotent sinks and work folders.

Every streaming job reads a table folder with the Parquet file source (new
files are new input), keeps its progress in a checkpoint under its work
folder, and writes each micro-batch's output to a folder named after the
micro-batch id with overwrite. A micro-batch that is run again after a
failure or restart therefore replaces its own earlier output instead of
adding to it, so nothing is counted twice and nothing is lost.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from vectorbay.session import reliable_checkpoint_dir

EPOCH_COLUMN = "epoch"  # partition column of the per-micro-batch output folders


def work_folder(spark: SparkSession, job: str) -> str:
    """A new work folder for one run of ``job`` under the session's checkpoint folder.

    The checkpoint folder is the one that ``reliable_checkpoint_dir`` finds.
    """
    return os.path.join(reliable_checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")


def file_stream(spark: SparkSession, table_dir: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """The Parquet files of a table read as a stream, with the table's own schema.

    A table is normally a folder of files, and new files are new input. A
    table stored as one local file is read as its folder's files of that
    name.
    """
    schema = spark.read.parquet(table_dir).schema
    r: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(table_dir):
        folder, name = os.path.split(table_dir)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(table_dir)


def write_epoch(df: DataFrame, out_dir: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to ``out_dir/epoch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(out_dir, f"{EPOCH_COLUMN}={epoch_id}"))


def read_epochs(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All micro-batch outputs under ``out_dir`` (empty, with ``schema``, before the first one)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir).select(*schema.fieldNames())


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process all input present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
