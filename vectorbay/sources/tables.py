"""Reading the service's feeds and registries, and writing job outputs.

Every table is one Parquet dataset named after the table under a data
folder. Reads are lazy: callers select columns and filter afterwards, and
Catalyst prunes and pushes both into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "point_writes", "point_edits", "memory_writes", "message_writes",
    "search_requests", "request_log",
)  # append-only feeds that grow with the data
REGISTRIES = ("tenants", "scopes", "threads")  # account and scope registries


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Also makes sure the session's Python workers can import this package,
    which the Arrow helpers of the jobs need.
    """
    from vectorbay.session import ship_package

    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def write(df: DataFrame, path: str, partition_by: list[str] | None = None,
          mode: str = "overwrite") -> None:
    """Write a job result as Parquet; ``partition_by`` lays it out by those columns."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
