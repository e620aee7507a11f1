"""Tables that change in one step: readers see the old version or the new one, never a part of it.

A version's rows lie in parts, folders that are written once under a name of
their own. A list of parts is published by appending one small file with a
higher version number. A run that fails before that leaves the last version
as it was, and its unlisted parts are never read. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def part_path(folder: str, part: str) -> str:
    """Location of a part of the table in ``folder``."""
    return f"{folder}/parts/{part}"


def write_part(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new part, not yet listed by any version, and return the part's name."""
    part = uuid.uuid4().hex
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(part_path(folder, part))
    return part


def publish(listed: DataFrame, folder: str) -> None:
    """Make ``listed``, one row for each thing that readers shall find, the newest version."""
    last = published(listed.sparkSession, folder)
    version = 1 if last is None else last.first()["version"] + 1
    listed.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def published(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows that the newest version in ``folder`` lists, or None before the first."""
    path = f"{folder}/versions"
    if not _exists(spark, path):
        return None
    versions = spark.read.parquet(path)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def _digest(df: DataFrame) -> str:
    """A digest of the rows of ``df`` in any order; floats count by their exact values."""
    row = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
    words = [F.conv(F.substring(row, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    sums = df.agg(F.count("*"), *[F.sum(w) for w in words]).first()
    return "-".join(str(x or 0) for x in sums)


def publish_tables(tables: dict[str, DataFrame], folder: str) -> bool:
    """Make ``tables`` the content of ``folder``, all in one step; False if they were that already.

    The rows are stored before they are compared, so each table is worked out once.
    """
    spark = next(iter(tables.values())).sparkSession
    listed = []
    for name, df in tables.items():
        part = write_part(df, folder)
        listed.append((name, part, _digest(spark.read.parquet(part_path(folder, part)))))
    last = published(spark, folder)
    if last is not None and {(r["name"], r["digest"]) for r in last.collect()} == {(n, d) for n, _, d in listed}:
        return False
    publish(spark.createDataFrame(listed, "name string, part string, digest string"), folder)
    return True


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The newest version of a table written by :func:`publish_tables`."""
    last = published(spark, folder)
    found = [] if last is None else last.where(F.col("name") == name).collect()
    if not found:
        raise ValueError(f"no published table {name} in {folder}")
    return spark.read.parquet(part_path(folder, found[0]["part"]))
