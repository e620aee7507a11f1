"""Keyed tables that take in new rows by rewriting only the buckets they change.

Rows lie in buckets by a hash of their key, one folder for each bucket of a
version (see :mod:`vectorbay.sources.published`). A merge reads the buckets
that its rows fall into, first their keys alone, and writes those again in
which a row is new or newer. Merging the same rows again writes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vectorbay.sources.published import part_path, publish, published, write_part

BUCKETS = 32  # buckets of a new table


def _read_buckets(spark: SparkSession, folder: str, listed: list, schema: StructType) -> DataFrame:
    paths = [f"{part_path(folder, r['part'])}/bucket={r['bucket']}" for r in listed if r["part"]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_latest(rows: DataFrame, folder: str, key: list[str], order: list[str], buckets: int = BUCKETS) -> list[int]:
    """Merge ``rows``, one for each ``key``, into the table in ``folder``; returns the rewritten buckets.

    Of two rows with one key the higher ``order`` stays, the stored one if
    equal. Null keys are equal. The number of buckets is that of the first merge.
    """
    spark, schema = rows.sparkSession, rows.schema
    last = published(spark, folder)
    listed = {b: {"bucket": b, "part": None} for b in range(buckets)} if last is None else {
        r["bucket"]: {"bucket": r["bucket"], "part": r["part"]} for r in last.collect()}
    bucket = F.pmod(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key]), F.lit(len(listed))).cast("int")

    def latest(old: DataFrame, new: DataFrame, values: list[str]) -> DataFrame:
        both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
        best = F.max_by(F.struct("_new", *values), F.struct(*order, ~F.col("_new"))).alias("_row")
        return both.groupBy(*key).agg(best).select(*key, "_row.*")

    def among(some: list[int]) -> DataFrame:
        return rows.where(F.col("bucket").isin(some))

    rows = rows.withColumn("bucket", bucket).persist(StorageLevel.DISK_ONLY)  # for buckets, keys and the rows to write
    try:
        met = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        held = [b for b in met if listed[b]["part"]]
        first = [b for b in met if not listed[b]["part"]]  # nothing is stored there yet, so their rows are all new
        renewed = []
        if held:
            stored, keys = _read_buckets(spark, folder, [listed[b] for b in held], schema), [*key, *order]
            renewed = [r["bucket"] for r in latest(stored.select(*keys), among(held).select(*keys), []).where("_new").select(
                bucket.alias("bucket")).distinct().collect()]
        changed = first + renewed
        if not changed and last is not None:
            return []
        if changed:
            merged = among(first)
            if renewed:
                stored = _read_buckets(spark, folder, [listed[b] for b in renewed], schema)
                values = [c for c in schema.names if c not in key]
                merged = merged.unionByName(latest(stored, among(renewed).drop("bucket"), values).select(
                    *schema.names, bucket.alias("bucket")))
            part = write_part(merged.repartition("bucket"), folder, ["bucket"])
            for b in changed:
                listed[b]["part"] = part
    finally:
        rows.unpersist()
    publish(spark.createDataFrame([(b, r["part"]) for b, r in sorted(listed.items())], "bucket int, part string"), folder)
    return sorted(changed)


def read_merged(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of a table written by :func:`merge_latest`; none before the first merge."""
    last = published(spark, folder)
    return _read_buckets(spark, folder, [] if last is None else last.collect(), schema)
