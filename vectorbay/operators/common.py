"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorbay.session import reliable_checkpoint_dir

BROADCAST_BYTES = 64 << 20  # largest side, in bytes of its values, that is broadcast


def row_bytes(df: DataFrame) -> Column:
    """Approximate bytes of a row's values, whatever their width: texts and arrays count in full."""
    total = F.lit(8 * len(df.columns)).cast("long")
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            total = total + F.coalesce(F.octet_length(c), F.lit(0))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.NumericType):
            total = total + F.greatest(F.size(c), F.lit(0)) * 8
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            total = total + F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))
    return total


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its values take at most ``max_bytes``, else ``df`` unchanged.

    The size is an exact, cheap aggregate; beyond the bound the planner
    keeps a shuffle join, which adaptive execution can split when one key
    is hot.
    """
    return broadcast_if(df, df.agg(F.sum(row_bytes(df))).first()[0] or 0, max_bytes)


def broadcast_if(df: DataFrame, size: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when a known bound on its bytes is within ``max_bytes``."""
    return F.broadcast(df) if size <= max_bytes else df


def size_and_max(df: DataFrame, expr, default: int = 0) -> tuple[int, int]:
    """Bytes of the values of ``df`` and the maximum of an integer expression, in one aggregate."""
    r = df.agg(F.sum(row_bytes(df)).alias("n"), F.max(expr).alias("m")).collect()[0]
    return int(r["n"] or 0), default if r["m"] is None else int(r["m"])


def max_int(df: DataFrame, expr, default: int = 0) -> int:
    """The maximum of an integer expression over ``df`` as a Python int."""
    v = df.agg(F.max(expr).alias("m")).collect()[0]["m"]
    return default if v is None else int(v)


def first_of_each(df: DataFrame, group_cols: list[str], order: Column, n: int) -> DataFrame:
    """The ``n`` rows of each group that come first in ``order``.

    The bound is a literal, so every task keeps at most ``n`` rows of a group before the shuffle.
    """
    from pyspark.sql import Window

    place = F.row_number().over(Window.partitionBy(*group_cols).orderBy(order))
    return df.withColumn("_place", place).where(F.col("_place") <= F.lit(n)).drop("_place")


def global_positions(df: DataFrame, order_cols: list, group_cols: list[str] | None = None,
                     parts: int | None = None, out: str = "position") -> DataFrame:
    """Add a 0-based ``out`` position in ``order_cols`` order (within ``group_cols``).

    No single-task window: rows are range-partitioned on the group and the
    order and sorted inside each range partition, so a row's rank inside its
    partition is its ``monotonically_increasing_id`` offset. A small table
    with one row per (range partition, group) holds each group's row count
    and first id there; a running sum over it gives the rows of the group
    in earlier partitions. The sorted rows are stored in a checkpoint before
    they are counted: every new range shuffle samples new boundaries, and
    counts of other partitions would not fit the rows. The per-partition
    table is broadcast when its size allows. Group values
    compare null-safe. The sort keys must order rows uniquely.
    """
    from pyspark.sql import Window

    group_cols = group_cols or []
    keys = [F.col(c) for c in group_cols] + list(order_cols)
    reliable_checkpoint_dir(df.sparkSession)
    n_parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = (df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
         .withColumn("_b", F.spark_partition_id())
         .withColumn("_i", F.monotonically_increasing_id()).checkpoint())
    stats = r.groupBy("_b", *group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                             F.min("_i").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(F.col("_b").alias("_ob"),
                           *[F.col(c).alias(f"_og_{c}") for c in group_cols], "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cond = F.col("_b") == F.col("_ob")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_og_{c}"))
    joined = r.join(sized_broadcast(offsets), cond)
    pos = (F.col("_off") + F.col("_i") - F.col("_first")).cast("long")
    return joined.withColumn(out, pos).drop("_b", "_i", "_ob", "_first", "_off",
                                            *[f"_og_{c}" for c in group_cols])
