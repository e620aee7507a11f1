"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorbay.session import reliable_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``edges``.

    ``edges`` holds two columns of one orderable type; direction, repeats
    and loops don't matter, rows with a null are left out. Each pass ties
    every node's larger neighbours to its smallest one, then its smaller
    neighbours, which shrinks a chain to a star in a few passes. Nodes meet
    only in aggregates and joins, so a node with very many edges is no
    single task's work. Every pass ends in a checkpoint.
    """
    reliable_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    now = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint())
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b >= a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a")
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a != b").distinct())
        now = small.checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number and order-free digest of the edges.

    The sum takes 24 bits of each hash, so it has room for 2^39 edges.
    """
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftrightunsigned(mixed, 40)), F.bit_xor(mixed)).first())
