"""Everything on one side of a scope against everything on the other, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorbay.operators.common import sized_broadcast
from vectorbay.session import reliable_checkpoint_dir


def meet_in_blocks(left: DataFrame, right: DataFrame, scope: list[str], left_rows: int, right_rows: int,
                   run: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Rows of ``run(left block, right block)`` for all pairs of blocks in each scope that has both sides.

    Both sides hold the columns ``scope``, null equal to null. Blocks hold
    about ``left_rows`` and ``right_rows`` rows, dealt by a hash of the first
    column that isn't the scope's. Tasks are not merged by the size of their
    rows, since comparing two small blocks may take long.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_scope", F.to_json(F.struct(*scope)))  # leaves null out, so it differs from any name

    def blocks(df: DataFrame, rows: int, name: str) -> DataFrame:
        return df.groupBy("_scope").agg(F.ceil(F.count("*") / rows).alias(name))

    reliable_checkpoint_dir(left.sparkSession)
    left, right = keyed(left), keyed(right)
    sizes = blocks(left, left_rows, "_lefts").join(blocks(right, right_rows, "_rights"), "_scope").checkpoint()
    pairs = sizes.agg(F.sum(F.col("_lefts") * F.col("_rights"))).first()[0] or 1
    tasks = min(pairs, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = sized_broadcast(sizes)

    def own(df: DataFrame, count: str) -> Column:
        return F.pmod(F.xxhash64(next(c for c in df.columns if c not in scope)), count)

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    dealt_left = left.join(sizes, "_scope").select(*left.columns, own(left, "_lefts").alias("_left"), each("_rights").alias("_right"))
    dealt_right = right.join(sizes, "_scope").select(*right.columns, each("_lefts").alias("_left"), own(right, "_rights").alias("_right"))
    key = ["_scope", "_left", "_right"]
    return dealt_left.repartition(tasks, *key).groupBy(*key).cogroup(
        dealt_right.repartition(tasks, *key).groupBy(*key)).applyInPandas(run, schema)
