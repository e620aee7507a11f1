"""Thread history and positions against pandas, including threads split over many partitions."""

from __future__ import annotations

import pytest
from vectorbay.operators.common import global_positions
from vectorbay.sources.tables import read


def ordered(pdf, desc=False):
    pdf = pdf[pdf["ts"].notna()].copy()
    pdf["_w"] = pdf["workspace"].fillna("\u0000")
    return pdf.sort_values(["_w", "thread_name", "ts", "seq", "message_id"],
                           ascending=not desc)


def test_global_positions_split_one_hot_group(spark):
    # one group holds nearly all rows; numbering must stay consecutive across partitions
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v int")
    from pyspark.sql import functions as F
    got = global_positions(df, [F.col("v")], group_cols=["g"], parts=7).toPandas()
    for g, part in got.groupby("g"):
        assert sorted(part["position"]) == list(range(len(part)))
        assert (part.sort_values("v")["position"].values == range(len(part))).all()


def test_positions_stay_right_when_range_boundaries_are_sampled(spark):
    # wide rows in large partitions: boundaries come from a sample, and a second sample would differ
    from pyspark.sql import functions as F
    df = spark.range(120_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"),
                                     F.repeat(F.lit("x"), 50).alias("text"))
    got = global_positions(df, [F.col("v")], group_cols=["g"], parts=9).toPandas().sort_values(["g", "v"])
    assert len(got) == 120_000
    assert (got["position"] == got.groupby("g").cumcount()).all()
