"""What changed in the collections between two times, for incremental backups and replicas.

One pass over the accepted rows keeps two rows for each point: the latest one
and the latest one written before the earlier time. Each state then takes the
edits that were issued by its time. Edits never change vectors, so these are
compared before and take no part in them. The states meet as digests of their
payloads, so vectors and payloads are fetched for changed points only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorbay.functions import payload as pl
from vectorbay.operators import edits as point_edits
from vectorbay.session import reliable_checkpoint_dir

POINT_KEY = point_edits.POINT_KEY


def two_states(accepted: DataFrame, since: Column) -> DataFrame:
    """Each point's winning row now (``new``) and among the rows written before ``since`` (``old``, may be null).

    ``kept`` tells whether the row that wins now was written before ``since``, so that both are the same.
    """
    row, place = F.struct("vector", "payload"), F.struct("batch_id", "pos")
    return accepted.groupBy("workspace", "collection", F.col("cid").alias("point_id")).agg(
        F.max_by(row, place).alias("new"),
        F.max_by(row, F.when(F.col("written_at") < since, place)).alias("old"),
        F.max_by(F.coalesce(F.col("written_at") < since, F.lit(False)), place).alias("kept"))


def _digests(state: DataFrame, name: str) -> DataFrame:
    payload = F.coalesce(F.sha2(pl.comparable_json(F.col("payload")), 256), F.lit("none"))
    return state.withColumns({"state": F.lit(name), "digest": payload}).drop("payload")


def point_changes(accepted: DataFrame, edits: DataFrame, since: str) -> DataFrame:
    """Points that differ between the state at ``since`` and the state after all rows and edits.

    ``change`` is added, removed or changed; ``vector_changed`` and
    ``payload_changed`` tell which part of a changed point differs. ``vector``
    and ``payload`` are the new ones, null for removed points. Payloads
    compare as JSON values, a null one only with null.
    """
    reliable_checkpoint_dir(accepted.sparkSession)
    at = F.lit(since).cast("timestamp_ntz")
    both = two_states(accepted, at).checkpoint()
    other = F.when(F.col("kept"), False).otherwise(
        ~F.col("old.vector").cast("string").eqNullSafe(F.col("new.vector").cast("string")))
    new = point_edits.apply_edit_feed(both.select(*POINT_KEY, other.alias("vector_changed"), "new.payload"), edits,
                                      kept=("vector_changed",)).checkpoint()
    old = point_edits.apply_edit_feed(both.where("old is not null").select(*POINT_KEY, "old.payload"),
                                      edits.where(F.col("issued_at") < at), kept=())
    met = _digests(new, "new").unionByName(_digests(old, "old"), allowMissingColumns=True).groupBy(*POINT_KEY).agg(
        *[F.max(F.when(F.col("state") == s, F.col("digest"))).alias(s) for s in ("old", "new")],
        F.max("vector_changed").alias("vector_changed"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differs = [F.when(change == "changed", differs).alias(name) for name, differs in (
        ("vector_changed", F.col("vector_changed")), ("payload_changed", F.col("old") != F.col("new")))]
    found = met.where(~F.col("old").eqNullSafe(F.col("new")) | F.col("vector_changed")).select(
        *POINT_KEY, change.alias("change"), *differs)

    def fetched(df: DataFrame, source: DataFrame, content: str) -> DataFrame:
        side = source.select(*[F.col(c).alias(f"_{c}") for c in POINT_KEY], content)
        same = (df["workspace"].eqNullSafe(side["_workspace"]) & (df["collection"] == side["_collection"])
                & (df["point_id"] == side["_point_id"]))
        return df.join(side, same, "left").drop(*[f"_{c}" for c in POINT_KEY])

    full = fetched(fetched(found, both, "new.vector"), new, "payload")
    return full.withColumn("vector", F.when(F.col("change") != "removed", F.col("vector"))).select(*found.columns, "vector", "payload")
