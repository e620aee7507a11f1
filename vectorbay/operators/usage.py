"""Usage accounting over the request log: ledgers, rate reports, lateness and quotas.

All times are UTC. The log's ``ts`` is when a request was made and
``received_at`` when its row reached the log; the lag between them decides
the watermark of the streaming reports.

Every report is a hash aggregate with partial aggregation before the
shuffle, so a tenant that sends a third of all requests costs no more than
any other key; the tenant registry is small and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorbay.operators import ingest, reads
from vectorbay.operators.common import sized_broadcast

RATE_WINDOW = "1 minute"  # length of a rate window
RATE_SLIDE = "10 seconds"  # step between rate windows, epoch aligned
LATE_SECONDS = 600  # a row arriving later than this after its ts is late
ALERT_PCT = 80.0  # a usage share above this raises an alert
BYTES_PER_MB = 1048576


def seconds(ts: Column) -> Column:
    """Seconds since the epoch of a timestamp (with or without time zone), as a double."""
    return ts.cast("timestamp").cast("double")


def month_of(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def pct(used: Column, limit: Column) -> Column:
    """``used / limit * 100``, null for a null or zero limit."""
    return F.when(limit.isNotNull() & (limit != 0), used.cast("double") / limit * 100.0)


def daily_requests(log: DataFrame) -> DataFrame:
    """Requests, errors, points and bytes per tenant, endpoint and day."""
    return log.groupBy("tenant_id", "endpoint", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("errors"),
        F.sum(F.col("n_points").cast("long")).alias("points"),
        F.sum("body_bytes").alias("bytes"))


def late_request_audit(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour of ts: rows, median and largest lag, late rows and rows received before ts."""
    lag = seconds(F.col("received_at")) - seconds(F.col("ts"))
    return log.select(F.date_trunc("hour", F.col("ts")).cast("timestamp").alias("hour"),
                      lag.alias("lag")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > LATE_SECONDS).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("negative_lag"))


def window_counts(log: DataFrame) -> DataFrame:
    """Requests per tenant and sliding one-minute window (every row in six windows)."""
    w = F.window(F.col("ts").cast("timestamp"), RATE_WINDOW, RATE_SLIDE)
    return log.groupBy("tenant_id", w.alias("w")).agg(F.count(F.lit(1)).alias("requests")) \
        .select("tenant_id", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "requests")


def request_rate_report(log: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per tenant and day: requests, peak sliding-minute count and windows over the cap."""
    caps = sized_broadcast(tenants.select("tenant_id", F.col("rate_per_minute").alias("cap")))
    wc = window_counts(log).join(caps, ["tenant_id"], "left")
    per_day = wc.groupBy("tenant_id", F.to_date("window_start").alias("day")).agg(
        F.max("requests").alias("peak"),
        F.count_if(F.col("cap").isNotNull() & (F.col("requests") > F.col("cap")))
        .alias("over_cap_windows"))
    days = log.groupBy("tenant_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"))
    return days.join(per_day, ["tenant_id", "day"], "left").select(
        "tenant_id", "day", "requests", F.coalesce("peak", F.lit(0).cast("long")).alias("peak"),
        F.coalesce("over_cap_windows", F.lit(0).cast("long")).alias("over_cap_windows"))


def over_cap(counts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Windows whose count exceeds the tenant's per-minute cap (null caps never appear)."""
    caps = sized_broadcast(tenants.where(F.col("rate_per_minute").isNotNull())
                           .select("tenant_id", F.col("rate_per_minute").cast("int").alias("cap")))
    return counts.join(caps, ["tenant_id"]).where(F.col("requests") > F.col("cap")).select(
        "tenant_id", "window_start", "window_end", "requests", "cap")


def monthly_counts(log: DataFrame) -> DataFrame:
    """Requests per tenant and month of ts."""
    return log.groupBy("tenant_id", month_of(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("requests"))


def with_month_limit(counts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Monthly counts with the tenant's monthly limit and the share used."""
    lim = sized_broadcast(tenants.select("tenant_id", F.col("max_requests_month").alias("limit")))
    j = counts.join(lim, ["tenant_id"], "left")
    return j.select("tenant_id", "month", "requests", F.col("limit").cast("long").alias("limit"),
                    pct(F.col("requests"), F.col("limit")).alias("pct"))


def usage_stats(tenants: DataFrame, scopes: DataFrame, points: DataFrame, log: DataFrame,
                month: str | None = None) -> DataFrame:
    """Per tenant: collections, points, requests in ``month`` and storage, with shares of the plan.

    ``month`` is ``yyyy-MM``; by default the last month with requests,
    found by a one-row aggregate joined back, not collected.
    """
    coll_rows = scopes.where(F.col("kind") == "collection")
    colls = coll_rows.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("collections"))
    reg = ingest.collection_registry(scopes).select("tenant_id", "s_workspace", "s_name")
    sized = points.withColumn("_bytes", reads.wire_bytes(F.col("vector"), F.col("payload")))
    per_coll = sized.groupBy("workspace", "collection").agg(
        F.count(F.lit(1)).alias("_points"), F.sum("_bytes").alias("_bytes"))
    owned = per_coll.join(sized_broadcast(reg), per_coll["workspace"].eqNullSafe(reg["s_workspace"])
                          & (per_coll["collection"] == reg["s_name"]))
    pts = owned.groupBy("tenant_id").agg(F.sum("_points").alias("points"),
                                         F.sum("_bytes").alias("_bytes"))
    m = log.select("tenant_id", month_of(F.col("ts")).alias("month"))
    if month is None:
        target = m.agg(F.max("month").alias("month"))
    else:
        target = log.sparkSession.createDataFrame([(month,)], "month string")
    reqs = m.join(F.broadcast(target), ["month"]).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("requests"))
    t = tenants.join(colls, ["tenant_id"], "left").join(pts, ["tenant_id"], "left") \
        .join(reqs, ["tenant_id"], "left")
    zero = F.lit(0).cast("long")
    t = t.select("tenant_id", "plan", F.coalesce("collections", zero).alias("collections"),
                 F.coalesce("points", zero).alias("points"),
                 F.coalesce("requests", zero).alias("requests"),
                 (F.coalesce("_bytes", zero) / F.lit(float(BYTES_PER_MB))).alias("storage_mb"),
                 "max_collections", "max_points", "max_requests_month", "max_storage_mb")
    t = t.select("tenant_id", "plan", "collections", "points", "requests", "storage_mb",
                 pct(F.col("collections"), F.col("max_collections")).alias("collections_pct"),
                 pct(F.col("points"), F.col("max_points")).alias("points_pct"),
                 pct(F.col("requests"), F.col("max_requests_month")).alias("requests_pct"),
                 pct(F.col("storage_mb"), F.col("max_storage_mb")).alias("storage_pct"))
    shares = ["collections_pct", "points_pct", "requests_pct", "storage_pct"]
    alert = F.coalesce(F.greatest(*[F.col(c) for c in shares]) > F.lit(ALERT_PCT), F.lit(False))
    return t.withColumn("alert", alert)
