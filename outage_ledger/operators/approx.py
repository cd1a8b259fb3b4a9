"""Approximate fleet statistics with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_ledger.functions.timecalc import month_floor

# log2 of the HLL sketch's register count: 2^14 registers give about 0.8%
# relative standard error; small sets stay in exact coupon mode.
HLL_LG_K = 14


def distinct_estimate(col: str):
    """Mergeable HLL sketch estimate of the distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def outage_quantiles(episodes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of outage minutes per month of the
    outage start, from Spark's mergeable quantile summaries (rank error about
    ``1/accuracy`` of the month's count)."""
    q = F.percentile_approx("offline_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        episodes.where(F.col("offline_minutes").isNotNull())
        .groupBy(F.to_date(month_floor(F.col("offline_time"))).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("episodes"), q.alias("_q"))
        .select("month_start", "episodes", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def distinct_cameras_by_zone(incidents: DataFrame) -> DataFrame:
    """Incidents and estimated distinct cameras per recorded zone."""
    return (
        incidents.where(F.col("camera_id").isNotNull())
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("incidents"), distinct_estimate("camera_id").cast("long").alias("cameras"))
    )


def daily_active_cameras(incidents: DataFrame) -> DataFrame:
    """Incidents and estimated distinct cameras per day of event time."""
    return (
        incidents.where(F.col("camera_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("incidents"), distinct_estimate("camera_id").cast("long").alias("cameras"))
    )


def noisy_cameras(incidents: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Cameras raising at least ``share`` of all incidents, in one pass.

    A mergeable frequent-items sketch counts the cameras within a small part
    of ``slack``.  A camera below ``share - slack`` is never reported, and one
    at ``share`` or more always is.
    """
    least = share - slack / 2
    top = F.call_function("approx_top_k", F.col("camera_id"), F.lit(int(1 / least) + 1), F.lit(int(10 / slack)))
    return (
        incidents.where("camera_id is not null").agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
        .select("n", F.explode("top").alias("camera"))
        .where(F.col("camera.count") >= least * F.col("n"))
        .select(F.col("camera.item").alias("camera_id"), F.col("camera.count").alias("approx_incidents"))
    )
