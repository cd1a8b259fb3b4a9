"""Alarm-pattern analytics: re-sent alarms, flapping cameras, recorder-wide drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_ledger.functions.messages import is_connect, is_disconnect
from outage_ledger.functions.timecalc import truncate_ntz
from outage_ledger.operators.filters import half_open_range
from outage_ledger.operators.paging import take_page


def duplicate_alarms(incidents: DataFrame) -> DataFrame:
    """Groups of two or more alarms with equal camera, time and exact message.

    The grouping key includes the time, so a flapping camera spreads over many
    groups; each group holds only the copies of one alarm."""
    return (
        incidents.where(F.col("camera_id").isNotNull() & F.col("event_time").isNotNull() & F.col("message").isNotNull())
        .groupBy("camera_id", "event_time", "message")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("incident_id").alias("first_incident_id"),
            F.sort_array(F.collect_list("incident_id")).alias("incident_ids"),
        )
        .where(F.col("copies") >= 2)
    )


def flapping_cameras(incidents: DataFrame, start, end, k: int = 20) -> DataFrame:
    """The ``k`` cameras with the most disconnect alarms in ``[start, end)``
    (re-sent alarms count each time); ties by camera id."""
    counts = (
        incidents.where(F.col("camera_id").isNotNull() & half_open_range("event_time", start, end))
        .groupBy("camera_id")
        .agg(F.count_if(is_disconnect()).alias("disconnects"), F.count_if(is_connect()).alias("connects"))
        .where(F.col("disconnects") > 0)
    )
    page = take_page(counts, [F.col("disconnects").desc(), F.col("camera_id").asc()], 0, k, position="rank")
    return page.select(F.col("rank").cast("int"), "camera_id", "disconnects", "connects")


def recorder_wide_outages(incidents: DataFrame, nvr_channels: DataFrame, nvrs: DataFrame, min_cameras: int = 3) -> DataFrame:
    """Minutes in which at least ``min_cameras`` distinct cameras of one
    recorder raise a disconnect.  Disconnects are first reduced to distinct
    (camera, minute) pairs, so a flapping camera adds at most one row per minute."""
    minutes = (
        incidents.where(F.col("camera_id").isNotNull() & F.col("event_time").isNotNull() & is_disconnect())
        .select("camera_id", truncate_ntz(F.col("event_time"), "minute").alias("minute"))
        .distinct()
    )
    members = nvr_channels.where(F.col("camera_id").isNotNull()).join(
        nvrs.select("nvr_id", "nvr_alias"), "nvr_id", "inner").select("camera_id", "nvr_id", "nvr_alias").distinct()
    return (
        minutes.join(members, "camera_id", "inner")
        .groupBy("nvr_id", "minute")
        .agg(F.first("nvr_alias").alias("nvr_alias"), F.count(F.lit(1)).alias("cameras"))
        .where(F.col("cameras") >= min_cameras)
        .select("nvr_id", "nvr_alias", "minute", "cameras")
    )
