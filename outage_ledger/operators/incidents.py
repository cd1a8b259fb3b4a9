"""Incident lists and counts and incident-log analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outage_ledger.functions.messages import is_connect, is_disconnect
from outage_ledger.functions.timecalc import epoch_micros, month_floor, ntz
from outage_ledger.operators.filters import NO_FILTER, GeoFilter, closed_range, incident_filter
from outage_ledger.operators.paging import take_page, with_count
from outage_ledger.operators.topology import code_names

DETAIL_COLUMNS = [
    "incident_id", "details", "event_time", "category_id", "category_name", "status_id", "status_name",
    "zone_id", "zone_name", "street_id", "street_name", "unit_id", "unit_name", "unit_info",
]


def enrich_incidents(incidents: DataFrame, code_lists: DataFrame, streets: DataFrame, units: DataFrame) -> DataFrame:
    """Category, status and zone names from the code lists (broadcast: fixed
    size) and street and unit names from their tables; no incident is dropped."""
    return (
        incidents.select("incident_id", "details", "event_time", "category_id", "status_id", "zone_id",
                         "street_id", "unit_id")
        .join(code_names(code_lists, "category", "category_id", "category_name"), "category_id", "left")
        .join(code_names(code_lists, "status", "status_id", "status_name"), "status_id", "left")
        .join(code_names(code_lists, "zone", "zone_id", "zone_name"), "zone_id", "left")
        .join(streets.select("street_id", "street_name"), "street_id", "left")
        .join(units.select("unit_id", "unit_name", "unit_info"), "unit_id", "left")
        .select(*DETAIL_COLUMNS)
    )


def incident_details_page(incidents: DataFrame, code_lists: DataFrame, streets: DataFrame, units: DataFrame,
                          geo: GeoFilter = NO_FILTER, lo=None, hi=None, status: int | None = None,
                          skip: int = 0, limit: int = 500) -> DataFrame:
    """One page of filtered incidents, newest id first, with names, and the
    count of all passing incidents.  Names are attached to the page only."""
    if not 1 <= int(limit) <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    passing = incidents.where(incident_filter(geo, lo, hi, status))
    page = take_page(passing.select("incident_id", "details", "event_time", "category_id", "status_id",
                                    "zone_id", "street_id", "unit_id"),
                     [F.col("incident_id").desc()], skip, limit)
    named = enrich_incidents(page.drop("position"), code_lists, streets, units).join(
        page.select("incident_id", "position"), "incident_id")
    return with_count(named.select(*DETAIL_COLUMNS, "position"), passing, "total_count")


def status_matrix(incidents: DataFrame, code_lists: DataFrame, lo=None, hi=None) -> DataFrame:
    """Incidents and distinct cameras per (zone, status) within closed bounds."""
    return (
        incidents.where(closed_range("event_time", lo, hi))
        .groupBy("zone_id", "status_id")
        .agg(F.count(F.lit(1)).alias("incidents"), F.countDistinct("camera_id").alias("cameras"))
        .join(code_names(code_lists, "zone", "zone_id", "zone_name"), "zone_id", "left")
        .join(code_names(code_lists, "status", "status_id", "status_name"), "status_id", "left")
        .select("zone_id", "status_id", "zone_name", "status_name", "incidents", "cameras")
    )


def daily_counts(incidents: DataFrame) -> DataFrame:
    """Incidents, disconnects, connects and distinct cameras per day and category."""
    return (
        incidents.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "category_id")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(is_disconnect()).alias("disconnects"),
            F.count_if(is_connect()).alias("connects"),
            F.countDistinct("camera_id").alias("cameras"),
        )
    )


def counts_by_camera(incidents: DataFrame, lo=None, hi=None) -> DataFrame:
    """Per camera: incidents, open, closed, disconnects, connects and the first
    and last event time, within optional closed bounds."""
    return (
        incidents.where(F.col("camera_id").isNotNull() & closed_range("event_time", lo, hi))
        .groupBy("camera_id")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col("status_id") == 1).alias("open"),
            F.count_if(F.col("status_id") == 2).alias("closed"),
            F.count_if(is_disconnect()).alias("disconnects"),
            F.count_if(is_connect()).alias("connects"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def open_backlog(incidents: DataFrame, code_lists: DataFrame, as_of: dt.datetime, age_days: int = 7) -> DataFrame:
    """Open incidents raised by ``as_of`` per zone, with those older than
    ``age_days`` and the oldest one."""
    clock = ntz(as_of)
    return (
        incidents.where((F.col("status_id") == 1) & (F.col("event_time") <= clock))
        .groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).alias("open_incidents"),
            F.count_if(F.col("event_time") < clock - F.expr(f"INTERVAL {int(age_days)} DAYS")).alias("open_over_7_days"),
            F.min("event_time").alias("oldest_open"),
        )
        .join(code_names(code_lists, "zone", "zone_id", "zone_name"), "zone_id", "left")
        .select("zone_id", "zone_name", "open_incidents", "open_over_7_days", "oldest_open")
    )


def late_arrivals(incidents: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=1),
                  ids_per_block: int = 1_000_000) -> DataFrame:
    """Late incidents per month of event time.

    An incident is late when its time is more than ``lateness`` before the
    greatest time among incidents with a smaller id.  The running maximum in id
    order avoids a single-partition window: ids are cut into fixed blocks, each
    block's maximum is carried forward through a small per-block summary, and a
    window inside each block finishes the running maximum.
    """
    ev = incidents.where(F.col("event_time").isNotNull() & F.col("incident_id").isNotNull()).select(
        "incident_id", "event_time", is_disconnect().alias("is_disconnect"),
        F.floor(F.col("incident_id") / F.lit(int(ids_per_block))).cast("long").alias("_blk"))
    block_max = ev.groupBy("_blk").agg(F.max("event_time").alias("_bmax"))
    carried = block_max.select(
        "_blk", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    w = Window.partitionBy("_blk").orderBy("incident_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        ev.withColumn("_inblk", F.max("event_time").over(w))
        .join(carried, "_blk", "left")
        .withColumn("_prior", F.greatest("_inblk", "_carry"))
    )
    lag = epoch_micros(F.col("_prior")) - epoch_micros(F.col("event_time"))
    late = prior.where(F.col("_prior").isNotNull() & (lag > F.lit(int(lateness.total_seconds() * 1_000_000))))
    return late.groupBy(F.to_date(month_floor(F.col("event_time"))).alias("month_start")).agg(
        F.count(F.lit(1)).alias("late_incidents"),
        F.count_if("is_disconnect").alias("late_disconnects"),
        F.max(F.floor(lag / F.lit(60_000_000))).cast("long").alias("max_delay_minutes"),
    )
