"""Incident-log jobs with their default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from outage_ledger.config import DEFAULT_WINDOW
from outage_ledger.operators import alarms, approx, coverage, incidents as inc, outages, topology
from outage_ledger.operators.filters import NO_FILTER, filter_by_id_lists
from outage_ledger.sources.tables import Tables

AVAILABILITY_CLOCK = dt.datetime(2024, 7, 1)
BACKLOG_CLOCK = dt.datetime(2024, 7, 1)
FIRST_MONTH = dt.datetime(2024, 1, 1)
LAST_MONTH = dt.datetime(2024, 6, 1)


def incident_details_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """First page (500) of all incidents, newest id first, with names and the total."""
    t = Tables(spark, source_dir)
    return inc.incident_details_page(t.incidents, t.code_lists, t.streets, t.units, NO_FILTER, skip=0, limit=500)


def incident_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every incident with category, status, zone, street and unit names."""
    t = Tables(spark, source_dir)
    return inc.enrich_incidents(t.incidents, t.code_lists, t.streets, t.units)


def incidents_by_id_list(spark: SparkSession, source_dir: str, zones: str | None = None,
                         streets: str | None = None, units: str | None = None) -> DataFrame:
    """Incidents filtered by comma-separated zone, street and unit id lists."""
    t = Tables(spark, source_dir)
    return filter_by_id_lists(t.incidents, zones, streets, units).select("incident_id", "zone_id", "street_id", "unit_id")


def incident_status_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents and cameras per zone and status over the whole log."""
    t = Tables(spark, source_dir)
    return inc.status_matrix(t.incidents, t.code_lists)


def daily_incident_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents, disconnects, connects and cameras per day and category."""
    return inc.daily_counts(Tables(spark, source_dir).incidents)


def incident_counts_by_camera(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-camera incident counts by status and flag over the whole log."""
    return inc.counts_by_camera(Tables(spark, source_dir).incidents)


def open_incident_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open incidents per zone as of 2024-07-01."""
    t = Tables(spark, source_dir)
    return inc.open_backlog(t.incidents, t.code_lists, BACKLOG_CLOCK)


def late_incident_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents arriving more than an hour behind the log, per month."""
    return inc.late_arrivals(Tables(spark, source_dir).incidents)


def duplicate_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alarms sent more than once with the same camera, time and message."""
    return alarms.duplicate_alarms(Tables(spark, source_dir).incidents)


def flapping_cameras_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 cameras with the most disconnects in the default window."""
    return alarms.flapping_cameras(Tables(spark, source_dir).incidents, DEFAULT_WINDOW.start, DEFAULT_WINDOW.end, 20)


def recorder_wide_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes in which three or more cameras of one recorder disconnect."""
    t = Tables(spark, source_dir)
    return alarms.recorder_wide_outages(t.incidents, t.nvr_channels, t.nvrs, 3)


def outage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every outage episode of every camera over the whole log."""
    return outages.outage_episodes(Tables(spark, source_dir).incidents)


def camera_monthly_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downtime and availability per camera and month, January to June 2024."""
    eps = outages.outage_episodes(Tables(spark, source_dir).incidents)
    return outages.monthly_availability(eps, AVAILABILITY_CLOCK, FIRST_MONTH, LAST_MONTH)


def approx_outage_minutes_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate outage-length percentiles per month."""
    return approx.outage_quantiles(outages.outage_episodes(Tables(spark, source_dir).incidents))


def approx_distinct_cameras_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct cameras per incident zone."""
    return approx.distinct_cameras_by_zone(Tables(spark, source_dir).incidents)


def approx_daily_active_cameras(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct cameras alarming per day."""
    return approx.daily_active_cameras(Tables(spark, source_dir).incidents)


def approx_noisy_cameras(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cameras raising at least one percent of all incidents, in one pass."""
    return approx.noisy_cameras(Tables(spark, source_dir).incidents)


def camera_availability_sla(spark: SparkSession, source_dir: str, target: float = 0.99) -> DataFrame:
    """Camera-months of January to June 2024 below 99% availability, with breach minutes."""
    eps = outages.outage_episodes(Tables(spark, source_dir).incidents)
    return outages.availability_breaches(
        outages.monthly_availability(eps, AVAILABILITY_CLOCK, FIRST_MONTH, LAST_MONTH), target)


def zone_outage_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outage minutes of contracted cameras per zone and hour of day, open outages to 2024-07-01."""
    from outage_ledger.operators.topology import contracted_cameras

    t = Tables(spark, source_dir)
    contracted = contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units, t.code_lists)
    return outages.zone_outage_hours(outages.outage_episodes(t.incidents), contracted, AVAILABILITY_CLOCK)


def street_coverage_low(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the most cameras of each street were offline at once, open outages lasting to 2024-07-01."""
    t = Tables(spark, source_dir)
    sites = topology.pick_site_link(t.geo_links).join(t.cameras.select("camera_id"), "camera_id").where("street_id is not null")
    return coverage.street_coverage_low(
        outages.outage_episodes(t.incidents), sites.select("camera_id", "street_id"), t.streets, dt.datetime(2024, 7, 1))
