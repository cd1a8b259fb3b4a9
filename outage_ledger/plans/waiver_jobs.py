"""Waiver jobs: merge requests, rebuild, and show their effect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_ledger.config import DEFAULT_WINDOW, ReportWindow
from outage_ledger.functions.money import MONEY
from outage_ledger.operators import topology, waivers
from outage_ledger.operators.report import fanout_factors, penalty_report, window_factors
from outage_ledger.operators.skew import swept
from outage_ledger.plans.incident_store import kept_tables, merge_waivers
from outage_ledger.plans.reports import build_report
from outage_ledger.session import dataset_store
from outage_ledger.sources.tables import Tables


def apply_waivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every waiver request into the incident log and store it under the
    highest seq applied; returns the stored log."""
    merged, _ = merge_waivers(Tables(spark, source_dir), dataset_store(spark, source_dir))
    return merged


def waive_and_refresh_window(t: Tables, store: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Merge pending requests, rebuild and store the window from the merged
    log, and log the build with the seq applied; windows logged with an older
    seq become stale."""
    _, seq = merge_waivers(t, store)
    return build_report(kept_tables(t, store), store, window, waiver_seq=seq)


def waive_and_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply pending waivers and rebuild the default window's stored report."""
    return waive_and_refresh_window(Tables(spark, source_dir), dataset_store(spark, source_dir))


def waiver_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default window's report rows with their waiver reason names."""
    t = Tables(spark, source_dir)
    return waivers.waiver_labels(penalty_report(t, DEFAULT_WINDOW), t.code_lists)


def waiver_effect_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows zeroed and penalty forgone per waiver reason in the default window."""
    t = Tables(spark, source_dir)
    return waivers.waiver_effect(fanout_factors(t, DEFAULT_WINDOW), t.incidents)


def waiver_diff(t: Tables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    merged = waivers.apply_waivers(t.incidents, t.waiver_changes)
    before = fanout_factors(t, window)
    after = fanout_factors(t.with_incidents(merged), window)
    return waivers.report_diff(before, after, waivers.waiver_changes_applied(t.incidents, t.waiver_changes))


def waiver_report_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per camera, the default window's penalty before and after pending waivers."""
    return waiver_diff(Tables(spark, source_dir))


def waiver_request_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waiver requests naming unknown incidents or reasons, or overridden later."""
    t = Tables(spark, source_dir)
    return waivers.request_rejects(t.waiver_changes, t.incidents, t.code_lists)


AUDIT_CLOCK = dt.datetime(2024, 8, 1)
# Requests summed by one task at a time.
SEQ_BLOCK = 10_000


def audit_trail(t: Tables, as_of=AUDIT_CLOCK) -> DataFrame:
    """Every waiver request with its window's report total before and after it.

    No report is rebuilt.  An incident's first request with a reason, unless it
    was delivered with a waiver, takes the incident's rows out of the total of
    every window in which its camera has a penalty.  So each window starts from
    its total without requests, and these amounts add up in the order of the
    requests.
    """
    window = ["start_time", "end_time"]
    asked = t.waiver_changes.join(t.waiver_windows, "seq", "left")
    wanted = asked.where("start_time is not null and end_time is not null").select(*window).distinct()
    windows = [tuple(r) for r in wanted.collect()]  # periods that reports are made for, not rows of the log
    trail = ["seq", "incident_id", "waiver_id", "requested_at", *window]
    if not windows:
        none = F.lit(None).cast(MONEY)
        return asked.select(*trail, none.alias("total_before"), none.alias("total_after"), none.alias("penalty_removed"))
    cameras = window_factors(t, windows, as_of).where("penalty_amount > 0").select(
        F.col("window_start").alias("start_time"), F.col("window_end").alias("end_time"), "camera_id", "zone_id", "penalty_amount", "report_penalty")
    totals = cameras.groupBy(*window).agg(F.sum("report_penalty").alias("total"))
    channels = topology.channel_counts(t.nvr_channels)
    effective = (
        t.waiver_changes.where("waiver_id is not null").groupBy("incident_id").agg(F.min("seq").alias("seq"))
        .join(t.incidents.where("waiver_id is null").select("incident_id", "camera_id", "zone_id"), "incident_id")
        .join(channels, "camera_id", "left").join(cameras, ["camera_id", "zone_id"])
        .select(*window, "seq", (F.col("penalty_amount") * F.greatest(F.coalesce("channels", F.lit(0)), F.lit(1))).cast(MONEY).alias("removed"))
    )
    steps = effective.unionByName(asked.select(*window, "seq", F.lit(0).cast(MONEY).alias("removed")).where("start_time is not null"))
    steps = steps.groupBy(*window, "seq").agg(F.sum("removed").alias("removed"))
    steps = swept(steps, window, "seq", "removed", F.floor(F.col("seq") / SEQ_BLOCK)).withColumnRenamed("total", "so_far")
    after = F.coalesce("total", F.lit(0)) - F.col("so_far")
    amounts = steps.join(totals, window, "left").select(
        *window, "seq", (after + F.col("removed")).cast(MONEY).alias("total_before"), after.cast(MONEY).alias("total_after"),
        F.col("removed").cast(MONEY).alias("penalty_removed"))
    return asked.join(amounts, [*window, "seq"], "left").select(*trail, "total_before", "total_after", "penalty_removed")


def waiver_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the audit trail of all waiver requests at clock 2024-08-01 to its own table; returns it."""
    path = f"{dataset_store(spark, source_dir)}/waiver_audit"
    audit_trail(Tables(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
