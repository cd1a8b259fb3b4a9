"""Waiver requests: merging, checks, labels and their effect on the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_ledger.functions.money import MONEY, money_sum
from outage_ledger.operators.report import incident_keys
from outage_ledger.operators.topology import code_names
from outage_ledger.schemas import INCIDENT_COLUMNS


def latest_requests(waiver_changes: DataFrame) -> DataFrame:
    """Per incident, the reason of its highest-seq request, and that seq."""
    return (
        waiver_changes.where(F.col("incident_id").isNotNull() & F.col("seq").isNotNull())
        .groupBy("incident_id")
        .agg(F.max_by("waiver_id", "seq").alias("new_waiver_id"), F.max("seq").alias("seq"))
    )


def apply_waivers(incidents: DataFrame, waiver_changes: DataFrame) -> DataFrame:
    """Each incident takes the reason of its latest request (even an
    unknown reason); incidents without one keep theirs.  Requests naming no
    incident add nothing, and a waiver is never cleared.  The result does not
    depend on the order requests arrived in, and reapplying them is a no-op."""
    latest = latest_requests(waiver_changes).where(F.col("new_waiver_id").isNotNull())
    return (
        incidents.join(latest.select("incident_id", "new_waiver_id"), "incident_id", "left")
        .withColumn("waiver_id", F.coalesce(F.col("new_waiver_id"), F.col("waiver_id")))
        .select(*INCIDENT_COLUMNS)
    )


def waiver_changes_applied(incidents: DataFrame, waiver_changes: DataFrame) -> DataFrame:
    """Incidents whose waiver a merge would change: id, camera, zone, old and new waiver."""
    latest = latest_requests(waiver_changes).where(F.col("new_waiver_id").isNotNull())
    return (
        incidents.select("incident_id", "camera_id", "zone_id", "waiver_id")
        .join(latest, "incident_id", "inner")
        .where(~F.col("waiver_id").eqNullSafe(F.col("new_waiver_id")))
    )


def request_rejects(waiver_changes: DataFrame, incidents: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Requests naming an unknown incident or reason, or overridden by a later
    request for the same incident; the first reason that applies."""
    named = waiver_changes.select("incident_id").distinct()
    known = incidents.select("incident_id").join(named, "incident_id", "left_semi").withColumn("_inc", F.lit(True))
    reasons = code_names(code_lists, "waiver", "waiver_id", "_reason_name").withColumn("_rsn", F.lit(True))
    top = waiver_changes.groupBy("incident_id").agg(F.max("seq").alias("_top"))
    r = (
        waiver_changes.join(known, "incident_id", "left")
        .join(reasons.select("waiver_id", "_rsn"), "waiver_id", "left")
        .join(top, "incident_id", "left")
    )
    reason = (
        F.when(F.col("_inc").isNull(), "unknown_incident")
        .when(F.col("_rsn").isNull(), "unknown_reason")
        .when(F.col("seq") < F.col("_top"), "superseded")
    )
    return r.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "seq", "incident_id", "waiver_id", "reason")


def waiver_labels(report: DataFrame, code_lists: DataFrame) -> DataFrame:
    """The waiver's reason name, or its id as digits when the name is null,
    empty or missing; null without a waiver."""
    names = code_names(code_lists, "waiver", "waiver_id", "_name")
    label = F.when(F.col("waiver_id").isNotNull(),
                   F.coalesce(F.nullif(F.col("_name"), F.lit("")), F.col("waiver_id").cast("string")))
    return report.join(names, "waiver_id", "left").select("camera_id", "incident_id", "waiver_id", label.alias("waiver_label"))


def waiver_effect(factors: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per waiver reason: report rows it zeroed, their incidents and cameras, and
    the penalty those rows would cost unwaived, from per-camera factors (each
    waived incident repeats once per channel)."""
    waived = (
        incident_keys(incidents).where(F.col("waiver_id").isNotNull())
        .groupBy("camera_id", "zone_id", "waiver_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    ch = F.greatest(F.col("channels"), F.lit(1))
    return (
        factors.select("camera_id", "zone_id", "channels", "camera_penalty")
        .join(waived, ["camera_id", "zone_id"], "inner")
        .groupBy("waiver_id")
        .agg(
            F.sum(ch * F.col("_n")).cast("long").alias("waived_rows"),
            F.sum("_n").cast("long").alias("waived_incidents"),
            F.countDistinct("camera_id").alias("cameras"),
            money_sum(F.col("camera_penalty") * ch * F.col("_n")).alias("penalty_forgone"),
        )
    )


def report_diff(before: DataFrame, after: DataFrame, changed: DataFrame) -> DataFrame:
    """Per camera whose report total moves when waivers are applied: totals
    before and after, and rows whose incident's waiver changed.

    ``before`` and ``after`` are fan-out factors of the two incident logs,
    ``changed`` the incidents whose waiver a merge changes.
    """
    changed_rows = changed.groupBy("camera_id", "zone_id").agg(F.count(F.lit(1)).alias("_changed"))
    b = before.select("camera_id", "zone_id", "channels", F.col("report_penalty").alias("penalty_before"))
    a = after.select("camera_id", F.col("report_penalty").alias("penalty_after"))
    return (
        b.join(a, "camera_id", "inner")
        .join(changed_rows, ["camera_id", "zone_id"], "left")
        .where(F.col("penalty_before") != F.col("penalty_after"))
        .select(
            "camera_id", F.col("penalty_before").cast(MONEY), F.col("penalty_after").cast(MONEY),
            (F.greatest(F.col("channels"), F.lit(1)) * F.coalesce(F.col("_changed"), F.lit(0))).cast("long").alias("rows_changed"),
        )
    )
