"""The penalty report and its per-camera fan-out factors.

A report row is camera x recorder channel x incident: the camera's penalty
repeats on every channel and on every incident of all time that carries the
camera's linked zone, and sums over the report add those repeats up.  That is
the billing rule as the report has always computed it; :func:`fanout_factors`
exposes it per camera, and ``penalty_per_camera_once`` contrasts it with
charging each camera once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outage_ledger.config import CONTRACTED_TARIFF, DEFAULT_WINDOW, ReportWindow, Tariff
from outage_ledger.functions.money import MONEY, normalize_money, waived
from outage_ledger.operators.outages import OUTAGE_COLUMNS, priced_cameras
from outage_ledger.operators.skew import hot_keys, salted_join
from outage_ledger.operators.topology import channel_counts, contracted_cameras, recorder_rows
from outage_ledger.schemas import REPORT_COLUMNS
from outage_ledger.sources.tables import Tables


@dataclass
class PenaltyInputs:
    """The camera-level frame a window's report is built from: contracted
    cameras with names and their priced outage, one row each."""

    cameras: DataFrame

    @property
    def outages(self) -> DataFrame:
        return self.cameras.select(*OUTAGE_COLUMNS)


def penalty_inputs(t: Tables, window: ReportWindow = DEFAULT_WINDOW, tariff: Tariff = CONTRACTED_TARIFF) -> PenaltyInputs:
    contracted = contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units, t.code_lists)
    return PenaltyInputs(priced_cameras(t.incidents, contracted, window, tariff))


def incident_keys(incidents: DataFrame) -> DataFrame:
    """The four incident columns the fan-out reads."""
    return incidents.where(F.col("camera_id").isNotNull() & F.col("zone_id").isNotNull()).select(
        "incident_id", "camera_id", "zone_id", "waiver_id"
    )


def zone_incident_counts(t: Tables) -> DataFrame:
    """Incidents and waived incidents per (camera, zone): from the kept counts, or else from the whole log."""
    if t.incident_counts is not None:
        kept = t.incident_counts.where(F.col("camera_id").isNotNull() & F.col("zone_id").isNotNull())
        return kept.groupBy("camera_id", "zone_id").agg(F.sum("rows").alias("rows"), F.sum("waived").alias("waived")).where("rows > 0")
    return incident_keys(t.incidents).groupBy("camera_id", "zone_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("waiver_id").alias("waived")
    )


def fan_out(cam_rows: DataFrame, t: Tables) -> DataFrame:
    """Attach to each camera row every incident with its camera and its
    linked zone, or one null incident when there is none.

    The matches are an inner join on (camera, zone): the camera side is small
    next to the log, so adaptive execution can broadcast it and leave the log
    unshuffled; when it cannot, keys holding more than a partition's share of
    the incidents are salted over several tasks.  Camera rows without any
    incident come from an anti-join against the per-key incident counts,
    which the hot-key search computes anyway.
    """
    keys = ["camera_id", "zone_id"]
    inc = incident_keys(t.incidents)
    counts = zone_incident_counts(t).select(*keys, "rows")
    matched = salted_join(inc, cam_rows, keys, hot_keys(counts, keys), salt_by=["incident_id"])
    unmatched = (
        cam_rows.join(counts.select(*keys), keys, "left_anti")
        .withColumn("incident_id", F.lit(None).cast("long"))
        .withColumn("waiver_id", F.lit(None).cast("long"))
    )
    return matched.unionByName(unmatched.select(*matched.columns))


def penalty_report(t: Tables, window: ReportWindow = DEFAULT_WINDOW, tariff: Tariff = CONTRACTED_TARIFF,
                   inputs: PenaltyInputs | None = None) -> DataFrame:
    """The 20-column report for every contracted camera, outage or not.

    Plan: camera-level rows (names, outage, price) join their recorder channels
    (both camera-sized); then :func:`fan_out` attaches the incidents.  Waived
    incidents carry a penalty of 0 and keep their minutes.
    """
    inputs = inputs or penalty_inputs(t, window, tariff)
    cam_rows = inputs.cameras.join(recorder_rows(t.nvr_channels, t.nvrs), "camera_id", "left")
    return _charged(fan_out(cam_rows, t)).select(*REPORT_COLUMNS)


def _charged(rows: DataFrame) -> DataFrame:
    return rows.withColumn("penalty_amount", normalize_money(waived(F.col("penalty_amount"), F.col("waiver_id"))))


def first_report_rows(t: Tables, cameras: DataFrame, order: list[Column], most: int) -> DataFrame:
    """Report rows of ``cameras`` that hold the first ``most`` ones in ``order``, which doesn't look at recorders.

    Cameras and incidents are ranked before recorders repeat them.  Each pair
    has a report row or more, so ``most`` pairs are enough.
    """
    first = _charged(fan_out(cameras, t)).orderBy(*order).limit(most)
    return first.join(recorder_rows(t.nvr_channels, t.nvrs), "camera_id", "left").select(*REPORT_COLUMNS)


def multi_window_report(t: Tables, windows: list, as_of, tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """The reports of several windows in one plan, tagged with
    ``window_start`` and ``window_end``: outages are priced for all windows in
    one pass and the incident fan-out join runs once."""
    import datetime as dt

    from outage_ledger.operators.outages import multi_window_cameras

    wins = [(w[0] if isinstance(w[0], dt.datetime) else dt.datetime.fromisoformat(str(w[0])),
             w[1] if isinstance(w[1], dt.datetime) else dt.datetime.fromisoformat(str(w[1]))) for w in windows]
    contracted = contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units, t.code_lists)
    cams = multi_window_cameras(t.incidents, contracted, wins, as_of, tariff)
    cam_rows = cams.join(recorder_rows(t.nvr_channels, t.nvrs), "camera_id", "left")
    rows = fan_out(cam_rows, t)
    return rows.withColumn("penalty_amount", waived(F.col("penalty_amount"), F.col("waiver_id"))).select(
        "window_start", "window_end",
        *[normalize_money(F.col(c)).alias(c) if c == "penalty_amount" else F.col(c) for c in REPORT_COLUMNS]
    )


def with_multiplier(t: Tables, links: DataFrame) -> DataFrame:
    """Add ``multiplier`` to rows with a ``camera_id`` and a ``zone_id``: on how
    many report rows a penalty of the camera is charged if it is linked to the
    zone.  That is ``max(channels, 1)`` times its unwaived matching incidents
    (1 when none match), and does not depend on the window."""
    unwaived = F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("rows") - F.col("waived"))
    return (
        links.join(channel_counts(t.nvr_channels), "camera_id", "left")
        .join(zone_incident_counts(t), ["camera_id", "zone_id"], "left")
        .withColumn("multiplier", F.greatest(F.coalesce(F.col("channels"), F.lit(0)), F.lit(1)) * unwaived)
        .drop("channels", "rows", "waived")
    )


def camera_multipliers(t: Tables, contracted: DataFrame) -> DataFrame:
    """Per contracted camera, how many report rows its penalty is charged on."""
    return with_multiplier(t, contracted.select("camera_id", "zone_id")).select("camera_id", "multiplier")


def window_factors(t: Tables, windows: list, as_of, tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """Per contracted camera and window (``window_start``, ``window_end``): the
    camera's outage and price and its report penalty, all windows in one pass."""
    from outage_ledger.operators.outages import multi_window_cameras

    contracted = contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units, t.code_lists)
    outs = multi_window_cameras(t.incidents, contracted, windows, as_of, tariff)
    return outs.join(camera_multipliers(t, contracted), "camera_id").withColumn(
        "report_penalty", (F.col("penalty_amount") * F.col("multiplier")).cast(MONEY))


def fanout_factors(t: Tables, window: ReportWindow = DEFAULT_WINDOW, tariff: Tariff = CONTRACTED_TARIFF,
                   inputs: PenaltyInputs | None = None) -> DataFrame:
    """Per contracted camera: channels, matching and waived incidents, and the
    report rows and penalty the fan-out gives, computed without building it.

    ``report_rows = max(channels,1) * max(matching,1)`` and
    ``report_penalty = penalty * max(channels,1) * unwaived matching``, or
    ``penalty * max(channels,1)`` when nothing matches.  Summed over cameras,
    they equal the report's row count and total.
    """
    inputs = inputs or penalty_inputs(t, window, tariff)
    cams = inputs.cameras.select(
        "camera_id", "camera_name", "zone_id", "zone_name", "street_id", "street_name", "building_id",
        "building_name", "unit_id", "unit_name", "offline_time", "offline_minutes",
        F.col("penalty_amount").alias("camera_penalty"),
    )
    ch = F.greatest(F.col("channels"), F.lit(1))
    unwaived = F.when(F.col("matching_incidents") == 0, F.lit(1)).otherwise(
        F.col("matching_incidents") - F.col("waived_matching"))
    return (
        cams.join(channel_counts(t.nvr_channels), "camera_id", "left")
        .join(zone_incident_counts(t), ["camera_id", "zone_id"], "left")
        .select(
            "*",
            F.coalesce(F.col("channels"), F.lit(0)).alias("_ch"),
            F.coalesce(F.col("rows"), F.lit(0)).alias("matching_incidents"),
            F.coalesce(F.col("waived"), F.lit(0)).alias("waived_matching"),
        )
        .drop("channels", "rows", "waived")
        .withColumnRenamed("_ch", "channels")
        .withColumn("report_rows", (ch * F.greatest(F.col("matching_incidents"), F.lit(1))).cast("long"))
        .withColumn("report_penalty", (F.col("camera_penalty") * ch * unwaived).cast(MONEY))
    )
