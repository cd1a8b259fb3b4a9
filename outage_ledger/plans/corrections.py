"""What changed after a month was closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_ledger.functions.messages import is_connect, is_disconnect
from outage_ledger.functions.money import MONEY
from outage_ledger.functions.timecalc import month_floor, month_starts, next_month, ntz
from outage_ledger.operators.outages import monthly_camera_outages
from outage_ledger.operators.topology import contracted_cameras
from outage_ledger.plans.store import log_month_span
from outage_ledger.sources.tables import Tables

GRACE = dt.timedelta(days=1)
# Each month is priced up to its own end.
NO_CLOCK = dt.datetime(9999, 1, 1)


def late_corrections(t: Tables, grace: dt.timedelta = GRACE) -> DataFrame:
    """Camera-months whose penalty differs between what was known when the month closed and what is known now.

    Incidents arrive in the order of their ids.  A month closes with the first
    incident from ``grace`` or more after its end; that one and all later ones
    missed the close.  Only cameras with a connect or disconnect that did are
    priced, twice: with and without the late alarms.
    """
    span = log_month_span(t.incidents)
    months = month_starts(*span) if span else []
    closing = [F.min(F.when(F.col("event_time") >= ntz(next_month(m) + grace), F.col("incident_id"))) for m in months]
    closed_at = t.incidents.agg(*closing).first() if months else []
    closed = [(m, c) for m, c in zip(months, closed_at) if c is not None]
    if not closed:
        return t.spark.createDataFrame([], "camera_id long, month_start date, minutes_closed int, minutes_now int, "
                                           "penalty_closed decimal(18,2), penalty_now decimal(18,2), correction decimal(18,2)")
    closes = F.broadcast(t.spark.createDataFrame(closed, "month timestamp_ntz, closed_at long"))  # a row for each month
    log = (
        t.incidents.where(is_disconnect() | is_connect())
        .select("incident_id", "camera_id", "event_time", "message", month_floor(F.col("event_time")).alias("month")).join(closes, "month")
    )
    late = F.col("incident_id") >= F.col("closed_at")
    log = log.join(log.where(late).select("camera_id", "month").distinct(), ["camera_id", "month"], "left_semi")
    cameras = contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units, t.code_lists)

    def priced(incidents: DataFrame, when: str) -> DataFrame:
        outages = monthly_camera_outages(incidents, cameras, [m for m, _ in closed], NO_CLOCK)
        return outages.select("camera_id", "window_start", F.col("offline_minutes").alias(f"minutes_{when}"), F.col("penalty_amount").alias(f"penalty_{when}"))

    both = priced(log.where(~late), "closed").join(priced(log, "now"), ["camera_id", "window_start"])
    return both.where("penalty_closed <> penalty_now").select(
        "camera_id", F.to_date("window_start").alias("month_start"), "minutes_closed", "minutes_now", "penalty_closed", "penalty_now",
        (F.col("penalty_now") - F.col("penalty_closed")).cast(MONEY).alias("correction"))


def late_alarm_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penalties of closed months that alarms arriving a day or more after the month's end have changed."""
    return late_corrections(Tables(spark, source_dir))
