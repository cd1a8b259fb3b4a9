"""Outages derived from alarm text and outage episodes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_ledger.config import CONTRACTED_TARIFF, DEFAULT_WINDOW, ReportWindow, Tariff
from outage_ledger.functions.messages import is_connect, is_disconnect
from outage_ledger.functions.money import penalty_amount
from outage_ledger.functions.timecalc import elapsed_minutes, epoch_micros, minute_boundaries, month_floor, ntz, to_datetime
from outage_ledger.operators.skew import next_after

BUCKET_SECONDS = 3600


def message_flags(incidents: DataFrame) -> DataFrame:
    """``is_disconnect`` and ``is_connect`` for every incident."""
    return incidents.select("incident_id", is_disconnect().alias("is_disconnect"), is_connect().alias("is_connect"))


def flagged_events(incidents: DataFrame, start=None, end=None) -> DataFrame:
    """Disconnect and connect alarms with a camera, a time and a message,
    optionally inside ``[start, end)``.  The bounds reach the Parquet scan; of
    a log kept by ``event_date``, only the days inside them are read."""
    ev = incidents.where(
        F.col("camera_id").isNotNull() & F.col("event_time").isNotNull() & F.col("message").isNotNull()
    )
    if "event_date" in incidents.columns:
        for bound, inside in ((start, F.col("event_date").__ge__), (end, F.col("event_date").__le__)):
            ev = ev if bound is None else ev.where(inside(F.lit(to_datetime(bound).date())))
    if start is not None:
        ev = ev.where(F.col("event_time") >= ntz(start))
    if end is not None:
        ev = ev.where(F.col("event_time") < ntz(end))
    return (
        ev.select("camera_id", F.col("event_time").alias("t"),
                  is_disconnect().alias("is_disconnect"), is_connect().alias("is_connect"))
        .where(F.col("is_disconnect") | F.col("is_connect"))
    )


def window_outages(incidents: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per camera with a disconnect in the window, the last disconnect
    and the first connect strictly after it, both inside ``[start, end)``.

    The last disconnect is a partially aggregated ``max``; the following connect
    is found by :func:`next_after`, so a flapping camera never lands in one task.
    """
    ev = flagged_events(incidents, window.start, window.end)
    last = ev.where("is_disconnect").groupBy("camera_id").agg(F.max("t").alias("t0"))
    connects = ev.where("is_connect").select("camera_id", "t", F.lit("c").alias("kind"))
    return next_after(last, connects, "camera_id", ["c"], bucket_seconds).select(
        "camera_id", F.col("t0").alias("offline_time"), F.col("next_c").alias("online_time")
    )


def price_outages(df: DataFrame, window: ReportWindow, tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """From ``offline_time`` and ``online_time``: effective end, minutes
    (minute boundaries crossed) and the penalty before waivers."""
    end = F.least(ntz(window.as_of), ntz(window.end))
    eff = F.when(F.col("offline_time").isNotNull(), F.coalesce(F.col("online_time"), end))
    minutes = (
        F.when(F.col("offline_time").isNull(), F.lit(None).cast("int"))
        .when(F.col("effective_end_time") < F.col("offline_time"), F.lit(0))
        .otherwise(minute_boundaries(F.col("offline_time"), F.col("effective_end_time")))
    )
    return (
        df.withColumn("effective_end_time", eff)
        .withColumn("offline_minutes", minutes.cast("int"))
        .withColumn("penalty_amount", penalty_amount(F.col("offline_minutes"), tariff))
    )


OUTAGE_COLUMNS = ["camera_id", "offline_time", "online_time", "effective_end_time", "offline_minutes", "penalty_amount"]


def priced_cameras(incidents: DataFrame, cameras: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                   tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """``cameras`` (one row each, any columns) with their last outage in the
    window, minutes down and penalty before waivers (null outage and 0 penalty
    without one)."""
    return price_outages(cameras.join(window_outages(incidents, window), "camera_id", "left"), window, tariff)


def camera_outages(incidents: DataFrame, contracted: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                   tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """One row per contracted camera: its last outage in the window, minutes
    down and penalty before waivers (null outage, 0 penalty without one)."""
    return priced_cameras(incidents, contracted.select("camera_id"), window, tariff).select(*OUTAGE_COLUMNS)


def windows_frame(spark, windows: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """The report windows as a small frame ``window_start, window_end``."""
    rows = [(s.isoformat(sep=" "), e.isoformat(sep=" ")) for s, e in windows]
    return spark.createDataFrame(rows, "s string, e string").select(
        F.col("s").cast("timestamp_ntz").alias("window_start"), F.col("e").cast("timestamp_ntz").alias("window_end"))


def multi_window_cameras(incidents: DataFrame, cameras: DataFrame, windows: list[tuple[dt.datetime, dt.datetime]],
                         as_of, tariff: Tariff = CONTRACTED_TARIFF, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``cameras`` x ``windows``, each camera priced in each window independently,
    in one pass over the log.

    Every alarm is matched to the windows holding it through a broadcast of the
    windows' days (as many as were asked for), then the last
    disconnect and the following connect are found per (camera, window).  An
    outage crossing a window's end is cut there and unseen in the next window
    unless it has a disconnect there.
    """
    spark = incidents.sparkSession
    wins = F.broadcast(windows_frame(spark, windows))
    lo, hi = min(w[0] for w in windows), max(w[1] for w in windows)
    days = F.sequence(F.to_date("window_start"), F.to_date("window_end"), F.expr("INTERVAL 1 DAY"))
    ev = flagged_events(incidents, lo, hi).withColumn("_day", F.to_date("t")).join(
        F.broadcast(windows_frame(spark, windows).withColumn("_day", F.explode(days))), "_day"
    ).where((F.col("t") >= F.col("window_start")) & (F.col("t") < F.col("window_end"))).drop("_day")
    keys = ["camera_id", "window_start", "window_end"]
    last_d = ev.where("is_disconnect").groupBy(*keys).agg(F.max("t").alias("t0"))
    connects = ev.where("is_connect").select(*keys, "t", F.lit("c").alias("kind"))
    found = next_after(last_d, connects, keys, ["c"], bucket_seconds).select(
        *keys, F.col("t0").alias("offline_time"), F.col("next_c").alias("online_time"))
    grid = cameras.crossJoin(wins).join(found, keys, "left")
    end = F.least(ntz(as_of), F.col("window_end"))
    eff = F.when(F.col("offline_time").isNotNull(), F.coalesce(F.col("online_time"), end))
    minutes = (
        F.when(F.col("offline_time").isNull(), F.lit(None).cast("int"))
        .when(F.col("effective_end_time") < F.col("offline_time"), F.lit(0))
        .otherwise(minute_boundaries(F.col("offline_time"), F.col("effective_end_time")))
    )
    return (
        grid.withColumn("effective_end_time", eff)
        .withColumn("offline_minutes", minutes.cast("int"))
        .withColumn("penalty_amount", penalty_amount(F.col("offline_minutes"), tariff))
    )


def monthly_camera_outages(incidents: DataFrame, contracted: DataFrame, months: list[dt.datetime], as_of,
                           tariff: Tariff = CONTRACTED_TARIFF, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``camera_outages`` for every calendar month in ``months`` in one pass,
    keyed by ``window_start``."""
    from outage_ledger.functions.timecalc import next_month

    return multi_window_cameras(incidents, contracted.select("camera_id"), [(m, next_month(m)) for m in months],
                                as_of, tariff, bucket_seconds)


def outage_episodes(incidents: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every outage episode over the whole log.

    A disconnect ``d`` pairs with the camera's earliest connect ``c`` strictly
    after it, and starts an episode unless another disconnect falls strictly
    between them (a repeated disconnect restarts the clock).  Without a
    connect, only the camera's last disconnect starts one.  Events of one kind
    at the same instant count once.
    """
    ev = flagged_events(incidents)
    kinds = (
        ev.where("is_disconnect").select("camera_id", "t", F.lit("d").alias("kind"))
        .unionByName(ev.where("is_connect").select("camera_id", "t", F.lit("c").alias("kind")))
    )
    # Repeated disconnect times are dropped inside the search's own shuffle.
    probes = ev.where("is_disconnect").select("camera_id", F.col("t").alias("t0"))
    nxt = next_after(probes, kinds, "camera_id", ["c", "d"], bucket_seconds, distinct_events=True)
    effective = F.col("next_d").isNull() | (F.col("next_c").isNotNull() & (F.col("next_d") >= F.col("next_c")))
    return nxt.where(effective).select(
        "camera_id",
        F.col("t0").alias("offline_time"),
        F.col("next_c").alias("online_time"),
        F.when(F.col("next_c").isNotNull(), minute_boundaries(F.col("t0"), F.col("next_c"))).cast("int").alias("offline_minutes"),
    )


def monthly_availability(episodes: DataFrame, as_of: dt.datetime, first_month: dt.datetime,
                         last_month: dt.datetime) -> DataFrame:
    """Downtime and availability per camera and calendar month.

    Episodes cover ``[offline_time, online_time)``, an open one until
    ``as_of``.  Episodes of a camera never overlap (a disconnect inside an
    earlier episode would have cancelled it), so the union's length is the sum
    of the clipped lengths.  Each episode is expanded only to the months it
    touches.
    """
    lo, hi = ntz(first_month), ntz(last_month)
    ep = episodes.select(
        "camera_id",
        F.col("offline_time").alias("s"),
        F.coalesce(F.col("online_time"), ntz(as_of)).alias("e"),
    ).where(F.col("e") > F.col("s"))
    months = ep.withColumn(
        "m", F.explode(F.sequence(month_floor(F.col("s")), month_floor(F.col("e") - F.expr("INTERVAL 1 MICROSECOND")),
                                  F.expr("INTERVAL 1 MONTH")))
    ).where((F.col("m") >= lo) & (F.col("m") <= hi))
    nm = F.col("m") + F.expr("INTERVAL 1 MONTH")
    clipped = months.select(
        "camera_id", "m", nm.alias("nm"),
        elapsed_minutes(F.greatest(F.col("s"), F.col("m")), F.least(F.col("e"), nm)).alias("mins"),
    )
    return (
        clipped.groupBy("camera_id", "m", "nm")
        .agg(F.sum("mins").alias("downtime_minutes"))
        .where(F.col("downtime_minutes") > 0)
        .select(
            "camera_id",
            F.to_date("m").alias("month_start"),
            F.col("downtime_minutes"),
            (F.lit(1.0) - F.col("downtime_minutes") / elapsed_minutes(F.col("m"), F.col("nm"))).alias("availability"),
        )
    )


def availability_breaches(availability: DataFrame, target: float = 0.99) -> DataFrame:
    """Camera-months whose availability fell below ``target``, with the
    downtime beyond what the target allows (breach minutes)."""
    month_minutes = elapsed_minutes(
        F.to_timestamp_ntz(F.date_format("month_start", "yyyy-MM-dd")),
        F.to_timestamp_ntz(F.date_format(F.add_months("month_start", 1), "yyyy-MM-dd")))
    allowed = F.lit(1.0 - target) * month_minutes
    return availability.where(F.col("availability") < F.lit(target)).select(
        "camera_id", "month_start", "availability",
        (F.col("downtime_minutes") - allowed).alias("breach_minutes"))


def zone_outage_hours(episodes: DataFrame, contracted: DataFrame, as_of) -> DataFrame:
    """Outage minutes per camera zone and hour of day, from episodes of
    contracted cameras (an open episode lasts until ``as_of``).

    Each episode is split at hour boundaries (one row per hour it touches,
    bounded by its length), and the pieces are summed per zone and hour of day.
    """
    hour_us = 3_600_000_000
    ep = episodes.join(contracted.select("camera_id", "zone_id"), "camera_id", "inner").select(
        "zone_id", "camera_id", "offline_time",
        epoch_micros(F.col("offline_time")).alias("s"),
        epoch_micros(F.coalesce(F.col("online_time"), ntz(as_of))).alias("e"),
    ).where(F.col("e") > F.col("s"))
    pieces = ep.withColumn("h", F.explode(F.sequence(F.floor(F.col("s") / hour_us), F.floor((F.col("e") - 1) / hour_us))))
    pieces = pieces.select(
        "zone_id", "camera_id", "offline_time", F.pmod(F.col("h"), F.lit(24)).cast("int").alias("hour_of_day"),
        ((F.least(F.col("e"), (F.col("h") + 1) * hour_us) - F.greatest(F.col("s"), F.col("h") * hour_us))
         / F.lit(60_000_000.0)).alias("mins"))
    return pieces.groupBy("zone_id", "hour_of_day").agg(
        F.sum("mins").alias("outage_minutes"),
        F.countDistinct("camera_id", "offline_time").alias("episodes"))
