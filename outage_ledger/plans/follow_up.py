"""Jobs that act on outages: what bills leave out, repairs that are due, and how well cameras are kept up."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_ledger.config import CONTRACTED_TARIFF, ReportWindow, Tariff
from outage_ledger.functions.messages import is_connect, is_disconnect
from outage_ledger.functions.money import MONEY, money_sum, penalty_amount
from outage_ledger.functions.text import name_key
from outage_ledger.functions.timecalc import elapsed_minutes, epoch_micros, minute_boundaries, month_floor, month_starts, next_month, ntz, truncate_ntz
from outage_ledger.operators import outages, topology
from outage_ledger.operators.report import with_multiplier
from outage_ledger.operators.skew import swept
from outage_ledger.plans.store import log_month_span
from outage_ledger.sources.tables import Tables

BILLING_CLOCK = dt.datetime(2024, 7, 15)
REPAIR_CLOCK = dt.datetime(2024, 4, 15, 10, 30)
SERVICE_CLOCK = dt.datetime(2024, 7, 1)
FIRST_MONTH, LAST_MONTH = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
HOUR = 3_600_000_000


def _contracted(t: Tables) -> DataFrame:
    return topology.contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units, t.code_lists)


def _months(t: Tables) -> list[dt.datetime]:
    span = log_month_span(t.incidents)
    return month_starts(*span) if span else [FIRST_MONTH]


def unbilled(t: Tables, as_of: dt.datetime = BILLING_CLOCK, tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """Outage episodes of contracted cameras whose full price exceeds what the monthly reports charge for them.

    A month's report charges a camera's last outage only, and nothing beyond
    the month's end.
    """
    cameras = _contracted(t).select("camera_id")
    billed = outages.monthly_camera_outages(t.incidents, cameras, _months(t), as_of, tariff).where("offline_time is not null").select(
        "camera_id", "offline_time", F.col("penalty_amount").alias("billed_penalty"))
    minutes = F.greatest(F.lit(0), minute_boundaries(F.col("offline_time"), F.coalesce("online_time", ntz(as_of))))
    episodes = outages.outage_episodes(t.incidents).join(cameras, "camera_id", "left_semi").withColumn("outage_minutes", minutes)
    both = episodes.withColumn("full_penalty", penalty_amount(F.col("outage_minutes"), tariff)).where("full_penalty > 0").join(
        billed, ["camera_id", "offline_time"], "left").withColumn("billed_penalty", F.coalesce("billed_penalty", F.lit(0)).cast(MONEY))
    return both.where("full_penalty > billed_penalty").select(
        "camera_id", "offline_time", "online_time", "outage_minutes", "full_penalty", "billed_penalty",
        (F.col("full_penalty") - F.col("billed_penalty")).cast(MONEY).alias("unbilled_penalty"))


def unbilled_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outages that monthly reports charge too little or not at all, as of 2024-07-15."""
    return unbilled(Tables(spark, source_dir))


def evidence(t: Tables, as_of: dt.datetime = BILLING_CLOCK, tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """The alarms behind each monthly penalty, and those sent while the camera was billed as offline.

    A camera that sends alarms may have been working, so ``disputed_penalty``
    is what would be saved had the outage ended with the first of them.
    Repeated alarms count once, under their lowest id.
    """
    charged = outages.monthly_camera_outages(t.incidents, _contracted(t), _months(t), as_of, tariff).where("penalty_amount > 0").select(
        F.col("window_start").alias("month"), "camera_id", "offline_time", "online_time", "effective_end_time", "penalty_amount")
    sent = t.incidents.where("message is not null").select(
        "camera_id", month_floor(F.col("event_time")).alias("month"), "event_time", "message", "incident_id",
        is_disconnect().alias("off"), is_connect().alias("on"))
    during = sent.join(charged, ["camera_id", "month"]).where("event_time >= offline_time and event_time <= effective_end_time")
    # First by alarm, so that a camera with very many is counted by many tasks.
    alarms = during.groupBy(*charged.columns, "event_time", "message").agg(F.min("incident_id").alias("id"), F.first("off").alias("off"), F.first("on").alias("on"))
    between = (F.col("event_time") > F.col("offline_time")) & (F.col("event_time") < F.col("effective_end_time"))
    found = alarms.groupBy(*charged.columns).agg(
        F.min(F.when(F.col("off") & (F.col("event_time") == F.col("offline_time")), F.col("id"))).alias("offline_incident_id"),
        F.min(F.when(F.col("on") & (F.col("event_time") == F.col("online_time")), F.col("id"))).alias("online_incident_id"),
        F.count_if(between).alias("alarms_between"), F.min(F.when(between, F.col("event_time"))).alias("first_alarm_between"))
    undisputed = penalty_amount(minute_boundaries(F.col("offline_time"), F.col("first_alarm_between")), tariff)
    return found.select(
        F.to_date("month").alias("month_start"), "camera_id", "offline_time", "online_time", "offline_incident_id", "online_incident_id",
        "alarms_between", "first_alarm_between", "penalty_amount",
        F.when(F.col("alarms_between") > 0, F.col("penalty_amount") - undisputed).otherwise(0).cast(MONEY).alias("disputed_penalty"))


def penalty_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alarms for and against each camera's monthly penalty, as of 2024-07-15."""
    return evidence(Tables(spark, source_dir))


def deadlines(t: Tables, as_of: dt.datetime = REPAIR_CLOCK, tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """Contracted cameras that went offline this month and still are, with the minute at which their price next rises.

    A rise after the month's end is left out (null), as the month's report won't charge it.
    """
    month = dt.datetime(as_of.year, as_of.month, 1)
    down = outages.priced_cameras(t.incidents, _contracted(t), ReportWindow(month, as_of, as_of), tariff).where(
        "offline_time is not null and online_time is null")
    now, unit = F.col("offline_minutes"), tariff.unit_minutes
    rise = F.when(now < tariff.threshold_minutes, F.lit(tariff.threshold_minutes)).otherwise(F.ceil(now / unit) * unit + 1).cast("int")
    at = F.timestamp_add("MINUTE", rise, truncate_ntz(F.col("offline_time"), "minute"))
    charged = at <= ntz(next_month(month))
    return down.select(
        "camera_id", "camera_name", "street_name", "unit_name", "offline_time", "offline_minutes", "penalty_amount",
        F.when(charged, at).alias("next_rise"), F.when(charged, penalty_amount(rise, tariff)).alias("next_penalty"))


def repair_deadlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cameras offline at 10:30 on 2024-04-15 and when each will cost more."""
    return deadlines(Tables(spark, source_dir))


def target_breaches(t: Tables, as_of: dt.datetime = SERVICE_CLOCK, first: dt.datetime = FIRST_MONTH, last: dt.datetime = LAST_MONTH) -> DataFrame:
    """Camera-months below the availability that the contract of the camera's building promises.

    Contracts compare without case and trailing spaces; of several targets the
    latest counts.  Cameras without a contract or a target are left out.
    """
    latest = t.contract_targets.where("contract is not null").groupBy(name_key(F.col("contract")).alias("_contract")).agg(
        F.max(F.struct("target_id", "availability_target")).alias("_latest"))
    targets = latest.select("_contract", F.col("_latest.availability_target").alias("availability_target")).where(
        "availability_target is not null and not isnan(availability_target)")
    sites = topology.camera_sites(t.cameras, t.geo_links, t.buildings).select("camera_id", "contract", name_key(F.col("contract")).alias("_contract"))
    months = outages.monthly_availability(outages.outage_episodes(t.incidents), as_of, first, last)
    start, end = (d.cast("timestamp_ntz") for d in (F.col("month_start"), F.add_months("month_start", 1)))
    return months.join(sites.join(targets, "_contract"), "camera_id").where("availability < availability_target").select(
        "camera_id", "month_start", "contract", "availability_target", "availability", "downtime_minutes",
        (F.col("downtime_minutes") - (1 - F.col("availability_target")) * elapsed_minutes(start, end)).alias("excess_minutes"))


def availability_target_by_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Camera-months of January to June 2024 below their own contract's availability target."""
    return target_breaches(Tables(spark, source_dir))


def restoration_times(episodes: DataFrame, cameras: DataFrame, as_of: dt.datetime, hours: Sequence[int] = (1, 4, 24, 168)) -> DataFrame:
    """Share of outages restored within some hours for each unit, by the product-limit estimate.

    An outage that is still open counts among those at risk up to its present
    length, so recent failures neither lower nor raise the share unduly.
    ``cameras`` has ``camera_id``, ``unit_id`` and ``unit_name``; a null unit is a group.
    """
    length = epoch_micros(F.coalesce("online_time", ntz(as_of))) - epoch_micros(F.col("offline_time"))
    unit = F.coalesce(F.col("unit_id").cast("string"), F.lit("")).alias("_unit")
    found = episodes.join(cameras, "camera_id").select(unit, "unit_id", "unit_name", length.alias("length"), F.col("online_time").isNull().alias("open"))
    lengths = found.groupBy("_unit", "length").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("open")).alias("restored"), F.first("unit_id").alias("unit_id"), F.max("unit_name").alias("unit_name"))
    totals = lengths.groupBy("_unit").agg(
        F.first("unit_id").alias("unit_id"), F.max("unit_name").alias("unit_name"), F.sum("n").alias("outages"),
        (F.sum("n") - F.sum("restored")).alias("still_open"))
    # Lengths are summed up hour by hour, so a unit with most outages isn't swept in one task.
    steps = swept(lengths.select("_unit", "length", "n", "restored"), ["_unit"], "length", "n", F.floor(F.col("length") / HOUR))
    at_risk = F.col("outages") - F.col("total") + F.col("n")
    within = lambda h: F.col("length") <= h * HOUR
    lasting = steps.join(totals.select("_unit", "outages"), "_unit").where("restored > 0").withColumn("at_risk", at_risk).groupBy("_unit").agg(*[
        x for h in hours for x in (
            F.sum(F.when(within(h) & (F.col("restored") < F.col("at_risk")), F.log1p(-F.col("restored") / F.col("at_risk")))).alias(f"_log_{h}"),
            F.max(within(h) & (F.col("restored") == F.col("at_risk"))).alias(f"_all_{h}"))])
    shares = F.array(*[F.struct(
        F.lit(h).cast("int").alias("hours"),
        F.when(F.col(f"_all_{h}"), 1.0).otherwise(1 - F.exp(F.coalesce(f"_log_{h}", F.lit(0.0)))).alias("share")) for h in hours])
    return totals.join(lasting, "_unit", "left").withColumn("_share", F.explode(shares)).select(
        "unit_id", "unit_name", "_share.hours", "outages", "still_open", F.col("_share.share").alias("restored_share"))


def restoration_times_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of outages restored within an hour, four hours, a day and a week per work package, as known on 2024-07-01."""
    t = Tables(spark, source_dir)
    known = t.incidents.where(F.col("event_time") < ntz(SERVICE_CLOCK))
    return restoration_times(outages.outage_episodes(known), _contracted(t).select("camera_id", "unit_id", "unit_name"), SERVICE_CLOCK)


def link_exposure(t: Tables, as_of: dt.datetime = BILLING_CLOCK, tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """Cameras with several site links whose reported penalty, summed over all months, depends on the link used.

    A camera's outages are the same whatever its link; the link decides
    whether they are charged at all and on how many report rows.
    """
    links = t.geo_links.select("camera_id", *topology.LINK_COLUMNS).distinct()
    several = links.groupBy("camera_id").agg(F.count(F.lit(1)).alias("links")).where("links > 1").join(t.cameras.select("camera_id", "camera_name"), "camera_id")
    charged = outages.monthly_camera_outages(t.incidents, several, _months(t), as_of, tariff).groupBy("camera_id").agg(
        money_sum(F.col("penalty_amount")).alias("once")).where("once > 0")
    contracts = t.buildings.select("building_id", topology.is_contracted(F.col("contract")).alias("contracted"))
    holds = F.coalesce("contracted", F.lit(False))
    priced = with_multiplier(t, links.join(charged, "camera_id")).join(contracts, "building_id", "left").withColumn(
        "penalty", F.when(holds, F.col("once") * F.col("multiplier")).otherwise(0).cast(MONEY))
    figures = priced.groupBy("camera_id").agg(
        F.count_if(holds).alias("contracted_links"), F.min(F.struct(topology.link_order().alias("link"), "penalty")).alias("_used"),
        F.min("penalty").alias("penalty_lowest"), F.max("penalty").alias("penalty_highest"))
    return several.join(figures.where("penalty_lowest < penalty_highest"), "camera_id").select(
        "camera_id", "camera_name", "links", "contracted_links", F.col("_used.penalty").alias("penalty_used"), "penalty_lowest", "penalty_highest")


def site_link_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cameras whose penalties up to 2024-07-15 would differ under another of their site links."""
    return link_exposure(Tables(spark, source_dir))
