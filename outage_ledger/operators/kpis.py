"""Dashboard figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_ledger.config import CONTRACTED_TARIFF, ReportWindow, Tariff
from outage_ledger.functions.money import MONEY, money_sum
from outage_ledger.functions.timecalc import resolve_window, to_datetime
from outage_ledger.operators.filters import NO_FILTER, GeoFilter, incident_filter
from outage_ledger.operators.report import fanout_factors
from outage_ledger.operators.skew import fixed_size
from outage_ledger.sources.tables import Tables


def dimension_counts(code_lists: DataFrame, streets: DataFrame, units: DataFrame) -> DataFrame:
    """Row counts of zones, streets and units, ignoring every filter."""
    zones = code_lists.where(F.col("kind") == "zone").agg(F.count(F.lit(1)).alias("total_zones"))
    return (
        zones.crossJoin(fixed_size(streets.agg(F.count(F.lit(1)).alias("total_streets"))))
        .crossJoin(fixed_size(units.agg(F.count(F.lit(1)).alias("total_units"))))
    )


def incident_status_counts(t: Tables, geo: GeoFilter = NO_FILTER, lo=None, hi=None) -> DataFrame:
    """Open (status 1) and closed (status 2) incidents passing the incident
    filter; other and null statuses count in neither.

    They are counted in one scan of the log.  Where counts are kept by day,
    these answer for whole days, and only the first and the last day, if the
    bounds cut them, are read from the log.
    """
    found = t.incidents.where(incident_filter(geo, lo, hi)).select("status_id", F.lit(1).alias("rows"))
    if t.incident_counts is not None:
        day = F.col("event_date")
        first = None if lo is None else (to_datetime(lo) + dt.timedelta(days=1, microseconds=-1)).date()
        end = None if hi is None else to_datetime(hi).date()
        whole = (F.lit(True) if first is None else day >= F.lit(first)) & (F.lit(True) if end is None else day < F.lit(end))
        kept = t.incident_counts.where(geo.predicate() & whole).select("status_id", "rows")
        if lo is None and hi is None:
            found = kept
        else:
            cut = t.incidents.where(incident_filter(geo, lo, hi) & day.isin([d for d in {to_datetime(b).date() for b in (lo, hi) if b is not None}]) & ~whole)
            found = kept.unionByName(cut.select("status_id", F.lit(1).alias("rows")))
    total = lambda status: F.coalesce(F.sum(F.when(F.col("status_id") == status, F.col("rows"))), F.lit(0)).cast("long")
    return found.agg(total(1).alias("total_open_incidents"), total(2).alias("total_closed_incidents"))


def report_total(factors: DataFrame, geo: GeoFilter = NO_FILTER) -> DataFrame:
    """The report's penalty total after the camera-site filter, from the
    per-camera fan-out factors (the fanned-out rows are never built)."""
    return factors.where(geo.predicate()).agg(money_sum(F.col("report_penalty")).alias("total_penalty"))


def dashboard(t: Tables, geo: GeoFilter = NO_FILTER, lo=None, hi=None, as_of=None,
              tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """Six figures in one row.  Incident counts use the closed bounds that
    are given; the penalty uses ``[lo, hi)`` when both are given, else the
    calendar month before the clock's month."""
    start, end = resolve_window(lo, hi, as_of)
    window = ReportWindow(start, end, as_of)
    total = report_total(fanout_factors(t, window, tariff), geo)
    return (
        dimension_counts(t.code_lists, t.streets, t.units)
        .crossJoin(fixed_size(incident_status_counts(t, geo, lo, hi)))
        .crossJoin(fixed_size(total))
        .select(
            F.col("total_zones").cast("long"), F.col("total_streets").cast("long"), F.col("total_units").cast("long"),
            F.col("total_open_incidents").cast("long"), F.col("total_closed_incidents").cast("long"),
            F.col("total_penalty").cast(MONEY),
        )
    )
