"""How often cameras will disconnect, from how often they did."""

from __future__ import annotations

import datetime as dt
import logging
import math
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_ledger.functions.timecalc import epoch_micros, ntz
from outage_ledger.operators.outages import flagged_events
from outage_ledger.operators.topology import contracted_cameras
from outage_ledger.sources.tables import Tables

CLOCK = dt.datetime(2024, 6, 17)
WEEK = dt.timedelta(days=7)
# Weeks by which the mix of rates is chosen; the one after them is kept for the error.
LEARNED_WEEKS = 8
# A disconnect counts e times less after so many weeks.
MEMORIES = (4.0, 13.0, 1000.0)
# Weeks for which a camera's own history weighs as much as the fleet's mean rate.
SHARED_WEEKS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)


class Forecast(NamedTuple):
    """``cameras``, and the mean error in the last whole week before the clock: the forecast's, and that of each camera's plain mean rate."""

    cameras: DataFrame
    error: float | None
    plain_error: float | None


def _loss(expected: Column, found: str) -> Column:
    """Poisson loss: lowest on average when ``expected`` is the true rate."""
    return expected - F.col(found) * F.log(expected)


def forecast(t: Tables, clock: dt.datetime = CLOCK) -> Forecast:
    """Expected disconnects of every contracted camera in the week from ``clock``.

    A camera's expected number lies between its own rate, in which recent
    disconnects count more, and the fleet's.  How much more, and how far
    between, is chosen by eight earlier weeks; the last week, which had no part
    in that, gives the error.  Disconnects at the same instant count once.
    """
    cuts = [clock - ago * WEEK for ago in range(LEARNED_WEEKS + 1, -1, -1)]
    last, now = LEARNED_WEEKS, LEARNED_WEEKS + 1
    cameras = contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units, t.code_lists).select("camera_id")
    start = t.incidents.where(F.col("event_time") < ntz(clock)).agg(F.min("event_time")).first()[0]
    weeks = [max((cut - start) / WEEK, 0.0) if start else 0.0 for cut in cuts]
    times = flagged_events(t.incidents, end=clock).where("is_disconnect").select("camera_id", "t").distinct()
    sums = [F.count(F.lit(1)).alias("past_disconnects")]
    for i, cut in enumerate(cuts):
        before, age = F.col("t") < ntz(cut), (epoch_micros(ntz(cut)) - epoch_micros(F.col("t"))) / (WEEK / dt.timedelta(microseconds=1))
        sums += [F.count_if(before).alias(f"count_{i}"), F.count_if(~before & (F.col("t") < ntz(cut + WEEK))).alias(f"found_{i}")]
        sums += [F.sum(F.when(before, F.exp(-age / memory))).alias(f"recent_{i}_{m}") for m, memory in enumerate(MEMORIES)]
    # One row for each camera, read by the steps below.
    fleet = cameras.join(times.groupBy("camera_id").agg(*sums), "camera_id", "left").na.fill(0).checkpoint()
    recent = [f"recent_{i}_{m}" for i in range(len(cuts)) for m in range(len(MEMORIES))]
    totals = fleet.agg(F.count(F.lit(1)).alias("cameras"), *(F.sum(c).alias(c) for c in recent)).first()

    def expected(i: int, m: int, shared: float) -> Column:
        span = MEMORIES[m] * -math.expm1(-weeks[i] / MEMORIES[m])
        mean = ((totals[f"recent_{i}_{m}"] or 0.0) + 1) / (max(totals["cameras"], 1) * max(span, 1.0))
        return (F.col(f"recent_{i}_{m}") + shared * mean) / (span + shared)

    choices = list(product(range(len(MEMORIES)), SHARED_WEEKS))
    losses = [sum(_loss(expected(i, *c), f"found_{i}") for i in range(last)) for c in choices]
    errors = fleet.agg(*(F.avg(loss) for loss in losses)).first()
    best = min(zip(errors, choices))[1] if totals["cameras"] else choices[0]
    checked = fleet.agg(
        F.avg(_loss(expected(last, *best), f"found_{last}")), F.avg(_loss((F.col(f"count_{last}") + 1) / (weeks[last] + 1), f"found_{last}"))).first()
    return Forecast(fleet.select("camera_id", "past_disconnects", expected(now, *best).alias("expected_disconnects")), *checked)


def disconnect_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected disconnects in the week from 2024-06-17, for planning camera service; logs its error in the week before."""
    found = forecast(Tables(spark, source_dir))
    logging.getLogger(__name__).info("mean error in the last known week: %s, by plain mean rates: %s", found.error, found.plain_error)
    return found.cameras
