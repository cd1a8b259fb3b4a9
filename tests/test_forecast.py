"""The disconnect forecast, on made-up alarms whose true rates are known and on the given log."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from outage_ledger.operators.outages import flagged_events
from outage_ledger.plans.forecast import WEEK, forecast
from outage_ledger.sources.tables import Tables

from .test_corrections_and_settlement import town

OFF = "Channel disconnect"
CLOCK = dt.datetime(2024, 5, 6)


def invented(rates, seed=2):
    """Disconnects at random times from January to a week after the clock, some sent twice."""
    rng, rows = random.Random(seed), []
    for camera, rate in rates.items():
        t = dt.datetime(2024, 1, 1)
        while (t := t + WEEK * rng.expovariate(rate)) < CLOCK + WEEK:
            rows += [(camera, t)] * rng.choice([1, 2])
    return [(i, camera, t, OFF, 7, None) for i, (camera, t) in enumerate(rows)]


def test_forecast_finds_rates_and_ignores_the_future(spark):
    rows = invented({1: 12.0, 2: 1.0})
    known = [r for r in rows if r[2] < CLOCK]
    got = forecast(town(spark, rows), CLOCK)
    found = {r.camera_id: (r.past_disconnects, r.expected_disconnects) for r in got.cameras.collect()}
    assert {c: n for c, (n, _) in found.items()} == {c: len({r[2] for r in known if r[1] == c}) for c in (1, 2, 3)}
    assert 8 < found[1][1] < 16 and 0.3 < found[2][1] < 3 and 0 < found[3][1] < 1
    assert got.error is not None
    again = forecast(town(spark, known), CLOCK)
    assert {r.camera_id: (r.past_disconnects, pytest.approx(r.expected_disconnects)) for r in again.cameras.collect()} == found
    assert again.error == pytest.approx(got.error)


def test_forecast_without_history(spark):
    assert all(r.expected_disconnects > 0 and r.past_disconnects == 0 for r in forecast(town(spark, []), CLOCK).cameras.collect())
    t = town(spark, [])
    assert forecast(t.replaced(cameras=t.cameras.limit(0)), CLOCK).cameras.collect() == []


def test_forecast_is_no_worse_than_plain_rates(spark, sf_dir):
    t, clock = Tables(spark, sf_dir), dt.datetime(2024, 6, 17)
    cameras = forecast(t, clock).cameras.collect()
    later = flagged_events(t.incidents, clock, clock + WEEK).where("is_disconnect")
    actual = Counter(camera for camera, _ in {(r.camera_id, r.t) for r in later.collect()})
    weeks = (clock - t.incidents.agg({"event_time": "min"}).first()[0]) / WEEK
    loss = lambda rate: sum(rate(r) - actual[r.camera_id] * math.log(rate(r)) for r in cameras) / len(cameras)
    assert loss(lambda r: r.expected_disconnects) <= loss(lambda r: (r.past_disconnects + 1) / (weeks + 1)) + 0.01
