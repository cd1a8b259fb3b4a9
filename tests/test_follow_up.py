"""Unbilled outages, repair deadlines, promised availability, restoration times and site links, on small made-up tables."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from outage_ledger.config import ReportWindow
from outage_ledger.functions.timecalc import next_month
from outage_ledger.operators.filters import GeoFilter
from outage_ledger.operators.paging import report_order, take_page
from outage_ledger.operators.report import penalty_report
from outage_ledger.plans.follow_up import deadlines, evidence, link_exposure, restoration_times, target_breaches, unbilled
from outage_ledger.plans.reports import report_page
from outage_ledger.schemas import REPORT_COLUMNS, SOURCE_SCHEMAS
from outage_ledger.sources.tables import Tables

from .test_corrections_and_settlement import town

OFF, ON = "Channel disconnect", "Channel connected"
MINUTE = dt.timedelta(minutes=1)


def cost(minutes):
    return 0 if minutes < 1440 else -(-minutes // 1440) * 500


def alarms(seed=4):
    """Random alarms of three cameras from January to March, some sent twice."""
    rng = random.Random(seed)
    rows = []
    for camera in (1, 2, 3):
        t = dt.datetime(2024, 1, 1)
        while (t := t + rng.randint(60, 9000) * MINUTE) < dt.datetime(2024, 3, 28):
            rows += [(camera, t, rng.choice([OFF, OFF, ON, "HDD error"]))] * rng.choice([1, 1, 2])
    return [(i, camera, t, message, 7, None) for i, (camera, t, message) in enumerate(rows)]


def test_unbilled_outages_equal_brute_force(spark):
    rows, clock = alarms(), dt.datetime(2024, 4, 2)
    want = {}
    for camera in (1, 2, 3):
        off, on = (sorted({t for _, c, t, m, *_ in rows if c == camera and m == kind}) for kind in (OFF, ON))
        for d in off:
            back = min((t for t in on if t > d), default=None)
            if any(d < t and (back is None or t < back) for t in off):
                continue
            month = dt.datetime(d.year, d.month, 1)
            end, billed = next_month(month), 0
            if d == max(t for t in off if month <= t < end):
                billed = cost(((back if back and back < end else min(end, clock)) - d) // MINUTE)
            full = cost(((back or clock) - d) // MINUTE)
            if full > billed:
                want[camera, d] = (back, ((back or clock) - d) // MINUTE, full, billed, full - billed)
    got = {(r.camera_id, r.offline_time): tuple(r)[2:] for r in unbilled(town(spark, rows), clock).collect()}
    assert got == want and len(want) > 5


def test_evidence_equals_brute_force(spark):
    rows, clock = alarms(seed=6), dt.datetime(2024, 3, 29)
    rows += [(900, 1, rows[3][1 + 1], None, 7, None)]  # says nothing
    want = {}
    for camera, month in ((c, dt.datetime(2024, m, 1)) for c in (1, 2, 3) for m in (1, 2, 3)):
        mine = [(t, m, i) for i, c, t, m, *_ in rows if c == camera and m and month <= t < next_month(month)]
        down = max((t for t, m, _ in mine if m == OFF), default=None)
        back = min((t for t, m, _ in mine if m == ON and down and t > down), default=None)
        end = back or min(clock, next_month(month))
        if down is None or not (price := cost((end - down) // MINUTE)):
            continue
        lowest = lambda at, kind: min((i for t, m, i in mine if (t, m) == (at, kind)), default=None)
        between = {(t, m) for t, m, _ in mine if down < t < end}
        first = min((t for t, _ in between), default=None)
        want[month.date(), camera] = (
            down, back, lowest(down, OFF), lowest(back, ON), len(between), first, price, price - cost((first - down) // MINUTE) if first else 0)
    got = {(r.month_start, r.camera_id): tuple(r)[2:] for r in evidence(town(spark, rows), clock).collect()}
    assert got == want and any(w[-1] for w in want.values()) and any(w[1] is None for w in want.values())


def test_deadlines_follow_the_price(spark):
    now = dt.datetime(2024, 4, 29, 10, 30)
    down = lambda camera, minutes: (camera, camera, now - minutes * MINUTE, OFF, 7, None)
    found = lambda *rows: {r.camera_id: (r.offline_minutes, r.penalty_amount, r.next_rise, r.next_penalty) for r in deadlines(town(spark, rows), now).collect()}
    assert found(down(1, 1439), down(2, 1440), down(3, 1441)) == {
        1: (1439, 0, now + MINUTE, 500), 2: (1440, 500, now + MINUTE, 1000), 3: (1441, 1000, now + 1440 * MINUTE, 1500)}
    # One returned, one has been offline since March, and one would cost more only in May.
    late = dt.datetime(2024, 4, 30, 12)
    rows = [down(1, 50), (9, 1, now - MINUTE, ON, 7, None), down(2, 60 * 1440), (3, 3, late - 5 * MINUTE, OFF, 7, None)]
    got = deadlines(town(spark, rows), late).collect()
    assert [(r.camera_id, r.next_rise, r.next_penalty) for r in got] == [(3, None, None)]


def test_each_contract_has_its_own_target(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, 1, day(10), OFF, 7, None), (2, 1, day(12), ON, 7, None), (3, 2, day(10), OFF, 7, None), (4, 2, day(11), ON, 7, None)]
    share = 1 - 2 / 31
    targets = lambda *t: spark.createDataFrame(t, SOURCE_SCHEMAS["contract_targets"])
    breaches = lambda *t: target_breaches(town(spark, rows).replaced(contract_targets=targets(*t))).collect()
    [found] = breaches((1, "pwd", 0.5), (3, "Pwd  ", share + 0.01), (2, "PWD", 1.0), (4, None, 1.0), (5, " PWD", 1.0))
    assert (found.camera_id, found.contract, found.month_start) == (1, "PWD", dt.date(2024, 1, 1))
    assert found.excess_minutes == pytest.approx(0.01 * 31 * 1440)
    assert breaches((1, "PWD", 1.0), (2, "PWD", float("nan"))) == breaches((1, "PWD", 1.0), (2, "PWD", None)) == []


def test_restored_shares_equal_brute_force(spark):
    rng, now = random.Random(3), dt.datetime(2024, 3, 1)
    episodes = []
    for i in range(300):
        start = now - rng.randint(1, 400) * 30 * MINUTE
        end = start + rng.choice([10, 30, 60, 240, 300, 1440, 4000, 20000]) * MINUTE
        episodes.append((i % 9, start, end if end < now else None))
    units = {c: (None, 5, 6)[c % 3] for c in range(9)}
    hours = (1, 4, 24, 168)
    want = {}
    for unit in (None, 5, 6):
        mine = [((e or now) - s, e is not None) for c, s, e in episodes if units[c] == unit]
        for h in hours:
            open_share = 1.0
            for d in {d for d, back in mine if back and d <= dt.timedelta(hours=h)}:
                open_share *= 1 - sum(back and x == d for x, back in mine) / sum(x >= d for x, _ in mine)
            want[unit, h] = (len(mine), sum(not back for _, back in mine), pytest.approx(1 - open_share))
    found = restoration_times(
        spark.createDataFrame(episodes, "camera_id long, offline_time timestamp_ntz, online_time timestamp_ntz"),
        spark.createDataFrame([(c, u, f"U{u}") for c, u in units.items()], "camera_id long, unit_id long, unit_name string"), now, hours)
    assert {(r.unit_id, r.hours): tuple(r)[3:] for r in found.collect()} == want


def test_link_exposure_equals_reports_under_each_link(spark):
    rows = [(i, c, t, m, zone, 9 if i % 4 == 0 else None) for i, c, t, m, _, _ in alarms() for zone in ([8, 7, 7][i % 3],)]
    links = {1: [(8, 1, 1, 1), (7, 1, 1, 1)], 2: [(7, 1, 2, 1), (7, 1, 1, 2)], 3: [(7, 1, 1, 3)]}
    frame = lambda chosen: spark.createDataFrame([(c, *x) for c, xs in chosen.items() for x in xs], SOURCE_SCHEMAS["geo_links"])
    t, clock = town(spark, rows), dt.datetime(2024, 7, 15)
    t = t.replaced(buildings=spark.createDataFrame([(1, "H", "PWD"), (2, "I", "other")], SOURCE_SCHEMAS["buildings"]))
    months = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]

    def total(camera, link):
        one = t.replaced(geo_links=frame({camera: [link]}))
        return sum(penalty_report(one, ReportWindow(m, next_month(m), clock)).agg(F.sum("penalty_amount")).first()[0] or 0 for m in months)

    got = {r.camera_id: tuple(r)[2:] for r in link_exposure(t.replaced(geo_links=frame({**links, 4: links[1]}).unionAll(frame(links))), clock).collect()}
    each = {c: [total(c, x) for x in links[c]] for c in (1, 2)}
    assert got == {
        1: (2, 2, each[1][1], min(each[1]), max(each[1])),
        2: (2, 1, each[2][1], Decimal(0), each[2][1]),
    }


@pytest.mark.parametrize("key, direction, skip", [("penalty_amount", "desc", 30), ("offline_time", "asc", 0), ("nvr_alias", "asc", 5), ("incident_id", "desc", 7)])
def test_pages_ranked_early_equal_pages_of_the_whole_report(spark, sf_dir, key, direction, skip):
    t, geo = Tables(spark, sf_dir.replace("sf0.01", "sf0.001")), GeoFilter(zone_ids=[1, 2, 3, 4, 5])
    whole = penalty_report(t).where(geo.predicate())
    want = take_page(whole, report_order(key, direction), skip, 40).select(*REPORT_COLUMNS, "position")
    got = report_page(t, geo=geo, sort_key=key, direction=direction, skip=skip, limit=40)
    assert sorted(map(tuple, got.drop("total_rows").collect()), key=lambda r: r[-1]) == sorted(map(tuple, want.collect()), key=lambda r: r[-1])
    assert {r.total_rows for r in got.collect()} == {whole.count()}
