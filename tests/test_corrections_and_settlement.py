"""Late alarms, waiver audits, street coverage and the monthly settlement, against brute force on small tables."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from outage_ledger.config import ReportWindow
from outage_ledger.operators.coverage import street_coverage_low
from outage_ledger.operators.report import penalty_report
from outage_ledger.plans.corrections import late_corrections
from outage_ledger.plans.settlement import settle_months
from outage_ledger.plans.store import read_build_log
from outage_ledger.plans.store_jobs import trend
from outage_ledger.plans.waiver_jobs import AUDIT_CLOCK, audit_trail
from outage_ledger.schemas import SOURCE_COLUMN_NAMES, SOURCE_SCHEMAS
from outage_ledger.sources.ingest import ingest_incidents
from outage_ledger.sources.tables import Tables

DAY = dt.timedelta(days=1)


def town(spark, incidents, waiver_changes=(), waiver_windows=()):
    """Three contracted cameras, one of them on two recorders; tables made up for the tests."""
    rows = {
        "incidents": [(i, camera, t, message, None, 1, 1, zone, 1, 1, waiver) for i, camera, t, message, zone, waiver in incidents],
        "cameras": [(1, "A"), (2, "B"), (3, "C")], "nvrs": [(1, "N", None)], "nvr_channels": [(1, 1), (1, 1), (2, 1)],
        "geo_links": [(c, 7, 1, 1, c) for c in (1, 2, 3)], "streets": [(1, "S", None, None, [7])], "buildings": [(1, "H", "PWD")],
        "units": [(1, "U1", None), (2, "U2", None)], "code_lists": [("zone", 7, "Z")],
        "waiver_changes": [(*w, None) for w in waiver_changes], "waiver_windows": list(waiver_windows),
    }
    return Tables(spark, "none").replaced(**{k: spark.createDataFrame(v, SOURCE_SCHEMAS[k]) for k, v in rows.items()})


def test_late_alarms_correct_closed_months(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    off, on = "Channel disconnect", "Channel connected"
    in_time = [(1, 1, at(1, 10), off, 7, None), (2, 2, at(1, 20), off, 7, None), (3, 2, at(1, 25), on, 7, None), (4, 1, at(2, 1), "x", 7, None)]
    closing = (5, 3, at(2, 2), "HDD error", 7, None)
    assert late_corrections(town(spark, [*in_time, closing])).collect() == []
    # Camera 1 came back after two days, and camera 3 was down for the last three; both were told too late.
    late = [(6, 1, at(1, 12), on, 7, None), (7, 3, at(1, 29), off, 7, None)]
    got = {r.camera_id: tuple(r)[1:] for r in late_corrections(town(spark, [*in_time, closing, *late])).collect()}
    january = dt.date(2024, 1, 1)
    assert got == {
        1: (january, 22 * 1440, 2 * 1440, Decimal(11000), Decimal(1000), Decimal(-10000)),
        3: (january, None, 3 * 1440, Decimal(0), Decimal(1500), Decimal(1500)),
    }


def test_months_without_contracted_cameras_have_zero_totals(spark):
    t = town(spark, [(1, 1, dt.datetime(2024, 1, 5), "Channel disconnect", 7, None), (2, 1, dt.datetime(2024, 3, 5), "x", 7, None)])
    got = trend(t.replaced(buildings=t.buildings.limit(0))).orderBy("window_start").collect()
    assert [tuple(r) for r in got] == [(dt.datetime(2024, m, 1), 0, 0, Decimal("0.00"), Decimal("0.00")) for m in (1, 2, 3)]


def test_audit_totals_equal_a_rebuild_for_each_request(spark):
    at = lambda day: dt.datetime(2024, 3, day)
    incidents = [(i, i % 3 + 1, at(2 + i), "Channel disconnect" if i < 8 else "x", 7 if i % 5 else 8, 9 if i == 4 else None) for i in range(1, 13)]
    asked = [(1, 1, 5), (2, 2, 5), (3, 1, 6), (4, 4, 5), (5, 99, 5), (6, 6, 5), (7, 5, 5), (8, 10, 5)]
    march, week = (at(1), dt.datetime(2024, 4, 1)), (at(1), at(8))
    windows = [(s, *(week if s in (3, 6) else march)) for s in range(1, 9) if s != 2]
    t = town(spark, incidents, asked, windows)
    total = {}

    def rebuilt(window, upto):
        waived = {i: reason for _, i, reason in asked[:upto]}
        state = tuple(sorted(waived))
        if (window, state) not in total:
            log = town(spark, [(*r[:5], waived.get(r[0], r[5])) for r in incidents])
            total[window, state] = penalty_report(log, ReportWindow(*window, AUDIT_CLOCK)).agg(F.sum("penalty_amount")).first()[0]
        return total[window, state]

    got = {r.seq: r for r in audit_trail(t).collect()}
    assert set(got) == set(range(1, 9)) and got[2].total_after is None and got[2].incident_id == 2
    for seq, *window in windows:
        before, after = rebuilt(tuple(window), seq - 1), rebuilt(tuple(window), seq)
        assert (got[seq].total_before, got[seq].total_after, got[seq].penalty_removed) == (before, after, before - after), seq
    assert got[1].penalty_removed > 0


def test_street_coverage_equals_brute_force(spark):
    rng = random.Random(8)
    start = dt.datetime(2024, 5, 1)
    episodes = []
    for camera in range(12):
        t = 0
        while (t := t + rng.randint(0, 30)) < 300:
            length = rng.randint(1, 40)
            episodes.append((camera, t, None if t + length > 330 else t + length))
            t += length
    # On street 9 one camera returns at the instant at which another fails.
    episodes += [(20, 5, 9), (21, 9, 12)]
    streets = {camera: camera % 3 for camera in range(12)} | {20: 9, 21: 9, 22: 8}
    end = 320
    want = {}
    for street in set(streets.values()):
        down = [(s, min(e or end, end)) for c, s, e in episodes if streets[c] == street and s < end]
        count = [sum(s <= h < e for s, e in down) for h in range(end)] + [-1]
        most = max(count)
        low = count.index(most) if most else None
        high = next(h for h in range(low, end + 1) if count[h] < most) if most else None
        hour = lambda h: None if h is None else start + dt.timedelta(hours=h)
        want[street] = (sum(s == street for s in streets.values()), most, hour(low), hour(high))
    when = lambda h: None if h is None else start + dt.timedelta(hours=h)
    found = street_coverage_low(
        spark.createDataFrame([(c, when(s), when(e)) for c, s, e in episodes], "camera_id long, offline_time timestamp_ntz, online_time timestamp_ntz"),
        spark.createDataFrame(list(streets.items()), "camera_id long, street_id long"),
        spark.createDataFrame([(s, f"S{s}", None, None, None) for s in (0, 1, 2, 7, 8, 9)], SOURCE_SCHEMAS["streets"]), when(end))
    assert {r.street_id: tuple(r)[2:] for r in found.collect()} == want
    assert want[9] == (2, 1, when(5), when(12))


@pytest.fixture
def extracts(spark, tmp_path):
    """Small tables under the source's column names; two incident files, one of them delivered twice."""
    source = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    for name in ("cameras", "nvrs", "nvr_channels", "geo_links", "streets", "buildings", "units", "code_lists", "waiver_changes"):
        theirs = {ours: name for name, ours in SOURCE_COLUMN_NAMES.get(name, {}).items()}
        source.read(name).withColumnsRenamed(theirs).write.parquet(f"{tmp_path}/{name}.parquet")
    incidents = source.incidents.where("event_time >= '2024-05-20'")
    theirs = incidents.withColumnsRenamed({ours: name for name, ours in SOURCE_COLUMN_NAMES["incidents"].items()})
    for part in (0, 1, 1):
        theirs.where(F.col("IncidentLog_PRK") % 2 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/incidents.parquet")
    return source.with_incidents(incidents), Tables(spark, str(tmp_path))


def test_settlement_equals_the_reports(spark, extracts, tmp_path):
    source, delivered = extracts
    clock = dt.datetime(2024, 7, 15)
    settled = settle_months(delivered, f"{tmp_path}/store", clock).toPandas()
    log = read_build_log(spark, f"{tmp_path}/store").collect()
    assert {r.start_time.date(): r.total_penalty for r in log} == settled.groupby("month_start").net_penalty.sum().to_dict()
    from outage_ledger.operators.waivers import apply_waivers

    june = ReportWindow(dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1), clock)
    report = penalty_report(source.with_incidents(apply_waivers(source.incidents, source.waiver_changes)), june)
    assert [r.row_count for r in log if r.start_time == june.start] == [report.count()]
    gross = penalty_report(source.with_incidents(source.incidents.withColumn("waiver_id", F.lit(None).cast("long"))), june)
    by_unit = {r.unit_id: (r.cameras, r.total) for r in gross.groupBy("unit_id").agg(F.countDistinct("camera_id").alias("cameras"), F.sum("penalty_amount").alias("total")).collect()}
    rows = settled[settled.month_start == june.start.date()]
    assert {None if u != u else u: (c, g) for u, c, g in zip(rows.unit_id, rows.cameras, rows.gross_penalty)} == by_unit
    quarantined = spark.read.parquet(f"{tmp_path}/store/ingest/quarantine")
    assert quarantined.count() == source.incidents.where("incident_id % 2 = 1").count()


def test_a_corrected_file_replaces_its_rows(spark, tmp_path):
    rows = lambda *ids: spark.createDataFrame([(str(i), 1, f"2024-01-0{i % 9 + 1} 00:00:00", m) for i, m in ids], "IncidentLog_PRK string, inlSourceDevice_FRK int, inlDateTime_DTM string, inlAlarmMessage_TXT string")
    path, target = f"{tmp_path}/in", f"{tmp_path}/out"
    log = lambda: Counter((r.incident_id, r.message) for r in ingest_incidents(spark, path, target).collect())
    first, corrected = [(1, "a"), (2, "b"), (3, "c")], [(1, "a"), (2, "B"), (4, "d")]
    for delivered in (first, first, corrected, first):
        rows(*delivered).write.mode("overwrite").parquet(path)
        assert log() == Counter(delivered)
        assert log() == Counter(delivered)
    spark.range(3).toDF("other").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="incident_id"):
        log()
