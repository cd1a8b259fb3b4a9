"""The kept incident log: what a sync and a waiver request read and write."""

import datetime as dt
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from outage_ledger.config import DEFAULT_WINDOW
from outage_ledger.operators.kpis import incident_status_counts
from outage_ledger.operators.outages import window_outages
from outage_ledger.operators.report import fanout_factors, zone_incident_counts
from outage_ledger.operators.waivers import apply_waivers
from outage_ledger.plans import incident_store
from outage_ledger.plans.incident_store import kept_tables, merge_waivers, sync_incidents, synced_tables
from outage_ledger.plans.reports import dashboard_figures
from outage_ledger.session import shared_dir
from outage_ledger.sources.tables import Tables


def same(a, b):
    rows = lambda frame: Counter(tuple(r) for r in frame.select(*b.columns).collect())
    return rows(a) == rows(b)


def days_written(store, since):
    files = [p for p in Path(store, "incidents").rglob("*.parquet") if p.stat().st_mtime_ns > since]
    return {re.search("event_date=([^/]+)", str(p))[1] for p in files}


def newest(store):
    return max(p.stat().st_mtime_ns for p in Path(store, "incidents").rglob("*.parquet"))


@pytest.fixture
def source(spark, sf_dir, tmp_path):
    """A copy of the tables with two weeks of incidents in two files, and the folder of a store."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for p in Path(sf_dir).glob("*.parquet"):
        if p.name != "incidents.parquet":
            (folder / p.name).symlink_to(p)
    incidents = Tables(spark, sf_dir).incidents.where("event_time is null or event_time between '2024-02-26' and '2024-03-10'")
    for part in (0, 1):
        incidents.where(F.col("incident_id") % 2 == part).coalesce(1).write.mode("append").parquet(f"{folder}/incidents.parquet")
    return Tables(spark, str(folder)), str(tmp_path / "store")


def test_a_request_rewrites_one_day(spark, source):
    t, store = source
    merge_waivers(t, store)
    before = newest(store)
    incident = t.incidents.where("event_time is not null").orderBy("incident_id").first()
    request = spark.createDataFrame([(10**9, incident.incident_id, 77, None)], t.waiver_changes.schema)
    asked = t.with_waiver_changes(t.waiver_changes.unionByName(request))
    merged, seq = merge_waivers(asked, store)
    assert seq == 10**9 and days_written(store, before) == {str(incident.event_time.date())}
    assert same(merged, apply_waivers(t.incidents, asked.waiver_changes))
    counts = zone_incident_counts(kept_tables(t, store))
    assert same(counts.select("camera_id", "zone_id", "rows", "waived"), zone_incident_counts(t.with_incidents(merged)))


def test_added_corrected_and_withdrawn_incidents(spark, source):
    t, store = source
    sync_incidents(t, store)
    assert sync_incidents(t, store) == []
    before = newest(store)
    victim = t.incidents.where("event_time is not null").orderBy(F.desc("event_time")).first()
    corrected = t.incidents.where("event_time is not null").orderBy("event_time").first()
    moved = t.incidents.where(f"incident_id <> {victim.incident_id}").withColumn(
        "event_time", F.when(F.col("incident_id") == corrected.incident_id, F.lit(dt.datetime(2031, 1, 1)).cast("timestamp_ntz")).otherwise(F.col("event_time")))
    touched = sync_incidents(t.with_incidents(moved), store)
    assert set(touched) == {victim.event_time.date(), corrected.event_time.date(), dt.date(2031, 1, 1)}
    assert days_written(store, before) == {str(d) for d in touched}
    assert same(kept_tables(t, store).incidents.drop("event_date"), moved)
    # Everything is withdrawn, then delivered again.
    sync_incidents(t.with_incidents(t.incidents.limit(0)), store)
    assert kept_tables(t, store).incidents.isEmpty() and zone_incident_counts(kept_tables(t, store)).isEmpty()
    sync_incidents(t, store)
    assert same(kept_tables(t, store).incidents.drop("event_date"), t.incidents)


def test_only_changed_files_are_read(spark, source):
    t, store = source
    sync_incidents(t, store)
    row = (10**8, 1, dt.datetime(2024, 2, 3, 4), "Channel disconnect", *[None] * 7)
    spark.createDataFrame([row], t.incidents.schema).coalesce(1).write.mode("append").parquet(f"{t.root}/incidents.parquet")
    t = Tables(spark, t.root)
    assert sync_incidents(t, store) == [dt.date(2024, 2, 3)]
    state = spark.read.parquet(f"{store}/source_state")
    assert state.where("n > 0").select("file").distinct().count() == 3
    assert same(kept_tables(t, store).incidents.drop("event_date"), t.incidents)


def test_reports_read_the_days_of_their_window(spark, source):
    t, store = source
    kept = synced_tables(t, store)
    outages = window_outages(kept.incidents, DEFAULT_WINDOW)
    plan = outages._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2024-03-01[^\]]*event_date#\d+ <= 2024-04-01", plan)
    assert same(outages, window_outages(t.incidents, DEFAULT_WINDOW))
    assert same(fanout_factors(kept), fanout_factors(t))


def test_dashboard_counts_come_from_kept_counts(spark, source):
    t, store = source
    kept = synced_tables(t, store)
    assert all("/incident_counts/" in f for f in incident_status_counts(kept).inputFiles())
    day = dt.datetime(2024, 3, 5)
    for lo, hi in ((None, None), (day, None), (None, day), (day, day), (day + dt.timedelta(hours=5), day + dt.timedelta(hours=9)),
                   (day - dt.timedelta(hours=5), day + dt.timedelta(days=9, hours=7))):
        assert same(dashboard_figures(kept, lo=lo, hi=hi), dashboard_figures(t, lo=lo, hi=hi)), (lo, hi)


def test_few_requests_are_merged_without_a_shuffle_of_the_log(spark, source):
    t, store = source
    shared_dir(spark)
    log = t.incidents.withColumn("event_date", F.to_date("event_time"))
    earlier = incident_store._stored(spark, store, "waiver_requests", incident_store.REQUESTS_SCHEMA)
    requests = earlier.unionByName(t.waiver_changes.select("seq", "incident_id", "waiver_id"))
    merged = incident_store._with_requests(log, requests, F.lit(None))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert merged.count() == log.count()
