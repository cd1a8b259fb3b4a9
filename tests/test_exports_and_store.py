"""CSV round trips, printable text, and the report store."""

import datetime as dt
import decimal
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from outage_ledger.operators import exports
from outage_ledger.plans.store import (
    build_log_dir, read_build_log, scan_report, stale_windows, write_report,
)
from outage_ledger.schemas import CSV_COLUMNS, REPORT_SCHEMA


def _report_rows(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _row(i, alias, name, penalty, minutes=None, off=None):
    # Made-up report rows with awkward text for the export tests.
    return (i, alias, "198.51.100.7", i, name, 1, "Zone, one", 2, 'Street "A"', 3, "B", 4, "Unit\nfour",
            i * 10, None, off, None, off, minutes, penalty)


def test_csv_round_trip_keeps_values(spark):
    rows = [
        _row(1, "NVR-01", " CAM-PAD ", decimal.Decimal("1500.00"), 2985, dt.datetime(2024, 3, 29, 22, 15, 34, 23473)),
        _row(2, None, "", decimal.Decimal("0.00")),
        _row(3, 'quote"d', "comma,name", None),
    ]
    df = _report_rows(spark, rows)
    path = tempfile.mkdtemp(prefix="csv-test-") + "/out"
    exports.write_csv(df, path)
    back = exports.read_csv(spark, path)
    want = df.select(*CSV_COLUMNS)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(path + "/part-*.csv")))
    assert text.startswith(",".join(CSV_COLUMNS))


def test_large_exports_are_cut_into_files_in_order(spark, monkeypatch):
    monkeypatch.setattr(exports, "CSV_ROWS_PER_FILE", 10)
    df = _report_rows(spark, [_row(i, "N", "line\nbreak", None) for i in range(100)])
    path = tempfile.mkdtemp(prefix="csv-test-") + "/out"
    exports.write_csv(df, path)
    parts = [exports.read_csv(spark, str(p)).select("camera_id").collect() for p in sorted(Path(path).glob("part-*.csv"))]
    assert max(map(len, parts)) <= 10
    assert sum(parts, []) == df.orderBy(F.desc("incident_id")).select("camera_id").collect()


def test_csv_header_written_without_rows(spark):
    path = tempfile.mkdtemp(prefix="csv-test-") + "/empty"
    exports.write_csv(_report_rows(spark, []), path)
    text = "".join(open(p).read() for p in __import__("glob").glob(path + "/part-*.csv"))
    assert text.strip() == ",".join(CSV_COLUMNS)


def test_print_table_text(spark):
    df = _report_rows(spark, [_row(1, None, "CAM", decimal.Decimal("1500.00"), 1440, dt.datetime(2024, 1, 2, 3, 4, 59)),
                              _row(2, "N", None, None)])
    got = {r["camera_name"]: r for r in exports.print_table(df).collect()}
    assert got["CAM"]["offline_time"] == "2024-01-02 03:04"
    assert got["CAM"]["penalty_amount"] == "1500.00" and got["CAM"]["nvr_alias"] == ""
    assert got[""]["offline_minutes"] == "0" and got[""]["penalty_amount"] == "0.00"


def test_store_replaces_window_and_keeps_windows_apart(spark):
    store = tempfile.mkdtemp(prefix="store-test-")
    a = (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))
    b = (dt.datetime(2024, 3, 15), dt.datetime(2024, 4, 15))
    write_report(_report_rows(spark, [_row(1, "N", "C", decimal.Decimal("500.00"))]), store, *a)
    write_report(_report_rows(spark, [_row(2, "N", "D", decimal.Decimal("0.00"))] * 2), store, *b)
    assert scan_report(spark, store, *a).count() == 1
    assert scan_report(spark, store, *b).count() == 2
    write_report(_report_rows(spark, []), store, *a)
    assert scan_report(spark, store, *a).count() == 0
    assert scan_report(spark, store, dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)).count() == 0


def test_stale_reasons_and_the_24_hour_edge(spark):
    store = tempfile.mkdtemp(prefix="store-test-")
    clock = dt.datetime(2024, 7, 15, 12)
    log = spark.createDataFrame([
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), clock - dt.timedelta(hours=24), 1, decimal.Decimal(0), 5, 1),
        (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), clock - dt.timedelta(hours=24, seconds=1), 1,
         decimal.Decimal(0), 5, 1),
        (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), clock, 1, decimal.Decimal(0), 5, 1),
        (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), clock, 1, decimal.Decimal(0), 4, 2),
    ], read_build_log(spark, store).schema)
    log.write.parquet(build_log_dir(store))
    changes = spark.createDataFrame([(5, 1, 1, clock)], "seq long, incident_id long, waiver_id long, requested_at timestamp_ntz")
    wins = [(dt.datetime(2024, m, 1), dt.datetime(2024, m + 1, 1)) for m in (1, 2, 3, 4)]
    got = {r.start_time.month: r.reason for r in stale_windows(read_build_log(spark, store), changes, wins, clock).collect()}
    assert got == {2: "expired", 3: "waived", 4: "missing"}


def test_waiver_merge_is_incremental_and_order_free(spark, sf_dir):
    from outage_ledger.operators.waivers import apply_waivers
    from outage_ledger.plans.incident_store import applied_waiver_seq, merge_waivers
    from outage_ledger.sources.tables import Tables

    t = Tables(spark, sf_dir)
    store = tempfile.mkdtemp(prefix="merge-test-")
    top = t.waiver_changes.agg(F.max("seq")).first()[0]
    # Requests arrive in two parts, the lower seqs last.
    late = t.waiver_changes.where(F.col("seq") <= top // 2)
    early = t.waiver_changes.where(F.col("seq") > top // 2)
    merge_waivers(t.with_waiver_changes(early), store)
    merged, seq = merge_waivers(t.with_waiver_changes(early.unionByName(late)), store)
    want = apply_waivers(t.incidents, t.waiver_changes)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
    assert seq == top == applied_waiver_seq(spark, store)
    again, _ = merge_waivers(t, store)
    assert again.exceptAll(want).count() == 0


def test_incidents_that_arrive_between_merges_are_kept(spark, sf_dir):
    from outage_ledger.operators.waivers import apply_waivers
    from outage_ledger.plans.incident_store import merge_waivers
    from outage_ledger.sources.tables import Tables

    t = Tables(spark, sf_dir)
    store = tempfile.mkdtemp(prefix="merge-test-")
    early = t.with_incidents(t.incidents.where("incident_id % 3 = 0"))
    merged, _ = merge_waivers(early, store)
    assert merged.count() == early.incidents.count()
    # No new request, but twice as many incidents again.
    merged, _ = merge_waivers(t, store)
    want = apply_waivers(t.incidents, t.waiver_changes)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
    written = sorted(Path(store, "incidents").rglob("*.parquet"))
    merge_waivers(t, store)
    assert sorted(Path(store, "incidents").rglob("*.parquet")) == written


def test_windows_built_without_the_latest_waivers_are_stale(spark, sf_dir):
    from outage_ledger.plans.store import build_windows
    from outage_ledger.plans.waiver_jobs import waive_and_refresh_window
    from outage_ledger.sources.tables import Tables

    t = Tables(spark, sf_dir)
    store = tempfile.mkdtemp(prefix="stale-test-")
    clock = dt.datetime(2024, 4, 15)
    windows = [(dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)), (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))]
    build_windows(t, store, windows, clock)
    waive_and_refresh_window(t, store)
    stale = stale_windows(read_build_log(spark, store), t.waiver_changes, windows, clock).collect()
    assert [(r.start_time, r.reason) for r in stale] == [(windows[0][0], "waived")]
