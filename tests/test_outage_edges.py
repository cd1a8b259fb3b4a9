"""Outage pricing on hand-built alarm sequences (made-up rows for the test)."""

import datetime as dt

import pytest

from outage_ledger.config import ReportWindow
from outage_ledger.operators.outages import camera_outages
from outage_ledger.schemas import SOURCE_SCHEMAS

D, C = "Channel disconnect", "Channel connected"
W = dict(start=dt.datetime(2024, 1, 1), end=dt.datetime(2024, 2, 1))
LATE_CLOCK = dt.datetime(2024, 1, 12, 12)

# (case, events as (message, time), clock, expected minutes, expected penalty)
CASES = [
    ("no events", [], None, None, 0),
    ("connect only", [(C, "2024-01-10 00:00:00")], None, None, 0),
    ("just under a day", [(D, "2024-01-10 00:00:00"), (C, "2024-01-10 23:59:00")], None, 1439, 0),
    ("exactly a day", [(D, "2024-01-10 00:00:00"), (C, "2024-01-11 00:00:00")], None, 1440, 500),
    ("just over a day", [(D, "2024-01-10 00:00:00"), (C, "2024-01-11 00:01:00")], None, 1441, 1000),
    ("boundaries not elapsed", [(D, "2024-01-10 00:00:59"), (C, "2024-01-11 00:00:00")], None, 1440, 500),
    ("only the last outage", [(D, "2024-01-02 00:00:00"), (C, "2024-01-09 00:00:00"), (D, "2024-01-20 00:00:00"),
                              (C, "2024-01-20 00:05:00")], None, 5, 0),
    ("repeated disconnect", [(D, "2024-01-02 00:00:00"), (D, "2024-01-05 00:00:00"), (C, "2024-01-05 01:00:00")],
     None, 60, 0),
    ("first reconnect wins", [(D, "2024-01-10 00:00:00"), (C, "2024-01-10 02:00:00"), (C, "2024-01-15 00:00:00")],
     None, 120, 0),
    ("connect at the same instant", [(D, "2024-01-30 00:00:00"), (C, "2024-01-30 00:00:00")], None, 2880, 1000),
    ("reconnect after the window", [(D, "2024-01-31 00:00:00"), (C, "2024-02-03 00:00:00")], None, 1440, 500),
    ("open outage, window running", [(D, "2024-01-10 00:00:00")], LATE_CLOCK, 3600, 1500),
    ("disconnect later than the clock", [(D, "2024-01-20 00:00:00")], LATE_CLOCK, 0, 0),
    ("disconnect at the window start", [(D, "2024-01-01 00:00:00")], None, 44640, 15500),
    ("disconnect at the window end", [(D, "2024-02-01 00:00:00")], None, None, 0),
    ("outage begun before the window", [(D, "2023-12-31 00:00:00"), (C, "2024-01-20 00:00:00")], None, None, 0),
    ("lower case and suffix", [("channel DISCONNECT ch-04", "2024-01-10 00:00:00"),
                               ("CHANNEL CONNECTED ", "2024-01-11 00:00:00")], None, 1440, 500),
    ("similar texts are not outages", [("Channel disconnected", "2024-01-10 00:00:00"),
                                       ("Channel connect", "2024-01-11 00:00:00"),
                                       ("Channel re-connected", "2024-01-12 00:00:00")], None, 31680, 11000),
]


def _incidents(spark, case_index, events):
    rows = [(case_index * 100 + i, case_index, dt.datetime.fromisoformat(t), m, None, 1, 1, 1, 1, 1, None)
            for i, (m, t) in enumerate(events)]
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["incidents"])


@pytest.mark.parametrize("index", range(len(CASES)))
def test_outage_case(spark, index):
    name, events, clock, minutes, penalty = CASES[index]
    window = ReportWindow(as_of=clock or dt.datetime(2024, 2, 15), **W)
    cams = spark.createDataFrame([(index,)], "camera_id long")
    row = camera_outages(_incidents(spark, index, events), cams, window).collect()
    assert len(row) == 1, name
    assert row[0]["offline_minutes"] == minutes, name
    assert float(row[0]["penalty_amount"]) == penalty, name


def test_time_zone_does_not_matter(spark):
    events = [(D, "2024-03-10 01:59:30"), (C, "2024-03-11 02:30:00")]
    window = ReportWindow(dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 15))
    cams = spark.createDataFrame([(0,)], "camera_id long")
    out = {}
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        out[tz] = camera_outages(_incidents(spark, 0, events), cams, window).collect()[0]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out["UTC"] == out["America/New_York"]
    assert out["UTC"]["offline_minutes"] == 1471
