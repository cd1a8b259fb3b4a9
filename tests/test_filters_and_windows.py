"""Filter lists, id-list text and window resolution."""

import datetime as dt

from outage_ledger.functions.timecalc import previous_month_window, relative_window, resolve_window
from outage_ledger.operators.filters import GeoFilter, filter_by_id_lists, incident_filter
from outage_ledger.schemas import SOURCE_SCHEMAS


def _incidents(spark):
    # Made-up incidents: (id, zone, street, unit, status, time)
    rows = [(1, 1, 10, 100, 1, "2024-01-01 00:00:00"), (2, 2, 20, 200, 2, "2024-01-02 00:00:00"),
            (3, None, 10, 100, 1, "2024-01-03 00:00:00"), (4, 3, None, None, None, None),
            (5, 1, 20, 200, 3, "2024-01-31 23:59:59")]
    return spark.createDataFrame(
        [(i, 7, dt.datetime.fromisoformat(t) if t else None, "m", None, 1, s, z, st, u, None)
         for i, z, st, u, s, t in rows], SOURCE_SCHEMAS["incidents"])


def _ids(df):
    return sorted(r.incident_id for r in df.select("incident_id").collect())


def test_empty_and_null_lists_do_not_filter(spark):
    inc = _incidents(spark)
    assert _ids(inc.where(GeoFilter([], None, []).predicate())) == [1, 2, 3, 4, 5]
    assert _ids(inc.where(GeoFilter([1, 3]).predicate())) == [1, 4, 5]
    assert _ids(inc.where(GeoFilter([999]).predicate())) == []
    assert _ids(inc.where(GeoFilter(street_ids=[10], unit_ids=[100]).predicate())) == [1, 3]


def test_time_bounds_are_inclusive_and_optional(spark):
    inc = _incidents(spark)
    assert _ids(inc.where(incident_filter(hi=dt.datetime(2024, 1, 2)))) == [1, 2]
    assert _ids(inc.where(incident_filter(lo=dt.datetime(2024, 1, 2), hi=dt.datetime(2024, 1, 3)))) == [2, 3]
    assert _ids(inc.where(incident_filter())) == [1, 2, 3, 4, 5]
    assert _ids(inc.where(incident_filter(status=1))) == [1, 3]


def test_id_list_text_and_arrays_agree(spark):
    inc = _incidents(spark)
    by_text = filter_by_id_lists(inc, zones=" 1, 3,1 ", streets=None, units="")
    by_array = filter_by_id_lists(inc, zones=[1, 3, 1])
    assert _ids(by_text) == _ids(by_array) == [1, 4, 5]
    assert _ids(filter_by_id_lists(inc, streets="20", units="200")) == [2, 5]
    assert _ids(filter_by_id_lists(inc, zones="42")) == []


def test_window_resolution():
    clock = dt.datetime(2024, 4, 15, 10, 30)
    assert resolve_window(dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), clock) == (
        dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))
    assert resolve_window(dt.datetime(2024, 1, 1), None, clock) == (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))
    assert previous_month_window(dt.datetime(2024, 1, 9)) == (dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1))
    assert relative_window(clock, "24h") == (dt.datetime(2024, 4, 14), dt.datetime(2024, 4, 15))
    assert relative_window(clock, "7d") == (dt.datetime(2024, 4, 8), dt.datetime(2024, 4, 15))
    assert relative_window(clock, "30d") == (dt.datetime(2024, 3, 15), dt.datetime(2024, 4, 15))
    assert relative_window(dt.datetime(2024, 3, 31), "30d") == (dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 31))
