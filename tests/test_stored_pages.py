"""Report pages answered from the stored report."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from outage_ledger.config import ReportWindow
from outage_ledger.operators.filters import GeoFilter
from outage_ledger.operators.waivers import apply_waivers
from outage_ledger.plans.reports import PAGE_REQUESTS, answer_requests, report_page
from outage_ledger.plans.store import build_log_dir
from outage_ledger.sources.tables import Tables
from tests.compare import assert_same_rows


def test_requests_use_the_stored_report_until_it_is_a_day_old(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    store = str(tmp_path)
    first = PAGE_REQUESTS[0]
    requests = [*PAGE_REQUESTS, replace(first, at=first.at + dt.timedelta(days=2, hours=1), geo=GeoFilter(zone_ids=[3, 4]), sort_key="camera_name", skip=5, limit=20)]
    got = answer_requests(t, store, requests).toPandas()
    builds = [pages.built_at.unique().tolist() for _, pages in got.groupby("request")]
    assert builds == [[first.at], [first.at], [requests[2].at], [requests[2].at]]
    assert spark.read.parquet(build_log_dir(store)).count() == 2

    merged = t.with_incidents(apply_waivers(t.incidents, t.waiver_changes))
    for number, built in ((1, first), (2, first), (3, requests[2]), (4, requests[2])):
        r = requests[number - 1]
        want = report_page(merged, ReportWindow(r.start, r.end, built.at), r.geo, r.sort_key, r.direction, r.skip, r.limit).toPandas()
        assert len(want)
        assert_same_rows(got[got.request == number], want)


def test_a_waiver_request_makes_the_stored_report_stale(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    store, request = str(tmp_path), replace(PAGE_REQUESTS[0], sort_key="penalty_amount", limit=1)
    charged = answer_requests(t, store, [request]).first()
    assert charged.penalty_amount > 0
    row = (10**9, charged.incident_id, 1, None)
    asked = t.with_waiver_changes(t.waiver_changes.unionByName(spark.createDataFrame([row], t.waiver_changes.schema)))
    later = replace(request, at=request.at + dt.timedelta(hours=1), limit=10**6)
    rows = answer_requests(asked, store, [later]).where(F.col("incident_id") == charged.incident_id).collect()
    assert rows and {(r.built_at, r.waiver_id, int(r.penalty_amount)) for r in rows} == {(later.at, 1, 0)}
