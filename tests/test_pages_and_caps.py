"""Export caps and incident pages."""

from pyspark.sql import functions as F

from outage_ledger.operators import exports
from outage_ledger.operators.filters import GeoFilter
from outage_ledger.operators.incidents import incident_details_page
from outage_ledger.operators.report import penalty_report
from outage_ledger.sources.tables import Tables


def test_export_cap_keeps_the_highest_incident_ids(spark, sf_dir):
    report = penalty_report(Tables(spark, sf_dir))
    capped = exports.export_order(report, cap=25).select("incident_id").collect()
    top = [r[0] for r in report.where(F.col("incident_id").isNotNull()).select("incident_id")
           .orderBy(F.desc("incident_id")).limit(25).collect()]
    assert [r[0] for r in capped] == top
    assert exports.print_table(report, cap=7).count() == 7


def test_incident_pages_concatenate_to_the_filtered_list(spark, sf_dir):
    t = Tables(spark, sf_dir)
    geo = GeoFilter(zone_ids=[1, 2, 3, 4, 5, 6])
    want = [r[0] for r in t.incidents.where(geo.predicate() & (F.col("status_id") == 2))
            .select("incident_id").orderBy(F.desc("incident_id")).collect()]
    got, total = [], None
    for skip in range(0, len(want) + 1000, 1000):
        page = incident_details_page(t.incidents, t.code_lists, t.streets, t.units, geo, status=2,
                                     skip=skip, limit=1000).orderBy("position").collect()
        got += [r.incident_id for r in page]
        if page:
            total = page[0].total_count
            assert [r.position for r in page] == list(range(skip + 1, skip + len(page) + 1))
    assert got == want and total == len(want)
