"""Properties of pricing, waivers, paging and totals."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from outage_ledger.config import ReportWindow, Tariff
from outage_ledger.functions.money import penalty_amount
from outage_ledger.operators import waivers
from outage_ledger.operators.paging import report_order, take_page
from outage_ledger.operators.report import penalty_report
from outage_ledger.plans import reports
from outage_ledger.sources.tables import Tables


def _price(m: int, tariff: Tariff) -> float:
    if m < tariff.threshold_minutes:
        return 0.0
    return -(-m // tariff.unit_minutes) * tariff.rate


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=200_000), min_size=1, max_size=40),
       st.sampled_from([Tariff(), Tariff(720, 1440, 500.0), Tariff(60, 60, 25.0)]))
def test_price_matches_rule_and_never_falls(spark, minutes, tariff):
    df = spark.createDataFrame([(m,) for m in sorted(minutes)], "m int")
    got = [float(r[0]) for r in df.select(penalty_amount(F.col("m"), tariff)).collect()]
    assert got == [_price(m, tariff) for m in sorted(minutes)]
    assert got == sorted(got)


def test_waivers_are_idempotent_and_never_raise_totals(spark, sf_dir):
    t = Tables(spark, sf_dir)
    once = waivers.apply_waivers(t.incidents, t.waiver_changes)
    twice = waivers.apply_waivers(once, t.waiver_changes)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    before = penalty_report(t).agg(F.sum("penalty_amount")).first()[0]
    after = penalty_report(t.with_incidents(once)).agg(F.sum("penalty_amount")).first()[0]
    assert after <= before


def test_pages_concatenate_to_the_sorted_report(spark, sf_dir):
    t = Tables(spark, sf_dir)
    window = ReportWindow()
    full = penalty_report(t, window)
    order = report_order("penalty_amount", "asc")
    n = full.count()
    pages = [take_page(full, order, skip, 4000) for skip in range(0, n, 4000)]
    rows = [tuple(r) for p in pages for r in p.orderBy("position").drop("position").collect()]
    assert len(rows) == n
    assert sorted(rows, key=str) == sorted((tuple(r) for r in full.collect()), key=str)
    keys = [r[19] for r in rows]
    assert keys == sorted(keys)


def test_dashboard_total_equals_report_sum(spark, sf_dir):
    t = Tables(spark, sf_dir)
    total = reports.dashboard_figures(t).first()["total_penalty"]
    report_sum = penalty_report(t, ReportWindow(dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1),
                                                dt.datetime(2024, 4, 15))).agg(F.sum("penalty_amount")).first()[0]
    assert total == report_sum


def test_narrower_zone_list_never_raises_total(spark, sf_dir):
    from outage_ledger.operators.filters import GeoFilter

    t = Tables(spark, sf_dir)
    wide = reports.dashboard_figures(t, GeoFilter(zone_ids=[1, 2, 3, 4, 5])).first()["total_penalty"]
    narrow = reports.dashboard_figures(t, GeoFilter(zone_ids=[1, 2])).first()["total_penalty"]
    none = reports.dashboard_figures(t, GeoFilter(zone_ids=[999])).first()["total_penalty"]
    assert narrow <= wide and float(none) == 0.0


def test_report_ignores_input_order_and_partitioning(spark, sf_dir):
    t = Tables(spark, sf_dir)
    base = sorted((tuple(r) for r in penalty_report(t).collect()), key=str)
    shuffled = t.with_incidents(t.incidents.repartition(13).orderBy(F.rand(seed=3)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted((tuple(r) for r in penalty_report(shuffled).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert other == base
