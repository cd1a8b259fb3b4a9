"""Physical plans: no Python in the report path, filters reach the scans,
and no cartesian products beyond one-row aggregates."""

import re

from outage_ledger.config import ReportWindow
from outage_ledger.operators.outages import window_outages
from outage_ledger.operators.report import penalty_report
from outage_ledger.plans import reports
from outage_ledger.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_runs_without_python(spark, sf_dir):
    plan = _plan(penalty_report(Tables(spark, sf_dir)))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_window_bounds_reach_the_scan(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(window_outages(Tables(spark, sf_dir).incidents, ReportWindow()))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(event_time" in p and "LessThan(event_time" in p for p in pushed)


def test_dashboard_has_no_cartesian_product(spark, sf_dir):
    plan = _plan(reports.dashboard_kpis(spark, sf_dir))
    assert "CartesianProduct" not in plan
