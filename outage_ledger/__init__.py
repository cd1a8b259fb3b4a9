"""Outage and service-level penalty analytics on Spark.

The library turns a camera fleet's incident log and its site, recorder and
contract tables into outage episodes, priced downtime, waivers, dashboard
figures, paged reports, exports and audit tables.  Every job is a DataFrame
plan: Spark plans the shuffles, pushes filters into the scans and runs the
work on the executors.
"""

from outage_ledger.config import Tariff, ReportWindow

__all__ = ["Tariff", "ReportWindow"]
