"""Stored-report jobs: refresh, backfill, trends across months, row checks and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_ledger.config import DEFAULT_WINDOW, ReportWindow
from outage_ledger.functions.money import money_sum
from outage_ledger.functions.timecalc import month_starts
from outage_ledger.operators import exports, quality
from outage_ledger.operators.filters import NO_FILTER, GeoFilter
from outage_ledger.operators.outages import monthly_camera_outages
from outage_ledger.operators.report import penalty_report
from outage_ledger.operators.topology import contracted_cameras
from outage_ledger.plans.incident_store import kept_tables, merge_waivers
from outage_ledger.plans.store import backfill_months, build_windows, log_month_span, month_windows, read_windows
from outage_ledger.session import dataset_store
from outage_ledger.sources.tables import Tables

REFRESH_CLOCK = dt.datetime(2024, 7, 15)
FIRST_MONTH = dt.datetime(2024, 1, 1)
LAST_MONTH = dt.datetime(2024, 6, 1)


def refresh(t: Tables, store: str, windows=None, as_of=REFRESH_CLOCK) -> DataFrame:
    """Apply pending waiver requests, rebuild every window (stale or not) from
    the merged log and return this run's log rows."""
    wins = windows or month_windows(FIRST_MONTH, LAST_MONTH)
    _, seq = merge_waivers(t, store)
    return build_windows(kept_tables(t, store), store, wins, as_of, waiver_seq=seq)


def penalty_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored reports of January to June 2024 at clock 2024-07-15."""
    return refresh(Tables(spark, source_dir), dataset_store(spark, source_dir))


def monthly_penalty_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the report of every month the log covers; returns all stored rows
    tagged with their window start."""
    t = Tables(spark, source_dir)
    store = dataset_store(spark, source_dir)
    wins = backfill_months(t, store, REFRESH_CLOCK)
    return read_windows(spark, store, wins)


def monthly_factors(t: Tables, months: list[dt.datetime], as_of) -> DataFrame:
    """Per contracted camera and month: outage price and report penalty, in one
    pass over the log (the incident fan-out does not depend on the month)."""
    from outage_ledger.functions.timecalc import next_month
    from outage_ledger.operators.report import window_factors

    return window_factors(t, [(m, next_month(m)) for m in months], as_of)


def trend(t: Tables, as_of=REFRESH_CLOCK) -> DataFrame:
    """Outage and penalty totals of every month of the log, zero where no contracted camera has any."""
    span = log_month_span(t.incidents)
    if span is None:
        return t.spark.createDataFrame([], "window_start timestamp_ntz, cameras_with_outage bigint, "
                                           "cameras_penalized bigint, penalty_once decimal(18,2), penalty_report decimal(18,2)")
    months = month_starts(*span)
    totals = monthly_factors(t, months, as_of).groupBy("window_start").agg(
        F.count("offline_time").alias("cameras_with_outage"),
        F.count_if(F.col("penalty_amount") > 0).alias("cameras_penalized"),
        money_sum(F.col("penalty_amount")).alias("penalty_once"),
        money_sum(F.col("report_penalty")).alias("penalty_report"),
    )
    every = t.spark.createDataFrame([(m,) for m in months], "window_start timestamp_ntz").join(totals, "window_start", "left")
    return every.select("window_start", *[
        F.coalesce(F.col(f.name), F.lit(0)).cast(f.dataType).alias(f.name) for f in totals.schema.fields[1:]])


def penalty_trend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly outage and penalty totals over the whole log at clock 2024-07-15."""
    return trend(Tables(spark, source_dir))


def repeat_offenders(t: Tables, as_of=REFRESH_CLOCK, min_months: int = 3) -> DataFrame:
    months = month_starts(FIRST_MONTH, LAST_MONTH)
    contracted = contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units, t.code_lists)
    outs = monthly_camera_outages(t.incidents, contracted, months, as_of)
    return (
        outs.groupBy("camera_id")
        .agg(
            F.count_if(F.col("penalty_amount") > 0).cast("int").alias("months_penalized"),
            money_sum(F.col("penalty_amount")).alias("total_penalty"),
            F.max("offline_minutes").cast("int").alias("longest_minutes"),
        )
        .where(F.col("months_penalized") >= min_months)
    )


def repeat_offender_cameras(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracted cameras penalised in at least three months of January to June 2024."""
    return repeat_offenders(Tables(spark, source_dir))


def row_violations(t: Tables, store: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Write the violations table beside the report; returns it."""
    from outage_ledger.plans.store import window_dir

    path = window_dir(store, window.start, window.end) + "__violations"
    quality.report_violations(penalty_report(t, window)).write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


def report_row_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations of the default window's report rows."""
    return row_violations(Tables(spark, source_dir), dataset_store(spark, source_dir))


def csv_export(t: Tables, path: str, window: ReportWindow = DEFAULT_WINDOW, geo: GeoFilter = NO_FILTER,
               cap: int | None = None) -> DataFrame:
    exports.write_csv(penalty_report(t, window).where(geo.predicate()), path, cap)
    return exports.read_csv(t.spark, path)


def report_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the default window's report as CSV and read it back."""
    store = dataset_store(spark, source_dir)
    return csv_export(Tables(spark, source_dir), f"{store}/exports/report_csv")


def report_print_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default window's printable nine-column text table."""
    return exports.print_table(penalty_report(Tables(spark, source_dir), DEFAULT_WINDOW))


def report_display_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default window's report rows as display text."""
    return exports.display_table(penalty_report(Tables(spark, source_dir), DEFAULT_WINDOW))
