"""Penalty-report jobs with the contracted defaults: window [2024-03-01,
2024-04-01) priced at clock 2024-04-15 under the contracted tariff."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_ledger.config import CONTRACTED_TARIFF, DEFAULT_WINDOW, ReportWindow, Tariff
from outage_ledger.functions.money import MONEY, money_sum, penalty_amount
from outage_ledger.functions.timecalc import ntz, relative_window
from outage_ledger.operators import kpis
from outage_ledger.operators.filters import NO_FILTER, GeoFilter
from outage_ledger.operators.outages import message_flags as flag_messages
from outage_ledger.operators.paging import page_bounds, report_order, take_page, with_count
from outage_ledger.operators.report import fanout_factors, first_report_rows, penalty_inputs, penalty_report
from outage_ledger.operators.skew import fixed_size
from outage_ledger.operators.topology import code_names
from outage_ledger.operators import topology
from outage_ledger.plans.incident_store import kept_tables, merge_waivers, synced_tables
from outage_ledger.plans.store import build_windows, latest_builds, read_build_log, scan_report, stale_windows
from outage_ledger.schemas import REPORT_COLUMNS
from outage_ledger.session import dataset_store
from outage_ledger.sources.tables import Tables

DASHBOARD_CLOCK = dt.datetime(2024, 4, 15)
RELATIVE_CLOCK = dt.datetime(2024, 4, 15, 10, 30)
TARIFFS = (
    Tariff(1440, 1440, 500.0), Tariff(720, 1440, 500.0), Tariff(1440, 720, 250.0), Tariff(60, 60, 25.0),
)


def _contracted(t: Tables) -> DataFrame:
    return topology.contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units, t.code_lists)


def contracted_cameras(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cameras whose picked site link's building holds the alarm contract, with names."""
    return _contracted(Tables(spark, source_dir))


def camera_recorders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every camera with each of its recorder channels, or one row without a recorder."""
    t = Tables(spark, source_dir)
    return topology.camera_recorders(t.cameras, t.nvr_channels, t.nvrs)


def message_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disconnect and connect flags of every alarm message."""
    return flag_messages(Tables(spark, source_dir).incidents)


def camera_outages(spark: SparkSession, source_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row per contracted camera with its last outage in the window and its price."""
    return penalty_inputs(Tables(spark, source_dir), window).outages


def build_report(t: Tables, store: str, window: ReportWindow = DEFAULT_WINDOW,
                 tariff: Tariff = CONTRACTED_TARIFF, waiver_seq: int | None = None) -> DataFrame:
    """Build, store and log one window; returns the stored rows."""
    build_windows(t, store, [(window.start, window.end)], window.as_of, waiver_seq=waiver_seq, tariff=tariff)
    return scan_report(t.spark, store, window.start, window.end)


def penalty_report_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the default window's report; returns the stored rows.

    It is built from the incidents as they are, so the build log records no
    applied waiver request."""
    t = Tables(spark, source_dir)
    return build_report(t, dataset_store(spark, source_dir), DEFAULT_WINDOW)


def report_fanout_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per contracted camera, the rows and penalty the channel and incident fan-out produce."""
    return fanout_factors(Tables(spark, source_dir)).select(
        "camera_id", F.col("channels").cast("long"), F.col("matching_incidents").cast("long"),
        F.col("waived_matching").cast("long"), "report_rows", "camera_penalty", "report_penalty")


def dashboard_figures(t: Tables, geo: GeoFilter = NO_FILTER, lo=None, hi=None, as_of=DASHBOARD_CLOCK) -> DataFrame:
    return kpis.dashboard(t, geo, lo, hi, as_of)


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six dashboard figures without filters at the default clock, from the kept incident log and its counts."""
    return dashboard_figures(synced_tables(Tables(spark, source_dir), dataset_store(spark, source_dir)))


def relative_figures(t: Tables, as_of=RELATIVE_CLOCK, timelines=("24h", "7d", "30d")) -> DataFrame:
    """Dashboard figures for several timelines at once: incident counts for
    all bounds in one scan, and every timeline's window priced in one pass."""
    from outage_ledger.functions.timecalc import ntz
    from outage_ledger.operators.report import window_factors

    bounds = [(tl, *relative_window(as_of, tl)) for tl in timelines]
    counts = t.incidents.agg(*[
        F.count_if((F.col("status_id") == s) & (F.col("event_time") >= ntz(lo)) & (F.col("event_time") <= ntz(hi)))
        .alias(f"{name}_{tl}")
        for tl, lo, hi in bounds for s, name in ((1, "open"), (2, "closed"))])
    pen = window_factors(t, [(lo, hi) for _, lo, hi in bounds], as_of).groupBy("window_start", "window_end").agg(
        money_sum(F.col("report_penalty")).alias("total_penalty"))
    labels = t.spark.createDataFrame([(tl, lo, hi) for tl, lo, hi in bounds],
                                     "timeline string, window_start timestamp_ntz, window_end timestamp_ntz")
    per = labels.join(pen, ["window_start", "window_end"], "left")
    dims = kpis.dimension_counts(t.code_lists, t.streets, t.units)
    pick = lambda kind: F.coalesce(*[F.when(F.col("timeline") == tl, F.col(f"{kind}_{tl}")) for tl, _, _ in bounds])
    return per.crossJoin(fixed_size(dims)).crossJoin(fixed_size(counts)).select(
        "timeline", F.col("total_zones").cast("long"), F.col("total_streets").cast("long"),
        F.col("total_units").cast("long"), pick("open").cast("long").alias("total_open_incidents"),
        pick("closed").cast("long").alias("total_closed_incidents"),
        F.coalesce(F.col("total_penalty"), F.lit(0)).cast(MONEY).alias("total_penalty"))


def relative_window_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard figures for the last day, week and calendar month before the clock."""
    return relative_figures(Tables(spark, source_dir))


def report_page(t: Tables, window: ReportWindow = DEFAULT_WINDOW, geo: GeoFilter = NO_FILTER,
                sort_key: str = "incident_id", direction: str = "desc", skip: int = 0, limit: int = 10000) -> DataFrame:
    """One sorted page of the filtered report with the count of matching rows.

    The page is a top-k over cameras and their incidents, and only its own rows
    are repeated by recorder (unless recorders are what it is sorted by); the
    count comes from per-camera fan-out factors, so the full report is never
    built or counted row by row."""
    inputs = penalty_inputs(t, window)
    if sort_key == "nvr_alias":
        report = penalty_report(t, window, inputs=inputs).where(geo.predicate())
    else:
        order = report_order(sort_key, direction, ("incident_id", "camera_id"))
        report = first_report_rows(t, inputs.cameras.where(geo.predicate()), order, max(skip, 0) + limit)
    page = take_page(report, report_order(sort_key, direction), skip, limit)
    total = fanout_factors(t, window, inputs=inputs).where(geo.predicate()).agg(
        F.coalesce(F.sum("report_rows"), F.lit(0)).cast("long").alias("total_rows"))
    return page.crossJoin(fixed_size(total)).select(*REPORT_COLUMNS, "position", "total_rows")


def detailed_report_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """First page (10,000 rows) of the default window's report, newest incident first."""
    return report_page(Tables(spark, source_dir))


@dataclass(frozen=True)
class PageRequest:
    """A page of the report of ``[start, end)``, asked for at ``at``."""

    start: dt.datetime
    end: dt.datetime
    at: dt.datetime
    geo: GeoFilter = NO_FILTER
    sort_key: str = "incident_id"
    direction: str = "desc"
    skip: int = 0
    limit: int = 10000


PAGE_REQUESTS = tuple(
    PageRequest(dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1), at)
    for at in (dt.datetime(2024, 4, 20, 8), dt.datetime(2024, 4, 20, 20), dt.datetime(2024, 4, 22, 8)))


def stored_page(t: Tables, store: str, request: PageRequest, log_store: str | None = None) -> DataFrame:
    """Answer one request from the report of exactly its window in ``store``.

    A report that is missing, a day old at the request's time or older than
    the latest waiver request is first rebuilt from the merged incident log,
    stored and logged; ``log_store`` keeps that log elsewhere.  The page has ``built_at``, ``position`` and
    ``total_rows`` besides the report's columns.
    """
    window = [(request.start, request.end)]
    if not stale_windows(read_build_log(t.spark, store), t.waiver_changes, window, request.at).isEmpty():
        _, seq = merge_waivers(t, log_store or store)
        build_windows(kept_tables(t, log_store or store), store, window, request.at, waiver_seq=seq)
    built = latest_builds(read_build_log(t.spark, store)).where(
        (F.col("start_time") == ntz(request.start)) & (F.col("end_time") == ntz(request.end))).select("build.built_at")
    rows = scan_report(t.spark, store, request.start, request.end).where(request.geo.predicate())
    page = take_page(rows, report_order(request.sort_key, request.direction), request.skip, request.limit)
    return with_count(page, rows, "total_rows").crossJoin(fixed_size(built)).select(
        "position", "total_rows", "built_at", *REPORT_COLUMNS)


def answer_requests(t: Tables, store: str, requests: Sequence[PageRequest], log_store: str | None = None) -> DataFrame:
    """Answer requests in order; each page is tagged with its ``request`` number.

    A page is written before the next request is looked at, which may rebuild
    the report that the page was taken from.
    """
    session = f"{store}/pages/{uuid.uuid4().hex}"
    for number, request in enumerate(requests, 1):
        page = stored_page(t, store, request, log_store).select(F.lit(number).cast("int").alias("request"), "*")
        page.write.parquet(f"{session}/{number}")
    return t.spark.read.schema(page.schema).parquet(*[f"{session}/{n}" for n in range(1, len(requests) + 1)])


def stored_report_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """April's report asked for three times over two days, with no report stored before: built, answered as stored, and rebuilt."""
    log_store = dataset_store(spark, source_dir)
    return answer_requests(Tables(spark, source_dir), f"{log_store}/sessions/{uuid.uuid4().hex}", PAGE_REQUESTS, log_store)


def report_page_figures(t: Tables, window: ReportWindow = DEFAULT_WINDOW, geo: GeoFilter = NO_FILTER,
                        page: int = 1, size: int = 100) -> DataFrame:
    total = fanout_factors(t, window).where(geo.predicate()).agg(
        F.coalesce(F.sum("report_rows"), F.lit(0)).cast("long").alias("n"))
    return total.select(*page_bounds(F.col("n"), page, size))


def report_page_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paging figures for the first 100-row page of the default window's report."""
    return report_page_figures(Tables(spark, source_dir))


def zone_totals(t: Tables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Report rows, cameras and penalty per listed zone, plus a null-zone row
    for rows whose zone is null or unlisted; from per-camera factors."""
    zones = code_names(t.code_lists, "zone", "zone_id", "zone_name")
    f = fanout_factors(t, window).join(zones.select("zone_id", F.lit(True).alias("_listed")), "zone_id", "left")
    f = f.withColumn("_zone", F.when(F.col("_listed"), F.col("zone_id")))
    per = f.groupBy("_zone").agg(
        F.sum("report_rows").alias("report_rows"), F.countDistinct("camera_id").alias("cameras"),
        money_sum(F.col("report_penalty")).alias("total_penalty"))
    listed = zones.join(per.withColumnRenamed("_zone", "zone_id"), "zone_id", "left")
    unlisted = per.where(F.col("_zone").isNull()).select(
        F.lit(None).cast("long").alias("zone_id"), F.lit(None).cast("string").alias("zone_name"),
        "report_rows", "cameras", "total_penalty")
    return listed.select("zone_id", "zone_name", "report_rows", "cameras", "total_penalty").unionByName(unlisted).select(
        "zone_id", "zone_name",
        F.coalesce(F.col("report_rows"), F.lit(0)).cast("long").alias("report_rows"),
        F.coalesce(F.col("cameras"), F.lit(0)).cast("long").alias("cameras"),
        F.coalesce(F.col("total_penalty"), F.lit(0)).cast(MONEY).alias("total_penalty"))


def penalty_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report totals per zone for the default window."""
    return zone_totals(Tables(spark, source_dir))


def recorder_totals(t: Tables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Report rows, cameras, penalised cameras and penalty per recorder, from
    per-camera fan-out factors and per-(camera, recorder) channel counts; the
    fanned-out rows are never built.  Channels without a known recorder, and
    cameras without channels, form the null-recorder group."""
    from outage_ledger.operators.topology import recorder_rows

    per_rec = recorder_rows(t.nvr_channels, t.nvrs).groupBy("camera_id", "nvr_id").agg(
        F.count(F.lit(1)).alias("_ch"), F.first("nvr_alias", ignorenulls=True).alias("nvr_alias"))
    f = fanout_factors(t, window).select("camera_id", "matching_incidents", "waived_matching", "camera_penalty")
    unwaived = F.when(F.col("matching_incidents") == 0, F.lit(1)).otherwise(
        F.col("matching_incidents") - F.col("waived_matching"))
    j = f.join(per_rec, "camera_id", "left").withColumn("_ch", F.coalesce(F.col("_ch"), F.lit(1)))
    return j.groupBy("nvr_id").agg(
        F.first("nvr_alias", ignorenulls=True).alias("nvr_alias"),
        F.sum(F.col("_ch") * F.greatest(F.col("matching_incidents"), F.lit(1))).cast("long").alias("report_rows"),
        F.countDistinct("camera_id").alias("cameras"),
        F.countDistinct(F.when((F.col("camera_penalty") > 0) & (unwaived > 0), F.col("camera_id"))).alias(
            "cameras_penalized"),
        money_sum(F.col("camera_penalty") * F.col("_ch") * unwaived).alias("total_penalty"),
    )


def penalty_by_recorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report totals per network video recorder for the default window."""
    return recorder_totals(Tables(spark, source_dir))


def once_versus_report(t: Tables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    f = fanout_factors(t, window)
    return f.agg(
        F.count(F.lit(1)).alias("cameras_in_report"),
        F.count("offline_time").alias("cameras_with_outage"),
        F.count_if(F.col("camera_penalty") > 0).alias("cameras_penalized"),
        money_sum(F.col("camera_penalty")).alias("penalty_once"),
        money_sum(F.col("report_penalty")).alias("penalty_report"),
    )


def penalty_per_camera_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fanned-out report total against charging each camera once."""
    return once_versus_report(Tables(spark, source_dir))


def zone_grid(t: Tables, lo=None, hi=None, as_of=DASHBOARD_CLOCK) -> DataFrame:
    """Dashboard counts and penalty for every zone at once, as if that zone
    alone were selected: one grouped pass each instead of one query per zone."""
    from outage_ledger.functions.timecalc import resolve_window
    from outage_ledger.operators.filters import closed_range

    zones = code_names(t.code_lists, "zone", "zone_id", "zone_name")
    counts = t.incidents.where(closed_range("event_time", lo, hi) & F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
        F.count_if(F.col("status_id") == 1).alias("open_incidents"),
        F.count_if(F.col("status_id") == 2).alias("closed_incidents"))
    start, end = resolve_window(lo, hi, as_of)
    pen = fanout_factors(t, ReportWindow(start, end, as_of)).where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
        money_sum(F.col("report_penalty")).alias("total_penalty"))
    return zones.join(counts, "zone_id", "left").join(pen, "zone_id", "left").select(
        "zone_id", "zone_name",
        F.coalesce(F.col("open_incidents"), F.lit(0)).cast("long").alias("open_incidents"),
        F.coalesce(F.col("closed_incidents"), F.lit(0)).cast("long").alias("closed_incidents"),
        F.coalesce(F.col("total_penalty"), F.lit(0)).cast(MONEY).alias("total_penalty"))


def zone_dashboard_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-zone dashboard figures without bounds at the default clock."""
    return zone_grid(Tables(spark, source_dir))


def penalty_ranking(t: Tables, window: ReportWindow = DEFAULT_WINDOW, k: int = 100) -> DataFrame:
    """Top ``k`` contracted cameras by outage penalty (a top-k report)."""
    inputs = penalty_inputs(t, window)
    cams = inputs.cameras.where(F.col("penalty_amount") > 0)
    order = [F.col("penalty_amount").desc(), F.col("offline_minutes").desc_nulls_last(), F.col("camera_id").asc()]
    page = take_page(cams, order, 0, k, position="rank")
    return page.select(F.col("rank").cast("int"), "camera_id", "camera_name", "offline_time", "offline_minutes",
                       "penalty_amount")


def camera_penalty_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 contracted cameras with the largest penalty in the default window."""
    return penalty_ranking(Tables(spark, source_dir))


def tariff_totals(t: Tables, window: ReportWindow = DEFAULT_WINDOW, tariffs=TARIFFS) -> DataFrame:
    """Totals of one window's outages priced under several tariffs, once per
    camera and over the fanned-out report (waived rows cost nothing): one
    aggregate with a pair of sums per tariff, then one row per tariff."""
    f = fanout_factors(t, window)
    ch = F.greatest(F.col("channels"), F.lit(1))
    unwaived = F.when(F.col("matching_incidents") == 0, F.lit(1)).otherwise(
        F.col("matching_incidents") - F.col("waived_matching"))
    sums = []
    for i, tr in enumerate(tariffs):
        price = penalty_amount(F.col("offline_minutes"), tr)
        sums += [money_sum(price).alias(f"once_{i}"), money_sum(price * ch * unwaived).alias(f"report_{i}")]
    rows = F.array(*[
        F.struct(F.lit(tr.threshold_minutes).cast("int").alias("threshold_minutes"),
                 F.lit(tr.unit_minutes).cast("int").alias("unit_minutes"),
                 F.lit(tr.rate).cast(MONEY).alias("rate"),
                 F.col(f"once_{i}").alias("penalty_once"), F.col(f"report_{i}").alias("penalty_report"))
        for i, tr in enumerate(tariffs)])
    return f.agg(*sums).select(F.explode(rows).alias("r")).select("r.*")


def tariff_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default window priced under the contracted and three other tariffs."""
    return tariff_totals(Tables(spark, source_dir))


def cameras_without_recorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracted cameras with no usable recorder channel."""
    t = Tables(spark, source_dir)
    return topology.cameras_without_recorder(_contracted(t), t.nvr_channels, t.nvrs)


def contract_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each camera outside the report is excluded."""
    t = Tables(spark, source_dir)
    return topology.contract_exclusions(t.cameras, t.geo_links, t.buildings)


def zone_mismatch_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents of contracted cameras recorded in another zone than the camera's link."""
    t = Tables(spark, source_dir)
    return topology.zone_mismatch_incidents(t.incidents, _contracted(t))
