"""Stored penalty reports and their build log.

Layout under a store folder:

* ``reports/start=<start>__end=<end>/`` one Parquet folder per exact window,
  replaced in full on every build (an empty build stores an empty typed file);
* ``build_log/`` appended after each successful write: window, build time,
  row count, total and the highest waiver request already merged.

Windows are keyed by exact start and end, so two windows starting in the same
month never answer for each other.
"""

from __future__ import annotations

import datetime as dt
import time
from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from outage_ledger.config import CONTRACTED_TARIFF, STORED_RESULT_LIFETIME, ReportWindow, Tariff
from outage_ledger.functions.money import money_sum
from outage_ledger.functions.timecalc import month_starts, next_month, ntz, stamp_text, to_datetime
from outage_ledger.operators.report import penalty_report
from outage_ledger.schemas import BUILD_LOG_SCHEMA, REPORT_SCHEMA
from outage_ledger.sources.tables import Tables


def _stamp(t: dt.datetime) -> str:
    return to_datetime(t).strftime("%Y%m%dT%H%M%S%f")


def window_key(start, end) -> str:
    return f"{_stamp(start)}__{_stamp(end)}"


def reports_dir(store: str) -> str:
    return f"{store}/reports"


def window_dir(store: str, start, end) -> str:
    """Folder of one exact window's stored report."""
    return f"{reports_dir(store)}/window={window_key(start, end)}"


def build_log_dir(store: str) -> str:
    return f"{store}/build_log"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_build_log(spark: SparkSession, store: str) -> DataFrame:
    """All builds; ``logged_at`` (nanoseconds) orders those of one build time."""
    return _read_or_empty(spark, build_log_dir(store), StructType([*BUILD_LOG_SCHEMA.fields, StructField("logged_at", LongType())]))


def scan_report(spark: SparkSession, store: str, start, end) -> DataFrame:
    """The stored rows of exactly ``[start, end)``, or an empty typed frame."""
    return _read_or_empty(spark, window_dir(store, start, end), REPORT_SCHEMA)


def max_waiver_seq(waiver_changes: DataFrame) -> int | None:
    """Highest request seq (one scalar)."""
    return waiver_changes.agg(F.max("seq")).first()[0]


def write_report(report: DataFrame, store: str, start, end) -> str:
    """Replace the window's stored rows in full.  A static overwrite of the
    window's own folder clears old rows even when the new result is empty."""
    path = window_dir(store, start, end)
    report.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields]).write.mode("overwrite").parquet(path)
    return path


def _log_rows(spark: SparkSession, store: str, windows: list[tuple[dt.datetime, dt.datetime]], built_at: dt.datetime,
              waiver_seq: int | None) -> DataFrame:
    """Build-log rows for windows just written, counted from the stored rows
    (one grouped read of the windows' folders)."""
    wins = spark.createDataFrame(
        [(window_key(s, e), s, e) for s, e in windows], "window string, start_time timestamp_ntz, end_time timestamp_ntz")
    stored = spark.read.schema(REPORT_SCHEMA).option("basePath", reports_dir(store)).parquet(
        *[window_dir(store, s, e) for s, e in windows]).withColumn("window", F.regexp_extract(
            F.input_file_name(), r"window=([^/]+)/", 1))
    stats = stored.groupBy("window").agg(
        F.count(F.lit(1)).alias("row_count"), money_sum(F.col("penalty_amount")).alias("total_penalty"))
    return wins.join(stats, "window", "left").select(
        "start_time", "end_time", ntz(built_at).alias("built_at"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("total_penalty"), F.lit(0)).cast("decimal(18,2)").alias("total_penalty"),
        F.lit(waiver_seq).cast("long").alias("waiver_seq"),
    )


def append_build_log(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Append build-log rows.  Each row lands in a partition keyed by its
    window, build time and waiver seq (dynamic partition overwrite), so a rerun
    after a stop rewrites its own rows instead of logging a build twice, and
    nothing has to be read first."""
    key = F.concat_ws("__", stamp_text(F.col("start_time")),
                      stamp_text(F.col("end_time")),
                      stamp_text(F.col("built_at")),
                      F.coalesce(F.col("waiver_seq").cast("string"), F.lit("none")))
    (rows.select(*[F.col(f.name).cast(f.dataType) for f in BUILD_LOG_SCHEMA.fields])
     .withColumn("logged_at", F.lit(time.time_ns())).withColumn("build", key)
     .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("build")
     .parquet(build_log_dir(store)))
    return rows


def write_windows(report: DataFrame, store: str, windows: list[tuple[dt.datetime, dt.datetime]],
                  has_rows: bool) -> None:
    """Store several windows at once: ``report`` carries ``window_start`` and
    ``window_end``; each window's folder is replaced by one write with dynamic
    partition overwrite.  Every contracted camera gives at least one row in
    every window, so either all windows have rows or, with no contracted
    camera, none has; then each gets an empty typed file, so an earlier result
    never survives a rebuild."""
    spark = report.sparkSession
    if not has_rows:
        for start, end in windows:
            write_report(spark.createDataFrame([], REPORT_SCHEMA), store, start, end)
        return
    keyed = report.withColumn("window", F.concat(
        stamp_text(F.col("window_start")), F.lit("__"),
        stamp_text(F.col("window_end"))))
    (keyed.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields], "window")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window")
     .parquet(reports_dir(store)))


def build_windows(t: Tables, store: str, windows: Iterable[tuple], as_of, built_at=None,
                  waiver_seq: int | None = None, tariff: Tariff = CONTRACTED_TARIFF) -> DataFrame:
    """Rebuild every window in full, in one pass over the log, then append
    one build-log row each, only after all writes succeeded.  Returns this
    run's log rows."""
    from outage_ledger.operators.report import multi_window_report

    spark = t.spark
    as_of = to_datetime(as_of)
    built_at = to_datetime(built_at) if built_at is not None else as_of
    wins = [(to_datetime(s), to_datetime(e)) for s, e in windows]
    if len(wins) == 1:
        start, end = wins[0]
        write_report(penalty_report(t, ReportWindow(start, end, as_of), tariff), store, start, end)
    else:
        from outage_ledger.operators.topology import contracted_cameras

        has_rows = contracted_cameras(t.cameras, t.geo_links, t.buildings, t.streets, t.units,
                                      t.code_lists).limit(1).count() > 0
        write_windows(multi_window_report(t, wins, as_of, tariff), store, wins, has_rows)
    return append_build_log(spark, store, _log_rows(spark, store, wins, built_at, waiver_seq))


def latest_builds(build_log: DataFrame) -> DataFrame:
    """The newest build of each window, as ``build``; of several at one time the one logged last counts."""
    return build_log.groupBy("start_time", "end_time").agg(
        F.max_by(F.struct("built_at", "waiver_seq"), F.struct("built_at", "logged_at")).alias("build"))


def stale_windows(build_log: DataFrame, waiver_changes: DataFrame, windows: Iterable[tuple], as_of,
                  lifetime: dt.timedelta = STORED_RESULT_LIFETIME) -> DataFrame:
    """Requested windows that are ``missing``, ``expired`` (built more than
    ``lifetime`` before the clock; exactly that age is fresh) or ``waived``
    (built before the latest waiver request, or without any)."""
    spark = build_log.sparkSession
    req = spark.createDataFrame(
        [(to_datetime(s), to_datetime(e)) for s, e in windows], "start_time timestamp_ntz, end_time timestamp_ntz")
    latest = latest_builds(build_log).withColumnRenamed("build", "_b")
    top = waiver_changes.agg(F.max("seq").alias("_top_seq"))
    cutoff = ntz(to_datetime(as_of) - lifetime)
    reason = (
        F.when(F.col("_b").isNull(), "missing")
        .when(F.col("_b.built_at") < cutoff, "expired")
        .when(F.col("_top_seq").isNotNull() & (F.col("_b.waiver_seq").isNull() | (F.col("_b.waiver_seq") < F.col("_top_seq"))), "waived")
    )
    return (
        req.join(latest, ["start_time", "end_time"], "left")
        .crossJoin(F.broadcast(top))
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("start_time", "end_time", "reason")
    )


def month_windows(first: dt.datetime, last: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    return [(m, next_month(m)) for m in month_starts(first, last)]


def log_month_span(incidents: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """Earliest and latest event time of the log (one scalar pair)."""
    lo, hi = incidents.agg(F.min("event_time"), F.max("event_time")).first()
    return None if lo is None else (lo, hi)


def backfill_months(t: Tables, store: str, as_of, tariff: Tariff = CONTRACTED_TARIFF,
                    waiver_seq: int | None = None) -> list[tuple[dt.datetime, dt.datetime]]:
    """Build and store every calendar month the log covers; returns the windows."""
    span = log_month_span(t.incidents)
    if span is None:
        return []
    wins = month_windows(*span)
    build_windows(t, store, wins, as_of, waiver_seq=waiver_seq, tariff=tariff)
    return wins


def read_windows(spark: SparkSession, store: str, windows: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Stored rows of several windows, each tagged with ``window_start``."""
    out = None
    for start, end in windows:
        part = scan_report(spark, store, start, end).select(ntz(start).alias("window_start"), "*")
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], REPORT_SCHEMA).select(F.lit(None).cast("timestamp_ntz").alias("window_start"), "*")
    return out
