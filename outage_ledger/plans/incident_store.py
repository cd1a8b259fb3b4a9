"""The kept incident log: incidents by event date, their merged waivers, and counts.

Layout under a store folder:

* ``incidents/event_date=<date>/`` the incidents of one day, with the reason
  they were delivered with and the reason of their latest waiver request;
* ``incident_counts/event_date=<date>/`` how many of them each camera, site,
  status has, so that dashboards and reports need not scan the log to count;
* ``incident_places/id_block=<n>/`` the day of each incident, to find it by id;
* ``waiver_requests/`` the requests merged so far;
* ``source_state/`` what each source file held at the last sync.

A sync reads only source files that are new or changed, and rewrites only days
whose incidents differ.  A waiver request rewrites only its incident's day.
State is recorded after the days it speaks of are written, so a rerun after a
stop repeats what was not finished.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from outage_ledger.functions.timecalc import ntz
from outage_ledger.operators.waivers import latest_requests
from outage_ledger.schemas import INCIDENT_COLUMNS, SOURCE_SCHEMAS
from outage_ledger.session import shared_dir
from outage_ledger.sources.ingest import ID_BLOCK, read_if_present
from outage_ledger.sources.tables import Tables

LOG_SCHEMA = StructType([
    *SOURCE_SCHEMAS["incidents"].fields, StructField("requested_waiver_id", LongType()), StructField("event_date", DateType())])
COUNT_KEYS = ["event_date", "camera_id", "zone_id", "street_id", "unit_id", "status_id"]
COUNTS_SCHEMA = "camera_id long, zone_id long, street_id long, unit_id long, status_id long, rows long, delivered_waivers long, waived long, event_date date"
REQUESTS_SCHEMA = "seq long, incident_id long, waiver_id long"
STATE_SCHEMA = "file string, version string, event_date date, n long, total decimal(38,0), sync long"
# Stands for no file in the state, but for the sync itself.
SYNCED = "synced"
# Beyond so many id blocks the whole index is read.
MOST_BLOCKS = 1000
# Waived incidents (two numbers each) that may be sent to every task; beyond so many, the log is shuffled to them.
MOST_SENT = 2_000_000


def _folder(store: str, name: str) -> str:
    return f"{store}/{name}"


def _stored(spark: SparkSession, store: str, name: str, schema) -> DataFrame:
    found = read_if_present(spark, _folder(store, name), schema)
    return spark.createDataFrame([], schema) if found is None else found


def _on(dates: list[dt.date | None]) -> Column:
    """Rows of these event dates.  Null stands for incidents without a time."""
    days = [d for d in dates if d is not None]
    found = F.col("event_date").isin(days) if days else F.lit(False)
    return found | F.col("event_date").isNull() if None in dates else found


def _replace_days(rows: DataFrame, path: str, dates: list[dt.date | None], gone: list[dt.date | None] = ()) -> None:
    """Write ``rows`` in place of what ``path`` holds for ``dates``; days in ``gone`` have no rows left.

    Rebalancing gives each day files of a moderate size, whether a day is small or large.
    """
    if len(dates) > len(gone):
        (rows.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(path))
    for day in gone:
        nothing = rows.sparkSession.createDataFrame([], rows.drop("event_date").schema)
        nothing.write.mode("overwrite").parquet(f"{path}/event_date={day or '__HIVE_DEFAULT_PARTITION__'}")


def _write_counts(spark: SparkSession, store: str, dates: list[dt.date | None], gone: list[dt.date | None] = ()) -> None:
    log = _stored(spark, store, "incidents", LOG_SCHEMA).where(_on(dates))
    counts = log.groupBy(*COUNT_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count("waiver_id").alias("delivered_waivers"),
        F.count(F.coalesce("requested_waiver_id", "waiver_id")).alias("waived"))
    _replace_days(counts, _folder(store, "incident_counts"), dates, gone)


def _id_block(incident_id: str = "incident_id") -> Column:
    return F.floor(F.col(incident_id) / F.lit(ID_BLOCK)).cast("long").alias("id_block")


def _with_requests(incidents: DataFrame, requests: DataFrame, earlier: Column) -> DataFrame:
    """Add the reason of each incident's latest request, or else ``earlier``."""
    asked = latest_requests(requests).where("new_waiver_id is not null").select("incident_id", "new_waiver_id").checkpoint()
    asked = F.broadcast(asked) if asked.count() <= MOST_SENT else asked
    return incidents.join(asked, "incident_id", "left").select(
        *INCIDENT_COLUMNS, F.coalesce("new_waiver_id", earlier).alias("requested_waiver_id"), "event_date")


def sync_incidents(t: Tables, store: str, pending: DataFrame | None = None) -> list[dt.date | None]:
    """Bring the kept log in line with the source's incidents: added, corrected and withdrawn ones.

    ``pending`` are waiver requests to merge into the days written besides
    those merged earlier.  Returns the days written, which number no more than
    the log's days.  The lists of source files are those that a scan holds, too.
    """
    spark = t.spark
    shared_dir(spark)
    state = _stored(spark, store, "source_state", STATE_SCHEMA)
    last = state.agg(F.max("sync")).first()[0] or 0
    known = state.where((F.col("sync") == last) & (F.col("file") != SYNCED))
    source = t.incidents.withColumn("event_date", F.to_date("event_time"))
    if t.is_source("incidents"):
        file = F.col("_metadata.file_path")
        version = F.concat_ws(":", F.col("_metadata.file_size").cast("string"), F.unix_micros("_metadata.file_modification_time").cast("string"))
    else:  # another frame in place of the table: nothing says what changed since the last time
        file, version = F.lit("frame"), F.lit(uuid.uuid4().hex)
    read = {tuple(r) for r in known.select("file", "version").distinct().collect()}
    files = {tuple(r) for r in source.select(file.alias("file"), version.alias("version")).distinct().collect()}
    if last and files == read:
        return []
    fresh = source.where(file.isin([f for f, _ in files - read])) if read else source
    held = fresh.groupBy(file.alias("file"), version.alias("version"), "event_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*INCIDENT_COLUMNS).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"))
    kept = known.where(F.concat_ws("|", "file", "version").isin([f"{f}|{v}" for f, v in files & read])).drop("sync")
    now = kept.unionByName(held).checkpoint()
    by_day = lambda state, name: state.groupBy("event_date").agg(F.struct(F.sum("n").alias("n"), F.sum("total").alias("total")).alias(name))
    before, after = by_day(known, "before"), by_day(now, "after").withColumnRenamed("event_date", "day")
    changed = before.join(after, F.col("event_date").eqNullSafe(F.col("day")), "full").where(~F.col("before").eqNullSafe(F.col("after")))
    days = {(r.day if r.after else r.event_date): bool(r.after) for r in changed.collect()}
    dates, gone = list(days), [d for d, left in days.items() if not left]
    if dates:
        rows = source.where(_on(dates))
        if None not in dates:  # the bounds reach the scan
            rows = rows.where((F.col("event_time") >= ntz(min(dates))) & (F.col("event_time") < ntz(max(dates) + dt.timedelta(days=1))))
        requests = _stored(spark, store, "waiver_requests", REQUESTS_SCHEMA)
        requests = requests if pending is None else requests.unionByName(pending)
        _replace_days(_with_requests(rows, requests, F.lit(None)), _folder(store, "incidents"), dates, gone)
        _add_places(spark, store, dates)
        _write_counts(spark, store, dates, gone)
    synced = spark.createDataFrame([(SYNCED, "", None, 0, None)], now.schema)  # even if the source holds nothing
    now.unionByName(synced).withColumn("sync", F.lit(last + 1).cast("long")).coalesce(1).write.mode("append").parquet(_folder(store, "source_state"))
    return dates


def _add_places(spark: SparkSession, store: str, dates: list[dt.date | None]) -> None:
    """Index the incidents of the given days by id.  Entries of incidents that left a day stay; they only cost a look."""
    here = _stored(spark, store, "incidents", LOG_SCHEMA).where(_on(dates)).select("incident_id", "event_date", _id_block())
    known = read_if_present(spark, _folder(store, "incident_places"), "incident_id long, event_date date, id_block long")
    low, high = here.agg(F.min("id_block"), F.max("id_block")).first()
    if low is None:
        return
    if known is not None:
        known = known.where(F.col("id_block").between(low, high)).select(*(F.col(c).alias(f"_{c}") for c in known.columns))
        same = (F.col("id_block") == F.col("_id_block")) & (F.col("incident_id") == F.col("_incident_id")) & F.col("event_date").eqNullSafe(F.col("_event_date"))
        here = here.join(known, same, "left_anti")
    here.hint("rebalance", "id_block").write.mode("append").partitionBy("id_block").parquet(_folder(store, "incident_places"))


def applied_waiver_seq(spark: SparkSession, store: str) -> int | None:
    """Highest request seq already merged into the kept log (one scalar)."""
    return _stored(spark, store, "waiver_requests", REQUESTS_SCHEMA).agg(F.max("seq")).first()[0]


def merge_waivers(t: Tables, store: str) -> tuple[DataFrame, int | None]:
    """Sync the kept log, merge the waiver requests that it doesn't hold yet, and
    return it (the 11 incident columns) with the highest seq merged.

    Each incident takes the reason of its latest request, in whatever order
    requests arrive.  Requests for unknown incidents wait in the store: they
    count as merged, and apply if the incident is ever delivered.
    """
    spark = t.spark
    merged = _stored(spark, store, "waiver_requests", REQUESTS_SCHEMA)
    requests = t.waiver_changes.where("seq is not null").select("seq", "incident_id", "waiver_id")
    pending = requests.join(merged.select("seq"), "seq", "left_anti")
    written = sync_incidents(t, store, pending)
    pending = pending.checkpoint()
    if not pending.isEmpty():
        blocks = [r[0] for r in pending.select(_id_block()).distinct().limit(MOST_BLOCKS + 1).collect()]
        places = _stored(spark, store, "incident_places", "incident_id long, event_date date, id_block long")
        places = places.where(F.col("id_block").isin(blocks)) if len(blocks) <= MOST_BLOCKS else places
        dates = [r[0] for r in places.join(pending, "incident_id", "left_semi").select("event_date").distinct().collect() if r[0] not in written]
        if dates:
            # All requests for the same incidents, as a late one may have a lower seq.
            requests = merged.join(pending, "incident_id", "left_semi").unionByName(pending)
            log = _stored(spark, store, "incidents", LOG_SCHEMA).where(_on(dates))
            # The new rows are complete before they take the place of those they are made from.
            _replace_days(_with_requests(log, requests, F.col("requested_waiver_id")).checkpoint(), _folder(store, "incidents"), dates)
            _write_counts(spark, store, dates)
        pending.write.mode("append").parquet(_folder(store, "waiver_requests"))
    return kept_tables(t, store).incidents.select(*INCIDENT_COLUMNS), applied_waiver_seq(spark, store)


def kept_tables(t: Tables, store: str, requests: bool = True) -> Tables:
    """``t`` with the kept log as its incidents, which also have ``event_date``, and the kept counts.

    With ``requests``, incidents carry the reasons that were asked for, else
    those they were delivered with.
    """
    log = _stored(t.spark, store, "incidents", LOG_SCHEMA)
    waiver = F.coalesce("requested_waiver_id", "waiver_id") if requests else F.col("waiver_id")
    counts = _stored(t.spark, store, "incident_counts", COUNTS_SCHEMA)
    return t.replaced(
        incidents=log.select(*[waiver.alias(c) if c == "waiver_id" else c for c in INCIDENT_COLUMNS], "event_date"),
        incident_counts=counts.select(*COUNT_KEYS, "rows", F.col("waived" if requests else "delivered_waivers").alias("waived")),
    )


def synced_tables(t: Tables, store: str) -> Tables:
    """Sync the kept log with the source and read incidents from it, with the waivers they were delivered with."""
    sync_incidents(t, store)
    return kept_tables(t, store, requests=False)
