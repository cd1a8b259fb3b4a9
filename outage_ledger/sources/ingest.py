"""Ingestion: load source tables under declared schemas and keep the incident log.

The incident log and its helpers are written batch by batch, each batch into
partitions keyed by its ``batch_id`` with dynamic partition overwrite.  Running
a batch again (after a stop, or a micro-batch replayed from a checkpoint)
replaces exactly what its earlier attempt wrote, so no row is lost or doubled.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_ledger.schemas import INCIDENT_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES
from outage_ledger.sources.tables import Tables, read_files

# Incident ids per block of the seen-id index; a batch reads only the blocks
# its own ids fall in.
ID_BLOCK = 1_000_000


def load_tables(t: Tables, target: str, tables=SOURCE_TABLES) -> Tables:
    """Read every table under its declared schema and write it unchanged to
    ``target``; returns the loaded copies."""
    for name in tables:
        t.read(name).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return Tables(t.spark, target)


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_batch_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds rows for, each in files of a moderate size."""
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def ingest_batch(spark: SparkSession, rows: DataFrame, target: str, batch_id: int) -> None:
    """Ingest one batch of raw incident rows into ``{target}/log``.

    A row is quarantined to ``{target}/quarantine`` when its id is null
    (``null_id``) or was already taken by an earlier batch or an earlier row of
    this batch (``duplicate_id``).  Earlier batches' ids are looked up in the
    seen-id index ``{target}/seen``, reading only the id blocks this batch
    touches.  Kept rows go to the log partitioned by event date.
    """
    log_dir, seen_dir, quarantine_dir = f"{target}/log", f"{target}/seen", f"{target}/quarantine"
    batch = F.lit(int(batch_id)).cast("long")
    raw = rows.select(*INCIDENT_COLUMNS).withColumn("_pos", F.monotonically_increasing_id()).persist()
    try:
        first = raw.where(F.col("incident_id").isNotNull()).groupBy("incident_id").agg(F.min("_pos").alias("_first"))
        tagged = raw.join(first, "incident_id", "left").withColumn(
            "id_block", F.floor(F.col("incident_id") / F.lit(ID_BLOCK)).cast("long"))
        seen = read_if_present(spark, seen_dir)
        if seen is not None:
            blocks = tagged.where(F.col("id_block").isNotNull()).select("id_block").distinct()
            earlier = (_current(seen, target).join(F.broadcast(blocks), "id_block", "left_semi")
                       .where(F.col("batch_id") != batch).select("incident_id").distinct()
                       .withColumn("_seen", F.lit(True)))
            tagged = tagged.join(earlier, "incident_id", "left")
        else:
            tagged = tagged.withColumn("_seen", F.lit(None).cast("boolean"))
        reason = (
            F.when(F.col("incident_id").isNull(), "null_id")
            .when(F.col("_seen").isNotNull() | (F.col("_pos") != F.col("_first")), "duplicate_id")
        )
        tagged = tagged.withColumn("reason", reason).withColumn("batch_id", batch).persist()
        write_batch_partitions(tagged.where(F.col("reason").isNotNull()).select(*INCIDENT_COLUMNS, "reason", "batch_id"),
                               quarantine_dir, ["batch_id"])
        kept = tagged.where(F.col("reason").isNull())
        write_batch_partitions(kept.select("incident_id", "id_block", "batch_id"), seen_dir, ["id_block", "batch_id"])
        write_batch_partitions(kept.select(*INCIDENT_COLUMNS, F.to_date("event_time").alias("event_date"), "batch_id"),
                               log_dir, ["event_date", "batch_id"])
        tagged.unpersist()
    finally:
        raw.unpersist()


def read_incident_log(spark: SparkSession, target: str) -> DataFrame:
    """The ingested log: the 11 incident columns and ``event_date``."""
    log = read_if_present(spark, f"{target}/log")
    if log is None:
        return spark.createDataFrame([], SOURCE_SCHEMAS["incidents"]).withColumn("event_date", F.lit(None).cast("date"))
    return _current(log, target).select(*INCIDENT_COLUMNS, F.col("event_date").cast("date"))


LOADS = "path string, generation long, batch_id long"


def _loads(spark: SparkSession, target: str) -> list[tuple[str, int, int]]:
    """Every load of a path so far (path, generation, batch); later generations replace earlier ones."""
    loads = read_if_present(spark, f"{target}/loads", LOADS)
    return [] if loads is None else [tuple(r) for r in loads.collect()]


def _current(rows: DataFrame, target: str) -> DataFrame:
    """Rows of batches that no later load of the same path has replaced."""
    loads = _loads(rows.sparkSession, target)
    newest = {path: max(g for p, g, _ in loads if p == path) for path, _, _ in loads}
    replaced = [batch for path, generation, batch in loads if generation < newest[path]]
    return rows.where(~F.col("batch_id").isin(replaced)) if replaced else rows


def content_id(rows: DataFrame) -> str:
    """Identifies what rows hold, whatever their files or order."""
    return "{} {}".format(*rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def ingest_incidents(spark: SparkSession, files: str, target: str) -> DataFrame:
    """Load the incidents that a path holds, under the source's column names or ours; returns the log.

    Loading the same content again adds nothing.  When a path's content was
    corrected, its new rows take the place of the earlier ones.  The new load is
    announced first, which frees the ids of the one before; a rerun after a stop
    finds it announced and writes the same batch again.
    """
    rows = read_files(spark, files, "incidents")
    content = content_id(rows)
    batch_of = lambda generation: int(hashlib.sha1(f"{files} {generation} {content}".encode()).hexdigest()[:15], 16)
    generation, batch = max(((g, batch) for path, g, batch in _loads(spark, target) if path == files), default=(0, None))
    if batch != batch_of(generation):
        generation, batch = generation + 1, batch_of(generation + 1)
        spark.createDataFrame([(files, generation, batch)], LOADS).coalesce(1).write.mode("append").parquet(f"{target}/loads")
    ingest_batch(spark, rows, target, batch)
    return read_incident_log(spark, target)
