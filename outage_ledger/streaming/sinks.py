"""Batch-keyed change logs shared by the stream jobs.

A stream job writes each micro-batch's changed rows under its batch id
(dynamic partition overwrite, so a replayed batch replaces its own rows).
Every ``snapshot_every`` batches the current table (each key's latest row) is
also written to ``<path>_snapshots`` under that batch id; reading the current
table then needs only the latest snapshot and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outage_ledger.sources.ingest import read_if_present, write_batch_partitions

SNAPSHOT_EVERY = 16


def snapshot_dir(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, path: str, upto: int | None) -> tuple[DataFrame | None, int]:
    snaps = read_if_present(spark, snapshot_dir(path))
    if snaps is None:
        return None, -1
    if upto is not None:
        snaps = snaps.where(F.col("batch_id") <= upto)
    # A partition-column maximum: answered from the folder listing.
    last = snaps.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None, -1
    return snaps.where(F.col("batch_id") == last), int(last)


def latest_by_key(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame | None:
    """Current table of a change log: each key's row from its latest batch.

    Keys may be null (a null zone is a group of its own); the latest batch per
    key is found with a window over the key, whose groups hold one row per
    batch that touched the key since the last snapshot."""
    snap, last = _latest_snapshot(spark, path, upto)
    changes = read_if_present(spark, path)
    if changes is not None:
        changes = changes.where(F.col("batch_id") > last)
        if upto is not None:
            changes = changes.where(F.col("batch_id") <= upto)
    parts = [p for p in (snap, changes) if p is not None]
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def write_changes(df: DataFrame, path: str, batch_id: int, keys: list[str] | None = None,
                  snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Store one micro-batch's changed rows under its batch id, and every
    ``snapshot_every`` batches a snapshot of the current table."""
    write_batch_partitions(df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), path, ["batch_id"])
    if keys and snapshot_every and int(batch_id) % snapshot_every == snapshot_every - 1:
        spark = df.sparkSession
        current = latest_by_key(spark, path, keys, upto=int(batch_id))
        if current is not None:
            write_batch_partitions(current.withColumn("batch_id", F.lit(int(batch_id)).cast("long")),
                                   snapshot_dir(path), ["batch_id"])
