"""Skew-safe building blocks.

One camera may raise a third of all alarms.  Joins and windows keyed by camera
alone would then put that camera's rows into one task.  The helpers here split
such keys: hot keys are salted across several tasks, and time-ordered lookups
run per (key, time bucket) with a bounded per-key pass over bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outage_ledger.functions.timecalc import time_bucket


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fixed_size(df: DataFrame) -> DataFrame:
    """Broadcast hint for a lookup whose size does not grow with the data
    (code lists, one-row aggregates, key sets bounded by a partition count)."""
    return F.broadcast(df)


def hot_keys(counts: DataFrame, keys: list[str], rows_col: str = "rows", partitions: int | None = None) -> DataFrame:
    """Keys holding more than one partition's share of the rows, with a salt count.

    ``counts`` has one row per key with its row count (a partially aggregated
    ``groupBy().count()``, so computing it is itself skew-free).  Fewer than
    ``partitions`` keys can exceed ``total / partitions`` rows, so the result is
    bounded by the shuffle partition count and safe to broadcast.  Each hot key
    gets as many salts as the partitions its rows would fill.
    """
    n = partitions or shuffle_partitions(counts)
    total = counts.agg(F.sum(rows_col).alias("_total"))
    return (
        counts.crossJoin(fixed_size(total))
        .where(F.col(rows_col) * F.lit(n) > F.col("_total"))
        .select(
            *keys,
            F.least(F.ceil(F.col(rows_col) * F.lit(n) / F.col("_total")), F.lit(n)).cast("int").alias("_salts"),
        )
    )


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], hot: DataFrame, salt_by: list[str]) -> DataFrame:
    """Inner equi-join of a skewed ``big`` side with ``small`` on ``keys``.

    Rows of a hot key are spread over its salts by a hash of ``salt_by``
    (deterministic, so a retried task reproduces its rows), and the matching
    ``small`` rows are copied once per salt.  Cold keys join as usual.  As an
    inner join, adaptive execution may still broadcast ``small`` and leave
    ``big`` where it is.
    """
    hb = fixed_size(hot)
    big_s = (
        big.join(hb, keys, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.col("_salts")).cast("int")
            ),
        )
        .drop("_salts")
    )
    small_s = (
        small.join(hb, keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    return big_s.join(small_s, keys + ["_salt"], "inner").drop("_salt")


def swept(rows: DataFrame, keys: list[str], order: str, value: str, block: Column) -> DataFrame:
    """Add ``total``, the sum of ``value`` up to each row in ``order``, and ``next``, the following row's ``order``.

    ``order`` is unique within ``keys``.  Each key is cut into blocks that
    follow one another, such as days; a block is swept by itself, and only its
    sum and first row are carried on to the later ones.
    """
    cut = rows.withColumn("_block", block)
    inside = Window.partitionBy(*keys, "_block").orderBy(order)
    along = Window.partitionBy(*keys).orderBy("_block")
    blocks = cut.groupBy(*keys, "_block").agg(F.sum(value).alias("_sum"), F.min(order).alias("_first")).select(
        *keys, "_block", (F.sum("_sum").over(along) - F.col("_sum")).alias("_before"), F.lead("_first").over(along).alias("_later"))
    here = cut.withColumn("_within", F.sum(value).over(inside)).withColumn("_next", F.lead(order).over(inside))
    return here.join(blocks, [*keys, "_block"]).withColumns({
        "total": F.col("_before") + F.col("_within"), "next": F.coalesce("_next", "_later"),
    }).drop("_block", "_within", "_next", "_before", "_later")


def next_after(
    probes: DataFrame,
    events: DataFrame,
    key: str | list[str],
    kinds: list[str],
    bucket_seconds: int = 3600,
    distinct_events: bool = False,
) -> DataFrame:
    """For each probe ``(key, t0)``, the earliest event time strictly after ``t0``
    of the same key, separately for every event ``kind``.

    ``probes`` has the key columns and ``t0`` (distinct); ``events`` has the key
    columns, ``t`` and ``kind`` with non-null times.  The search runs in two
    skew-free steps:

    * within the probe's own time bucket, a window over ``(key, bucket)`` scans
      the bucket's events in descending time order;
    * later buckets are summarised by their earliest event per kind, and a
      window over each key's bucket summaries (at most one row per bucket, so
      bounded by the time span, not the row count) gives the first later one.

    With ``distinct_events``, repeated (key, time, kind) events and repeated
    probes count once; they are dropped inside the same (key, bucket)
    partitioning, so the events are still shuffled only once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    p = probes.select(
        *keys, F.col("t0").alias("_t"), F.lit(None).cast("string").alias("_kind"), F.lit(True).alias("_probe")
    )
    e = events.select(*keys, F.col("t").alias("_t"), F.col("kind").alias("_kind"), F.lit(False).alias("_probe"))
    u = p.unionByName(e).withColumn("_b", time_bucket(F.col("_t"), bucket_seconds))
    if distinct_events:
        u = u.repartition(*keys, "_b").dropDuplicates([*keys, "_b", "_t", "_kind", "_probe"])

    # Descending time with probes first at equal times: the rows before a probe
    # are exactly the events strictly after it in the same bucket.  The
    # bucket's earliest event per kind comes from the same partitioning, so the
    # events are shuffled once.
    w_in = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col("_t").desc(), F.col("_probe").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    w_bucket = Window.partitionBy(*keys, "_b")
    scanned = u.select(
        *keys, "_t", "_b", "_probe",
        *[F.min(F.when(F.col("_kind") == k, F.col("_t"))).over(w_in).alias(f"_in_{k}") for k in kinds],
        *[F.min(F.when(F.col("_kind") == k, F.col("_t"))).over(w_bucket).alias(f"_bm_{k}") for k in kinds],
    )
    within = scanned.where(F.col("_probe")).select(*keys, "_t", "_b", *[f"_in_{k}" for k in kinds])
    per_bucket = scanned.groupBy(*keys, "_b").agg(*[F.first(f"_bm_{k}").alias(f"_bm_{k}") for k in kinds])
    w_later = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = per_bucket.select(*keys, "_b", *[F.min(f"_bm_{k}").over(w_later).alias(f"_lt_{k}") for k in kinds])

    return within.join(later, [*keys, "_b"], "left").select(
        *keys,
        F.col("_t").alias("t0"),
        *[F.coalesce(F.col(f"_in_{k}"), F.col(f"_lt_{k}")).alias(f"next_{k}") for k in kinds],
    )
