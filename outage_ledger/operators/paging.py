"""Sorting, paging and ordinals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outage_ledger.operators.skew import fixed_size
from outage_ledger.session import shared_dir

REPORT_SORT_KEYS = (
    "incident_id", "penalty_amount", "offline_time", "online_time", "offline_minutes", "camera_id",
    "nvr_alias", "camera_name", "zone_name", "street_name", "unit_name",
)
REPORT_TIE_BREAK = ("incident_id", "camera_id", "nvr_id")


def report_order(sort_key: str | None = "incident_id", direction: str | None = "desc",
                 tie_break: tuple[str, ...] = REPORT_TIE_BREAK) -> list[Column]:
    """One of the report's sort keys (unknown keys mean ``incident_id``),
    descending unless the direction is not ``desc``; nulls last either way;
    ties by incident, camera and recorder ascending.  Text compares by code point."""
    key = sort_key if sort_key in REPORT_SORT_KEYS else "incident_id"
    desc = (direction or "desc").lower() == "desc"
    first = F.col(key).desc_nulls_last() if desc else F.col(key).asc_nulls_last()
    return [first] + [F.col(c).asc_nulls_last() for c in tie_break]


def take_page(df: DataFrame, order: list[Column], skip: int = 0, limit: int = 500,
              position: str = "position") -> DataFrame:
    """Rows ``skip+1 .. skip+limit`` of the sorted frame with their 1-based
    position.  Planned as a top-k (each task keeps ``skip+limit`` rows), so only
    the page is numbered."""
    skip = max(int(skip), 0)
    page = df.orderBy(*order).offset(skip).limit(int(limit)) if skip else df.orderBy(*order).limit(int(limit))
    return page.withColumn(position, (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("long"))


def with_count(page: DataFrame, counted: DataFrame, name: str) -> DataFrame:
    """Attach the one-row count of ``counted`` to every row of ``page``."""
    return page.crossJoin(fixed_size(counted.agg(F.count(F.lit(1)).alias(name))))


def global_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """A 1-based ordinal over the whole frame in ``order`` without a
    single-partition window: range-partition and sort, count each partition,
    and add the running count of the partitions before it (one row per
    partition, so its broadcast is bounded).

    The sorted rows are checkpointed: sorting once for the counts and again
    for the rows could split them at different values."""
    shared_dir(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ranked = ranked.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    return (
        ranked.join(fixed_size(offsets), "_pid", "left")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("long"))
        .drop("_mid", "_pid", "_idx", "_off")
    )


def page_bounds(total: Column, page: int = 1, size: int = 100) -> list[Column]:
    """Offset, page count, first and last row shown and whether more follow."""
    offset = F.lit((max(int(page), 1) - 1) * int(size)).cast("long")
    first = F.when(offset < total, offset + 1).otherwise(F.lit(0)).cast("long")
    return [
        total.cast("long").alias("total_rows"),
        offset.alias("offset"),
        F.when(total > 0, F.ceil(total / F.lit(int(size)))).otherwise(F.lit(0)).cast("long").alias("page_count"),
        first.alias("first_shown"),
        F.when(first > 0, F.least(offset + F.lit(int(size)), total)).otherwise(F.lit(0)).cast("long").alias("last_shown"),
        ((offset + F.lit(int(size))) < total).alias("has_more"),
    ]
