"""Filter predicates of the dashboard, report and incident lists."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_ledger.functions.timecalc import ntz
from outage_ledger.operators.skew import fixed_size


def _ids(values) -> list[int] | None:
    if values is None:
        return None
    out = [int(v) for v in values]
    return out or None


@dataclass(frozen=True)
class GeoFilter:
    """Zone, street and unit id lists; a null or empty list applies no filter,
    and a null id never passes a given list."""

    zone_ids: Sequence[int] | None = None
    street_ids: Sequence[int] | None = None
    unit_ids: Sequence[int] | None = None

    def predicate(self, zone: str = "zone_id", street: str = "street_id", unit: str = "unit_id") -> Column:
        preds = [
            F.col(c).isin(ids)
            for c, ids in ((zone, _ids(self.zone_ids)), (street, _ids(self.street_ids)), (unit, _ids(self.unit_ids)))
            if ids is not None
        ]
        return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)

    def narrowed(self) -> bool:
        return any(_ids(x) is not None for x in (self.zone_ids, self.street_ids, self.unit_ids))


NO_FILTER = GeoFilter()


def closed_range(col: str, lo=None, hi=None) -> Column:
    """``lo <= t <= hi`` with either bound optional.  With neither given
    every row passes, a null time included."""
    preds = []
    if lo is not None:
        preds.append(F.col(col) >= ntz(lo))
    if hi is not None:
        preds.append(F.col(col) <= ntz(hi))
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def half_open_range(col: str, start, end) -> Column:
    """``start <= t < end``."""
    return (F.col(col) >= ntz(start)) & (F.col(col) < ntz(end))


def incident_filter(geo: GeoFilter = NO_FILTER, lo=None, hi=None, status: int | None = None) -> Column:
    """The incident's own zone, street and unit in the lists, time in the
    closed bounds and, when given, the status equal to ``status``."""
    pred = geo.predicate() & closed_range("event_time", lo, hi)
    if status is not None:
        pred = pred & (F.col("status_id") == F.lit(int(status)))
    return pred


def id_list_frame(spark: SparkSession, text: str | None, name: str) -> DataFrame | None:
    """Ids from comma-separated text (``'3, 12,7'``) as a one-column frame;
    ``None`` for null or empty text.  The frame's size is that of the text."""
    if text is None or not str(text).strip():
        return None
    return (
        spark.createDataFrame([(str(text),)], "ids string")
        .select(F.explode(F.split("ids", ",")).alias("v"))
        .select(F.trim("v").alias("v"))
        .where(F.col("v") != "")
        .select(F.col("v").cast("long").alias(name))
        .distinct()
    )


def filter_by_id_lists(incidents: DataFrame, zones=None, streets=None, units=None) -> DataFrame:
    """Keep incidents whose zone, street and unit ids appear in the given lists.

    Each list is comma-separated text or a sequence of integers; null or empty
    applies no filter.  Lists are semi-joined, so they may be long.
    """
    spark = incidents.sparkSession
    out = incidents
    for col, spec in (("zone_id", zones), ("street_id", streets), ("unit_id", units)):
        if spec is None:
            continue
        if isinstance(spec, str):
            frame = id_list_frame(spark, spec, col)
        else:
            ids = sorted({int(v) for v in spec})
            frame = spark.createDataFrame([(i,) for i in ids], f"{col} long") if ids else None
        if frame is not None:
            out = out.join(fixed_size(frame), col, "left_semi")
    return out
