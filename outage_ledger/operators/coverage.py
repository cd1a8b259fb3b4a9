"""How many cameras of a street were offline at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_ledger.functions.timecalc import epoch_micros, ntz
from outage_ledger.operators.skew import swept


def street_coverage_low(episodes: DataFrame, camera_streets: DataFrame, streets: DataFrame, as_of) -> DataFrame:
    """For each street with cameras, when the most of them were offline at once.

    Outages start and end a count; changes at one instant are netted first, so
    a camera that returns as another fails changes nothing.  ``low_start`` is
    the first instant with the largest count, and ``low_end`` the next change,
    which can only lower it.  Nothing from ``as_of`` on counts.
    """
    end = F.least(F.coalesce("online_time", ntz(as_of)), ntz(as_of))
    down = episodes.join(camera_streets, "camera_id").where(F.col("offline_time") < end)
    change = lambda t, by: F.struct(t.alias("t"), F.lit(by).alias("change"))
    changes = (
        down.select("street_id", F.inline(F.array(change(F.col("offline_time"), 1), change(end, -1))))
        .groupBy("street_id", "t").agg(F.sum("change").alias("change")).where("change <> 0")
    )
    counts = swept(changes, ["street_id"], "t", "change", F.to_date("t"))
    worst = counts.groupBy("street_id").agg(
        F.max("total").alias("most_offline"), F.max_by(F.struct("t", "next"), F.struct("total", -epoch_micros(F.col("t")))).alias("low"))
    cameras = camera_streets.groupBy("street_id").agg(F.count(F.lit(1)).alias("cameras"))
    return streets.join(cameras, "street_id").join(worst, "street_id", "left").select(
        "street_id", "street_name", "cameras", F.coalesce("most_offline", F.lit(0)).cast("long").alias("most_offline"),
        F.col("low.t").alias("low_start"), F.col("low.next").alias("low_end"))
