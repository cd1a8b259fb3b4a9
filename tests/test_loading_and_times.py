"""Source column names, ordinals over many partitions, and times that a session zone skips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outage_ledger.functions.timecalc import stamp_text, time_text
from outage_ledger.operators.filters import incident_filter
from outage_ledger.operators.paging import global_ordinal
from outage_ledger.sources.tables import Tables


def test_source_names_are_renamed_and_keys_required(spark, tmp_path):
    spark.createDataFrame([(7, "CAM-7")], "Camera_PRK int, camName_TXT string").select(
        F.col("Camera_PRK").cast("long"), "camName_TXT").write.parquet(f"{tmp_path}/cameras.parquet")
    assert [tuple(r) for r in Tables(spark, str(tmp_path)).cameras.collect()] == [(7, "CAM-7")]
    spark.range(1).toDF("other").write.parquet(f"{tmp_path}/nvrs.parquet")
    with pytest.raises(ValueError, match="nvr_id"):
        Tables(spark, str(tmp_path)).nvrs


def test_ordinals_over_many_wide_rows(spark, tmp_path):
    n = 400_000
    names = spark.range(n).select("id", F.sha2(F.col("id").cast("string"), 256).alias("name"), F.repeat(F.lit("x"), 40).alias("memo"))
    global_ordinal(names.repartition(16), [F.col("name")]).write.parquet(f"{tmp_path}/ranked")
    ranked = spark.read.parquet(f"{tmp_path}/ranked")
    assert ranked.agg(F.min("ordinal"), F.max("ordinal"), F.countDistinct("ordinal")).first()[:] == (1, n, n)
    first = [r.name for r in ranked.where("ordinal <= 50").orderBy("ordinal").collect()]
    assert first == [r.name for r in names.orderBy("name").limit(50).collect()]


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 120),)], "t timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # whose clocks skip this time
        assert times.select(time_text(F.col("t")), stamp_text(F.col("t"))).first()[:] == ("02:30:00", "20240310T023000000120")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_incident_filters_reach_the_scan(spark, sf_dir, capsys):
    incidents = Tables(spark, sf_dir).incidents.where(incident_filter(lo=dt.datetime(2024, 3, 1), status=1))
    capsys.readouterr()
    incidents.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(event_time" in pushed and "EqualTo(status_id" in pushed
