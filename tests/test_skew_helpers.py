"""Skew helpers against brute force on random made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from outage_ledger.operators.skew import hot_keys, next_after, swept

BASE = dt.datetime(2024, 1, 1)


def test_next_after_matches_brute_force(spark):
    rng = random.Random(7)
    events = [(rng.randint(1, 4), BASE + dt.timedelta(seconds=rng.randint(0, 4000)), rng.choice("cd"))
              for _ in range(400)]
    probes = sorted({(k, t) for k, t, kind in events if kind == "d"} | {(1, BASE + dt.timedelta(seconds=9999))})
    e = spark.createDataFrame(events, "k long, t timestamp_ntz, kind string")
    p = spark.createDataFrame(probes, "k long, t0 timestamp_ntz")
    got = {(r.k, r.t0): (r.next_c, r.next_d) for r in next_after(p, e, "k", ["c", "d"], bucket_seconds=60).collect()}
    for k, t0 in probes:
        want = tuple(min((t for kk, t, kind in events if kk == k and kind == x and t > t0), default=None) for x in "cd")
        assert got[(k, t0)] == want


def test_a_sweep_in_blocks_equals_one_in_order(spark):
    rng = random.Random(5)
    rows = [(k, t, rng.randint(-3, 3)) for k in "ab" for t in sorted(rng.sample(range(200), 60))]
    want = []
    for k in "ab":
        own = [r for r in rows if r[0] == k]
        want += [(*r, sum(v for _, _, v in own[: i + 1]), own[i + 1][1] if i + 1 < len(own) else None) for i, r in enumerate(own)]
    frame = spark.createDataFrame(rows, "k string, t long, v long")
    assert sorted(tuple(r) for r in swept(frame, ["k"], "t", "v", F.floor(F.col("t") / 17)).collect()) == want


def test_report_with_salted_hot_keys_matches_reference(spark, sf_dir, duck):
    from outage_ledger.operators.report import incident_keys, penalty_report
    from outage_ledger.plans.reference_sql import PENALTY_REPORT_BUILD
    from outage_ledger.sources.tables import Tables
    from tests.compare import assert_same_rows

    t = Tables(spark, sf_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        counts = incident_keys(t.incidents).groupBy("camera_id", "zone_id").agg(F.count(F.lit(1)).alias("rows"))
        hot = hot_keys(counts, ["camera_id", "zone_id"]).collect()
        assert hot and max(r["_salts"] for r in hot) > 1
        got = penalty_report(t).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(got, duck.sql(PENALTY_REPORT_BUILD).df(), list(got.columns))
