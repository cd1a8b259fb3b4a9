"""Approximate statistics within their stated error, and recorder groups
against a union-find over the same tables."""

import math

import pandas as pd

from outage_ledger.plans import incident_jobs, master_data


def _within(est: int, exact: int) -> bool:
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_cameras_by_zone(spark, sf_dir, duck):
    got = incident_jobs.approx_distinct_cameras_by_zone(spark, sf_dir).toPandas()
    want = duck.sql("SELECT zone_id, count(*) AS n, count(DISTINCT camera_id) AS c FROM incidents "
                    "WHERE camera_id IS NOT NULL GROUP BY zone_id").df()
    m = got.merge(want, on="zone_id", how="outer")
    assert len(m) == len(want) == len(got)
    assert (m["incidents"] == m["n"]).all()
    assert all(_within(int(e), int(x)) for e, x in zip(m["cameras"], m["c"]))


def test_daily_active_cameras(spark, sf_dir, duck):
    got = incident_jobs.approx_daily_active_cameras(spark, sf_dir).toPandas()
    want = duck.sql("SELECT CAST(event_time AS DATE) AS day, count(*) AS n, count(DISTINCT camera_id) AS c "
                    "FROM incidents WHERE camera_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1").df()
    got["day"] = pd.to_datetime(got["day"])
    want["day"] = pd.to_datetime(want["day"])
    m = got.merge(want, on="day", how="outer")
    assert len(m) == len(want) == len(got)
    assert (m["incidents"] == m["n"]).all()
    assert all(_within(int(e), int(x)) for e, x in zip(m["cameras"], m["c"]))


def test_noisy_cameras(spark, sf_dir, duck):
    got = incident_jobs.approx_noisy_cameras(spark, sf_dir).toPandas().set_index("camera_id")["approx_incidents"]
    counts = duck.sql("SELECT camera_id, count(*) AS c FROM incidents WHERE camera_id IS NOT NULL GROUP BY 1").df()
    n = counts["c"].sum()
    share = dict(zip(counts["camera_id"], counts["c"] / n))
    exact = dict(zip(counts["camera_id"], counts["c"]))
    assert {c for c, s in share.items() if s >= 0.01} <= set(got.index)
    assert all(share[c] >= 0.009 for c in got.index)
    assert all(abs(got[c] - exact[c]) <= 0.001 * n for c in got.index)


def test_outage_quantiles(spark, sf_dir):
    eps = incident_jobs.outage_episodes(spark, sf_dir).toPandas()
    eps = eps[eps["offline_minutes"].notna()]
    eps["month"] = pd.to_datetime(eps["offline_time"]).dt.to_period("M").dt.start_time.dt.date
    got = incident_jobs.approx_outage_minutes_quantiles(spark, sf_dir).toPandas()
    for _, row in got.iterrows():
        vals = sorted(eps.loc[eps["month"] == row["month_start"], "offline_minutes"].astype(int))
        n = len(vals)
        assert row["episodes"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and any(abs(r - rank) <= 0.01 * n + 1 for r in ranks)


def test_recorder_groups_match_union_find(spark, sf_dir, duck):
    got = master_data.recorder_camera_groups(spark, sf_dir).toPandas().set_index("camera_id")
    cams = [int(c) for c in duck.sql("SELECT camera_id FROM cameras").df()["camera_id"]]
    edges = duck.sql("SELECT DISTINCT ch.camera_id, ch.nvr_id FROM nvr_channels ch "
                     "JOIN cameras c ON c.camera_id = ch.camera_id JOIN nvrs n ON n.nvr_id = ch.nvr_id").df()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, r in zip(edges["camera_id"], edges["nvr_id"]):
        parent[find(("c", int(c)))] = find(("r", int(r)))
    groups = {}
    for c in cams:
        groups.setdefault(find(("c", c)), []).append(c)
    recs = {}
    for r in edges["nvr_id"]:
        recs.setdefault(find(("r", int(r))), set()).add(int(r))
    assert len(got) == len(cams)
    for root, members in groups.items():
        for c in members:
            assert got.loc[c, "group_id"] == min(members)
            assert got.loc[c, "group_cameras"] == len(members)
            assert got.loc[c, "group_recorders"] == len(recs.get(root, ()))
