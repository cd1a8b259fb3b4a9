"""Change logs with snapshots give each key's latest row, and replays are idempotent."""

import random
import tempfile

from outage_ledger.streaming.sinks import latest_by_key, write_changes


def test_latest_by_key_with_snapshots_and_replays(spark):
    rng = random.Random(5)
    path = tempfile.mkdtemp(prefix="changes-") + "/log"
    truth = {}
    for batch in range(7):
        rows = [(rng.choice([1, 2, 3, None]), rng.randint(0, 100)) for _ in range(6)]
        latest = {}
        for k, v in rows:
            latest[k] = v
        df = spark.createDataFrame(list(latest.items()), "k long, v long")
        write_changes(df, path, batch, ["k"], snapshot_every=2)
        if batch == 4:
            write_changes(df, path, batch, ["k"], snapshot_every=2)
        truth.update(latest)
    got = {r.k: r.v for r in latest_by_key(spark, path, ["k"]).collect()}
    assert got == truth
