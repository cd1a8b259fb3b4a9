"""Monthly settlement: from delivered extracts to what each work package is charged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_ledger.functions.money import MONEY, money_sum, penalty_amount
from outage_ledger.plans.incident_store import kept_tables, merge_waivers
from outage_ledger.plans.store import backfill_months, read_windows
from outage_ledger.sources.ingest import ingest_incidents
from outage_ledger.sources.tables import Tables


def settle_months(t: Tables, store: str, as_of) -> DataFrame:
    """Settle every month that the delivered incidents cover.

    ``t`` reads the extracts, under the source's column names or ours.  Its
    incident files are loaded once each, with unusable rows quarantined; waivers
    are merged into the log; each month's report is built from that log, stored
    and logged.  Per month and work package, waived rows count at what they
    would cost without the waiver.
    """
    delivered = ingest_incidents(t.spark, f"{t.root}/incidents.parquet", f"{store}/ingest").drop("event_date")
    _, seq = merge_waivers(t.with_incidents(delivered), store)
    months = backfill_months(kept_tables(t, store), store, as_of, waiver_seq=seq)
    forgone = F.when(F.col("waiver_id").isNotNull(), penalty_amount(F.col("offline_minutes")))
    return (
        read_windows(t.spark, store, months)
        .groupBy(F.to_date("window_start").alias("month_start"), "unit_id")
        .agg(
            F.max("unit_name").alias("unit_name"), F.countDistinct("camera_id").alias("cameras"),
            F.countDistinct(F.when(F.col("penalty_amount") > 0, F.col("camera_id"))).alias("cameras_penalized"),
            money_sum(forgone).alias("waived_penalty"), money_sum(F.col("penalty_amount")).alias("net_penalty"))
        .select("month_start", "unit_id", "unit_name", "cameras", "cameras_penalized",
                (F.col("net_penalty") + F.col("waived_penalty")).cast(MONEY).alias("gross_penalty"), "waived_penalty", "net_penalty")
    )
