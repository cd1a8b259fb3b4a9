"""Loading, auditing and account jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outage_ledger.operators import audit, quality
from outage_ledger.schemas import AUDIT_EVENT_SCHEMA, SOURCE_TABLES
from outage_ledger.session import dataset_store
from outage_ledger.sources import ingest
from outage_ledger.sources.tables import Tables


def source_table_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and store every source table under its declared schema; one summary row each."""
    store = dataset_store(spark, source_dir)
    loaded = ingest.load_tables(Tables(spark, source_dir), f"{store}/loaded")
    return quality.load_summary(loaded, SOURCE_TABLES)


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and repeated keys, repeated rows and dangling references; the table is also stored."""
    store = dataset_store(spark, source_dir)
    path = f"{store}/audits/source_keys"
    quality.key_audit(Tables(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incident_log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the incident files into the stored log (quarantining unusable rows); returns the log."""
    store = dataset_store(spark, source_dir)
    return ingest.ingest_incidents(spark, f"{source_dir}/incidents.parquet", f"{store}/ingest")


def audit_log_dir(store: str) -> str:
    return f"{store}/audit_log"


def append_audit_events(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Append events whose log id is not yet in the audit log, so a rerun after
    a stop appends each attempt once; returns the whole log."""
    try:
        existing = spark.read.schema(AUDIT_EVENT_SCHEMA).parquet(path).select("log_id")
        events = events.join(existing, "log_id", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    events.write.mode("append").parquet(path)
    return spark.read.schema(AUDIT_EVENT_SCHEMA).parquet(path)


def login_audit_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn login calls into audit events and append them to the stored audit log."""
    t = Tables(spark, source_dir)
    return append_audit_events(spark, audit.audit_events(t.login_attempts, t.users),
                               audit_log_dir(dataset_store(spark, source_dir)))


def last_login_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update every account's last login from the audit events and store the users table."""
    t = Tables(spark, source_dir)
    path = f"{dataset_store(spark, source_dir)}/users"
    audit.last_logins(t.users, audit.audit_events(t.login_attempts, t.users)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def user_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts and audit events breaking the account rules."""
    t = Tables(spark, source_dir)
    return audit.constraint_violations(t.users, audit.audit_events(t.login_attempts, t.users))


def login_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logins, failures and logouts per account and day."""
    t = Tables(spark, source_dir)
    return audit.daily_activity(audit.audit_events(t.login_attempts, t.users))
