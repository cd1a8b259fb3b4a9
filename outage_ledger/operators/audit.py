"""Account audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_ledger.config import AUDIT_IP, KNOWN_ROLES, USERNAME_MAX_LENGTH, USERNAME_MIN_LENGTH
from outage_ledger.functions.text import name_key


def resolve_users(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """The lowest user id whose username equals the attempt's, ignoring case
    and trailing spaces; 0 for an unknown name."""
    ids = users.groupBy(name_key(F.col("username")).alias("_key")).agg(F.min("user_id").alias("_uid"))
    return attempts.withColumn("_key", name_key(F.col("username"))).join(ids, "_key", "left").withColumn(
        "user_id", F.coalesce(F.col("_uid"), F.lit(0)).cast("long")).drop("_key", "_uid")


def audit_events(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """One audit event per login call; only ``Failed`` is unsuccessful."""
    return resolve_users(attempts, users).select(
        "log_id", "user_id", "username", "action", "event_time", F.lit(AUDIT_IP).alias("ip"),
        F.coalesce(F.col("action") != F.lit("Failed"), F.lit(True)).alias("success"),
    )


def last_logins(users: DataFrame, events: DataFrame) -> DataFrame:
    """Each account's last login becomes the later of the stored time and
    its latest ``Login`` event; failures and logouts never count."""
    latest = events.where(F.col("action") == "Login").groupBy("user_id").agg(F.max("event_time").alias("_new"))
    return users.join(latest, "user_id", "left").select(
        "user_id", "username", "role", "created_at", "updated_at",
        F.greatest(F.col("last_login_at"), F.col("_new")).alias("last_login_at"))


def constraint_violations(users: DataFrame, events: DataFrame) -> DataFrame:
    """Duplicate usernames (case and trailing spaces ignored; every such
    row), usernames outside 3 to 50 characters, unknown roles, and audit events
    tied to no account (user 0 included).  One row per broken rule."""
    dup_keys = users.groupBy(name_key(F.col("username")).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    dups = users.withColumn("_key", name_key(F.col("username"))).join(dup_keys, "_key", "left_semi").select(
        F.lit("user").alias("entity"), F.col("user_id").alias("id"), F.lit("duplicate_username").alias("rule"))
    n = F.length("username")
    lengths = users.where((n < USERNAME_MIN_LENGTH) | (n > USERNAME_MAX_LENGTH)).select(
        F.lit("user").alias("entity"), F.col("user_id").alias("id"), F.lit("username_length").alias("rule"))
    roles = users.where(~F.coalesce(name_key(F.col("role")).isin([r.lower() for r in KNOWN_ROLES]), F.lit(False))).select(
        F.lit("user").alias("entity"), F.col("user_id").alias("id"), F.lit("invalid_role").alias("rule"))
    orphans = events.join(users.select("user_id"), "user_id", "left_anti").select(
        F.lit("auth_event").alias("entity"), F.col("log_id").alias("id"), F.lit("unknown_user").alias("rule"))
    return dups.unionByName(lengths).unionByName(roles).unionByName(orphans)


def daily_activity(events: DataFrame) -> DataFrame:
    """Logins, failures, logouts and distinct username spellings per account and day."""
    return events.groupBy("user_id", F.to_date("event_time").alias("day")).agg(
        F.count_if(F.col("action") == "Login").alias("logins"),
        F.count_if(F.col("action") == "Failed").alias("failures"),
        F.count_if(F.col("action") == "Logout").alias("logouts"),
        F.countDistinct("username").alias("distinct_usernames"),
    )
