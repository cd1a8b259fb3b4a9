"""Data-quality jobs: report row checks and source key audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_RULES = (
    ("missing_recorder", "nvr_id"),
    ("missing_camera", "camera_id"),
    ("missing_penalty", "penalty_amount"),
)


def report_violations(report: DataFrame) -> DataFrame:
    """One row per broken rule per report row (recorder, camera and penalty are
    required); nothing is dropped from the report itself."""
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(rule)) for rule, c in REPORT_RULES]))
    return report.select("camera_id", "incident_id", "nvr_alias", F.explode(broken).alias("rule"))


# Keys audited for nulls and repeats: the first column of each keyed table.
KEYED_TABLES = {
    "incidents": "incident_id", "cameras": "camera_id", "nvrs": "nvr_id", "streets": "street_id",
    "buildings": "building_id", "units": "unit_id", "waiver_changes": "seq", "users": "user_id",
    "login_attempts": "log_id",
}
BRIDGE_TABLES = ("nvr_channels", "geo_links")

# Id references checked for dangling values: (table, column, target table,
# target column, code-list kind or None).  Usernames are matched, not keyed,
# so login attempts are not audited here.
REFERENCES = (
    ("incidents", "camera_id", "cameras", "camera_id", None),
    ("incidents", "zone_id", "code_lists", "code_id", "zone"),
    ("incidents", "street_id", "streets", "street_id", None),
    ("incidents", "unit_id", "units", "unit_id", None),
    ("incidents", "category_id", "code_lists", "code_id", "category"),
    ("incidents", "status_id", "code_lists", "code_id", "status"),
    ("incidents", "waiver_id", "code_lists", "code_id", "waiver"),
    ("nvr_channels", "camera_id", "cameras", "camera_id", None),
    ("nvr_channels", "nvr_id", "nvrs", "nvr_id", None),
    ("geo_links", "camera_id", "cameras", "camera_id", None),
    ("geo_links", "zone_id", "code_lists", "code_id", "zone"),
    ("geo_links", "street_id", "streets", "street_id", None),
    ("geo_links", "building_id", "buildings", "building_id", None),
    ("geo_links", "unit_id", "units", "unit_id", None),
    ("streets", "zone_ids", "code_lists", "code_id", "zone"),
    ("waiver_changes", "incident_id", "incidents", "incident_id", None),
    ("waiver_changes", "waiver_id", "code_lists", "code_id", "waiver"),
)


def _row(table: str, column: str, check: str, count_col) -> list:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check"),
            F.coalesce(count_col, F.lit(0)).cast("long").alias("violations")]


def key_audit(tables) -> DataFrame:
    """Null keys, repeated keys, repeated bridge rows and dangling references.

    Every check is an aggregate (repeats via ``groupBy`` of the key, dangling
    values via an anti-join against the distinct target keys), so no table
    passes through one task."""
    parts = []
    for table, key in KEYED_TABLES.items():
        df = tables.read(table)
        parts.append(df.agg(F.count_if(F.col(key).isNull()).alias("n")).select(*_row(table, key, "null_key", F.col("n"))))
        rep = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c")).where("c > 1")
        parts.append(rep.agg(F.sum("c").alias("n")).select(*_row(table, key, "repeated_key", F.col("n"))))
    for table in BRIDGE_TABLES:
        df = tables.read(table)
        dupes = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c")).where("c > 1")
        parts.append(dupes.agg(F.sum(F.col("c") - 1).alias("n")).select(*_row(table, "*", "repeated_row", F.col("n"))))
    for table, col, target, tcol, kind in REFERENCES:
        src = tables.read(table)
        values = (src.select(F.explode(col).alias("_v")) if col == "zone_ids" else src.select(F.col(col).alias("_v")))
        values = values.where(F.col("_v").isNotNull())
        tgt = tables.read(target)
        if kind is not None:
            tgt = tgt.where(F.col("kind") == kind)
        keys = tgt.select(F.col(tcol).alias("_v")).distinct()
        dangling = values.join(keys, "_v", "left_anti")
        parts.append(dangling.agg(F.count(F.lit(1)).alias("n")).select(*_row(table, col, "dangling", F.col("n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_summary(tables, names) -> DataFrame:
    """Row count and null first-column count of every loaded table."""
    parts = []
    for name in names:
        df = tables.read(name)
        first = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(first).isNull()).alias("null_first")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.col("null_first").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
