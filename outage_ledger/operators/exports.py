"""Report exports: CSV file, printable text table and display text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outage_ledger.functions.timecalc import time_text
from outage_ledger.schemas import CSV_COLUMNS, REPORT_SCHEMA

TIME_TEXT_LENGTH = len("yyyy-MM-dd HH:mm")
CSV_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Texts may hold line breaks, so each file is read back by a single task.
CSV_ROWS_PER_FILE = 500_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIME,
}


def export_order(report: DataFrame, cap: int | None = None) -> DataFrame:
    """Incident id descending with nulls last (the screen sort is ignored);
    the first ``cap`` rows when a cap is asked for."""
    ordered = report.orderBy(F.col("incident_id").desc_nulls_last())
    return ordered.limit(int(cap)) if cap is not None else ordered


def write_csv(report: DataFrame, path: str, cap: int | None = None) -> str:
    """One CSV file set with a header and the 17 export columns.

    A null is an empty field and an empty text a quoted empty field; fields
    holding commas, quotes or line breaks are quoted with quotes doubled;
    spaces are kept and times keep microseconds.  The header is written even
    when there are no rows."""
    rows = export_order(report, cap).select(*CSV_COLUMNS)
    rows.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)
    return path


def csv_schema() -> T.StructType:
    by_name = {f.name: f for f in REPORT_SCHEMA.fields}
    return T.StructType([by_name[c] for c in CSV_COLUMNS])


# Reading: an unquoted empty field is null and a quoted one an empty text.  The
# reader marks unquoted empty fields with the null text, so a marker no export
# contains keeps the two apart; line breaks inside quotes are kept as written.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "timestampNTZFormat": CSV_TIME,
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV back with the export's declared types."""
    return spark.read.schema(csv_schema()).options(**CSV_READ_OPTIONS).csv(path)


def money_text(c) -> F.Column:
    """Two decimals, no grouping: the decimal's own text form."""
    return c.cast("decimal(18,2)").cast("string")


def print_table(report: DataFrame, cap: int | None = None) -> DataFrame:
    """The nine text columns of the printable report."""
    r = export_order(report, cap)
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    when = lambda c: F.coalesce(F.substring(F.col(c).cast("string"), 1, TIME_TEXT_LENGTH), F.lit(""))
    return r.select(
        text("nvr_alias").alias("nvr_alias"), text("camera_name").alias("camera_name"),
        text("zone_name").alias("zone_name"), text("street_name").alias("street_name"),
        text("unit_name").alias("unit_name"), when("offline_time").alias("offline_time"),
        when("online_time").alias("online_time"),
        F.coalesce(F.col("offline_minutes").cast("string"), F.lit("0")).alias("offline_minutes"),
        F.coalesce(money_text(F.col("penalty_amount")), F.lit("0.00")).alias("penalty_amount"),
    )


DISPLAY_DATE = "dd MMM yyyy"


def display_table(report: DataFrame) -> DataFrame:
    """Every report column as display text; null is ``N/A``, money is
    ``₹ 0.00`` and times use a fixed readable pattern."""
    cols = []
    for f in REPORT_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "penalty_amount":
            v = F.concat(F.lit("₹ "), money_text(c))
        elif isinstance(f.dataType, T.TimestampNTZType):
            v = F.concat(F.date_format(F.to_date(c), DISPLAY_DATE), F.lit(", "), time_text(c))
        else:
            v = c.cast("string")
        cols.append(F.coalesce(v, F.lit("N/A")).alias(f.name))
    return report.select(*cols)
