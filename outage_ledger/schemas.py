"""Declared schemas of the source tables and of the stored results.

Tables are always read under these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "incidents": _struct(
        ("incident_id", L), ("camera_id", L), ("event_time", TS), ("message", S), ("details", S),
        ("category_id", L), ("status_id", L), ("zone_id", L), ("street_id", L), ("unit_id", L),
        ("waiver_id", L),
    ),
    "cameras": _struct(("camera_id", L), ("camera_name", S)),
    "nvrs": _struct(("nvr_id", L), ("nvr_alias", S), ("nvr_ip", S)),
    "nvr_channels": _struct(("camera_id", L), ("nvr_id", L)),
    "geo_links": _struct(
        ("camera_id", L), ("zone_id", L), ("street_id", L), ("building_id", L), ("unit_id", L)
    ),
    "streets": _struct(
        ("street_id", L), ("street_name", S), ("description", S), ("post_code", S),
        ("zone_ids", T.ArrayType(L, True)),
    ),
    "buildings": _struct(("building_id", L), ("building_name", S), ("contract", S)),
    "units": _struct(("unit_id", L), ("unit_name", S), ("unit_info", S)),
    "code_lists": _struct(("kind", S), ("code_id", L), ("code_name", S)),
    "waiver_changes": _struct(("seq", L), ("incident_id", L), ("waiver_id", L), ("requested_at", TS)),
    "users": _struct(
        ("user_id", L), ("username", S), ("role", S), ("created_at", TS), ("updated_at", TS),
        ("last_login_at", TS),
    ),
    "login_attempts": _struct(("log_id", L), ("username", S), ("action", S), ("event_time", TS)),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Kept beside the application's own tables: the report window that each waiver request was made from, and promised availabilities.
SOURCE_SCHEMAS["waiver_windows"] = _struct(("seq", L), ("start_time", TS), ("end_time", TS))

SOURCE_SCHEMAS["contract_targets"] = _struct(("target_id", L), ("contract", S), ("availability_target", T.DoubleType()))

# Column names used by the operational database the tables are exported from,
# mapped to ours.  A source that still carries them is renamed on load.
SOURCE_COLUMN_NAMES: dict[str, dict[str, str]] = {
    "incidents": {
        "IncidentLog_PRK": "incident_id", "inlSourceDevice_FRK": "camera_id",
        "inlDateTime_DTM": "event_time", "inlAlarmMessage_TXT": "message",
        "inlIncidentDetails_MEM": "details", "inlCategory_FRK": "category_id",
        "inlStatus_FRK": "status_id", "inlZone_FRK": "zone_id", "inlStreet_FRK": "street_id",
        "inlUnit_FRK": "unit_id", "inlSubSubCategory_FRK": "waiver_id",
    },
    "cameras": {"Camera_PRK": "camera_id", "camName_TXT": "camera_name"},
    "nvrs": {"NVR_PRK": "nvr_id", "nvrAlias_TXT": "nvr_alias", "nvrIPAddress_TXT": "nvr_ip"},
    "nvr_channels": {"nchCamera_FRK": "camera_id", "nchNVR_FRK": "nvr_id"},
    "geo_links": {
        "gclCamera_FRK": "camera_id", "gclZone_FRK": "zone_id", "gclStreet_FRK": "street_id",
        "gclBuilding_FRK": "building_id", "gclUnit_FRK": "unit_id",
    },
    "streets": {
        "Street_PRK": "street_id", "strName_TXT": "street_name",
        "strDescription_MEM": "description", "strPostCode_TXT": "post_code",
    },
    "buildings": {
        "Building_PRK": "building_id", "bldBuildingName_TXT": "building_name",
        "bldAlarmContractNumber_TXT": "contract",
    },
    "units": {"Unit_PRK": "unit_id", "untUnitName_TXT": "unit_name", "untOtherInfo_MEM": "unit_info"},
    "users": {
        "sluUserID_PRK": "user_id", "sluUsername_TXT": "username", "sluRole_TXT": "role",
        "sluLastCreated_DTM": "created_at", "sluLastUpdated_DTM": "updated_at",
        "sluLastLoggedIn_DTM": "last_login_at",
    },
}

INCIDENT_COLUMNS = [f.name for f in SOURCE_SCHEMAS["incidents"].fields]

REPORT_SCHEMA = _struct(
    ("nvr_id", L), ("nvr_alias", S), ("nvr_ip", S), ("camera_id", L), ("camera_name", S),
    ("zone_id", L), ("zone_name", S), ("street_id", L), ("street_name", S),
    ("building_id", L), ("building_name", S), ("unit_id", L), ("unit_name", S),
    ("incident_id", L), ("waiver_id", L), ("offline_time", TS), ("online_time", TS),
    ("effective_end_time", TS), ("offline_minutes", T.IntegerType()),
    ("penalty_amount", T.DecimalType(18, 2)),
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

# The CSV export leaves out the incident, the waiver and the effective end.
CSV_COLUMNS = [c for c in REPORT_COLUMNS if c not in ("incident_id", "waiver_id", "effective_end_time")]

BUILD_LOG_SCHEMA = _struct(
    ("start_time", TS), ("end_time", TS), ("built_at", TS), ("row_count", L),
    ("total_penalty", T.DecimalType(18, 2)), ("waiver_seq", L),
)

AUDIT_EVENT_SCHEMA = _struct(
    ("log_id", L), ("user_id", L), ("username", S), ("action", S), ("event_time", TS), ("ip", S),
    ("success", T.BooleanType()),
)
