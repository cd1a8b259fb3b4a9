"""Camera topology: site links, contract scope and recorders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outage_ledger.config import CONTRACT_CODE
from outage_ledger.functions.text import code_key
from outage_ledger.operators.skew import fixed_size


def code_names(code_lists: DataFrame, kind: str, id_col: str, name_col: str) -> DataFrame:
    """One lookup of ``code_lists`` (fixed size, so broadcast) as ``id_col, name_col``."""
    return fixed_size(
        code_lists.where(F.col("kind") == kind)
        .select(F.col("code_id").alias(id_col), F.col("code_name").alias(name_col))
        .dropDuplicates([id_col])
    )


LINK_COLUMNS = ("zone_id", "street_id", "building_id", "unit_id")


def link_order() -> Column:
    """Sorts a camera's site links; the first is the one used."""
    return F.struct(*[x for c in LINK_COLUMNS for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))])


def pick_site_link(geo_links: DataFrame) -> DataFrame:
    """Each camera's one site link, the lowest (zone, street, building, unit)
    with nulls last.  Exact repeats are identical, so the pick is deterministic.

    A ``groupBy`` with ``min`` of a sort struct: partially aggregated before the
    shuffle and free of per-camera windows.
    """
    return (
        geo_links.where(F.col("camera_id").isNotNull())
        .groupBy("camera_id")
        .agg(F.min(link_order()).alias("_link"))
        .select("camera_id", *[F.col(f"_link.{c}").alias(c) for c in LINK_COLUMNS])
    )


def is_contracted(contract, code: str = CONTRACT_CODE):
    """The contract, trailing spaces removed and ASCII case ignored, equals ``code``."""
    return F.coalesce(code_key(contract) == F.lit(code.upper()), F.lit(False))


def camera_sites(cameras: DataFrame, geo_links: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every camera with its picked link and its building's contract (nulls kept)."""
    link = pick_site_link(geo_links)
    b = buildings.select("building_id", "building_name", "contract", F.lit(True).alias("_building_found"))
    return (
        cameras.select("camera_id", "camera_name")
        .join(link.withColumn("_linked", F.lit(True)), "camera_id", "left")
        .join(b, "building_id", "left")
    )


def contracted_cameras(
    cameras: DataFrame,
    geo_links: DataFrame,
    buildings: DataFrame,
    streets: DataFrame,
    units: DataFrame,
    code_lists: DataFrame,
    contract_code: str = CONTRACT_CODE,
) -> DataFrame:
    """Cameras whose picked link's building holds the contract,
    with the link's ids and the zone, street, building and unit names.

    The link is picked before the contract test, so a camera whose other link
    is contracted stays out.
    """
    sites = (
        cameras.select("camera_id", "camera_name")
        .join(pick_site_link(geo_links), "camera_id", "inner")
        .join(buildings.select("building_id", "building_name", "contract"), "building_id", "inner")
        .where(is_contracted(F.col("contract"), contract_code))
    )
    return (
        sites.join(code_names(code_lists, "zone", "zone_id", "zone_name"), "zone_id", "left")
        .join(streets.select("street_id", "street_name"), "street_id", "left")
        .join(units.select("unit_id", "unit_name"), "unit_id", "left")
        .select(
            "camera_id", "camera_name", "zone_id", "zone_name", "street_id", "street_name",
            "building_id", "building_name", "unit_id", "unit_name",
        )
    )


def contract_exclusions(cameras: DataFrame, geo_links: DataFrame, buildings: DataFrame,
                        contract_code: str = CONTRACT_CODE) -> DataFrame:
    """Why each camera outside the report is excluded: the first reason of
    ``no_link``, ``no_building``, ``no_contract``, ``other_contract``."""
    s = camera_sites(cameras, geo_links, buildings)
    reason = (
        F.when(F.col("_linked").isNull(), "no_link")
        .when(F.col("_building_found").isNull(), "no_building")
        .when(F.col("contract").isNull(), "no_contract")
        .when(~is_contracted(F.col("contract"), contract_code), "other_contract")
    )
    return (
        s.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "camera_id", "reason",
            F.when(F.col("_building_found").isNotNull(), F.col("contract")).alias("contract"),
        )
    )


def camera_recorders(cameras: DataFrame, nvr_channels: DataFrame, nvrs: DataFrame) -> DataFrame:
    """One row per camera and bridge row (repeats kept), or one row with null
    recorder columns; the recorder id comes from ``nvrs`` so a dangling bridge
    row gives nulls."""
    ch = nvr_channels.where(F.col("camera_id").isNotNull()).select("camera_id", F.col("nvr_id").alias("_bridge_nvr"))
    rec = nvrs.select(F.col("nvr_id").alias("_bridge_nvr"), F.col("nvr_id"), "nvr_alias", "nvr_ip")
    return (
        cameras.select("camera_id")
        .join(ch, "camera_id", "left")
        .join(rec, "_bridge_nvr", "left")
        .select("camera_id", "nvr_id", "nvr_alias", "nvr_ip")
    )


def recorder_rows(nvr_channels: DataFrame, nvrs: DataFrame) -> DataFrame:
    """Bridge rows with the recorder's columns from ``nvrs`` (all null when the
    bridge's recorder is null or unknown); repeats kept."""
    rec = nvrs.select(F.col("nvr_id").alias("_bridge_nvr"), F.col("nvr_id"), "nvr_alias", "nvr_ip")
    return (
        nvr_channels.where(F.col("camera_id").isNotNull())
        .select("camera_id", F.col("nvr_id").alias("_bridge_nvr"))
        .join(rec, "_bridge_nvr", "left")
        .select("camera_id", "nvr_id", "nvr_alias", "nvr_ip")
    )


def channel_counts(nvr_channels: DataFrame) -> DataFrame:
    """Bridge rows per camera, repeats counted, and how many name a known recorder."""
    return nvr_channels.where(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(F.count(F.lit(1)).alias("channels"))


def cameras_without_recorder(contracted: DataFrame, nvr_channels: DataFrame, nvrs: DataFrame) -> DataFrame:
    """Contracted cameras whose bridge rows (if any) all lack a known recorder."""
    known = nvrs.select("nvr_id", F.lit(1).alias("_known"))
    per_cam = (
        nvr_channels.where(F.col("camera_id").isNotNull())
        .join(known, "nvr_id", "left")
        .groupBy("camera_id")
        .agg(F.count(F.lit(1)).alias("channels"), F.count("_known").alias("_usable"))
    )
    return (
        contracted.select("camera_id")
        .join(per_cam, "camera_id", "left")
        .where(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
        .select(
            "camera_id",
            F.coalesce(F.col("channels"), F.lit(0)).cast("long").alias("channels"),
            F.when(F.coalesce(F.col("channels"), F.lit(0)) == 0, "no_channel").otherwise("dangling_recorder").alias("reason"),
        )
    )


def zone_mismatch_incidents(incidents: DataFrame, contracted: DataFrame) -> DataFrame:
    """Incidents of contracted cameras whose zone is null or differs from the
    camera's linked zone; the report's (camera, zone) fan-out never reaches them.

    The camera side is one row per camera, so the join keeps the incident scan
    streaming; AQE splits a hot camera's partition of this inner join.
    """
    cams = contracted.select("camera_id", F.col("zone_id").alias("camera_zone_id"))
    return (
        incidents.where(F.col("camera_id").isNotNull())
        .select("incident_id", "camera_id", F.col("zone_id").alias("incident_zone_id"))
        .join(cams, "camera_id", "inner")
        .where(
            F.col("incident_zone_id").isNull()
            | F.col("camera_zone_id").isNull()
            | (F.col("incident_zone_id") != F.col("camera_zone_id"))
        )
        .select("incident_id", "camera_id", "incident_zone_id", "camera_zone_id")
    )
