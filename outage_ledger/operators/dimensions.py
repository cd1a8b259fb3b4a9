"""Dimension listings for the filter menus and master-data pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_ledger.operators.paging import global_ordinal, with_count
from outage_ledger.operators.topology import code_names


def name_order(name: str, id_col: str, *more) -> list:
    """Name with case ignored, nulls first, then the id."""
    return [F.lower(F.col(name)).asc_nulls_first(), F.col(id_col).asc_nulls_first(), *more]


def filter_options(code_lists: DataFrame, streets: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct (id, name) options of zones, streets and units, numbered by
    name within each kind."""
    kinds = [
        ("zone", code_lists.where(F.col("kind") == "zone").select(F.col("code_id").alias("id"), F.col("code_name").alias("name"))),
        ("street", streets.select(F.col("street_id").alias("id"), F.col("street_name").alias("name"))),
        ("unit", units.select(F.col("unit_id").alias("id"), F.col("unit_name").alias("name"))),
    ]
    parts = [
        global_ordinal(df.distinct(), name_order("name", "id")).select(F.lit(kind).alias("kind"), "id", "name", "ordinal")
        for kind, df in kinds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_details(code_lists: DataFrame) -> DataFrame:
    """Every zone code with its ordinal by name and the zone count."""
    zones = code_lists.where(F.col("kind") == "zone").select(
        F.col("code_id").alias("zone_id"), F.col("code_name").alias("zone_name"))
    ranked = global_ordinal(zones, name_order("zone_name", "zone_id"))
    return with_count(ranked, zones, "total_count").select("zone_id", "zone_name", "ordinal", "total_count")


def street_details(streets: DataFrame, code_lists: DataFrame) -> DataFrame:
    """One row per zone a street belongs to (repeats kept), or one row
    with a null zone for a street with none; ordered by street name."""
    exploded = streets.select(
        "street_id", "street_name", "description", "post_code", F.explode_outer("zone_ids").alias("zone_id"))
    named = exploded.join(code_names(code_lists, "zone", "zone_id", "zone_name"), "zone_id", "left")
    ranked = global_ordinal(named, name_order("street_name", "street_id", F.col("zone_id").asc_nulls_first()))
    return with_count(ranked, exploded, "total_count").select(
        "street_id", "street_name", "description", "post_code", "zone_id", "zone_name", "ordinal", "total_count")


def unit_details(units: DataFrame) -> DataFrame:
    """Every unit with its other information, by name, and the unit count."""
    ranked = global_ordinal(units.select("unit_id", "unit_name", "unit_info"), name_order("unit_name", "unit_id"))
    return with_count(ranked, units, "total_count").select("unit_id", "unit_name", "unit_info", "ordinal", "total_count")


def waiver_categories(code_lists: DataFrame) -> DataFrame:
    """The waiver reasons as stored, neither sorted nor deduplicated."""
    return code_lists.where(F.col("kind") == "waiver").select(
        F.col("code_id").alias("waiver_id"), F.col("code_name").alias("waiver_name"))
