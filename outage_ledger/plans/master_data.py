"""Master-data listings for menus and detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outage_ledger.operators import dimensions
from outage_ledger.operators.graph import camera_groups
from outage_ledger.session import shared_dir
from outage_ledger.sources.tables import Tables


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone, street and unit options, numbered by name within each kind."""
    t = Tables(spark, source_dir)
    return dimensions.filter_options(t.code_lists, t.streets, t.units)


def zone_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """All zones by name with their count."""
    return dimensions.zone_details(Tables(spark, source_dir).code_lists)


def street_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """All streets with each zone they belong to, by name, with the row count."""
    t = Tables(spark, source_dir)
    return dimensions.street_details(t.streets, t.code_lists)


def unit_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """All units with their other information, by name, with the count."""
    return dimensions.unit_details(Tables(spark, source_dir).units)


def waiver_category_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The waiver reasons as stored."""
    return dimensions.waiver_categories(Tables(spark, source_dir).code_lists)


def recorder_camera_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cameras grouped by shared recorders: group id, cameras and recorders per group."""
    shared_dir(spark)
    t = Tables(spark, source_dir)
    return camera_groups(t.cameras, t.nvr_channels, t.nvrs)
