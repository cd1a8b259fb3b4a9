"""Load source tables under their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outage_ledger.schemas import SOURCE_COLUMN_NAMES, SOURCE_SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rename a table's source columns to ours and cast to the declared types.

    Columns missing from the source come back as typed nulls; no row is
    dropped or changed.
    """
    renames = SOURCE_COLUMN_NAMES.get(table, {})
    present = {renames.get(c, c): c for c in df.columns}
    cols: list[Column] = []
    for field in SOURCE_SCHEMAS[table].fields:
        if field.name in present:
            cols.append(F.col(f"`{present[field.name]}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Column names and types of tables read in this process, by application, path and time of change.
_STORED_SCHEMAS: dict[tuple, StructType] = {}


def _stored_schema(spark: SparkSession, path: str) -> StructType:
    """A table's own columns and types, looked up once until the table changes."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    changed = at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).getModificationTime()
    key = (spark.sparkContext.applicationId, path, changed)
    if key not in _STORED_SCHEMAS:
        _STORED_SCHEMAS[key] = spark.read.parquet(path).schema
    return _STORED_SCHEMAS[key]


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``{root}/{table}.parquet`` under our names and the declared types.

    Columns may have our names or the source's, and other types that can be
    cast.  Others that are missing come back as nulls, but a table without its
    first declared column is refused.  Parquet splits the read by row groups,
    and filters and column selections made later reach the scan.
    """
    return read_files(spark, f"{root}/{table}.parquet", table)


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read any Parquet path that holds rows of ``table``, as ``read_source`` does."""
    stored, key = _stored_schema(spark, path), SOURCE_SCHEMAS[table].fields[0].name
    if key not in {SOURCE_COLUMN_NAMES.get(table, {}).get(c, c) for c in stored.names}:
        raise ValueError(f"{path} has no column {key}")
    return conform(spark.read.schema(stored).parquet(path), table)


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    source_table: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table from a relational database, split into key ranges.

    Each of ``partitions`` tasks reads one range of ``key`` (a source column
    name) between ``lower`` and ``upper``; the result is conformed to our
    names and types.
    """
    df = spark.read.jdbc(
        url, source_table, column=key, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )
    return conform(df, table)


class Tables:
    """Lazy access to the source tables of one dataset folder."""

    # Incident counts by day, camera, site and status, where a store keeps them.
    incident_counts: DataFrame | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._replaced: set[str] = set()

    def read(self, table: str) -> DataFrame:
        return read_source(self.spark, self.root, table)

    @cached_property
    def incidents(self) -> DataFrame:
        return self.read("incidents")

    @cached_property
    def cameras(self) -> DataFrame:
        return self.read("cameras")

    @cached_property
    def nvrs(self) -> DataFrame:
        return self.read("nvrs")

    @cached_property
    def nvr_channels(self) -> DataFrame:
        return self.read("nvr_channels")

    @cached_property
    def geo_links(self) -> DataFrame:
        return self.read("geo_links")

    @cached_property
    def streets(self) -> DataFrame:
        return self.read("streets")

    @cached_property
    def buildings(self) -> DataFrame:
        return self.read("buildings")

    @cached_property
    def units(self) -> DataFrame:
        return self.read("units")

    @cached_property
    def code_lists(self) -> DataFrame:
        return self.read("code_lists")

    @cached_property
    def waiver_changes(self) -> DataFrame:
        return self.read("waiver_changes")

    @cached_property
    def waiver_windows(self) -> DataFrame:
        return self.read("waiver_windows")

    @cached_property
    def contract_targets(self) -> DataFrame:
        return self.read("contract_targets")

    @cached_property
    def users(self) -> DataFrame:
        return self.read("users")

    @cached_property
    def login_attempts(self) -> DataFrame:
        return self.read("login_attempts")

    def with_incidents(self, incidents: DataFrame) -> "Tables":
        """The same tables with another incident log (for example, after waivers)."""
        return self.replaced(incidents=incidents)

    def with_waiver_changes(self, waiver_changes: DataFrame) -> "Tables":
        return self.replaced(waiver_changes=waiver_changes)

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same tables with some of them replaced by other frames.  Kept counts hold for their own incidents only."""
        other = Tables(self.spark, self.root)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k not in ("spark", "root")})
        if "incidents" in frames:
            other.incident_counts = None
        other.__dict__.update(frames)
        other._replaced = self._replaced | set(frames)
        return other

    def is_source(self, table: str) -> bool:
        """Whether a table is read from the folder, not replaced by another frame."""
        return table not in self._replaced
