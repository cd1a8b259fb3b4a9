"""Streaming readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outage_ledger.schemas import SOURCE_SCHEMAS


def table_stream(spark: SparkSession, table: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream new Parquet files of ``table`` dropped into ``path``, oldest first."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(path)
