"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import APP_FOLDER, shared_dir


def written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` under a new name in the shared folder and read it back.

    The copy cuts lineage and outlives lost executors.  Whoever owns the
    folder clears it; nothing here deletes it.
    """
    path = f"{shared_dir(spark)}/{APP_FOLDER}/llm/{name}-{uuid.uuid4().hex}"
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)
