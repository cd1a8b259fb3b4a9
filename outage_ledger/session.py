"""Session helpers: the shared folder for written tables, and a local session."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

APP_FOLDER = "outage_ledger"
# Version of the stored-result layout; a new layout never reads an older one.
STORE_LAYOUT = "layout-4"


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and lineage checkpoints go there, so they survive the loss
    of any executor.  A checkpoint folder set on the context is used next.
    Only a local-mode session with neither gets a fresh folder of its own; a
    cluster must name one.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = _LOCAL_DIRS.get(sc.applicationId) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="outage-ledger-")
    _LOCAL_DIRS[sc.applicationId] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def dataset_store(spark: SparkSession, source_dir: str) -> str:
    """Folder for the stored results derived from one source dataset, a local path or a URI."""
    place = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{APP_FOLDER}/{STORE_LAYOUT}/{tag}"


def local_session(cores: int = 8, app: str = "outage-ledger") -> SparkSession:
    """A local session tuned like the cluster jobs: AQE with skew splitting on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # A local disk lists the days of a log faster than a Spark job does.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
        .getOrCreate()
    )
