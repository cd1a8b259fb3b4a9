"""Camera groups linked through shared recorders (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recorder_edges(cameras: DataFrame, nvr_channels: DataFrame, nvrs: DataFrame) -> DataFrame:
    """Distinct (camera, recorder) edges whose ends both exist."""
    return (
        nvr_channels.join(cameras.select("camera_id"), "camera_id", "left_semi")
        .join(nvrs.select("nvr_id"), "nvr_id", "left_semi")
        .select("camera_id", "nvr_id")
        .distinct()
    )


def camera_groups(cameras: DataFrame, nvr_channels: DataFrame, nvrs: DataFrame) -> DataFrame:
    """Label every camera with the smallest camera id reachable through
    recorders, plus its group's camera and recorder counts.

    Min-label propagation on the bipartite camera-recorder graph: each round,
    a recorder takes the smallest label of its cameras and a camera the
    smallest label of its recorders (both partially aggregated, so a recorder
    with many cameras is no hot spot); then every camera also takes its
    label's own label (pointer jumping), so long chains of cameras collapse in
    a logarithmic number of rounds.  Rounds stop when no label changes.
    Each round's labels (one row per camera) are checkpointed to the session's
    checkpoint folder, which keeps plans small and lets a lost executor's work
    be read back instead of recomputed.
    """
    edges = recorder_edges(cameras, nvr_channels, nvrs).cache()
    labels = cameras.select("camera_id", F.col("camera_id").alias("label"))
    while True:
        rec = edges.join(labels, "camera_id").groupBy("nvr_id").agg(F.min("label").alias("rlabel"))
        pulled = edges.join(rec, "nvr_id").groupBy("camera_id").agg(F.min("rlabel").alias("plabel"))
        stepped = labels.join(pulled, "camera_id", "left").select(
            "camera_id", "label", F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("_l1")
        ).persist()
        jumped = stepped.select(F.col("camera_id").alias("_l1"), F.col("_l1").alias("_l2"))
        new = stepped.join(jumped, "_l1", "left").select(
            "camera_id", F.least(F.col("_l1"), F.coalesce(F.col("_l2"), F.col("_l1"))).alias("new_label"),
            "label").select(
            "camera_id", F.col("new_label").alias("label"), (F.col("new_label") < F.col("label")).alias("_moved"))
        new = new.checkpoint()
        stepped.unpersist()
        moved = new.where(F.col("_moved")).limit(1).count()
        labels = new.select("camera_id", "label")
        if moved == 0:
            break
    group_cams = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_cameras"))
    group_recs = edges.join(labels, "camera_id").groupBy("label").agg(F.countDistinct("nvr_id").alias("group_recorders"))
    return (
        labels.join(group_cams, "label")
        .join(group_recs, "label", "left")
        .select("camera_id", F.col("label").alias("group_id"), F.col("group_cameras").cast("long"),
                F.coalesce(F.col("group_recorders"), F.lit(0)).cast("long").alias("group_recorders"))
    )
