"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, most_rows: int, usable: Column | None = None) -> DataFrame:
    """At most ``most_rows`` documents with a known ``label``, as ``doc_id``, ``text`` and ``label``.

    Rows are chosen by a hash of their id, so the sample is the same in every
    run and doesn't favour any part of the table.  ``usable`` restricts the
    ids that may be learned from.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), label.alias("label")).where("doc_id is not null and label is not null")
    if usable is not None:
        known = known.where(usable)
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id"  # at most most_rows ids
    )
