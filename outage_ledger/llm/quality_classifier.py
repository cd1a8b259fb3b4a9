"""Grade documents with an ordinal regression on hashed text.

Ratings come in ordered grades.  One weight for each hashed text feature gives
a document a single value; ordered thresholds on that value separate the
grades (a cumulative-link model), so rarely given grades borrow strength from
the others.  The model gives the expected grade, and the probability of a
grade at or above a chosen one, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import Slice, documents, slices, word_hashes, words
from .labelled import labelled_sample

BITS = 14
BUCKETS = 1 << BITS
# Beside hashed features: words equal to the one, two and three before, and a constant for texts without any.
EXTRA = 4


class OrdinalModel(NamedTuple):
    """``weights`` of the features and ascending ``thresholds``; grade k is at least likely from threshold k - 1 on."""

    weights: np.ndarray
    thresholds: np.ndarray


def character_features(part: Slice) -> np.ndarray:
    """The hashed bucket of the three bytes that begin at each byte (fewer at the end of a text)."""
    d = part.data.astype(np.uint32)
    second, third = d * np.uint32(0x85EBCA77), d * np.uint32(0xC2B2AE3D)
    heads = part.offsets[part.offsets < len(d)]  # these bytes follow none, and the next ones only one
    second[heads] = third[heads] = 0
    third[heads[heads + 1 < len(d)] + 1] = 0
    code = d * np.uint32(0x9E3779B1)
    code[:-1] += second[1:]
    code[:-2] += third[2:]
    code ^= code >> np.uint32(15)
    return (code * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)


def repetition(part: Slice) -> np.ndarray:
    """For each text the share of words equal to the 1st, 2nd and 3rd before them, and 1 if it has no word."""
    w = words(part)
    hashes = word_hashes(part, w)
    n = len(part.offsets) - 1
    counts = np.diff(w.first)
    rows = np.repeat(np.arange(n), counts)
    out = np.zeros((n, EXTRA))
    for back in (1, 2, 3):
        same = (hashes[back:] == hashes[:-back]) & (rows[back:] == rows[:-back])
        out[:, back - 1] = np.bincount(rows[back:][same], minlength=n) / np.maximum(counts, 1)
    out[:, 3] = counts == 0
    return out


def values(part: Slice, weights: np.ndarray) -> np.ndarray:
    """The model's value of each text: the mean weight of its character features plus that of its repetition."""
    sizes = np.diff(part.offsets)
    sums = np.concatenate(([0.0], np.cumsum(weights[:BUCKETS][character_features(part)]))) if len(part.data) else np.zeros(1)
    return (sums[part.offsets[1:]] - sums[part.offsets[:-1]]) / np.maximum(sizes, 1) + repetition(part) @ weights[BUCKETS:]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def at_least(model: OrdinalModel, value: np.ndarray) -> np.ndarray:
    """Probability of each grade above the lowest, or a higher one; a column for each."""
    return _sigmoid(value[:, None] - model.thresholds[None, :])


def _sample_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of each non-zero feature of the sample, and the grades."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                codes, extra = character_features(part), repetition(part)
                found = []
                for i, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
                    counts = np.bincount(codes[a:b], minlength=BUCKETS)
                    at = np.flatnonzero(counts)
                    keys = np.concatenate((at, np.flatnonzero(extra[i]) + BUCKETS)).astype(np.uint16)
                    shares = np.concatenate((counts[at] / max(b - a, 1), extra[i][extra[i] > 0])).astype(np.float32)
                    found.append((keys.tobytes(), shares.tobytes()))
                keys, shares = zip(*found)
                label = batch.column("label").slice(part.first_row, len(found))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(shares), label], names=["keys", "shares", "label"])

    rows = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(run, "keys binary, shares binary, label int").toPandas()
    keys = [np.frombuffer(k, np.uint16) for k in rows["keys"]]
    empty = np.zeros(0)
    return (
        np.repeat(np.arange(len(keys)), [len(k) for k in keys]),
        np.concatenate([*keys, empty]).astype(np.int64),
        np.concatenate([*(np.frombuffer(s, np.float32) for s in rows["shares"]), empty]).astype(np.float64),
        rows["label"].to_numpy(np.int64),
    )


def fit_grades(sample: DataFrame, rounds: int = 150, ridge: float = 1e-5) -> OrdinalModel:
    """Fit the model to a bounded sample with the columns ``text`` and ``label`` (grades 0, 1, ...).

    Features are scaled to a like spread, and weights and thresholds follow
    the gradient of the likelihood with adaptive steps.  Thresholds stay
    ordered as each is the one before plus a positive gap.  Without rows, or
    with one grade only, every grade up to the highest seen is certain.
    """
    rows, keys, shares, grades = _sample_features(sample)
    top = int(grades.max()) if len(grades) else 0
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(BUCKETS + EXTRA), np.full(max(top, 1), -40.0))
    n, size = len(grades), BUCKETS + EXTRA
    scale = 1 / (np.sqrt(np.bincount(keys, shares**2, size) / n) + 1e-3)
    x = shares * scale[keys]
    weights = np.zeros(size)
    reached = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(reached / (1 - reached))
    free = np.concatenate((first[:1], np.log(np.maximum(np.diff(first), 1e-2))))  # first threshold, then log gaps
    state = [np.zeros((2, size)), np.zeros((2, top))]
    for step in range(1, rounds + 1):
        thresholds = np.cumsum(np.concatenate((free[:1], np.exp(free[1:]))))
        value = np.bincount(rows, x * weights[keys], n)
        above = np.concatenate((np.ones((n, 1)), _sigmoid(value[:, None] - thresholds), np.zeros((n, 1))), axis=1)
        pick = np.arange(n)
        high, low = above[pick, grades], above[pick, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        slope_high, slope_low = high * (1 - high) / chance, low * (1 - low) / chance
        toward = (slope_high - slope_low) / n
        at_thresholds = np.zeros(top)
        np.add.at(at_thresholds, grades[grades > 0] - 1, -slope_high[grades > 0] / n)
        np.add.at(at_thresholds, grades[grades < top], slope_low[grades < top] / n)
        later = np.cumsum(at_thresholds[::-1])[::-1]
        slopes = [np.bincount(keys, x * toward[rows], size) - ridge * weights, np.concatenate((later[:1], later[1:] * np.exp(free[1:])))]
        for target, slope, (mean, square) in zip((weights, free), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            target += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(weights * scale, np.cumsum(np.concatenate((free[:1], np.exp(free[1:])))))


def grade_documents(docs: DataFrame, model: OrdinalModel, least_grade: int = 1) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tail_probability`` (of ``least_grade`` or better) of every document.

    Null and empty texts are graded like texts without a word; repeated rows
    get equal grades.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for part in slices(batch.column("text")):
                chances = at_least(fitted, values(part, fitted.weights))
                ids = batch.column("doc_id").slice(part.first_row, len(chances))
                tail = chances[:, least_grade - 1] if least_grade else np.ones(len(chances))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(chances.sum(axis=1)), pa.array(tail)], names=["doc_id", "expected_grade", "tail_probability"]
                )

    return documents(docs).mapInArrow(run, "doc_id long, expected_grade double, tail_probability double")


def fit_ratings(docs: DataFrame, labels: DataFrame, most_rated: int = 5_000) -> OrdinalModel:
    """Fit on at most ``most_rated`` rated documents.

    Grades: 0 for text of poor quality, 1 for sound but toxic text, 2 for sound text.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return fit_grades(labelled_sample(docs, labels, grade, most_rated))


def select_documents(docs: DataFrame, model: OrdinalModel, least_grade: int = 1) -> DataFrame:
    """The rows of ``docs``, with all columns, whose grade is likelier than not ``least_grade`` or better."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def tail(texts: pd.Series) -> pd.Series:
        found = [at_least(shared.value, values(part, shared.value.weights))[:, least_grade - 1] for part in slices(pa.array(texts, pa.string()))]
        return pd.Series(np.concatenate([*found, np.zeros(0)]))

    return docs.where(tail("text") >= 0.5)


def document_grades(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade every document; ``selected`` says whether grade 1 or better is likelier than not."""
    return grade_documents(docs, fit_ratings(docs, labels)).withColumn("selected", F.col("tail_probability") >= 0.5)


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to train on."""
    return document_grades(spark, *(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels")))
