"""Mine hard negatives: rows of another label that score almost as high as an anchor's true neighbours.

Scores are inner products of integer vectors, and most of them are never
computed.  Each vector is rotated and described by a few one-bit codes: the
signs of what the codes before leave over, each stored with its alignment, the
vector's extent along the code.  Counting common bits estimates a score, and by
the Cauchy-Schwarz inequality the estimate is off by no more than products of
known lengths.  Rows whose interval can still hold a result are scored exactly,
so the results are those of a full search.

Anchors and rows meet in blocks of hashed ids, so neither a frequent label nor
many copies of a vector make one task larger than the others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import written

ROWS_PER_BLOCK = 1 << 14
ANCHORS_PER_BLOCK = 1 << 12
# One-bit codes of each row, and bits of each component of an anchor.
CODES = 4
ANCHOR_BITS = 6
# Scores estimated at once.
TILE = 1 << 18
# Larger components could let a score overflow 64 bits.
LARGEST = 1 << 26
# Far more than rounding errors, relative to the lengths of both vectors.
SLACK = 1e-5

CODED = "vec_id long, label long, vector binary, codes binary, aligned binary, rest double"


class Coded(NamedTuple):
    """Rows in order of label and id; ``codes`` holds 64-bit words by code and row, ``rest`` the length no code describes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    aligned: np.ndarray
    rest: np.ndarray

    def part(self, rows: slice) -> Coded:
        return Coded(self.ids[rows], self.labels[rows], self.vectors[rows], self.codes[:, rows], self.aligned[:, rows], self.rest[rows])

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, (label, label + 1)))


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every run.  It spreads each vector's length over all signs."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((dimensions, dimensions)))[0]


def packed_bits(bits: np.ndarray) -> np.ndarray:
    """The last axis as 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes by row and code, their alignments, and the length that is left.

    A code, as signs scaled to length 1, is subtracted as often as it goes
    into what is left; this leaves a shorter vector for the next code.
    """
    rest, words, aligned = vectors @ turn, [], []
    for _ in range(CODES):
        bits = rest >= 0
        unit = np.where(bits, 1.0, -1.0) / np.sqrt(len(turn))
        extent = (rest * unit).sum(axis=1)
        rest = rest - extent[:, None] * unit
        words.append(packed_bits(bits))
        aligned.append(extent)
    return np.stack(words, axis=1), np.stack(aligned, axis=1), np.linalg.norm(rest, axis=1)


def estimates(anchors: np.ndarray, rows: Coded, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated scores of anchors and rows, and the most by which each can be off.

    An anchor's rotated components are rounded to ``ANCHOR_BITS`` bits.  The
    bits that a code shares with each of their planes give its inner product.
    """
    turned, size = anchors @ turn, len(turn)
    low = turned.min(axis=1)
    step = np.maximum(turned.max(axis=1) - low, 1e-9) / (2**ANCHOR_BITS - 1)
    levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
    lost = np.linalg.norm(turned - low[:, None] - levels * step[:, None], axis=1)
    planes = packed_bits((levels[:, None, :] >> np.arange(ANCHOR_BITS)[:, None]) & 1 > 0)

    column = lambda x: x.astype(np.float32)[:, None]
    estimate = np.zeros((len(anchors), len(rows.ids)), np.float32)
    for words, aligned in zip(rows.codes, rows.aligned):
        shared = np.zeros(estimate.shape, np.uint32 if size > 1024 else np.uint16)  # sum of an anchor's levels under the code's ones
        for plane in range(ANCHOR_BITS - 1, -1, -1):
            shared += shared
            for word in range(words.shape[1]):
                shared += np.bitwise_count(planes[:, plane, word, None] & words[:, word])
        ones = np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        product = (2 * shared.astype(np.float32) - column(levels.sum(axis=1))) * column(step) + column(low) * (2 * ones - size).astype(np.float32)
        estimate += product * (aligned / np.sqrt(size)).astype(np.float32)
    length, extent = np.linalg.norm(rows.vectors, axis=1), np.abs(rows.aligned).sum(axis=0)
    off = column(np.linalg.norm(anchors, axis=1)) * (rows.rest + SLACK * (length + extent)).astype(np.float32)
    return estimate, off + column(lost * (1 + SLACK)) * np.minimum(extent, length + rows.rest).astype(np.float32) + np.float32(SLACK)


def best(
    anchor: np.ndarray, rows: Coded, estimate: np.ndarray, off: np.ndarray, most: int, lowest: float = -np.inf, highest: float = np.inf,
) -> list[tuple[int, int]]:
    """The first ``most`` rows as (id, score): highest scores between the bounds first, then smallest ids.

    Rows whose estimate is not a number take no part.
    """

    def scored(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = rows.vectors[at] @ anchor
        fits = (scores >= lowest) & (scores <= highest)
        return at[fits], scores[fits]

    upper = estimate + off
    left = np.flatnonzero((upper >= lowest) & (estimate - off <= highest))
    if len(left) > 4 * most:
        # The most promising rows are scored first; the last of their best bounds all others.
        likely = np.where(estimate[left] <= highest, estimate[left], -np.inf)
        _, scores = scored(left[np.argpartition(-likely, 2 * most)[: 2 * most]])
        if len(scores) >= most:
            left = left[upper[left] >= np.sort(scores)[-most]]
    at, scores = scored(left)
    order = np.lexsort((rows.ids[at], -scores))[:most]
    return list(zip(rows.ids[at][order].tolist(), scores[order].tolist()))


def _stored(rows: pa.Table, dimensions: int) -> Coded:
    """Read a table of ``CODED`` columns."""
    ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
    order = np.lexsort((ids, labels))
    raw = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(len(ids), -1)[order]
    words = raw("codes", np.uint64).reshape(len(ids), CODES, -1)
    vectors = raw("vector", np.int32).reshape(len(ids), dimensions).astype(np.int64)
    return Coded(ids[order], labels[order], vectors, np.ascontiguousarray(words.transpose(1, 0, 2)), raw("aligned", np.float64).T, rows.column("rest").to_numpy()[order])


def vector_index(spark: SparkSession, vectors: DataFrame, scale: float = 256.0) -> tuple[DataFrame, np.ndarray]:
    """Store every usable row of ``vec_id``, ``embedding`` and ``label`` with its codes.

    Components become ``floor(scale * x)``.  Rows with a null id, label or
    vector, or with a component that is null, not finite or beyond ``LARGEST``
    after scaling, take no part.  Of rows that share an id one stays, the least
    by label and vector.  Shorter vectors are filled up with zeros.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale <= LARGEST, F.lit(False)))
    rows = (
        vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
            F.col("label").cast("long").alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
        ).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    )
    turn = rotation(vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)

    def encode(batches):
        for batch in batches:
            filled = np.zeros((batch.num_rows, len(turn)), np.int32)
            for i, vector in enumerate(batch.column("vector")):
                values = vector.values.to_numpy()
                filled[i, : len(values)] = values
            words, aligned, rest = codes(filled.astype(np.float64), turn)
            cells = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), cells(filled), cells(words), cells(aligned), pa.array(rest)],
                names=["vec_id", "label", "vector", "codes", "aligned", "rest"],
            )

    return written(spark, rows.mapInArrow(encode, CODED), "vector-index"), turn


def _met(spark: SparkSession, anchors: DataFrame, index: DataFrame, search, schema: str) -> DataFrame:
    """Call ``search`` with every pair of a block of anchors and a block of rows."""
    cores = spark.sparkContext.defaultParallelism
    n_rows = max(-(-index.count() // ROWS_PER_BLOCK), cores)  # small tables still use all cores
    n_anchors = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    left = anchors.withColumn("anchors", block(n_anchors)).withColumn("rows", every(n_rows))
    right = index.withColumn("rows", block(n_rows)).withColumn("anchors", every(n_anchors))
    return left.groupBy("anchors", "rows").cogroup(right.groupBy("anchors", "rows")).applyInArrow(search, schema)


def _first(found: DataFrame, group: list[str], score: str, row: str, most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def nearest_of_label(spark: SparkSession, index: DataFrame, turn: np.ndarray, anchors: DataFrame, most: int) -> DataFrame:
    """The ``most`` best other rows of each anchor's label: ``anchor_id``, ``positive_id``, ``positive_score``."""
    names = ["anchor_id", "positive_id", "positive_score"]

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            asked, rows = _stored(anchors, len(turn)), _stored(rows, len(turn))
            for label in np.unique(asked.labels):
                alike = rows.part(rows.of_label(label))
                own = asked.part(asked.of_label(label))
                for lo, estimate, off in _tiles(own, alike, turn):
                    for k in range(len(estimate)):
                        estimate[k, alike.ids == own.ids[lo + k]] = np.nan
                        found += [(own.ids[lo + k], *hit) for hit in best(own.vectors[lo + k], alike, estimate[k], off[k], most)]
        return _table(found, names)

    return _first(_met(spark, anchors, index, search, ", ".join(f"{n} long" for n in names)), names[:1], names[2], names[1], most).drop("rank")


def _tiles(asked: Coded, rows: Coded, turn: np.ndarray):
    """Estimates for a few anchors at a time: the first anchor's place, estimates and bounds."""
    if len(rows.ids):
        height = max(1, TILE // len(rows.ids))
        for lo in range(0, len(asked.ids), height):
            yield lo, *estimates(asked.vectors[lo : lo + height], rows, turn)


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, anchor: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the first ``negatives`` rows of other labels.

    ``anchor`` is a condition on ``vec_id``.  A negative scores from ``least``
    to ``most`` percent of the positive.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores, for
    pairs that have a negative.  See ``vector_index`` for rows that take no part.
    """
    index, turn = vector_index(spark, vectors)
    anchors = index.where(anchor).select(*(F.col(c).alias(c) for c in index.columns))  # columns of their own, as both meet again
    near = written(spark, nearest_of_label(spark, index, turn, anchors, positives), "positives")
    by_anchor = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            asked, rows = _stored(anchors, len(turn)), _stored(rows, len(turn))
            wanted = dict(zip(anchors.column("vec_id").to_pylist(), anchors.column("positives").to_pylist()))
            for lo, estimate, off in _tiles(asked, rows, turn):
                for k in range(len(estimate)):
                    estimate[k, rows.of_label(asked.labels[lo + k])] = np.nan
                    anchor_id = int(asked.ids[lo + k])
                    for positive in wanted[anchor_id]:
                        score = positive["positive_score"]
                        bounds = -(-least * score // 100), most * score // 100
                        hits = best(asked.vectors[lo + k], rows, estimate[k], off[k], negatives, *bounds)
                        found += [(anchor_id, positive["positive_id"], score, *hit) for hit in hits]
        return _table(found, names)

    found = _met(spark, anchors.join(by_anchor, "vec_id"), index, search, ", ".join(f"{n} long" for n in names))
    return _first(found, names[:2], names[4], names[3], negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mislabelled_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where every seventh row's label was moved to the next one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(spark, vectors.withColumn("label", label), "vec_id % 100 = 0")
