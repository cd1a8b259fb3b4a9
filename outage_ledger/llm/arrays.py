"""Whole batches of text as numpy arrays: word spans and 64-bit hashes.

Texts stay in their Arrow buffer as UTF-8 bytes.  Word separators are ASCII,
so spans found on bytes never split a character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SPACES = bytes([0x20, *range(0x09, 0x0E)])
# All of ASCII but letters and digits.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SLICE_BYTES = 1 << 20
# For what gathers copies or packs rows by slice, and so sends less the longer a slice is.
LONG_SLICE_BYTES = 3 << 20


class Slice(NamedTuple):
    """Some rows of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word spans of a slice; the words of text i are first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def documents(docs: DataFrame) -> DataFrame:
    """The two columns the operators read.  A null text counts as empty."""
    # Without an alias, plans that read the table twice can share one shuffle of it.
    doc_id = "doc_id" if docs.schema["doc_id"].dataType == LongType() else F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, F.coalesce(F.col("text"), F.lit("")).alias("text"))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes, which bounds the memory of what is
    computed for each byte.  A longer text is a run of its own."""
    # Allocators keep what earlier batches and jobs of this worker have freed, which adds up to hundreds of megabytes.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1)
        yield Slice(lo, raw[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo])
        lo = hi


@lru_cache(maxsize=8)
def _table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


def words(part: Slice, separators: bytes = SPACES) -> Words:
    n = len(part.data)
    if not n:
        return Words(*(np.zeros(k, np.int64) for k in (0, 0, len(part.offsets))))
    gap = _table(separators)[part.data]
    edge = np.zeros(n + 1, bool)  # a text begins here
    edge[part.offsets] = True
    starts = ~gap
    ends = starts.copy()
    starts[1:] &= gap[:-1] | edge[1:n]
    ends[:-1] &= gap[1:] | edge[1:n]
    first = np.flatnonzero(starts)
    return Words(first, np.flatnonzero(ends) + 1, np.searchsorted(first, part.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Sums of powers modulo 2**64 tell all shorter words apart as a random hash would, but some patterned words of 1,024 bytes are equal in them.
LONGEST_SUMMED = 512
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if len(_POWERS.get("up", ())) < n:
        n = max(n, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


@lru_cache(maxsize=4)
def _values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def word_hashes(part: Slice, spans: Words, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
    if not len(spans.starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(part.data) + 1)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum(_values(fold_case)[part.data] * up[: len(part.data)], out=sums[1:])
    out = mix((sums[spans.ends] - sums[spans.starts]) * down[spans.starts])
    for i in np.flatnonzero(spans.ends - spans.starts > LONGEST_SUMMED).tolist():
        word = part.data[spans.starts[i] : spans.ends[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word.lower() if fold_case else word, digest_size=8).digest(), "little")
    return out


def gram_hashes(hashes: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """Hash of every run of ``n`` consecutive items; those that cross texts are the caller's to leave out."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, seed, np.uint64)
    factor = np.uint64((0xC2B2AE3D27D4EB4F + 2 * seed) & (2**64 - 1) | 1)
    for i in range(n):
        out = (out ^ hashes[i : i + count]) * factor
        out ^= out >> np.uint64(29)
    return mix(out)


def grams_in_texts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``n`` words: the index of each run that lies in one text, and that text's row."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[rows] + within, rows


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    steps = np.diff(np.concatenate(([0], marked.astype(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` consecutive values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def crowded(docs: DataFrame, hashes: Callable[[Slice], np.ndarray], limit: int, few: int = 4) -> np.ndarray:
    """Hashes that the texts hold ``limit`` times or more, in order.

    They tell which groups are too large for one task.  A hash that a slice
    holds fewer than ``few`` times isn't counted there, which keeps the counts
    small; so a group that is missed has few members for each slice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), LONG_SLICE_BYTES):
                found, n = np.unique(hashes(part), return_counts=True)
                often = n >= few
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["hash", "n"])

    sums = docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r[0] for r in sums.where(F.col("n") >= limit).select("hash").collect()], np.int64).view(np.uint64))
