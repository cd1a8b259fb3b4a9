"""Remove passages of words that already occur in an earlier document.

A passage is found by its windows of consecutive words.  Windows that follow
each other and share their minimiser (the smallest hash of the word triples
inside) travel together as one packed string to the bucket of that minimiser:
equal windows have equal minimisers, so each bucket can settle its windows
alone, by sorting them.  A packed string of several windows is a fraction of
their separate sizes.

Windows of a minimiser that very many texts hold would fill one task.  They
travel as hashes, each to a bucket of its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LONG_SLICE_BYTES, Slice, crowded, documents, gram_hashes, grams_in_texts, mix, slices, sliding_min, word_hashes, words

MINIMISER_WORDS = 3
CROWD = 10_000  # packed strings of a minimiser from which its windows are hashed
PACKED = "bucket int, docs binary, places binary, sizes binary, texts binary"
SPANS = "doc_id long, start int, end int"


def later_copies(keys: tuple[np.ndarray, np.ndarray], docs: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller document id.  Windows are equal if both 64-bit keys are."""
    if not len(docs):
        return np.zeros(0, bool)
    order = np.argsort(keys[0])
    a, b, d = keys[0][order], keys[1][order], docs[order]
    heads = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
    least = np.repeat(np.minimum.reduceat(d, heads), np.diff(np.append(heads, len(d))))
    later = np.empty(len(d), bool)
    later[order] = d > least
    return later


def _windows(part: Slice, window: int):
    """Word spans, hashes, and for each window its first word, its text's row and its two keys."""
    spans = words(part)
    hashes = word_hashes(part, spans)
    at, rows = grams_in_texts(spans.first, window)
    return spans, hashes, at, rows, tuple(gram_hashes(hashes, window, seed)[at] for seed in (1, 2))


def _breaks(*columns: np.ndarray) -> np.ndarray:
    """Starts of the stretches in which all columns stay the same, and the end of the last."""
    n = len(columns[0])
    step = np.zeros(max(n - 1, 0), bool)
    for c in columns:
        step |= c[1:] != c[:-1]
    return np.concatenate(([0], np.flatnonzero(step) + 1, [n])) if n else np.zeros(1, np.int64)


def _minimisers(hashes: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    return sliding_min(gram_hashes(hashes, MINIMISER_WORDS, 3), window - MINIMISER_WORDS + 1)[at]


def _minimiser_runs(part: Slice, window: int) -> np.ndarray:
    """The minimiser of each packed string of a slice."""
    spans = words(part)
    at, rows = grams_in_texts(spans.first, window)
    if not len(at):
        return np.zeros(0, np.uint64)
    least = _minimisers(word_hashes(part, spans), at, window)
    return least[_breaks(rows, least)[:-1]]


def _pack(part: Slice, ids: np.ndarray, window: int, buckets: int, common: np.ndarray) -> Iterator[tuple]:
    """Packed strings of one slice by bucket.

    Copies inside the slice are settled here: only the earliest document's
    windows travel, so a passage that fills a third of the table still sends
    one copy a slice.  The others go along as spans without text.  Windows of
    ``common`` minimisers have no sizes, and their keys in place of a text.
    """
    spans, hashes, at, rows, keys = _windows(part, window)
    if not len(at):
        return
    least = _minimisers(hashes, at, window)
    done = later_copies(keys, ids[rows])
    edges = _breaks(rows, least, done)
    a, b = edges[:-1], edges[1:]
    bucket = (mix(least[a]) % np.uint64(buckets)).astype(np.int32)
    places, docs, raw = (at[a] - spans.first[rows[a]]).astype(np.int32), ids[rows[a]], part.data.tobytes()
    begin, end = spans.starts[at[a]], spans.ends[at[b - 1] + window - 1]
    settled = done[a]
    sizes = np.where(settled, -(b - a), end - begin).astype(np.int32)  # below zero: so many windows, settled
    hashed = np.isin(least[a], common) & ~settled
    alone = np.flatnonzero(np.repeat(hashed, b - a))
    to = (keys[0][alone] % np.uint64(buckets)).astype(np.int32)
    by = np.argsort(to, kind="stable")
    alone, to = alone[by], to[by]
    cuts = _breaks(to)
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        w = alone[lo:hi]
        place = (at[w] - spans.first[rows[w]]).astype(np.int32)
        yield int(to[lo]), ids[rows[w]].tobytes(), place.tobytes(), b"", keys[0][w].tobytes() + keys[1][w].tobytes()
    order = np.flatnonzero(~hashed)
    order = order[np.argsort(bucket[order], kind="stable")]
    cuts = _breaks(bucket[order])
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        chosen = order[lo:hi]
        sent = chosen[~settled[chosen]]
        text = b"".join([raw[x:y] for x, y in zip(begin[sent].tolist(), end[sent].tolist())])
        yield (
            int(bucket[chosen[0]]), docs[chosen].tobytes(), places[chosen].tobytes(), sizes[chosen].tobytes(),
            zstandard.compress(text, 3),
        )


def _settle_hashed(rows: list[dict], window: int) -> pa.RecordBatch:
    """The same for windows that came as keys."""
    docs, places = (np.frombuffer(b"".join(r[name] for r in rows), kind) for name, kind in (("docs", np.int64), ("places", np.int32)))
    keys = np.concatenate([np.frombuffer(r["texts"], np.uint64).reshape(2, -1) for r in rows], axis=1)
    later = later_copies((keys[0], keys[1]), docs)
    start = places[later]
    return pa.RecordBatch.from_arrays([pa.array(docs[later]), pa.array(start), pa.array(start + np.int32(window))], names=["doc_id", "start", "end"])


def _settle(rows: list[dict], window: int) -> Iterator[pa.RecordBatch]:
    """Sort the windows of one bucket and return the spans that occur earlier."""
    hashed = [r for r in rows if not r["sizes"]]
    if hashed:
        yield _settle_hashed(hashed, window)
        rows = [r for r in rows if r["sizes"]]
    join = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    docs, places, sizes = join("docs", np.int64), join("places", np.int32), join("sizes", np.int32)
    text = b"".join(zstandard.decompress(r["texts"]) for r in rows)
    sent = np.flatnonzero(sizes >= 0)
    offsets = np.concatenate(([0], np.cumsum(sizes[sent], dtype=np.int64)))
    packed = pa.Array.from_buffers(pa.large_binary(), len(sent), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    found = []  # for each window: its packed string, its place in it, and its keys
    for part in slices(packed):
        spans, _, at, row, keys = _windows(part, window)
        found.append((row + part.first_row, at - spans.first[row], *keys))
    row, at, *keys = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    later = later_copies(keys, docs[sent][row])
    edges = _breaks(row, later)
    a, b = edges[:-1], edges[1:]
    a, b = a[later[a]], b[later[a]]
    start = places[sent][row[a]] + at[a]
    old = np.flatnonzero(sizes < 0)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((docs[sent][row[a]], docs[old]))),
            pa.array(np.concatenate((start, places[old])).astype(np.int32)),
            pa.array(np.concatenate((start + (b - a), places[old] - sizes[old])).astype(np.int32) + np.int32(window - 1)),
        ],
        names=["doc_id", "start", "end"],
    )


def earlier_spans(docs: DataFrame, window: int = 13, buckets_per_partition: int = 4, crowd: int = CROWD) -> DataFrame:
    """Spans of words (``doc_id``, ``start``, ``end``) whose windows all start in a document with a smaller id."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * buckets_per_partition
    docs = documents(docs).where("doc_id is not null")
    common = crowded(docs, lambda part: _minimiser_runs(part, window), crowd)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in slices(batch.column("text"), LONG_SLICE_BYTES):
                rows = list(_pack(part, ids[part.first_row :], window, buckets, common))
                if rows:
                    types = (pa.int32(), *[pa.binary()] * 4)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["bucket", "docs", "places", "sizes", "texts"]
                    )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if rows and row["bucket"] != rows[0]["bucket"]:
                    yield from _settle(rows, window)
                    rows = []
                rows.append(row)
        if rows:
            yield from _settle(rows, window)

    packed = docs.mapInArrow(pack, PACKED)
    return packed.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(settle, SPANS)


def remove_repeated_passages(docs: DataFrame, window: int = 13, crowd: int = CROWD) -> DataFrame:
    """Every document without the words that a window shared with an earlier document covers.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by one space.  Words are runs of anything but ASCII white
    space and are compared as they are.  Windows are judged on the given
    texts, not on what is left of them.  Texts shorter than a window, null and
    empty texts keep all they have; rows with a null ``doc_id`` are neither
    searched nor changed; rows that repeat an id count as one document.
    ``crowd`` says how common a minimiser must be for its windows to travel as
    hashes; the result is the same.
    """
    spans = earlier_spans(docs, window, crowd=crowd).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = batch.column("starts"), batch.column("ends")
            for part in slices(batch.column("text")):
                w = words(part)
                raw, n = part.data.tobytes(), len(part.offsets) - 1
                begin, end, first = w.starts.tolist(), w.ends.tolist(), w.first.tolist()
                kept, removed = [], []
                for i in range(n):
                    lo, hi = first[i], first[i + 1]
                    row = part.first_row + i
                    chosen = range(lo, hi)
                    if starts[row].is_valid:
                        delta = np.zeros(hi - lo + 1, np.int32)
                        np.add.at(delta, np.minimum(starts[row].values.to_numpy(), hi - lo), 1)
                        np.add.at(delta, np.minimum(ends[row].values.to_numpy(), hi - lo), -1)
                        chosen = (np.flatnonzero(np.cumsum(delta[:-1]) == 0) + lo).tolist()
                    kept.append(b" ".join([raw[begin[j] : end[j]] for j in chosen]))
                    removed.append(hi - lo - len(chosen))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first_row, n), pa.array(np.diff(w.first)),
                        pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return documents(docs).join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def repeated_passages_removed(spark, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what is left."""
    found = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
