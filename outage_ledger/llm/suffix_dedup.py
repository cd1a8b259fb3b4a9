"""Remove long byte strings that already occur earlier in the table.

Repeated strings lie side by side in a sorted list of suffixes.  Two things
keep that list small: only suffixes at anchors are sorted (places that any two
equal strings of the wanted length have in common, chosen by hash), and only
anchors whose next bytes occur more than once.  Each task sorts its suffixes
and sends front-coded runs, in which a suffix leaves out what it shares with
the one before.  Runs are merged with a loser tree that carries the length of
known common prefixes along and never compares those bytes again.

An anchor that very many texts hold, each in other surroundings, would fill one
task.  The strings through such anchors are compared by 128-bit hashes instead,
which spread over all tasks.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import LONG_SLICE_BYTES, Slice, Words, crowded, documents, mix, slices, sliding_min, word_hashes

LENGTH = 100
ANCHOR = 40  # bytes hashed at each place; equal strings share the place with the smallest hash
CROWD = 10_000  # occurrences of an anchor from which its strings are hashed
PACKED = "bucket int, packed binary"


class Suffix(NamedTuple):
    """The text from an anchor on and the text before it, each cut to what a string through the anchor can reach."""

    right: bytes
    left: bytes
    doc: int
    place: int


def anchors(part: Slice, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a slice."""
    n = len(part.data)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(n - ANCHOR + 1)
    hashes = word_hashes(part, Words(starts, starts + ANCHOR, part.offsets))
    never = np.iinfo(np.uint64).max
    inner = part.offsets[1:-1]
    across = np.zeros(len(hashes) + 1, np.int32)  # strings that cross from one text to the next
    np.add.at(across, np.maximum(inner - ANCHOR + 1, 0).clip(0, len(hashes)), 1)
    np.add.at(across, inner.clip(0, len(hashes)), -1)
    hashes[np.cumsum(across[:-1]) > 0] = never
    width = length - ANCHOR + 1
    padded = np.concatenate((np.full(width - 1, never), hashes, np.full(width - 1, never)))
    places = np.flatnonzero((~sliding_min(~sliding_min(padded, width), width) == hashes) & (hashes != never))
    return places, hashes[places]


def _compress(*columns: np.ndarray) -> bytes:
    """Arrays of one length behind each other."""
    return zstandard.compress(b"".join(c.tobytes() for c in columns), 1)


def _by_bucket(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    buckets, packed = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(packed, pa.binary())], names=["bucket", "packed"])


def _joined(pieces: list[tuple[int, bytes]]) -> list[tuple[int, bytes]]:
    """All pieces for one bucket behind each other, each after its length."""
    together: dict[int, list[bytes]] = {}
    for b, piece in pieces:
        together.setdefault(b, []).extend((len(piece).to_bytes(8, "little"), piece))
    return [(b, b"".join(p)) for b, p in together.items()]


def _pieces(joined: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(joined):
        end = at + 8 + int.from_bytes(joined[at : at + 8], "little")
        yield joined[at + 8 : end]
        at = end


def _spans(doc, start, end) -> pa.RecordBatch:
    arrays = [pa.array(np.asarray(x, np.int64)) for x in (doc, start, end)]
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "end"])


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """What was packed for each bucket; rows come sorted by bucket."""
    bucket, rows = None, []
    for batch in batches:
        for b, packed in zip(batch.column("bucket").to_pylist(), batch.column("packed").to_pylist()):
            if b != bucket and rows:
                yield rows
                rows = []
            bucket = b
            rows.append(packed)
    if rows:
        yield rows


def _repeated_anchors(docs: DataFrame, length: int, partitions: int, buckets: int) -> DataFrame:
    """``doc_id`` and ``place`` of the anchors whose hash occurs more than once.

    Of equal hashes in one slice a single one travels, marked as repeated; the
    others only pass through, so frequent passages don't pile up.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in slices(batch.column("text"), LONG_SLICE_BYTES):
                places, hashes = anchors(part, length)
                rows = np.searchsorted(part.offsets, places, "right") - 1
                doc, place = ids[part.first_row :][rows], places - part.offsets[rows]
                by = np.argsort(hashes)
                doc, place, hashes = doc[by], place[by], hashes[by]
                first = np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(hashes)]
                twice = ~first
                twice[:-1] |= ~first[1:]
                # Hash 0 stands for an anchor that is known to be repeated and is no witness for others.
                spread = np.where(first, hashes >> np.uint64(20), mix(doc.astype(np.uint64))) % np.uint64(buckets)
                hashes = np.where(first, hashes | np.uint64(1), np.uint64(0))
                by = np.argsort(spread, kind="stable")
                cuts = np.searchsorted(spread[by], np.arange(buckets + 1).astype(np.uint64))
                yield _by_bucket([
                    (b, _compress(*(x[by[cuts[b] : cuts[b + 1]]] for x in (hashes, doc, place.astype(np.int32), twice.astype(np.int32)))))
                    for b in np.flatnonzero(np.diff(cuts)).tolist()
                ])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches):
            parts = []
            for raw in rows:
                got = np.frombuffer(zstandard.decompress(raw), np.uint8)
                n = len(got) // 24
                parts.append((got[: 8 * n].view(np.uint64), got[8 * n : 16 * n].view(np.int64), got[16 * n : 20 * n].view(np.int32), got[20 * n :].view(np.int32)))
            hashes, doc, place, twice = (np.concatenate(x) for x in zip(*parts))
            by = np.argsort(hashes)
            same = hashes[by][1:] == hashes[by][:-1]
            keep = twice[by] > 0
            keep[1:] |= same
            keep[:-1] |= same
            keep = by[keep]
            yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(place[keep])], names=["doc_id", "place"])

    sent = docs.mapInArrow(send, PACKED).repartition(partitions, "bucket").sortWithinPartitions("bucket")
    return sent.mapInArrow(count, "doc_id long, place int")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in ``known`` bytes."""
    n = min(len(a), len(b))
    x, y = a[known:n], b[known:n]
    if x == y:
        return n
    differ = int.from_bytes(x) ^ int.from_bytes(y)
    return n - (differ.bit_length() + 7) // 8


def front_coded(run: list[Suffix]) -> bytes:
    """A sorted run, in which each suffix leaves out the prefix it shares with the one before."""
    shared = [0] * len(run)
    for i in range(1, len(run)):
        shared[i] = common_prefix(run[i - 1].right, run[i].right)
    head = np.array([len(run)], np.int64)
    numbers = [np.array(x, np.int64) for x in zip(*((s.doc, s.place) for s in run))]
    sizes = [np.array(x, np.int32) for x in (shared, [len(s.right) for s in run], [len(s.left) for s in run])]
    text = b"".join([s.right[k:] + s.left for s, k in zip(run, shared)])
    return zstandard.compress(b"".join(x.tobytes() for x in (head, *numbers, *sizes)) + text, 3)


def decoded(packed: bytes) -> Iterator[tuple[int, Suffix]]:
    """Each suffix of a run, after the length of the prefix it shares with the one before."""
    raw = zstandard.decompress(packed)
    n = int.from_bytes(raw[:8], "little")
    docs, places = np.frombuffer(raw, np.int64, 2 * n, 8).reshape(2, n).tolist()
    shared, right, left = np.frombuffer(raw, np.int32, 3 * n, 8 + 16 * n).reshape(3, n).tolist()
    at, last = 8 + 28 * n, b""
    for i in range(n):
        middle = at + right[i] - shared[i]
        last = last[: shared[i]] + raw[at:middle]
        at = middle + left[i]
        yield shared[i], Suffix(last, raw[middle:at], docs[i], places[i])


def merged(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs; yields each suffix after the length of the prefix it shares with the one before.

    A loser tree: every inner node keeps the loser of its match.  For each
    run's head the length of the prefix it shares with the last winner is
    known.  The head that shares more comes first; only if both share the same
    are bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    ended = (-1, None)  # sorts after everything
    heads = [next(r, ended) for r in runs] + [ended] * (size - len(runs))
    shared = [h[0] for h in heads]
    strings = [h[1] for h in heads]

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared prefix becomes the one with the winner."""
        x, y = strings[a], strings[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        k = common_prefix(x.right, y.right, shared[a])
        if x.right[k : k + 1] <= y.right[k : k + 1]:
            shared[b] = k
            return a, b
        shared[a] = k
        return b, a

    losers = [0] * size
    level = list(range(size))
    width = size
    while width > 1:
        width //= 2
        results = [match(level[2 * i], level[2 * i + 1]) for i in range(width)]
        level = [r[0] for r in results]
        losers[width : 2 * width] = [r[1] for r in results]
    best = level[0]
    while strings[best] is not None:
        yield shared[best], strings[best]
        shared[best], strings[best] = next(runs[best], ended)
        node = (best + size) // 2
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2


def repeats(group: list[Suffix], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Spans (document, start, end) through the anchors of one group that occur earlier.

    All strings through an anchor overlap there, so those of one suffix make
    one span.  A later copy of the whole surroundings is covered from end to
    end; where surroundings differ, every string is looked up.
    """
    group.sort(key=lambda s: (s.doc, s.place))
    distinct: dict[tuple[bytes, bytes], Suffix] = {}
    for s in group:
        if distinct.setdefault((s.right, s.left), s)[2:] != s[2:] and len(s.left) + len(s.right) >= length:
            yield s.doc, s.place - len(s.left), s.place + len(s.right)
    if len(distinct) < 2:
        return
    members = [s for s in distinct.values() if len(s.left) + len(s.right) >= length]
    first, last = [-1] * len(members), [0] * len(members)
    for before in range(length - ANCHOR + 1):
        seen: set[bytes] = set()
        for i, s in enumerate(members):
            if len(s.left) < before or len(s.right) < length - before:
                continue
            string = s.left[len(s.left) - before :] + s.right[: length - before]
            if string in seen:
                if first[i] < 0:
                    first[i] = before
                last[i] = before
            else:
                seen.add(string)
    for s, low, high in zip(members, first, last):
        if low >= 0:
            yield s.doc, s.place - high, s.place - low + length


class Strings(NamedTuple):
    """Strings of the wanted length by hash, with where they start."""

    high: np.ndarray
    low: np.ndarray
    doc: np.ndarray
    place: np.ndarray


def _strings_through(part: Slice, ids: np.ndarray, places: np.ndarray, length: int) -> Strings:
    """All strings through the anchors at ``places`` of a slice."""
    row = np.searchsorted(part.offsets, places, "right") - 1
    low = np.maximum(part.offsets[row], places - length + ANCHOR)
    high = np.minimum(places, part.offsets[row + 1] - length)
    steps = np.zeros(len(part.data) + 1, np.int32)
    some = high >= low
    np.add.at(steps, low[some], 1)
    np.add.at(steps, high[some] + 1, -1)
    starts = np.flatnonzero(np.cumsum(steps) > 0)
    raw, digests = part.data.tobytes(), bytearray()
    for x in starts.tolist():
        digests += hashlib.blake2b(raw[x : x + length], digest_size=16).digest()
    row = np.searchsorted(part.offsets, starts, "right") - 1
    return Strings(*np.frombuffer(bytes(digests), np.uint64).reshape(-1, 2).T, ids[row], starts - part.offsets[row])


def first_and_later(strings: Strings, length: int) -> tuple[Strings, np.ndarray]:
    """The earliest of equal strings, and the spans (document, start, end) that the others cover."""
    strings = Strings(*(c[np.lexsort(strings[::-1])] for c in strings))
    new = np.ones(len(strings.doc), bool)
    new[1:] = (strings.high[1:] != strings.high[:-1]) | (strings.low[1:] != strings.low[:-1])
    heads = np.flatnonzero(new)
    head = heads[np.cumsum(new) - 1]
    later = (strings.doc != strings.doc[head]) | (strings.place != strings.place[head])
    doc, place = strings.doc[later], strings.place[later]
    by = np.lexsort((place, doc))
    doc, place = doc[by], place[by]
    edge = np.ones(len(doc) + 1, bool)
    edge[1:-1] = (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)
    edges = np.flatnonzero(edge)
    spans = np.stack((doc[edges[:-1]], place[edges[:-1]], place[edges[1:] - 1] + length), axis=1)
    return Strings(*(c[heads] for c in strings)), spans


def earlier_strings(docs: DataFrame, length: int = LENGTH, buckets_per_partition: int = 4, crowd: int = CROWD) -> DataFrame:
    """Spans of bytes (``doc_id``, ``start``, ``end``) covered by strings that start earlier."""
    common = crowded(docs, lambda part: anchors(part, length)[1], crowd)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * buckets_per_partition
    places = _repeated_anchors(docs, length, partitions, buckets).groupBy("doc_id").agg(F.collect_set("place").alias("places"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, chosen = batch.column("doc_id").to_pylist(), batch.column("places")
            for part in slices(batch.column("text"), LONG_SLICE_BYTES):
                raw = part.data.tobytes()
                out = []
                often: set[int] = set()
                if len(common):
                    rows = chosen.slice(part.first_row, len(part.offsets) - 1)
                    at = np.concatenate([r.values.to_numpy() + a for r, a in zip(rows, part.offsets.tolist())])
                    at = at[np.isin(word_hashes(part, Words(at, at + ANCHOR, part.offsets)), common)]
                    often.update(at.tolist())
                    first, spans = first_and_later(_strings_through(part, np.array(ids[part.first_row :], np.int64), at, length), length)
                    bucket = first.high % np.uint64(buckets)
                    by = np.argsort(bucket, kind="stable")
                    cuts = np.searchsorted(bucket[by], np.arange(buckets + 1).astype(np.uint64))
                    out += [(b, b"H" + _compress(*(c[by[cuts[b] : cuts[b + 1]]] for c in first))) for b in np.flatnonzero(np.diff(cuts)).tolist()]
                    if len(spans):
                        out.append((int(spans[0, 0]) % buckets, b"S" + _compress(spans)))
                earliest: dict[tuple[bytes, bytes], Suffix] = {}
                settled: list[tuple[int, int, int]] = []
                rows = range(len(part.offsets) - 1)
                for i in sorted(rows, key=lambda i: ids[part.first_row + i]):
                    a, b = int(part.offsets[i]), int(part.offsets[i + 1])
                    doc = ids[part.first_row + i]
                    for p in np.sort(chosen[part.first_row + i].values.to_numpy()).tolist():
                        x = a + p
                        if x in often:
                            continue
                        s = Suffix(raw[x : min(x + length, b)], raw[max(a, x - length + ANCHOR) : x], doc, p)
                        # Later copies inside the slice are settled: they are covered from end to end.
                        if earliest.setdefault((s.right, s.left), s)[2:] != s[2:] and len(s.left) + len(s.right) >= length:
                            settled.append((doc, p - len(s.left), p + len(s.right)))
                runs: dict[int, list[Suffix]] = {}
                for s in earliest.values():
                    runs.setdefault(zlib.crc32(s.right[:ANCHOR]) % buckets, []).append(s)
                out += [(b, b"R" + front_coded(sorted(run))) for b, run in runs.items()]
                if settled:
                    out.append((settled[0][0] % buckets, b"S" + _compress(np.array(settled, np.int64))))
                yield _by_bucket(_joined(out))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for joined in _grouped(batches):
            rows = [piece for j in joined for piece in _pieces(j)]
            for r in rows:
                if r[:1] == b"S":
                    yield _spans(*np.frombuffer(zstandard.decompress(r[1:]), np.int64).reshape(-1, 3).T)
            hashed = [np.frombuffer(zstandard.decompress(r[1:]), np.uint64).reshape(4, -1) for r in rows if r[:1] == b"H"]
            if hashed:
                high, low, doc, place = np.concatenate(hashed, axis=1)
                yield _spans(*first_and_later(Strings(high, low, doc.view(np.int64), place.view(np.int64)), length)[1].T)
            group: list[Suffix] = []
            found: list[tuple[int, int, int]] = []
            for shared, s in merged([decoded(r[1:]) for r in rows if r[:1] == b"R"]):
                if shared < ANCHOR and group:
                    if len(group) > 1:
                        found += repeats(group, length)
                    group = []
                group.append(s)
            if len(group) > 1:
                found += repeats(group, length)
            if found:
                yield _spans(*zip(*found))

    runs = docs.join(places, "doc_id").mapInArrow(sort, PACKED)
    return runs.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(merge, "doc_id long, start long, end long")


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one; the two may overlap.  Strings are judged on the given texts and never
    cross documents.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (bytes, as a cut may split a
    character).  Shorter, null and empty texts keep all they have; rows with a
    null id are neither searched nor changed; rows that repeat an id count as
    one document.  ``crowd`` says how common an anchor must be for its strings
    to be compared by hash; the result is the same.
    """
    docs = documents(docs)
    # Both joins read the same rows of this table, so that its texts are shuffled once.
    known, unknown = docs.where("doc_id is not null"), docs.where("doc_id is null")
    spans = earlier_strings(known, length, crowd=crowd).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            for part in slices(batch.column("text")):
                raw, n = part.data.tobytes(), len(part.offsets) - 1
                kept, removed, runs = [], [], []
                for i, (a, b) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())):
                    row = spans[part.first_row + i]
                    pieces, done, gone, count = [], 0, 0, 0
                    if row.is_valid:
                        start, end = (row.values.field(f).to_numpy() for f in ("start", "end"))
                        by = np.argsort(start)
                        start, end = start[by], np.maximum.accumulate(end[by])
                        heads = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                        tails = np.append(heads[1:], len(start)) - 1
                        for x, y in zip(start[heads].tolist(), end[tails].tolist()):
                            pieces.append(raw[a + done : a + x])
                            done, gone, count = y, gone + y - x, count + 1
                    pieces.append(raw[a + done : b])
                    kept.append(b"".join(pieces))
                    removed.append(gone)
                    runs.append(count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first_row, n), pa.array(np.diff(part.offsets)), pa.array(removed, pa.int64()),
                     pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    searched = known.join(spans, "doc_id", "left")
    return searched.unionByName(unknown.withColumn("spans", F.lit(None).cast(searched.schema["spans"].dataType))).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_strings_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, with a digest of what is left."""
    found = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
