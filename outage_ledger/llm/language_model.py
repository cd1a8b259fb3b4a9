"""Score texts with a word trigram model kept as a weighted backoff automaton.

A learned run of up to two words is a state.  Its arcs carry the smoothed log
probability of each word seen after it; for other words its failure arc leads,
at a cost, to the state one word shorter, and at last to the root, which has
an arc for every word.  A text is read once from left to right, carrying its
state along.

The automaton grows with the corpus and is never in one place.  Documents are
packed into blocks.  Each block asks the buckets that count runs of words for
just the arcs and states it can meet, and gets them in the order it asked.
Runs are dealt out by all of their words, so the many followers of a frequent
word are spread over all buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import mix, slices, word_hashes, words
from .storage import written

BLOCK_TOKENS = 800_000
ORDER = 3  # words in the longest runs
STRETCH = 1024
END = np.uint64(1)  # in place of a word's hash
BEGIN = np.uint64(1 << 20)  # in place of the hash of a run, before a text's first word
# Longer runs keep 48 bits of their hashes: they make up most of what is sent, and of n runs only about n / 2**48 share a count.
RUN_BITS = np.uint64(0xFFFFFFFFFFFF0000)


class Block(NamedTuple):
    """Some documents as numbers of distinct tokens."""

    docs: np.ndarray
    marks: np.ndarray  # HELD_OUT, NO_ID or both
    sizes: np.ndarray
    keys: np.ndarray
    tokens: np.ndarray


def _planes(x: np.ndarray) -> bytes:
    """Bytes of the numbers, all lowest ones first: small numbers compress well this way."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes()


def _numbers(raw: np.ndarray, kind: type) -> np.ndarray:
    wide = np.dtype(kind).itemsize
    return np.ascontiguousarray(raw.reshape(wide, -1).T).view(kind).reshape(-1)


def _packed(*columns: np.ndarray) -> bytes:
    sizes = np.array([len(columns), *map(len, columns)], np.int64)
    return zstandard.compress(sizes.tobytes() + b"".join(map(_planes, columns)), 3)


def _unpacked(packed: bytes, *kinds: type) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    sizes = raw[8 : 8 + 8 * len(kinds)].view(np.int64).tolist()
    at, out = 8 + 8 * len(kinds), []
    for n, kind in zip(sizes, kinds):
        end = at + n * np.dtype(kind).itemsize
        out.append(_numbers(raw[at:end], kind) if n else np.zeros(0, kind))
        at = end
    return out


# Marks of a document in a block.
HELD_OUT, NO_ID = 1, 2
_BLOCK = (np.int64, np.uint8, np.int32, np.uint64, np.int32)


def _blocks(docs: DataFrame) -> DataFrame:
    """``block`` and its packed documents; frequent words get small numbers."""

    def pack(parts: list[tuple]) -> pa.RecordBatch:
        docs, held, sizes, hashes = (np.concatenate(x) for x in zip(*parts))
        keys, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        by = np.argsort(-counts, kind="stable")
        rank = np.empty(len(by), np.int32)
        rank[by] = np.arange(len(by))
        packed = _packed(docs, held.astype(np.uint8), sizes.astype(np.int32), keys[by], rank[tokens])
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([packed])], names=["block", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            held = batch.column("held_out").to_numpy(zero_copy_only=False) * HELD_OUT + batch.column("doc_id").is_null().to_numpy(zero_copy_only=False) * NO_ID
            for part in slices(batch.column("text")):
                w = words(part)
                hashes = np.insert(word_hashes(part, w, fold_case=True) | np.uint64(4), w.first[1:], END)
                rows = slice(part.first_row, part.first_row + len(w.first) - 1)
                parts.append((ids[rows], held[rows], np.diff(w.first) + 1, hashes))
                size += len(hashes)
                if size >= BLOCK_TOKENS:
                    yield pack(parts)
                    parts, size = [], 0
        if parts:
            yield pack(parts)

    return docs.mapInArrow(run, "block string, packed binary")


class Runs(NamedTuple):
    """Distinct runs of some number of words, by hash and so by bucket: the run that each token ends, and the one before the token."""

    hashes: np.ndarray
    of: np.ndarray
    before: np.ndarray


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes, dtype=np.int64) - sizes


def _previous(values: np.ndarray, starts: np.ndarray, begin: np.generic) -> np.ndarray:
    """The value one token earlier; ``begin`` at a text's first token."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[starts] = begin
    return out


def _runs(block: Block) -> list[Runs]:
    """Runs of one word, two words and so on."""
    starts, words = _starts(block.sizes), mix(block.keys)[block.tokens]
    hashes, out = words, []
    for order in range(1, ORDER + 1):
        if order > 1:
            hashes = mix(_previous(hashes, starts, BEGIN) * np.uint64(0x9E3779B97F4A7C15) + words)
        distinct, of = np.unique(np.append(hashes & RUN_BITS if order > 1 else hashes, BEGIN), return_inverse=True)
        of = of.astype(np.int32)
        out.append(Runs(distinct, of[:-1], _previous(of[:-1], starts, of[-1])))
    return out


def _block(packed: bytes) -> Block:
    return Block(*_unpacked(packed, *_BLOCK))


def _requests(blocks: DataFrame, buckets: int) -> DataFrame:
    """What each block asks each bucket: its runs with their counts in training texts."""

    def asked(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        learned = block.marks & HELD_OUT == 0
        tokens = np.repeat(learned, block.sizes)
        for runs in _runs(block):
            counts = np.bincount(runs.of[tokens], minlength=len(runs.hashes)).astype(np.uint32)
            counts[runs.hashes == BEGIN] = learned.sum()
            bucket = (runs.hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            yield runs.hashes, counts, np.searchsorted(bucket, np.arange(buckets + 1).astype(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column("block").to_pylist(), batch.column("packed")):
                orders = list(asked(_block(packed.as_py())))
                ids = np.flatnonzero(sum(np.diff(cuts) for *_, cuts in orders))
                packets = [_packed(*(x[cuts[b] : cuts[b + 1]] for *columns, cuts in orders for x in columns)) for b in ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(ids)), pa.array(ids, pa.int32()), pa.array(packets, pa.binary())], names=["block", "bucket", "packed"])

    return blocks.mapInArrow(run, "block string, bucket int, packed binary")


_TOTALS = ("tokens", "types", "once", "twice")


def _answers(requests: DataFrame) -> DataFrame:
    """Sum each bucket's counts over all blocks and answer each; the totals of its words go with the first answer."""

    def answer(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
        asked = [_unpacked(r[2], *(np.uint64, np.uint32) * ORDER) for r in rows]
        answers = []
        for order in range(ORDER):
            hashes, counts = (np.concatenate([a[2 * order + i] for a in asked]) for i in (0, 1))
            distinct, of = np.unique(hashes, return_inverse=True)
            total = np.bincount(of, counts, len(distinct)).astype(np.uint64)
            answers.append(np.split(total[of], np.cumsum([len(a[2 * order]) for a in asked])[:-1]))
            if order == 0:
                words = total[distinct != BEGIN]
                totals = [words.sum(), (words > 0).sum(), (words == 1).sum(), (words == 2).sum()]
        out = [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.int32()), pa.array([_packed(*x) for x in zip(*answers)], pa.binary())]
        out += [pa.array([int(t)] + [0] * (len(rows) - 1), pa.int64()) for t in totals]
        return pa.RecordBatch.from_arrays(out, names=["block", "bucket", "answer", *_TOTALS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[str, int, bytes]] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("block", "bucket", "packed"))):
                if rows and rows[0][1] != row[1]:
                    yield answer(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield answer(rows)

    partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = requests.repartition(partitions, "bucket").sortWithinPartitions("bucket")
    return sent.mapInArrow(run, "block string, bucket int, answer binary, " + ", ".join(f"{t} long" for t in _TOTALS))


def _counts(replies: pa.Scalar) -> list[np.ndarray]:
    """All answers to one block in the order it asked: how often each of its runs was learned."""
    got = [_unpacked(r["answer"], *[np.uint64] * ORDER) for r in sorted(replies.as_py(), key=lambda r: r["bucket"])]
    return [np.concatenate(x).astype(np.float64) for x in zip(*got)]


class Arcs(NamedTuple):
    """What each token meets in a state of 0, 1, ... words (a row each): if its own arc exists, that arc's weight, and the failure arc's."""

    learned: np.ndarray
    weights: np.ndarray
    failures: np.ndarray


def _magnitude(counts: np.ndarray) -> np.ndarray:
    """0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return np.frexp(counts)[1]


def _novelty(known: DataFrame) -> np.ndarray:
    """How often a state meets a word that it has not seen before, by the state's length and the magnitude of its count.

    Each learned token is judged by all others: to them it is new when its run was learned once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, replies in zip(batch.column("packed"), batch.column("replies")):
                block = _block(packed.as_py())
                runs, counts = _runs(block), _counts(replies)
                learned = np.repeat(block.marks & HELD_OUT == 0, block.sizes)
                for order in range(1, ORDER):
                    others = _magnitude(counts[order - 1][runs[order - 1].before[learned]] - 1)
                    new = counts[order][runs[order].of[learned]] == 1
                    tokens, novel = np.bincount(others, minlength=64), np.bincount(others, new, 64).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([order] * 64, pa.int32()), pa.array(range(64), pa.int32()), pa.array(tokens), pa.array(novel)],
                                                     names=["words", "magnitude", "tokens", "novel"])

    rates = np.full((ORDER, 64), 0.5)
    rates[:, 0] = 1.0  # nothing was learned in that state
    met = known.mapInArrow(run, "words int, magnitude int, tokens long, novel long").where("magnitude > 0")
    for r in met.groupBy("words", "magnitude").agg(F.sum("tokens").alias("tokens"), F.sum("novel").alias("novel")).collect():  # at most 63 for each length
        rates[r.words, r.magnitude] = (r.novel + 1) / (r.tokens + 2)
    return rates


def _arcs(runs: list[Runs], counts: list[np.ndarray], totals: dict[str, int], novelty: np.ndarray) -> Arcs:
    """Smoothed log10 weights of the arcs that a block's tokens can take.

    A state passes on to the shorter one as much as states of its kind meet
    new words.  Unknown words share the probability that discounting known
    ones sets free.
    """
    n, once = max(totals["tokens"], 1), totals["once"]
    discount = min(0.95, max(0.05, once / (once + 2 * totals["twice"]) if once else 0.5))
    seen = np.stack([c[r.of] for r, c in zip(runs, counts)])
    chance = np.where(seen[0] > 0, (seen[0] - discount) / n, max(discount * totals["types"] / n, 1 / (n + 1)))
    weights, failures = [np.log10(chance)], [np.zeros(len(chance))]
    for order in range(1, ORDER):
        state = counts[order - 1][runs[order - 1].before]
        passed = novelty[order, _magnitude(state)]
        chance = (1 - passed) * seen[order] / np.maximum(state, 1) + passed * chance
        weights.append(np.log10(chance))
        failures.append(np.log10(passed))
    return Arcs(seen > 0, np.stack(weights), np.stack(failures))


def traverse(arcs: Arcs, sizes: np.ndarray) -> np.ndarray:
    """Log10 probability of each text, read once from left to right.

    All texts of a block advance together, each with its own state.  Long ones
    are read in stretches, as a state depends on the last words only.
    """
    pieces = -(-sizes.astype(np.int64) // STRETCH)
    text = np.repeat(np.arange(len(sizes)), pieces)
    skipped = (np.arange(len(text)) - _starts(pieces)[text]) * STRETCH
    length = np.minimum(sizes[text] - skipped, STRETCH)
    longest_first = np.argsort(-length, kind="stable")
    text, skipped, length = text[longest_first], skipped[longest_first], length[longest_first]
    first = _starts(sizes)[text] + skipped
    # Words in each state: all that fit at a text's beginning, else those of the longest learned run just before.
    states = np.where(skipped > 0, arcs.learned[: ORDER - 1, first - 1].sum(axis=0), ORDER - 1)
    sums = np.zeros(len(text))
    for step, n in enumerate(np.searchsorted(-length, -np.arange(length[0]), side="left")):
        at, state = first[:n] + step, states[:n]
        for words in range(ORDER - 1, 0, -1):
            fails = (state == words) & ~arcs.learned[words, at]
            sums[:n] += np.where(fails, arcs.failures[words, at], 0.0)
            state = state - fails
        sums[:n] += arcs.weights[state, at]
        states[:n] = np.minimum(state + arcs.learned[state, at], ORDER - 1)
    return np.bincount(text, sums, len(sizes))


def score_documents(spark: SparkSession, docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with a model of the texts that are not held out.

    Tokens are the words (A-Z as a-z) and one end.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, one added to each count)
    and ``score``, both as log10 probabilities of the text.  Null and empty
    texts have the end only.  Repeated rows are learned and scored like any
    others; where ``held_out`` is null the row is learned from.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = written(spark, _blocks(texts), "token-blocks")
    # A bucket holds the runs of a few blocks at most, however many blocks there are.
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // 2)
    answers = written(spark, _answers(_requests(blocks, buckets)), "run-counts")
    replies = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "answer")).alias("replies"))
    known = written(spark, blocks.join(replies, "block").select("packed", "replies"), "known-blocks")
    novelty = _novelty(known)
    totals = {k: v or 0 for k, v in answers.agg(*(F.sum(t).alias(t) for t in _TOTALS)).first().asDict().items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, types = totals["tokens"], totals["types"]
        for batch in batches:
            for packed, replies in zip(batch.column("packed"), batch.column("replies")):
                block = _block(packed.as_py())
                runs, counts = _runs(block), _counts(replies)
                word = counts[0][runs[0].of]
                known, base = (np.add.reduceat(x, _starts(block.sizes)) for x in ((word > 0).astype(np.int64), np.log10((word + 1) / (n + types + 1))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.docs, mask=block.marks & NO_ID > 0), pa.array(block.marks & HELD_OUT > 0), pa.array(block.sizes.astype(np.int64)), pa.array(known),
                     pa.array(np.full(len(known), n, np.int64)), pa.array(base), pa.array(traverse(_arcs(runs, counts, totals, novelty), block.sizes))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return known.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is under a model of the others; a seventh of the ids is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out)
