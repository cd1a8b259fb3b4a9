"""Byte-pair encoding that encodes text shared by many documents once.

Texts are cut into chunks where a rolling hash of the last two words says so,
hence at the same places wherever a passage stands.  A chunk seen before is
looked up; a new one is put together from its words, each encoded once.  The
joins between pieces are then checked against an encoding of both sides
together, and a text with a join that does not agree is encoded whole, so the
result is always the tokenizer's own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .arrays import Slice, Words, documents, gram_hashes, slices, word_hashes, words


class Encoded(NamedTuple):
    """Token count, ids in decimal joined by spaces, and the decoded text."""

    n_tokens: int
    ids: str
    decoded: str


class ChunkEncoder:
    """Encodes texts with one tokenizer, reusing chunks and words.

    ``mean_words`` is the mean length of a chunk.  The chunks are emptied when
    they number ``most_chunks``.  Of the words, a set of ``most_words`` makes way
    for the next, which takes over those that are met again; so frequent words
    stay, and memory stays bounded.
    """

    def __init__(self, tokenizer_json: str, mean_words: int = 32, most_words: int = 200_000, most_chunks: int = 15_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.decimal = [str(i) for i in range(self.tokenizer.get_vocab_size() + 1)]
        self.mean_words, self.most_words, self.most_chunks = mean_words, most_words, most_chunks
        # By hash: ids in decimal and the decoded text.
        self.word_ids: dict[int, str] = {}
        self.word_text: dict[int, str] = {}
        self.earlier_ids: dict[int, str] = {}
        self.earlier_text: dict[int, str] = {}
        self.chunks: dict[int, tuple[str, str]] = {}
        self.blank: set[int] = set()  # words without tokens
        self.joins = np.zeros((256, 256), np.int8)  # by the bytes beside the gap: 0 not tried, 1 agrees, -1 doesn't

    def whole(self, texts: list[str]) -> list[tuple[str, str]]:
        """Ids in decimal and decoded text, by the tokenizer alone."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        decimal = self.decimal
        return [(" ".join([decimal[x] for x in i]), d) for i, d in zip(ids, decoded)]

    def encode(self, part: Slice) -> list[Encoded]:
        """Encode every text of a slice."""
        w = words(part)
        pairs = self._from_chunks(part, w) if len(w.starts) else [("", "")] * (len(part.offsets) - 1)
        # White space that the words don't end at may have tokens of its own.
        odd = {} if self._drops_gaps() else dict.fromkeys(np.flatnonzero(np.diff(part.offsets)).tolist())
        odd |= dict.fromkeys(self._disagreeing(part, w))
        for i, pair in zip(odd, self.whole([self._text(part, part.offsets[i], part.offsets[i + 1]) for i in odd])):
            pairs[i] = pair
        return [Encoded(ids.count(" ") + 1 if ids else 0, ids, decoded) for ids, decoded in pairs]

    def _drops_gaps(self) -> bool:
        return self.whole([" a \n"]) == self.whole(["a"])

    def _text(self, part: Slice, start: int, end: int) -> str:
        return part.data[start:end].tobytes().decode("utf-8", "replace")

    def _from_chunks(self, part: Slice, w: Words) -> list[tuple[str, str]]:
        hashes = word_hashes(part, w)
        cut = np.zeros(len(hashes), bool)
        cut[1:] = gram_hashes(hashes, 2) % np.uint64(self.mean_words) == 0
        cut[w.first[1:][np.diff(w.first) > 0] - 1] = True  # the last word of its text
        ends = np.flatnonzero(cut) + 1
        starts = np.concatenate(([0], ends[:-1]))
        chunks = word_hashes(part, Words(w.starts[starts], w.ends[ends - 1], w.first))
        self._learn(part, w, hashes, chunks, starts, ends)
        found = [self.chunks[h] for h in chunks.tolist()]
        bounds = np.searchsorted(starts, w.first).tolist()
        return [(" ".join([c[0] for c in found[a:b]]), " ".join([c[1] for c in found[a:b]])) for a, b in zip(bounds, bounds[1:])]

    def _learn(self, part: Slice, w: Words, hashes: np.ndarray, chunks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Put the chunks of a slice into the cache, encoding each new word once."""
        if len(self.chunks) > self.most_chunks:
            self.chunks.clear()
        if len(self.word_ids) > self.most_words:
            self.earlier_ids, self.earlier_text = self.word_ids, self.word_text
            self.word_ids, self.word_text = {}, {}
        distinct, at = np.unique(chunks, return_index=True)
        new = [(h, i) for h, i in zip(distinct.tolist(), at.tolist()) if h not in self.chunks]
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = keys.tolist()
        for h in self.earlier_ids.keys() & keys:
            self.word_ids[h], self.word_text[h] = self.earlier_ids.pop(h), self.earlier_text.pop(h)
        fresh = [k for k, h in enumerate(keys) if h not in self.word_ids]
        raw, spans = part.data.tobytes(), first[fresh]
        strings = [raw[a:b].decode("utf-8", "replace") for a, b in zip(w.starts[spans].tolist(), w.ends[spans].tolist())]
        for k, (ids, text) in zip(fresh, self.whole(strings)):
            self.word_ids[keys[k]], self.word_text[keys[k]] = ids, text
            if not ids:
                self.blank.add(keys[k])
        ids = np.array([self.word_ids[h] for h in keys], object)[which].tolist()
        text = np.array([self.word_text[h] for h in keys], object)[which].tolist()
        starts, ends = starts.tolist(), ends.tolist()
        for h, i in new:
            a, b = starts[i], ends[i]
            self.chunks[h] = (" ".join(ids[a:b]), " ".join(text[a:b]))

    def _disagreeing(self, part: Slice, w: Words) -> list[int]:
        """Texts with a join whose two words encode or decode otherwise together than apart, or a word without tokens."""
        inner = np.ones(len(w.starts), bool)
        inner[w.first[1:][np.diff(w.first) > 0] - 1] = False
        left = np.flatnonzero(inner)
        before, after = part.data[w.ends[left] - 1], part.data[w.starts[np.minimum(left + 1, len(w.starts) - 1)]]
        for i in np.unique(before.astype(np.int64) << 8 | after, return_index=True)[1].tolist():
            if not self.joins[before[i], after[i]]:
                a, b = left[i], left[i] + 1
                one, other, both = self.whole([
                    self._text(part, w.starts[a], w.ends[a]), self._text(part, w.starts[b], w.ends[b]),
                    self._text(part, w.starts[a], w.ends[b]),
                ])
                agrees = both == (f"{one[0]} {other[0]}", f"{one[1]} {other[1]}")
                self.joins[before[i], after[i]] = 1 if agrees else -1
        wrong = left[self.joins[before, after] < 0]
        if self.blank:
            wrong = np.concatenate((wrong, np.flatnonzero(np.isin(word_hashes(part, w), np.array(list(self.blank), np.uint64)))))
        return np.unique(np.searchsorted(w.first, wrong, "right") - 1).tolist()


_ENCODERS: dict[str, ChunkEncoder] = {}


def _encoder(key: str, tokenizer_json: Callable[[], str]) -> ChunkEncoder:
    """One encoder for each Python worker, as later tasks meet the same words."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ChunkEncoder(tokenizer_json())
    return _ENCODERS[key]


def _encode(docs: DataFrame, tokenizer_file: str, schema: str, finish: Callable[[Encoded], tuple]) -> DataFrame:
    """Apply ``finish`` to each document's encoding; rows keep ``doc_id``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    key = hashlib.sha256(content.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(content)  # a few MB, whatever the input
    out = docs.sparkSession.createDataFrame([], schema).schema
    types = [pa.int64() if f.dataType.typeName() == "long" else pa.string() if f.dataType.typeName() == "string" else pa.list_(pa.int32()) for f in out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, lambda: shared.value)
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = [finish(e) for e in encoder.encode(part)]
                ids = batch.column("doc_id").slice(part.first_row, len(rows))
                columns = [ids, *(pa.array(c, t) for c, t in zip(zip(*rows), types[1:]))]
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return documents(docs).mapInArrow(run, out)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and the text ``decoded`` from them, for every whole text.

    ``tokenizer_file`` is a JSON file of the tokenizers library.  Special
    tokens are not added.  Null and empty texts have no tokens.
    """
    return _encode(
        docs, tokenizer_file, "doc_id long, n_tokens long, token_ids array<int>, decoded string",
        lambda e: (e.n_tokens, np.fromstring(e.ids, np.int32, sep=" "), e.decoded),
    )


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids (decimal, joined by spaces) and of the decoded text."""
    sha = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()
    return _encode(
        docs, tokenizer_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda e: (e.n_tokens, sha(e.ids), sha(e.decoded)),
    )


def document_encodings(spark, sf_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
