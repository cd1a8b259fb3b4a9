"""Find passages of benchmark items in training documents.

Both sides are winnowed: of each sliding window of word 5-grams only the one
with the smallest hash is kept, so any shared run of ten words has a
fingerprint in common although most are dropped.  Documents and items that
share one are then compared word by word to extend the hit to all words that
a common window covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import PUNCTUATION, Slice, documents, gram_hashes, grams_in_texts, slices, sliding_min, word_hashes, words
from .storage import written

GRAM = 5
# Up to so many distinct benchmark fingerprints (8 bytes each) are sent to every task, to drop others early.
MOST_SENT = 2_000_000


def fingerprints(part: Slice, window: int, short: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of a slice, the text row of each, and the word count of every text.

    ``short`` lists lengths below ``window`` that whole items have; runs of
    these lengths are all kept, as winnowing promises nothing for them.
    """
    w = words(part, PUNCTUATION)
    hashes = word_hashes(part, w, fold_case=True)
    at, rows = grams_in_texts(w.first, GRAM)
    found, owners = [], []
    if len(at):
        # Runs across texts get the largest value, so that no window prefers them.
        grams = np.full(len(hashes) - GRAM + 1, np.iinfo(np.uint64).max)
        grams[at] = gram_hashes(hashes, GRAM)[at]
        width = window - GRAM + 1
        padded = np.concatenate((np.repeat(grams[:1], width - 1), grams, np.repeat(grams[-1:], width - 1)))
        chosen = ~sliding_min(~sliding_min(padded, width), width)  # for each gram, the largest minimum of its windows
        keep = grams[at] == chosen[at]
        found.append(grams[at][keep])
        owners.append(rows[keep])
    for n in short:
        at, rows = grams_in_texts(w.first, n)
        if len(at):
            found.append(gram_hashes(hashes, n, 100 + n)[at])
            owners.append(rows)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.diff(w.first)
    return np.concatenate(found), np.concatenate(owners), np.diff(w.first)


def _by_row(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order].view(np.int64)))


def _item_prints(items: DataFrame, window: int) -> DataFrame:
    """``print``, ``item``, and ``short``: the item's length if it is shorter than a window, else 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), 1):  # one item at a time
                n = int(np.diff(words(part, PUNCTUATION).first)[0])
                short = n if n < window else 0
                prints, _, _ = fingerprints(part, window, (short,) if short else ())
                prints = np.unique(prints[-1:] if short else prints)
                item = batch.column("item")[part.first_row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints.view(np.int64)), pa.array([item] * len(prints), pa.string()), pa.array([short] * len(prints), pa.int32())],
                    names=["print", "item", "short"],
                )

    return items.mapInArrow(run, "print long, item string, short int")


def _document_prints(docs: DataFrame, window: int, short: tuple[int, ...], wanted: np.ndarray | None) -> DataFrame:
    """Word counts of all documents; fingerprints (``wanted`` ones only, if given) and the text where there are any."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch.column("text")):
                prints, rows, counts = fingerprints(part, window, short)
                if known is not None:
                    place = np.minimum(np.searchsorted(known, prints), max(len(known) - 1, 0))
                    hit = known[place] == prints if len(known) else np.zeros(len(prints), bool)
                    prints, rows = prints[hit], rows[hit]
                n = len(counts)
                has = np.bincount(rows, minlength=n) > 0
                text = batch.column("text").slice(part.first_row, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first_row, n), pa.array(counts), _by_row(prints, rows, n),
                        pa.array([t.as_py() if h else None for t, h in zip(text, has)], pa.string()),
                    ],
                    names=["doc_id", "n_words", "prints", "text"],
                )

    return documents(docs).mapInArrow(run, "doc_id long, n_words long, prints array<long>, text string")


def _word_list(text: str) -> list[bytes]:
    raw = np.frombuffer(text.encode(), np.uint8)
    w = words(Slice(0, raw, np.array([0, len(raw)])), PUNCTUATION)
    data = raw.tobytes().lower()  # of bytes: A-Z only
    return [data[a:b] for a, b in zip(w.starts.tolist(), w.ends.tolist())]


def common_words(text: str, item: str, window: int) -> list[int]:
    """Places of the words of ``text`` inside a window of ``item``."""
    a, b = _word_list(text), _word_list(item)
    n = min(window, len(b))
    if not n:
        return []
    windows = {tuple(b[i : i + n]) for i in range(len(b) - n + 1)}
    found: set[int] = set()
    for i in range(len(a) - n + 1):
        if tuple(a[i : i + n]) in windows:
            found.update(range(i, i + n))
    return sorted(found)


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each document shares with the benchmark.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (places of words inside a
    shared run of ``window`` words) and ``items`` (ids of the items with such
    runs, as sorted text).  Words are runs of letters, digits and non-ASCII
    characters; A-Z count as a-z.  An item shorter than a window counts as one
    run.  Null and empty texts share nothing; an empty benchmark gives no
    hits.  Rows that repeat a ``doc_id``, null included, count as one document.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    prints = written(spark, _item_prints(items, window), "benchmark-prints")
    short = tuple(sorted(r.short for r in prints.where("short > 0").select("short").distinct().collect()))  # below window
    distinct = prints.select("print").distinct().limit(MOST_SENT + 1).toPandas()["print"].to_numpy(np.int64)
    wanted = np.sort(distinct.view(np.uint64)) if len(distinct) <= MOST_SENT else None
    found = written(spark, _document_prints(docs, window, short, wanted), "document-prints")

    pairs = (
        found.select("doc_id", F.explode("prints").alias("print")).join(prints, "print").select("doc_id", "item").distinct()
        .join(items.withColumnRenamed("text", "item_text"), "item")
    )
    texts = found.where("text is not null").select(F.col("doc_id").alias("_id"), "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [common_words(t, i, window) for t, i in zip(batch["text"], batch["item_text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "item": batch["item"], "hits": hits})

    hits = (
        pairs.join(texts, F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", "item", "text", "item_text")
        .mapInPandas(compare, "doc_id long, item string, hits array<int>").where("size(hits) > 0")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hit_words"), F.sort_array(F.collect_set("item")).alias("items"))
    )
    return found.select("doc_id", "n_words").join(hits, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = find_contamination(spark, *(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
