"""Score toxicity by clauses that match a weighted grammar of abuse.

The vocabulary of abuse is learned from labelled documents as words and word
beginnings, so inflected forms count too.  A clause is then read by a cascade
of small transducers.  Each one adds a mark to the words in the scope of a cue
and hands them on to the next: negation ("no idiot"), reported speech ("she
called him an idiot"), intention ("will smash you") and the person addressed.
Composed, they are one transducer that reads a clause once.  What comes out is
the weight of each abusive word with the circumstances it stood in, and a
regression on the labels decides how much each circumstance counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import PUNCTUATION, Slice, Words, documents, slices, word_hashes, words
from .labelled import labelled_sample

# Bytes of a word's beginning that may be a term; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6)
CLAUSE_ENDS = b".,;:!?\n|"

# English, German, French and Spanish.  But for some verbs of violence, these are function words; abuse itself is learned.
INTENTS = "will ill gonna going should shall want werde wirst wird will sollte vais va veux voy vas quiero".split()
TARGETS = "you your youre they he she him her them du dich dir ihr euch sie er tu toi vous ils elle il vosotros usted ustedes ellos ella él".split()
NEGATIONS = "not no never without isnt arent dont nicht kein keine nie ohne pas jamais sans aucun ni nunca sin".split()
REPORTS = "said says called calls wrote claims reported quote quoted sagte nannte schrieb berichtete dit disait appelé écrit dijo llamó escribió".split()
VIOLENT = "kill murder hurt destroy stab strangle töten umbringen verletzen tuer frapper égorger matar golpear degollar".split()

PLAIN, TARGETED, NEGATED, REPORTED, THREAT = range(5)
KINDS = 5
# Words after a negation or an intention that it still covers.
SCOPE = 3

# What is known of a word, as bits of its symbol: six kinds of words, then the marks that transducers add.
INSULT, VIOLENCE, TARGET, NEGATION, REPORT, INTENT, IS_NEGATED, IS_REPORTED, IS_INTENDED, IS_ADDRESSED = (1 << k for k in range(10))
SYMBOLS = 1 << 10


class Transducer(NamedTuple):
    """``arcs[state, symbol]`` is the next state, ``out[state, symbol]`` the symbol handed on."""

    arcs: np.ndarray
    out: np.ndarray


def scope(cue: int, mark: int, length: int) -> Transducer:
    """Add ``mark`` to the ``length`` words after each ``cue``; the state is how many are left."""
    left, symbols = np.arange(length + 1)[:, None], np.arange(SYMBOLS)
    arcs = np.where(symbols & cue > 0, length, np.maximum(left - 1, 0))
    return Transducer(arcs, np.where(left > 0, symbols | mark, symbols))


def onwards(cue: int, mark: int) -> Transducer:
    """Add ``mark`` to the first ``cue`` and all words after it.  Started in state 1, it marks the whole clause."""
    begun, symbols = np.arange(2)[:, None], np.arange(SYMBOLS)
    arcs = np.maximum(begun, symbols & cue > 0)
    return Transducer(arcs, np.where(arcs > 0, symbols | mark, symbols))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with the output of ``first``; state (a, b) has the number a * states of second + b."""
    n = len(second.arcs)
    a, b = np.divmod(np.arange(len(first.arcs) * n), n)
    between = first.out[a]
    return Transducer(first.arcs[a] * n + second.arcs[b[:, None], between], second.out[b[:, None], between])


@cache
def clause_grammar() -> tuple[list[list[int]], list[list[int]]]:
    """Next state and kind of match (-1: none) by state and symbol.  State 1 begins a clause that addresses somebody, state 0 any other."""
    cascade = (
        scope(NEGATION, IS_NEGATED, SCOPE), scope(INTENT, IS_INTENDED, SCOPE), onwards(REPORT, IS_REPORTED), onwards(TARGET, IS_ADDRESSED),
    )
    whole = reduce(compose, cascade)
    has = lambda bits: whole.out & bits == bits
    threat = has(IS_ADDRESSED) & (has(VIOLENCE) | has(INSULT | IS_INTENDED))
    kinds = np.select(
        [~(has(INSULT) | threat), has(IS_REPORTED), has(IS_NEGATED), threat, has(IS_ADDRESSED)], [-1, REPORTED, NEGATED, THREAT, TARGETED], PLAIN)
    return whole.arcs.tolist(), kinds.tolist()


class Grammar(NamedTuple):
    """``terms``: sorted hashes of learned terms, with ``weights``.  ``effects``: a constant, then one for each kind of match."""

    terms: np.ndarray
    weights: np.ndarray
    effects: np.ndarray


def _term_hashes(part: Slice, w: Words) -> list[np.ndarray]:
    """For each length in BEGINNINGS, the hash of every word's beginning (0 for words that are no longer)."""
    out = []
    for n in BEGINNINGS:
        ends = np.minimum(w.ends, w.starts + n) if n else w.ends
        h = word_hashes(part, Words(w.starts, ends, w.first), fold_case=True) ^ np.uint64(n)
        out.append(np.where(w.ends - w.starts > n, h, np.uint64(0)) if n else h)
    return out


def _hash_words(listed: list[str]) -> np.ndarray:
    raw = " ".join(listed).encode()
    part = Slice(0, np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    return np.unique(word_hashes(part, words(part, PUNCTUATION), fold_case=True))


def _weights_of(terms: np.ndarray, weights: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(terms):
        return np.zeros(len(hashes))
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, weights[at], 0.0)


def read_symbols(symbols: list[int], weights: list[float], addressed: bool) -> Iterator[tuple[int, float]]:
    """Kind and weight of each match in a clause; a word of violence that wasn't learned weighs 1."""
    arcs, kinds = clause_grammar()
    state = int(addressed)
    for symbol, weight in zip(symbols, weights):
        kind = kinds[state][symbol]
        if kind >= 0:
            yield kind, weight or 1.0
        state = arcs[state][symbol]


def read_clause(marks: list[tuple]) -> Iterator[tuple[int, float]]:
    """Read one clause, given for each word the weight of an insult (0: none) and whether it is a word of violence, a
    target, a negation, a reporting word and an intention.  A target may follow its insult, so it counts from the start."""
    symbols = [sum(1 << k for k, known in enumerate(m) if known) for m in marks]
    return read_symbols(symbols, [m[0] for m in marks], any(s & TARGET for s in symbols))


def matches(part: Slice, terms: np.ndarray, weights: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
    """Summed weight of each kind of match for each text.

    Only clauses with an insult or a word of violence go through the grammar; they
    are found for the whole slice at once.
    """
    w = words(part, PUNCTUATION)
    out = np.zeros((len(part.offsets) - 1, KINDS))
    if not len(w.starts):
        return out
    hashes = _term_hashes(part, w)
    insult = np.max([_weights_of(terms, weights, h) for h in hashes], axis=0)
    symbols = (insult > 0) * INSULT
    for bit, listed in zip((VIOLENCE, TARGET, NEGATION, REPORT, INTENT), lists):
        symbols |= np.isin(hashes[0], listed) * bit
    ends = np.zeros(256, bool)
    ends[list(CLAUSE_ENDS)] = True
    # Clause numbers: a text's start and each closing mark begin a new one.
    marks = np.cumsum(ends[part.data])[w.starts] + np.searchsorted(part.offsets, w.starts, "right")
    clause = np.cumsum(np.concatenate(([0], marks[1:] != marks[:-1])))
    bounds = np.searchsorted(clause, np.arange(clause[-1] + 2))
    rows = np.searchsorted(w.first, bounds[:-1], "right") - 1
    addressed = np.logical_or.reduceat(symbols & TARGET > 0, bounds[:-1])
    for c in np.unique(clause[symbols & (INSULT | VIOLENCE) > 0]).tolist():
        a, b = bounds[c], bounds[c + 1]
        for kind, weight in read_symbols(symbols[a:b].tolist(), insult[a:b].tolist(), addressed[c]):
            out[rows[c], kind] += weight
    return out


def learn_terms(sample: DataFrame, least_evidence: float = 2.0, most_terms: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Words and beginnings that mark toxic documents, with their weights.

    A term's weight is the lower bound of its log odds: how much more often
    toxic documents hold it than others, less twice the standard error, so
    rare coincidences don't enter.  The model has ``most_terms`` terms at most,
    those with the largest weights, as it is sent to every task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                w = words(part, PUNCTUATION)
                rows = np.repeat(np.arange(len(part.offsets) - 1), np.diff(w.first))
                found = [pd.DataFrame({"term": h, "row": rows})[h != 0] for h in _term_hashes(part, w)]
                pairs = pd.concat(found).drop_duplicates()
                toxic = label[part.first_row :][pairs["row"]] == 1
                sums = pd.DataFrame({"term": pairs["term"], "toxic": toxic.astype(np.int64), "other": (~toxic).astype(np.int64)})
                sums = sums.groupby("term", as_index=False).sum()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sums["term"].to_numpy(np.uint64).view(np.int64)), pa.array(sums["toxic"]), pa.array(sums["other"])],
                    names=["term", "toxic", "other"],
                )

    total = sample.agg(F.sum("label").alias("toxic"), F.count("label").alias("n")).first()
    toxic, other = total.toxic or 0, total.n - (total.toxic or 0)
    odds = F.log((F.col("toxic") + 0.5) / F.lit(toxic + 1.0)) - F.log((F.col("other") + 0.5) / F.lit(other + 1.0))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    terms = (
        sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(count, "term long, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where("toxic >= 3").select("term", (odds - 2 * error).alias("weight")).where(F.col("weight") + 1 > least_evidence)
        .orderBy(F.desc("weight"), "term").limit(most_terms).toPandas()
    )
    keys = terms["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], terms["weight"].to_numpy(np.float64)[order]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_effects(found: np.ndarray, labels: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Logistic regression of the labels on a constant and the matches, by Newton steps."""
    x = np.column_stack((np.ones(len(found)), np.log1p(found)))
    effects, keep = np.zeros(x.shape[1]), np.diag([1e-3] + [ridge] * KINDS)
    for _ in range(rounds):
        p = _sigmoid(x @ effects)
        slope = x.T @ (labels - p) - keep @ effects
        effects += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + keep, slope).clip(-3, 3)
    return effects


def _with_matches(docs: DataFrame, columns: list[str], terms: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``columns`` of the documents and the summed weight of each kind of match."""
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights))  # at most most_terms of them
    lists = [_hash_words(x) for x in (VIOLENT, TARGETS, NEGATIONS, REPORTS, INTENTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = matches(part, *shared.value, lists)
                kept = [batch.column(c).slice(part.first_row, len(found)) for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(found[:, k]) for k in range(KINDS))], names=[*columns, *names])

    names = [f"match_{k}" for k in ("plain", "targeted", "negated", "reported", "threat")]
    return docs.select(*columns, "text").mapInArrow(run, ", ".join([*(f"{c} long" for c in columns), *(f"{n} double" for n in names)]))


def fit_grammar(sample: DataFrame) -> Grammar:
    """Learn terms and effects from a bounded sample with ``text`` and ``label`` (1: toxic).

    Effects are judged on one half of the sample with terms learned from the
    other, so that terms which only fit their own half don't count for more
    than they are worth.  The terms themselves are then learned from all of it.
    """
    sample = sample.select("doc_id", "text", F.col("label").cast("long").alias("label")).persist()
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    terms, weights = learn_terms(sample.where(half == 0))
    found = _with_matches(sample.where(half == 1), ["label"], terms, weights).toPandas()
    terms, weights = learn_terms(sample)
    sample.unpersist()
    return Grammar(terms, weights, fit_effects(found.iloc[:, 1:].to_numpy(np.float64), found["label"].to_numpy(np.float64)))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the matched weight by circumstance of every document.

    Null and empty texts get the score of a text without matches; repeated
    rows get equal scores.
    """
    found = _with_matches(documents(docs), ["doc_id"], grammar.terms, grammar.weights)
    effects = grammar.effects.tolist()
    value = F.lit(effects[0])
    for name, effect in zip(found.columns[1:], effects[1:]):
        value = value + effect * F.log1p(name)
    return found.withColumn("score", 1 / (1 + F.exp(-value)))


def document_toxicity(spark: SparkSession, sf_dir: str, most_labelled: int = 12_000) -> DataFrame:
    """Toxicity of every document, learned from labels outside a held-out fifth of the ids.

    At most ``most_labelled`` labelled documents are learned from, and the
    model keeps the 20,000 strongest terms found in them, as every task holds it."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    grammar = fit_grammar(labelled_sample(docs, labels, F.col("toxic"), most_labelled, ~held_out))
    scored = score_toxicity(docs, grammar)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *scored.columns[1:-1],
    )
