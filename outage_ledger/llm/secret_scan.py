"""Find credentials in text: known formats, and strings too random to be prose.

Known formats are assignments to names like ``password``, cloud access keys
and long hexadecimal strings.  Other secrets have no format, only an unusual
mix of characters: over each candidate string a window slides, its Shannon
entropy kept up to date from character counts, and windows above the level of
their character class are reported unless an allow-list explains them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import documents

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# The window and the least entropy (bits a character) in it, by the smallest class that holds the string.
WINDOW = 20
LEVELS = (
    ("digits", re.compile(r"[0-9]+"), math.inf),  # phone, card and order numbers
    ("hex", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("letters", re.compile(r"[A-Za-z]+"), math.inf),  # long words and names
    ("alnum", re.compile(r"[A-Za-z0-9]+"), 3.6),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# What looks random and is no secret.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"(?i:.*(?:example|placeholder|changeme|your[_-]).*)",
    r"([A-Za-z]+[-_/=+]+)*[A-Za-z]*[0-9]{0,4}",  # joined words, paths and slugs, perhaps with a number
)

Span = tuple[int, int, str]


def known_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the known formats, leftmost and non-overlapping for each kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def random_runs(string: str, level: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches covered by windows whose entropy reaches ``level``.

    Moving the window by one changes two counts, so the sum of c * log2(c)
    that the entropy needs is corrected rather than computed again.
    """
    terms = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, new in enumerate(string):
        c = counts.get(new, 0)
        counts[new] = c + 1
        total += terms[c + 1] - terms[c]
        if i < window - 1:
            continue
        start = i - window + 1
        if math.log2(window) - total / window >= level:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
        old = string[start]
        c = counts[old]
        counts[old] = c - 1
        total += terms[c - 1] - terms[c]
    return found


def allow_list(patterns: Iterable[str]) -> re.Pattern:
    return re.compile("|".join(f"(?:{p})" for p in patterns))


def entropy_spans(text: str, known: list[Span], allowed: re.Pattern) -> list[Span]:
    """Random-looking stretches that no known span touches."""
    found = []
    for m in CANDIDATE.finditer(text):
        string = m[0]
        level = next(level for _, kind, level in LEVELS if kind.fullmatch(string))
        if level == math.inf or allowed.fullmatch(string):
            continue
        for start, end in random_runs(string, level):
            start, end = start + m.start(), end + m.start()
            if not any(a < end and start < b for a, b, _ in known):
                found.append((start, end, "entropy"))
    return found


def find_secrets(docs: DataFrame, allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, end, kind) by start and then kind.

    Offsets count characters; ends are exclusive.  ``allowed`` patterns
    suppress whole candidate strings of kind ``entropy``.  Documents without
    secrets, null and empty texts have an empty array; repeated rows stay.
    """
    fits = allow_list(allowed)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = []
            for text in batch["text"]:
                known = known_spans(text)
                all_spans = known + entropy_spans(text, known, fits)
                all_spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                spans.append([{"start": a, "end": b, "kind": k} for a, b, k in all_spans])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return documents(docs).mapInPandas(scan, "doc_id long, spans array<struct<start:int,end:int,kind:string>>")


def spans_text(spans: str, kinds: tuple[str, ...]) -> F.Column:
    """Spans of some kinds as ``kind:start:end``, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark, sf_dir: str) -> DataFrame:
    """Per document: how many secrets of each known format, a digest of them, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in KINDS[:3]),
        F.sha2(spans_text("spans", KINDS[:3]), 256).alias("base_sha256"),
        spans_text("spans", KINDS).alias("spans"), count("entropy"),
    )


def redacted(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with each stretch of overlapping spans replaced by ``mark``."""
    out, done = [], 0
    for start, end, _ in sorted(spans):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame, allowed: Iterable[str] = ALLOWED, mark: str = "[secret]") -> DataFrame:
    """All rows and columns of ``docs``, with secrets in ``text`` replaced by ``mark``.  Null texts stay null."""
    fits = allow_list(allowed)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            known = known_spans(text)
            return redacted(text, known + entropy_spans(text, known, fits), mark)

        return texts.map(one)

    return docs.withColumn("text", clean("text"))
