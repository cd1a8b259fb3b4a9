"""Find the licences that documents name, with ordered signature rules.

A rule is a regular expression over a text's words, a label, a priority and a
weight, which says how surely a match means that the text is under the
licence.  A rule runs only on texts that hold its keyword.  Where matches
overlap, one that lies inside a match of the same or a higher priority is
dropped: the grant "licensed under the GNU Lesser General Public License 2.1"
leaves no trace of the "General Public License" in it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    keyword: str  # a word that every match holds
    pattern: str  # over lower-case words, one space apart
    label: str
    priority: int
    weight: float


# Phrases that always count, whatever surrounds them.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# Label, keyword, name (before "license"), and versions of licences that are named after who wrote them.
FAMILIES = (
    ("mit", "mit", "mit", ()),
    ("expat", "expat", "expat", ()),
    ("x11", "x11", "x11", ()),
    ("isc", "isc", "isc", ()),
    ("zlib", "zlib", "zlib(?: libpng)?", ()),
    ("unlicense", "unlicense", "unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ()),
    ("postgresql", "postgresql", "postgresql", ()),
    ("openssl", "openssl", "openssl", ()),
    ("php", "php", "php", ("3 0", "3 01")),
    ("ruby", "ruby", "ruby", ()),
    ("python", "python", "python(?: software foundation)?", ("2 0",)),
    ("apache", "apache", "apache(?: software)?", ("1 0", "1 1", "2 0")),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", ()),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)", ()),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)", ()),
    ("bsd", "bsd", "bsd", ()),
    ("boost", "boost", "boost software", ("1 0",)),
    ("artistic", "artistic", "artistic", ("1 0", "2 0")),
    ("mpl", "mozilla", "mozilla public", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public", ("1 0", "2 0")),
    ("eupl", "european", "european union public", ("1 1", "1 2")),
    ("cddl", "cddl", "cddl", ("1 0", "1 1")),
    ("cpl", "common", "common public", ("1 0",)),
    ("ms-pl", "microsoft", "microsoft public", ()),
    ("osl", "open", "open software", ("2 1", "3 0")),
    ("ofl", "font", "(?:sil )?open font", ("1 0", "1 1")),
    ("odbl", "database", "open (?:data commons open )?database", ("1 0",)),
    ("ogl", "government", "open government", ("1 0", "2 0", "3 0")),
    ("lgpl", "lesser", "(?:gnu )?lesser general public", ("2 1", "3 0")),
    ("lgpl", "library", "(?:gnu )?library general public", ("2 0",)),
    ("agpl", "affero", "(?:gnu )?affero general public", ("1 0", "3 0")),
    ("gfdl", "documentation", "(?:gnu )?free documentation", ("1 1", "1 2", "1 3")),
    ("gpl", "public", "(?:gnu )?general public", ("1 0", "2 0", "3 0")),
)
# Label, short form and versions of licences that are mostly written as an abbreviation.
SHORT_FORMS = (
    ("gpl", "gpl", ("1 0", "2 0", "3 0")),
    ("lgpl", "lgpl", ("2 0", "2 1", "3 0")),
    ("agpl", "agpl", ("3 0",)),
    ("gfdl", "gfdl", ("1 2", "1 3")),
    ("mpl", "mpl", ("1 1", "2 0")),
    ("epl", "epl", ("1 0", "2 0")),
    ("eupl", "eupl", ("1 1", "1 2")),
    ("odbl", "odbl", ("1 0",)),
)
# Creative Commons terms, by their short and their long names.
TERMS = {
    "by": "(?:by|attribution)",
    "nc": "(?:nc|non ?commercial)",
    "nd": "(?:nd|no ?deriv(?:ative)?s?(?: works)?)",
    "sa": "(?:sa|share ?alike)",
}
TERM_SETS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
# Other statements, and passages of licence texts.
STATEMENTS = (
    Rule("reserved", "all rights reserved", "all-rights-reserved", 1, 0.5),
    Rule("domain", "(?:dedicated to|released into|in|placed in) the public domain", "public-domain", 2, 0.7),
    Rule("cc0", "cc0(?: 1 0)?(?: universal)?", "cc0", 2, 0.9),
    Rule("proprietary", "proprietary and confidential", "proprietary", 2, 0.8),
    Rule("confidential", "confidential and proprietary", "proprietary", 2, 0.8),
    Rule("redistribution", "redistribution and use in source and binary forms", "bsd", 1, 0.8),
    Rule("merchantability", "without even the implied warranty of merchantability", "gpl", 1, 0.6),
    Rule("sublicense", "use copy modify merge publish distribute sublicense", "mit", 1, 0.8),
)
GRANT = "(?:licen[cs]ed|released|distributed|available|published|provided|covered|shared|used|redistributed)(?: only)? under (?:the )?(?:terms of )?(?:the )?"
IDENTIFIER = "spdx licen[cs]e identifier "


def _version(version: str) -> tuple[str, str]:
    """How ``2 0`` is written in text and in a label: ``2``, ``2.0``, ``v2``, ``version 2.0``; ``2``."""
    major, minor = version.split(" ")
    written = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
    return f"(?:version |v ?)?{written}", major if minor == "0" else f"{major}.{minor}"


def _licence_rules(label: str, keyword: str, name: str, versions: Iterable[str]) -> Iterator[Rule]:
    """Rules for one licence: its grant, its name with a version (perhaps "or later"), and its name alone."""
    for version in versions:
        written, number = _version(version)
        exact = f"{name} {written}"
        for start, priority, weight in ((GRANT, 3, 1.0), ("", 2, 0.8)):
            yield Rule(keyword, f"{start}{exact} or (?:at your option )?(?:any )?later(?: version)?", f"{label}-{number}-or-later", priority, weight)
            yield Rule(keyword, f"{start}{exact}", f"{label}-{number}", priority, weight)
        yield Rule("spdx", f"{IDENTIFIER}{label.replace('-', ' ')} {written}(?: only)?", f"{label}-{number}", 4, 1.0)
        yield Rule("spdx", f"{IDENTIFIER}{label.replace('-', ' ')} {written} or later", f"{label}-{number}-or-later", 4, 1.0)
    yield Rule(keyword, f"{GRANT}{name}", label, 3, 0.9)
    yield Rule(keyword, name, label, 1, 0.6)


def signature_rules() -> tuple[Rule, ...]:
    """All rules; of two that match the same words at one priority, the earlier one counts."""
    rules: list[Rule] = []
    for label, keyword, name, versions in FAMILIES:
        rules += _licence_rules(label, keyword, f"{name} licen[cs]e", versions)
        rules.append(Rule("spdx", f"{IDENTIFIER}{label.replace('-', ' ')}", label, 4, 1.0))
    for label, short, versions in SHORT_FORMS:
        rules += _licence_rules(label, short, f"(?:gnu )?{short}", versions)
        for version in versions:  # gplv3
            written, number = version.split(" ")[0], _version(version)[1]
            rules.append(Rule(f"{short}v{written}", f"{short}v{written}", f"{label}-{number}", 2, 0.8))
    for terms in TERM_SETS:
        named = " ".join(TERMS[t] for t in terms.split("-"))
        for keyword, start in (("cc", "cc"), ("creative", "creative commons")):
            rules.append(Rule(keyword, f"{GRANT}(?:an? )?{start} {named}(?: \\d \\d)?", f"cc-{terms}", 3, 1.0))
            rules.append(Rule(keyword, f"{start} {named}(?: \\d \\d)?", f"cc-{terms}", 2, 0.8))
    return (*rules, *STATEMENTS)


# Everything in ASCII but letters and digits parts words; A-Z count as a-z.
_FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else 32 if b < 128 else b for b in range(256))
_GAPS = re.compile(rb" {2,}")


def folded_words(text: bytes) -> bytes:
    """The words of a UTF-8 text, in lower case, with one space before and after each."""
    return _GAPS.sub(b" ", b" " + text.translate(_FOLDED) + b" ")


class Found(NamedTuple):
    """A match over words ``start`` to ``end`` (exclusive)."""

    start: int
    end: int
    label: str
    priority: int
    weight: float
    order: int


def outermost(found: list[Found]) -> list[Found]:
    """Without matches that lie inside another of the same or a higher priority.

    In order of their starts, widest first, a match lies inside an earlier
    one exactly if one of them ends no sooner.  Only the furthest end of each
    priority is kept, so the work doesn't grow with the square of the matches.
    """
    kept, furthest = [], defaultdict(int)
    for m in sorted(found, key=lambda m: (m.start, -m.end, -m.priority, m.order)):
        if all(end < m.end for priority, end in furthest.items() if priority >= m.priority):
            kept.append(m)
        furthest[m.priority] = max(furthest[m.priority], m.end)
    return kept


class Scanner:
    """Compiled rules by keyword."""

    def __init__(self, rules: Iterable[Rule], phrases: Iterable[tuple[str, str]]):
        whole = lambda pattern: re.compile(rf"(?<= )(?:{pattern})(?= )".encode())
        self.phrases = [(f" {p} ".encode(), whole(re.escape(p)), label) for p, label in phrases]
        self.rules = defaultdict(list)
        for i, rule in enumerate(rules):
            self.rules[f" {rule.keyword} ".encode()].append((whole(rule.pattern), rule, i))

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """The number of words, and the matches by place, those of ``phrases`` marked as ``fixed``."""
        words = folded_words(text)
        fixed = [(m.span(), label) for phrase, pattern, label in self.phrases if phrase in words for m in pattern.finditer(words)]
        ruled = [
            (m.span(), rule, i)
            for keyword, rules in self.rules.items() if keyword in words
            for pattern, rule, i in rules for m in pattern.finditer(words)
        ]
        # Each start or end becomes a word's number: the count of spaces before it.
        number, at, seen = {}, 0, -1
        for place in sorted({p for span, *_ in fixed + ruled for p in span}):
            seen += words.count(b" ", at, place)
            number[place], at = seen, place
        kept = outermost([Found(number[a], number[b] + 1, r.label, r.priority, r.weight, i) for (a, b), r, i in ruled])
        out = [{"start": number[a], "end": number[b] + 1, "label": label, "weight": 1.0, "fixed": True} for (a, b), label in fixed]
        out += [{"start": m.start, "end": m.end, "label": m.label, "weight": m.weight, "fixed": False} for m in kept]
        return words.count(b" ") - 1, sorted(out, key=lambda m: (m["start"], m["end"], not m["fixed"], m["label"]))


FOUND = "array<struct<start:long,end:long,label:string,weight:double,fixed:boolean>>"
FOUND_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("weight", pa.float64()), ("fixed", pa.bool_())]))


def find_licenses(docs: DataFrame, rules: Iterable[Rule] | None = None, phrases: Iterable[tuple[str, str]] = PHRASES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found``: the licence statements of each text by word number, ends exclusive.

    Words are runs of letters, digits and non-ASCII characters.  Matches of
    ``phrases`` are never suppressed and have ``fixed`` set.  A null or empty
    text has no words and no matches; repeated rows stay.
    """
    rules, phrases = tuple(signature_rules() if rules is None else rules), tuple(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules, phrases)
        for batch in batches:
            results = [scanner.scan(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([n for n, _ in results], pa.int64()), pa.array([found for _, found in results], FOUND_TYPE)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "found"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(scan, f"doc_id long, n_words long, found {FOUND}")


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Per document: the places of the fixed phrases, all licence labels, and how surely a licence applies (0 to 1)."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    fixed = F.filter("found", lambda m: m["fixed"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words",
        F.size(fixed).cast("long").alias("n_base"),
        F.array_min(F.transform(fixed, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(fixed, lambda m: m["start"])).alias("last_word"),
        labels(fixed).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["weight"])), F.lit(0.0)).alias("score"),
    )
