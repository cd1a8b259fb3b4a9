"""Rule-based quality filter whose cutoffs adapt to each language and source.

Fixed cutoffs misjudge sources that differ by nature: a symbol share that is
odd in news is usual in tables.  Here every group of documents sets its own
cutoffs: mergeable quantile sketches of each measure are built per language
and source, and a document is rejected when it lies far outside the bulk of
its group.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import written

WORD_GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
# Held against cutoffs: each measure's count, what it is a share of, and the least number that comes together
# (a window of three words found twice has six).
SHARES = {
    "symbol_share": ("n_symbols", "word_chars", 1),
    "dup_line_share": ("n_dup_lines", "n_lines", 1),
    "repeat_share": ("n_repeat_words", "n_words", 6),
    "upper_share": ("n_upper", "word_chars", 1),
    "shout_share": ("n_shouts", "word_chars", 1),
    "word_length": ("word_chars", "n_words", 1),
}

# A window's hash and its position share one integer: Spark holds no array of 2**27 words.
POSITION = (1 << 27) - 1


def _count(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(characters)).cast("long")


def _repeat_words(words: str) -> list[dict[str, Column]]:
    """Steps that count the words inside 3-word windows found at least twice.

    Windows are sorted by hash, so equal ones become neighbours, and are then
    compared word by word.  Each step is a projection of its own, as lambdas
    would evaluate an inlined array again for every element.
    """
    w = F.col(words)
    grams = F.when(F.size(w) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(~POSITION).bitwiseOR(i),
        )
    )
    s, at = F.col("_grams"), F.col("_at")
    place = lambda x: x.bitwiseAND(POSITION).cast("int")

    def same(x: Column, i: Column) -> Column:
        other = F.coalesce(F.get(s, i), F.bitwise_not(x))
        return x.bitwiseXOR(other).between(0, POSITION) & (F.slice(w, place(x) + 1, 3) == F.slice(w, place(other) + 1, 3))

    twice = F.filter(s, lambda x, i: same(x, i + 1) | same(x, i - 1))
    covered = F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, x: total + x,
    )
    return [
        {"_grams": F.sort_array(grams)},
        {"_at": F.sort_array(F.transform(twice, place))},
        {"n_repeat_words": covered.cast("long")},
    ]


def measures(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of each document, with its group columns (a null group is the group ``''``).

    - ``n_words``, ``word_chars``: words between white space and their characters
    - ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_lines``, ``n_dup_lines``: lines that hold a word, and those equal to an earlier line
    - ``n_repeat_words``: words in 3-word windows found twice or more in the text
    - ``n_upper``, ``n_shouts``: upper-case letters, exclamation and question marks

    A null or empty text counts zero everywhere.
    """
    text = F.col("_text")
    out = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *(F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"_group_{g}") for g in groups),
        F.coalesce(F.col("text"), F.lit("")).alias("_text"),
    )
    steps = [
        {"_words": F.filter(F.split(text, WORD_GAP), lambda w: w != ""),
         "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))},
        {"n_words": F.size("_words").cast("long"),
         "word_chars": F.length(text) - _count(text, r"[\x20\x09-\x0D]"),
         "n_symbols": _count(text, SYMBOLS),
         "n_lines": F.size("_lines").cast("long"),
         "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
         "n_upper": _count(text, r"\p{Lu}"),
         "n_shouts": _count(text, "[!?]")},
        *_repeat_words("_words"),
    ]
    for step in steps:
        out = out.withColumns(step)
    return out.drop("_text", "_words", "_lines", "_grams", "_at")


def shares(m: DataFrame) -> DataFrame:
    """The measures that cutoffs apply to, as shares that don't depend on length."""
    return m.withColumns({c: F.col(count) / F.greatest(F.col(of), F.lit(1)) for c, (count, of, _) in SHARES.items()})


def cutoffs(m: DataFrame, groups: list[str], spread: float = 3.0, prior_rows: int = 10) -> DataFrame:
    """Upper cutoffs of each group, learned from the measures alone: the third quartile plus ``spread`` times the
    distance between the quartiles.

    Each group's cutoff is drawn towards that of all documents as if
    ``prior_rows`` of them belonged to the group, so it changes smoothly with
    the group's size.  Sketches have a fixed size and merge, so a source with
    a third of all rows is summed up in parts.
    """
    sketches = m.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), *(F.kll_sketch_agg_double(c).alias(c) for c in SHARES)
    )
    whole = sketches.agg(*(F.kll_merge_agg_double(c).alias(f"_all_{c}") for c in SHARES))

    def highest(sketch: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + spread * (high - low)

    def cutoff(c: str) -> Column:
        own = highest(c)
        return (own + (highest(f"_all_{c}") - own) * prior_rows / (F.col("_n") + prior_rows)).alias(f"_most_{c}")

    # One row meets each group: the merged sketches.
    return sketches.crossJoin(whole).select(*groups, *(cutoff(c) for c in SHARES))


def _exceeds(c: str, deviations: float = 3.0) -> Column:
    """Whether a document is above its group's cutoff by more than chance explains.

    A document at the cutoff would have so many hits on average; the root of
    that is their standard deviation.  So a short text isn't rejected for a
    few signs in a source that has none.
    """
    _, of, together = SHARES[c]
    most, size = F.col(f"_most_{c}"), F.greatest(F.col(of), F.lit(1)) / together
    return F.col(c) > most + deviations * F.sqrt(most / size) + deviations**2 / size


def quality_rules(
    spark: SparkSession, docs: DataFrame, groups: tuple[str, ...] = ("lang", "source"),
    least_words: int = 50, most_repeated: float = 0.5,
) -> DataFrame:
    """Judge every document: its measures, ``base_failed``, ``failed_rules`` and ``kept``.

    Fixed rules come first: fewer than ``least_words`` words, or more than
    ``most_repeated`` of the words in repeated windows, fail any document
    (so do null and empty texts).  The others are held against the cutoffs of
    their language and source.  An empty table gives an empty result; repeated
    rows are judged alike.
    """
    keys = [f"_group_{g}" for g in groups]
    m = shares(written(spark, measures(docs, groups), "quality-measures"))
    over = [F.when(_exceeds(c), F.lit(c)) for c in SHARES]
    # Read back from storage, their size is known: Spark broadcasts them if they are small, and splits large groups if not.
    most = written(spark, cutoffs(m, keys), "quality-cutoffs")
    return (
        m.join(most, keys, "left")
        .withColumn("base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
        .withColumn("failed_rules", F.array_compact(F.array(*over)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return quality_rules(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
