from collections import Counter

from outage_ledger.llm.quality_rules import quality_rules

from .rows import WORD, by_id, invented, table


def expected(row):
    text = row[1] or ""
    words = WORD.findall(text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(grams)
    repeated = {j for i, g in enumerate(grams) if counts[g] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    return (
        row[0], n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        n < 50 or 2 * len(repeated) > n,
    )


def test_counts_equal_those_made_word_by_word(spark):
    rows = invented() + [(900, "# a|b\nsame line\nsame line\n\n\nsame line <x>", "en", "web", 1), (None, "no id", None, None, None)]
    got = [r[:7] for r in by_id(quality_rules(spark, table(spark, rows)))]
    assert got == sorted(map(expected, rows), key=lambda r: (r[0] is not None, r))


def test_a_source_sets_its_own_cutoffs(spark):
    """A share of symbols that is usual in one source fails in another; these texts are made up for the test."""
    prose = [(i, " ".join(f"w{i}x{j}" for j in range(60)), "en", "news", 0) for i in range(120)]
    tables = [(1000 + i, " | ".join(f"w{i + 100}x{j}" for j in range(10, 70 + i % 30)), "en", "tables", 0) for i in range(120)]
    odd = (5000, " | ".join(f"odd{j}" for j in range(60)), "en", "news", 0)
    kept = {r.doc_id: r.kept for r in quality_rules(spark, table(spark, [*prose, *tables, odd])).collect()}
    assert not kept[5000]
    assert all(kept[i] for i in kept if i != 5000)


def test_empty_table(spark):
    assert quality_rules(spark, table(spark, [])).collect() == []


def test_a_small_group_is_judged_by_its_own_spread_too(spark):
    """Twenty texts with many signs are usual in their source; the same text is odd in a large plain one.  All are made up for the test."""
    signs = lambda i, n: " ".join(f"w{i}x{j}" + "%" * (j < n) for j in range(60))
    plain = [(i, signs(i % 7, i % 3), "en", "news", 0) for i in range(1500)]
    small = [(2000 + i, signs(i % 7, 3 + 2 * i), "en", "code", 0) for i in range(20)]
    kept = {r.doc_id: r.kept for r in quality_rules(spark, table(spark, [*plain, *small, (3000, signs(3, 40), "en", "news", 0)])).collect()}
    assert not kept[3000]
    assert kept[2019] and all(kept[i] for i in range(1500))
