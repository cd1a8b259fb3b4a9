import random

from outage_ledger.llm import decontamination
from outage_ledger.llm.decontamination import find_contamination

from .rows import by_id, table

WINDOW = 10


def cases():
    rng = random.Random(5)
    words = lambda k: [rng.choice("abcdefghijklmnop") + str(rng.randrange(40)) for _ in range(k)]
    items = [words(rng.choice([1, 3, 5, 7, 9, 10, 30])) for _ in range(25)] + [[]]
    rows = []
    for i in range(80):
        text = words(40)
        if i % 2:
            item = rng.choice(items)
            start = rng.randrange(max(1, len(item) - 12))
            text[20:20] = item[start : start + rng.randint(8, 14)]
        rows.append((i, rng.choice([" ", "-", "\n"]).join(text).title(), "en", "web", 0))
    return rows + [(80, None, None, None, None), (81, "", None, None, 0), (81, "", None, None, 0)], [" ".join(x) for x in items]


def expected(rows, items):
    windows = {}
    for i, item in enumerate(items):
        w = item.split()
        n = min(WINDOW, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(str(i))
    for doc_id, text, *_ in rows:
        w = (text or "").lower().replace("-", " ").split()
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        yield doc_id, len(w), sorted(hit), sorted(found)


def test_equals_a_search_for_all_windows(spark, monkeypatch):
    rows, items = cases()
    benchmark = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    for most in (decontamination.MOST_SENT, 3):  # the second is too small to send fingerprints to the tasks
        monkeypatch.setattr(decontamination, "MOST_SENT", most)
        found = find_contamination(spark, table(spark, rows), benchmark, WINDOW)
        got = [(a, b, sorted(c), d) for a, b, c, d in by_id(found)]
        assert got == sorted(expected(rows, items))


def test_empty_tables(spark):
    rows, items = cases()
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert {tuple(r[2]) for r in find_contamination(spark, table(spark, rows), benchmark).collect()} == {()}
    assert find_contamination(spark, table(spark, []), benchmark).collect() == []
