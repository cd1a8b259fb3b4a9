import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from outage_ledger.llm import language_model
from outage_ledger.llm.language_model import score_documents

from .rows import WORD, invented, table


def tokens(text):
    return [*WORD.findall((text or "").lower()), None]


def expected(rows, held_out):
    """Scores by plain dictionaries, without an automaton: each run's chance is mixed with that of the run one word shorter."""
    padded = lambda text: ["<begin>", "<begin>", *tokens(text)]
    runs = [Counter(), Counter(), Counter()]
    states = Counter()
    for r in rows:
        t = padded(r[1])
        for i in range(2, len(t) if not held_out(r[0]) else 0):
            for k in range(3):
                runs[k][tuple(t[i - k : i + 1])] += 1
                states[tuple(t[i - k : i])] += 1
    words, n, v = runs[0], sum(runs[0].values()), len(runs[0])
    once, twice = (list(words.values()).count(k) for k in (1, 2))
    d = min(0.95, max(0.05, once / (once + 2 * twice)))
    novel, met = Counter(), Counter()
    for r in rows:
        t = padded(r[1])
        for i in range(2, len(t) if not held_out(r[0]) else 0):
            for k in (1, 2):
                kind = k, (states[tuple(t[i - k : i])] - 1).bit_length()
                met[kind] += 1
                novel[kind] += runs[k][tuple(t[i - k : i + 1])] == 1
    out = {}
    for r in rows:
        base = score = 0.0
        t = padded(r[1])
        for i in range(2, len(t)):
            c = words[t[i],]
            chance = (c - d) / n if c else d * v / n
            for k in (1, 2):
                state = states[tuple(t[i - k : i])]
                kind = k, state.bit_length()
                passed = (novel[kind] + 1) / (met[kind] + 2) if state else 1
                chance = (1 - passed) * runs[k][tuple(t[i - k : i + 1])] / max(state, 1) + passed * chance
            score += math.log10(chance)
            base += math.log10((c + 1) / (n + v + 1))
        out[r[0]] = (held_out(r[0]), len(t) - 2, sum(words[w,] > 0 for w in t[2:]), n, pytest.approx(base), pytest.approx(score))
    return out


@pytest.mark.parametrize("block", [language_model.BLOCK_TOKENS, 500])
def test_equals_a_model_in_dictionaries(spark, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block)
    rows = invented(80)
    got = score_documents(spark, table(spark, rows), F.col("doc_id") % 7 == 2).collect()
    want = expected(rows, lambda i: i % 7 == 2)
    assert len(got) == len(rows)
    assert all(tuple(r[1:]) == want[r[0]] for r in got)


def test_odd_tables(spark):
    assert score_documents(spark, table(spark, []), F.lit(False)).collect() == []
    got = score_documents(spark, table(spark, [(None, None, None, None, None), (1, "a b", None, None, 3)]), F.lit(True)).collect()
    assert sorted((r.doc_id is None, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(False, 3, 0, 0), (True, 1, 0, 0)]
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in got)


def test_followers_of_a_frequent_word_are_spread(spark):
    words = [f"| w{i}" for i in range(8000)]
    rows = [(i, " ".join(words[i::4]), "en", "web", 1) for i in range(4)]
    blocks = language_model._blocks(table(spark, rows).select("doc_id", "text", F.lit(False).alias("held_out")))
    sizes = [r.n for r in language_model._requests(blocks, 16).groupBy("bucket").agg(F.sum(F.length("packed")).alias("n")).collect()]
    assert len(sizes) == 16
    assert max(sizes) < 2 * sum(sizes) / len(sizes)
