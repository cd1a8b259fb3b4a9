import math

import numpy as np

from outage_ledger.llm import hard_negatives
from outage_ledger.llm.hard_negatives import CODES, Coded, codes, estimates, mislabelled_negatives, rotation


def coded(vectors, turn):
    words, aligned, rest = codes(vectors.astype(float), turn)
    n = len(vectors)
    return Coded(np.arange(n), np.zeros(n), vectors, words.transpose(1, 0, 2), aligned.T, rest)


def test_intervals_hold_the_scores():
    rng = np.random.default_rng(1)
    for size in (1, 7, 64, 100):
        vectors = np.floor(rng.standard_normal((300, size)) * rng.choice([0, 1, 40, 10**6], (300, 1))).astype(np.int64)
        rows = coded(vectors, rotation(size))
        assert len(rows.codes) == CODES
        estimate, off = estimates(vectors[:50], rows, rotation(size))
        exact = vectors[:50] @ vectors.T
        assert (np.abs(exact - estimate) <= off).all()
    lengths = np.linalg.norm(vectors, axis=1)
    assert np.median(off[lengths[:50] > 0][:, lengths > 0] / np.outer(lengths[:50], lengths)[lengths[:50] > 0][:, lengths > 0]) < 0.25


def invented(n=700, size=12):
    """Vectors with copies, near copies and ties; every kind of row that takes no part; a repeated row."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, size)) / 3
    rows = []
    for i in range(n):
        vector = centres[i % 6] + rng.standard_normal(size) / 5 if i % 9 else centres[0]
        rows.append((i, [float(np.float32(x)) for x in vector], int(rng.integers(0, 4)) if i % 5 else 1))
    odd = [None, [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [0.0] * size, [0.5] * (size - 2)]
    rows += [(n + 7 * i, vector, 1) for i, vector in enumerate(odd)] + [(n + 100, rows[1][1], None), rows[8], rows[8]]
    return rows


def expected(rows, size=12):
    kept = {}
    for vec_id, vector, label in rows:
        if vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        label = (label + 1) % 10 if vec_id % 7 == 0 else label
        kept[vec_id] = label, [math.floor(256 * x) for x in vector] + [0] * (size - len(vector))
    for a in (i for i in kept if i % 100 == 0):
        label, vector = kept[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in kept.items() if i != a)
        for p, positive in [s for s in scores if kept[s[1]][0] == label][:5]:
            fits = [(-n, i) for n, i in scores if kept[i][0] != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            yield from ((a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fits, 1))


def mined(spark, path, rows):
    spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, rank string").write.parquet(f"{path}/embeddings.parquet")
    result = mislabelled_negatives(spark, str(path))
    assert result.dtypes == [
        ("anchor_id", "bigint"), ("positive_id", "bigint"), ("rank", "int"),
        ("negative_id", "bigint"), ("positive_score", "bigint"), ("negative_score", "bigint"),
    ]
    return sorted(tuple(r) for r in result.collect())


def test_equals_a_full_search(spark, tmp_path, monkeypatch):
    rows = invented()
    want = sorted(expected(rows))
    assert len(want) > 200
    assert mined(spark, tmp_path / "whole", rows) == want
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 2)
    monkeypatch.setattr(hard_negatives, "TILE", 100)
    assert mined(spark, tmp_path / "blocks", rows) == want


def test_empty_and_unusable_tables(spark, tmp_path):
    assert mined(spark, tmp_path / "none", []) == []
    assert mined(spark, tmp_path / "unusable", [(100, None, 1), (200, [1.0], None), (300, [1.0], 2)]) == []
