import numpy as np
import pyarrow as pa
import pytest

from outage_ledger.llm.arrays import slices
from outage_ledger.llm.passage_dedup import CROWD, _minimiser_runs, _pack, remove_repeated_passages

from .rows import WORD, by_id, invented, table


def expected(rows, window):
    first = {}
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = []
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(k, k + window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize("window, crowd", [(5, CROWD), (13, CROWD), (5, 5), (13, 5)])
def test_equals_a_search_through_all_windows(spark, window, crowd):
    rows = invented(120)
    got = by_id(remove_repeated_passages(table(spark, rows), window, crowd))
    assert sorted(set(got)) == sorted(expected(rows, window))
    assert len(got) == len(rows)


def test_rows_without_an_id_and_empty_tables(spark):
    text = " ".join(map(str, range(20)))
    got = by_id(remove_repeated_passages(table(spark, [(None, text, None, None, None), (1, text, None, None, None)])))
    assert got == [(None, 20, 0, text), (1, 20, 0, text)]
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_windows_of_a_common_minimiser_are_spread():
    part = next(slices(pa.array([f"a{i} b{i} the same three words c{i} d{i}" for i in range(400)])))
    least, counts = np.unique(_minimiser_runs(part, 5), return_counts=True)
    common = least[counts > 50]
    assert len(common)
    hashed = [row for row in _pack(part, np.arange(400), 5, 16, common) if not row[3]]
    assert len({row[0] for row in hashed}) == 16
