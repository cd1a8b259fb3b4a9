import random

import pytest

from outage_ledger.llm import suffix_dedup
from outage_ledger.llm.suffix_dedup import CROWD, Suffix, common_prefix, decoded, front_coded, merged, remove_repeated_strings

from .rows import by_id, invented, table


def test_merge_of_front_coded_runs():
    rng = random.Random(2)
    runs = [
        sorted(Suffix(bytes(rng.choices(b"ab", k=rng.randint(0, 12))), b"left", r, i) for i in range(rng.randint(1, 40)))
        for r in range(5)
    ]
    out = list(merged([decoded(front_coded(run)) for run in runs]))
    strings = [s.right for _, s in out]
    assert sorted(s for _, s in out) == sorted(s for run in runs for s in run)
    assert strings == sorted(strings)
    assert [k for k, _ in out[1:]] == [common_prefix(a, b) for a, b in zip(strings, strings[1:])]
    assert list(merged([])) == []


def expected(rows, length):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen, out = set(), []
    for i in sorted(texts):
        text = texts[i]
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            string = text[k : k + length]
            if string in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(string)
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((i, len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept))
    return out


@pytest.mark.parametrize("length, crowd", [(60, CROWD), (100, CROWD), (60, 5), (100, 5)])
def test_equals_a_search_through_all_strings(spark, length, crowd):
    rows = invented(120) + [(900, "ab" * 300, "en", "web", 1), (901, "x" * 250, "en", "web", 1), (902, "b" + "ab" * 60, "en", "web", 1)]
    got = [(*r[:4], bytes(r[4])) for r in by_id(remove_repeated_strings(table(spark, rows), length, crowd))]
    assert sorted(set(got)) == sorted(expected(rows, length))
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert remove_repeated_strings(table(spark, [])).collect() == []


def test_a_common_line_is_not_gathered_in_one_group(spark):
    """Surroundings of a line that all texts hold are compared apart from each other."""
    rng = random.Random(3)
    line = "".join(rng.choices("abcdefgh", k=70))
    around = lambda: "".join(rng.choices("ijklmnop", k=90))
    rows = [(i, around() + line + around(), "en", "web", 1) for i in range(300)]
    large = spark.sparkContext.accumulator(0)

    def counted(group, length, repeats=suffix_dedup.repeats):
        large.add(int(len(group) > 50))
        return repeats(group, length)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_dedup, "repeats", counted)
        got = remove_repeated_strings(table(spark, rows), 100, 50).collect()
    assert len(got) == 300 and not any(r.n_removed for r in got)
    assert large.value == 0
