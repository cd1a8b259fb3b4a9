import random
import re

from outage_ledger.llm.license_scan import (
    PHRASES, Found, Scanner, document_licenses, find_licenses, outermost, signature_rules,
)

from .rows import by_id, invented, table

SCANNER = Scanner(signature_rules(), PHRASES)


def labels(text: str) -> list[str]:
    return sorted({m["label"] for m in SCANNER.scan(text.encode())[1]})


def test_known_statements():
    assert labels("This work is licensed under the GNU General Public License, version 3.") == ["gpl-3"]
    assert labels("GNU Lesser General Public License 2.1, or (at your option) any later version") == ["lgpl-2.1-or-later"]
    assert labels("Released under the Apache License, Version 2.0; docs under CC-BY-NC-SA 4.0") == ["apache-2", "cc-by-nc", "cc-by-nc-sa"]
    assert labels("// SPDX-License-Identifier: MPL-2.0") == ["mpl-2"]
    assert labels("(c) 2020. All rights reserved.") == ["all-rights-reserved"]
    assert labels("GPLv2 here") == ["gpl-2"]
    assert labels("arbeit mit lizenz, access under the mitt license, public transport") == []


def test_only_matches_inside_stronger_ones_are_dropped():
    rng = random.Random(2)
    for _ in range(200):
        found = []
        for i in range(rng.randint(0, 12)):
            start = rng.randrange(12)
            found.append(Found(start, start + rng.randint(1, 6), str(i), rng.randint(1, 3), 1.0, i))

        def beats(b, a):
            inside = b.start <= a.start and a.end <= b.end and b.priority >= a.priority
            return inside and ((b.start, b.end) != (a.start, a.end) or (-b.priority, b.order) < (-a.priority, a.order))

        assert sorted(outermost(found)) == sorted(a for a in found if not any(beats(b, a) for b in found))


def test_the_report_equals_a_search_for_the_phrases(spark, tmp_path):
    rng = random.Random(4)
    rows = [list(r) for r in invented()]
    for r in rows[:40]:
        for _ in range(rng.randint(0, 3)):
            said = rng.choice(["under the MIT License", "Apache  License,Version 2", "CC BY-NC", "cc by", "under CC-BY-NC-4.0", "Affero GPL 3"])
            cut = rng.randint(0, len(r[1]))
            r[1] = r[1][:cut] + rng.choice([" ", "", "\n"]) + said + " " + r[1][cut:]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def expected(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for p, label in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))

    result = document_licenses(spark, str(tmp_path))
    assert result.dtypes == [
        ("doc_id", "bigint"), ("n_words", "bigint"), ("n_base", "bigint"), ("first_word", "bigint"), ("last_word", "bigint"),
        ("base_labels", "string"), ("labels", "string"), ("score", "double"),
    ]
    got = sorted(result.collect(), key=lambda r: r.doc_id)
    assert [tuple(r)[1:6] for r in got] == [expected(r[1]) for r in sorted(rows, key=lambda r: r[0])]
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_odd_tables(spark):
    assert find_licenses(table(spark, [])).collect() == []
    rows = [(None, "MIT license", None, None, None), (2**60 + 1, None, None, None, None), (3, "", "en", "web", 0), (3, "", "en", "web", 0)]
    assert [(r[0], r[1], len(r[2])) for r in by_id(find_licenses(table(spark, rows)))] == [(None, 2, 1), (3, 0, 0), (3, 0, 0), (2**60 + 1, 0, 0)]
