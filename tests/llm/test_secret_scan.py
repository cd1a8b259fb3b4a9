import math
import random
from collections import Counter

from outage_ledger.llm.secret_scan import allow_list, entropy_spans, find_secrets, known_spans, random_runs, redact_secrets

from .rows import by_id, table


def test_known_formats():
    """The credentials here are made up for the test."""
    text = 'Password: "hunter22x" token=ab api-key=no APIKEY = abcdef AKIA' + "Q" * 16 + " AKIASHORT " + "0f" * 12 + " " + "0f" * 11
    found = [(text[a:b], kind) for a, b, kind in sorted(known_spans(text))]
    assert found == [
        ('Password: "hunter22x', "assign"), ("APIKEY = abcdef", "assign"), ("AKIA" + "Q" * 16, "access"), ("0f" * 12, "hex"),
    ]


def test_a_failing_assignment_is_still_consumed():
    assert known_spans("token: token: abcdefgh") == []


def test_incremental_entropy_equals_the_direct_one():
    rng = random.Random(3)
    for _ in range(50):
        string = "".join(rng.choices("abcdefghij0123456789"[: rng.randint(2, 20)], k=rng.randint(5, 60)))
        covered = set()
        for i in range(len(string) - 19):
            counts = Counter(string[i : i + 20]).values()
            if -sum(c / 20 * math.log2(c / 20) for c in counts) >= 3.2 - 1e-12:
                covered |= set(range(i, i + 20))
        runs = random_runs(string, 3.2)
        assert {i for a, b in runs for i in range(a, b)} == covered


def test_random_strings_are_found_and_allowed_ones_are_not():
    """The key is made up for the test."""
    allowed = allow_list([r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", r"([A-Za-z]+[-_/=+]+)*[A-Za-z]*"])
    text = "key zX9qL2vB7nM4kT8wR1pY5c and 123e4567-e89b-12d3-a456-426614174000 and internationalisation-of-documents"
    assert [text[a:b] for a, b, _ in entropy_spans(text, [], allowed)] == ["zX9qL2vB7nM4kT8wR1pY5c"]


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "a secret=abcdefg é b", "en", "web", 20), (2, None, None, None, None), (3, "", "en", "web", 0), (3, "", "en", "web", 0)]
    docs = table(spark, rows)
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    assert [r[:2] for r in by_id(clean)] == [(1, "a [secret] é b"), (2, None), (3, ""), (3, "")]
    assert [len(r[1]) for r in by_id(find_secrets(docs))] == [1, 0, 0, 0]
    assert find_secrets(table(spark, [])).collect() == []
