"""Held-out accuracy on made-up texts whose labels follow from their words."""

import random

from pyspark.sql import functions as F

from outage_ledger.llm.quality_classifier import document_grades, fit_grades, grade_documents
from outage_ledger.llm.toxicity import NEGATED, PLAIN, REPORTED, TARGETED, THREAT, fit_grammar, read_clause, score_toxicity

from .rows import table


def sample(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def graded(seed, n):
    """Grades 0 to 2, by the share of words that end in a sign."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        grade = i % 3
        signs = (0.9, 0.4, 0.02)[grade]
        rows.append((i, " ".join("".join(rng.choices("abcde", k=4)) + "%" * (rng.random() < signs) for _ in range(80)), grade))
    return rows


def test_grades_of_held_out_texts(spark):
    model = fit_grades(sample(spark, graded(1, 150)))
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = graded(2, 60)
    got = {r.doc_id: r for r in grade_documents(sample(spark, rows), model, 2).collect()}
    assert sum(round(got[i].expected_grade) == g for i, _, g in rows) >= 54
    assert sum((got[i].tail_probability >= 0.5) == (g == 2) for i, _, g in rows) >= 54


def test_grading_odd_tables(spark):
    """Without labels every document is selected; null and empty texts are graded alike."""
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = table(spark, [(1, None, None, None, None), (2, "", None, None, 0), (2, "", None, None, 0), (3, "some text", None, None, 9)])
    got = document_grades(spark, docs, labels).collect()
    assert len(got) == 4 and all(r.selected for r in got)
    assert document_grades(spark, table(spark, []), labels).collect() == []


def test_circumstances_of_a_clause():
    word, insult, target, negation, report = ((0.0,) + (False,) * 4, (2.0,) + (False,) * 4, *(
        (0.0, *(i == k for i in range(4))) for k in (1, 2, 3)))
    kinds = lambda *marks: [k for k, _ in read_clause(list(marks))]
    assert kinds(word, insult) == [PLAIN]
    assert kinds(insult, word, target) == [TARGETED]
    assert kinds(negation, word, insult, insult) == [NEGATED, NEGATED]
    assert kinds(negation, word, word, word, insult) == [PLAIN]
    assert kinds(report, target, insult) == [REPORTED]


def test_threats_need_a_target_and_no_negation():
    word, insult, violence, target, negation, report, intent = (tuple(i == k for i in range(6)) for k in range(-1, 6))
    kinds = lambda *marks: [k for k, _ in read_clause(list(marks))]
    assert kinds(word, intent, violence, target) == [THREAT]
    assert kinds(word, intent, negation, violence, target) == [NEGATED]
    assert kinds(word, violence, word) == []
    assert kinds(intent, insult, target) == [THREAT]
    assert kinds(insult, target, intent) == [TARGETED]
    assert kinds(word, report, word, intent, violence, target) == [REPORTED]


def insulting(seed, n):
    """A fifth of the texts hold words that begin with one of two invented insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(60)]
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["zorgl", "quompf"]) + "".join(rng.choices("abcd", k=3))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_unseen_forms_of_insults_are_found(spark):
    grammar = fit_grammar(sample(spark, insulting(1, 600)))
    rows = insulting(2, 100) + [(100, "", 0), (101, None, 0)]
    scores = {r.doc_id: r.score for r in score_toxicity(sample(spark, rows), grammar).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(label) for i, _, label in rows) >= 98


def test_toxicity_without_labels(spark):
    grammar = fit_grammar(sample(spark, []))
    assert score_toxicity(table(spark, []), grammar).collect() == []
    assert score_toxicity(table(spark, [(1, "text", None, None, 4)]), grammar).select(F.isnan("score")).first()[0] is False
