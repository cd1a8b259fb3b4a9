"""Small tables of documents, invented for the tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(n: int = 60, seed: int = 1) -> list[tuple]:
    """Documents of random words, with copies, edited copies, shared passages, repeated rows and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(400)]
    words = lambda k: rng.choices(vocabulary, k=k)
    passage = " ".join(words(40))
    texts = []
    for i in range(n):
        kind = i % 6
        if kind == 1 and texts:
            texts.append(rng.choice(texts))
        elif kind == 2 and texts:
            edited = rng.choice(texts).split(" ")
            edited[rng.randrange(len(edited))] = "edited"
            texts.append(" ".join(edited))
        elif kind == 3:
            texts.append(" ".join(words(15)) + "\n" + passage + " " + " ".join(words(9)))
        else:
            texts.append(" ".join(words(rng.randint(1, 120))))
    texts += ["", None, " \n\t ", "one", passage + " " + passage, "a b c " * 30, "\x00odd\x1fword é€😀 ", " ".join(words(9000))]
    rows = [(i, t, "en" if i % 2 else None, "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + rows[-3:-1]


def table(spark, rows=None):
    """A table with the columns of documents and one that clashes with names operators use inside."""
    rows = invented() if rows is None else rows
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, label string")
    return frame.repartition(3)


def by_id(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: (r[0] is not None, r))
