import zlib
from hashlib import sha256

from outage_ledger.llm import merkle_manifest
from outage_ledger.llm.merkle_manifest import tampering_report

from .rows import invented, table


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = ["-" if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*(v if raw is None else f"{len(v.encode())}:{v}" for v, raw in zip(values, (doc_id, source, lang, n_chars, text))))


def tree(leaves):
    """The root, and for each leaf the siblings to its left and right on each level."""
    nodes, paths = [(x, [i]) for i, x in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 3):
            run = nodes[k : k + 3]
            for j, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(([x for x, _ in run[:j]], [x for x, _ in run[j + 1 :]]))
            above.append((h(*(x for x, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], paths


def expected(rows):
    by_source = {}
    for r in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0])):
        by_source.setdefault(r[3], []).append(r)
    trees = {source: tree([leaf(*r[:5]) for r in docs]) for source, docs in by_source.items()}
    root, tops = tree([t[0] for t in trees.values()])
    for (source, docs), top in zip(by_source.items(), tops):
        for r, path in zip(docs, trees[source][1]):
            text = r[1].replace("\n", "") if r[1] and zlib.crc32(str(r[0]).encode()) % 2 == 0 else r[1]
            node = leaf(r[0], text, *r[2:5])
            for left, right in path + top:
                node = h(*left, node, *right)
            siblings = [x for left, right in path + top for x in left + right]
            yield r[0], leaf(*r[:5]), trees[source][0], root, h(*siblings), node, node == root


def report(spark, path, rows):
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    result = tampering_report(spark, str(path))
    assert [t for _, t in result.dtypes] == ["bigint"] + ["string"] * 5 + ["boolean"]
    return sorted(tuple(r) for r in result.collect())


def test_equals_trees_built_in_memory(spark, tmp_path, monkeypatch):
    sizes = [None] * 4 + ["one"] + ["", "é"] * 2 + ["big"] * 100 + ["nine"] * 9 + ["ten"] * 10
    texts = [r[1] for r in invented(120)]
    rows = [(7 * i % 1000, texts[i % len(texts)], "en" if i % 3 else None, s, i if i % 5 else None) for i, s in enumerate(sizes)]
    assert report(spark, tmp_path / "small", rows) == sorted(expected(rows))
    monkeypatch.setattr(merkle_manifest, "MOST_BROADCAST_BYTES", 0)
    assert report(spark, tmp_path / "shuffled", rows) == sorted(expected(rows))


def test_odd_tables(spark, tmp_path):
    assert report(spark, tmp_path / "none", []) == []
    one = [(5, "a\nb", None, None, 3)]
    assert report(spark, tmp_path / "one", one) == list(expected(one))
    twice = one * 4
    assert report(spark, tmp_path / "twice", twice) == sorted(expected(twice))
