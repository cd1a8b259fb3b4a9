import hashlib
import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from outage_ledger.llm.arrays import slices
from outage_ledger.llm.bpe import ChunkEncoder, default_tokenizer, encode_documents, encoding_digests

from .rows import by_id, invented, table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_equals_the_tokenizer(spark, name):
    """The byte-level tokenizer keeps white space, so its chunk joins don't agree and are encoded again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = invented(30) + [(901, "Don't  <|endoftext|> a\x85b \x85 c ", "en", "web", 1), (902, "don't \x85", "en", "web", 1)]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    docs = table(spark, rows)
    decoded = {i: tokenizer.decode(x, skip_special_tokens=False) for i, x in ids.items()}
    assert by_id(encode_documents(docs, path)) == sorted((r[0], len(ids[r[0]]), ids[r[0]], decoded[r[0]]) for r in rows)
    assert by_id(encoding_digests(docs, path)) == sorted(
        (r[0], len(ids[r[0]]), sha(" ".join(map(str, ids[r[0]]))), sha(decoded[r[0]])) for r in rows
    )


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encode_documents(table(spark, []), path).collect() == []


def test_frequent_words_stay_known():
    """New words push out those that are not met again, but not one that every text has."""
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = ChunkEncoder(f.read(), most_words=20, most_chunks=0)
    encoded, whole = [], encoder.whole
    encoder.whole = lambda texts: encoded.extend(texts) or whole(texts)
    for i in range(12):
        text = " ".join(["always", *(f"word{i}x{k}" for k in range(10))])
        [found] = encoder.encode(next(slices(pa.array([text]))))
        assert (found.ids, found.decoded) == whole([text])[0]
        assert len(encoder.word_ids) + len(encoder.earlier_ids) < 80
    assert encoded.count("always") < 4
