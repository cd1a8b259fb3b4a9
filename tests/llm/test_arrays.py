import numpy as np
import pyarrow as pa

from outage_ledger.llm.arrays import slices, word_hashes, words
from outage_ledger.llm.quality_classifier import character_features


def test_patterned_long_words_have_different_hashes():
    """Words that follow the parity of their positions' bits are alike in sums of powers."""
    parity = [i.bit_count() & 1 for i in range(2048)]
    texts = ["".join("ab"[b ^ flip] for b in parity) for flip in (0, 1)]
    part = next(slices(pa.array(texts + [texts[0].upper()])))
    hashes = word_hashes(part, words(part), fold_case=True)
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2]


def test_features_end_with_their_text():
    texts = ["abcd", "", "x", "yz", "abcd"]
    together = character_features(next(slices(pa.array(texts))))
    assert together.tolist() == np.concatenate([character_features(next(slices(pa.array([t])))) for t in texts]).tolist()


def _own_memory() -> int:
    """Megabytes that this process holds."""
    with open("/proc/self/status") as status:
        return next(int(line.split()[1]) for line in status if line.startswith("RssAnon")) // 1024


def test_memory_freed_by_earlier_work_goes_back_to_the_system():
    held = [np.frombuffer(pa.allocate_buffer(100_000), np.uint8) for _ in range(3000)]
    for buffer in held:
        buffer[:] = 1
    kept = held[::100]  # so that no allocator is empty
    del held, buffer
    before = _own_memory()
    next(slices(pa.array(["a text"])))
    assert len(kept) == 30 and before - _own_memory() > 100
