"""Bounds on shared shingles from the sizes of ranges, and on the memory of a task."""

import tracemalloc

import numpy as np
import pyarrow as pa

from twinledger.llm.language import _counted
from twinledger.llm.ngram_join import _fine_ranges, _most_shared, _overlap_needed


def test_long_documents_fit_only_if_they_can_link():
    drawn = np.random.default_rng(1)
    sets = [np.unique(drawn.integers(0, 1 << 64, n, dtype=np.uint64)) for n in (600, 5000, 5100, 9000)]
    sets.append(np.sort(np.concatenate((sets[1][:4800], sets[2][:150]))))
    ranges = [np.frombuffer(_fine_ranges(x), np.uint16) for x in sets]
    a, b = np.triu_indices(len(sets), 1)
    shared = np.array([len(np.intersect1d(sets[i], sets[j])) for i, j in zip(a, b)])
    sizes = np.array([len(x) for x in sets])
    most, need = _most_shared(ranges, a, b), _overlap_needed(sizes[a], sizes[b])
    assert (most >= shared).all()
    assert ((most >= need) == (shared >= need)).all()


def _peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_tasks_hold_little_at_a_time():
    drawn = np.random.default_rng(2)
    # made-up words, 4 MB of them in 400 texts
    words = np.array(["".join(x) for x in drawn.choice(list("abcdefgh"), (3000, 7))])
    texts = [" ".join(words[drawn.integers(0, 3000, 1250)]) for _ in range(400)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["en"] * len(texts))], ["text", "lang"])
    found = []
    assert _peak_mb(lambda: found.extend(sum(x["n"].to_pylist()) for x in _counted(iter([batch])))) < 80
    # every word of 7 letters has 7, 6, 5 and 4 n-grams besides itself
    assert sum(found) == 400 * 1250 * (1 + 7 + 6 + 5 + 4)

    ranges = [np.full(64, i, np.uint16) for i in range(1000)]
    a, b = drawn.integers(0, 1000, (2, 1 << 19))
    assert _peak_mb(lambda: found.append(_most_shared(ranges, a, b))) < 120
    assert (found[-1] == 64 * np.minimum(a, b)).all()
