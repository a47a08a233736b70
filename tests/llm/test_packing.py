from itertools import combinations

import numpy as np
import pytest

from epistle.llm.packing import best_bounds, pack


@pytest.mark.parametrize("seed", range(8))
def test_bounds_are_the_best_of_all(seed):
    pick = np.random.default_rng(seed)
    lengths = np.unique(pick.integers(1, 60, 9))
    n = pick.integers(1, 9, len(lengths))
    size = lambda bounds: sum(k * min(b for b in bounds if b >= x) for x, k in zip(lengths, n))
    for buckets in (1, 2, 3, 20):
        top = lengths[-1]
        every = [(*c, top) for k in range(min(buckets, len(lengths))) for c in combinations(lengths[:-1], k)]
        assert size(best_bounds(lengths, n, buckets)) == min(map(size, every))


def test_batches_keep_every_row_within_the_budget(spark):
    rows = [(i, 10 if i % 3 else 1 + i % 90) for i in range(900)] + [(5, 10), (1000, 5000)]
    found = pack(spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint"), buckets=4, batch_tokens=400).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == sorted(rows)
    batches = {}
    for r in found:
        assert r.n_tokens <= r.padded_length
        batches.setdefault((r.bucket, r.batch), []).append(r)
    assert len({r.padded_length for r in found}) == 4
    for rows_of in batches.values():
        assert sorted(r.slot for r in rows_of) == list(range(len(rows_of)))
        assert len(rows_of) == 1 or len(rows_of) * rows_of[0].padded_length <= 400


def test_long_texts_are_bounded_by_their_exact_lengths(spark):
    rows = [(i, (1001, 1003, 1006)[i % 3]) for i in range(60)]
    found = pack(spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint"), buckets=3).collect()
    assert len(found) == 60 and all(r.padded_length == r.n_tokens for r in found)
