from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mediaflow.llm.packing import best_boundaries, pack_by_length


def padded(lengths, counts, upper):
    return sum(int(c) * next(u for u in upper if u >= n) for n, c in zip(lengths, counts))


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9), st.integers(1, 5))
@settings(max_examples=300, deadline=None)
def test_boundaries_are_the_best(histogram, buckets):
    lengths, counts = np.array(sorted(histogram.items())).T
    upper = best_boundaries(lengths, counts, buckets)
    every = [[*c, lengths[-1]] for k in range(buckets) for c in combinations(lengths[:-1], k)]
    assert len(upper) <= buckets
    assert padded(lengths, counts, upper) == min(padded(lengths, counts, u) for u in every)


def test_batches_hold_every_token_once(spark):
    rows = [(i, n) for i, n in enumerate([1, 5, 5, 5, 9, 10, 25, 0, 3] * 30)] + [(None, 4), (None, 4), (0, 1)]
    lengths = spark.createDataFrame(rows, "id long, n_tokens long")
    found = pack_by_length(lengths, token_budget=40, max_length=10, buckets=3, rows_per_group=7).collect()
    assert sum(r.n_tokens for r in found) == sum(n for _, n in rows)
    assert {(r.piece, r.start, r.n_tokens) for r in found if r.id == 6} == {(0, 0, 10), (1, 10, 10), (2, 20, 5)}
    batches = {}
    for r in found:
        assert r.n_tokens <= r.bucket_length
        batches.setdefault((r.bucket_length, r.batch), []).append(r.slot)
    for (length, batch), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        last = max(b for u, b in batches if u == length)
        assert len(slots) == 40 // length or batch == last and len(slots) < 40 // length


def test_nothing_to_pack(spark):
    found = pack_by_length(spark.createDataFrame([(1, 0)], "id long, n_tokens long"))
    assert found.collect() == [] and "bucket_length" in found.columns
