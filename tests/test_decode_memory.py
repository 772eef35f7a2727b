"""Decoding needs the same memory for few and for many payloads."""

import tracemalloc

import pyarrow as pa

from mediaflow.sources.decode import _decode_batches


def _peak(n: int) -> int:
    """The most Python memory taken while ``n`` made-up payloads of some 2 KB in one Arrow batch are decoded."""
    texts = pa.array([f"<http://s/{i}> <http://p> '{i:02000d}' ." for i in range(n)])
    batch = pa.RecordBatch.from_pydict({
        "msg_id": pa.array([str(i) for i in range(n)]), "topic": pa.array(["newsfeed"] * n), "received_at": pa.nulls(n, pa.timestamp("us")),
        "reason": pa.nulls(n, pa.string()), "payload": texts})
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in _decode_batches(iter([batch]))) == 2 * n
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_does_not_grow_with_the_payloads_of_a_batch():
    assert _peak(8_000) < 1.5 * _peak(2_000)
