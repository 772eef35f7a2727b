import random

import numpy as np

from mediaflow.llm.repeated_passages import earliest_holders, row_width, without_repeats
from mediaflow.llm.suffix_arrays import common_prefixes, suffix_array, words_at


def shared(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(150):
        text = bytes(rng.choices(b"ab\x00", k=rng.randrange(60))) + b"\xff"
        array = np.frombuffer(text, np.uint8)
        words = words_at(array)
        order = suffix_array(words)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        found = common_prefixes(array, words, order).tolist()
        for k in range(1, len(text)):
            one, other = text[order[k]:], text[order[k - 1]:]
            assert found[k] == shared(one, other) or min(len(one), len(other)) <= 8


def brute_force(rows, length):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows if i is not None]
    for i, t in sorted(texts):
        for at in range(len(t) - length + 1):
            first.setdefault(t[at:at + length], i)
    out = []
    for i, t in texts:
        cut = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if first[t[at:at + length]] < i:
                cut[at:at + length] = b"\1" * length
        spans = sum(c and not before for c, before in zip(cut, b"\0" + cut))
        out.append((i, len(t), sum(cut), spans, bytes(c for c, gone in zip(t, cut) if not gone)))
    return sorted(out)


def test_as_every_passage_looked_up(docs):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abcé ", k=n))
    shared_parts = [text(n) for n in (45, 49, 50, 51, 80, 300)]
    rows = [(i, "".join(rng.choice([*shared_parts, text(30)]) for _ in range(rng.randrange(6)))) for i in rng.sample(range(500), 80)]
    rows += [(600, "x" * 200), (601, "x" * 120), (602, None), (603, ""), (None, shared_parts[5]), (604, shared_parts[5]), (604, shared_parts[5])]
    found = without_repeats(docs(rows)).collect()
    assert sorted((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == brute_force(rows, 50)
    assert without_repeats(docs([])).collect() == []


def test_classes_over_several_shards(monkeypatch):
    rng = random.Random(3)
    passages = [bytes(rng.choices(b"ab", k=50)) for _ in range(20)]
    width = row_width(50)
    texts = [(b"." * 26 + rng.choice(passages)).ljust(width, b"\xff") for _ in range(200)]
    rows, ids = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, width), np.array(rng.sample(range(1000), 200))
    least = {}
    for text, i in zip(texts, ids.tolist()):
        least[text] = min(i, least.get(text, i))
    monkeypatch.setattr("mediaflow.llm.repeated_passages.SHARD_BYTES", 30 * width)
    assert earliest_holders(rows, ids, 50)[:, 26].tolist() == [least[t] for t in texts]
