import random

import pytest

from mediaflow.llm.components import connected_components
from mediaflow.llm.near_duplicates import near_duplicates, without_near_duplicates


def brute_force(rows, size, percent):
    """(id, set size, component) of every row, from all pairs."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    component = {i: i for i, _ in rows}
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((component[rows[a][0]], component[rows[b][0]]))
                component = {k: low if v == high else v for k, v in component.items()}
    return sorted((i, len(s), component[i]) for (i, _), s in zip(rows, sets))


def edited(words, rng, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size, percent, chunk", [(3, 85, 2_000_000), (5, 80, 5_000)])
def test_as_all_pairs(spark, docs, size, percent, chunk):
    rng = random.Random(size)
    base = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (4, 30, 150, 151)]
    texts = [edited(b, rng, rng.randrange(8)) for b in base for _ in range(60)]
    texts += ["one", "ONE", "one two", None, "", "  ", "É", "é", *["same old text again and again"] * 40]
    texts += [" ".join(base[2]) + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(60)) for _ in range(30)]
    rng.shuffle(texts)
    rows = [(7 * i, t) for i, t in enumerate(texts)]
    found = near_duplicates(docs(rows), size, percent / 100, group_shingles=chunk).collect()
    assert sorted((r.id, r.n_shingles, r.component) for r in found) == brute_force(rows, size, percent)
    assert all(r.kept == (r.id == r.component) for r in found)


def test_one_of_each_group_stays(spark, docs):
    rows = [(3, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (9, "g h"), (None, "a b"), (4, None), (5, None)]
    stay = without_near_duplicates(docs(rows))
    assert sorted(((r.doc_id or 0, r.text, r.id) for r in stay.collect()), key=repr) == sorted(
        [(2, "a b c d e f", "x"), (9, "g h", "x"), (0, "a b", "x"), (4, None, "x"), (5, None, "x")], key=repr)
    assert without_near_duplicates(docs([])).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}
