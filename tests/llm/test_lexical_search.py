import math
import random
from collections import Counter

from mediaflow.llm.lexical_search import ranked_search
from mediaflow.llm.words import plain_words


def brute_force(rows, queries, k):
    counts = [(i, Counter(plain_words((t or "").encode()))) for i, t in rows if i is not None]
    sizes = [c.total() for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holders = Counter(w for _, c in counts for w in c)
    for query_id, text in queries:
        scores = []
        for (i, c), size in zip(counts, sizes):
            norm = 75 + 25 * size * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * norm))
                        for w in plain_words((text or "").encode()) if w in c)
            scores += [(-score, i)] if score else []
        yield from ((query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def test_as_every_document_scored(spark, docs):
    rng = random.Random(5)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = [(i, sentence(rng.randrange(1, 80))) for i in range(300)] + [(300 + i, "Same, same é text") for i in range(12)]
    rows += [(400, None), (401, ""), (402, "!?"), (None, sentence(20)), (403, sentence(5000))]
    queries = [(f"q{i}", sentence(rng.randrange(1, 30))) for i in range(25)] + [("same", "SAME É"), ("null", None), ("none", "unheard of")]
    found = ranked_search(docs(rows), spark.createDataFrame(queries + queries[:2], "item_id string, text string"), k=7).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, queries, 7))
    assert ranked_search(docs([]), spark.createDataFrame(queries, "item_id string, text string")).collect() == []
    assert ranked_search(docs(rows), spark.createDataFrame([], "item_id string, text string")).collect() == []
