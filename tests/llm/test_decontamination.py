import random
import re

from mediaflow.llm.decontamination import benchmark_hits, decontaminated


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        for at in range(max(1, len(own) - window + 1) if own and item_id is not None else 0):
            run = own[at:at + window]
            for i in range(len(words) - len(run) + 1):
                if words[i:i + len(run)] == run:
                    hit |= set(range(i, i + len(run)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_as_every_window_searched_alone(spark, docs):
    rng = random.Random(4)
    sentence = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, sentence(rng.randrange(12))) for i in range(12)] + [(40, None), (None, "a b c a b"), (41, "É-x"), (42, "a b a b a b a b")]
    rows = [(i, sentence(rng.randrange(60))) for i in range(60)] + [(60, None), (61, ""), (None, "A, b. A b"), (62, "é É x"), (62, "É\nx")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (3_000_000, 40):
        found = benchmark_hits(docs(rows), benchmark, window=6, max_bytes=limit).collect()
        assert sorted(map(tuple, found), key=repr) == sorted([(i, *brute_force(t, items, 6)) for i, t in rows], key=repr)
    assert {r.n_hit for r in benchmark_hits(docs(rows), benchmark.limit(0)).collect()} == {0}


def test_passages_are_cut_and_covered_documents_go(spark, docs):
    item = "The quick brown fox jumps over the lazy dog near the river bank"
    rest = "something else that people wrote about other things on a sunny day"
    rows = [(1, f"{rest}. {item.upper()}! {rest}"), (2, item), (3, rest), (4, None), (None, "the quick brown")]
    found = decontaminated(docs(rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"{rest}. ! {rest}", 3: rest, 4: None, None: "the quick brown"}
    assert found.columns == docs([]).columns
