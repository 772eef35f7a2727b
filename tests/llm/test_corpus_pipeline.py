"""All stages one after the other, over a small table with odd rows."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(7)
    words = ["river", "stone", "garden", "winter", "letter", "music", "market", "bridge", "silver", "story", "morning", "window"]
    prose = lambda n: ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(n)) + "."
    junk = lambda: "".join(rng.choices("#$%&*@!~^|", k=300))
    toxic = lambda: prose(4) + " awfulword nastyword awfulword."  # words made up for the test
    passage = " ".join(f"question{i}" for i in range(14))
    clean = [(i, prose(12)) for i in range(60)]
    rows = clean + [(100 + i, junk()) for i in range(40)] + [(200 + i, toxic()) for i in range(40)]
    rows += [(300, clean[0][1]), (301, clean[1][1]), (302, f"{prose(12)} {passage}"), (303, None), (304, ""), (305, "One.")]
    table = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    table([(1, passage), (2, None)], "item_id long, text string", "benchmark")
    table([(i, int(not 100 <= i < 200), int(200 <= i < 300)) for i, _ in rows if i < 300], "doc_id long, quality int, toxic int", "labels")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        found.write.parquet(f"{tmp_path}/{name}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "packing" or docs.columns == columns
    assert not [i for i in kept["quality classifier"] if 100 <= i < 200]
    assert not [i for i in kept["toxicity"] if 200 <= i < 300]
    survivors = set(kept["benchmark decontamination"])
    assert set(range(2, 60)) <= survivors and len(survivors & {0, 300}) == len(survivors & {1, 301}) == 1
    assert passage not in kept["benchmark decontamination"][302].text
    assert set(kept["packing"]) <= survivors and set(range(2, 60)) <= set(kept["packing"])
