"""Held-out accuracy of the trained scorers on made-up text, and odd rows."""

import random

import numpy as np

from mediaflow.llm.quality import BoostedTrees, of_quality, score_quality, train_quality
from mediaflow.llm.toxicity import pair_counts, score_toxicity, train_toxicity, without_toxic

ODD = [(-1, None), (-2, ""), (None, "some words"), (-3, "long " * 100_000), (-3, "long " * 100_000), (-4, "%%% 😀 \n\n")]


def rows(spark, docs, make, n=600):
    rng = random.Random(5)
    made = [(i, make(i % 3 == 0, rng), int(i % 3 == 0)) for i in range(n)]
    frame = docs([(i, t) for i, t, _ in made] + ODD)
    labels = spark.createDataFrame([(i, y, y) for i, _, y in made if i % 2] + [(None, 1, 1), (1, None, None)],
                                   "doc_id long, quality int, toxic int")
    return frame, labels, {i: y for i, _, y in made if not i % 2}


def check(found, truth, threshold=0.5):
    scores = {r.id: r.score for r in found.collect()}
    assert len(scores) == 606 - 1 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= threshold) == bool(y) for i, y in truth.items()]) > 0.97
    return scores


def test_toxicity(spark, docs):
    common = [f"word{k}" for k in range(300)]
    bad = ["grumblefink", "snortwaddle", "blatherskite"]  # invented insults

    def make(toxic, rng):
        words = rng.choices(common, k=rng.randrange(40, 120))
        return " ".join([*words, *rng.choices(bad, k=4)] if toxic else words)

    frame, labels, truth = rows(spark, docs, make)
    models = train_toxicity(frame, labels)
    scores = check(score_toxicity(frame, models), truth)
    stay = {r.doc_id for r in without_toxic(frame, models).collect()}
    assert stay == {i for i, s in scores.items() if s < 0.7}
    assert train_toxicity(frame, labels.limit(0)).score(b"word1") < 0.7


def test_quality(spark, docs):
    def make(good, rng):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(30, 200))]
        return (" " if good else "### ").join(words)

    frame, labels, truth = rows(spark, docs, make)
    model = train_quality(frame, labels)
    scores = check(score_quality(frame, model), truth)
    assert {r.doc_id for r in of_quality(frame, model).collect()} == {i for i, s in scores.items() if s >= 0.5}
    assert train_quality(frame, labels.limit(0)).score([b"word"])[0] == 0.5


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4_000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = BoostedTrees().fit(x[:2_000], y[:2_000])
    assert ((model.predict(x[2_000:]) > 0.5) == y[2_000:]).mean() > 0.97


def test_known_pairs_are_not_counted_again(spark):
    texts = spark.createDataFrame([(0, b"a b a b")], "label int, text binary")  # numbered 1 2 1 2, after a 0; pairs are 3 * before + word
    assert {(r.pair, r.n) for r in pair_counts(texts, {b"a": 1, b"b": 2}).collect()} == {(1, 1), (5, 2), (7, 1)}
    assert {(r.pair, r.n) for r in pair_counts(texts, {b"a": 1, b"b": 2}, np.array([5, 8])).collect()} == {(1, 1), (7, 1)}
