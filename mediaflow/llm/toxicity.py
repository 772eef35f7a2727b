"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow.llm.labelled import labelled_sample
from mediaflow.llm.storage import written
from mediaflow.llm.words import keyed_text, plain_words, small_batches
from mediaflow.shipping import ship_package

# Counts up to this say nothing about a class; their share goes to the backoff.
DISCOUNT = 2.0
# A log-likelihood ratio above this marks a word as typical of toxic text.
MARKED = 2.0


class ClassModels:
    """Bigram models of both classes over one vocabulary.

    Words are numbered from 1; 0 stands for all others.  A bigram backs off to its class's
    own continuation counts, and those to the counts that both classes share, taken
    from the whole corpus.
    """

    def __init__(self, vocabulary: dict[bytes, int], shared: np.ndarray, pairs: np.ndarray, counts: np.ndarray,
                 totals: np.ndarray, spent: np.ndarray, continuations: np.ndarray):
        self.vocabulary, self.pairs = vocabulary, pairs
        size = len(vocabulary) + 1
        base = (shared + 1) / (shared.sum() + size)
        # All by class (0 ordinary, 1 toxic), then by word or pair.
        used = np.minimum(continuations, DISCOUNT)
        seen = np.maximum(continuations.sum(axis=1, keepdims=True), 1)
        spare = np.where(continuations.any(axis=1, keepdims=True), used.sum(axis=1, keepdims=True) / seen, 1)
        self.word = (continuations - used) / seen + spare * base
        self.backoff = np.where(totals > 0, spent / np.maximum(totals, 1), 1.0)
        self.pair = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[:, pairs // size], 1)
        self.marks = np.log(self.word[1] / self.word[0])
        self.weights = np.array([-3.0, 1.0, 1.0, 0.0])

    def features(self, text: bytes) -> np.ndarray:
        """1; the text's log-likelihood ratio per word; the excess of marked words per word (log); the three highest."""
        words = plain_words(text)
        if not words:
            return np.array([1.0, 0.0, np.log(1e-3), 0.0])
        ids = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.int64, len(words))
        before = np.concatenate(([0], ids[:-1]))
        chance = self.backoff[:, before] * self.word[:, ids]
        if len(self.pairs):
            keys = before * (len(self.vocabulary) + 1) + ids
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            chance += np.where(self.pairs[at] == keys, self.pair[:, at], 0)
        marks = self.marks[ids]
        highest = np.partition(marks, -3)[-3:] if len(marks) > 3 else marks
        return np.array([1.0, np.log(chance[1] / chance[0]).mean(), np.log(np.maximum(marks - MARKED, 0).mean() + 1e-3),
                         highest.mean()])

    def calibrate(self, rows: list[tuple[np.ndarray, int]]) -> None:
        """Logistic regression from features to labels, by Newton steps; needs both labels."""
        if len({label for _, label in rows}) < 2:
            return
        x, y = np.array([f for f, _ in rows]), np.array([label for _, label in rows], float)
        w = np.zeros(4)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(4), x.T @ (y - p) - 1e-2 * w)
        self.weights = w

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = Counter()
    for batch in batches:
        for text in batch["text"]:
            seen.update(plain_words(text.as_py()))
    yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})


def pair_counts(texts: DataFrame, vocabulary: dict[bytes, int], known_pairs: np.ndarray | None = None) -> DataFrame:
    """``label``, ``pair`` (previous word times vocabulary size plus word) and ``n``, summed within some megabytes of text.

    Pairs among the sorted ``known_pairs`` are left out.
    """
    size = len(vocabulary) + 1
    context = texts.sparkSession.sparkContext
    shared, left_out = context.broadcast(vocabulary), context.broadcast(np.array([], np.int64) if known_pairs is None else known_pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in small_batches(batches, "text"):
            labels = np.array(batch["label"].to_pylist())
            texts = batch["text"].to_pylist()
            for label in np.unique(labels).tolist():
                keys = []
                for k in np.flatnonzero(labels == label).tolist():
                    words = plain_words(texts[k])
                    ids = np.fromiter(map(known.get, words, [0] * len(words)), np.int64, len(words))
                    keys.append(np.concatenate(([0], ids[:-1]))[:len(ids)] * size + ids)
                pairs, n = np.unique(np.concatenate(keys), return_counts=True)
                if len(left_out.value):
                    at = np.minimum(np.searchsorted(left_out.value, pairs), len(left_out.value) - 1)
                    pairs, n = pairs[left_out.value[at] != pairs], n[left_out.value[at] != pairs]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), label, np.int32)), pa.array(pairs), pa.array(n)],
                                                 ["label", "pair", "n"])

    return texts.select("label", "text").mapInArrow(count, "label int, pair long, n long")


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_labelled: int = 20_000) -> ClassModels:
    """Models of both classes from at most ``max_labelled`` labelled documents.

    Three quarters give the class counts, the others fit the step from likelihoods to a
    score.  The shared backoff counts (distinct words before each word) come from all of ``docs``.
    """
    ship_package(docs.sparkSession)
    texts = keyed_text(docs, id_col, text_col)
    sample = labelled_sample(labels, label_col, id_col, max_labelled)  # bounded, so it can be broadcast
    chosen = written(texts.join(F.broadcast(sample), "id"), "labelled-texts")
    learn = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) > 0

    words = chosen.where(learn).mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = {bytes(r.word): k for k, r in enumerate(words.where("n > 1").orderBy("word").select("word").collect(), 1)}
    size = len(vocabulary) + 1

    pairs = written(pair_counts(chosen.where(learn), vocabulary).groupBy("label", "pair").agg(F.sum("n").alias("n")), "pairs")
    before, word = F.floor(F.col("pair") / size).alias("word"), (F.col("pair") % size).alias("word")

    def by_word(df: DataFrame, *values: str) -> list[np.ndarray]:
        table, out = df.toArrow(), [np.zeros((2, size)) for _ in values]
        for array, value in zip(out, values):
            array[table["label"].to_numpy(), table["word"].to_numpy()] = table[value].to_numpy()
        return out

    totals, spent = by_word(pairs.groupBy("label", before).agg(
        F.sum("n").alias("n"), F.sum(F.least("n", F.lit(DISCOUNT))).alias("spent")), "n", "spent")
    continuations, = by_word(pairs.groupBy("label", word).agg(F.count("*").alias("types")), "types")

    frequent = pairs.groupBy("pair").pivot("label", [0, 1]).sum("n").where(f"coalesce(`0`, 0) + coalesce(`1`, 0) > {DISCOUNT}").na.fill(0)
    table = frequent.orderBy("pair").toArrow()
    # The frequent pairs of the labelled texts occur in the corpus, and in most of its parts: they are counted here, not shuffled.
    known = table["pair"].to_numpy()
    corpus = pair_counts(texts.withColumn("label", F.lit(0)), vocabulary, known).select("pair").distinct()
    shared, = by_word(corpus.groupBy(F.lit(0).alias("label"), word).agg(F.count("*").alias("types")), "types")
    shared[0] += np.bincount(known % size, minlength=size)

    models = ClassModels(vocabulary, shared[0], table["pair"].to_numpy(), np.array([table["0"], table["1"]], float),
                         totals, spent, continuations)
    shared_models = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            features = [shared_models.value.features(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(features, pa.list_(pa.float64()))], ["label", "features"])

    rest = chosen.where(~learn).select("label", "text").mapInArrow(measure, "label int, features array<double>").collect()
    models.calibrate([(np.array(r.features), r.label) for r in rest])
    return models


def score_toxicity(docs: DataFrame, models: ClassModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for toxic) of every row; null and empty texts score as neutral.

    Repeated rows and null ids are scored like others; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            scores = [shared.value.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], ["id", "score"])

    texts = keyed_text(docs, id_col, text_col)
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, models: ClassModels, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            yield batch.filter(pa.array([shared.value.score((t.as_py() or "").encode()) < threshold for t in batch[text_col]],
                                        pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
