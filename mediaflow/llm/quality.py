"""Quality scores from document statistics by histogram gradient-boosted trees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow.llm.labelled import labelled_sample
from mediaflow.llm.words import keyed_text, small_batches
from mediaflow.shipping import ship_package

CODES = np.arange(256)
LOWER, UPPER = (CODES >= 97) & (CODES <= 122), (CODES >= 65) & (CODES <= 90)
DIGIT, SPACE, OTHER = (CODES >= 48) & (CODES <= 57), CODES <= 32, CODES > 127
SENTENCE = np.isin(CODES, [ord(c) for c in ".,;:'\"()-?"])
SYMBOL = ~(LOWER | UPPER | DIGIT | SPACE | OTHER | SENTENCE)


def statistics(text: bytes) -> list[float]:
    """Numbers that describe how a text is made, not what it says."""
    words = text.split()
    if not words:
        return [0.0] * 18
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, n_words = len(text), len(words)
    shares = [float(counts[group].sum()) / n for group in (LOWER, UPPER, DIGIT, SPACE, OTHER, SENTENCE, SYMBOL)]
    frequency = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    lines = text.split(b"\n")
    return [*shares, float(counts[SYMBOL].max()) / n, float(np.log1p(n_words)), float(lengths.mean()), float(lengths.std()),
            float((lengths <= 3).mean()), len(frequency) / n_words, max(frequency.values()) / n_words,
            sum(map(bytes.__eq__, words, words[1:])) / n_words, n_words / len(lines), len(set(lines)) / len(lines),
            max(map(len, lines)) / n]


class BoostedTrees:
    """Binary classifier: complete trees of one depth, stored as flat arrays.

    Node i of a tree has children 2i + 1 and 2i + 2, so all rows walk all trees
    together, one array step per level.
    """

    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: int = 20):
        self.trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        rows, columns = x.shape
        inner = (1 << self.depth) - 1
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.bins + 1)[1:-1])) for f in range(columns)]
        binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
        cells = binned + self.bins * np.arange(columns)
        rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(rate / (1 - rate)))
        self.feature = np.zeros((self.trees, inner), np.int64)
        self.limit = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        margin = np.full(rows, self.start)
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(rows, np.int64)
            for level in range(self.depth):
                width, first = 1 << level, (1 << level) - 1
                slots = ((node - first)[:, None] * (columns * self.bins) + cells).ravel()
                shape = (width, columns, self.bins)
                g, h, n = (np.bincount(slots, np.repeat(w, columns), width * columns * self.bins).reshape(shape).cumsum(axis=2)
                           for w in (slope, curve, np.ones(rows)))
                gain = g ** 2 / (h + 1) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + 1) - g[..., -1:] ** 2 / (h[..., -1:] + 1)
                gain[(n < self.least) | (n[..., -1:] - n < self.least)] = 0
                best = gain.reshape(width, -1).argmax(axis=1)
                for k, cell in enumerate(best.tolist()):
                    f, b = divmod(cell, self.bins)
                    if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                        self.feature[t, first + k], self.limit[t, first + k] = f, edges[f][b]
                node = 2 * node + 1 + (x[np.arange(rows), self.feature[t, node]] > self.limit[t, node])
            leaf = node - inner
            g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
            self.leaf[t] = self.rate * g / (h + 1)
            margin += self.leaf[t, leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1, for rows of statistics."""
        tree, row = np.arange(self.trees)[None, :], np.arange(len(x))[:, None]
        node = np.zeros((len(x), self.trees), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        margin = self.start + self.leaf[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-margin))

    def score(self, texts: list[bytes]) -> np.ndarray:
        out = [self.predict(np.array([statistics(t) for t in texts[at:at + 2_000]])) for at in range(0, len(texts), 2_000)]
        return np.concatenate(out) if out else np.zeros(0)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = 50_000) -> BoostedTrees:
    """Trees from at most ``max_labelled`` labelled documents; without any, every score is a half."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(labels, label_col, id_col, max_labelled)  # bounded, so it can be broadcast

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array([statistics(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))],
                ["label", "statistics"])

    measured = (keyed_text(docs, id_col, text_col).join(F.broadcast(sample), "id").select("label", "text")
                .mapInArrow(measure, "label int, statistics array<double>").toArrow())
    if not measured.num_rows:
        return BoostedTrees(trees=1).fit(np.zeros((2, len(statistics(b"")))), np.array([0.0, 1.0]))
    return BoostedTrees().fit(np.array(measured["statistics"].to_pylist(), float), np.array(measured["label"].to_pylist(), float))


def score_quality(docs: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for good) of every row; null and empty texts have all statistics 0.

    Repeated rows and null ids are scored like others; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.score(batch["text"].to_pylist()))], ["id", "score"])

    texts = keyed_text(docs, id_col, text_col)
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def of_quality(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose text scores ``threshold`` or more, with all their columns."""
    ship_package(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            scores = model.score([(t or "").encode() for t in batch[text_col].to_pylist()])
            yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(keep, docs.schema)
