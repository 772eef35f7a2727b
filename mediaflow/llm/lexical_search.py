"""Exact ranked text search, with a sketch of each document that rules most of them out.

A document's sketch has one number for each of ``COORDINATES`` term hashes: the highest impact of its
terms with that hash.  The weighted sum of a query's coordinates is therefore never below the
document's score.  Documents are scored in descending order of this bound until it falls below the k-th best score.
"""

from __future__ import annotations

import heapq
import io
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.llm.storage import new_folder, open_file, open_new, written
from mediaflow.llm.words import keyed_text, plain_words
from mediaflow.shipping import ship_package

COORDINATES = 4096
BLOCK_DOCUMENTS = 1024
BLOCK_BYTES = 4 << 20
BLOCK_QUERIES = 4096
TERMS_AT_ONCE = 300_000


def term_statistics(texts: DataFrame) -> DataFrame:
    """Per term the number of texts that hold it (``documents``), and in a row with a null term the number of texts
    with a term; ``terms`` counts terms with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders: Counter = Counter()
        filled = total = 0
        for batch in batches:
            for text in batch["text"]:
                words = plain_words(text.as_py())
                filled, total = filled + bool(words), total + len(words)
                holders.update(set(words))
                if len(holders) > TERMS_AT_ONCE:
                    yield rows(holders)
                    holders.clear()
        yield rows(holders)
        yield pa.RecordBatch.from_pydict({"term": pa.array([None], pa.binary()), "documents": [filled], "terms": [total]})

    def rows(holders: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"term": pa.array(list(holders), pa.binary()), "documents": pa.array(list(holders.values()), pa.int64()),
                                           "terms": pa.nulls(len(holders), pa.int64())})

    counts = texts.select("text").mapInArrow(count, "term binary, documents long, terms long")
    return counts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms"))


def split_terms(queries: DataFrame) -> DataFrame:
    """One row per query and different term, with how often it occurs."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, Counter(plain_words(t.as_py()))) for i, t in enumerate(batch["text"])]
            owner = pa.array([i for i, words in found for _ in words], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(owner), pa.array([w for _, words in found for w in words], pa.binary()),
                 pa.array([n for _, words in found for n in words.values()], pa.int64())], ["id", "term", "repeats"])

    kind = queries.schema["id"].dataType.simpleString()
    return queries.mapInArrow(split, f"id {kind}, term binary, repeats long")


class Sketches:
    """A block of documents with their term counts, norms and sketches."""

    def __init__(self, ids: list[int], texts: list[list[bytes]], n_documents: int, n_terms: int):
        self.ids = ids
        self.counts = [Counter(words) for words in texts]
        self.norms = [75 + 25 * len(words) * n_documents // n_terms for words in texts]
        sizes = [len(c) for c in self.counts]
        coordinates = np.array([crc32(w) % COORDINATES for c in self.counts for w in c], np.int64)
        often = np.array([n for c in self.counts for n in c.values()], np.int64)
        self.sketch = np.zeros((COORDINATES, len(ids)))
        np.maximum.at(self.sketch, (coordinates, np.repeat(np.arange(len(ids)), sizes)), impact(often, np.repeat(self.norms, sizes)))

    def search(self, terms: list[bytes], weights: list[int], coordinates: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Update ``best``, a heap of up to ``k`` pairs of score and negative id, with this block's documents."""
        bounds = np.array(weights, float) @ self.sketch[coordinates]
        promising = np.flatnonzero(bounds >= (best[0][0] if len(best) == k else 1))
        for at in promising[np.argsort(-bounds[promising])].tolist():
            if len(best) == k and bounds[at] < best[0][0]:
                break
            held, norm = self.counts[at], self.norms[at]
            score = sum(w * impact(held[t], norm) for t, w in zip(terms, weights) if t in held)
            if score > 0:
                (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -self.ids[at]))


def impact(often, norm):
    """What a term that occurs ``often`` times adds to a document's score, before its weight."""
    return 1_000_000_000 * often // (1000 * often + 12 * norm)


@lru_cache(maxsize=4)
def read_queries(path: str) -> tuple[pa.Array, list[tuple[list[bytes], list[int], np.ndarray]]]:
    """Ids of a file's queries, and the terms, weights and coordinates of each."""
    with open_file(path) as file:
        table = pq.read_table(io.BytesIO(file.read()))
    parts = [([t["term"] for t in q], [t["weight"] for t in q]) for q in table["terms"].to_pylist()]
    return table["id"].combine_chunks(), [(t, w, np.array([crc32(x) % COORDINATES for x in t])) for t, w in parts]


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest BM25-like score for each query text.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased.  All scores are
    integers: a term weighs ``floor(1000 * ln((2N+2) / (2df+1)))`` each time the query has it.  Only scores
    above 0 are returned; ties go to the smaller id.  A null or empty text, of a document or a query, matches
    nothing and counts for nothing.  Documents without an id are left out, and those that repeat an id rank on their
    own.  Of queries that repeat an id the greatest text counts.  Other columns are ignored.

    Queries are files of blocks in the shared folder.  A task reads its documents once and keeps ``k`` results for
    each query.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_folder(spark, "query-terms")
    texts = keyed_text(docs.where(F.col(id_col).isNotNull()), id_col, text_col).withColumn("id", F.col("id").cast("long"))
    statistics = written(term_statistics(texts), "term-statistics")
    totals = statistics.where("term IS NULL").first()
    n_documents, n_terms = (totals.documents, totals.terms) if totals else (0, 0)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("documents") + 1)))
    terms = split_terms(keyed_text(queries.groupBy(query_id_col).agg(F.max(query_text_col).alias(query_text_col)), query_id_col, query_text_col))
    weighted = terms.join(statistics, "term").select("id", F.struct("term", (weight * F.col("repeats")).alias("weight")).alias("term"))

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_QUERIES):
                path = f"{folder}/{uuid.uuid4().hex}.parquet"
                with open_new(path) as out:
                    pq.write_table(pa.Table.from_batches([batch.slice(at, BLOCK_QUERIES)]), out)
                yield pa.RecordBatch.from_pydict({"path": [path]})

    # One row per file of up to 4,096 queries.
    files = [r.path for r in weighted.groupBy("id").agg(F.collect_list("term").alias("terms")).mapInArrow(save, "path string").collect()]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sketches]:
        ids, words, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"]):
                found = text.as_py()
                ids.append(i)
                words.append(plain_words(found))
                size += len(found)
                if len(ids) == BLOCK_DOCUMENTS or size >= BLOCK_BYTES:
                    yield Sketches(ids, words, n_documents, n_terms)
                    ids, words, size = [], [], 0
        if ids:
            yield Sketches(ids, words, n_documents, n_terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {path: [[] for _ in read_queries(path)[1]] for path in files}
        for block in blocks(batches):
            for path in files:
                for (words, weights, coordinates), heap in zip(read_queries(path)[1], best[path]):
                    block.search(words, weights, coordinates, heap, k)
        for path, heaps in best.items():
            owner = pa.array([i for i, heap in enumerate(heaps) for _ in heap], pa.int64())
            found = [pair for heap in heaps for pair in heap]
            yield pa.RecordBatch.from_arrays([read_queries(path)[0].take(owner), pa.array([-i for _, i in found], pa.int64()), pa.array([s for s, _ in found], pa.int64())],
                ["query_id", "id", "score"])

    kind = queries.schema[query_id_col].dataType.simpleString()
    found = texts.mapInArrow(search, f"query_id {kind}, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
