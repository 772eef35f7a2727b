"""Exact top-k search by inner product, with a table of distances to pivots that rules most vectors out."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.llm.storage import new_folder, open_file, open_new, written
from mediaflow.shipping import ship_package

PIVOTS = 16
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 2_048


def scaled_integers(vector: str, factor: float) -> Column:
    """Each component times ``factor``, rounded down; null if the vector or a component is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double"))))


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors (one row each) in blocks of up to ``size``, each of one dimension."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        lengths = np.diff(batch["vector"].offsets.to_numpy())
        ids, flat = batch["id"].to_numpy(), batch["vector"].flatten().to_numpy()
        owner = np.repeat(lengths, lengths)
        for n in np.unique(lengths[lengths > 0]).tolist():
            parts = waiting.setdefault(n, [])
            parts.append((ids[lengths == n], flat[owner == n].reshape(-1, n)))
            if sum(len(i) for i, _ in parts) >= size:
                yield tuple(map(np.concatenate, zip(*waiting.pop(n))))
    for parts in waiting.values():
        yield tuple(map(np.concatenate, zip(*parts)))


class PivotTable:
    """A block of vectors with their distances to pivots.

    The distance of two vectors is at least the difference of their distances to any
    pivot, and with both norms a least distance gives a highest inner product.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        real = vectors.astype(np.float64)
        self.norms = (real ** 2).sum(axis=1)
        self.table = self.distances(real, self.norms)

    def distances(self, real: np.ndarray, norms: np.ndarray) -> np.ndarray:
        squares = norms[None, :] + (self.pivots ** 2).sum(axis=1)[:, None] - 2 * self.pivots @ real.T
        return np.sqrt(np.maximum(squares, 0))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best of the block, ties to smaller ids, without the query's own id."""
        real = query.astype(np.float64)
        norm = np.array([(real ** 2).sum()])
        least = np.abs(self.table - self.distances(real[None, :], norm)).max(axis=0)
        # The slack covers rounding in the distances.
        most = (norm + self.norms - least ** 2) / 2 + 1e-9 * (norm + self.norms) + 1
        order = np.argsort(-most)
        found, scores, at, step = self.ids[:0], self.vectors[:0, 0], 0, max(64, 4 * k)
        while at < len(order) and (len(found) < k or most[order[at]] >= scores[-1]):
            part = order[at:at + step]
            part = part[self.ids[part] != query_id]
            found = np.concatenate([found, self.ids[part]])
            scores = np.concatenate([scores, self.vectors[part] @ query])
            best = np.lexsort((found, -scores))[:k]
            found, scores, at, step = found[best], scores[best], at + step, 2 * step
        return found, scores


def top_k_products(vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 1024.0, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner product of scaled integers.

    Exact: ``factor`` times each component is rounded down, and products are 64-bit sums.  Ties
    go to the smaller id, and a query has fewer results if there are fewer vectors.
    Vectors that are null, empty or hold null or non-finite components take no part, nor do rows with
    a null id.  Of rows that repeat an id the largest vector counts.  Only vectors of
    the query's length are compared.  ``is_query`` may use the id column only.

    Queries are files of blocks in the shared folder; every task passes them over its own
    blocks of vectors and returns ``k`` rows for each query and block.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_folder(spark, "query-blocks")
    numbers = (vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col), scaled_integers(vector_col, factor).alias("vector"))
               .where("vector IS NOT NULL").groupBy(id_col).agg(F.max("vector").alias("vector")))
    numbers = written(numbers.select(F.col(id_col).cast("long").alias("id"), "vector", is_query.alias("is_query")), "integer-vectors")
    sample = numbers.orderBy(F.xxhash64("id")).limit(PIVOTS).select("vector").collect()

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, queries in blocks(batches, BLOCK_QUERIES):
            path, data = f"{folder}/{uuid.uuid4().hex}.npz", io.BytesIO()
            np.savez(data, ids=ids, queries=queries)
            with open_new(path) as out:
                out.write(data.getvalue())
            yield pa.RecordBatch.from_pydict({"path": [path]})

    # One row per 2,048 queries.
    files = [r.path for r in numbers.where("is_query").select("id", "vector").mapInArrow(save, "path string").collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own in blocks(batches, BLOCK_VECTORS):
            pivots = np.array([r.vector for r in sample if len(r.vector) == own.shape[1]], np.float64).reshape(-1, own.shape[1])
            table = PivotTable(ids, own, pivots if len(pivots) else own[:1].astype(np.float64))
            for path in files:
                with open_file(path) as file:
                    block = np.load(io.BytesIO(file.read()))
                if block["queries"].shape[1] != own.shape[1]:
                    continue
                query_ids = block["ids"]
                found = [table.search(i, q, k) for i, q in zip(query_ids.tolist(), block["queries"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(f) for f, _ in found])), pa.array(np.concatenate([f for f, _ in found])),
                     pa.array(np.concatenate([s for _, s in found]))], ["query_id", "id", "score"])

    found = numbers.select("id", "vector").mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
