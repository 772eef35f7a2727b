"""Packing documents of similar length into batches with a token budget and little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.llm.storage import written
from mediaflow.llm.tokens import shared_tokenizer
from mediaflow.llm.words import keyed_text
from mediaflow.shipping import ship_package


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the padding of all sequences.

    Dynamic programming over the histogram: the best split of the first j lengths
    into b buckets extends one into b - 1.  The best split point never moves left
    as j grows, so each layer is filled by halving (n log n steps, not n squared).
    """
    n = len(lengths)
    upto = np.concatenate(([0], np.cumsum(counts, dtype=np.float64)))
    # Padded size of a bucket over lengths i..j-1 is its number of sequences times its longest length.
    best = np.concatenate(([0.0], upto[1:] * lengths))
    cuts = []
    for _ in range(min(buckets, n) - 1):
        layer, cut = best.copy(), np.zeros(n + 1, np.int64)
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            j = (low + high) // 2
            i = np.arange(first, min(last, j - 1) + 1)
            size = best[i] + (upto[j] - upto[i]) * lengths[j - 1]
            k = int(size.argmin())
            layer[j], cut[j] = size[k], i[k]
            todo += [(low, j - 1, first, int(i[k])), (j + 1, high, int(i[k]), last)]
        cuts.append(cut)
        best = layer
    j, upper = n, []
    for cut in [*reversed(cuts), None]:
        if j:
            upper.append(int(lengths[j - 1]))
            j = int(cut[j]) if cut is not None else 0
    return sorted(upper)


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of every row; a null text has none."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        for batch in batches:
            counts = [len(tokenizer.encode(text.as_py())) // 4 for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64())], ["id", "n_tokens"])

    keyed = keyed_text(docs, id_col, text_col)
    return keyed.mapInArrow(count, f"id {keyed.schema['id'].dataType.simpleString()}, n_tokens long")


def pack_by_length(lengths: DataFrame, token_budget: int = 65_536, max_length: int = 8_192, buckets: int = 16,
                   rows_per_group: int = 100_000) -> DataFrame:
    """Batches for rows of ``id`` and ``n_tokens``: each batch pads its sequences to its bucket's length.

    A document longer than ``max_length`` is cut into pieces of that length and a
    rest, so the histogram that goes to the driver has at most ``max_length`` rows.
    Batches of a bucket hold ``token_budget // bucket_length`` sequences (one at
    least); only the last of a bucket may hold fewer.  Documents without tokens are
    left out, for they have nothing to train on; rows with null ids and repeated
    rows are packed like others; an empty table gives no batches.

    Returns ``id``, ``piece`` and ``start`` (first token) of the document, ``n_tokens``,
    ``bucket_length``, ``batch`` (numbered from 0 in each bucket) and ``slot``.
    """
    pieces = written(
        lengths.where("n_tokens > 0")
        .select("id", "n_tokens", F.posexplode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(max_length))))
        .select("id", F.col("pos").alias("piece"), F.col("col").cast("long").alias("start"),
                F.least(F.lit(max_length), F.col("n_tokens") - F.col("col")).cast("int").alias("n_tokens")),
        "sequence-lengths")
    histogram = sorted(map(tuple, pieces.groupBy("n_tokens").count().collect()))
    if not histogram:
        return pieces.select("*", *[F.lit(0).cast(t).alias(c) for c, t in
                                    (("bucket_length", "int"), ("batch", "long"), ("slot", "int"))])
    sizes, counts = np.array(histogram, np.int64).T
    upper = best_boundaries(sizes, counts, buckets)
    bucket = F.element_at(F.filter(F.array(*map(F.lit, upper)), lambda u: u >= F.col("n_tokens")), 1)

    # A bucket may hold any share of all rows: number its rows in groups of bounded size, then add what lies before.
    in_bucket = {u: int(counts[(sizes <= u) & (sizes > lower)].sum()) for lower, u in zip([0, *upper], upper)}
    groups = F.element_at(F.create_map(*[F.lit(x) for u, n in in_bucket.items() for x in (u, n // rows_per_group + 1)]),
                          F.col("bucket_length"))
    spread = pieces.withColumn("bucket_length", bucket).withColumn(
        "group", F.pmod(F.xxhash64("id", "piece", F.lit(7)), groups))
    before = F.sum("count").over(Window.partitionBy("bucket_length").orderBy("group")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    offsets = spread.groupBy("bucket_length", "group").count().select(
        "bucket_length", "group", F.coalesce(before, F.lit(0)).alias("before"))
    order = Window.partitionBy("bucket_length", "group").orderBy("id", "piece", "n_tokens")
    place = F.col("before") + F.row_number().over(order) - 1
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket_length")))
    return (spread.join(offsets, ["bucket_length", "group"]).withColumn("place", place)
            .select("id", "piece", "start", "n_tokens", "bucket_length",
                    F.floor(F.col("place") / per_batch).alias("batch"), (F.col("place") % per_batch).cast("int").alias("slot")))
