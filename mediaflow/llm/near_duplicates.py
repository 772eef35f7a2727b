"""Near-duplicate documents by circulant MinHash, banding and an exact check of shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mediaflow.llm.components import connected_components
from mediaflow.llm.storage import written
from mediaflow.llm.words import keyed_text, spaced_words
from mediaflow.shipping import ship_package

BAND_ROWS = 8
UNIVERSE_BITS = 20
MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the unsigned 64-bit integers."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; of all words if there are fewer."""
    words = spaced_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = scrambled(runs + hashes[i:i + len(runs)])
    return np.unique(runs)


def bands_for(threshold: float) -> int:
    """So many bands that a pair at the threshold shares none with a chance below one in a million."""
    return math.ceil(math.log(1e-6) / math.log(1 - threshold ** BAND_ROWS))


class CirculantMinHash:
    """Signatures from two permutations of a universe of 2**UNIVERSE_BITS places.

    The first permutation puts each shingle at a place (a scrambled hash, cut to the
    universe).  Coordinate k is the smallest value that the second permutation, shifted
    by k, has at the set's places.  Shifts of one table are neighbouring cells, so a
    shingle contributes one contiguous slice to all coordinates at once.
    """

    def __init__(self, coordinates: int):
        second = np.random.default_rng(20).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
        self.shifted = sliding_window_view(np.concatenate([second, second[:coordinates]]), coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = (shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.intp)
        lowest = self.shifted[places[0]].copy()
        for at in range(0, len(places), 256):
            np.minimum(lowest, self.shifted[places[at:at + 256]].min(axis=0), out=lowest)
        return lowest


def linked_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set the smallest index in its component of pairs with a Jaccard similarity of the threshold.

    Exact.  Two sets that similar share one of their rarest shingles, so each set is
    compared only with those it meets there and that are not yet in its component.
    """
    percent, n = round(threshold * 100), len(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, terms, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(frequency), np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))

    # The rarest shingles of each set, without those that no other set has, and the sets that have them so.
    owner = np.repeat(np.arange(n), sizes)
    by_rank = terms[np.lexsort((rank[terms], owner))]
    enough = sizes - -(-percent * sizes // 100) + 1
    rare = (np.arange(len(terms)) - starts[owner] < enough[owner]) & (frequency[by_rank] > 1)
    rare_terms, rare_owner = by_rank[rare], owner[rare]
    own_from = np.searchsorted(rare_owner, np.arange(n + 1)).tolist()
    order = np.argsort(rare_terms, kind="stable")
    having, term_from = rare_owner[order], np.searchsorted(rare_terms[order], np.arange(len(frequency) + 1))

    component, marked = np.arange(n), np.zeros(len(frequency), np.int64)
    for i in range(n):
        own = rare_terms[own_from[i]:own_from[i + 1]]
        if not len(own):
            continue
        others = np.concatenate([having[term_from[t]:term_from[t + 1]] for t in own.tolist()])
        others = np.unique(others[(others < i) & (component[others] != component[i])])
        size = int(sizes[i])
        others = others[(sizes[others] * 100 >= percent * size) & (size * 100 >= percent * sizes[others])]
        marked[terms[starts[i]:starts[i] + size]] = 1
        while len(others):
            part = others[:256]  # once some are linked, the rest of their component need no comparison
            length = sizes[part]
            first = np.cumsum(length) - length
            cells = np.repeat(starts[part] - first, length) + np.arange(int(length.sum()))
            shared = np.add.reduceat(marked[terms[cells]], first)
            for j in part[100 * shared >= percent * (size + length - shared)].tolist():
                low, high = sorted((component[i], component[j]))
                component[component == high] = low
            others = others[256:]
            others = others[component[others] != component[i]]
        marked[terms[starts[i]:starts[i] + size]] = 0
    return component


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text", group_shingles: int = 2_000_000) -> DataFrame:
    """The near-duplicate component of every document.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is ``threshold`` (in whole percent) or more; a component joins all that links
    connect.  A text with fewer words is one shingle; null and empty texts link to nothing.
    Ids must be integers; rows with a null id are left out, and rows that repeat an id are in
    one component.  Other columns are ignored.

    Equal sets are one candidate.  Candidates that share a band of their signature form
    coarse groups, and each group's real texts are compared exactly.  A group above
    ``group_shingles`` is cut into chunks, and every two chunks meet in a task of their own,
    so memory stays bounded and no link is lost.

    Returns ``id``, ``n_shingles``, ``component`` (its smallest id) and ``kept`` (whether the
    document is that one).
    """
    ship_package(docs.sparkSession)
    bands = bands_for(threshold)
    texts = keyed_text(docs, id_col, text_col).where("id IS NOT NULL").withColumn("id", F.col("id").cast("long"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(bands * BAND_ROWS)
        salts = scrambled(np.arange(1, BAND_ROWS + 1, dtype=np.uint64))
        for batch in batches:
            sizes, same, keys = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                same.append(xxh3_64_intdigest(shingles.tobytes()).to_bytes(8) + xxh3_64_intdigest(
                    shingles.tobytes(), 1).to_bytes(8))
                if len(shingles):
                    rows = minhash.signature(shingles).reshape(bands, BAND_ROWS).astype(np.uint64)
                    key = scrambled((scrambled(rows + salts)).sum(axis=1) + np.arange(bands, dtype=np.uint64))
                    keys.append(key.view(np.int64))
                else:
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "same", "bands"])

    signed = written(texts.mapInArrow(sign, "id long, n_shingles long, same binary, bands array<long>"), "signatures")

    # Equal sets: the smallest id stands for them.
    shown = signed.where("n_shingles > 0").groupBy("same").agg(
        F.min("id").alias("rep"), F.any_value("bands").alias("bands"))
    shown = written(shown, "distinct-sets")

    # Coarse groups: all that share a band with another, by links to the band's smallest id.
    banded = shown.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low != high")
    coarse = connected_components(
        banded.join(shared, "band").where("rep != low").select(F.col("rep").alias("a"), F.col("low").alias("b")),
        "coarse-groups")

    # Exact check of each group, in chunks of bounded size.
    sizes = signed.select(F.col("id").alias("node"), "n_shingles").groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    members = written(coarse.join(sizes, "node"), "group-members")
    chunks = (members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
              .select("component", F.when(F.col("total") <= group_shingles, 1)
                      .otherwise(F.ceil(2 * F.col("total") / group_shingles)).cast("int").alias("chunks")))
    mine = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    placed = members.join(chunks, "component").select(
        F.col("node").alias("id"), "component", mine.alias("chunk"),
        F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
            F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != mine))).alias("other"))
    placed = placed.select("id", "component", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = [shingle_set(t.as_py(), shingle_words) for t in table["text"]]
        ids = table["id"].to_numpy()
        linked = linked_sets(sets, threshold)
        moved = np.flatnonzero(linked != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[linked[moved]]})

    # Members grow with the corpus, so they are never broadcast.
    links = texts.join(placed.hint("merge"), "id").groupBy("component", "first", "second").applyInArrow(compare, "a long, b long")
    joined = connected_components(links, "near-duplicate-links")
    classes = shown.select("same", "rep").join(joined.withColumnRenamed("node", "rep"), "rep", "left").select(
        "same", F.coalesce("component", "rep").alias("component"))
    return signed.join(classes, "same", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns.

    Rows that repeat both id and text become one; other rows with a null id stay.
    """
    found = near_duplicates(docs, shingle_words, threshold, id_col, text_col)
    dropped = found.where("NOT kept").select(F.col("id").alias("_dropped"))
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti").dropDuplicates([id_col, text_col])
