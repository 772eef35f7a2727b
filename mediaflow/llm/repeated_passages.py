"""Removal of passages that an earlier document holds too, with suffix arrays over the places that may repeat.

Comparing the suffix array of every part of a corpus with that of every other part would take
time that grows with the square of the corpus.  So places that can repeat are found first:
among the grams inside a passage the one with the least hash is its *anchor*, which
equal passages share.  Anchors met in one place only are dismissed.  The texts around the
others go to buckets by anchor; each bucket is sorted in shards, and the shards' classes of
equal passages are merged by binary search.

1. Documents are stored in blocks; each block sends the hashes of its anchors to buckets.
2. Buckets tell each block which of its anchors occur elsewhere too.
3. Blocks send the text around those anchors, equal texts once, to the buckets.
4. Buckets find which passages an earlier document holds.
5. Blocks cut these passages out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow.llm.storage import new_folder, open_file, open_new, written
from mediaflow.llm.suffix_arrays import common_prefixes, suffix_array, words_at
from mediaflow.llm.words import keyed_text
from mediaflow.shipping import ship_package

# Passages that can share one anchor: one bit each of a 32-bit mask.
PLACES = 27
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
SHARD_BYTES = 2 << 20
SLICE = 1 << 16
OUTSIDE = 0xFF  # a byte that UTF-8 text never holds


class Block:
    """Some whole documents: their ids, and their texts in one array with offsets."""

    def __init__(self, table: pa.Table):
        texts = table["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        self.ids = table["id"].to_numpy()
        self.offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        self.text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[self.offsets[0]:self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]

    def anchors(self, length: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of anchors, and for each its bucket (upper 32 bits) and hash (lower 32 bits)."""
        found = [anchors(self.text[at:at + SLICE + length], length, at) for at in range(0, len(self.text), SLICE)]
        positions = np.concatenate([p for p, _ in found] or [np.zeros(0, np.int64)])
        hashes = np.concatenate([h for _, h in found] or [np.zeros(0, np.uint64)])
        positions, first = np.unique(positions, return_index=True)
        hashes = hashes[first]
        bucket = (hashes >> np.uint64(32)) % np.uint64(n_buckets)
        return positions, bucket << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


    def around(self, positions: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A row with the text that passages with an anchor at each position can cover, and the document's id."""
        width = row_width(length)
        owner = np.searchsorted(self.offsets, positions, "right") - 1
        rows = np.full((len(positions), width), OUTSIDE, np.uint8)
        for part in (slice(at, at + SLICE // 8) for at in range(0, len(positions), SLICE // 8)):
            at = positions[part, None] + np.arange(1 - PLACES, length)
            inside = (at >= self.offsets[owner[part], None]) & (at < self.offsets[owner[part] + 1, None])
            rows[part, :at.shape[1]][inside] = self.text[at[inside]]
        return rows, self.ids[owner]


def anchors(text: np.ndarray, length: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """For each ``length`` bytes of a text, where the gram with the least hash in them starts, and the hash."""
    gram = length - PLACES + 1
    n = len(text) - gram + 1
    if n < PLACES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = words_at(text)
    hashes = np.zeros(n, np.uint64)
    for offset in [*range(0, gram - 8, 8), gram - 8]:
        hashes ^= words[offset:offset + n]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    least = sliding(np.minimum, hashes)
    edge = np.zeros(PLACES - 1, np.uint64)
    found = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge])) == hashes)
    return found + start, hashes[found]


def sliding(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of each ``PLACES`` neighbouring values."""
    span = 1
    while 2 * span <= PLACES:
        values, span = choose(values[:-span], values[span:]), 2 * span
    rest = PLACES - span
    return choose(values[:-rest], values[rest:]) if rest else values


def split(keys: np.ndarray) -> list[tuple[int, slice]]:
    """Each bucket that occurs in sorted keys, with its part of them."""
    buckets, starts = np.unique(keys >> np.uint64(32), return_index=True)
    return [(int(b), slice(i, j)) for b, i, j in zip(buckets, starts, [*starts[1:], len(keys)])]


def groups_of_rows(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows together, smaller ids first, and where in it a new row content starts."""
    words = rows.view(np.uint64)
    mixed = np.zeros(len(rows), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    order = np.lexsort((ids, mixed))
    new = np.ones(len(rows), bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]).any(axis=1)
    return order, new


def row_width(length: int) -> int:
    """Bytes of the text around an anchor, with at least one byte of ``OUTSIDE`` at the end, in whole words."""
    return (length + PLACES - 1) // 8 * 8 + 8


def places_inside(rows: np.ndarray, length: int) -> np.ndarray:
    """For each row and place, whether a passage starts there that lies in the document."""
    return (rows[:, :PLACES] != OUTSIDE) & (rows[:, length - 1:length - 1 + PLACES] != OUTSIDE)


def as_masks(flags: np.ndarray) -> np.ndarray:
    """Flags of each row's places as bits of one number."""
    return (flags.astype(np.uint32) << np.arange(PLACES, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def earliest_holders(rows: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each row and place, the smallest id of a row that holds the same ``length`` bytes.

    Rows are sorted in shards.  In each, neighbours with common prefixes of ``length`` bytes form classes;
    the classes of all shards are then merged by binary search.
    """
    inside = places_inside(rows, length)
    owner = np.broadcast_to(ids[:, None], inside.shape)
    step = max(1, SHARD_BYTES // rows.shape[1])
    shards = []
    for at in range(0, len(rows), step):
        text = rows[at:at + step].ravel()
        words = words_at(text)
        order = suffix_array(words)
        column = order % rows.shape[1]
        row = order // rows.shape[1] + at
        wanted = (column < PLACES)
        wanted[wanted] = inside[row[wanted], column[wanted]]
        # Rows between two wanted ones only break a class if the common prefix gets too short there.
        cut = np.cumsum(common_prefixes(text, words, order) < length)[wanted]
        row, column = row[wanted], column[wanted]
        if len(row):
            starts = np.flatnonzero(np.diff(cut, prepend=-1))
            least = np.minimum.reduceat(owner[row, column], starts)
            heads = np.lib.stride_tricks.sliding_window_view(text, length)[order[wanted][starts]]
            shards.append((row, column, starts, np.ascontiguousarray(heads).view(f"S{length}").ravel(), least))
    result = np.full(inside.shape, np.iinfo(np.int64).max)
    for row, column, starts, heads, least in merged(shards):
        result[row, column] = np.repeat(least, np.diff(starts, append=len(row)))
    return result


def merged(shards: list[tuple]) -> Iterator[tuple]:
    """The shards with the least id of each class over all of them."""
    lists = [(heads, least) for *_, heads, least in shards]
    while len(lists) > 1:
        pairs = zip(lists[::2], lists[1::2])
        lists = [union(a, b) for a, b in pairs] + lists[len(lists) // 2 * 2:]
    for row, column, starts, heads, _ in shards:
        yield row, column, starts, heads, lists[0][1][np.searchsorted(lists[0][0], heads)]


def union(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted lists of passages as one, with the smaller id of those in both."""
    (heads, least), (more, ids) = one, other
    at = np.searchsorted(heads, more)
    both = heads[np.minimum(at, len(heads) - 1)] == more
    least = least.copy()
    least[at[both]] = np.minimum(least[at[both]], ids[both])
    return np.insert(heads, at[~both], more[~both]), np.insert(least, at[~both], ids[~both])


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte out that lies in ``length`` bytes which a document with a smaller id holds too.

    Texts are compared as UTF-8 bytes, as they were before anything was cut; ``length`` is 35 or more.
    A null text is empty.  Rows without an id are left out.  Rows that repeat an id do not affect each
    other.  Other columns are ignored.  A block holds whole documents, so a task needs some 30 times
    the bytes of the longest one.

    Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (bytes; a cut can
    fall inside a character).
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_folder(spark, "document-blocks")
    texts = keyed_text(docs.where(F.col(id_col).isNotNull()), id_col, text_col).withColumn("id", F.col("id").cast("long"))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_buckets = total // BUCKET_BYTES + 1
    width = row_width(length)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                waiting.append(batch.slice(at, 256))
                size += pa.compute.sum(pa.compute.binary_length(waiting[-1]["text"])).as_py() or 0
                if size >= BLOCK_BYTES:
                    yield store_block(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
        if waiting:
            yield store_block(pa.Table.from_batches(waiting))

    def store_block(table: pa.Table) -> pa.RecordBatch:
        path = f"{folder}/{uuid.uuid4().hex}.parquet"
        with open_new(path) as out:
            pq.write_table(table, out, compression="zstd")
        keys, counts = np.unique(Block(table).anchors(length, n_buckets)[1], return_counts=True)
        rows = [(b, keys[part], counts[part] == 1) for b, part in split(keys)] or [(0, keys, counts == 1)]
        low = lambda values: values.astype(np.uint32).tobytes()
        return pa.RecordBatch.from_pydict({
            "block": [path] * len(rows), "bucket": [b for b, _, _ in rows], "single": [low(k[one]) for _, k, one in rows],
            "several": [low(k[~one]) for _, k, one in rows]})

    def recur(table: pa.Table) -> pa.Table:
        single = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["single"]]
        several = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["several"]]
        values, counts = np.unique(np.concatenate(single + several), return_counts=True)
        known = values[counts > 1]
        flags = [np.packbits(np.isin(x, known, assume_unique=True)).tobytes() for x in single]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "n": [len(x) for x in single], "flags": flags},
                        schema=pa.schema({"block": pa.string(), "bucket": pa.int64(), "n": pa.int64(), "flags": pa.binary()}))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, answers in zip(batch["block"].to_pylist(), batch["answers"].to_pylist()):
                yield ask(path, sorted(answers, key=lambda a: a["bucket"]))

    def ask(path: str, answers: list[dict]) -> pa.RecordBatch:
        block = read_block(path)
        positions, keys = block.anchors(length, n_buckets)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        recurring = counts > 1
        recurring[~recurring] = np.concatenate(
            [np.unpackbits(np.frombuffer(a["flags"], np.uint8), count=a["n"]) for a in answers]).astype(bool)
        chosen = recurring[inverse]
        positions, keys = positions[chosen], keys[chosen]
        rows, ids = block.around(positions, length)
        # What a smaller id of this block holds needs no question.
        order, new = groups_of_rows(rows, ids)
        known = np.zeros(len(rows), bool)
        first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
        known[order] = ids[order] > ids[order[first]]
        asked = np.flatnonzero(~known)
        asked = asked[np.argsort(keys[asked], kind="stable")]
        parts = split(keys[asked]) or [(0, slice(0, 0))]
        done = [as_masks(places_inside(rows[known], length)).tobytes()] + [b""] * (len(parts) - 1)
        done_at = [positions[known].astype(np.uint32).tobytes()] + [b""] * (len(parts) - 1)
        of = lambda values: [values[asked[part]].tobytes() for _, part in parts]
        packed = [pa.compress(text, "zstd", asbytes=True) for text in of(rows)]
        return pa.RecordBatch.from_pydict({
            "block": [path] * len(parts), "bucket": [b for b, _ in parts], "ids": of(ids), "rows": packed,
            "hashes": of(keys.astype(np.uint32)), "positions": of(positions.astype(np.uint32)), "done": done, "done_at": done_at})

    def decide(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
        all_ids = column("ids", np.int64)
        texts = [pa.decompress(x.as_buffer(), len(i) * width, "zstd") for x, i in zip(table["rows"], all_ids)]
        ids, rows = np.concatenate(all_ids), np.frombuffer(b"".join(texts), np.uint8).reshape(-1, width)
        order, new = groups_of_rows(rows, ids)
        masks = np.zeros(len(ids), np.uint32)
        if len(ids):
            # Different texts only, each with its first holder.  An anchor with one text around it has no other to compare.
            texts, holders, hashes = rows[order[new]], ids[order[new]], np.concatenate(column("hashes", np.uint32))[order[new]]
            earliest = np.where(places_inside(texts, length), holders[:, None], np.iinfo(np.int64).max)
            _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            compared = counts[inverse] > 1
            earliest[compared] = earliest_holders(texts[compared], holders[compared], length)
            masks[order] = as_masks(earliest[np.cumsum(new) - 1] < ids[order][:, None])
        parts = np.split(masks, np.cumsum([len(i) for i in all_ids])[:-1])
        return pa.table({
            "block": table["block"], "positions": [a.tobytes() + b.tobytes() for a, b in zip(column("positions", np.uint32), column("done_at", np.uint32))],
            "masks": [a.tobytes() + b.tobytes() for a, b in zip(parts, column("done", np.uint32))]},
            schema=pa.schema({"block": pa.string(), "positions": pa.binary(), "masks": pa.binary()}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, answers in zip(batch["block"].to_pylist(), batch["answers"].to_pylist()):
                yield cut_block(read_block(path), answers)

    def cut_block(block: Block, answers: list[dict]) -> pa.RecordBatch:
        # Starts of repeated passages, +1, and -1 where each ends.
        change = np.zeros(len(block.text) + 1, np.int32)
        starts = np.zeros(len(block.text), bool)
        for answer in answers:
            positions, masks = np.frombuffer(answer["positions"], np.uint32).astype(np.int64), np.frombuffer(answer["masks"], np.uint32)
            for place in range(PLACES):
                starts[positions[masks >> np.uint32(place) & np.uint32(1) == 1] + place + 1 - PLACES] = True
        starts = np.flatnonzero(starts)
        change[starts] += 1
        change[starts + length] -= 1
        removed = np.cumsum(change[:-1]) > 0
        rises = removed.copy()
        rises[1:] &= ~removed[:-1]
        begins = block.offsets[:-1][np.diff(block.offsets) > 0]
        rises[begins] = removed[begins]
        so_far = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])
        n_removed, sizes = so_far(removed), np.diff(block.offsets)
        kept = np.concatenate([[0], np.cumsum(sizes - n_removed)]).astype(np.int32)
        kept_text = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(kept), pa.py_buffer(block.text[~removed])])
        return pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(sizes), pa.array(n_removed), pa.array(so_far(rises)), kept_text],
                                          ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    asked = written(texts.mapInArrow(store, "block string, bucket long, single binary, several binary"), "anchor-hashes")
    # Fixed numbers of partitions: answers are small in bytes but not in work.
    n_blocks = total // BLOCK_BYTES + 1
    recurring = asked.repartition(n_buckets, "bucket").groupBy("bucket").applyInArrow(recur, "block string, bucket long, n long, flags binary")
    by_block = recurring.repartition(n_blocks, "block").groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "flags")).alias("answers"))
    around = by_block.mapInArrow(surroundings, "block string, bucket long, ids binary, rows binary, hashes binary, positions binary, done binary, done_at binary")
    found = around.repartition(n_buckets, "bucket").groupBy("bucket").applyInArrow(decide, "block string, positions binary, masks binary")
    by_block = found.repartition(n_blocks, "block").groupBy("block").agg(F.collect_list(F.struct("positions", "masks")).alias("answers"))
    return by_block.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def read_block(path: str) -> Block:
    """A block that a task stored."""
    with open_file(path) as file:
        return Block(pq.read_table(file))
