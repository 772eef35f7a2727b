"""Token-id files in a word-aligned Simple-8b coding, ordered by document id.

File layout, all numbers little-endian:

* 8 bytes ``TOKS8B01``;
* blocks of up to ``BLOCK_IDS`` ids: 64-bit words, then 32-bit escaped ids;
* footer: one ``BLOCK`` record per block, one ``DOCUMENT`` record per document,
  then the number of blocks and of documents as two 64-bit integers and
  ``TOKS8B01`` again.

The low 4 bits of a word select how many ids it packs and how wide they are.
An id too large for the widest slot is written there as all ones and follows in
the block's list of escaped ids.  The footer gives each block's offset, so blocks
decode on their own, each with a few array operations.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.llm.storage import new_folder, open_file, open_new, written
from mediaflow.llm.tokens import shared_tokenizer
from mediaflow.llm.words import keyed_text
from mediaflow.shipping import ship_package

MAGIC = b"TOKS8B01"
BLOCK_IDS = 1 << 17
# Ids in a word and bits of each, by selector.
SLOTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20)]
ESCAPE = (1 << 20) - 1
BLOCK = np.dtype([("offset", "<i8"), ("ids", "<i4"), ("words", "<i4"), ("escapes", "<i4")])
DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "<i8"), ("ids", "<i8")])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids (unsigned 32-bit) as 64-bit words and the escaped ids."""
    n = len(ids)
    escaped = ids[ids >= ESCAPE].astype("<u4")
    values = np.zeros(n + SLOTS[0][0], np.uint64)
    values[:n] = np.minimum(ids, ESCAPE)
    selector = np.full(n, len(SLOTS) - 1, np.uint8)
    for k in range(len(SLOTS) - 2, -1, -1):
        count, bits = SLOTS[k]
        wide = np.concatenate(([0], np.cumsum(values >= (1 << bits), dtype=np.int32)))
        fits = wide[count:count + n] == wide[:n]
        if not fits.any():
            break
        selector[fits] = k
    steps = np.array([c for c, _ in SLOTS])[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    chosen = selector[first]
    words = chosen.astype(np.uint64)
    for k, (count, bits) in enumerate(SLOTS):
        mine = np.flatnonzero(chosen == k)
        for slot in range(count if len(mine) else 0):
            words[mine] |= values[first[mine] + slot] << np.uint64(4 + slot * bits)
    return words.astype("<u8"), escaped


def unpack(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    chosen = (words & np.uint64(15)).astype(np.intp)
    counts = np.array([c for c, _ in SLOTS])[chosen]
    first = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), "<u4")
    for k, (count, bits) in enumerate(SLOTS):
        mine = np.flatnonzero(chosen == k)
        for slot in range(count if len(mine) else 0):
            ids[first[mine] + slot] = (words[mine] >> np.uint64(4 + slot * bits)) & np.uint64((1 << bits) - 1)
    ids = ids[:n]
    ids[ids == ESCAPE] = escaped
    return ids


class TokenFileWriter:
    """Writes one file; memory holds one block and 24 bytes for each document."""

    def __init__(self, out):
        self.out, self.offset, self.waiting, self.n_waiting = out, len(MAGIC), [], 0
        self.blocks: list[tuple] = []
        self.documents: list[tuple] = []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, doc_id is not None, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write_blocks(BLOCK_IDS)

    def _write_blocks(self, least: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        at = 0
        while len(ids) - at >= least and at < len(ids):
            words, escaped = pack(part := ids[at:at + BLOCK_IDS])
            self.out.write(words.tobytes() + escaped.tobytes())
            self.blocks.append((self.offset, len(part), len(words), len(escaped)))
            self.offset += 8 * len(words) + 4 * len(escaped)
            at += len(part)
        self.waiting, self.n_waiting = [ids[at:]], len(ids) - at

    def close(self) -> None:
        self._write_blocks(1)
        self.out.write(np.array(self.blocks, BLOCK).tobytes() + np.array(self.documents, DOCUMENT).tobytes())
        self.out.write(np.array([len(self.blocks), len(self.documents)], "<i8").tobytes() + MAGIC)
        self.out.close()


def read_token_file(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in file order, decoding a block at a time."""
    end = file.size() - 16 - len(MAGIC)
    file.seek(end)
    n_blocks, n_documents = np.frombuffer(file.read(16), "<i8").tolist()
    if file.read() != MAGIC:
        raise ValueError("not a complete token file")
    file.seek(end - n_blocks * BLOCK.itemsize - n_documents * DOCUMENT.itemsize)
    blocks = np.frombuffer(file.read(n_blocks * BLOCK.itemsize), BLOCK)
    documents = np.frombuffer(file.read(n_documents * DOCUMENT.itemsize), DOCUMENT)
    left, k = np.zeros(0, "<u4"), 0
    for doc_id, has_id, n in documents.tolist():
        parts, held = [left], len(left)
        while held < n:
            offset, n_ids, n_words, n_escapes = blocks[k].tolist()
            file.seek(offset)
            words = np.frombuffer(file.read(8 * n_words), "<u8")
            parts.append(unpack(words, np.frombuffer(file.read(4 * n_escapes), "<u4"), n_ids))
            held, k = held + n_ids, k + 1
        ids = np.concatenate(parts) if len(parts) > 1 else left
        left = ids[n:]
        yield doc_id if has_id else None, ids[:n]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Encode every text and write its ids to files in ascending order of document id.

    Each document's ids end with ``end_id`` if that is given.  A null text counts
    as empty; rows with a null id come first; repeated rows are all written.
    Other columns are ignored; an empty table gives no files.  Returns one row
    per file: ``part`` (files in this order hold ascending ids), ``path``,
    ``n_documents`` and ``n_ids``.  A task that runs again writes a new file, and
    only the file of the attempt that Spark accepted is listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_folder(spark, "token-files")
    suffix = np.array([] if end_id is None else [end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, n_ids = TaskContext.get().partitionId(), None, 0
        tokenizer = shared_tokenizer(tokenizer_path)
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.tok"
        for batch in batches:
            writer = writer or (TokenFileWriter(open_new(path)) if batch.num_rows else None)
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = np.frombuffer(tokenizer.encode(text.as_py()) + suffix, "<u4")
                writer.add(doc_id, ids)
                n_ids += len(ids)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": path, "n_documents": len(writer.documents), "n_ids": n_ids}])

    ordered = keyed_text(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id", "text")
    return written(ordered.mapInArrow(write, "part long, path string, n_documents long, n_ids long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    ship_package(files.sparkSession)
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("part", "path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                with open_file(row["path"]) as file:
                    for doc_id, ids in read_token_file(file):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _rows(rows)
                            rows = []
                if rows:
                    yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                          ["id", "start", "n_tokens", "ids_crc32"])

    # One file a task: the list is short, the files are not.
    return (placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "part")
            .mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
