"""Web archives as seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file: groups of records in independent frames, then the
public seek table for such files in a skippable frame.  Any Zstandard tool reads
it from start to end; with the table one frame is enough to get one record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow.llm.storage import new_folder, open_file, open_new, written
from mediaflow.llm.words import text_bytes
from mediaflow.shipping import ship_package

# Magic numbers of the seekable format: skippable frame and end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(kind: str, record_id: str, uri: str, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}"]
    if kind == "revisit":
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: memoryview | bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """WARC headers, block and the offset of the next record."""
    data = data if isinstance(data, bytes) else bytes(data)
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    length = int(headers["Content-Length"])
    return headers, data[end + 4:end + 4 + length], end + 8 + length


class BundleWriter:
    """Writes records into frames of about ``frame_bytes`` and closes with the seek table."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.waiting, self.size, self.frames = [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; gives its frame and its offset in that frame."""
        if self.size and self.size + len(record) > self.frame_bytes:
            self._end_frame()
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return place

    def _end_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.waiting))
        self.out.write(frame)
        self.frames.append((len(frame), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class Bundle:
    """Reads frames of a bundle by number."""

    def __init__(self, file):
        self.file, size = file, file.size()
        file.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("no seek table")
        file.seek(size - 9 - 8 * n)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", file.read(8 * n)):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, full = self.frames[k]
        self.file.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=full)

    def records(self) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
        """Frame, offset in it, headers and block of every record."""
        for k in range(len(self.frames)):
            data, at = self.frame(k), 0
            while at < len(data):
                headers, block, end = parse_record(data, at)
                yield k, at, headers, block
                at = end


def write_bundles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z", folder: str | None = None) -> DataFrame:
    """Write one WARC record per page and return where each record is.

    Of pages with equal payloads the one with the largest id is a ``response``, and the
    others are ``revisit`` records that refer to it.  A null page has an empty payload,
    a null URL an empty one.  Ids are integers; a page with a null id is a response of its
    own, and so are repeated rows of a response.  Other columns are ignored.

    Returns ``id``, ``path``, ``frame``, ``offset`` (in the frame's data) and ``length``.  A task that
    runs again writes a new bundle; only that of the accepted attempt is in the result.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or new_folder(spark, "warc")
    payload = text_bytes(html_col)
    keys = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.sha2(payload, 256).alias("same"))
    first = keys.groupBy("same").agg(F.max("id").alias("refers_to"), F.min("id").alias("low")).where("low < refers_to")
    revisits = keys.join(first, "same").where("id < refers_to").select("id", "refers_to").distinct()
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), payload.alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, writer = f"{folder}/{uuid.uuid4().hex}.warc.zst", None
        urn = lambda n: f"urn:page:{'' if n is None else n}"
        for batch in batches:
            if not batch.num_rows:
                continue
            writer = writer or BundleWriter(open_new(path))
            places = []
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("id", "url", "html", "refers_to"))):
                data, other = html.as_py(), refers_to.as_py()
                record = record_bytes("response" if other is None else "revisit", urn(page_id.as_py()),
                                      url.as_py().replace("\r", "").replace("\n", ""), date, data, payload_digest(data),
                                      None if other is None else urn(other))
                places.append((*writer.add(record), len(record)))
            frames, offsets, lengths = zip(*places)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([path] * len(places)), pa.array(frames, pa.int64()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], ["id", "path", "frame", "offset", "length"])
        if writer:
            writer.close()

    placed = source.join(revisits, "id", "left").mapInArrow(
        write, "id long, path string, frame long, offset long, length long")
    return written(placed, "warc-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that an index lists, read back frame by frame.

    Returns ``id``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``, ``url`` and ``payload``
    (null for revisits).  A payload that does not match its digest is an error.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_file(path) as file:
                    rows, size = [], 0
                    for _, _, headers, block in Bundle(file).records():
                        rows.append(record_fields(headers, block))
                        size += len(block)
                        if size > 4 * FRAME_BYTES or len(rows) == 5_000:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    paths = index.select("path").distinct()
    return paths.mapInArrow(read, "id long, record_type string, refers_to long, payload_bytes long, "
                                  "payload_digest string, url string, payload binary")


SCHEMA = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("url", pa.string()), ("payload", pa.binary())])


def record_fields(headers: dict[str, str], block: bytes) -> dict:
    """The fields of a page's record, checked against its digest."""
    page = lambda urn: int(n) if (n := urn.strip("<>").rpartition(":")[2]) else None
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    length = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    return {"id": page(headers["WARC-Record-ID"]), "record_type": headers["WARC-Type"],
            "refers_to": page(headers["WARC-Refers-To"]) if revisit else None, "payload_bytes": length,
            "payload_digest": digest, "url": headers["WARC-Target-URI"], "payload": None if revisit else payload}
