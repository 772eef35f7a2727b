"""Decoding message payloads into quads, with rejects for payloads that do not decode.

The TriG reader runs once per payload inside ``mapInArrow``: Spark ships Arrow
batches of (msg_key, payload) to Python and gets Arrow batches of quads back, so
decoding is a map-only stage with no shuffle.  Each payload yields its quad rows
plus one status row that carries the quad and named-graph counts, or the error.
Empty and non-UTF-8 payloads are told apart on the JVM; Python gets only their reason.

The decoded frame is meant to be materialised once (``materialise``) and then
split by ``row_kind``: extraction reads the quads, counters and rejects read the
status rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow.functions.batches import portions
from mediaflow.shipping import ship_package
from mediaflow.sources.store import new_store_root
from mediaflow.sources.trig import TrigError, parse_trig

DECODED_SCHEMA = (
    "msg_id string, topic string, received_at timestamp, row_kind string, graph string, subject string, "
    "predicate string, object string, object_kind string, datatype string, lang string, "
    "reason string, error string, n_quads bigint, n_graphs bigint"
)
QUAD_COLUMNS = ["msg_id", "graph", "subject", "predicate", "object", "object_kind", "datatype", "lang"]
_TERM_FIELDS = ("graph", "subject", "predicate", "object", "object_kind", "datatype", "lang")
_STATUS_FIELDS = ("reason", "error", "n_quads", "n_graphs")
_REJECTED = {"empty": "empty payload", "encoding": "payload is not valid UTF-8"}
_NO_TERMS = (None,) * len(_TERM_FIELDS)
# Payloads are parsed and quads sent on in portions of about this size, so a worker's memory does not grow with its input.
_PORTION_BYTES = 1 << 20
_BATCH_ROWS = 10_000
# Steps read a few predicates of one topic, of which a file holds some hundred rows each.
_PAGE_ROWS = 500


def _emit(batch: pa.RecordBatch, src: list[int], quads: list[tuple], status: dict[int, tuple], carry: tuple[str, ...]) -> pa.RecordBatch:
    """Rows of the payloads ``src``: their ``quads``, or at the places in ``status`` (reason, error, n_quads, n_graphs)."""
    idx = pa.array(src, pa.int64())
    arrays = {name: batch.column(name).take(idx) for name in ("msg_id", "topic", "received_at")}
    kinds = ["quad"] * len(src)
    details = [[None] * len(src) for _ in range(4)]
    for at, values in status.items():
        kinds[at] = "status"
        for column, value in zip(details, values):
            column[at] = value
    arrays["row_kind"] = pa.array(kinds, pa.string())
    arrays.update({name: pa.array(values, pa.string()) for name, values in zip(_TERM_FIELDS, zip(*quads))})
    types = (pa.string(), pa.string(), pa.int64(), pa.int64())
    arrays.update({name: pa.array(column, t) for name, column, t in zip(_STATUS_FIELDS, details, types)})
    if carry:
        rows = pa.array([i if at in status else None for at, i in enumerate(src)], pa.int64())
        arrays.update({name: batch.column(name).take(rows) for name in carry})
    return pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))


def _decoder(carry: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(batches, carry)
    return run


def _decode_batches(batches: Iterator[pa.RecordBatch], carry: tuple[str, ...] = ()) -> Iterator[pa.RecordBatch]:
    """Parse each payload; message-level columns are copied with Arrow ``take``.

    Columns named in ``carry`` are copied onto the status row of each payload
    and left null on its quad rows.
    """
    for batch in portions(batches, "payload", _PORTION_BYTES):
        src: list[int] = []
        rows: list[tuple] = []
        status: dict[int, tuple] = {}
        for i, (text, reason) in enumerate(zip(batch.column("payload"), batch.column("reason").to_pylist())):
            quads: list[tuple] = []
            try:
                if reason is None:
                    quads = parse_trig(text.as_py())
                    outcome = (None, None, len(quads), len({q[0] for q in quads} - {None}))
                else:
                    outcome = (reason, _REJECTED[reason], None, None)
            except (TrigError, RecursionError, ValueError) as exc:
                outcome = ("syntax", str(exc), None, None)
            rows += quads
            status[len(rows)] = outcome
            rows.append(_NO_TERMS)
            src += [i] * (len(quads) + 1)
            if len(src) >= _BATCH_ROWS:
                yield _emit(batch, src, rows, status, carry)
                src, rows, status = [], [], {}
        if src:
            yield _emit(batch, src, rows, status, carry)


def decode_messages(messages: DataFrame, key: str = "msg_id", carry: Sequence[str] = ()) -> DataFrame:
    """Decode payloads of ``messages`` (columns ``key``, topic, received_at, value) into quad and status rows.

    The output column ``msg_id`` holds the given key.  Status rows have
    ``reason`` null for decoded payloads and 'empty', 'encoding' or 'syntax'
    for rejects.  Columns named in ``carry`` are kept on status rows.
    """
    ship_package(messages.sparkSession)
    carry = tuple(carry)
    carry_types = {f.name: f.dataType.simpleString() for f in messages.schema.fields if f.name in carry}
    schema = DECODED_SCHEMA + "".join(f", {c} {carry_types[c]}" for c in carry)
    reason = F.when(F.col("value").isNull() | (F.octet_length("value") == 0), F.lit("empty")).when(
        ~F.is_valid_utf8(F.col("value").cast("string")), F.lit("encoding"))
    payload = F.when(reason.isNull(), F.col("value").cast("string"))
    m = messages.select(F.col(key).alias("msg_id"), "topic", "received_at", *carry, reason.alias("reason"), payload.alias("payload"))
    return m.mapInArrow(_decoder(carry), schema)


def materialise(df: DataFrame) -> DataFrame:
    """Write a decoded frame once, so that each payload is parsed once, and read it back.

    The Parquet files lie in the session's checkpoint directory, which on a
    cluster is shared storage, so lost executors do not force a re-parse.  Rows
    are sorted by topic and predicate, in pages of few rows: readers load only the columns they use and skip
    pages of other topics and predicates.
    """
    path = new_store_root(df.sparkSession, "decoded")
    df.sortWithinPartitions("row_kind", "topic", "predicate").write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quads_of(decoded: DataFrame) -> DataFrame:
    """The quad rows of a decoded frame, with their topic."""
    return decoded.where(F.col("row_kind") == "quad").select(*QUAD_COLUMNS, "topic", "received_at")


def status_of(decoded: DataFrame) -> DataFrame:
    """One status row per decoded payload: reason (null if decoded), error, counts and carried columns."""
    quad_only = set(_TERM_FIELDS) | {"row_kind"}
    return decoded.where(F.col("row_kind") == "status").select(*[c for c in decoded.columns if c not in quad_only])
