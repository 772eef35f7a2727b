"""Ingestion: feed messages → typed records → keyed tables, with rejects and counters.

One function, :func:`ingest_batch`, loads any set of feeds from one batch of
delivered messages into a :class:`~mediaflow.sources.store.Store`.  Batch jobs
call it once; the streaming job calls it from ``foreachBatch``.

* Every distinct payload of a message is decoded once and written as Parquet; its
  records count once per delivery that carried it (``copies``).
* Storage uses the latest payload of each message, as a ledger of
  (received_at, variant) per msg_id records.  Each table keeps a log of the
  records of every message's latest payload; when a batch brings a newer
  payload for a message, only the keys of its old and new records are
  recomputed: the record of the delivery with the greatest
  (received_at, partition, offset), or the existing row it replaced when no
  message carries the key any more.  A table is therefore a function of the set
  of latest payloads, so batch boundaries and their order do not change it, and
  an older re-delivery that arrives late changes nothing.
* Untouched stored rows pass through a left anti-join unchanged; competing
  records reduce per key with ``max_by`` (partial aggregation, no sort).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from mediaflow import vocab
from mediaflow.operators import annotate, extract, metrics
from mediaflow.plans import tables
from mediaflow.plans.feeds import DecodedFeed
from mediaflow.sources import decode
from mediaflow.sources.store import Store, new_store_root

ORDER_COLUMNS = ["_received_at", "_partition", "_offset"]
MENTION_KEY = ["resource_url", "entity_url"]
MENTION_COLUMNS = ["resource_url", "entity_url", "label", "confidence", "mention_date", "insertion_date"]


@dataclass(frozen=True)
class Feed:
    """One feed: its topic, record type, table, extraction (every record with its ``position``) and stored columns."""

    record_type: str
    topic: str
    table: str
    extract: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    annotated: bool
    stored_kind: str
    store_source: str  # 'media' or 'segments'


FEEDS: dict[str, Feed] = {
    "news": Feed("news", vocab.TOPIC_NEWS, "news", extract.numbered_news,
                 ("url", "created", "title", "content", "lang", "source", "stored_at"), True, "news", "media"),
    "post": Feed("post", vocab.TOPIC_SOCIAL, "posts", extract.numbered_microposts,
                 ("url", "created", "lang", "content", "stored_at"), True, "post", "media"),
    "program": Feed("program", vocab.TOPIC_EPG, "programs", extract.numbered_tv_programs,
                    ("url", "broadcast_date", "title", "description", "stored_at"), False, "program", "media"),
    "subtitle": Feed("subtitle", vocab.TOPIC_SUBTITLES, "subtitles", lambda quads: extract.numbered_segments(extract.subtitle_segments(quads)),
                     ("url", "program_url", "start_time", "text", "lang", "stream_position", "channel"),
                     True, "subtitle", "segments"),
    "asr": Feed("asr", vocab.TOPIC_ASR, "asr", lambda quads: extract.numbered_segments(extract.asr_segments(quads)),
                ("url", "program_url", "start_time", "text", "lang", "stream_position", "engine", "channel"),
                True, "asr", "segments"),
    "ocr": Feed("ocr", vocab.TOPIC_OCR, "ocr", lambda quads: extract.numbered_segments(extract.ocr_segments(quads)),
                ("url", "program_url", "start_time", "text", "stream_position"), False, "ocr", "segments"),
}
RECORD_TYPES = ("news", "post", "program", "subtitle", "asr", "ocr", "annotation")
MENTIONS_TABLE = "mentions"


def default_now(feed_df: DataFrame) -> Column:
    """The latest arrival time in the feed, as a scalar subquery: a repeatable ``now``."""
    return feed_df.agg(F.max("received_at")).scalar()


def _now(feed_df: DataFrame, now) -> Column:
    if now is None:
        return default_now(feed_df)
    if isinstance(now, Column):
        return now
    from mediaflow.operators.retention import now_column

    return now_column(now)


# ---------------------------------------------------------------------------
# Seeding stored tables
# ---------------------------------------------------------------------------

def seed_rows(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """The existing table of a feed, taken from the stored media or segment table."""
    if feed.store_source == "media":
        rows = tables.media_of_kind(tables.media(spark, tables_dir), feed.stored_kind)
    else:
        rows = tables.segments_of_kind(tables.segments(spark, tables_dir), feed.stored_kind)
    return _with_order(rows.select(*feed.columns)).withColumn("from_feed", F.lit(False))


def seed_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.mentions(spark, tables_dir).select(*MENTION_COLUMNS)
    return _with_order(rows)


def _with_order(df: DataFrame) -> DataFrame:
    """Rows from an existing table: no delivery order and no message, so any delivered row replaces them."""
    return df.select("*", F.lit(None).cast("timestamp").alias("_received_at"),
                     F.lit(None).cast("int").alias("_partition"), F.lit(None).cast("bigint").alias("_offset"),
                     F.lit(None).cast("string").alias("_msg_id"))


def seed_tables(spark: SparkSession, tables_dir: str, record_types: Sequence[str],
                with_mentions: bool) -> dict[str, DataFrame]:
    """The existing rows of the given feeds' tables (and the mention table), keyed by table name."""
    out = {FEEDS[t].table: seed_rows(spark, tables_dir, FEEDS[t]) for t in record_types}
    if with_mentions:
        out[MENTIONS_TABLE] = seed_mentions(spark, tables_dir)
    return out


def seed_store(spark: SparkSession, tables_dir: str, store: Store, record_types: Sequence[str],
               with_mentions: bool) -> None:
    """Copy the existing tables of the given feeds (and the mention table) into an empty store."""
    def seed(table: str, rows: DataFrame) -> DataFrame:
        store.write_buckets(_seed_name(table), rows, MENTION_KEY if table == MENTIONS_TABLE else ["url"])
        return store.share_buckets(_seed_name(table), table)

    seeds = seed_tables(spark, tables_dir, record_types, with_mentions)
    run_together(spark, {table: partial(seed, table, rows) for table, rows in seeds.items() if not store.exists(table)})


# ---------------------------------------------------------------------------
# Upsert
# ---------------------------------------------------------------------------

def _order_struct() -> Column:
    return F.struct(
        F.coalesce(F.col("_received_at"), F.lit("0001-01-01T00:00:00Z").cast("timestamp")),
        F.coalesce(F.col("_partition"), F.lit(-1)),
        F.coalesce(F.col("_offset"), F.lit(-1).cast("bigint")),
    )


def latest_by_key(df: DataFrame, key: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the one with the greatest delivery order (then the greatest tiebreak values)."""
    others = [c for c in df.columns if c not in key]
    order = F.struct(_order_struct(), *[F.col(c) for c in tiebreak])
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert_by_order(stored: DataFrame, incoming: DataFrame, key: Sequence[str],
                    tiebreak: Sequence[str] = ()) -> DataFrame:
    """Stored rows with untouched keys unchanged, plus the latest row of every incoming key.

    A stored row that carries a later delivery than every incoming row of its
    key keeps its place, so applying batches in any order gives one result.
    """
    incoming = incoming.select(*stored.columns)
    keys = incoming.select(*key).distinct()
    untouched = stored.join(keys, list(key), "left_anti")
    competing = stored.join(keys, list(key), "left_semi").unionByName(incoming)
    return untouched.unionByName(latest_by_key(competing, key, tiebreak))


def _seed_name(table: str) -> str:
    return f"{table}__seed"


def _by_message_name(table: str) -> str:
    return f"{table}__by_message"


def side_tables(store: Store, table: str) -> list[str]:
    """The tables from which rows of ``table`` can be restored."""
    return [name for name in (_by_message_name(table), _seed_name(table)) if store.exists(name)]


def replaced_messages(store: Store, status: DataFrame) -> DataFrame:
    """Messages whose latest payload this batch changes; ``is_known`` tells those that an earlier batch brought.

    The ledger ``messages`` holds, per msg_id, the (received_at, variant) of the latest
    payload seen so far.  A message is replaced when the batch brings a later
    one, so an older re-delivery arriving after a newer one changes nothing.
    """
    latest = status.where(F.col("is_latest")).select(
        F.col("msg_key").alias("msg_id"), F.col("_received_at").alias("received_at"), "variant")
    if not store.exists("messages"):
        return latest.withColumn("is_known", F.lit(False))
    ledger = store.read_buckets("messages", store.touched_buckets("messages", latest, ["msg_id"]))
    old = ledger.select("msg_id", F.struct("received_at", "variant").alias("_old"))
    newer = latest.join(old, "msg_id", "left").where(
        F.col("_old").isNull() | (F.struct("received_at", "variant") > F.col("_old")))
    return newer.withColumn("is_known", F.col("_old").isNotNull()).drop("_old")


def update_ledger(store: Store, replaced: DataFrame) -> None:
    """Note the payloads of replaced messages; done last, so that a batch that failed before can run again."""
    rows = replaced.drop("is_known")
    touched = store.touched_buckets("messages", rows, ["msg_id"]) if store.exists("messages") else None
    if touched is not None:
        rows = store.read_buckets("messages", touched).join(rows.select("msg_id"), "msg_id", "left_anti").unionByName(rows)
    store.write_buckets("messages", rows, ["msg_id"], touched)


def apply_message_records(store: Store, table: str, key: Sequence[str], records: DataFrame, replaced: DataFrame,
                          seeds: DataFrame | None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Bring ``table`` up to date with the latest payload of every replaced message.

    ``<table>__by_message`` keeps the records of each message's latest payload
    (column ``_msg_id``).  The records of replaced messages are swapped, and
    only the keys they touch, old or new, are recomputed: the latest record of
    the key over all messages, or the seed rows when no message carries the key
    any more.  The table is therefore a function of the set of latest payloads,
    whatever the batch boundaries.  The message log is written before the
    table, and rows remember their message, so a batch that stopped halfway
    can be run again.  Both are split into buckets by key, and only the buckets of touched keys
    are read in full and written.
    """
    key, seed_name, log_name = list(key), _seed_name(table), _by_message_name(table)
    rep = replaced.select(F.col("msg_id").alias("_msg_id"))
    fresh = records.join(rep, "_msg_id", "left_semi")
    touched = None
    if store.exists(table) and store.exists(log_name):
        earlier = replaced.where("is_known").select(F.col("msg_id").alias("_msg_id"))
        old_keys = [store.read(name).select("_msg_id", *key).join(earlier, "_msg_id", "left_semi").select(*key) for name in (log_name, table)]
        changed = reduce(DataFrame.unionByName, old_keys, fresh.select(*key))
        touched = store.touched_buckets(table, changed, key)
        if touched == []:
            return store.read(table)
    if store.exists(table):
        current = store.read_buckets(table, touched)
    else:
        current = seeds if seeds is not None else fresh.limit(0)
    old_log = store.read_buckets(log_name, touched) if store.exists(log_name) else fresh.limit(0)
    fresh = fresh.select(*current.columns)
    affected = (
        old_log.join(rep, "_msg_id", "left_semi").select(*key)
        .unionByName(current.join(rep, "_msg_id", "left_semi").select(*key))
        .unionByName(fresh.select(*key))
        .distinct()
    )
    store.write_buckets(log_name, old_log.join(rep, "_msg_id", "left_anti").unionByName(fresh.select(*old_log.columns)), key, touched)
    log = store.read_buckets(log_name, touched)
    winners = latest_by_key(log.join(affected, key, "left_semi").select(*current.columns), key, tiebreak)
    out = current.join(affected, key, "left_anti").unionByName(winners.select(*current.columns))
    if seeds is None and store.exists(seed_name):
        seeds = store.read_buckets(seed_name, touched)
    if seeds is not None:
        back = seeds.join(affected, key, "left_semi").join(winners.select(*key), key, "left_anti")
        out = out.unionByName(back.select(*current.columns))
    return store.write_buckets(table, out, key, touched)


# ---------------------------------------------------------------------------
# One batch
# ---------------------------------------------------------------------------

def _status_columns(status: DataFrame) -> DataFrame:
    return status.select(
        F.col("msg_id").alias("msg_key"), "topic", "copies", "is_latest", "variant",
        F.col("received_at").alias("_received_at"), F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"))


def _annotations(all_quads: DataFrame, recs: dict[str, DataFrame]) -> DataFrame | None:
    """Item and track annotations of every payload: msg_id, resource_url, entity_url, label, confidence,
    mention_date.  Track annotations repeat once per segment of the track."""
    parts = []
    items = [recs[t].select("msg_id", "url", "created") for t in ("news", "post") if t in recs]
    if items:
        it = items[0] if len(items) == 1 else items[0].unionByName(items[1])
        anns = annotate.mention_dates(annotate.item_annotations(all_quads, it), it)
        parts.append(anns.select("msg_id", "resource_url", "entity_url", "label", "confidence", "mention_date"))
    segs = [recs[t].select("msg_id", F.col("url").alias("segment_url"), "track_url", "start_time")
            for t in ("subtitle", "asr") if t in recs]
    if segs:
        sg = segs[0] if len(segs) == 1 else segs[0].unionByName(segs[1])
        dated = annotate.dated_track_annotations(annotate.track_annotations(all_quads, sg), sg)
        parts.append(dated.select("msg_id", "resource_url", "entity_url", "label", "confidence", "mention_date"))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def run_together(spark: SparkSession, steps: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """The results of independent steps, run side by side: each is a chain of short Spark jobs that leaves most cores idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(step)) for name, step in steps.items()}
    return {name: future.result() for name, future in running.items()}


@dataclass
class BatchResult:
    """What one batch produced: tables after the load, read and stored counts, rejects and metrics."""

    tables: dict[str, DataFrame]
    counts: DataFrame
    rejects: DataFrame
    metrics: DataFrame


def ingest_batch(
    feed_df: DataFrame,
    store: Store,
    record_types: Sequence[str] = tuple(FEEDS),
    now=None,
    batch_id: int = 0,
    extra_records: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    seeds: dict[str, DataFrame] | None = None,
    item_cap: int = vocab.ITEM_CAP,
    segment_cap: int = vocab.SEGMENT_CAP,
) -> BatchResult:
    """Load one batch of delivered messages into the store's tables.

    ``record_types`` picks the feeds; their topics select the messages.
    ``extra_records`` maps a table name to a user function from decoded quads
    (keyed by ``msg_id``, with ``topic``) to rows with a ``url`` column; those
    rows are upserted like the built-in feeds and counted under that name.
    ``seeds`` gives the existing rows of tables the store does not hold yet
    (see :func:`seed_tables`), so a first load reads them straight from their
    source instead of copying them into the store first.
    A message stores its first ``item_cap`` items and ``segment_cap`` segments of
    each feed, by URL; the others go to the side table ``rows_beyond_caps``.
    """
    seeds = dict(seeds or {})
    spark = feed_df.sparkSession
    record_types = list(record_types)
    extra_records = dict(extra_records or {})
    topics = sorted({FEEDS[t].topic for t in record_types}) if not extra_records else None
    batch = feed_df if topics is None else feed_df.where(F.col("topic").isin(topics))
    meter_start = dt.datetime.now(dt.timezone.utc)
    now_col = _now(feed_df, now)

    dec = DecodedFeed(batch, topics)
    all_quads, all_status = dec.all_quads, dec.all_status
    status = _status_columns(all_status)

    recs = {t: FEEDS[t].extract(all_quads) for t in record_types}
    recs.update({name: fn(all_quads) for name, fn in extra_records.items()})
    # Each record type is extracted once per batch and written: tables, annotations and counters all read it.
    kept = {f"batch_{t}": partial(store.write, f"batch_{t}", rows.withColumnRenamed("msg_id", "msg_key").join(status, "msg_key"))
            for t, rows in recs.items()}
    kept = run_together(store.spark, kept | {"replaced": lambda: store.write("batch_replaced", replaced_messages(store, status))})
    replaced = kept["replaced"]
    typed = {t: kept[f"batch_{t}"] for t in recs}
    beyond = []
    for t in record_types:
        cap = item_cap if FEEDS[t].store_source == "media" else segment_cap
        rows = typed[t].where(F.col("position") > cap)
        beyond.append(rows.select(F.lit(FEEDS[t].table).alias("table_name"), F.col("msg_key").alias("msg_id"), "url",
                                  "position", F.to_json(F.struct(*rows.columns)).alias("row")))
        typed[t] = extract.within_cap(typed[t], cap)
    # Tables and side tables of the batch do not depend on each other, so they are written side by side.
    steps: dict[str, Callable[[], DataFrame]] = {}
    if beyond:
        steps["rows_beyond_caps"] = partial(store.write_batch, "rows_beyond_caps", batch_id, reduce(DataFrame.unionByName, beyond))
    by_msg = {t: df.withColumnRenamed("msg_key", "msg_id") for t, df in typed.items()}
    anns = _annotations(all_quads, by_msg) if any(FEEDS[t].annotated for t in record_types) else None

    read_parts = []
    rejected_parts = []
    table_steps: dict[str, Callable[[], DataFrame]] = {}
    for t, with_status in typed.items():
        read_parts.append(with_status.select(F.lit(t).alias("record_type"), "topic", "copies",
                                             F.col("url").alias("k1"), F.lit(None).cast("string").alias("k2")))
        latest = with_status.where(F.col("is_latest"))
        if t in FEEDS:
            feed = FEEDS[t]
            value_cols = [c for c in feed.columns if c != "stored_at"]
            incoming = latest.select(*value_cols, *ORDER_COLUMNS, F.col("msg_key").alias("_msg_id"))
            if "stored_at" in feed.columns:
                incoming = incoming.withColumn("stored_at", now_col)
            table = feed.table
        else:
            incoming = latest.drop("topic", "copies", "is_latest", "variant").withColumnRenamed("msg_key", "_msg_id")
            table = t
        incoming, rejected = _split_null_keys(incoming.withColumn("from_feed", F.lit(True)), ["url"])
        table_steps[table] = partial(apply_message_records, store, table, ["url"], incoming, replaced, seeds.get(table))
        rejected_parts.append(rejected.select(F.lit(table).alias("table_name"), F.to_json(
            F.struct(*rejected.columns)).alias("row")))

    if anns is not None:
        with_status = store.write("batch_annotation", anns.withColumnRenamed("msg_id", "msg_key").join(status, "msg_key"))
        read_parts.append(with_status.select(F.lit("annotation").alias("record_type"), "topic", "copies",
                                             F.col("resource_url").alias("k1"), F.col("entity_url").alias("k2")))
        incoming = with_status.where(F.col("is_latest")).select(
            "resource_url", "entity_url", "label", "confidence", "mention_date",
            now_col.alias("insertion_date"), *ORDER_COLUMNS, F.col("msg_key").alias("_msg_id"))
        incoming, rejected = _split_null_keys(incoming, MENTION_KEY)
        table_steps[MENTIONS_TABLE] = partial(
            apply_message_records, store, MENTIONS_TABLE, MENTION_KEY, incoming, replaced, seeds.get(MENTIONS_TABLE),
            tiebreak=["mention_date", "confidence", "label"])
        rejected_parts.append(rejected.select(F.lit(MENTIONS_TABLE).alias("table_name"), F.to_json(
            F.struct(*rejected.columns)).alias("row")))
    rejected_rows = reduce(DataFrame.unionByName, rejected_parts).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    steps["rejected_rows"] = partial(store.write_batch, "rejected_rows", batch_id, rejected_rows)
    rejects = decode.status_of(dec.decoded).where(F.col("is_latest") & F.col("reason").isNotNull()).select(
        "msg_id", "topic", "reason", "error", "received_at")
    steps["rejected_messages"] = partial(
        store.write_batch, "rejected_messages", batch_id, rejects.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    def meter() -> DataFrame:
        read = reduce(DataFrame.unionByName, read_parts)
        # Per topic and over all topics, as one key may come in several.
        read_counts = store.write("batch_counts", read.groupingSets([["record_type", "topic"], ["record_type"]], "record_type", "topic").agg(
            F.grouping("topic").alias("all_topics"), F.sum("copies").cast("bigint").alias("read"),
            F.count_distinct("k1", F.coalesce("k2", F.lit(""))).cast("bigint").alias("stored")))
        counters = feed_counters(batch, dec, read_counts.where("all_topics = 0"), {t: r for t, r in by_msg.items() if t in FEEDS})
        return store_metrics(store, counters.select(
            F.col("topic").alias("meter_id"), F.lit(batch_id).cast("bigint").alias("batch_id"), "counters",
            F.lit(meter_start.isoformat()).cast("timestamp").alias("meter_start")))

    steps["metrics"] = meter
    done = run_together(store.spark, steps | table_steps)
    out_tables = {table: done[table] for table in table_steps}
    metric_rows, read_counts = done["metrics"], store.read("batch_counts")
    update_ledger(store, replaced)

    type_names = list(recs) + (["annotation"] if anns is not None else [])
    table_of = {t: MENTIONS_TABLE if t == "annotation" else FEEDS[t].table if t in FEEDS else t for t in type_names}
    size_df = spark.createDataFrame([(t, table_size(out_tables[table])) for t, table in table_of.items()],
                                    "record_type string, table_size bigint")
    counts = read_counts.where("all_topics = 1").select("record_type", "read", F.col("stored").alias("stored_keys"))
    counts = size_df.join(counts, "record_type", "left").select(
        "record_type", F.coalesce("read", F.lit(0)).cast("bigint").alias("read"),
        F.coalesce("stored_keys", F.lit(0)).cast("bigint").alias("stored_keys"),
        F.col("table_size").cast("bigint").alias("table_size"))
    counts = store.write("record_counts", counts)
    return BatchResult(out_tables, counts, rejects, metric_rows)


def table_size(table: DataFrame) -> int:
    """The rows of a stored table, or -1 if it cannot be read."""
    try:
        return table.count()
    except (PySparkException, Py4JJavaError) as exc:
        _warn(table.sparkSession, f"could not count a table: {exc}")
        return -1


def _warn(spark: SparkSession, message: str) -> None:
    spark.sparkContext._jvm.org.apache.log4j.LogManager.getLogger("mediaflow").warn(message)


def _split_null_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    bad = F.lit(False)
    for k in key:
        bad = bad | F.col(k).isNull()
    return df.where(~bad), df.where(bad)


# ---------------------------------------------------------------------------
# Counters and metrics
# ---------------------------------------------------------------------------

def feed_counters(batch: DataFrame, dec: DecodedFeed, per_topic: DataFrame, recs: dict[str, DataFrame]) -> DataFrame:
    """Per topic: one map of message counters, latency means and per-type read/stored counts."""
    mc = metrics.message_counters(batch, dec.all_status, dec.all_quads)
    pub = extract.publication_date(recs) if recs else extract.publication_date(extract.records(dec.all_quads))
    lat = metrics.publication_latency(pub, dec.all_status)
    typed = per_topic.select(
        "topic",
        F.map_from_arrays(
            F.array(F.concat(F.lit("read."), "record_type"), F.concat(F.lit("stored."), "record_type")),
            F.array("read", "stored")).alias("m"))
    typed = typed.groupBy("topic").agg(F.map_from_entries(F.flatten(F.collect_list(F.map_entries("m")))).alias("typed"))
    mc_cols = ["messages", "bytes", "failed", "null_datasets", "named_graphs", "quads", "media_items"]
    lat_cols = ["strict_mean", "strict_n", "lenient_mean", "lenient_n"]
    j = mc.join(lat, "topic", "left").join(typed, "topic", "left")
    base = F.create_map(*[x for c in mc_cols + lat_cols for x in (F.lit(c), F.coalesce(F.col(c), F.lit(0)).cast("bigint"))])
    return j.select("topic", F.map_concat(base, F.coalesce("typed", F.create_map().cast("map<string,bigint>"))).alias(
        "counters"))


def store_metrics(store: Store, rows: DataFrame) -> DataFrame:
    """Upsert metric rows by (meter_id, batch_id); a failure here never fails the ingestion."""
    try:
        if store.exists("metrics"):
            old = store.read("metrics")
            keep = old.join(rows.select("meter_id", "batch_id"), ["meter_id", "batch_id"], "left_anti")
            rows = keep.unionByName(rows)
        return store.write("metrics", rows)
    except Exception as exc:  # metrics are best effort, ingestion goes on
        _warn(store.spark, f"could not store metrics: {exc}")
        return rows


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _table_view(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select(*feed.columns, "from_feed")


def ingest_feed_job(spark: SparkSession, tables_dir: str, record_type: str, now=None,
                    store_root: str | None = None) -> DataFrame:
    """Load one feed's messages into a store seeded with that feed's stored table; return the table."""
    store = Store(spark, store_root or new_store_root(spark, f"ingest-{record_type}"))
    seeds = seed_tables(spark, tables_dir, [record_type], with_mentions=False)
    res = ingest_batch(tables.feed(spark, tables_dir), store, [record_type], now, seeds=seeds)
    return _table_view(res.tables[FEEDS[record_type].table], FEEDS[record_type])


def ingest_news_job(spark: SparkSession, tables_dir: str, now=None, store_root: str | None = None) -> DataFrame:
    """News articles after loading the newsfeed into the stored news table."""
    return ingest_feed_job(spark, tables_dir, "news", now, store_root)


def ingest_microposts_job(spark: SparkSession, tables_dir: str, now=None, store_root: str | None = None) -> DataFrame:
    """Posts after loading the social feed into the stored post table."""
    return ingest_feed_job(spark, tables_dir, "post", now, store_root)


def ingest_tv_programs_job(spark: SparkSession, tables_dir: str, now=None,
                           store_root: str | None = None) -> DataFrame:
    """Programmes after loading the guide feed into the stored programme table."""
    return ingest_feed_job(spark, tables_dir, "program", now, store_root)


def ingest_subtitles_job(spark: SparkSession, tables_dir: str, now=None, store_root: str | None = None) -> DataFrame:
    """Subtitle segments after loading the subtitle feed into the stored subtitle table."""
    return ingest_feed_job(spark, tables_dir, "subtitle", now, store_root)


def ingest_asr_job(spark: SparkSession, tables_dir: str, now=None, store_root: str | None = None) -> DataFrame:
    """Speech segments after loading the speech feed into the stored speech table."""
    return ingest_feed_job(spark, tables_dir, "asr", now, store_root)


def ingest_ocr_job(spark: SparkSession, tables_dir: str, now=None, store_root: str | None = None) -> DataFrame:
    """On-screen text segments after loading the OCR feed into the stored OCR table."""
    return ingest_feed_job(spark, tables_dir, "ocr", now, store_root)


def ingest_all(spark: SparkSession, tables_dir: str, store: Store, now=None, item_cap: int = vocab.ITEM_CAP,
               segment_cap: int = vocab.SEGMENT_CAP) -> BatchResult:
    """Load all six feeds in one batch into the store, on top of the existing tables."""
    seeds = seed_tables(spark, tables_dir, list(FEEDS), with_mentions=True)
    return ingest_batch(tables.feed(spark, tables_dir), store, list(FEEDS), now, seeds=seeds, item_cap=item_cap,
                        segment_cap=segment_cap)


def _all_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, t) for i, t in enumerate(RECORD_TYPES)], "ord int, record_type string")


def ingest_all_feeds_job(spark: SparkSession, tables_dir: str, now=None, store_root: str | None = None,
                         item_cap: int = vocab.ITEM_CAP, segment_cap: int = vocab.SEGMENT_CAP) -> DataFrame:
    """Per record type: records read over every delivery and rows of its table after the load."""
    store = Store(spark, store_root or new_store_root(spark, "ingest"))
    res = ingest_all(spark, tables_dir, store, now, item_cap, segment_cap)
    out = _all_types(spark).join(res.counts, "record_type", "left")
    return out.orderBy("ord").select(
        "record_type", F.coalesce("read", F.lit(0)).cast("bigint").alias("read"),
        F.coalesce("table_size", F.lit(0)).cast("bigint").alias("stored"))


def resource_counters_job(spark: SparkSession, tables_dir: str, now=None, store_root: str | None = None) -> DataFrame:
    """Per record type read at least once: rows read, distinct keys among them, table size after the load."""
    store = Store(spark, store_root or new_store_root(spark, "ingest"))
    res = ingest_all(spark, tables_dir, store, now)
    return res.counts.where(F.col("read") > 0).select(
        "record_type", "read", F.col("stored_keys").alias("stored"), "table_size")


def store_metrics_job(spark: SparkSession, tables_dir: str, now=None, store_root: str | None = None) -> DataFrame:
    """The metrics table after one all-feed load as batch 0: one counter map per topic."""
    store = Store(spark, store_root or new_store_root(spark, "ingest"))
    ingest_all(spark, tables_dir, store, now)
    return store.read("metrics").select("meter_id", "batch_id", "counters", "meter_start")


def upsert_resources_job(spark: SparkSession, tables_dir: str, now=None, store_root: str | None = None) -> DataFrame:
    """media_store with news, posts and programmes of every delivery upserted by url.

    The new snapshot goes to a fresh store; the table being read is never
    overwritten.  Rows with a null url go to a side table.
    """
    store = Store(spark, store_root or new_store_root(spark, "upsert"))
    feed_df = tables.feed(spark, tables_dir)
    now_col = _now(feed_df, now)
    dec = DecodedFeed(feed_df, [vocab.TOPIC_NEWS, vocab.TOPIC_SOCIAL, vocab.TOPIC_EPG])
    status = _status_columns(dec.all_status)
    q = dec.all_quads
    news = extract.extract_news(q).select("msg_id", "url", F.lit("news").alias("kind"), "created", "title",
                                          "content", "lang", "source")
    posts = extract.extract_microposts(q).select("msg_id", "url", F.lit("post").alias("kind"), "created",
                                                 F.lit(None).cast("string").alias("title"), "content", "lang",
                                                 F.lit(None).cast("string").alias("source"))
    progs = extract.extract_tv_programs(q).select(
        "msg_id", "url", F.lit("program").alias("kind"), F.col("broadcast_date").alias("created"), "title",
        F.col("description").alias("content"), F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("string").alias("source"))
    incoming = news.unionByName(posts).unionByName(progs).withColumnRenamed("msg_id", "msg_key").join(
        status, "msg_key").select("url", "kind", "created", "title", "content", "lang", "source",
                                  now_col.alias("stored_at"), *ORDER_COLUMNS, F.col("msg_key").alias("_msg_id"))
    incoming, rejected = _split_null_keys(incoming, ["url"])
    store.write_batch("rejected_rows", 0, rejected.select(F.to_json(F.struct(*rejected.columns)).alias("row")))
    stored = _with_order(tables.media(spark, tables_dir).select(
        "url", "kind", "created", "title", "content", "lang", "source", "stored_at"))
    merged = upsert_by_order(stored, incoming, ["url"])
    return store.write("media", merged, sort_by=["url"]).select(
        "url", "kind", "created", "title", "content", "lang", "source", "stored_at")


def canonicalisation_metrics_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Canonicalisation counters over stored entity IRIs and incoming wiki links, stored as a metrics row."""
    from mediaflow.operators import entities as ent
    from mediaflow.plans.feeds import wiki_links

    canon = ent.canonical_iris(tables.mentions(spark, tables_dir))
    links = wiki_links(DecodedFeed(tables.feed(spark, tables_dir)).quads)
    row = metrics.canonicalisation_metrics(canon, links)
    store = Store(spark, store_root or new_store_root(spark, "canonicalisation"))
    store_metrics(store, row.select(
        F.lit("canonicalisation").alias("meter_id"), F.lit(0).cast("bigint").alias("batch_id"),
        F.create_map(*[x for c in ("seen", "mapped", "changed", "dropped") for x in (F.lit(c), F.col(c))]).alias(
            "counters"),
        F.current_timestamp().alias("meter_start")))
    return row
