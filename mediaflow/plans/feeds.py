"""Jobs over the message feed: reading, decoding, extraction, annotation and feed counters.

Every job decodes the feed through :class:`DecodedFeed`: each distinct payload
of each message is parsed once in a map-only Arrow stage and the result is
written as Parquet, so the many self-joins of extraction read quads from storage
instead of parsing again, and a lost executor does not force a re-parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow import vocab
from mediaflow.functions.iri import wiki_to_entity
from mediaflow.functions.literals import as_double, as_timestamp
from mediaflow.operators import annotate, extract, metrics
from mediaflow.plans import tables
from mediaflow.sources import decode
from mediaflow.sources.messages import payload_variants, read_messages
from mediaflow.sources.store import Store, new_store_root

# Columns of a payload variant kept on its decoded status row.
CARRIED = ("partition", "offset", "variant", "copies", "delivered_at", "is_latest")


class DecodedFeed:
    """The payload variants of a feed, decoded once and written as Parquet.

    ``quads`` and ``status`` cover the latest payload of each message (keyed by
    msg_id); ``all_quads`` and ``all_status`` cover every distinct payload
    (keyed by msg_key, see ``payload_variants``) for counters over every
    delivery.  Status rows carry the columns in :data:`CARRIED`.
    """

    def __init__(self, feed_df: DataFrame, topics: Sequence[str] | None = None):
        variants = payload_variants(feed_df, topics)
        self.decoded = decode.materialise(decode.decode_messages(variants, key="msg_key", carry=CARRIED))

    @property
    def all_quads(self) -> DataFrame:
        return decode.quads_of(self.decoded)

    @property
    def all_status(self) -> DataFrame:
        return decode.status_of(self.decoded)

    @property
    def quads(self) -> DataFrame:
        return self.all_quads.where(~F.col("msg_id").contains("#"))

    @property
    def status(self) -> DataFrame:
        return self.all_status.where(F.col("is_latest"))


def decoded_feed(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None) -> DecodedFeed:
    return DecodedFeed(tables.feed(spark, tables_dir), topics)


# ---------------------------------------------------------------------------
# Reading and decoding
# ---------------------------------------------------------------------------

def read_messages_job(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct message id with its latest payload, size, arrival and delivery count."""
    return read_messages(tables.feed(spark, tables_dir), topics).drop("value")


def decode_quads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct quads of every message's latest payload; rejects go to their own table."""
    feed = decoded_feed(spark, tables_dir)
    Store(spark, new_store_root(spark)).write("rejected_messages", rejected_messages(feed.status))
    return feed.quads.select(*decode.QUAD_COLUMNS)


def rejected_messages(status: DataFrame) -> DataFrame:
    """Messages whose latest payload is empty, not UTF-8 or not TriG, with the reason."""
    return status.where(F.col("reason").isNotNull()).select("msg_id", "topic", "reason", "error", "received_at")


def rejected_messages_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the rejected messages to their own table and return it."""
    store = Store(spark, store_root or new_store_root(spark))
    return store.write("rejected_messages", rejected_messages(decoded_feed(spark, tables_dir).status))


def typed_literals(quads: DataFrame) -> DataFrame:
    """Number and instant readings of every distinct literal (object, datatype, lang)."""
    lits = quads.where(F.col("object_kind") == "literal").select("object", "datatype", "lang").distinct()
    return lits.select("object", "datatype", "lang", as_double("object").alias("as_double"),
                       as_timestamp("object").alias("as_timestamp"))


def typed_literals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_literals(decoded_feed(spark, tables_dir).quads)


def wiki_links(quads: DataFrame) -> DataFrame:
    """(link, entity_url) for every distinct ``mv:hasEntity`` object; null for non-English links."""
    links = quads.where(F.col("predicate") == vocab.HAS_ENTITY).select(F.col("object").alias("link")).distinct()
    return links.select("link", wiki_to_entity("link").alias("entity_url"))


def wiki_to_entity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wiki_links(decoded_feed(spark, tables_dir).quads)


# ---------------------------------------------------------------------------
# Extraction
# ---------------------------------------------------------------------------

def media_items_job(spark: SparkSession, tables_dir: str, types: Sequence[str] | None = None) -> DataFrame:
    return extract.media_items(decoded_feed(spark, tables_dir).quads, types)


def extract_news_job(spark: SparkSession, tables_dir: str, cap: int = vocab.ITEM_CAP) -> DataFrame:
    return extract.extract_news(decoded_feed(spark, tables_dir, [vocab.TOPIC_NEWS]).quads, cap)


def extract_microposts_job(spark: SparkSession, tables_dir: str, cap: int = vocab.ITEM_CAP) -> DataFrame:
    return extract.extract_microposts(decoded_feed(spark, tables_dir, [vocab.TOPIC_SOCIAL]).quads, cap)


def extract_tv_programs_job(spark: SparkSession, tables_dir: str, cap: int = vocab.ITEM_CAP) -> DataFrame:
    return extract.extract_tv_programs(decoded_feed(spark, tables_dir, [vocab.TOPIC_EPG]).quads, cap)


def extract_subtitles_job(spark: SparkSession, tables_dir: str, cap: int = vocab.SEGMENT_CAP) -> DataFrame:
    return extract.extract_subtitles(decoded_feed(spark, tables_dir, [vocab.TOPIC_SUBTITLES]).quads, cap)


def extract_asr_job(spark: SparkSession, tables_dir: str, cap: int = vocab.SEGMENT_CAP) -> DataFrame:
    return extract.extract_asr(decoded_feed(spark, tables_dir, [vocab.TOPIC_ASR]).quads, cap)


def extract_ocr_job(spark: SparkSession, tables_dir: str, cap: int = vocab.SEGMENT_CAP) -> DataFrame:
    return extract.extract_ocr(decoded_feed(spark, tables_dir, [vocab.TOPIC_OCR]).quads, cap)


def cap_per_message_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dec = decoded_feed(spark, tables_dir)
    return extract.cap_per_message(dec.quads, dec.status)


def publication_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.publication_date(extract.records(decoded_feed(spark, tables_dir).quads))


# ---------------------------------------------------------------------------
# Annotations
# ---------------------------------------------------------------------------

_ITEM_TOPICS = [vocab.TOPIC_NEWS, vocab.TOPIC_SOCIAL]
_TRACK_TOPICS = [vocab.TOPIC_SUBTITLES, vocab.TOPIC_ASR]


def item_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate.item_annotations(decoded_feed(spark, tables_dir, _ITEM_TOPICS).quads)


def mention_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    quads = decoded_feed(spark, tables_dir, _ITEM_TOPICS).quads
    items = annotate.annotated_items(quads)
    anns = annotate.item_annotations(quads, items)
    return annotate.mention_dates(anns, items).select("msg_id", "resource_url", "entity_url", "mention_date")


def track_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate.track_annotations(decoded_feed(spark, tables_dir, _TRACK_TOPICS).quads)


def repoint_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    quads = decoded_feed(spark, tables_dir, _TRACK_TOPICS).quads
    segs = annotate.track_segments(quads)
    return annotate.repoint_annotations(annotate.track_annotations(quads, segs), segs)


def latest_segment_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    quads = decoded_feed(spark, tables_dir, _TRACK_TOPICS).quads
    segs = annotate.track_segments(quads)
    return annotate.latest_segment_date(annotate.track_annotations(quads, segs), segs)


def union_resources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate.union_resources(decoded_feed(spark, tables_dir).quads)


def article_entity_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate.article_entity_mentions(decoded_feed(spark, tables_dir, [vocab.TOPIC_NEWS]).quads)


# ---------------------------------------------------------------------------
# Feed counters
# ---------------------------------------------------------------------------

def message_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed_df = tables.feed(spark, tables_dir)
    dec = DecodedFeed(feed_df)
    return metrics.message_counters(feed_df, dec.all_status, dec.all_quads)


def feed_key_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed_df = tables.feed(spark, tables_dir)
    return metrics.feed_key_load(feed_df, DecodedFeed(feed_df).all_status)


def replayed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.replayed_messages(tables.feed(spark, tables_dir))


def publication_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dec = decoded_feed(spark, tables_dir)
    pub = extract.publication_date(extract.records(dec.all_quads))
    return metrics.publication_latency(pub, dec.all_status)
