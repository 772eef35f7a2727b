"""Ingestion counters: per feed, per message key, per record type, and publication latency.

Counters cover *every* delivery.  Each distinct payload of a message is decoded
once (see ``sources.messages.payload_variants``) and its counts are weighted by
the number of deliveries that carried it, so repeats cost nothing extra.  The
decoded status rows carry each payload's topic, ``copies``, ``variant`` and
``delivered_at`` (arrival times of its deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.operators import extract
from mediaflow.sources.messages import deliveries, message_id_of, utf8_text


def _per_variant(status: DataFrame, quads: DataFrame) -> DataFrame:
    """Per decoded payload (msg_key): topic, copies, failed flag, named graphs, quads and media items."""
    items = extract.media_candidates(quads).groupBy("msg_id").agg(F.count_distinct("url").alias("media_items"))
    return status.join(items, "msg_id", "left").select(
        F.col("msg_id").alias("msg_key"),
        "topic",
        "copies",
        F.col("reason").isNotNull().alias("failed"),
        F.coalesce("n_graphs", F.lit(0)).alias("named_graphs"),
        F.coalesce("n_quads", F.lit(0)).alias("quads"),
        F.coalesce("media_items", F.lit(0)).alias("media_items"),
    )


def message_counters(feed: DataFrame, status: DataFrame, quads: DataFrame) -> DataFrame:
    """Per topic: messages, bytes, failed, empty datasets, named graphs, quads and media items.

    ``status`` and ``quads`` are the decoded payload variants keyed by msg_key,
    with ``copies`` on the status rows; every count is weighted by copies.
    """
    per = _per_variant(status, quads)
    weighted = per.groupBy("topic").agg(
        F.sum(F.when(F.col("failed"), F.col("copies")).otherwise(0)).alias("failed"),
        F.sum(F.col("named_graphs") * F.col("copies")).alias("named_graphs"),
        F.sum(F.col("quads") * F.col("copies")).alias("quads"),
        F.sum(F.col("media_items") * F.col("copies")).alias("media_items"),
    )
    raw = feed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes"),
    )
    out = raw.join(weighted, "topic", "left")
    return out.select(
        "topic",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("messages", "bytes", "failed")],
        F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("null_datasets"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("named_graphs", "quads", "media_items")],
    )


def feed_key_load(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Per (topic, key_text): messages, bytes, failed deliveries, first and last arrival.

    ``status`` rows of the payload variants carry ``variant``; a delivery failed
    when its payload variant was rejected.  A hot key is only a grouping key
    here; partial aggregation folds its rows on the map side before the shuffle.
    """
    failed = status.where(F.col("reason").isNotNull()).select(
        message_id_of("msg_id").alias("msg_id"), "variant", F.lit(1).alias("_failed"))
    d = deliveries(feed).join(failed, ["msg_id", "variant"], "left")
    return d.groupBy("topic", utf8_text("key").alias("key_text")).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
        F.sum(F.coalesce("_failed", F.lit(0))).cast("bigint").alias("failed"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def replayed_messages(feed: DataFrame) -> DataFrame:
    """Messages delivered more than once: count, arrival span and whether every payload is byte-equal."""
    d = deliveries(feed)
    g = d.groupBy("msg_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count("value").alias("_nonnull"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    ).where(F.col("deliveries") > 1)
    same = (F.col("_nonnull") == 0) | ((F.col("_nonnull") == F.col("deliveries")) & (F.col("_min") == F.col("_max")))
    return g.select("msg_id", "deliveries", "first_received", "last_received", same.alias("same_payload"))


def publication_latency(pub_dates: DataFrame, status: DataFrame) -> DataFrame:
    """Per topic: strict (delays >= 0) and lenient mean delay in ms, integer division, 0 when empty.

    ``pub_dates`` are publication_date rows keyed by msg_key; ``status`` rows of
    the payload variants carry ``delivered_at``, the arrival times of every
    delivery of that payload.  Each record is paired with each of them.
    """
    recs = pub_dates.where(F.col("pub_date").isNotNull()).select(F.col("msg_id").alias("msg_key"), "pub_date")
    arrivals = status.select(F.col("msg_id").alias("msg_key"), "topic", F.explode("delivered_at").alias("received_at"))
    per_delivery = arrivals.groupBy("msg_key", "topic", "received_at").agg(F.count(F.lit(1)).alias("n"))
    j = recs.join(per_delivery, "msg_key")
    delay = F.unix_millis("received_at") - F.unix_millis("pub_date")
    agg = j.groupBy("topic").agg(
        F.sum(F.when(delay >= 0, delay * F.col("n"))).alias("s_sum"),
        F.sum(F.when(delay >= 0, F.col("n"))).alias("s_n"),
        F.sum(delay * F.col("n")).alias("l_sum"),
        F.sum(F.col("n")).alias("l_n"),
    )
    topics = status.select("topic").distinct()
    out = topics.join(agg, "topic", "left")
    return out.select(
        "topic",
        F.coalesce(F.expr("s_sum div nullif(s_n, 0)"), F.lit(0)).cast("bigint").alias("strict_mean"),
        F.coalesce("s_n", F.lit(0)).cast("bigint").alias("strict_n"),
        F.coalesce(F.expr("l_sum div nullif(l_n, 0)"), F.lit(0)).cast("bigint").alias("lenient_mean"),
        F.coalesce("l_n", F.lit(0)).cast("bigint").alias("lenient_n"),
    )


def canonicalisation_metrics(canonical: DataFrame, links: DataFrame) -> DataFrame:
    """One row: seen, mapped, changed and dropped, from stored IRIs and incoming wiki links.

    ``canonical`` is (entity_url, canonical, changed); ``links`` is (link, entity_url).
    """
    stored = canonical.agg(F.count(F.lit(1)).alias("n_stored"), F.count_if("changed").alias("changed"))
    n_links = links.select(F.count(F.lit(1))).scalar()
    mapped = links.select(F.count_if(F.col("entity_url").isNotNull())).scalar()
    dropped = links.select(F.count_if(F.col("entity_url").isNull())).scalar()
    return stored.select(
        (F.col("n_stored") + n_links).cast("bigint").alias("seen"),
        mapped.cast("bigint").alias("mapped"),
        F.col("changed").cast("bigint").alias("changed"),
        dropped.cast("bigint").alias("dropped"),
    )


def feed_outages(feed: DataFrame, min_minutes: int = 60) -> DataFrame:
    """(topic, silent_from, silent_to, minutes, ongoing): stretches of more than ``min_minutes`` without an arrival.

    A topic that is silent until the last arrival of any topic has an ``ongoing`` outage.  Arrivals are first reduced
    to the first and last of each topic and time bin.  No outage fits into a bin, so only
    the neighbours among these few rows have to be compared, however many messages a feed has.
    """
    length = min_minutes * 60_000_000
    bins = feed.groupBy("topic", F.floor(F.unix_micros("received_at") / max(length, 1)).alias("bin")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    end = feed.agg(F.max("received_at")).scalar()
    following = F.lead("first").over(Window.partitionBy("topic").orderBy("bin"))
    gaps = bins.select("topic", F.col("last").alias("silent_from"), F.coalesce(following, end).alias("silent_to"), following.isNull().alias("ongoing"))
    silence = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    return gaps.where(silence > length).select("topic", "silent_from", "silent_to", F.floor(silence / 60_000_000).alias("minutes"), "ongoing")
