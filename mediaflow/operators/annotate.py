"""Entity annotations of items and tracks, and their dates.

Annotations are blank nodes reached by ``mv:hasAnnotation``; each names
entities with ``mv:hasEntity`` links.  Only English wiki links map to the
knowledge base.  All joins are equi-joins on (msg_id, node) inside a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow import vocab
from mediaflow.functions.iri import wiki_to_entity
from mediaflow.functions.literals import as_double
from mediaflow.operators import extract


def _annotation_entities(quads: DataFrame, owners: DataFrame) -> DataFrame:
    """(msg_id, owner, entity_url, label, confidence): one row per owner and English entity.

    confidence is the highest among the owner's nodes naming the entity; the
    label comes from the node with the highest confidence, then the smallest label.
    """
    links = quads.where(F.col("predicate") == vocab.HAS_ANNOTATION).select(
        "msg_id", F.col("subject").alias("owner"), F.col("object").alias("node"))
    links = links.join(owners, ["msg_id", "owner"], "left_semi")
    entities = quads.where(
        (F.col("predicate") == vocab.HAS_ENTITY) & F.col("object").startswith(vocab.EN_WIKI)
    ).select("msg_id", F.col("subject").alias("node"), wiki_to_entity("object").alias("entity_url"))
    props = (
        quads.where(F.col("predicate").isin(vocab.HAS_CONFIDENCE, vocab.RDFS_LABEL))
        .groupBy("msg_id", F.col("subject").alias("node"))
        .agg(
            F.max(F.when(F.col("predicate") == vocab.HAS_CONFIDENCE, as_double("object"))).alias("confidence"),
            F.min(F.when(F.col("predicate") == vocab.RDFS_LABEL, F.col("object"))).alias("label"),
        )
    )
    joined = links.join(entities, ["msg_id", "node"]).join(props, ["msg_id", "node"], "left")
    rank = F.struct(
        F.col("confidence").isNull(), -F.col("confidence"), F.col("label").isNull(), F.col("label"))
    return joined.groupBy("msg_id", "owner", "entity_url").agg(
        F.min_by("label", rank).alias("label"),
        F.max("confidence").alias("confidence"),
    )


def annotated_items(quads: DataFrame) -> DataFrame:
    """Articles from newsfeed messages and posts from social messages (msg_id, url, created)."""
    news = extract.extract_news(quads).select("msg_id", "url", "created")
    posts = extract.extract_microposts(quads).select("msg_id", "url", "created")
    return news.unionByName(posts)


def item_annotations(quads: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """One row per (msg_id, resource_url, entity_url) for articles and posts."""
    items = annotated_items(quads) if items is None else items
    owners = items.select("msg_id", F.col("url").alias("owner"))
    ann = _annotation_entities(quads, owners)
    return ann.select("msg_id", F.col("owner").alias("resource_url"), "entity_url", "label", "confidence")


def mention_dates(annotations: DataFrame, items: DataFrame) -> DataFrame:
    """Each item annotation with the created date of its item in the same message."""
    dates = items.select("msg_id", F.col("url").alias("resource_url"), F.col("created").alias("mention_date"))
    dates = dates.groupBy("msg_id", "resource_url").agg(F.min("mention_date").alias("mention_date"))
    return annotations.join(dates, ["msg_id", "resource_url"], "left")


def track_segments(quads: DataFrame) -> DataFrame:
    """Capped subtitle and speech segments: (msg_id, segment_url, track_url, start_time)."""
    subs = extract.extract_subtitles(quads).select("msg_id", "url", "track_url", "start_time")
    asr = extract.extract_asr(quads).select("msg_id", "url", "track_url", "start_time")
    return subs.unionByName(asr).withColumnRenamed("url", "segment_url")


def track_annotations(quads: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Every annotation of a track, once per segment of that track in the same message."""
    segments = track_segments(quads) if segments is None else segments
    owners = segments.select("msg_id", F.col("track_url").alias("owner")).distinct()
    ann = _annotation_entities(quads, owners).withColumnRenamed("owner", "track_url")
    return segments.select("msg_id", "segment_url", "track_url").join(ann, ["msg_id", "track_url"]).select(
        "msg_id", "segment_url", "track_url", "entity_url", "label", "confidence")


def _message_segment_stats(segments: DataFrame) -> DataFrame:
    return segments.groupBy("msg_id").agg(
        F.count_distinct("segment_url").alias("n_segments"),
        F.min("segment_url").alias("first_segment"),
        F.max("start_time").alias("latest_start"),
    )


def repoint_annotations(track_anns: DataFrame, segments: DataFrame) -> DataFrame:
    """resource_url = the lone segment when the message has exactly one, else the track."""
    stats = _message_segment_stats(segments)
    return track_anns.join(stats, "msg_id", "left").select(
        "msg_id", "segment_url", "entity_url",
        F.when(F.col("n_segments") == 1, F.col("first_segment")).otherwise(F.col("track_url")).alias("resource_url"),
    )


def latest_segment_date(track_anns: DataFrame, segments: DataFrame) -> DataFrame:
    """mention_date = the latest segment start anywhere in the annotation's message."""
    stats = _message_segment_stats(segments)
    return track_anns.join(stats, "msg_id", "left").select(
        "msg_id", "segment_url", "entity_url", F.col("latest_start").alias("mention_date"))


def dated_track_annotations(track_anns: DataFrame, segments: DataFrame) -> DataFrame:
    """Track annotations repointed and dated in one pass: msg_id, segment_url, resource_url, entity_url,
    label, confidence, mention_date."""
    stats = _message_segment_stats(segments)
    return track_anns.join(stats, "msg_id", "left").select(
        "msg_id", "segment_url",
        F.when(F.col("n_segments") == 1, F.col("first_segment")).otherwise(F.col("track_url")).alias("resource_url"),
        "entity_url", "label", "confidence", F.col("latest_start").alias("mention_date"),
    )


def union_resources(quads: DataFrame) -> DataFrame:
    """All records of a batch in one typed frame: the six record types and their annotations."""
    recs = extract.records(quads)
    pub = extract.publication_date(recs).select("record_type", "msg_id", "url",
                                                F.lit(None).cast("string").alias("entity_url"), "pub_date")
    items = recs["news"].select("msg_id", "url", "created").unionByName(recs["post"].select("msg_id", "url", "created"))
    item_anns = mention_dates(item_annotations(quads, items), items).select(
        F.lit("annotation").alias("record_type"), "msg_id", F.col("resource_url").alias("url"), "entity_url",
        F.col("mention_date").alias("pub_date"))
    segs = (
        recs["subtitle"].select("msg_id", "url", "track_url", "start_time")
        .unionByName(recs["asr"].select("msg_id", "url", "track_url", "start_time"))
        .withColumnRenamed("url", "segment_url")
    )
    track_anns = dated_track_annotations(track_annotations(quads, segs), segs).select(
        F.lit("annotation").alias("record_type"), "msg_id", F.col("resource_url").alias("url"), "entity_url",
        F.col("mention_date").alias("pub_date"))
    return pub.unionByName(item_anns).unionByName(track_anns)


def article_entity_mentions(quads: DataFrame) -> DataFrame:
    """Distinct (article, entity) pairs over all newsfeed messages.

    Among the messages mentioning a pair, the one received last (ties: the
    greatest msg_id) gives its confidence and the article's created date.
    """
    q = extract.on_topics(quads, [vocab.TOPIC_NEWS])
    items = extract.extract_news(q).select("msg_id", "url", "created")
    anns = mention_dates(item_annotations(q, items), items)
    received = q.select("msg_id", "received_at").distinct()
    anns = anns.join(received, "msg_id")
    latest = F.struct("received_at", "msg_id")
    return anns.groupBy("resource_url", "entity_url").agg(
        F.max_by("confidence", latest).alias("confidence"),
        F.max_by("mention_date", latest).alias("mention_date"),
    )
