"""Typed records from decoded quads: media items, articles, posts, programmes and segments.

Every operator here is a set of joins and aggregations keyed by ``msg_id``
plus a node, so lookups never cross messages.  Fields are pivoted out of the
quads with one conditional aggregation per node instead of one join per field.
The per-message caps are ``row_number``/``dense_rank`` filters that Spark plans
as a ``WindowGroupLimit`` ahead of the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaflow import vocab
from mediaflow.functions.literals import as_double, as_timestamp

IRI_KIND = "iri"
LITERAL_KIND = "literal"
# 9999-12-31T23:59:59.999Z in epoch milliseconds.
LAST_MS = 253_402_300_799_999


def _is_blank(col: Column) -> Column:
    return col.startswith("_:")


def on_topics(quads: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    if topics is None:
        return quads
    return quads.where(F.col("topic").isin(list(topics)))


def _pick(pred: str, kind: str | None = None) -> Column:
    """Smallest (by code points) object of a predicate within a node group."""
    cond = F.col("predicate") == pred
    if kind is not None:
        cond = cond & (F.col("object_kind") == kind)
    return F.min(F.when(cond, F.col("object")))


# ---------------------------------------------------------------------------
# Media items
# ---------------------------------------------------------------------------

def media_candidates(quads: DataFrame, known_types: Sequence[str] = vocab.MEDIA_TYPES) -> DataFrame:
    """Distinct (msg_id, url, type_iri) for IRI subjects typed with a known media type."""
    return (
        quads.where(
            (F.col("predicate") == vocab.RDF_TYPE)
            & F.col("object").isin(list(known_types))
            & ~_is_blank(F.col("subject"))
        )
        .select("msg_id", F.col("subject").alias("url"), F.col("object").alias("type_iri"))
        .distinct()
    )


def numbered_items(quads: DataFrame, known_types: Sequence[str] = vocab.MEDIA_TYPES) -> DataFrame:
    """Every media item with ``position``, the place of its URL among the item URLs of its message."""
    w = Window.partitionBy("msg_id").orderBy("url")
    return media_candidates(quads, known_types).withColumn("position", F.dense_rank().over(w))


def within_cap(numbered: DataFrame, cap: int) -> DataFrame:
    """The first ``cap`` items or segments of each message, without their ``position``."""
    return numbered.where(F.col("position") <= cap).drop("position")


def media_items(
    quads: DataFrame,
    types: Sequence[str] | None = None,
    cap: int = vocab.ITEM_CAP,
    known_types: Sequence[str] = vocab.MEDIA_TYPES,
) -> DataFrame:
    """Media items of the requested types among each message's first ``cap`` item URLs.

    The cap applies to all known media types together, ordered by URL; the
    type filter comes after it.  An empty ``types`` list gives no rows.
    """
    types = list(known_types) if types is None else list(types)
    if not types:
        return media_candidates(quads, known_types).limit(0)
    return within_cap(numbered_items(quads, known_types), cap).where(F.col("type_iri").isin(types))


def _item_fields(quads: DataFrame, type_iri: str, fields: dict[str, Column]) -> DataFrame:
    """Every item of a type with its ``position`` and the fields read from its properties."""
    items = numbered_items(quads).where(F.col("type_iri") == type_iri).drop("type_iri")
    preds = sorted({p for p in _FIELD_PREDICATES})
    props = (
        quads.where(F.col("predicate").isin(preds))
        .join(items.select("msg_id", F.col("url").alias("subject")), ["msg_id", "subject"], "left_semi")
        .groupBy("msg_id", "subject")
        .agg(*[c.alias(name) for name, c in fields.items()])
        .withColumnRenamed("subject", "url")
    )
    return items.join(props, ["msg_id", "url"], "left")


_FIELD_PREDICATES = (
    vocab.CREATED, vocab.TITLE, vocab.LANGUAGE, vocab.CONTENT, vocab.SOURCE,
    vocab.RELATED, vocab.TOPIC, vocab.DESCRIPTION,
)


def numbered_news(quads: DataFrame, topics: Sequence[str] | None = (vocab.TOPIC_NEWS,)) -> DataFrame:
    """One row per (message, article) with its created date, text fields, source, related and topics."""
    q = on_topics(quads, topics)
    rows = _item_fields(q, vocab.NEWS_ARTICLE, {
        "created_text": _pick(vocab.CREATED, LITERAL_KIND),
        "title": _pick(vocab.TITLE, LITERAL_KIND),
        "content": _pick(vocab.CONTENT, LITERAL_KIND),
        "lang": _pick(vocab.LANGUAGE, LITERAL_KIND),
        "source": _pick(vocab.SOURCE, IRI_KIND),
        "related": _pick(vocab.RELATED, IRI_KIND),
        "topics": F.sort_array(F.collect_set(
            F.when((F.col("predicate") == vocab.TOPIC) & (F.col("object_kind") == IRI_KIND), F.col("object")))),
    })
    return rows.select(
        "msg_id", "url", as_timestamp("created_text").alias("created"), "title", "content", "lang",
        "source", "related", F.coalesce("topics", F.array().cast("array<string>")).alias("topics"), "position",
    )


def extract_news(quads: DataFrame, cap: int = vocab.ITEM_CAP) -> DataFrame:
    """Articles among the first ``cap`` items of each message."""
    return within_cap(numbered_news(quads), cap)


def numbered_microposts(quads: DataFrame, topics: Sequence[str] | None = (vocab.TOPIC_SOCIAL,)) -> DataFrame:
    """One row per (message, post) with created date, language and text."""
    q = on_topics(quads, topics)
    rows = _item_fields(q, vocab.MICRO_POST, {
        "created_text": _pick(vocab.CREATED, LITERAL_KIND),
        "lang": _pick(vocab.LANGUAGE, LITERAL_KIND),
        "content": _pick(vocab.CONTENT, LITERAL_KIND),
    })
    return rows.select("msg_id", "url", as_timestamp("created_text").alias("created"), "lang", "content", "position")


def extract_microposts(quads: DataFrame, cap: int = vocab.ITEM_CAP) -> DataFrame:
    """Posts among the first ``cap`` items of each message."""
    return within_cap(numbered_microposts(quads), cap)


def numbered_tv_programs(quads: DataFrame, topics: Sequence[str] | None = (vocab.TOPIC_EPG,)) -> DataFrame:
    """One row per (message, programme-guide entry) with broadcast date, title and description."""
    q = on_topics(quads, topics)
    rows = _item_fields(q, vocab.MEDIA_RESOURCE, {
        "created_text": _pick(vocab.CREATED, LITERAL_KIND),
        "title": _pick(vocab.TITLE, LITERAL_KIND),
        "description": _pick(vocab.DESCRIPTION, LITERAL_KIND),
    })
    return rows.select("msg_id", "url", as_timestamp("created_text").alias("broadcast_date"), "title", "description",
                       "position")


def extract_tv_programs(quads: DataFrame, cap: int = vocab.ITEM_CAP) -> DataFrame:
    """Programme-guide entries among the first ``cap`` items of each message."""
    return within_cap(numbered_tv_programs(quads), cap)


# ---------------------------------------------------------------------------
# Segments
# ---------------------------------------------------------------------------

def tracks(quads: DataFrame, track_type: str, suffix: str) -> DataFrame:
    """(msg_id, track_url, program_url) for IRI subjects of the track type ending in the suffix."""
    return (
        quads.where(
            (F.col("predicate") == vocab.RDF_TYPE)
            & (F.col("object") == track_type)
            & F.col("subject").endswith(suffix)
            & ~_is_blank(F.col("subject"))
        )
        .select("msg_id", F.col("subject").alias("track_url"))
        .distinct()
        .withColumn("program_url", F.expr(f"substring(track_url, 1, length(track_url) - {len(suffix)})"))
    )


def _track_languages(quads: DataFrame, trk: DataFrame) -> DataFrame:
    links = quads.where(F.col("predicate") == vocab.HAS_LANGUAGE).select(
        "msg_id", F.col("subject").alias("track_url"), F.col("object").alias("node"))
    links = links.join(trk.select("msg_id", "track_url"), ["msg_id", "track_url"], "left_semi")
    labels = quads.where(F.col("predicate") == vocab.RDFS_LABEL).select(
        "msg_id", F.col("subject").alias("node"), F.col("object").alias("label"))
    return links.join(labels, ["msg_id", "node"]).groupBy("msg_id", "track_url").agg(F.min("label").alias("lang"))


def segment_url(track: Column, channel: Column, start: Column, position: Column) -> Column:
    """``<track>/<channel or ->/<start epoch ms>``, or ``p<position>`` when there is no start."""
    tail = F.when(start.isNotNull(), F.unix_millis(start).cast("string")).otherwise(
        F.concat(F.lit("p"), F.coalesce(position.cast("bigint").cast("string"), F.lit(""))))
    return F.concat(track, F.lit("/"), F.coalesce(channel, F.lit("-")), F.lit("/"), tail)


def _one_per_url(segs: DataFrame, extra_order: Sequence[str]) -> DataFrame:
    """Keep one segment per (msg_id, url): the smallest text, then the other fields."""
    w = Window.partitionBy("msg_id", "url").orderBy(
        F.col("text").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in extra_order])
    return segs.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def numbered_segments(segs: DataFrame) -> DataFrame:
    """Segments with ``position``, their place by url among those of their message."""
    return segs.withColumn("position", F.row_number().over(Window.partitionBy("msg_id").orderBy("url")))


def _track_segments(
    quads: DataFrame, track_type: str, suffix: str, link_pred: str, text_pred: str, with_engine: bool
) -> DataFrame:
    trk = tracks(quads, track_type, suffix)
    links = quads.where(F.col("predicate") == link_pred).select(
        "msg_id", F.col("subject").alias("track_url"), F.col("object").alias("node"))
    links = links.join(trk, ["msg_id", "track_url"])
    preds = [vocab.HAS_START_TIME, vocab.HAS_STREAM_POSITION, text_pred, vocab.HAS_CHANNEL]
    aggs = [
        _pick(vocab.HAS_START_TIME).alias("start_text"),
        _pick(vocab.HAS_STREAM_POSITION).alias("position_text"),
        _pick(text_pred, LITERAL_KIND).alias("text"),
        _pick(vocab.HAS_CHANNEL, LITERAL_KIND).alias("channel"),
    ]
    if with_engine:
        preds.append(vocab.HAS_ASR_ENGINE)
        aggs.append(_pick(vocab.HAS_ASR_ENGINE, IRI_KIND).alias("engine"))
    props = (
        quads.where(F.col("predicate").isin(preds))
        .groupBy("msg_id", F.col("subject").alias("node"))
        .agg(*aggs)
    )
    segs = links.join(props, ["msg_id", "node"], "left").join(_track_languages(quads, trk), ["msg_id", "track_url"], "left")
    cols = [
        "msg_id", "program_url", "track_url",
        as_timestamp("start_text").alias("start_time"),
        as_double("position_text").alias("stream_position"),
        "text", "lang",
    ]
    if with_engine:
        cols.append("engine")
    cols.append("channel")
    segs = segs.select(*cols).distinct()
    segs = segs.withColumn("url", segment_url(F.col("track_url"), F.col("channel"), F.col("start_time"), F.col("stream_position")))
    order = ["stream_position", "lang", "channel", "program_url"] + (["engine"] if with_engine else [])
    out = ["msg_id", "url", "program_url", "track_url", "start_time", "stream_position", "text", "lang"]
    if with_engine:
        out.append("engine")
    out.append("channel")
    return _one_per_url(segs, order).select(*out)


def subtitle_segments(quads: DataFrame, topics: Sequence[str] | None = (vocab.TOPIC_SUBTITLES,)) -> DataFrame:
    """Distinct subtitle segments per message, before the per-message cap."""
    return _track_segments(on_topics(quads, topics), vocab.SUBTITLE_TRACK, "/subtitles",
                           vocab.HAS_SUBTITLES, vocab.HAS_SUBTITLE_TEXT, with_engine=False)


def asr_segments(quads: DataFrame, topics: Sequence[str] | None = (vocab.TOPIC_ASR,)) -> DataFrame:
    """Distinct recognised-speech segments per message, before the per-message cap."""
    return _track_segments(on_topics(quads, topics), vocab.AUDIO_TRACK, "/audio",
                           vocab.HAS_RECOGNISED_SPEECH, vocab.HAS_ASR_TEXT, with_engine=True)


def ocr_segments(
    quads: DataFrame,
    topics: Sequence[str] | None = (vocab.TOPIC_OCR,),
    seconds_per_position: float = vocab.OCR_SECONDS_PER_POSITION,
    epoch_offset_seconds: float = vocab.OCR_EPOCH_OFFSET_SECONDS,
) -> DataFrame:
    """On-screen text segments per message, before the cap.

    Each ``sioc:content`` literal ``<digits>,<text>`` of a video track linked by
    ``ma:hasTrack`` is a segment; its start is derived from the position.
    """
    q = on_topics(quads, topics)
    video = q.where((F.col("predicate") == vocab.RDF_TYPE) & (F.col("object") == vocab.VIDEO_TRACK)).select(
        "msg_id", F.col("subject").alias("track_url")).distinct()
    has_track = q.where(F.col("predicate") == vocab.HAS_TRACK).select(
        "msg_id", F.col("subject").alias("program_url"), F.col("object").alias("track_url")
    ).join(video, ["msg_id", "track_url"], "left_semi")
    pattern = r"(?s)^(\d+),(.*)$"
    content = q.where((F.col("predicate") == vocab.CONTENT) & (F.col("object_kind") == LITERAL_KIND)).select(
        "msg_id", F.col("subject").alias("track_url"), F.col("object").alias("literal"))
    content = content.where(F.col("literal").rlike(pattern))
    segs = has_track.join(content, ["msg_id", "track_url"]).select(
        "msg_id", "program_url", "track_url",
        F.regexp_extract("literal", pattern, 1).alias("digits"),
        F.regexp_extract("literal", pattern, 2).alias("text"),
    ).distinct().withColumn("stream_position", F.col("digits").cast("double"))
    start_ms = ((F.col("stream_position") * F.lit(seconds_per_position) + F.lit(epoch_offset_seconds)) * 1000).try_cast("bigint")
    start_ms = F.when(start_ms.between(0, LAST_MS), start_ms)  # a position behind the last date gives no start
    segs = segs.withColumn("start_time", F.timestamp_millis(start_ms))
    segs = segs.withColumn("url", F.concat("track_url", F.lit("/-/"), F.coalesce(start_ms.cast("string"), F.concat(F.lit("p"), "digits"))))
    return _one_per_url(segs, ["stream_position", "program_url"]).select(
        "msg_id", "url", "program_url", "track_url", "start_time", "stream_position", "text")


def extract_subtitles(quads: DataFrame, cap: int = vocab.SEGMENT_CAP) -> DataFrame:
    """Subtitle segments, at most ``cap`` per message by url."""
    return within_cap(numbered_segments(subtitle_segments(quads)), cap)


def extract_asr(quads: DataFrame, cap: int = vocab.SEGMENT_CAP) -> DataFrame:
    """Recognised-speech segments, at most ``cap`` per message by url."""
    return within_cap(numbered_segments(asr_segments(quads)), cap)


def extract_ocr(quads: DataFrame, cap: int = vocab.SEGMENT_CAP) -> DataFrame:
    """On-screen text segments, at most ``cap`` per message by url."""
    return within_cap(numbered_segments(ocr_segments(quads)), cap)


def programme_detail_nodes(quads: DataFrame) -> DataFrame:
    """Every programme detail that speech messages attach to an audio track: (msg_id, program_url, title, channel,
    scheduled_start, image_url).

    Several values of one detail give the smallest.
    """
    trk = tracks(quads, vocab.AUDIO_TRACK, "/audio")
    links = quads.where(F.col("predicate") == vocab.HAS_PROG_DETAIL).select(
        "msg_id", F.col("subject").alias("track_url"), F.col("object").alias("node")).join(trk, ["msg_id", "track_url"])
    preds = [vocab.HAS_PD_TITLE, vocab.HAS_PD_SOURCE, vocab.HAS_PD_START_TIME, vocab.HAS_PD_IMAGE_URL]
    props = quads.where(F.col("predicate").isin(preds)).groupBy("msg_id", F.col("subject").alias("node")).agg(
        _pick(vocab.HAS_PD_TITLE, LITERAL_KIND).alias("title"),
        _pick(vocab.HAS_PD_SOURCE, LITERAL_KIND).alias("channel"),
        _pick(vocab.HAS_PD_START_TIME).alias("start_text"),
        _pick(vocab.HAS_PD_IMAGE_URL).alias("image_url"),
    )
    return links.join(props, ["msg_id", "node"], "left").select(
        "msg_id", "program_url", "title", "channel", as_timestamp("start_text").alias("scheduled_start"), "image_url")


def programme_details(quads: DataFrame) -> DataFrame:
    """Programme details in speech messages: one row per (message, programme), with the smallest of each value."""
    return programme_detail_nodes(quads).groupBy("msg_id", F.col("program_url").alias("url")).agg(
        F.min("title").alias("title"), F.min("channel").alias("source"), F.min("scheduled_start").alias("scheduled_start"),
        F.min("image_url").alias("image"))


# ---------------------------------------------------------------------------
# Per-message counts and publication dates
# ---------------------------------------------------------------------------

def cap_per_message(quads: DataFrame, status: DataFrame,
                    item_cap: int = vocab.ITEM_CAP, segment_cap: int = vocab.SEGMENT_CAP) -> DataFrame:
    """Per decoded message: items and segments before the caps and how many the caps keep."""
    items = media_candidates(quads).groupBy("msg_id").agg(F.count_distinct("url").alias("items"))
    seg_urls = (
        subtitle_segments(quads).select("msg_id", "url")
        .unionByName(asr_segments(quads).select("msg_id", "url"))
        .unionByName(ocr_segments(quads).select("msg_id", "url"))
    )
    segs = seg_urls.groupBy("msg_id").agg(F.count_distinct("url").alias("segments"))
    decoded = status.where(F.col("reason").isNull()).select("msg_id")
    out = decoded.join(items, "msg_id", "left").join(segs, "msg_id", "left").fillna(0, ["items", "segments"])
    return out.select(
        "msg_id",
        F.col("items").cast("bigint").alias("items"),
        F.least(F.col("items"), F.lit(item_cap)).cast("bigint").alias("kept_items"),
        F.col("segments").cast("bigint").alias("segments"),
        F.least(F.col("segments"), F.lit(segment_cap)).cast("bigint").alias("kept_segments"),
    )


def records(quads: DataFrame) -> dict[str, DataFrame]:
    """The six record types extracted from one set of quads, keyed by record type."""
    return {
        "news": extract_news(quads),
        "post": extract_microposts(quads),
        "program": extract_tv_programs(quads),
        "subtitle": extract_subtitles(quads),
        "asr": extract_asr(quads),
        "ocr": extract_ocr(quads),
    }


_DATE_COLUMN = {
    "news": "created", "post": "created", "program": "broadcast_date",
    "subtitle": "start_time", "asr": "start_time", "ocr": "start_time",
}


def publication_date(recs: dict[str, DataFrame]) -> DataFrame:
    """(record_type, msg_id, url, pub_date) over the six record types."""
    parts = [
        df.select(F.lit(t).alias("record_type"), "msg_id", "url", F.col(_DATE_COLUMN[t]).alias("pub_date"))
        for t, df in recs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
