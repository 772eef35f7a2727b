"""Reader queries over the stored tables: date ranges, key lookups, transcripts, derived URLs.

These stand in for the date, key and text indexes of a document store.  Date
ranges filter on the event column (pushed into the Parquet scan), key lookups
are semi-joins against a key table (broadcast or sort-merge as AQE decides, with
skew splitting for hot keys), and top-k is a sort with a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaflow.functions.iri import audio_url, subtitles_url, video_url
from mediaflow.functions.ordering import distributed_row_number, top_k
from mediaflow.operators.retention import earlier, now_column, shift_days, shift_minutes


def _ts(v) -> Column:
    return now_column(v)


def recent_media(media: DataFrame, kind: str, start, end, k: int) -> DataFrame:
    """Media items of one kind created in [start, end], newest first, top k."""
    rows = media.where((F.col("kind") == kind) & F.col("created").between(_ts(start), _ts(end)))
    return top_k(rows, [F.col("created").desc(), F.col("url").asc()], k).select("rank", "url", "created", "title")


def recent_segments(segments: DataFrame, kind: str, start, end, k: int) -> DataFrame:
    """Segments of one kind starting in [start, end], newest first, top k."""
    rows = segments.where((F.col("kind") == kind) & F.col("start_time").between(_ts(start), _ts(end)))
    return top_k(rows, [F.col("start_time").desc(), F.col("url").asc()], k).select(
        "rank", "url", "program_url", "start_time", "text")


def _recent_annotations(mentions: DataFrame, date_col: str, start, end, k: int) -> DataFrame:
    rows = mentions.where(F.col(date_col).between(_ts(start), _ts(end))).select(
        "resource_url", "entity_url", date_col).distinct()
    order = [F.col(date_col).desc(), F.col("resource_url").asc_nulls_last(), F.col("entity_url").asc_nulls_last()]
    return top_k(rows, order, k).select("rank", "resource_url", "entity_url", date_col)


def recent_mentions(mentions: DataFrame, start, end, k: int) -> DataFrame:
    """Distinct annotations mentioned in [start, end], newest first, top k."""
    return _recent_annotations(mentions, "mention_date", start, end, k)


def recent_insertions(mentions: DataFrame, start, end, k: int) -> DataFrame:
    """Distinct annotations inserted in [start, end], newest first, top k."""
    return _recent_annotations(mentions, "insertion_date", start, end, k)


def _keys(keys: DataFrame | Sequence[str], name: str, spark) -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).alias(name)).distinct()
    return spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], f"{name} string")


def lookup_annotations_by_entity(mentions: DataFrame, entities: DataFrame | Sequence[str]) -> DataFrame:
    """All stored annotations whose entity_url is one of the given IRIs, repeats kept."""
    keys = _keys(entities, "entity_url", mentions.sparkSession)
    return mentions.join(keys, "entity_url", "left_semi").select(
        "resource_url", "entity_url", "label", "confidence", "mention_date", "insertion_date")


def lookup_annotations_by_resource(mentions: DataFrame, resources: DataFrame | Sequence[str]) -> DataFrame:
    """All stored annotations of the given resource URLs, repeats kept."""
    keys = _keys(resources, "resource_url", mentions.sparkSession)
    return mentions.join(keys, "resource_url", "left_semi").select(
        "resource_url", "entity_url", "confidence", "mention_date")


def lookup_segments_by_program(segments: DataFrame, programs: DataFrame | Sequence[str],
                               kinds: Sequence[str] = ("subtitle", "asr", "ocr")) -> DataFrame:
    """All segments of the given programmes (exact match) and kinds."""
    keys = _keys(programs, "program_url", segments.sparkSession)
    return segments.where(F.col("kind").isin(list(kinds))).join(keys, "program_url", "left_semi").select(
        "url", "kind", "program_url", "start_time", "text")


def program_transcript(segments: DataFrame, program: str | Column) -> DataFrame:
    """A programme's segments numbered in time order (nulls last), then position, kind, url."""
    p = F.lit(program) if isinstance(program, str) else program
    rows = segments.where(F.col("program_url") == p)
    order = [F.col("start_time").asc_nulls_last(), F.col("stream_position").asc_nulls_last(),
             F.col("kind").asc(), F.col("url").asc()]
    return distributed_row_number(rows, order, "seq").select("seq", "kind", "url", "start_time", "channel", "text")


def busiest_program(segments: DataFrame) -> Column:
    """The programme with the most segments (ties: smallest url), as a scalar subquery."""
    counts = segments.groupBy("program_url").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("program_url", F.struct(-F.col("n"), F.col("program_url")))).scalar()


def newest_item(media: DataFrame) -> DataFrame:
    """Per kind, the row with the greatest created (ties: greatest url); undated rows ignored."""
    order = F.struct("created", "url")
    return media.where(F.col("created").isNotNull()).groupBy("kind").agg(
        F.max_by("url", order).alias("url"), F.max("created").alias("created"))


def track_urls(media: DataFrame, segments: DataFrame) -> DataFrame:
    """Per stored programme: its subtitle, audio and video track URLs and its segment count."""
    progs = media.where(F.col("kind") == "program").select("url").distinct()
    counts = segments.groupBy(F.col("program_url").alias("url")).agg(F.count(F.lit(1)).alias("segments"))
    return progs.join(counts, "url", "left").select(
        "url", subtitles_url(F.col("url")).alias("subtitles_url"), audio_url(F.col("url")).alias("audio_url"),
        video_url(F.col("url")).alias("video_url"), F.coalesce("segments", F.lit(0)).cast("bigint").alias("segments"))


def shift_time(media: DataFrame, minutes: int, days: int) -> DataFrame:
    """created + minutes, created + days x 24 h, and the earlier of created and stored_at."""
    return media.select(
        "url",
        shift_minutes(F.col("created"), minutes).alias("plus_minutes"),
        shift_days(F.col("created"), days).alias("plus_days"),
        earlier(F.col("created"), F.col("stored_at")).alias("earlier"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def entity_mention_trend(mentions: DataFrame) -> DataFrame:
    """Per entity and UTC day of mention: mentions (repeats counted) and distinct annotated resources.

    Both counts combine map-side before the shuffle, so an entity that holds a
    large share of all mentions never sends its raw rows to one task.
    """
    rows = mentions.where(F.col("entity_url").isNotNull() & F.col("mention_date").isNotNull())
    return rows.groupBy("entity_url", utc_day(F.col("mention_date")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions"),
        F.count_distinct("resource_url").cast("bigint").alias("resources"),
    )


def source_activity(media: DataFrame) -> DataFrame:
    """Per news outlet and UTC day of creation: articles and their distinct lower-cased languages."""
    news = media.where((F.col("kind") == "news") & F.col("source").isNotNull() & F.col("created").isNotNull())
    return news.groupBy("source", utc_day(F.col("created")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        F.array_sort(F.collect_set(F.lower("lang"))).alias("languages"),
    )
