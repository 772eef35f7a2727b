"""Rolling-window retention over the stored media, segment and mention tables.

The cutoff is a one-row global aggregate that later filters use as a scalar
subquery (``DataFrame.scalar()``), so no value goes through the Spark driver
and no cross join is planned.  Rows are only ever *flagged* here; writing the
survivors is left to the retention job, which keeps the children-first order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_KEEP_MINUTES = 10_080
DEFAULT_SEGMENT_OFFSET_MINUTES = 180
TABLE_ORDER = ("subtitles", "ocr", "asr", "annotations", "programs", "news", "posts")
SEGMENT_TABLES = {"subtitle": "subtitles", "ocr": "ocr", "asr": "asr"}
MEDIA_TABLES = {"program": "programs", "news": "news", "post": "posts"}


def now_column(now: dt.datetime | str | Column | None) -> Column:
    """A timestamp column for ``now``; None means the current time of the query."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, str):
        return F.lit(now).cast("timestamp")
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")


def shift_minutes(ts: Column, minutes: int | Column) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), m, F.lit(0))


def shift_days(ts: Column, days: int | Column) -> Column:
    """Add whole 24-hour days, ignoring calendar shifts."""
    d = days if isinstance(days, Column) else F.lit(int(days))
    return ts + F.make_dt_interval(d, F.lit(0), F.lit(0), F.lit(0))


def earlier(a: Column, b: Column) -> Column:
    """The earlier of two dates; null only when both are null."""
    return F.least(a, b)


def retention_cutoff(
    media: DataFrame,
    now=None,
    keep_minutes: int = DEFAULT_KEEP_MINUTES,
    segment_offset_minutes: int = DEFAULT_SEGMENT_OFFSET_MINUTES,
) -> DataFrame:
    """One row: the newest post, article and programme, the cutoff and the segment cutoff.

    A kind with no dated row counts as ``now``, so a stalled feed holds back
    all deletion.
    """
    n = now_column(now)

    def newest(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("created")))

    agg = media.agg(newest("post").alias("p"), newest("news").alias("a"), newest("program").alias("g"))
    out = agg.select(
        F.coalesce("p", n).alias("newest_post"),
        F.coalesce("a", n).alias("newest_news"),
        F.coalesce("g", n).alias("newest_program"),
    )
    shared = F.least(n, F.col("newest_post"), F.col("newest_news"), F.col("newest_program"))
    cutoff = shift_minutes(shared, -int(keep_minutes))
    return out.select("*", cutoff.alias("cutoff")).select(
        "*", shift_minutes(F.col("cutoff"), int(segment_offset_minutes)).alias("segment_cutoff"))


def cutoffs(media: DataFrame, now=None, keep_minutes: int = DEFAULT_KEEP_MINUTES,
            segment_offset_minutes: int = DEFAULT_SEGMENT_OFFSET_MINUTES) -> tuple[Column, Column]:
    """(cutoff, segment_cutoff) as scalar-subquery columns."""
    c = retention_cutoff(media, now, keep_minutes, segment_offset_minutes)
    return c.select("cutoff").scalar(), c.select("segment_cutoff").scalar()


def expire_media_items(media: DataFrame, cutoff: Column) -> DataFrame:
    """Surviving media rows: undated, or dated after the cutoff."""
    return media.where(F.col("created").isNull() | (F.col("created") > cutoff))


def expired_media(media: DataFrame, cutoff: Column) -> DataFrame:
    return media.where(F.col("created") <= cutoff)


def expire_segments(segments: DataFrame, segment_cutoff: Column) -> DataFrame:
    """Segments a run removes by date: start at or before the segment cutoff (null never)."""
    return segments.where(F.col("start_time") <= segment_cutoff)


def expire_annotations(mentions: DataFrame, cutoff: Column) -> DataFrame:
    """Surviving annotations by insertion date; the mention date plays no part."""
    return mentions.where(F.col("insertion_date").isNull() | (F.col("insertion_date") > cutoff))


def expired_programs(media: DataFrame, cutoff: Column) -> DataFrame:
    return media.where((F.col("kind") == "program") & (F.col("created") <= cutoff)).select(
        F.col("url").alias("program_url")).distinct()


def cascade_segments(segments: DataFrame, media: DataFrame, cutoff: Column, kinds) -> DataFrame:
    """Segments of the given kinds whose programme expired, matched exactly on program_url."""
    segs = segments.where(F.col("kind").isin(list(kinds)))
    return segs.join(expired_programs(media, cutoff), "program_url", "left_semi")


def expired_resources(media: DataFrame, cutoff: Column) -> DataFrame:
    """(resource_url, group_name): expired posts and articles, and the subtitle and audio tracks of expired programmes."""
    exp = expired_media(media, cutoff)
    tracks = F.explode(F.array(F.lit("subtitles"), F.lit("audio")))
    return exp.where(F.col("kind").isin("post", "news")).select(F.col("url").alias("resource_url"), F.col("kind").alias("group_name")).unionByName(
        exp.where(F.col("kind") == "program").select("url", tracks.alias("group_name")).select(
            F.concat("url", F.lit("/"), "group_name").alias("resource_url"), "group_name"))


def cascade_annotations(mentions: DataFrame, media: DataFrame, cutoff: Column) -> DataFrame:
    """Annotation counts per group pointing at expired posts, articles or programme tracks."""
    spark = mentions.sparkSession
    counts = mentions.select("resource_url").join(expired_resources(media, cutoff), "resource_url").groupBy("group_name").agg(
        F.count(F.lit(1)).alias("matched"))
    groups = spark.createDataFrame([(g,) for g in ("post", "news", "subtitles", "audio")], "group_name string")
    return groups.join(counts, "group_name", "left").select(
        "group_name", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))


def flag_mentions_by_item(mentions: DataFrame, media: DataFrame, cutoff: Column) -> DataFrame:
    """Annotations flagged if the item or track they point at expired, whenever they were stored."""
    gone = expired_resources(media, cutoff).select("resource_url").distinct().withColumn("_gone", F.lit(True))
    return mentions.join(gone, "resource_url", "left").select(
        *mentions.columns, F.lit(False).alias("by_date"), F.coalesce("_gone", F.lit(False)).alias("by_program"))


def flag_segments(segments: DataFrame, media: DataFrame, cutoff: Column, segment_cutoff: Column) -> DataFrame:
    """Segments with ``by_date`` and ``by_program`` flags; a date match wins over a programme match."""
    exp = expired_programs(media, cutoff).withColumn("_expired", F.lit(True))
    flagged = segments.join(exp, "program_url", "left")
    by_date = F.coalesce(F.col("start_time") <= segment_cutoff, F.lit(False))
    return flagged.select(
        *segments.columns,
        by_date.alias("by_date"),
        (~by_date & F.coalesce(F.col("_expired"), F.lit(False))).alias("by_program"),
    )


def flag_media(media: DataFrame, cutoff: Column, date_col: str = "created") -> DataFrame:
    return media.select("*", F.coalesce(F.col(date_col) <= cutoff, F.lit(False)).alias("by_date"),
                        F.lit(False).alias("by_program"))


def flag_mentions(mentions: DataFrame, cutoff: Column) -> DataFrame:
    return mentions.select("*", F.coalesce(F.col("insertion_date") <= cutoff, F.lit(False)).alias("by_date"),
                           F.lit(False).alias("by_program"))


def retention_report(
    segments_flagged: DataFrame, mentions_flagged: DataFrame, media_flagged: DataFrame, dry_run: bool
) -> DataFrame:
    """Per table: rows matched by date, by programme, and removed (0 on a dry run)."""
    spark = segments_flagged.sparkSession
    seg_name = F.create_map(*[x for k, v in SEGMENT_TABLES.items() for x in (F.lit(k), F.lit(v))])
    media_name = F.create_map(*[x for k, v in MEDIA_TABLES.items() for x in (F.lit(k), F.lit(v))])
    aggs = [F.count_if("by_date").alias("by_date"), F.count_if("by_program").alias("by_program")]
    parts = (
        segments_flagged.groupBy(seg_name[F.col("kind")].alias("table_name")).agg(*aggs)
        .unionByName(mentions_flagged.agg(*aggs).select(F.lit("annotations").alias("table_name"), "by_date", "by_program"))
        .unionByName(media_flagged.groupBy(media_name[F.col("kind")].alias("table_name")).agg(*aggs))
    )
    names = spark.createDataFrame([(i, t) for i, t in enumerate(TABLE_ORDER)], "ord int, table_name string")
    out = names.join(parts.where(F.col("table_name").isNotNull()), "table_name", "left").select(
        "ord", "table_name",
        F.coalesce("by_date", F.lit(0)).cast("bigint").alias("by_date"),
        F.coalesce("by_program", F.lit(0)).cast("bigint").alias("by_program"),
    )
    removed = F.lit(0).cast("bigint") if dry_run else (F.col("by_date") + F.col("by_program"))
    return out.select("ord", "table_name", "by_date", "by_program", removed.alias("removed")).orderBy("ord").drop("ord")


def survivors(flagged: DataFrame) -> DataFrame:
    """Rows a real run keeps, without the flag columns."""
    return flagged.where(~F.col("by_date") & ~F.col("by_program")).drop("by_date", "by_program")


def audit_record(report: DataFrame, cutoff_row: DataFrame, dry_run: bool,
                 started: dt.datetime, ended: dt.datetime) -> DataFrame:
    """One audit row: flags, cutoffs, per-table results (removed, or matched for a dry run), times.

    The report has seven rows, so collecting it into one map is bounded.
    """
    value = (F.col("by_date") + F.col("by_program")) if dry_run else F.col("removed")
    results = report.agg(
        F.map_from_entries(F.collect_list(F.struct("table_name", value.cast("bigint")))).alias("results"))
    return results.select(
        F.lit(bool(dry_run)).alias("is_dry_run"),
        cutoff_row.select("cutoff").scalar().alias("cutoff"),
        cutoff_row.select("segment_cutoff").scalar().alias("segment_cutoff"),
        "results",
        now_column(started).alias("started"),
        now_column(ended).alias("ended"),
    )
