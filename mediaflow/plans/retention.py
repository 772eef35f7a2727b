"""Retention jobs: cutoffs, expiry by date, cascades from expired programmes, runs and audit.

``now`` is always a parameter so a run is repeatable.  When it is not given,
it is the latest ``stored_at`` of the media table, i.e. the time of the last
write, computed as a scalar subquery.  A real run works on a store: it
flags rows once, writes survivors children first (segments, annotations, then
programmes, news and posts), and appends one audit record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.operators import retention as ret
from mediaflow.plans import ingest, tables
from mediaflow.sources.store import Store, new_store_root

DEFAULT_KEEP = ret.DEFAULT_KEEP_MINUTES
DEFAULT_OFFSET = ret.DEFAULT_SEGMENT_OFFSET_MINUTES


def run_now(media: DataFrame, now=None) -> Column:
    """``now`` as a column; by default the latest ``stored_at`` of the media table."""
    if now is None:
        return media.agg(F.max("stored_at")).scalar()
    return ret.now_column(now)


def retention_cutoff_job(spark: SparkSession, tables_dir: str, now=None, keep_minutes: int = DEFAULT_KEEP,
                         segment_offset_minutes: int = DEFAULT_OFFSET) -> DataFrame:
    """One row: newest post, article and programme, the cutoff and the segment cutoff."""
    media = tables.media(spark, tables_dir)
    return ret.retention_cutoff(media, run_now(media, now), keep_minutes, segment_offset_minutes)


def _cutoffs(media: DataFrame, now, keep_minutes: int, offset: int) -> tuple[Column, Column]:
    return ret.cutoffs(media, run_now(media, now), keep_minutes, offset)


def expire_media_items_job(spark: SparkSession, tables_dir: str, now=None, keep_minutes: int = DEFAULT_KEEP,
                           dry_run: bool = True, store_root: str | None = None) -> DataFrame:
    """Media rows that survive the cutoff; a real run also rewrites the stored media table."""
    media = tables.media(spark, tables_dir)
    cutoff, _ = _cutoffs(media, now, keep_minutes, DEFAULT_OFFSET)
    kept = ret.expire_media_items(media, cutoff)
    store = Store(spark, store_root or new_store_root(spark, "retention"))
    store.append("expire_media_counts", expire_media_counts(media, cutoff, dry_run))
    if not dry_run:
        kept = store.write("media", kept)
    return kept.select("url", "kind", "created")


def expire_media_counts(media: DataFrame, cutoff: Column, dry_run: bool = True) -> DataFrame:
    """Per media kind: rows matched by date and rows removed (0 on a dry run)."""
    flagged = ret.flag_media(media, cutoff)
    out = flagged.groupBy("kind").agg(F.count_if("by_date").cast("bigint").alias("matched"))
    return out.select("kind", "matched", (F.lit(0).cast("bigint") if dry_run else F.col("matched")).alias("removed"))


def expire_segments_job(spark: SparkSession, tables_dir: str, now=None, keep_minutes: int = DEFAULT_KEEP,
                        segment_offset_minutes: int = DEFAULT_OFFSET, dry_run: bool = True,
                        store_root: str | None = None) -> DataFrame:
    """Segments a run removes by date; a real run also rewrites the segment table without them."""
    media = tables.media(spark, tables_dir)
    segs = tables.segments(spark, tables_dir)
    _, seg_cutoff = _cutoffs(media, now, keep_minutes, segment_offset_minutes)
    matched = ret.expire_segments(segs, seg_cutoff)
    if not dry_run:
        store = Store(spark, store_root or new_store_root(spark, "retention"))
        store.write("segments", segs.where(F.col("start_time").isNull() | (F.col("start_time") > seg_cutoff)))
    return matched.select("url", "kind", "start_time")


def expire_annotations_job(spark: SparkSession, tables_dir: str, now=None, keep_minutes: int = DEFAULT_KEEP,
                           dry_run: bool = True, store_root: str | None = None) -> DataFrame:
    """Annotations that survive by insertion date; a real run also rewrites the mention table."""
    media = tables.media(spark, tables_dir)
    cutoff, _ = _cutoffs(media, now, keep_minutes, DEFAULT_OFFSET)
    kept = ret.expire_annotations(tables.mentions(spark, tables_dir), cutoff)
    if not dry_run:
        store = Store(spark, store_root or new_store_root(spark, "retention"))
        kept = store.write("mentions", kept)
    return kept.select("resource_url", "entity_url", "insertion_date")


def cascade_subtitles_job(spark: SparkSession, tables_dir: str, now=None,
                          keep_minutes: int = DEFAULT_KEEP) -> DataFrame:
    """Subtitles whose programme expired, matched on the exact programme URL."""
    media = tables.media(spark, tables_dir)
    cutoff, _ = _cutoffs(media, now, keep_minutes, DEFAULT_OFFSET)
    return ret.cascade_segments(tables.segments(spark, tables_dir), media, cutoff, ["subtitle"]).select(
        "url", "program_url")


def cascade_recognitions_job(spark: SparkSession, tables_dir: str, now=None,
                             keep_minutes: int = DEFAULT_KEEP) -> DataFrame:
    """Speech and on-screen segments whose programme expired."""
    media = tables.media(spark, tables_dir)
    cutoff, _ = _cutoffs(media, now, keep_minutes, DEFAULT_OFFSET)
    return ret.cascade_segments(tables.segments(spark, tables_dir), media, cutoff, ["asr", "ocr"]).select(
        "url", "kind", "program_url")


def cascade_annotations_job(spark: SparkSession, tables_dir: str, now=None,
                            keep_minutes: int = DEFAULT_KEEP) -> DataFrame:
    """Annotation counts per group pointing at expired items or expired programmes' tracks."""
    media = tables.media(spark, tables_dir)
    cutoff, _ = _cutoffs(media, now, keep_minutes, DEFAULT_OFFSET)
    return ret.cascade_annotations(tables.mentions(spark, tables_dir), media, cutoff)


def seed_store(spark: SparkSession, tables_dir: str, store: Store) -> None:
    """Copy the media, segment and mention tables into a store that has none yet."""
    for name, df in (("media", tables.media(spark, tables_dir)), ("segments", tables.segments(spark, tables_dir)),
                     ("mentions", tables.mentions(spark, tables_dir))):
        if not store.exists(name):
            store.write(name, df)


def run_retention(store: Store, now=None, keep_minutes: int = DEFAULT_KEEP,
                  segment_offset_minutes: int = DEFAULT_OFFSET, dry_run: bool = True,
                  annotations_by_item: bool = False) -> DataFrame:
    """Apply retention to the store's media, segment and mention tables and return the report.

    Annotations expire by their insertion date or, with ``annotations_by_item``, together with the item or
    programme they point at.

    The flags are computed once from the current snapshots and kept in the
    report; survivors are written children first so a run that dies midway
    can be repeated to the same end state.  A dry run writes nothing but the
    audit record.
    """
    started = dt.datetime.now(dt.timezone.utc)
    media, segs, mentions = store.read("media"), store.read("segments"), store.read("mentions")
    now_col = run_now(media, now)
    cutoff_row = ret.retention_cutoff(media, now_col, keep_minutes, segment_offset_minutes)
    cutoff, seg_cutoff = ret.cutoffs(media, now_col, keep_minutes, segment_offset_minutes)
    f_segs = ret.flag_segments(segs, media, cutoff, seg_cutoff)
    f_ments = ret.flag_mentions_by_item(mentions, media, cutoff) if annotations_by_item else ret.flag_mentions(mentions, cutoff)
    f_media = ret.flag_media(media, cutoff)
    report = ret.retention_report(f_segs, f_ments, f_media, dry_run)
    report = store.write("retention_report", report)
    cutoff_row = store.write("retention_cutoff", cutoff_row)
    if not dry_run:
        store.write("segments", ret.survivors(f_segs))
        store.write("mentions", ret.survivors(f_ments))
        store.write("media", ret.survivors(f_media))
    audit = ret.audit_record(report, cutoff_row, dry_run, started, dt.datetime.now(dt.timezone.utc))
    store.append("prune_audit", audit)
    return report


def _ingested(store: Store, source: str) -> DataFrame:
    """All media or segment rows that ingestion keeps in tables of their own, as one table with their kind."""
    columns = {"media": ["url", "created", "stored_at"], "segments": ["url", "program_url", "start_time"]}[source]
    parts = [store.read(f.table).withColumnsRenamed({"broadcast_date": "created"}).select(F.lit(f.stored_kind).alias("kind"), *columns)
             for f in ingest.FEEDS.values() if f.store_source == source]
    return reduce(DataFrame.unionByName, parts)


def trim_ingested(store: Store, now=None, keep_minutes: int = DEFAULT_KEEP,
                  segment_offset_minutes: int = DEFAULT_OFFSET) -> DataFrame:
    """Apply retention to a store that ingestion filled with all feeds, and return the report.

    Expired rows also leave the records that ingestion keeps of each message and of replaced rows, so they
    come back only if their message is delivered again.  Those are trimmed before the table and
    children before parents, so a run that dies midway can be repeated.
    """
    started = dt.datetime.now(dt.timezone.utc)
    media, segs, mentions = _ingested(store, "media"), _ingested(store, "segments"), store.read(ingest.MENTIONS_TABLE)
    cutoff_row = store.write("retention_cutoff", ret.retention_cutoff(
        media, run_now(media, now), keep_minutes, segment_offset_minutes))
    cutoff, seg_cutoff = (cutoff_row.select(c).scalar() for c in ("cutoff", "segment_cutoff"))
    report = store.write("retention_report", ret.retention_report(
        ret.flag_segments(segs, media, cutoff, seg_cutoff), ret.flag_mentions(mentions, cutoff),
        ret.flag_media(media, cutoff), dry_run=False))

    def trim(table: str, key: list[str], flagged: Callable[[DataFrame], DataFrame]) -> None:
        rows = flagged(store.read(table))
        kept = ret.survivors(rows)
        gone = rows.where("by_date OR by_program").select(*key).distinct().join(kept.select(*key), key, "left_anti")
        for side in ingest.side_tables(store, table):
            store.write_buckets(side, ret.survivors(flagged(store.read(side))).join(gone, key, "left_anti"), key)
        store.write_buckets(table, kept, key)

    feeds = ingest.FEEDS.values()
    for table in (f.table for f in feeds if f.store_source == "segments"):
        trim(table, ["url"], lambda rows: ret.flag_segments(rows, media, cutoff, seg_cutoff))
    trim(ingest.MENTIONS_TABLE, ingest.MENTION_KEY, lambda rows: ret.flag_mentions(rows, cutoff))
    for table in (f.table for f in feeds if f.store_source == "media"):
        trim(table, ["url"], lambda rows: ret.flag_media(
            rows, cutoff, "broadcast_date" if "broadcast_date" in rows.columns else "created"))
    store.append("prune_audit", ret.audit_record(report, cutoff_row, False, started, dt.datetime.now(dt.timezone.utc)))
    return report


def _report_in_order(report: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(t) for t in ret.TABLE_ORDER]), F.col("table_name"))
    return report.orderBy(order)


def retention_dry_run_job(spark: SparkSession, tables_dir: str, now=None, keep_minutes: int = DEFAULT_KEEP,
                          segment_offset_minutes: int = DEFAULT_OFFSET, store_root: str | None = None) -> DataFrame:
    """What a retention run would remove from each table, with nothing changed but the audit."""
    store = Store(spark, store_root or new_store_root(spark, "retention"))
    seed_store(spark, tables_dir, store)
    return _report_in_order(run_retention(store, now, keep_minutes, segment_offset_minutes, dry_run=True))


def retention_run_job(spark: SparkSession, tables_dir: str, now=None, keep_minutes: int = DEFAULT_KEEP,
                      segment_offset_minutes: int = DEFAULT_OFFSET, store_root: str | None = None) -> DataFrame:
    """Apply retention to a store seeded from the tables and report matched and removed rows."""
    store = Store(spark, store_root or new_store_root(spark, "retention"))
    seed_store(spark, tables_dir, store)
    return _report_in_order(run_retention(store, now, keep_minutes, segment_offset_minutes, dry_run=False))


def prune_audit_job(spark: SparkSession, tables_dir: str, now=None, dry_run: bool = True,
                    store_root: str | None = None) -> DataFrame:
    """Run retention once and return the audit table, which gains one record per run."""
    store = Store(spark, store_root or new_store_root(spark, "retention"))
    seed_store(spark, tables_dir, store)
    run_retention(store, now, dry_run=dry_run)
    return store.read_log("prune_audit").select(
        "is_dry_run", "cutoff", "segment_cutoff", "results", "started", "ended")


def newest_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest dated row of each media kind."""
    from mediaflow.operators.lookup import newest_item

    return newest_item(tables.media(spark, tables_dir))


def shift_time_job(spark: SparkSession, tables_dir: str, minutes: int = -180, days: int = 7) -> DataFrame:
    """Shift every media row's date by minutes and by whole days, and take the earlier of two dates."""
    from mediaflow.operators.lookup import shift_time

    return shift_time(tables.media(spark, tables_dir), minutes, days)
