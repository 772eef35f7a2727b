"""Reader jobs over the stored tables: recent rows, key lookups, transcripts and text search.

Key sets default to sets Spark derives from the tables themselves: the
entities of the entity table, the stored media items, the stored programmes
plus the busiest programme.  Ranges default to the last month of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.operators import lookup, search
from mediaflow.plans import tables
from mediaflow.sources.store import Store, new_store_root

DEFAULT_FROM = "2024-02-01 00:00:00"
DEFAULT_TO = "2024-02-29 23:59:59.999999"
DEFAULT_K = 25


def _utc(text: str) -> str:
    return text if text.endswith("Z") or "+" in text[10:] else text.replace(" ", "T") + "Z"


def recent_media_job(spark: SparkSession, tables_dir: str, kind: str = "news", start: str = DEFAULT_FROM,
                     end: str = DEFAULT_TO, k: int = DEFAULT_K) -> DataFrame:
    """Top k media items of one kind created in [start, end], newest first."""
    return lookup.recent_media(tables.media(spark, tables_dir), kind, _utc(start), _utc(end), k)


def recent_segments_job(spark: SparkSession, tables_dir: str, kind: str = "subtitle", start: str = DEFAULT_FROM,
                        end: str = DEFAULT_TO, k: int = DEFAULT_K) -> DataFrame:
    """Top k segments of one kind starting in [start, end], newest first."""
    return lookup.recent_segments(tables.segments(spark, tables_dir), kind, _utc(start), _utc(end), k)


def recent_mentions_job(spark: SparkSession, tables_dir: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO,
                        k: int = DEFAULT_K) -> DataFrame:
    """Top k distinct annotations by mention date in [start, end]."""
    return lookup.recent_mentions(tables.mentions(spark, tables_dir), _utc(start), _utc(end), k)


def recent_insertions_job(spark: SparkSession, tables_dir: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO,
                          k: int = DEFAULT_K) -> DataFrame:
    """Top k distinct annotations by insertion date in [start, end]."""
    return lookup.recent_insertions(tables.mentions(spark, tables_dir), _utc(start), _utc(end), k)


def lookup_annotations_by_entity_job(spark: SparkSession, tables_dir: str,
                                     entities: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """All stored annotations of the given entities (default: every entity of the entity table)."""
    keys = tables.entity_store(spark, tables_dir).select("url") if entities is None else entities
    return lookup.lookup_annotations_by_entity(tables.mentions(spark, tables_dir), keys)


def lookup_annotations_by_resource_job(spark: SparkSession, tables_dir: str,
                                       resources: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """All stored annotations of the given resources (default: every stored media item)."""
    keys = tables.media(spark, tables_dir).select("url") if resources is None else resources
    return lookup.lookup_annotations_by_resource(tables.mentions(spark, tables_dir), keys)


def default_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored programmes plus the programme with the most segments."""
    segs = tables.segments(spark, tables_dir)
    stored = tables.media(spark, tables_dir).where(F.col("kind") == "program").select(
        F.col("url").alias("program_url"))
    busiest = segs.groupBy("program_url").agg(F.count(F.lit(1)).alias("n")).agg(
        F.min_by("program_url", F.struct(-F.col("n"), F.col("program_url"))).alias("program_url"))
    return stored.unionByName(busiest).distinct()


def lookup_segments_by_program_job(spark: SparkSession, tables_dir: str,
                                   programs: DataFrame | Sequence[str] | None = None,
                                   kinds: Sequence[str] = ("subtitle", "asr", "ocr")) -> DataFrame:
    """All segments of the given programmes and kinds, matched on the exact programme URL."""
    keys = default_programs(spark, tables_dir) if programs is None else programs
    return lookup.lookup_segments_by_program(tables.segments(spark, tables_dir), keys, kinds)


def program_transcript_job(spark: SparkSession, tables_dir: str, program: str | None = None) -> DataFrame:
    """One programme's segments in time order (default: the programme with the most segments)."""
    segs = tables.segments(spark, tables_dir)
    p = lookup.busiest_program(segs) if program is None else program
    return lookup.program_transcript(segs, p)


def track_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored programme: its track URLs and how many stored segments it has."""
    return lookup.track_urls(tables.media(spark, tables_dir), tables.segments(spark, tables_dir))


def text_postings_job(spark: SparkSession, tables_dir: str, stop_words: DataFrame | None = None) -> DataFrame:
    """The weighted term table over stored media and segments."""
    return search.text_postings(tables.media(spark, tables_dir), tables.segments(spark, tables_dir), stop_words)


def build_text_index_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the postings for searches, in place of earlier ones, and report per-source sizes of the stored table."""
    store = Store(spark, store_root or new_store_root(spark, "text-index"))
    return search.index_summary(search.write_postings(text_postings_job(spark, tables_dir), store))


def _postings_of(spark: SparkSession, tables_dir: str, found: DataFrame, stop_words: DataFrame | None,
                 store_root: str | None) -> DataFrame:
    """The postings of the ``found`` terms: from the stored index if a store is named, else from the texts."""
    if store_root is not None:
        return Store(spark, store_root).read("postings")
    return search.text_postings(tables.media(spark, tables_dir), tables.segments(spark, tables_dir), stop_words, found)


def _default_query(spark: SparkSession, tables_dir: str) -> tuple[str, int]:
    """The first stored media search request (one row) as the default query."""
    req = tables.search_requests(spark, tables_dir).where(F.col("target") == "media").orderBy("request_id").first()
    return (req["query_text"] or "", int(req["k"])) if req else ("", DEFAULT_K)


def text_search_job(spark: SparkSession, tables_dir: str, query: str | None = None,
                    sources: Sequence[str] | None = None, k: int | None = None,
                    stop_words: DataFrame | None = None, store_root: str | None = None) -> DataFrame:
    """Top k records for one query text.

    ``store_root`` names a store that :func:`build_text_index_job` filled; its index is then read instead of the texts.
    """
    if query is None:
        query, default_k = _default_query(spark, tables_dir)
        k = default_k if k is None else k
    postings = _postings_of(spark, tables_dir, search.query_terms(spark, query), stop_words, store_root)
    return search.text_search(postings, query, DEFAULT_K if k is None else k, sources)


def batch_text_search_job(spark: SparkSession, tables_dir: str, stop_words: DataFrame | None = None,
                          store_root: str | None = None) -> DataFrame:
    """Every stored search request answered in one plan; ``store_root`` as in :func:`text_search_job`."""
    requests = tables.search_requests(spark, tables_dir)
    return search.batch_text_search(
        _postings_of(spark, tables_dir, search.request_terms(requests), stop_words, store_root), requests)


def entity_mention_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per entity and day, to see which entities rise and fall."""
    return lookup.entity_mention_trend(tables.mentions(spark, tables_dir))


def source_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per news outlet and day, with their languages."""
    return lookup.source_activity(tables.media(spark, tables_dir))
