"""Input tables of the jobs: where they are read from and how stored tables are split by kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.sources.messages import read_feed_files

# Stored media tables per kind of media_store, with the columns each keeps ((source, name) renames).
MEDIA_KIND_COLUMNS = {
    "news": ["url", "created", "title", "content", "lang", "source", "stored_at"],
    "post": ["url", "created", "lang", "content", "stored_at"],
    "program": ["url", ("created", "broadcast_date"), "title", ("content", "description"), "stored_at"],
}
# Stored segment tables per kind of segment_store.
SEGMENT_KIND_COLUMNS = {
    "subtitle": ["url", "program_url", "start_time", "text", "lang", "stream_position", "channel"],
    "asr": ["url", "program_url", "start_time", "text", "lang", "stream_position", "engine", "channel"],
    "ocr": ["url", "program_url", "start_time", "text", "stream_position"],
}
MENTION_COLUMNS = ["resource_url", "entity_url", "label", "confidence", "mention_date", "insertion_date"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumed messages from the file source (the stream source is ``messages.read_feed_stream``)."""
    return read_feed_files(spark, f"{tables_dir.rstrip('/')}/feed_messages.parquet")


def media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "media_store")


def segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_store")


def mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mention_store")


def kb_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kb_lines")


def entity_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entity_store")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def media_of_kind(media_df: DataFrame, kind: str) -> DataFrame:
    """Stored media rows of one kind with that kind's table columns."""
    cols = [F.col(c[0]).alias(c[1]) if isinstance(c, tuple) else F.col(c) for c in MEDIA_KIND_COLUMNS[kind]]
    return media_df.where(F.col("kind") == kind).select(*cols)


def segments_of_kind(segment_df: DataFrame, kind: str) -> DataFrame:
    """Stored segment rows of one kind with that kind's table columns."""
    return segment_df.where(F.col("kind") == kind).select(*SEGMENT_KIND_COLUMNS[kind])
