"""The daily run: load all feeds, trim the tables to the retention window, refresh entities and the text index.

All steps work on one store.  Each notes that it is done by a small table of its own, and the run's report, written last,
commits the run.  A run that stopped is taken up by the next call: finished steps are not repeated, and the step that
stopped can be, so the end state and the report are those of an undisturbed run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.operators import search
from mediaflow.plans import entities, ingest, retention, tables
from mediaflow.sources.store import Store, new_store_root

TABLES = {t: f.table for t, f in ingest.FEEDS.items()} | {"annotation": ingest.MENTIONS_TABLE, "entity": "entities"}
INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stored_sizes(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """(record_type, n): rows of every stored table; entities count in their input table until the store has them."""
    sizes = [(t, (store.read(table) if store.exists(table) else tables.entity_store(spark, tables_dir)).count())
             for t, table in TABLES.items()]
    return spark.createDataFrame(sizes, "record_type string, n bigint")


def stored_postings(store: Store) -> DataFrame:
    """The text postings of all media and segments in the store."""
    def texts(source: str, columns: Sequence[str]) -> DataFrame:
        out = None
        for feed in (f for f in ingest.FEEDS.values() if f.store_source == source):
            rows = store.read(feed.table).withColumnsRenamed({"description": "content"})
            rows = rows.select(F.lit(feed.stored_kind).alias("kind"), *[
                F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in columns])
            out = rows if out is None else out.unionByName(rows)
        return out

    return search.text_postings(texts("media", ["url", "title", "content", "lang"]), texts("segments", ["url", "text", "lang"]))


def daily_refresh(spark: SparkSession, tables_dir: str, store: Store, now: str | None = None,
                  langs: Sequence[str] = ("en", "de")) -> DataFrame:
    """Run all steps and return (record_type, before, loaded, removed, after) for each stored table.

    ``now`` dates loaded rows and the retention window; by default it is the latest arrival in the feed.  A run that is
    taken up keeps the ``now`` it began with.
    """
    run = len(store.batches("refresh_report"))

    def once(step: str, work: Callable[[], DataFrame]) -> DataFrame:
        done = f"refresh_{step}/batch={run}"
        return store.read(done) if store.exists(done) else store.write_batch(f"refresh_{step}", run, work())

    def begin() -> DataFrame:
        ingest.seed_store(spark, tables_dir, store, list(ingest.FEEDS), with_mentions=True)
        instant = F.lit(now) if now else F.date_format(ingest.default_now(tables.feed(spark, tables_dir)), INSTANT)
        return stored_sizes(spark, tables_dir, store).withColumn("now", instant)

    before = once("begun", begin)
    run_now = before.first()["now"]

    def load() -> DataFrame:
        ingest.ingest_batch(tables.feed(spark, tables_dir), store, list(ingest.FEEDS), run_now, batch_id=run)
        return stored_sizes(spark, tables_dir, store)

    loaded = once("loaded", load)
    once("trimmed", lambda: retention.trim_ingested(store, run_now))
    once("entities", lambda: entities.refresh_entities_from_annotations_job(spark, tables_dir, langs, store.root))
    once("indexed", lambda: search.index_summary(search.write_postings(stored_postings(store), store)))

    after = stored_sizes(spark, tables_dir, store)
    columns = [before.select("record_type", F.col("n").alias("before")), loaded.select("record_type", F.col("n").alias("loaded")),
               after.select("record_type", F.col("n").alias("after"))]
    report = columns[0].join(columns[1], "record_type").join(columns[2], "record_type").withColumn(
        "loaded", F.when(F.col("record_type") == "entity", F.col("after")).otherwise(F.col("loaded")))
    return store.write_batch("refresh_report", run, report.select(
        "record_type", "before", "loaded", (F.col("loaded") - F.col("after")).alias("removed"), "after"))


def daily_refresh_job(spark: SparkSession, tables_dir: str, now: str | None = None, store_root: str | None = None) -> DataFrame:
    """One daily run on a store that starts as the stored tables."""
    return daily_refresh(spark, tables_dir, Store(spark, store_root or new_store_root(spark, "refresh")), now)
