"""Alerts for stored searches: incoming messages stream past an index of what people watch for.

Each micro-batch is decoded into records; the rarest term of each search selects the records to look at. Every batch
stores only the alerts that are new, or earlier than known, in a part of its own, so a batch that runs
again replaces its own alerts and the result does not depend on how messages fall into batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.operators.phrases import find_word_lists
from mediaflow.operators.search import terms
from mediaflow.plans import tables
from mediaflow.plans.feeds import DecodedFeed
from mediaflow.plans.ingest import FEEDS
from mediaflow.sources.messages import read_feed_stream
from mediaflow.sources.store import Store, new_store_root
from mediaflow.streaming.ingest import stage_feed_files

# The search target that watches each record type, and the text columns of its records.
WATCHED = {
    "news": ("media", ["title", "content"]), "post": ("media", ["content"]), "program": ("media", ["title", "description"]),
    "subtitle": ("segments", ["text"]), "asr": ("segments", ["text"]), "ocr": ("segments", ["text"]),
}
ALERT_KEY = ["request_id", "record_type", "url"]


def delivered_texts(feed: DataFrame) -> DataFrame:
    """Records of every delivery, without caps: (target, id, terms, first_received) with id = (record_type, url, msg_id)."""
    decoded = DecodedFeed(feed)
    quads, status = decoded.all_quads, decoded.all_status.select("msg_id", F.array_min("delivered_at").alias("first_received"))
    parts = []
    for record_type, (target, columns) in WATCHED.items():
        # A title and a body are apart, so their terms are split apart too.
        found = F.flatten(F.array(*[F.coalesce(terms(F.col(c)), F.array().cast("array<string>")) for c in columns]))
        parts.append(FEEDS[record_type].extract(quads).select(
            F.lit(target).alias("target"), F.struct(F.lit(record_type).alias("record_type"), "url", "msg_id").alias("id"), found.alias("terms")))
    texts = reduce(DataFrame.unionByName, parts).withColumn("msg_id", F.col("id.msg_id"))
    return texts.join(status, "msg_id").drop("msg_id")


def matching_records(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, record_type, url, first_received) of records that hold all terms of a search with their target."""
    searches = requests.select("request_id", "target", F.array_sort(F.array_distinct(terms(F.col("query_text")))).alias("pattern")).where(
        F.size("pattern") > 0)
    found = find_word_lists(texts.select("id", "terms"), searches)
    dated = found.join(texts.select("id", "target", "first_received"), "id").join(searches, ["target", "pattern"])
    return dated.groupBy("request_id", "id.record_type", "id.url").agg(F.min("first_received").alias("first_received"))


def watch_batch(batch: DataFrame, requests: DataFrame, store: Store, batch_id: int) -> DataFrame:
    """Store and return the batch's alerts that are not known, or known only from a later delivery (``is_new`` tells which)."""
    texts = store.write_batch("watched_texts", batch_id, delivered_texts(batch))
    found = matching_records(texts, requests)
    known = alerts(store, before=batch_id)
    if known is None:
        fresh = found.withColumn("is_new", F.lit(True))
    else:
        joined = found.join(known.withColumnRenamed("first_received", "known"), ALERT_KEY, "left")
        fresh = joined.where("known IS NULL OR first_received < known").withColumn("is_new", F.col("known").isNull()).drop("known")
    return store.write_batch("alerts", batch_id, fresh)


def alerts(store: Store, before: int | None = None) -> DataFrame | None:
    """All alerts so far, or those of batches before one; None if there is no such batch."""
    parts = store.batches("alerts")
    found = [store.read(f"alerts/batch={b}") for b in parts if before is None or b < before]
    if not found:
        return None
    return reduce(DataFrame.unionByName, found).groupBy(*ALERT_KEY).agg(F.min("first_received").alias("first_received"))


def run_watchlist(source: DataFrame, requests: DataFrame, store: Store, checkpoint_location: str) -> None:
    """Watch a stream of messages until it is drained; started again, it goes on where it stopped."""
    writer = source.writeStream.foreachBatch(lambda batch, batch_id: watch_batch(batch, requests, store, batch_id))
    writer.option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start().awaitTermination()


def watchlist_alerts_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Every record of the feed that matches a stored search, with the arrival of the first delivery that did."""
    root = store_root or new_store_root(spark, "watchlist")
    store = Store(spark, f"{root}/tables")
    files = stage_feed_files(tables.feed(spark, tables_dir), f"{root}/incoming")
    source = read_feed_stream(spark, f"{root}/incoming", max_files_per_trigger=files)
    requests = tables.search_requests(spark, tables_dir)
    run_watchlist(source, requests, store, f"{root}/checkpoint")
    found = alerts(store)
    return found if found is not None else matching_records(delivered_texts(tables.feed(spark, tables_dir).limit(0)), requests)
