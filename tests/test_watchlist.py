"""Alerts for stored searches: the right records, once each, whatever the batches."""

import os
import re

import pytest
from pyspark.sql import functions as F

from mediaflow.plans import tables
from mediaflow.plans.feeds import DecodedFeed
from mediaflow.plans.ingest import FEEDS
from mediaflow.sources.messages import read_feed_stream
from mediaflow.sources.store import Store, new_store_root
from mediaflow.streaming import watchlist


def terms_of(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    return tables.feed(spark, os.path.join(data_dir, "odd")).where("pmod(hash(key), 4) = 0 OR key IS NULL")


@pytest.fixture(scope="module")
def searches(spark, data_dir):
    """The stored searches and some made up for the test."""
    stored = tables.search_requests(spark, os.path.join(data_dir, "odd")).select("request_id", "query_text", "target")
    made = [(900, "THE the", "media"), (901, "the", "segments"), (902, " ?!", "media"), (903, None, "media"), (904, "unheardofword the", "media"), (905, "der und", "media")]
    return stored.unionByName(spark.createDataFrame(made, "request_id long, query_text string, target string"))


@pytest.fixture(scope="module")
def expected(feed, searches):
    """Every search compared with every record of every delivery."""
    decoded = DecodedFeed(feed)
    arrivals = {r.msg_id: min(r.delivered_at) for r in decoded.all_status.select("msg_id", "delivered_at").collect()}
    wanted = [(r.request_id, r.target, terms_of(r.query_text)) for r in searches.collect() if terms_of(r.query_text)]
    found = {}
    for record_type, (target, columns) in watchlist.WATCHED.items():
        for r in FEEDS[record_type].extract(decoded.all_quads).collect():
            held = set().union(*(terms_of(r[c]) for c in columns))
            for request_id, own_target, words in wanted:
                if own_target == target and words <= held:
                    key = (request_id, record_type, r.url)
                    found[key] = min(found.get(key, arrivals[r.msg_id]), arrivals[r.msg_id])
    assert {900, 901, 905} <= {request_id for request_id, *_ in found}
    return found


def alerts_of(store):
    return {(r.request_id, r.record_type, r.url): r.first_received for r in watchlist.alerts(store).collect()}


def test_batches_in_any_order_and_repeated(spark, feed, searches, expected):
    store = Store(spark, new_store_root(spark, "watch"))
    late_first = [feed.where(F.dayofyear("received_at") > 30), feed.where(F.dayofyear("received_at") <= 30), feed.limit(5)]
    for batch_id, batch in enumerate(late_first):
        watchlist.watch_batch(batch, searches, store, batch_id)
    again = watchlist.watch_batch(late_first[1], searches, store, 1)
    assert alerts_of(store) == expected
    reported = store.read("alerts/batch=0").where("is_new").select(*watchlist.ALERT_KEY).unionByName(again.where("is_new").select(*watchlist.ALERT_KEY))
    assert reported.count() == reported.distinct().count() == len(expected)
    assert store.read("alerts/batch=2").count() == 0


def test_stream_goes_on_after_a_restart(spark, feed, searches, expected):
    root = new_store_root(spark, "watch")
    store = Store(spark, f"{root}/tables")
    for part in (0, 1):
        feed.where(F.pmod(F.col("offset"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{root}/incoming")
        watchlist.run_watchlist(read_feed_stream(spark, f"{root}/incoming"), searches, store, f"{root}/checkpoint")
    assert store.batches("alerts") == [0, 1] and alerts_of(store) == expected
