"""Feed jobs against plain-Python versions over the smallest test tables."""

import os

import pytest

from mediaflow.operators import annotate, extract
from mediaflow.plans import feeds
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def feed_rows(spark, small):
    return [r.asDict() for r in spark.read.parquet(os.path.join(small, "feed_messages.parquet")).collect()]


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def test_extract_news_matches_brute_force(spark, small, feed_rows):
    got = {(r.msg_id, r.url, _naive(r.created), r.title, r.content, r.lang, r.source, r.related, tuple(r.topics))
           for r in feeds.extract_news_job(spark, small).collect()}
    want = brute.news(brute.latest_messages(feed_rows))
    assert len(want) > 0
    assert got == want


def test_item_annotations_match_brute_force(spark, small, feed_rows):
    got = {(r.msg_id, r.resource_url, r.entity_url, r.label, r.confidence)
           for r in feeds.item_annotations_job(spark, small).collect()}
    want = brute.item_annotations(brute.latest_messages(feed_rows))
    assert len(want) > 0
    assert got == want


def test_message_counters_match_brute_force(spark, small, feed_rows):
    got = {r.topic: (r.messages, r.failed, r.named_graphs, r.quads, r.media_items)
           for r in feeds.message_counters_job(spark, small).collect()}
    assert got == brute.message_counters(feed_rows)


def test_cap_counts_and_caps_hold(spark, small):
    dec = feeds.decoded_feed(spark, small)
    caps = extract.cap_per_message(dec.quads, dec.status).collect()
    assert all(r.kept_items == min(r.items, 1000) and r.kept_segments == min(r.segments, 200) for r in caps)
    segs = annotate.track_segments(dec.quads).groupBy("msg_id").count().collect()
    assert all(r["count"] <= 200 for r in segs)


def _trunc_div(total, n):
    if n == 0:
        return 0
    q = abs(total) // n
    return q if total >= 0 else -q


def test_newsfeed_latency_matches_brute_force(spark, small, feed_rows):
    delays = []
    for r in feed_rows:
        if r["topic"] != "newsfeed":
            continue
        mid = f"{r['topic']}:{r['partition']}:{r['offset']}"
        received = r["received_at"].replace(tzinfo=None)
        for row in brute.news({mid: (r["topic"], r["value"])}):
            created = row[2]
            if created is not None:
                delays.append((received - created) // brute.dt.timedelta(milliseconds=1))
    strict = [d for d in delays if d >= 0]
    got = {r.topic: r for r in feeds.publication_latency_job(spark, small).collect()}["newsfeed"]
    assert (got.strict_n, got.lenient_n) == (len(strict), len(delays))
    assert got.strict_mean == _trunc_div(sum(strict), len(strict))
    assert got.lenient_mean == _trunc_div(sum(delays), len(delays))


def test_read_messages_matches_brute_force(spark, small, feed_rows):
    latest, counts = {}, {}
    for r in feed_rows:
        mid = f"{r['topic']}:{r['partition']}:{r['offset']}"
        counts[mid] = counts.get(mid, 0) + 1
        if mid not in latest or r["received_at"] > latest[mid]["received_at"]:
            latest[mid] = r

    def text(b):
        return None if b is None else bytes(b).decode("utf-8", "replace")

    want = {(m, r["topic"], r["partition"], r["offset"], text(r["key"]), text(r["value"]),
             len(r["value"]) if r["value"] is not None else 0, counts[m]) for m, r in latest.items()}
    got = {(r.msg_id, r.topic, r.partition, r.offset, r.key_text, r.payload, r.bytes, r.deliveries)
           for r in feeds.read_messages_job(spark, small).collect()}
    assert got == want


def test_rejected_messages_match_brute_force(spark, small, feed_rows):
    want = set()
    for mid, (topic, value) in brute.latest_messages(feed_rows).items():
        if not value:
            want.add((mid, topic, "empty"))
            continue
        try:
            bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            want.add((mid, topic, "encoding"))
            continue
        if brute.quads(value) is None:
            want.add((mid, topic, "syntax"))
    got = {(r.msg_id, r.topic, r.reason) for r in feeds.rejected_messages_job(spark, small).collect()}
    assert got == want


def test_extract_microposts_matches_brute_force(spark, small, feed_rows):
    got = {(r.msg_id, r.url, _naive(r.created), r.lang, r.content)
           for r in feeds.extract_microposts_job(spark, small).collect()}
    want = brute.posts(brute.latest_messages(feed_rows))
    assert len(want) > 0
    assert got == want


def test_extract_tv_programs_matches_brute_force(spark, small, feed_rows):
    got = {(r.msg_id, r.url, _naive(r.broadcast_date), r.title, r.description)
           for r in feeds.extract_tv_programs_job(spark, small).collect()}
    want = brute.programs(brute.latest_messages(feed_rows))
    assert len(want) > 0
    assert got == want


def test_media_items_match_brute_force(spark, small, feed_rows):
    got = {(r.msg_id, r.url, r.type_iri) for r in feeds.media_items_job(spark, small).collect()}
    assert got == brute.media_items(brute.latest_messages(feed_rows))


def test_mention_dates_match_brute_force(spark, small, feed_rows):
    msgs = brute.latest_messages(feed_rows)
    created = {(r[0], r[1]): r[2] for r in brute.news(msgs)}
    created.update({(r[0], r[1]): r[2] for r in brute.posts(msgs)})
    want = {(m, res, ent, created.get((m, res))) for m, res, ent, _, _ in brute.item_annotations(msgs)}
    got = {(r.msg_id, r.resource_url, r.entity_url, _naive(r.mention_date))
           for r in feeds.mention_dates_job(spark, small).collect()}
    assert got == want
