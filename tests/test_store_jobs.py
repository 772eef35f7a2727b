"""Properties of the jobs that write tables: retention, ingestion, streaming and entity loads."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from mediaflow.plans import entities, ingest, retention
from mediaflow.sources.store import Store, checkpoint_root


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _root(spark, label):
    return f"{checkpoint_root(spark)}/test-{label}-{uuid.uuid4().hex[:8]}"


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_dry_run_counts_equal_real_run_and_second_run_removes_nothing(spark, small):
    dry = {r.table_name: (r.by_date, r.by_program, r.removed) for r in retention.retention_dry_run_job(spark, small).collect()}
    store = Store(spark, _root(spark, "retention"))
    retention.seed_store(spark, small, store)
    first = {r.table_name: (r.by_date, r.by_program, r.removed)
             for r in retention.run_retention(store, now="2024-03-05T00:00:00Z", dry_run=False).collect()}
    assert all(v[2] == 0 for v in dry.values())
    assert all(v[2] == v[0] + v[1] for v in first.values())
    second = retention.run_retention(store, now="2024-03-05T00:00:00Z", dry_run=False).collect()
    assert all(r.by_date == 0 and r.by_program == 0 and r.removed == 0 for r in second)
    audit = store.read_log("prune_audit").collect()
    assert len(audit) == 2 and not audit[0].is_dry_run


def test_dry_run_matches_real_run_with_the_same_now(spark, small):
    now = "2024-03-05T00:00:00Z"
    dry = _rows(retention.retention_dry_run_job(spark, small, now=now), drop=["removed"])
    real = _rows(retention.retention_run_job(spark, small, now=now), drop=["removed"])
    assert dry == real


def test_undated_rows_survive_retention(spark, small):
    kept = retention.expire_media_items_job(spark, small)
    undated = spark.read.parquet(f"{small}/media_store.parquet").where(F.col("created").isNull())
    assert undated.join(kept, "url", "left_anti").count() == 0


def test_ingest_is_idempotent(spark, small):
    store = Store(spark, _root(spark, "ingest"))
    now = "2024-03-05T00:00:00Z"
    first = ingest.ingest_all(spark, small, store, now)
    tables_1 = {t: _rows(df) for t, df in first.tables.items()}
    second = ingest.ingest_batch(spark.read.parquet(f"{small}/feed_messages.parquet"), store, list(ingest.FEEDS), now)
    tables_2 = {t: _rows(df) for t, df in second.tables.items()}
    assert tables_1 == tables_2


def test_expired_rows_return_only_when_delivered_again(spark, small):
    store, now = Store(spark, _root(spark, "trim")), "2024-03-05T00:00:00Z"
    ingest.seed_store(spark, small, store, list(ingest.FEEDS), with_mentions=True)
    feed = spark.read.parquet(f"{small}/feed_messages.parquet")
    ingest.ingest_batch(feed, store, list(ingest.FEEDS), now)
    rejects = _rows(store.read_batches("rejected_messages"))
    before = {t: store.read(t).count() for t in ("news", "programs", "subtitles", "mentions")}
    report = {r.table_name: r.removed for r in retention.trim_ingested(store, now).collect()}
    cutoff = store.read("retention_cutoff").first().cutoff
    expired = lambda: store.read("news").where(F.col("created") <= F.lit(cutoff))
    assert sum(report.values()) > 0 and expired().count() == 0
    assert sum(before.values()) > sum(store.read(t).count() for t in before)
    assert all(r.removed == 0 for r in retention.trim_ingested(store, now).collect())

    again = feed.where("topic = 'newsfeed' AND length(value) > 500").orderBy("received_at", "partition", "offset").limit(3)
    again = again.withColumn("received_at", F.expr("received_at + interval 90 days"))
    ingest.ingest_batch(again, store, list(ingest.FEEDS), now, batch_id=0)
    carried = {r[0] for r in store.read("news").where("_received_at > timestamp'2024-03-20'").select("url").collect()}
    assert {r.url for r in expired().collect()} <= carried and len(carried) <= 3
    # The second run of batch 0 took the place of the first one's rejects.
    assert rejects and store.read_batches("rejected_messages").count() == 0


def test_each_url_once_and_latest_delivery_wins(spark, small):
    news = ingest.ingest_news_job(spark, small, now="2024-03-05T00:00:00Z")
    assert news.count() == news.select("url").distinct().count()
    assert news.where("from_feed").count() > 0


def test_entity_load_twice_changes_nothing(spark, small):
    store = Store(spark, _root(spark, "entities"))
    first = entities.load_entities(spark, small, store, "en").first()
    table_1 = _rows(store.read("entities"), drop=["is_new"])
    second = entities.load_entities(spark, small, store, "en").first()
    assert _rows(store.read("entities"), drop=["is_new"]) == table_1
    assert second.new_entities == 0 and second.entities == first.entities


def test_missing_file_is_reported_and_others_load(spark, small):
    r = entities.load_entities_job(spark, small, files=["labels_en.0000.nt", "no-such-file.nt"]).first()
    assert (r.files_loaded, r.files_failed) == (1, 1)


def test_entity_list_round_trip_and_missing_list_fails(spark, small):
    path = f"{_root(spark, 'list')}/wanted"
    back = entities.entity_list_io_job(spark, small, path)
    assert sorted(r[0] for r in back.collect()) == sorted(
        r[0] for r in entities.canonical_entity_set_job(spark, small).select("entity_url").collect())
    entities.write_entity_list(spark.createDataFrame([("b",), ("é",), (None,)], "entity_url string"), path)
    assert {r[0] for r in entities.read_entity_list(spark, path).collect()} == {"b", "é"}
    with pytest.raises(Exception):
        entities.read_entity_list(spark, f"{path}-absent").count()


def test_update_writes_only_the_buckets_it_touches(spark):
    store, schema = Store(spark, _root(spark, "buckets"), buckets=8), "url string, value int"
    rows = spark.createDataFrame([(f"u{i}", i) for i in range(200)], schema)
    assert _rows(store.write_buckets("t", rows, ["url"])) == _rows(rows)
    store.share_buckets("t", "copy")
    before = store._manifest("t")["folders"]
    new = spark.createDataFrame([("u7", -7)], schema)
    touched = store.touched_buckets("t", new, ["url"])
    old = store.read_buckets("t", touched)
    assert len(touched) == 1 and 0 < old.count() < 200
    changed = store.write_buckets("t", old.where("url != 'u7'").unionByName(new), ["url"], touched)
    after = store._manifest("t")["folders"]
    assert [b for b in before if before[b] != after[b]] == [str(touched[0])]
    assert _rows(changed) == _rows(rows.where("url != 'u7'").unionByName(new)) and _rows(store.read("copy")) == _rows(rows)
    everything = store.write_buckets("t", rows.limit(0), ["url"])
    assert everything.columns == ["url", "value"] and everything.count() == 0


def test_batches_of_one_feed_equal_one_load(spark, small):
    feed, now = spark.read.parquet(f"{small}/feed_messages.parquet"), "2024-03-05T00:00:00Z"
    seeds = lambda: ingest.seed_tables(spark, small, ["news"], with_mentions=True)
    whole, parts = (Store(spark, _root(spark, label)) for label in ("whole", "parts"))
    ingest.ingest_batch(feed, whole, ["news"], now, seeds=seeds())
    again = feed.limit(40).withColumn("received_at", F.expr("received_at + interval 1 day"))
    first, second = feed.where("offset % 3 > 0"), feed.where("offset % 3 = 0")
    for batch_id, batch in enumerate([first, second, second]):
        ingest.ingest_batch(batch, parts, ["news"], now, batch_id, seeds=seeds())
    for table in ("news", "mentions", "messages"):
        assert _rows(whole.read(table)) == _rows(parts.read(table))
    ingest.ingest_batch(again, parts, ["news"], now, 3)
    assert {r.url for r in parts.read("news").collect()} == {r.url for r in whole.read("news").collect()}


def test_unreadable_table_has_no_size(spark):
    store = Store(spark, _root(spark, "size"))
    assert ingest.table_size(store.write("t", spark.range(3))) == 3
    assert ingest.table_size(spark.range(3).select(F.raise_error(F.lit("made up for the test")).alias("id")).distinct()) == -1


def test_annotations_can_expire_with_their_item(spark, small):
    store = Store(spark, _root(spark, "by-item"))
    retention.seed_store(spark, small, store)
    counted = {r.group_name: r.matched for r in retention.cascade_annotations_job(spark, small, now="2024-03-05T00:00:00Z").collect()}
    before = store.read("mentions").count()
    report = {r.table_name: r.removed for r in retention.run_retention(
        store, now="2024-03-05T00:00:00Z", dry_run=False, annotations_by_item=True).collect()}
    assert report["annotations"] == sum(counted.values()) == before - store.read("mentions").count() > 0
