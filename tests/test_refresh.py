"""The daily run, stopped midway and taken up again."""

import os

import pytest

from mediaflow.operators import search
from mediaflow.plans import ingest, refresh
from mediaflow.sources.store import Store, new_store_root

NOW = "2024-03-05T00:00:00Z"


def _counts(report):
    return {r.record_type: (r.before, r.loaded, r.removed, r.after) for r in report.collect()}


def test_stopped_run_is_taken_up(spark, data_dir, monkeypatch):
    tables = os.path.join(data_dir, "sf0.001")
    store = Store(spark, new_store_root(spark, "test-refresh"))
    write = Store.write_buckets

    def fail_at_posts(self, name, df, key, touched=None):
        if name == "posts" and self.exists("retention_report"):  # segments and annotations are trimmed by then
            raise OSError("storage is gone")
        return write(self, name, df, key, touched)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(Store, "write_buckets", fail_at_posts)
        refresh.daily_refresh(spark, tables, store, NOW)
    expected = {r.table_name: r.by_date + r.by_program for r in store.read("retention_report").collect()}
    loaded = {r.record_type: r.n for r in store.read("refresh_loaded/batch=0").collect()}

    counts = _counts(refresh.daily_refresh(spark, tables, store, "2024-04-01T00:00:00Z"))  # keeps its first now
    names = {t: f.table for t, f in ingest.FEEDS.items()} | {"annotation": "annotations"}
    assert {names[t]: c[2] for t, c in counts.items() if t != "entity"} == expected and expected["news"] > 0
    assert all(c[1] == loaded[t] for t, c in counts.items() if t != "entity")
    assert all(after == all_rows - removed for _, all_rows, removed, after in counts.values())
    assert counts["entity"][2] == 0 and counts["news"][0] == spark.read.parquet(f"{tables}/media_store.parquet").where("kind = 'news'").count()

    # The index names only what is stored.
    indexed = store.read("postings").where("source = 'news'").select("url").distinct()
    assert indexed.join(store.read("news"), "url", "left_anti").count() == 0

    # The same messages again bring nothing.
    again = _counts(refresh.daily_refresh(spark, tables, store, NOW))
    assert again == {t: (after, after, 0, after) for t, (*_, after) in counts.items()}


def test_index_of_stored_tables_equals_index_of_their_source(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    store = Store(spark, new_store_root(spark, "test-index"))
    ingest.seed_store(spark, tables, store, list(ingest.FEEDS), with_mentions=False)
    source = search.text_postings(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("media_store", "segment_store")))
    assert sorted(refresh.stored_postings(store).collect()) == sorted(source.collect())
