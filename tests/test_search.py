"""Text search over a few made-up rows, with results worked out by hand."""

import pytest

from mediaflow.operators import search
from mediaflow.plans import lookups
from mediaflow.sources.store import Store, new_store_root


@pytest.fixture(scope="module")
def tables(spark):
    media = spark.createDataFrame([
        ("n1", "news", "River flood", "The river rose, the RIVER fell", "en"),
        ("n2", "news", None, "river der Fluss", "de"),
        ("p1", "post", "ignored title", "the river", "xx"),  # no stop words are known for this language
        ("g1", "program", "Flood", None, None),
        ("n3", "news", "Cup", "river", "en"),
    ], "url string, kind string, title string, content string, lang string")
    segments = spark.createDataFrame([("s1", "ocr", "THE FLOOD", None), ("s2", "subtitle", "river river", "en")],
                                     "url string, kind string, text string, lang string")
    return media, segments


def test_weights_and_stop_words(tables):
    found = {(r.url, r.term): r.weight for r in search.text_postings(*tables).collect()}
    assert found == {("n1", "river"): 6, ("n1", "flood"): 4, ("n1", "rose"): 1, ("n1", "fell"): 1, ("n2", "river"): 1,
                     ("n2", "fluss"): 1, ("p1", "the"): 1, ("p1", "river"): 1, ("g1", "flood"): 4, ("n3", "cup"): 4,
                     ("n3", "river"): 1, ("s1", "flood"): 1, ("s2", "river"): 2}


def test_ranks_ties_and_sources(spark, tables):
    stored = search.write_postings(search.text_postings(*tables), Store(spark, new_store_root(spark, "search")))
    for postings in (stored, search.text_postings(*tables, only_terms=search.query_terms(spark, "River, flood"))):
        found = search.text_search(postings, "River, flood river", 5)
        assert [tuple(r) for r in found.orderBy("rank").collect()] == [
            (1, "news", "n1", 10), (2, "program", "g1", 4), (3, "subtitle", "s2", 2), (4, "news", "n2", 1), (5, "news", "n3", 1)]
        assert [r.url for r in search.text_search(postings, "flood", 5, ["ocr"]).collect()] == ["s1"]
        assert search.text_search(postings, " ,", 5).collect() == []


def test_requests_in_one_plan(spark, tables):
    requests = spark.createDataFrame([(1, "flood", "media", 1), (2, "the river", "segments", 9), (3, "", "media", 5), (4, None, "media", 5)],
                                     "request_id long, query_text string, target string, k int")
    postings = search.text_postings(*tables, only_terms=search.request_terms(requests))
    found = search.batch_text_search(postings, requests).orderBy("request_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, "news", "n1", 4), (2, 1, "subtitle", "s2", 2)]


def test_no_results_wanted(spark, data_dir):
    assert lookups.text_search_job(spark, f"{data_dir}/sf0.001", query="the", k=0).collect() == []
    assert lookups.text_search_job(spark, f"{data_dir}/sf0.001", query="the", sources=["ocr"], stop_words=spark.createDataFrame([], "lang string, term string"), k=2).count() <= 2
