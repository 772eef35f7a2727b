"""Feed, ingestion and metrics jobs on one small feed (articles, posts and programmes are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mediaflow.plans import entities, feeds, ingest
from mediaflow.sources.store import Store

NOW = "2024-03-05T00:00:00Z"
A, B, C, P = (f"http://items.example/{x}" for x in "abcp")
X, Y = "http://kb.example/resource/X", "http://kb.example/resource/Y"
PREFIXES = """@prefix dct: <http://purl.org/dc/terms/> .
@prefix rdfs: <http://www.w3.org/2000/01/rdf-schema#> .
@prefix ma: <http://www.w3.org/ns/ma-ont#> .
@prefix sioc: <http://rdfs.org/sioc/ns#> .
@prefix mv: <http://vocab.mediawatch.example/ns#> .
@prefix wen: <http://en.wiki.example/wiki/> .
@prefix wde: <http://de.wiki.example/wiki/> .
"""


def _entity(link, confidence):
    return f'mv:hasAnnotation [ rdfs:label "l" ; mv:hasConfidence {confidence} ; mv:hasEntity {link} ] ;'


MESSAGES = {
    ("newsfeed", 1): f"""<{A}> {_entity("wen:X, wde:X_de", 0.4)} {_entity("wen:Y", 0.9)}
        a mv:NewsArticle ; dct:title "old" ; dct:created "2024-01-01T00:00:00Z" .""",
    ("newsfeed", 2): f"""<{A}> {_entity("wen:X", 0.7)} a mv:NewsArticle ; dct:title "new" ; dct:created "2024-01-02T00:00:00Z" .
        <{B}> a mv:NewsArticle ; dct:title "undated" .""",
    ("social", 3): f"""<{P}> {_entity("wen:X", 0.5)} a sioc:MicroPost ; sioc:content "hello" ; dct:created "2024-01-03T00:00:00Z" .
        <{A}> {_entity("wen:X", 0.1)} a sioc:MicroPost ; sioc:content "shared" .""",
    ("asr", 4): """<http://tv.example/prog/7/audio> a ma:AudioTrack ; mv:hasProgDetail [ mv:hasPDTitle "Evening" ;
        mv:hasPDSource "ch-1" ; mv:hasPDStartTime "2024-01-04T20:00:00Z" ; mv:hasPDImageUrl <http://tv.example/7.png> ] .""",
    ("subtitles", 5): "<http://tv.example/prog/8/subtitles> a ma:SubtitleTrack ; mv:hasSubtitles " + ", ".join(
        f'[ mv:hasStreamPosition {1000 + i}.0 ; mv:hasSubittleText "t{i}" ]' for i in range(205)) + " .",
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    rows = [(topic, 0, n, None, f"{PREFIXES}<http://graphs.example/{n}> {{ {body} }}".encode(), dt.datetime(2024, 2, 1, n))
            for (topic, n), body in MESSAGES.items()]
    tables = {
        "feed_messages": (rows, "topic string, partition int, offset bigint, key binary, value binary, received_at timestamp"),
        "media_store": ([(C, "news", None, "kept", None, "en", None, None)],
                        "url string, kind string, created timestamp, title string, content string, lang string, "
                        "source string, stored_at timestamp"),
        "segment_store": ([], "url string, kind string, program_url string, start_time timestamp, text string, "
                              "lang string, stream_position double, channel string, engine string"),
        "mention_store": ([(C, "http://kb.example/resource/Z%C3%A9", "Z", 0.5, None, None)],
                          "resource_url string, entity_url string, label string, confidence double, "
                          "mention_date timestamp, insertion_date timestamp"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _set(df):
    """All rows, with instants as text."""
    return {tuple(r) for r in df.select(*[
        F.col(n).cast("string") if t == "timestamp" else F.col(n) for n, t in df.dtypes]).collect()}


def _day(n):
    return f"2024-01-0{n} 00:00:00"


def test_latest_message_naming_an_entity_decides(spark, small):
    assert _set(feeds.article_entity_mentions_job(spark, small)) == {(A, X, 0.7, _day(2)), (A, Y, 0.9, _day(1))}


def test_publication_dates_and_union(spark, small):
    items = {("news", "newsfeed:0:1", A, _day(1)), ("news", "newsfeed:0:2", A, _day(2)), ("news", "newsfeed:0:2", B, None),
             ("post", "social:0:3", P, _day(3)), ("post", "social:0:3", A, None)}
    assert _set(feeds.publication_date_job(spark, small).where("record_type != 'subtitle'")) == items
    union = feeds.union_resources_job(spark, small)
    assert _set(union.where("record_type != 'subtitle' AND entity_url IS NULL").drop("entity_url")) == items
    assert _set(union.where("record_type = 'annotation'").drop("record_type", "pub_date")) == {
        ("newsfeed:0:1", A, X), ("newsfeed:0:1", A, Y), ("newsfeed:0:2", A, X), ("social:0:3", P, X), ("social:0:3", A, X)}
    assert union.where("record_type = 'subtitle'").count() == 200


def test_latest_delivery_replaces_the_whole_stored_row(spark, small):
    got = ingest.upsert_resources_job(spark, small, now=NOW).select("url", "kind", "created", "title", "content", "stored_at")
    now = "2024-03-05 00:00:00"
    assert _set(got) == {(A, "post", None, None, "shared", now), (B, "news", None, "undated", None, now),
                         (P, "post", _day(3), None, "hello", now), (C, "news", None, "kept", None, None)}


def test_counters_metrics_and_rows_beyond_the_caps(spark, small, tmp_path):
    counters = ingest.resource_counters_job(spark, small, now=NOW, store_root=str(tmp_path))
    # The mention of X in article A comes in two topics and is one key.
    assert _set(counters) == {("news", 3, 2, 3), ("post", 2, 2, 2), ("annotation", 5, 3, 4), ("subtitle", 200, 200, 200)}
    store = Store(spark, str(tmp_path))
    metrics = {r.meter_id: r.counters for r in store.read("metrics").collect()}
    assert set(metrics) == {topic for topic, _ in MESSAGES}
    news = metrics["newsfeed"]
    assert (news["messages"], news["failed"], news["media_items"]) == (2, 0, 3)
    assert (news["read.annotation"], news["stored.annotation"]) == (3, 2) and "read.post" not in news
    beyond = store.read_batches("rows_beyond_caps")
    assert _set(beyond.select("table_name", "msg_id", "url", "position")) == {
        ("subtitles", "subtitles:0:5", f"http://tv.example/prog/8/subtitles/-/p{1200 + i}", 201 + i) for i in range(5)}


def test_item_cap_is_a_parameter(spark, small, tmp_path):
    store = Store(spark, str(tmp_path))
    feed = spark.read.parquet(f"{small}/feed_messages.parquet")
    tables = ingest.ingest_batch(feed, store, ["news"], NOW, item_cap=1).tables
    assert {r.url for r in tables["news"].collect()} == {A}
    assert _set(store.read_batches("rows_beyond_caps").select("table_name", "url", "position")) == {("news", B, 2)}


def test_canonicalisation_counts(spark, small):
    assert _set(ingest.canonicalisation_metrics_job(spark, small)) == {(4, 2, 1, 1)}


def test_missing_iris_are_listed_for_each_dump_file(spark, tmp_path):
    folder, label = str(tmp_path / "in"), "<http://www.w3.org/2000/01/rdf-schema#label>"
    lines = [(f, 1, f'<{X}> {label} "{f}"@en .') for f in ("one.nt", "two.nt")] + [("two.nt", 2, "broken"), ("three.nt", 1, "broken")]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(f"{folder}/kb_lines.parquet")
    spark.createDataFrame([], "url string, lang string, label string, types array<string>, depictions array<string>, "
                              "updated_at timestamp").write.parquet(f"{folder}/entity_store.parquet")
    store = Store(spark, str(tmp_path / "store"))
    assert tuple(entities.load_entities(spark, folder, store, wanted=[X, Y]).first()) == (3, 0, 1, 1)
    assert {(r.url, r.label) for r in store.read("entities").collect()} == {(X, "two.nt")}
    assert {r.file: r.missing for r in store.read("entity_load_summary_en").collect()} == {"one.nt": 1, "two.nt": 1, "three.nt": 2}
    missing = spark.read.text(store.path("missing_lists_en"))
    assert _set(missing.select("file", "value")) == {("one.nt", Y), ("two.nt", Y), ("three.nt", X), ("three.nt", Y)}
    entities.load_entities(spark, folder, store, lang="de", files=["two.nt"], wanted=[X])
    assert sorted((r.file, r.line_no) for r in store.read("dump_line_errors").collect()) == [("three.nt", 1), ("two.nt", 2)]
