"""Column functions: canonical IRIs, wiki links, literal readings, time shifts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mediaflow.functions.iri import canonical_iri, is_main_entity, track_of, wiki_to_entity
from mediaflow.functions.literals import as_double, as_timestamp
from mediaflow.operators.retention import earlier, shift_days, shift_minutes


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,want", [
    ("http://kb.example/resource/Caf%C3%A9", "http://kb.example/resource/Café"),
    ("http://kb.example/resource/A+B", "http://kb.example/resource/A+B"),
    ("http://kb.example/resource/A%2BB", "http://kb.example/resource/A+B"),
    ("http://kb.example/resource/100%", "http://kb.example/resource/100%"),
    ("http://kb.example/resource/%G1x", "http://kb.example/resource/%G1x"),
    ("http://kb.example/resource/%FF%FE", "http://kb.example/resource/%FF%FE"),
    ("http://kb.example/resource/Plain", "http://kb.example/resource/Plain"),
    (None, None),
])
def test_canonical_iri(spark, raw, want):
    assert _one(spark, canonical_iri, raw) == want


def test_wiki_links_and_main_entities(spark):
    assert _one(spark, wiki_to_entity, "http://en.wiki.example/wiki/Lo_Ka") == "http://kb.example/resource/Lo_Ka"
    assert _one(spark, wiki_to_entity, "http://de.wiki.example/wiki/Lo_Ka") is None
    assert _one(spark, wiki_to_entity, "http://EN.wiki.example/wiki/Lo_Ka") is None
    assert _one(spark, is_main_entity, "http://kb.example/resource/X") is True
    assert _one(spark, is_main_entity, "http://KB.example/resource/X") is False
    assert _one(spark, track_of, "http://tv.example/prog/12/subtitles/ch-1/17000") == "http://tv.example/prog/12/subtitles"


@pytest.mark.parametrize("text,want", [
    ("2024-01-02T03:04:05Z", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02T03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02T03:04:05.123456+01:00", dt.datetime(2024, 1, 2, 2, 4, 5, 123000)),
    ("2024-01-02T03:04:05-0530", dt.datetime(2024, 1, 2, 8, 34, 5)),
    ("2024-01-02", dt.datetime(2024, 1, 2)),
    (" 2024-01-02T03:04Z ", dt.datetime(2024, 1, 2, 3, 4)),
    ("yesterday", None),
    ("2024-13-45", None),
])
def test_as_timestamp(spark, text, want):
    got = _one(spark, as_timestamp, text)
    assert (got.replace(tzinfo=None) if got else None) == want


@pytest.mark.parametrize("text,want", [("98022976.0", 98022976.0), (" 0.5 ", 0.5), ("1e3", 1000.0), ("abc", None)])
def test_as_double(spark, text, want):
    assert _one(spark, as_double, text) == want


def test_shifts_and_earlier(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 30, 12), dt.datetime(2024, 3, 1)), (None, None)],
                               "a timestamp, b timestamp")
    r = df.select(shift_minutes(F.col("a"), -90).alias("m"), shift_days(F.col("a"), 2).alias("d"),
                  earlier(F.col("a"), F.col("b")).alias("e")).collect()
    assert r[0]["m"] == dt.datetime(2024, 3, 30, 10, 30)
    assert r[0]["d"] == dt.datetime(2024, 4, 1, 12)
    assert r[0]["e"] == dt.datetime(2024, 3, 1)
    assert r[1]["m"] is None and r[1]["e"] is None
