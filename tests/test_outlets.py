"""Entities that set outlets apart, against plain Python over the same rows."""

import math
import os
from collections import defaultdict

import pytest

from mediaflow.operators.outlets import outlet_focus
from tests.brute import canonical


def focus(media, mentions, k):
    source_of = {url: source for url, kind, source in media if kind == "news" and source is not None}
    named = defaultdict(set)
    for url, entity in mentions:
        if url in source_of and entity is not None:
            named[canonical(entity)].add(url)
    found = []
    for outlet in set(source_of.values()):
        own = {u for u, s in source_of.items() if s == outlet}
        others = set(source_of) - own
        ranked = []
        for entity, urls in named.items() if others else ():
            cells = [(len(group & urls if is_named else group - urls), len(group), len(urls) if is_named else len(source_of) - len(urls))
                     for group in (own, others) for is_named in (True, False)]
            score = round(2 * sum(o * math.log(o * len(source_of) / (a * b)) for o, a, b in cells if o), 6)
            share, elsewhere = len(own & urls) / len(own), len(others & urls) / len(others)
            if share > elsewhere:
                ranked.append((-score, -len(own & urls), entity, share, elsewhere))
        found += [(outlet, rank, e, -n, s, o, -score) for rank, (score, n, e, s, o) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_focus_of_stored_articles(spark, data_dir, folder):
    media, mentions = (spark.read.parquet(os.path.join(data_dir, folder, f"{t}.parquet")) for t in ("media_store", "mention_store"))
    expected = focus(media.select("url", "kind", "source").collect(), mentions.select("resource_url", "entity_url").collect(), 5)
    found = sorted(map(tuple, outlet_focus(media, mentions, 5).collect()))
    assert found and [r[:4] for r in found] == [r[:4] for r in expected]
    assert all(r[4:] == pytest.approx(e[4:], abs=2e-6) for r, e in zip(found, expected))


def test_sole_outlet_has_no_focus(spark):
    media = spark.createDataFrame([("a", "news", "x"), ("b", "news", None)], "url string, kind string, source string")
    assert outlet_focus(media, spark.createDataFrame([("a", "e")], "resource_url string, entity_url string")).count() == 0
