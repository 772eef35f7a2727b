"""Queries that relate items, entities and broadcasts, against plain Python over the same rows."""

import datetime as dt
import os
import random
import re
from collections import defaultdict

import pytest

from mediaflow import vocab
from mediaflow.operators import broadcasts, metrics, phrases, search
from tests.brute import canonical, quads, timestamp

FOLDERS = ["sf0.001", "odd"]
START = dt.datetime(2024, 1, 5, 12)


def rows_of(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def nearest(mentions, k, skipped):
    resources = defaultdict(set)
    for resource, entity in mentions:
        if entity is not None and not resource.startswith(skipped):
            resources[canonical(entity)].add(resource)
    by_resource = defaultdict(set)
    for entity, named in resources.items():
        for resource in named:
            by_resource[resource].add(entity)
    found = set()
    for entity, named in resources.items():
        near = []
        for other in set().union(*(by_resource[r] for r in named)) - {entity}:
            shared = len(named & resources[other])
            near.append((-shared / len(named | resources[other]), -shared, other))
        found |= {(entity, rank, other, -shared, -similarity) for rank, (similarity, shared, other) in enumerate(sorted(near)[:k], 1)}
    return found


def terms_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def places(texts, labels):
    by_label = defaultdict(set)
    for entity, label in labels:
        if terms_of(label):
            by_label[tuple(terms_of(label))].add(entity)
    found = defaultdict(set)
    lengths = {len(label) for label in by_label}
    for source, url, field, text in texts:
        own = terms_of(text)
        for at in range(len(own)):
            for n in lengths:
                for entity in by_label.get(tuple(own[at:at + n]), ()) if at + n <= len(own) else ():
                    found[source, url, entity].add((field, at))
    return {(*key, len(at)) for key, at in found.items()}


def test_tagged_texts_with_names_in_names(spark):
    labels = [("york", "York"), ("ny", "New  York!"), ("ny", "york"), ("times", "New York Times"), ("été", "L'Été"), ("none", None), ("dots", "..."),
              ("twice", "a a"), ("the", "the")]
    media = [("n", "news", "New York Times", "In new-york, the NEW YORK times. York"), ("p", "post", None, "l'été a a a, ete"), ("q", "program", "new", "york")]
    segments = [("s", "ocr", "THE NEW YORK TIMES"), ("t", "asr", None)]
    found = phrases.named_entities_in_texts(
        spark.createDataFrame(media, "url string, kind string, title string, content string"), spark.createDataFrame(segments, "url string, kind string, text string"),
        spark.createDataFrame(labels, "url string, label string"), search.terms)
    texts = [(k, u, f, t) for u, k, title, content in media for f, t in (("title", title), ("content", content))] + [(k, u, "text", t) for u, k, t in segments]
    expected = places(texts, labels)
    assert ("ocr", "s", "times", 1) in expected and ("post", "p", "twice", 2) in expected
    assert {tuple(r) for r in found.collect()} == expected


def channel(text):
    return re.sub(r"\s+", "-", text.strip().lower())


def test_broadcasts_of_unnamed_segments(spark):
    at = lambda minutes, seconds=0: START + dt.timedelta(minutes=minutes, seconds=seconds)
    place = vocab.PLACEHOLDER_PROGRAM
    details = [("1", "News", "CH 1", at(0)), ("2", "Film", " ch  1 ", at(60)), (place, "Aaa", "ch-1", at(60)), ("3", "Cut", "ch-1", at(60)), ("4", None, "ch-1", at(61)),
               ("5", "Late", "ch-2", at(300)), (place, "Only", "ch-3", at(0)), ("6", "No time", "ch-1", None), ("7", "No channel", None, at(0))]
    segments = [(f"s{i}", place, c, t) for i, (c, t) in enumerate(
        [("ch-1", at(-1)), ("ch-1", at(0)), ("Ch 1", at(59, 59)), ("ch-1", at(60)), ("ch-1", at(300)), ("ch-1", at(300, 1)), ("ch-2", at(299)), ("ch-2", at(540)),
         ("ch-3", at(240)), ("ch-4", at(0)), (None, at(1)), ("ch-1", None)])] + [("named", "http://tv.example/prog/-22", "ch-1", at(1))]
    expected = set()
    for url, program, c, t in segments:
        fits = [(-(s - START).total_seconds(), p == place, title, p) for p, title, own, s in details
                if c and t and title and own and s and channel(own) == channel(c) and dt.timedelta(0) <= t - s <= dt.timedelta(minutes=240)]
        if program == place:
            start, _, title, p = min(fits, default=(None,) * 4)
            expected.add((url, title, None if start is None else START - dt.timedelta(seconds=start), p))
    found = broadcasts.identify_broadcasts(
        spark.createDataFrame(segments, "url string, program_url string, channel string, start_time timestamp"),
        spark.createDataFrame(details, "program_url string, title string, channel string, scheduled_start timestamp"), place)
    assert {tuple(r) for r in found.collect()} == expected
    assert sum(title is not None for _, title, _, _ in expected) == 6


def reactions(media, mentions, minutes):
    named = defaultdict(set)
    for resource, entity in mentions:
        if entity is not None:
            named[resource].add(canonical(entity))
    found = set()
    posts = [(u, c, named[u]) for u, k, c in media if k == "post" and c]
    for url, kind, created in media:
        if kind == "program" and created:
            own = {e for r, es in list(named.items()) if re.match(r"/(subtitles|audio)(/|$)", r[len(url):]) and r.startswith(url) for e in es}
            hits = [(u, es & own) for u, c, es in posts if es & own and dt.timedelta(0) <= c - created <= dt.timedelta(minutes=minutes)]
            found.add((url, created, len(hits), len(set().union(*(e for _, e in hits)))))
    return found


def test_reactions_at_the_ends_of_the_interval(spark):
    at = lambda **passed: START + dt.timedelta(**passed)
    media = [("g", "program", START), ("quiet", "program", START), ("undated", "program", None), ("early", "post", at(microseconds=-1)), ("first", "post", START),
             ("last", "post", at(minutes=10)), ("late", "post", at(minutes=10, microseconds=1)), ("news", "news", START)]
    mentions = [("g/subtitles", "x"), ("g/audio/part", "caf%C3%A9"), ("g/video", "y"), ("g/audios", "y"), ("g", "y"), ("g/audio", None)]
    mentions += [(u, e) for u, k, _ in media if k != "program" for e in ("x", "x", "y", None)] + [("last", "café")]
    found = broadcasts.broadcast_reactions(spark.createDataFrame(media, "url string, kind string, created timestamp"),
                                           spark.createDataFrame(mentions, "resource_url string, entity_url string"), 10)
    assert {tuple(r) for r in found.collect()} == {("g", START, 2, 2), ("quiet", START, 0, 0)} == reactions(media, mentions, 10)


def outages(arrivals, minutes):
    end = max((t for _, t in arrivals), default=None)
    found = set()
    for topic in {t for t, _ in arrivals}:
        times = sorted(t for own, t in arrivals if own == topic)
        for one, other, ongoing in [*zip(times, times[1:], [False] * len(times)), (times[-1], end, True)]:
            if other - one > dt.timedelta(minutes=minutes):
                found.add((topic, one, other, (other - one) // dt.timedelta(minutes=1), ongoing))
    return found


def detail_rows(feed_rows):
    """Programme details by message, in plain Python: (order of the delivery, program, title, channel, start, image)."""
    latest = {}
    for r in feed_rows:
        if r.topic == vocab.TOPIC_ASR and r.received_at > latest.get((r.partition, r.offset), (dt.datetime.min,))[0]:
            latest[r.partition, r.offset] = (r.received_at, r.value)
    for (partition, offset), (received_at, value) in latest.items():
        values = defaultdict(lambda: defaultdict(set))
        for _, s, p, o, *_ in quads(value) or []:
            values[s][p].add(o)
        for track, own in list(values.items()):
            if vocab.AUDIO_TRACK in own[vocab.RDF_TYPE] and track.endswith("/audio") and not track.startswith("_:"):
                for node in own[vocab.HAS_PROG_DETAIL]:
                    title, source, start, image = (min(values[node][p], default=None) for p in (
                        vocab.HAS_PD_TITLE, vocab.HAS_PD_SOURCE, vocab.HAS_PD_START_TIME, vocab.HAS_PD_IMAGE_URL))
                    yield (received_at, partition, offset), track[:-len("/audio")], title, source, timestamp(start), image
