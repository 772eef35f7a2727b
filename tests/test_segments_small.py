"""Segment extraction and track annotations on messages built here (programmes, texts and links are made up)."""

import datetime as dt

import pytest

from mediaflow.operators import annotate, extract
from mediaflow.plans.feeds import DecodedFeed

HEAD = """@prefix rdfs: <http://www.w3.org/2000/01/rdf-schema#> .
@prefix xsd: <http://www.w3.org/2001/XMLSchema#> .
@prefix ma: <http://www.w3.org/ns/ma-ont#> .
@prefix sioc: <http://rdfs.org/sioc/ns#> .
@prefix mv: <http://vocab.mediawatch.example/ns#> .
@prefix wen: <http://en.wiki.example/wiki/> .
@prefix wde: <http://de.wiki.example/wiki/> .
"""


def _track(prog, starts, entities):
    segs = ",\n".join(
        f'[ mv:hasStartTime "{s}"^^xsd:dateTime ; mv:hasStreamPosition {p}.0 ; mv:hasSubittleText "t{p}" ; '
        f'mv:hasChannelId "ch-1" ]' for p, s in starts)
    anns = ",\n".join(f'[ rdfs:label "{e}" ; mv:hasConfidence 0.5 ; mv:hasEntity wen:{e}, wde:{e}_de ]'
                      for e in entities)
    ann_part = f"  mv:hasAnnotation {anns} ;\n" if entities else ""
    return (f"<http://tv.example/prog/{prog}/subtitles> a ma:SubtitleTrack ; ma:hasLanguage [ rdfs:label \"en\" ] ;\n"
            f"{ann_part}  mv:hasSubtitles {segs} .\n")


SUBTITLES = HEAD + "<http://graphs.example/s/1> {\n" + _track(
    12, [(1, "2024-01-01T00:00:01Z"), (2, "2024-01-01T00:00:05Z"), (3, "2024-01-01T00:00:09Z")], ["A", "B", "C"]) + \
    _track(123, [(7, "2024-01-01T01:00:00+01:00"), (8, "2024-01-01T00:00:30")], ["C", "D", "E%C3%A9"]) + \
    _track(123, [(7, "2024-01-01T01:00:00+01:00")], []) + "}\n"

ASR = HEAD + """<http://graphs.example/a/1> {
<http://tv.example/prog/-2/audio> a ma:AudioTrack ; ma:hasLanguage [ rdfs:label "yyy" ] ;
  mv:hasAnnotation [ rdfs:label "Lo" ; mv:hasEntity wen:Lo_Ka ] ;
  mv:hasRecognisedSpeech [ mv:hasASREngine <http://asr.example/engine/v2> ; mv:hasStreamPosition 10.0 ;
      mv:hasASRText "only segment" ] .
}
"""

OCR = HEAD + """<http://graphs.example/o/1> {
<http://tv.example/prog/5> ma:hasTrack <http://tv.example/prog/5/video> .
<http://tv.example/prog/5/video> a ma:VideoTrack ; sioc:content "2,HELLO, WORLD", "2,HELLO, WORLD", "x,SKIPPED" .
}
"""


@pytest.fixture(scope="module")
def quads(spark):
    t = dt.datetime(2024, 1, 2)
    rows = [("subtitles", 0, 1, None, SUBTITLES.encode(), t), ("asr", 0, 1, b"k", ASR.encode(), t),
            ("ocr", 0, 1, None, OCR.encode(), t), ("ocr", 0, 1, None, OCR.encode(), t)]
    feed = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, "
                                       "received_at timestamp")
    return DecodedFeed(feed).quads


def test_subtitle_segments_collapse_and_get_urls(quads):
    segs = {r.url: r for r in extract.extract_subtitles(quads).collect()}
    assert len(segs) == 5
    s = segs["http://tv.example/prog/123/subtitles/ch-1/1704067200000"]
    assert s.program_url == "http://tv.example/prog/123" and s.text == "t7" and s.lang == "en"
    assert s.stream_position == 7.0


def test_track_annotations_fan_out_per_segment(quads):
    segs = annotate.track_segments(quads)
    anns = annotate.track_annotations(quads, segs)
    sub = anns.where("msg_id = 'subtitles:0:1'")
    assert sub.count() == 3 * 3 + 2 * 3
    ents = {r.entity_url for r in sub.collect()}
    assert "http://kb.example/resource/Eé" in ents and not any("_de" in e for e in ents)
    dated = {(r.msg_id, r.resource_url, r.mention_date) for r in annotate.dated_track_annotations(anns, segs).collect()}
    latest = dt.datetime(2024, 1, 1, 0, 0, 30)
    assert {(m, r, d.replace(tzinfo=None)) for m, r, d in dated if m == "subtitles:0:1"} == {
        ("subtitles:0:1", "http://tv.example/prog/12/subtitles", latest),
        ("subtitles:0:1", "http://tv.example/prog/123/subtitles", latest)}


def test_lone_segment_takes_the_annotations(quads):
    segs = annotate.track_segments(quads)
    anns = annotate.repoint_annotations(annotate.track_annotations(quads, segs), segs).where("msg_id = 'asr:0:1'")
    r = anns.collect()
    assert len(r) == 1 and r[0].resource_url == "http://tv.example/prog/-2/audio/-/p10"
    asr = extract.extract_asr(quads).collect()
    assert asr[0].lang == "yyy" and asr[0].engine == "http://asr.example/engine/v2" and asr[0].start_time is None


def test_ocr_start_is_derived_from_position(quads):
    rows = extract.extract_ocr(quads).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.text == "HELLO, WORLD" and r.stream_position == 2.0
    assert r.start_time.replace(tzinfo=None) == dt.datetime(2004, 1, 10, 13, 37, 11, 500000)
    assert r.url == "http://tv.example/prog/5/video/-/1073741831500"
