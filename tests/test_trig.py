"""The per-payload TriG reader: set semantics, blank nodes, literals and failures."""

import time

import pytest

from mediaflow.sources import trig
from mediaflow.sources.trig import TrigError, parse_ntriples_line, parse_trig

PREFIXES = """@prefix ex: <http://ex.example/> .
@prefix rdfs: <http://www.w3.org/2000/01/rdf-schema#> .
@prefix xsd: <http://www.w3.org/2001/XMLSchema#> .
"""


def test_default_and_named_graphs():
    q = parse_trig(PREFIXES + "ex:g1 ex:p ex:o .\nex:g1 { ex:s a ex:T ; ex:q \"x\"@EN-gb . }")
    assert (None, "http://ex.example/g1", "http://ex.example/p", "http://ex.example/o", "iri", None, None) in q
    assert ("http://ex.example/g1", "http://ex.example/s", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type",
            "http://ex.example/T", "iri", None, None) in q
    lit = [x for x in q if x[2] == "http://ex.example/q"][0]
    assert lit[3:] == ("x", "literal", None, "en-gb")


def test_each_name_is_read_once_until_a_prefix_changes(monkeypatch):
    read = []
    once = trig._Parser.read_iri
    monkeypatch.setattr(trig._Parser, "read_iri", lambda self, kind, val: read.append(val) or once(self, kind, val))
    q = parse_trig("@prefix p: <http://a/> . p:x p:y p:x, p:z . @prefix p: <http://b/> . p:x p:y p:z .")
    assert [x[1:4] for x in q] == [("http://a/x", "http://a/y", "http://a/x"), ("http://a/x", "http://a/y", "http://a/z"),
                                   ("http://b/x", "http://b/y", "http://b/z")]
    assert read == ["p:x", "p:y", "p:z"] * 2


def test_repeated_statements_collapse_but_bracketed_blocks_do_not():
    doc = PREFIXES + "ex:g { ex:s ex:p ex:o . ex:s ex:p ex:o . ex:s ex:a [ ex:v 1 ] . ex:s ex:a [ ex:v 1 ] . }"
    q = parse_trig(doc)
    assert sum(1 for x in q if x[2] == "http://ex.example/p") == 1
    assert sum(1 for x in q if x[2] == "http://ex.example/a") == 2
    assert sum(1 for x in q if x[2] == "http://ex.example/v") == 2


def test_blank_labels_are_stable_across_runs():
    doc = PREFIXES + "ex:g { ex:s ex:a [ ex:v 1 ], [ ex:v 2 ] . _:x ex:v 3 . }"
    assert parse_trig(doc) == parse_trig(doc)


def test_literals_numbers_and_long_strings():
    doc = PREFIXES + 'ex:g { ex:s ex:n 12, 98022976.0, 1.5e3, true ; ex:t """two\nlines "quoted" """ ; ' \
                     'ex:d "2024-01-01"^^xsd:date ; ex:e "a\\tb\\u00e9" . }'
    q = {(x[2].rsplit("/", 1)[1], x[3]): x for x in parse_trig(doc)}
    assert q[("n", "12")][5].endswith("#integer")
    assert q[("n", "98022976.0")][5].endswith("#decimal")
    assert q[("n", "1.5e3")][5].endswith("#double")
    assert q[("n", "true")][5].endswith("#boolean")
    assert ("t", 'two\nlines "quoted" ') in q
    assert q[("d", "2024-01-01")][5] == "http://www.w3.org/2001/XMLSchema#date"
    assert ("e", "a\tbé") in q


# Broken payloads made up for the test: a cut-off long literal, a cut-off graph, an unknown prefix, binary junk.
@pytest.mark.parametrize("doc", [
    "@prefix ex: <http://ex.example/> .\nex:g { ex:s ex:p \"\"\"never closed " + "word " * 4000,
    "@prefix ex: <http://ex.example/> .\nex:g { ex:s ex:p ex:o ",
    "ex:s ex:p ex:o .",  # undefined prefix
    "\x00\x01 garbage",
])
def test_broken_documents_fail_fast(doc):
    t = time.time()
    with pytest.raises(TrigError):
        parse_trig(doc)
    assert time.time() - t < 2


def test_ntriples_lines():
    assert parse_ntriples_line('<http://a/x> <http://b/p> "Caf\\u00e9"@en-GB .') == (
        "http://a/x", "http://b/p", "Café", "literal", None, "en-GB")
    assert parse_ntriples_line('<http://a/x> <http://b/p> "unterminated .') is None
    assert parse_ntriples_line("free text") is None
