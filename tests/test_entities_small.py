"""Dump parsing and entity folding on small dump lines built here (all values are made up for the test)."""

import os

from mediaflow.operators import entities as ent
from mediaflow.plans import entities as jobs

KB = "http://kb.example/resource/"
LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"
TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
DEPICT = "<http://xmlns.com/foaf/0.1/depiction>"
THUMB = "<http://kb.example/ontology/thumbnail>"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_scan_skips_comments_blank_and_broken_lines_and_unescapes(spark):
    rows = [
        ("b.nt", 1, "# a comment"),
        ("b.nt", 2, "   "),
        ("b.nt", 3, f'<{KB}Caf%C3%A9> {LABEL} "Caf\\u00e9 \\"X\\""@en .'),
        ("b.nt", 4, f'<{KB}Y> {LABEL} "unterminated @en .'),
        ("a.nt", 1, f"<{KB}Y> {TYPE} <http://kb.example/ontology/Place> ."),
        ("a.nt", 2, "free text that is no triple"),
    ]
    df = _lines(spark, rows)
    triples = {(r.file, r.file_rank, r.line_no, r.subject, r.object, r.lang) for r in ent.scan_triples(df).collect()}
    assert triples == {
        ("b.nt", 2, 3, f"{KB}Caf%C3%A9", 'Café "X"', "en"),
        ("a.nt", 1, 1, f"{KB}Y", "http://kb.example/ontology/Place", None),
    }
    errors = {(r.file, r.line_no) for r in ent.dump_line_errors(df).collect()}
    assert errors == {("b.nt", 4), ("a.nt", 2)}


def test_fold_last_label_first_seen_lists_and_canonical_match(spark):
    rows = [
        ("f1.nt", 1, f'<{KB}Caf%C3%A9> {LABEL} "Old"@en .'),
        ("f1.nt", 2, f'<{KB}Caf%C3%A9> {LABEL} "British"@en-GB .'),
        ("f1.nt", 3, f"<{KB}Caf%C3%A9> {TYPE} <http://t/B> ."),
        ("f1.nt", 4, f"<{KB}Caf%C3%A9> {DEPICT} <http://img/2> ."),
        ("f2.nt", 1, f"<{KB}Café> {TYPE} <http://t/A> ."),
        ("f2.nt", 2, f"<{KB}Café> {TYPE} <http://t/B> ."),
        ("f2.nt", 3, f'<{KB}Café> {LABEL} "New"@en .'),
        ("f2.nt", 4, f"<{KB}Café> {THUMB} <http://img/1> ."),
        ("f2.nt", 5, f"<{KB}Café> {DEPICT} <http://img/2> ."),
        ("f2.nt", 6, f"<http://other.example/resource/Café> {LABEL} \"Other\"@en ."),
    ]
    wanted = spark.createDataFrame([(f"{KB}Café",)], "entity_url string")
    wt = ent.wanted_triples(ent.scan_triples(_lines(spark, rows)), wanted)
    dump = {r.url: r for r in ent.dump_entities(wt, "en").collect()}
    assert set(dump) == {f"{KB}Café"}
    e = dump[f"{KB}Café"]
    assert e.label == "New"
    assert e.types == ["http://t/B", "http://t/A"]
    assert e.depictions == ["http://img/2", "http://img/1"]


def test_merge_keeps_stored_lists_and_adds_unseen_values(spark):
    store = spark.createDataFrame(
        [("u1", "en", "Stored", ["t1"], None, None), ("u1", "de", "Gespeichert", ["t9"], [], None),
         ("u2", "en", None, None, ["i1"], None)],
        "url string, lang string, label string, types array<string>, depictions array<string>, updated_at timestamp")
    dump = spark.createDataFrame(
        [("u1", None, ["t2", "t1"], ["i5"]), ("u3", None, None, None)],
        "url string, label string, types array<string>, depictions array<string>")
    out = {(r.url, r.lang): r for r in ent.merge_entities(store, dump, "en").collect()}
    assert out[("u1", "en")].label == "Stored" and out[("u1", "en")].types == ["t1", "t2"]
    assert out[("u1", "en")].depictions == ["i5"] and not out[("u1", "en")].is_new
    assert out[("u1", "de")].types == ["t9"]
    assert out[("u2", "en")].depictions == ["i1"]
    assert out[("u3", "en")].is_new and out[("u3", "en")].types == [] and out[("u3", "en")].label is None


def test_a_dump_is_parsed_once_for_all_languages(spark, data_dir, monkeypatch):
    parsed = []
    scan = ent.scan_triples
    monkeypatch.setattr(ent, "scan_triples", lambda lines: parsed.append(lines) or scan(lines))
    rows = jobs.refresh_entities_from_annotations_job(spark, os.path.join(data_dir, "sf0.001"), ["en", "de"]).collect()
    assert [r.lang for r in rows] == ["en", "de"] and len(parsed) == 1


def test_terms_may_hold_what_separates_them_in_a_rewritten_statement(spark):
    rows = [("a.nt", 1, f'<{KB}Y> {LABEL} "$1 $2"@en . # $3\n'), ("a.nt", 2, f"{KB}Y\n{LABEL}\nno triple\n")]
    assert [(r.line_no, r.subject, r.object) for r in ent.scan_triples(_lines(spark, rows)).collect()] == [(1, f"{KB}Y", "$1 $2")]
