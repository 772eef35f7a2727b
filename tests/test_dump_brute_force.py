"""Dump jobs against plain-Python versions: the JVM line parser, per-file summary and missing lists."""

import os
from collections import defaultdict

import pytest

from mediaflow import vocab
from mediaflow.plans import entities
from mediaflow.sources.trig import parse_ntriples_line
from tests.brute import canonical


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def lines(spark, tables_dir):
    return [r.asDict() for r in spark.read.parquet(os.path.join(tables_dir, "kb_lines.parquet")).collect()]


@pytest.fixture(scope="module")
def wanted(spark, tables_dir):
    rows = spark.read.parquet(os.path.join(tables_dir, "mention_store.parquet")).select("entity_url").collect()
    return {r[0] for r in rows if r[0] is not None}


def _parsed(lines):
    out = []
    for r in lines:
        text = r["line"]
        if not text.strip() or text.lstrip().startswith("#"):
            continue
        t = parse_ntriples_line(text)
        if t is not None:
            out.append((r["file"], r["line_no"], t))
    return out


def test_scan_triples_matches_python_parser(spark, tables_dir, lines):
    got = {(r.file, r.line_no, r.subject, r.predicate, r.object, r.object_kind, r.datatype, r.lang)
           for r in entities.scan_triples_job(spark, tables_dir).collect()}
    want = {(f, n, *t) for f, n, t in _parsed(lines)}
    assert got == want


def test_summary_and_missing_lists_match_brute_force(spark, tables_dir, lines, wanted):
    kept = defaultdict(list)
    matched = defaultdict(set)
    for f, n, (s, p, o, kind, dtype, lang) in _parsed(lines):
        if not s.startswith(vocab.KB_RESOURCE):
            continue
        c = canonical(s)
        if s in wanted or c in wanted:
            matched[f].update({s, c} & wanted)
            kept[f].append((c, p, lang))
    files = {r["file"] for r in lines}
    want_summary = {}
    for f in files:
        k = kept[f]
        want_summary[f] = (
            len({c for c, _, _ in k}),
            sum(p == vocab.RDFS_LABEL for _, p, _ in k),
            sum(p == vocab.RDFS_LABEL and lang == "en" for _, p, lang in k),
            sum(p == vocab.RDF_TYPE for _, p, _ in k),
            sum(p in (vocab.FOAF_DEPICTION, vocab.KB_THUMBNAIL) for _, p, _ in k),
            len(wanted) - len(matched[f]),
        )
    got_summary = {r.file: (r.upserts, r.labels, r.labels_in_lang, r.types, r.depictions, r.missing)
                   for r in entities.entity_load_summary_job(spark, tables_dir).collect()}
    assert got_summary == want_summary
    got_missing = {(r.file, r.entity_url) for r in entities.missing_entities_job(spark, tables_dir).collect()}
    assert got_missing == {(f, w) for f in files for w in wanted - matched[f]}
