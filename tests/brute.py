"""Plain-Python versions of feed jobs, message by message, for checking the Spark plans."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

from mediaflow import vocab
from mediaflow.sources.trig import TrigError, parse_trig

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?$")


def timestamp(text):
    if text is None:
        return None
    m = ISO.match(text.strip())
    if not m:
        return None
    date, hh, mm, ss, frac, zone = m.groups()
    try:
        d = dt.datetime.fromisoformat(date)
        t = dt.datetime(d.year, d.month, d.day, int(hh or 0), int(mm or 0), int(ss or 0),
                        int(((frac or "") + "000")[:3]) * 1000)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        z = zone[1:].replace(":", "")
        t -= sign * dt.timedelta(hours=int(z[:2]), minutes=int(z[2:] or 0))
    return t


def canonical(iri):
    if iri is None:
        return None
    if re.search(r"%(?![0-9A-Fa-f]{2})", iri):
        return iri
    try:
        return unquote_to_bytes(iri).decode("utf-8")
    except UnicodeDecodeError:
        return iri


def latest_messages(feed_rows):
    """msg_id -> (topic, payload bytes) of the latest delivery."""
    best = {}
    for r in feed_rows:
        mid = f"{r['topic']}:{r['partition']}:{r['offset']}"
        cur = best.get(mid)
        if cur is None or r["received_at"] > cur["received_at"]:
            best[mid] = r
    return {m: (r["topic"], r["value"]) for m, r in best.items()}


def quads(value):
    """The quads of a payload, or None when it is rejected."""
    if not value:
        return None
    try:
        return parse_trig(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, TrigError, RecursionError, ValueError):
        return None


def items(qs):
    types = defaultdict(set)
    for g, s, p, o, k, d, lang in qs:
        if p == vocab.RDF_TYPE and o in vocab.MEDIA_TYPES and not s.startswith("_:"):
            types[s].add(o)
    kept = sorted(types)[:vocab.ITEM_CAP]
    return {u: types[u] for u in kept}


def props(qs):
    out = defaultdict(lambda: defaultdict(list))
    for g, s, p, o, k, d, lang in qs:
        out[s][p].append((o, k))
    return out


def _smallest(values, kind):
    vals = [o for o, k in values if k == kind]
    return min(vals) if vals else None


def news(messages):
    rows = set()
    for mid, (topic, value) in messages.items():
        qs = quads(value) if topic == vocab.TOPIC_NEWS else None
        if qs is None:
            continue
        pr = props(qs)
        for url, types in items(qs).items():
            if vocab.NEWS_ARTICLE not in types:
                continue
            f = pr[url]
            topics = tuple(sorted({o for o, k in f[vocab.TOPIC] if k == "iri"}))
            rows.add((mid, url, timestamp(_smallest(f[vocab.CREATED], "literal")), _smallest(f[vocab.TITLE], "literal"),
                      _smallest(f[vocab.CONTENT], "literal"), _smallest(f[vocab.LANGUAGE], "literal"),
                      _smallest(f[vocab.SOURCE], "iri"), _smallest(f[vocab.RELATED], "iri"), topics))
    return rows


def posts(messages):
    rows = set()
    for mid, (topic, value) in messages.items():
        qs = quads(value) if topic == vocab.TOPIC_SOCIAL else None
        if qs is None:
            continue
        pr = props(qs)
        for url, types in items(qs).items():
            if vocab.MICRO_POST in types:
                f = pr[url]
                rows.add((mid, url, timestamp(_smallest(f[vocab.CREATED], "literal")),
                          _smallest(f[vocab.LANGUAGE], "literal"), _smallest(f[vocab.CONTENT], "literal")))
    return rows


def programs(messages):
    rows = set()
    for mid, (topic, value) in messages.items():
        qs = quads(value) if topic == vocab.TOPIC_EPG else None
        if qs is None:
            continue
        pr = props(qs)
        for url, types in items(qs).items():
            if vocab.MEDIA_RESOURCE in types:
                f = pr[url]
                rows.add((mid, url, timestamp(_smallest(f[vocab.CREATED], "literal")),
                          _smallest(f[vocab.TITLE], "literal"), _smallest(f[vocab.DESCRIPTION], "literal")))
    return rows


def media_items(messages):
    rows = set()
    for mid, (topic, value) in messages.items():
        qs = quads(value)
        if qs is None:
            continue
        for url, types in items(qs).items():
            rows.update((mid, url, t) for t in types)
    return rows


def item_annotations(messages):
    rows = set()
    for mid, (topic, value) in messages.items():
        qs = quads(value) if topic in (vocab.TOPIC_NEWS, vocab.TOPIC_SOCIAL) else None
        if qs is None:
            continue
        pr = props(qs)
        wanted = vocab.NEWS_ARTICLE if topic == vocab.TOPIC_NEWS else vocab.MICRO_POST
        for url, types in items(qs).items():
            if wanted not in types:
                continue
            per_entity = defaultdict(list)
            for node, _ in pr[url][vocab.HAS_ANNOTATION]:
                confs = [float(o) for o, k in pr[node][vocab.HAS_CONFIDENCE] if _is_number(o)]
                conf = max(confs) if confs else None
                labels = [o for o, k in pr[node][vocab.RDFS_LABEL]]
                label = min(labels) if labels else None
                for link, _ in pr[node][vocab.HAS_ENTITY]:
                    if link.startswith(vocab.EN_WIKI):
                        ent = canonical(vocab.KB_RESOURCE + link[len(vocab.EN_WIKI):])
                        per_entity[ent].append((conf, label))
            for ent, cands in per_entity.items():
                confs = [c for c, _ in cands if c is not None]
                best = min(cands, key=lambda x: (x[0] is None, -(x[0] or 0), x[1] is None, x[1] or ""))
                rows.add((mid, url, ent, best[1], max(confs) if confs else None))
    return rows


def _is_number(text):
    return re.match(r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$", text.strip()) is not None


def message_counters(feed_rows):
    """Per topic over every delivery: messages, failed, named graphs, quads, media items."""
    out = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in feed_rows:
        c = out[r["topic"]]
        c[0] += 1
        qs = quads(r["value"])
        if qs is None:
            c[1] += 1
            continue
        c[2] += len({q[0] for q in qs if q[0] is not None})
        c[3] += len(qs)
        types = {q[1] for q in qs if q[2] == vocab.RDF_TYPE and q[3] in vocab.MEDIA_TYPES and not q[1].startswith("_:")}
        c[4] += len(types)
    return {t: tuple(v) for t, v in out.items()}
