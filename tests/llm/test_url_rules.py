import random
import re

from mediaflow.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/old", "block"), ("com", "", "allow"),
         ("a.example.com", "/", "block"), ("a.example.com", "/", "block"), (None, "/", "block")]


def judged(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if r[0] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_as_each_url_alone(spark):
    rng = random.Random(1)
    hosts = ["net", "example.net", "EXAMPLE.net", "x.example.net", "notexample.net", "a.example.com", "b.a.example.com",
             "example.com", "é.org", "", "net.", "example.net:80"]
    paths = ["", "/", "/en/", "/en/old/1", "/EN/", "?q=/en/", "#x", "/en/?a://b/c"]
    urls = [None, "", "no scheme", "a://b://c/d", "\n://net/\n", *("http://a.example.com/hot" for _ in range(300))]
    urls += [f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(500)]
    rows = [(i if i % 50 else None, u, "mine") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = sorted(map(tuple, judge_urls(pages, rules, ranges=5).collect()), key=repr)
    assert found == sorted([(i, *judged(u)) for i, u, _ in rows], key=repr)
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
