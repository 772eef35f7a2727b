"""Allow and block rules for URLs, applied by a distributed sorted sweep.

A host with its labels reversed (``org.example.www.``) starts with the reversed
name of every domain above it, so a rule's domain covers one interval of sorted
hosts.  URLs are dealt into ranges of that order, each rule goes to the ranges
that its interval touches, and one pass over a sorted range keeps a stack of the
rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaflow.shipping import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> Column:
    """Reversed labels, each followed by a dot; empty for an empty host."""
    return F.when(F.col(host) == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", ranges: int | None = None) -> DataFrame:
    """The verdict on every URL: that of the longest rule that fits, else ``default``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's path; an empty rule host
    fits every URL.  The longest host wins, then the longest path, then the verdict
    that sorts last (of repeated rules).  Rules with a null field are ignored.  A null
    URL has an empty host and path.  Repeated rows and null ids are judged like others;
    other columns are ignored.

    Returns ``id``, ``host``, ``path``, ``rule`` (host and path; null if none) and ``verdict``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    urls = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
            .select("id", url_host("url").alias("host"), url_path("url").alias("path"))
            .withColumn("key", host_key("host")))
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range borders from a fixed number of sampled keys per range; they steer the load, not the result.
    sampled = urls.select("key").orderBy(F.rand(11)).limit(20 * ranges).collect()
    keys = sorted(r.key.encode() for r in sampled)
    borders = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []

    def ranges_of(kind: str):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                of, spans = [], []
                for i, key in enumerate(batch["key"].to_pylist()):
                    key = key.encode()
                    first, last = bisect_left(borders, key), bisect_right(borders, key)
                    if kind == "rule":  # every range up to the last key that starts with this one
                        last = bisect_right(borders, key + b"\xff")
                        spans += range(first, last + 1)
                        of += [i] * (last + 1 - first)
                    else:  # a frequent host fills several ranges; its URLs take turns
                        spans.append(first + i % (last + 1 - first))
                        of.append(i)
                dealt = batch.take(pa.array(of, pa.int64()))
                yield pa.RecordBatch.from_arrays([*dealt.columns, pa.array(spans, pa.int32())],
                                                 [*dealt.schema.names, "range"])
        return deal

    id_type = urls.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, host string, path string, key string, verdict string, range int"
    rule_rows = (rules.dropna(subset=["host", "path", "verdict"]).distinct()
                 .select(F.lit(None).cast(id_type).alias("id"), "host", "path", "verdict")
                 .withColumn("key", host_key("host")).select("id", "host", "path", "key", "verdict"))
    both = urls.select("id", "host", "path", "key", F.lit(None).cast("string").alias("verdict")).mapInArrow(
        ranges_of("url"), columns).unionByName(rule_rows.mapInArrow(ranges_of("rule"), columns))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_rules = None, []
        for batch in batches:
            kept, found, verdicts = [], [], []
            rows = zip(*(batch[c].to_pylist() for c in ("range", "key", "host", "path", "verdict")))
            for i, (span, key, host, path, verdict) in enumerate(rows):
                if span != now:
                    now, open_rules = span, []
                while open_rules and not key.startswith(open_rules[-1][0]):
                    open_rules.pop()
                if verdict is not None:
                    open_rules.append((key, host, path, verdict))
                    continue
                fits = next((r for r in reversed(open_rules) if path.startswith(r[2])), None)
                kept.append(i)
                found.append(fits and fits[1] + fits[2])
                verdicts.append(fits[3] if fits else default)
            urls_of = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [urls_of["id"], urls_of["host"], urls_of["path"], pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
                ["id", "host", "path", "rule", "verdict"])

    # Within a range: a domain's rules before its URLs, short paths before long ones, so the stack's top is the longest.
    ordered = both.repartition(ranges, "range").sortWithinPartitions(
        "range", "key", F.col("verdict").isNull(), F.length("path"), "verdict")
    return ordered.mapInArrow(sweep, f"id {id_type}, host string, path string, rule string, verdict string")
