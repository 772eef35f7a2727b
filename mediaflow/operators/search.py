"""Weighted text postings and term search over stored media and segments.

Postings are an ordinary table of (source, url, term, weight).  Terms are
lower-cased maximal runs of Unicode letters and digits, split on the JVM with
one ``regexp_extract_all``.  Stop words are a (lang, term) table; the default
comes from Spark's own ``StopWordsRemover`` lists.  Searches join query terms
to postings, sum weights and keep the top k per request with a windowed limit
that Spark applies on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaflow.functions.ordering import top_k
from mediaflow.sources.store import Store

TERM_PATTERN = r"[\p{L}\p{N}]+"
TITLE_WEIGHT = 4
BODY_WEIGHT = 1
MEDIA_SOURCES = ("news", "post", "program")
SEGMENT_SOURCES = ("subtitle", "asr", "ocr")
# Languages of the feeds and the names of Spark's built-in stop-word lists for them.
STOP_WORD_LISTS = {"en": "english", "de": "german", "es": "spanish", "fr": "french"}


def terms(col: Column) -> Column:
    return F.regexp_extract_all(F.lower(col), F.lit(TERM_PATTERN), 0)


def default_stop_words(spark: SparkSession) -> DataFrame:
    """(lang, term) from Spark's built-in stop-word lists for en, de, es and fr."""
    from pyspark.ml.feature import StopWordsRemover

    rows = [(lang, w) for lang, name in STOP_WORD_LISTS.items() for w in StopWordsRemover.loadDefaultStopWords(name)]
    return spark.createDataFrame(rows, "lang string, term string").distinct()


def _fields(media: DataFrame, segments: DataFrame) -> DataFrame:
    """(source, url, lang, text, weight) for every indexed field."""
    m = media.select("kind", "url", "title", "content", "lang")
    lang_media = F.when(F.col("kind") == "program", F.lit("en")).otherwise(F.lower("lang"))
    titles = m.where(F.col("kind").isin("news", "program")).select(
        F.col("kind").alias("source"), "url", lang_media.alias("lang"), F.col("title").alias("text"),
        F.lit(TITLE_WEIGHT).alias("weight"))
    bodies = m.where(F.col("kind").isin(*MEDIA_SOURCES)).select(
        F.col("kind").alias("source"), "url", lang_media.alias("lang"), F.col("content").alias("text"),
        F.lit(BODY_WEIGHT).alias("weight"))
    lang_seg = F.when(F.col("kind") == "ocr", F.lit("en")).otherwise(F.lower("lang"))
    segs = segments.where(F.col("kind").isin(*SEGMENT_SOURCES)).select(
        F.col("kind").alias("source"), "url", lang_seg.alias("lang"), "text", F.lit(BODY_WEIGHT).alias("weight"))
    return titles.unionByName(bodies).unionByName(segs)


def text_postings(media: DataFrame, segments: DataFrame, stop_words: DataFrame | None = None,
                  only_terms: DataFrame | None = None) -> DataFrame:
    """(source, url, term, weight): weight = sum of field weight x occurrences, stop words dropped.

    With ``only_terms`` (column ``term``) other terms are dropped before anything is summed.
    """
    # Spark's own lists have some thousand words, so they can be broadcast; a given list may be of any size.
    stop = (F.broadcast(default_stop_words(media.sparkSession)) if stop_words is None
            else stop_words.select("lang", "term").distinct())
    tokens = _fields(media, segments).select(
        "source", "url", "lang", "weight", F.explode(terms(F.col("text"))).alias("term"))
    if only_terms is not None:
        tokens = tokens.join(only_terms, "term", "left_semi")
    counted = tokens.groupBy("source", "url", "lang", "term").agg(F.sum("weight").alias("weight"))
    kept = counted.join(stop, ["lang", "term"], "left_anti")
    return kept.groupBy("source", "url", "term").agg(F.sum("weight").cast("bigint").alias("weight"))


def query_terms(spark: SparkSession, query_text: str) -> DataFrame:
    q = spark.createDataFrame([(query_text,)], "q string")
    return q.select(F.explode(terms(F.col("q"))).alias("term")).distinct()


def text_search(postings: DataFrame, query_text: str, k: int, sources: Sequence[str] | None = None) -> DataFrame:
    """Top k records matching any query term, by summed posting weight; ties by source, url."""
    spark = postings.sparkSession
    p = postings if sources is None else postings.where(F.col("source").isin(list(sources)))
    qt = query_terms(spark, query_text)
    scores = p.join(F.broadcast(qt), "term").groupBy("source", "url").agg(F.sum("weight").cast("bigint").alias("score"))
    scores = scores.where(F.col("score") > 0)
    return top_k(scores, [F.col("score").desc(), F.col("source").asc(), F.col("url").asc()], k).select(
        "rank", "source", "url", "score")


def request_terms(requests: DataFrame) -> DataFrame:
    """The distinct terms of all search requests."""
    return requests.select(F.explode(terms(F.col("query_text"))).alias("term")).distinct()


def batch_text_search(postings: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request's top k at once: (request_id, rank, source, url, score)."""
    targets = F.when(F.col("target") == "media", F.array(*[F.lit(s) for s in MEDIA_SOURCES])).when(
        F.col("target") == "segments", F.array(*[F.lit(s) for s in SEGMENT_SOURCES]))
    req_terms = requests.select(
        "request_id", "k", F.explode(targets).alias("source"), terms(F.col("query_text")).alias("ts")
    ).select("request_id", "k", "source", F.explode(F.array_distinct("ts")).alias("term"))
    scores = req_terms.join(postings, ["source", "term"]).groupBy("request_id", "k", "source", "url").agg(
        F.sum("weight").cast("bigint").alias("score")).where(F.col("score") > 0)
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("source").asc(), F.col("url").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    # A literal bound (the largest k asked for) lets Spark keep only the top rows of each request on the
    # map side (WindowGroupLimit) before the shuffle, so a request matching most records never sends
    # all of them to one task; the per-request k is applied after.
    k_max = requests.agg(F.max("k")).first()[0] or 0
    ranked = ranked.where(F.col("rank") <= F.lit(int(k_max)))
    return ranked.where(F.col("rank") <= F.col("k")).select("request_id", "rank", "source", "url", "score")


def index_summary(postings: DataFrame) -> DataFrame:
    """Per source: documents with a posting, distinct terms, and postings."""
    return postings.groupBy("source").agg(
        F.count_distinct("url").cast("bigint").alias("documents"),
        F.count_distinct("term").cast("bigint").alias("terms"),
        F.count(F.lit(1)).cast("bigint").alias("postings"),
    )


def write_postings(postings: DataFrame, store: Store) -> DataFrame:
    """Store the postings in the order of their terms, so that a term is found in few row groups.

    The ranges run over the whole key, so the rows of a frequent term fill several files.
    """
    return store.write("postings", postings.repartitionByRange("term", "source", "url"), sort_by=["term", "source", "url"])
