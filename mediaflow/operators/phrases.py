"""Many phrases or word lists searched in many texts at once.

Each pattern is looked for only where its rarest term stands, so the work follows the rarest terms
and neither side has to fit into one worker.  ``texts`` have an ``id`` and their ``terms`` in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rarest_terms(patterns: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each distinct pattern (``pattern``, an array of terms) with its rarest term among ``tokens`` and its place in the pattern.

    Patterns with a term that occurs nowhere are left out, as are those without terms.
    """
    places = patterns.select("pattern").distinct().select("pattern", F.posexplode("pattern").alias("place", "term"))
    counts = tokens.join(places.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
    rarest = places.join(counts, "term", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place")).alias("rarest"))
    return rarest.where("rarest.n > 0").select("pattern", "rarest.term", "rarest.place")


def _confirmed(texts: DataFrame, candidates: DataFrame, holds: Callable[[Column, Column], Column]) -> DataFrame:
    """Candidates (``id``, ``found``) for which ``holds`` is true on the terms of their text."""
    collected = candidates.groupBy("id").agg(F.collect_set("found").alias("candidates"))
    rows = texts.join(collected, "id").select("id", F.explode(F.filter("candidates", lambda found: holds(F.col("terms"), found))).alias("found"))
    return rows.select("id", "found.*")


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(id, start, pattern): every place where all terms of a phrase stand next to each other, in order."""
    tokens = texts.select("id", F.posexplode("terms").alias("position", "term"))
    candidates = tokens.join(rarest_terms(phrases, tokens), "term").select(
        "id", F.struct((F.col("position") - F.col("place")).alias("start"), "pattern").alias("found")).where("found.start >= 0")
    return _confirmed(texts, candidates, lambda terms, found: F.slice(terms, found["start"] + 1, F.size(found["pattern"])) == found["pattern"])


def find_word_lists(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """(id, pattern): texts that hold every term of a list, in any order."""
    tokens = texts.select("id", F.explode(F.array_distinct("terms")).alias("term"))
    candidates = tokens.join(rarest_terms(lists, tokens), "term").select("id", F.struct("pattern").alias("found"))
    return _confirmed(texts, candidates, lambda terms, found: F.size(F.array_except(found["pattern"], terms)) == 0)


def named_entities_in_texts(media: DataFrame, segments: DataFrame, entities: DataFrame, terms: Callable[[Column], Column]) -> DataFrame:
    """(source, url, entity_url, mentions): known entities whose label stands in a title, a body or a segment's text.

    ``terms`` turns a text column into terms.  Labels in all languages count.  ``mentions`` are places; two labels of one entity at one place count once.
    """
    field = lambda df, name: df.select(F.struct(F.col("kind").alias("source"), "url", F.lit(name).alias("field")).alias("id"),
                                       terms(F.col(name)).alias("terms")).where(F.size("terms") > 0)
    texts = field(media, "title").unionByName(field(media, "content")).unionByName(field(segments, "text"))
    labels = entities.select(F.col("url").alias("entity_url"), terms(F.col("label")).alias("pattern")).where(F.size("pattern") > 0).distinct()
    places = find_phrases(texts, labels).join(labels, "pattern").select("id", "start", "entity_url").distinct()
    return places.groupBy("id.source", "id.url", "entity_url").agg(F.count("*").alias("mentions"))
