"""What sets news outlets apart: the entities that each names far more often than the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.operators.related import named_entities


def log_likelihood(cells: list[tuple[Column, Column, Column]], total: Column) -> Column:
    """Twice the sum of O ln(O / E) over cells of (observed, row total, column total); empty cells add nothing."""
    parts = [F.when(o > 0, o * F.ln(o * total / (row.cast("double") * column))).otherwise(0.0) for o, row, column in cells]
    return 2 * sum(parts[1:], parts[0])


def outlet_focus(media: DataFrame, mentions: DataFrame, k: int = 10) -> DataFrame:
    """Per outlet, the ``k`` entities that its articles name most distinctly more often than those of all other outlets.

    (source, rank, entity_url, articles, share, share_elsewhere, score), ranked by the log-likelihood ratio, then more articles,
    then the smaller IRI.  Articles without a source do not count; with a single outlet there is nothing to compare.
    Counts are summed before each shuffle, so a busy entity or outlet costs a row for each task.
    """
    articles = media.where("kind = 'news' AND source IS NOT NULL").select(F.col("url").alias("resource_url"), "source")
    naming = articles.join(named_entities(mentions), "resource_url").groupBy("source", "entity_url").agg(F.count("*").alias("articles"))
    outlets = articles.groupBy("source").agg(F.count("*").alias("own"))
    named = naming.groupBy("entity_url").agg(F.sum("articles").alias("named"))
    counted = naming.join(outlets, "source").join(named, "entity_url").withColumn("total", articles.agg(F.count("*")).scalar())
    here, own, everywhere, total = map(F.col, ("articles", "own", "named", "total"))
    others, unnamed = total - own, total - everywhere
    score = log_likelihood([(here, own, everywhere), (own - here, own, unnamed), (everywhere - here, others, everywhere),
                            (others - everywhere + here, others, unnamed)], total)
    compared = counted.where(others > 0).select(
        "source", "entity_url", "articles", (here / own).alias("share"), ((everywhere - here) / others).alias("share_elsewhere"),
        F.round(score, 6).alias("score"))
    order = Window.partitionBy("source").orderBy(F.desc("score"), F.desc("articles"), "entity_url")
    ranked = compared.where("share > share_elsewhere").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("source", "rank", "entity_url", "articles", "share", "share_elsewhere", "score")
