"""Broadcasts: the details that speech messages carry, the programme behind unnamed segments, and posts that react."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.functions.iri import canonical_iri
from mediaflow.operators.extract import programme_detail_nodes

DETAIL_COLUMNS = ["title", "channel", "scheduled_start", "image_url"]


def program_details(quads: DataFrame, status: DataFrame) -> DataFrame:
    """(program_url, title, channel, scheduled_start, image_url): one detail per programme, never mixed from several.

    The latest message that describes the programme counts, and in it the latest scheduled start.
    """
    order = F.struct("received_at", "partition", "offset")
    details = programme_detail_nodes(quads).join(status.select("msg_id", order.alias("delivery")), "msg_id").distinct()
    latest = details.groupBy("program_url").agg(F.max("delivery").alias("delivery"))
    order = [F.col("scheduled_start").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ("title", "channel", "image_url")]]
    # Only the details of one message are left for each programme.
    last = details.join(latest, ["program_url", "delivery"]).withColumn("place", F.row_number().over(Window.partitionBy("program_url").orderBy(*order)))
    return last.where("place = 1").select("program_url", *DETAIL_COLUMNS)


def bin_of(time: Column, minutes: int) -> Column:
    """The number of the time bin of ``minutes`` that a timestamp lies in."""
    return F.floor(F.unix_micros(time) / (minutes * 60_000_000))


def bins_until(time: Column, minutes: int) -> Column:
    """Bins that the ``minutes`` from a timestamp on touch: its own and the next one."""
    return F.sequence(bin_of(time, minutes), bin_of(time, minutes) + 1)


def _within(earlier: str, later: str, minutes: int) -> Column:
    passed = F.unix_micros(later) - F.unix_micros(earlier)
    return passed.between(0, minutes * 60_000_000)


def channel_key(channel: Column) -> Column:
    """A channel id as it is compared: trimmed, in lower case, with a hyphen for white space."""
    return F.regexp_replace(F.lower(F.regexp_replace(channel, r"(?U)^\s+|\s+$", "")), r"(?U)\s+", "-")


def identify_broadcasts(segments: DataFrame, details: DataFrame, placeholder: str, max_minutes: int = 240) -> DataFrame:
    """(url, title, scheduled_start, program_url) of each segment of the ``placeholder`` programme.

    A segment belongs to the latest broadcast of its channel that was scheduled at most ``max_minutes`` before it.
    An as-of join over time bins: rows meet by channel and bin, so one busy channel or programme fills many tasks.
    """
    unnamed = segments.where(F.col("program_url") == placeholder).select("url", channel_key(F.col("channel")).alias("channel"), "start_time")
    known = details.where("title IS NOT NULL AND channel IS NOT NULL AND scheduled_start IS NOT NULL").select(
        channel_key(F.col("channel")).alias("channel"), "scheduled_start", "title", "program_url",
        (F.col("program_url") == placeholder).alias("is_placeholder")).distinct()
    # Of details that start together on a channel one wins for every segment.
    known = known.groupBy("channel", "scheduled_start").agg(F.min(F.struct("is_placeholder", "title", "program_url")).alias("named"))
    fits = unnamed.withColumn("bin", bin_of(F.col("start_time"), max_minutes)).join(
        known.withColumn("bin", F.explode(bins_until(F.col("scheduled_start"), max_minutes))), ["channel", "bin"])
    fits = fits.where(_within("scheduled_start", "start_time", max_minutes)).groupBy("url").agg(
        F.max_by(F.struct("scheduled_start", "named"), "scheduled_start").alias("found"))
    return unnamed.join(fits, "url", "left").select("url", "found.named.title", "found.scheduled_start", "found.named.program_url")


def broadcast_reactions(media: DataFrame, mentions: DataFrame, minutes: int = 180) -> DataFrame:
    """(program_url, broadcast_date, posts, entities): posts created up to ``minutes`` after a broadcast began that name an entity of it.

    An interval join: programmes and posts meet by entity and time bin, then the exact times decide.
    """
    named = mentions.where("entity_url IS NOT NULL").select("resource_url", canonical_iri("entity_url").alias("entity"))
    dated = media.where("created IS NOT NULL").select("url", "kind", "created")
    programs, posts = dated.where("kind = 'program'"), dated.where("kind = 'post'")
    # A track can lie below several programmes whose urls continue each other, so every reading of its url counts.
    cuts = F.expr("filter(sequence(1, length(resource_url)), i -> substring(resource_url, i) rlike '^/(subtitles|audio)(/|$)')")
    tracks = named.where(F.col("resource_url").rlike("/(subtitles|audio)(/|$)")).select(
        F.explode(F.transform(cuts, lambda i: F.substring(F.col("resource_url"), F.lit(1), i - 1))).alias("url"), "entity").distinct()
    shown = programs.join(tracks, "url").select(F.col("url").alias("program_url"), F.col("created").alias("broadcast_date"), "entity")
    said = posts.join(named.select(F.col("resource_url").alias("url"), "entity").distinct(), "url").select(
        F.col("url").alias("post_url"), F.col("created").alias("posted"), "entity")
    pairs = shown.withColumn("bin", F.explode(bins_until(F.col("broadcast_date"), minutes))).join(
        said.withColumn("bin", bin_of(F.col("posted"), minutes)), ["entity", "bin"])
    counted = pairs.where(_within("broadcast_date", "posted", minutes)).groupBy("program_url").agg(
        F.count_distinct("post_url").alias("posts"), F.count_distinct("entity").alias("entities"))
    return programs.select(F.col("url").alias("program_url"), F.col("created").alias("broadcast_date")).join(counted, "program_url", "left").select(
        "program_url", "broadcast_date", F.coalesce("posts", F.lit(0)).alias("posts"), F.coalesce("entities", F.lit(0)).alias("entities"))
