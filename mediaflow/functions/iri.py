"""Column functions on IRIs: canonical spelling, knowledge-base membership, wiki links, tracks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediaflow import vocab

_REPLACEMENT = "\ufffd"  # U+FFFD, what a failed UTF-8 decode yields


def _count(col: Column, needle: str) -> Column:
    return (F.length(col) - F.length(F.replace(col, F.lit(needle), F.lit("")))) / F.lit(len(needle))


def canonical_iri(col: Column | str) -> Column:
    """Percent-decode an IRI once as UTF-8, keeping '+' as '+'.

    A malformed escape (``%G1``, a lone ``%``) or escapes that do not form UTF-8
    leave the IRI unchanged.  Runs on the JVM: ``try_url_decode`` fails on a bad
    escape, and an invalid byte sequence shows up as an extra U+FFFD that the
    raw text does not account for.
    """
    c = F.col(col) if isinstance(col, str) else col
    decoded = F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    expected_fffd = _count(c, _REPLACEMENT) + _count(F.upper(c), "%EF%BF%BD")
    bad_bytes = _count(decoded, _REPLACEMENT) != expected_fffd
    return F.when(~c.contains("%"), c).when(c.isNull(), F.lit(None)).when(decoded.isNull() | bad_bytes, c).otherwise(decoded)


def is_main_entity(col: Column | str, prefix: str = vocab.KB_RESOURCE) -> Column:
    """True when the IRI belongs to the main knowledge base (case-sensitive prefix)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.startswith(prefix)


def wiki_to_entity(col: Column | str, wiki: str = vocab.EN_WIKI, kb: str = vocab.KB_RESOURCE) -> Column:
    """Map an English wiki link to its canonical knowledge-base IRI; anything else gives null."""
    c = F.col(col) if isinstance(col, str) else col
    mapped = F.concat(F.lit(kb), F.substring(c, len(wiki) + 1, 1 << 30))
    return F.when(c.startswith(wiki), canonical_iri(mapped))


def track_of(col: Column | str) -> Column:
    """The track of a segment url: the prefix up to the first /subtitles, /audio or /video."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"^(.*?/(?:subtitles|audio|video))(?:/|$)", 1)


def subtitles_url(program: Column) -> Column:
    return F.concat(program, F.lit("/subtitles"))


def audio_url(program: Column) -> Column:
    return F.concat(program, F.lit("/audio"))


def video_url(program: Column) -> Column:
    return F.concat(program, F.lit("/video"))
