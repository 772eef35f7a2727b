"""Readings of RDF literal text as numbers and instants, evaluated on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 calendar date, optional time with fraction, optional zone (Z or +hh:mm / +hhmm / +hh).
_ISO = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)
_WHITE_SPACE = " \t\n\r\f\v"
_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def as_double(col: Column | str) -> Column:
    """The text read as a decimal or scientific number after trimming, else null."""
    c = F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_WHITE_SPACE))
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def as_timestamp(col: Column | str) -> Column:
    """The text read as an ISO 8601 date-time whatever its declared type.

    An offset is applied; no offset means UTC; a bare date is midnight UTC; the
    result is truncated to milliseconds.  Anything else gives null.  The zone is
    made explicit before the cast, so the session time zone plays no part.
    """
    c = F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_WHITE_SPACE))
    date = F.regexp_extract(c, _ISO, 1)
    time = F.regexp_extract(c, _ISO, 2)
    zone = F.regexp_extract(c, _ISO, 3)
    zone_norm = (
        F.when(zone == "", F.lit("Z"))
        .when(zone == "Z", zone)
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    time_norm = F.when(time == "", F.lit("00:00:00")).when(F.length(time) == 5, F.concat(time, F.lit(":00"))).otherwise(time)
    text = F.concat(date, F.lit("T"), time_norm, zone_norm)
    parsed = text.try_cast("timestamp")
    return F.when(c.rlike(_ISO), F.date_trunc("millisecond", parsed))
