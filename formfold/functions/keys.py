"""Sanitising of application keys before they are used or compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = r"<[^>]*>"
OCTET = r"%[0-9A-Fa-f]{2}"
WHITESPACE_RUN = r"[ \t\r\n]+"


def clean_key(c: Column) -> Column:
    """Remove tags and %XX octets, collapse whitespace runs, trim spaces.

    Removing one octet can expose another (``%%4141``), so octets are removed
    until none is left; each pass drops at least three characters, which
    bounds the passes by a third of the length. NULL stays NULL; the result
    is a fixed point, so cleaning twice changes nothing.
    """
    no_tags = F.regexp_replace(c, TAG, "")
    passes = F.sequence(F.lit(1), F.greatest(F.lit(1), F.floor(F.length(no_tags) / 3).cast("int")))
    no_octets = F.when(
        no_tags.rlike(OCTET),
        F.aggregate(passes, no_tags, lambda acc, _: F.regexp_replace(acc, OCTET, "")),
    ).otherwise(no_tags)
    return F.trim(F.regexp_replace(no_octets, WHITESPACE_RUN, " "))
