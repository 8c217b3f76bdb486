"""Application keys: cleaning, resolution and minting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.keys import clean_key


def _counts(c: Column) -> Column:
    # A key candidate counts unless it is NULL, '' or '0' (tested before cleaning).
    return c.isNotNull() & (c != "") & (c != "0")


def minted_key(seq: Column) -> Column:
    """A key for a post that brought none: UUID-shaped text hashed from the
    post's ``seq``, so every copy and every rerun gets the same key."""
    h = F.sha2(F.concat(F.lit("formfold/minted/"), seq.cast("string")), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def resolve_submission_ids(subs: DataFrame) -> DataFrame:
    """Add ``submission_id`` and ``key_source``: the posted id, else the
    cookie id, else a minted key. The chosen raw value is then cleaned, so a
    posted single space gives the key ''."""
    posted, cookie = F.col("posted_id"), F.col("cookie_id")
    raw = F.when(_counts(posted), posted).when(_counts(cookie), cookie)
    source = F.when(_counts(posted), F.lit("posted")).when(_counts(cookie), F.lit("cookie")).otherwise(
        F.lit("minted")
    )
    return subs.withColumn("submission_id", F.coalesce(clean_key(raw), minted_key(F.col("seq")))).withColumn(
        "key_source", source
    )


def clean_keys(subs: DataFrame) -> DataFrame:
    """``posted_clean`` and ``cookie_clean``: both candidates sanitised."""
    return subs.select(
        "seq",
        clean_key(F.col("posted_id")).alias("posted_clean"),
        clean_key(F.col("cookie_id")).alias("cookie_clean"),
    )
