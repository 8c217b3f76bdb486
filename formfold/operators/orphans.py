"""Stored files that no application refers to any more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formfold.functions.json_text import whole_value
from formfold.operators.history import stored_values
from formfold.operators.patches import explode_patches


def referred_urls(values: DataFrame) -> DataFrame:
    """The distinct texts that the column ``value`` refers to: each whole value,
    and the elements of values that are JSON arrays. Values without a slash hold no URL."""
    texts = values.where(F.col("value").contains("/")).select("value")
    lists = texts.where(F.ltrim("value").startswith("["))
    elements = lists.select(F.explode(F.from_json(whole_value(F.col("value")), "array<string>")).alias("url"))
    return texts.select(F.col("value").alias("url")).unionByName(elements).where("url IS NOT NULL").distinct()


def orphaned_files(files: DataFrame, apps: DataFrame, patches: DataFrame) -> DataFrame:
    """The rows of stored ``files`` (with their url) to which no payload column of ``apps`` refers.

    ``reason`` is 'replaced' if a patch referred to the file, so that a later
    value took its place, else 'never_used'. References are looked up by URL:
    files that share one are all in use or all orphaned.
    """
    once_used = referred_urls(explode_patches(patches)).withColumn("_used", F.lit(True))
    reason = F.when(F.col("_used"), "replaced").otherwise("never_used")
    return (
        files.join(referred_urls(stored_values(apps)), "url", "left_anti")
        .join(once_used, "url", "left")
        .withColumn("reason", reason)
        .drop("_used")
    )
