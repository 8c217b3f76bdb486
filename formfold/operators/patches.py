"""Patches (the columns one post writes) and their last-write-wins fold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formfold.operators.projection import with_allow_list
from formfold.operators.signatures import signature_value
from formfold.schema import DEFAULT_BASE_URL

PATCH_COLUMNS = ("seq", "ts", "submission_id", "form_name", "patch")


def posted_patches(posts: DataFrame, registry: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Add ``patch``: the columns each post writes by its own field bag.

    Swaps in the signature URL, keeps the form's allowed fields and drops NULL
    values; '' is kept and overwrites. Each row is worked out alone, so this can
    run before copies of a post are removed, and only patches are shuffled.
    """
    sig = F.try_element_at("fields", F.lit("signature"))
    _, _, new_sig = signature_value(sig, F.col("submission_id"), F.col("ts"), base_url)
    with_sig = F.when(
        sig.isNotNull() & (sig != ""),
        F.transform_values("fields", lambda k, v: F.when(k == "signature", new_sig).otherwise(v)),
    ).otherwise(F.col("fields"))
    patch = F.map_filter(with_sig, lambda k, v: F.array_contains(F.col("allowed"), k) & v.isNotNull())
    return with_allow_list(posts, registry).withColumn("patch", patch).drop("allowed")


def with_stored_files(posted: DataFrame, registry: DataFrame, overrides: DataFrame) -> DataFrame:
    """``posted_patches`` of posts with files, with the URLs of the stored ones
    (``overrides``: ``seq, overrides map``) in place of the posted values."""
    posts = with_allow_list(posted.join(overrides, "seq", "left"), registry)
    urls = F.map_filter("overrides", lambda k, v: F.array_contains(F.col("allowed"), k) & v.isNotNull())
    others = F.map_filter("patch", lambda k, _: ~F.array_contains(F.map_keys("overrides"), k))
    patch = F.when(F.col("overrides").isNull(), F.col("patch")).otherwise(F.map_concat(others, urls))
    return posts.withColumn("patch", patch).select(*PATCH_COLUMNS)


def explode_patches(patches: DataFrame, *more: str) -> DataFrame:
    """``(submission_id, seq, ts, column, value)``: one row per patched column.
    ``more`` names columns of ``patches`` to keep."""
    return patches.select("submission_id", "seq", "ts", *more, F.explode("patch").alias("column", "value"))


def as_patches(writes: DataFrame) -> DataFrame:
    """Single ``writes`` as patches of one column each."""
    return writes.select("submission_id", "seq", "ts", F.create_map("column", "value").alias("patch"))


def fold_patches(patches: DataFrame) -> DataFrame:
    """Per key and column the value of the latest patch setting it, by
    ``(ts, seq)``. The max is associative, so partial aggregation runs before
    the shuffle and any split or order of the patches gives the same rows."""
    latest = F.max(F.struct("ts", "seq", "value"))
    return (
        explode_patches(patches)
        .groupBy("submission_id", "column")
        .agg(latest.alias("m"))
        .select(
            "submission_id", "column",
            F.col("m.value").alias("value"), F.col("m.ts").alias("last_ts"), F.col("m.seq").alias("last_seq"),
        )
    )
