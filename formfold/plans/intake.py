"""The submit job: raw form posts and temp files in, a new application
snapshot, blobs, violations and quarantined posts out."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formfold.operators.identity import resolve_submission_ids
from formfold.operators.merge import conform_applications, last_writes, merge_applications, upsert_applications
from formfold.operators.patches import PATCH_COLUMNS, posted_patches, with_stored_files
from formfold.operators.signatures import extract_signatures, has_signature
from formfold.operators.uploads import (
    admit_uploads,
    attached_files,
    flatten_uploads,
    has_files,
    name_uploads,
    store_uploads,
    upload_overrides,
)
from formfold.plans.archive import add_to_archive
from formfold.schema import DEFAULT_BASE_URL
from formfold.sources.form_posts import field_bag, filter_known_forms, known_form
from formfold.sources.storage import materialize, read_snapshot_before, write_snapshot

# Copies of one redelivered post are numbered in chunks of this many rows, so
# a post delivered very many times is expanded by many tasks, not one.
COPY_CHUNK = 100_000


@dataclass
class Intake:
    """The stages of the submit job over one set of inputs (all lazy)."""

    signed_posts: DataFrame
    files: DataFrame
    checked_files: DataFrame
    stored_files: DataFrame
    patches: DataFrame


def keyed_posts(posts: DataFrame) -> DataFrame:
    """Posts of the known forms with application key and field bag; copies are still among them."""
    return resolve_submission_ids(filter_known_forms(posts).withColumn("fields", field_bag()))


def once_per_post(keyed: DataFrame, *kept: str) -> DataFrame:
    """Each distinct post once, with its ``kept`` columns.

    What a later step reads is worked out before copies are removed, so only
    that is shuffled. Each post travels as one struct: branches that keep the same
    columns plan the same shuffle and Spark runs it once. ``post_seq`` equals ``seq``.
    """
    whole = keyed.select("seq", F.struct(F.col("seq").alias("post_seq"), *kept).alias("_post"))
    return whole.groupBy("seq").agg(F.first("_post").alias("_post")).select("seq", "_post.*")


def prepare_intake(posts: DataFrame, temp_files: DataFrame, registry: DataFrame,
                   base_url: str = DEFAULT_BASE_URL, stage: bool = False, copies: bool = False) -> Intake:
    """Posts with a signature, the files of posts with admission and names, and patches.

    Patches, files and signatures each take what they need from the posts: whole
    bags are shuffled only for posts with files or a signature. By default all
    stages stay lazy. With ``stage=True`` (jobs that run several actions over the
    same intake) the stored-file rows and the patches are written once as stage
    tables in the shared checkpoint folder instead of being recomputed per action.

    With ``copies=True`` the patch of a redelivered post may be there several times.
    That changes nothing for the merge, and saves it a shuffle of all patches.
    """
    keep = materialize if stage else (lambda df, _label: df)
    keyed = keyed_posts(posts)
    signed = once_per_post(keyed.where(has_signature()), "ts", "submission_id", "form_name", "fields")

    columns = ("ts", "submission_id", "form_name", "patch")
    posted = posted_patches(keyed, registry, base_url)
    files = once_per_post(keyed.where(has_files()), "ts", "submission_id", "form_name", attached_files().alias("files"))
    # Joining posts to the URLs of their files filters the numbers of the files' posts. On a
    # number that is no grouping column, that filter stays behind the shared shuffle.
    files = flatten_uploads(files.withColumn("seq", F.col("post_seq")))
    checked = admit_uploads(files, temp_files)
    stored = keep(name_uploads(checked.where(F.col("admitted")), base_url), "stored-files")

    with_files = once_per_post(posted.where(has_files()), *columns)
    without_files = posted.where(~has_files())
    without_files = without_files.select("seq", *columns) if copies else once_per_post(without_files, *columns)
    patches = with_stored_files(with_files, registry, upload_overrides(stored)).unionByName(
        without_files.select(*PATCH_COLUMNS)
    )
    return Intake(signed, files, checked, stored, keep(patches.where(F.size("patch") > 0), "patches"))


def blob_rows(intake: Intake, temp_files: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Stored uploads and decoded signatures as one blob table keyed by
    ``(seq, field, idx)``."""
    uploads = store_uploads(intake.stored_files, temp_files).withColumn("kind", F.lit("upload"))
    signatures = (
        extract_signatures(intake.signed_posts, base_url)
        .where(F.col("content").isNotNull())
        .select(
            "seq",
            F.lit("signature").alias("field"),
            F.lit(None).cast("int").alias("idx"),
            "submission_id",
            F.col("value").alias("url"),
            "content",
            F.length("content").cast("bigint").alias("n_bytes"),
            F.lit("signature").alias("kind"),
        )
    )
    return uploads.unionByName(signatures)


def quarantine_form_posts(posts: DataFrame, patches: DataFrame) -> DataFrame:
    """Every raw form-post row that writes nothing, with the first reason:
    'redelivered' for copies after the first, 'unknown_form', 'empty_patch'.

    Copies are counted with a map-side partial aggregate; the rows of later
    copies are generated from the count in chunks spread over tasks.
    """
    copies = posts.groupBy("seq").agg(F.count(F.lit(1)).alias("_n"), F.first("form_name").alias("form_name"))
    chunks = (
        copies.where(F.col("_n") > 1)
        .select("seq", "form_name", "_n",
                F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 2) / COPY_CHUNK).cast("bigint")))
                .alias("_c"))
        .repartition("seq", "_c")
    )
    redelivered = chunks.select(
        "seq",
        "form_name",
        F.explode(
            F.sequence(2 + F.col("_c") * COPY_CHUNK, F.least(F.col("_n"), 1 + (F.col("_c") + 1) * COPY_CHUNK))
        ).alias("copy_no"),
        F.lit("redelivered").alias("reason"),
    ).withColumn("copy_no", F.col("copy_no").cast("int"))
    first = copies.select("seq", "form_name", F.lit(1).alias("copy_no"))
    unknown = first.where(~F.coalesce(known_form(), F.lit(False))).withColumn("reason", F.lit("unknown_form"))
    empty = (
        first.where(known_form())
        .join(patches.select("seq"), "seq", "left_anti")
        .withColumn("reason", F.lit("empty_patch"))
    )
    return redelivered.unionByName(unknown).unionByName(empty).select("seq", "copy_no", "form_name", "reason")


def run_intake_batch(apps: DataFrame, posts: DataFrame, temp_files: DataFrame, registry: DataFrame,
                     out_dir: str, batch_id: int = 0, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Run the submit job and write its outputs under ``out_dir``.

    Every run adds a folder ``batch=...`` to each of these tables and leaves
    those of earlier runs alone: ``quarantine`` (posts that write nothing),
    ``violations`` (type and length problems), ``last_writes`` (when each
    column was last written), ``applications`` (the new complete snapshot) and
    the two tables of ``archive`` (stored files and signatures, see
    ``formfold.plans.archive``). Returns the snapshot as read back.

    Posts may be taken in by several runs with growing ``batch_id`` over one
    ``out_dir``, each on the snapshot of the run before it: posts that arrive
    late then leave newer values alone.
    """
    spark = apps.sparkSession

    def write(df: DataFrame, name: str) -> str:
        return write_snapshot(df, os.path.join(out_dir, name), batch_id)

    intake = prepare_intake(posts, temp_files, registry, base_url, stage=True, copies=True)
    write(quarantine_form_posts(posts, intake.patches), "quarantine")
    add_to_archive(blob_rows(intake, temp_files, base_url), os.path.join(out_dir, "archive"), batch_id)
    earlier = read_snapshot_before(spark, os.path.join(out_dir, "last_writes"), batch_id)
    merged = merge_applications(apps, intake.patches, earlier)
    write(conform_applications(merged), "violations")
    write(last_writes(intake.patches, earlier), "last_writes")
    return spark.read.parquet(write(upsert_applications(merged), "applications"))
