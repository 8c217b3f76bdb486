"""An archive of stored files that keeps equal bytes once, over all runs.

Contents are named by the hash of their bytes. Under the archive folder each
run adds ``contents/batch=...``, the bytes that no earlier run brought, and
``files/batch=...``, one row per stored file, which leads from its URL to the
hash of its bytes. No run touches what an earlier one wrote; a run that is
done over replaces its own two folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.sources.storage import read_batches, write_snapshot

CONTENTS_DDL = "content_hash string, n_bytes bigint, content binary"
FILES_DDL = (
    "kind string, seq bigint, field string, idx int, submission_id string, url string, "
    "content_hash string, n_bytes bigint"
)


def add_to_archive(stored: DataFrame, archive_dir: str, batch_id: int) -> None:
    """Add ``stored`` files (the rows of ``blob_rows``) as batch ``batch_id``.

    The contents go first, so every URL in ``files`` has its bytes even if the
    run stops in between.
    """
    spark = stored.sparkSession
    hashed = stored.withColumn("content_hash", F.sha2("content", 256))
    known = read_batches(spark, os.path.join(archive_dir, "contents"), CONTENTS_DDL, before=batch_id)
    # The first copy of each content is chosen before the shuffle, in every task.
    contents = hashed.groupBy("content_hash").agg(F.first("n_bytes").alias("n_bytes"), F.first("content").alias("content"))
    new = contents.join(known.select("content_hash"), "content_hash", "left_anti")
    write_snapshot(new, os.path.join(archive_dir, "contents"), batch_id)
    files = hashed.select(*(c.split()[0] for c in FILES_DDL.split(", ")))
    write_snapshot(files, os.path.join(archive_dir, "files"), batch_id)


def archived_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every stored file of all runs once, without bytes, though its post may have come again."""
    files = read_batches(spark, os.path.join(archive_dir, "files"), FILES_DDL)
    return files.dropDuplicates(["kind", "seq", "field", "idx"])


def archived_contents(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The bytes of every archived content: content_hash, n_bytes, content."""
    return read_batches(spark, os.path.join(archive_dir, "contents"), CONTENTS_DDL)


def document_contents(files: DataFrame) -> DataFrame:
    """One row per distinct content of archived ``files``: how many files and
    applications hold it, under which URLs, and the first post that brought it."""
    return files.groupBy("content_hash").agg(
        F.first("n_bytes").alias("n_bytes"),
        F.count("*").alias("n_files"),
        F.countDistinct("submission_id").alias("n_applications"),
        F.array_sort(F.collect_set("url")).alias("urls"),
        F.min("seq").alias("first_seq"),
    )
