"""Taking in form posts day by day, with a log of what each day's run did.

Days that are still open are taken in together, by one pass over their posts:
the merge orders writes by the time they were posted, so it gives the same
table as one pass for each day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formfold.functions.times import utc_wall
from formfold.operators.merge import last_writes, merge_applications, upsert_applications
from formfold.operators.patches import as_patches, explode_patches
from formfold.plans.archive import add_to_archive
from formfold.plans.intake import blob_rows, prepare_intake
from formfold.schema import DEFAULT_BASE_URL
from formfold.sources.storage import complete_snapshots, read_snapshot_before, write_snapshot

LOG_COLUMNS = ("run_date", "n_posts", "n_created", "n_updated", "n_overtaken")


def arrival_days(posts: DataFrame) -> DataFrame:
    """``(run_date, first_seq, next_seq)``: the posts that arrived on each day.

    A post arrived on the latest UTC date posted so far in order of ``seq``,
    so a day begins with its first post unless a later date came before it.
    ``next_seq`` is NULL for the last day. The window sees one row per date.
    """
    days = posts.groupBy(F.to_date(utc_wall(F.col("ts"))).alias("run_date")).agg(F.min("seq").alias("first_seq"))
    later = Window.orderBy(F.desc("run_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("next_seq", F.min("first_seq").over(later))
    return days.where("next_seq IS NULL OR first_seq < next_seq")


def _by_day(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` (with seq) and the day they arrived on; ``days`` has one row per date, so it is broadcast."""
    within = (F.col("seq") >= F.col("first_seq")) & (F.col("next_seq").isNull() | (F.col("seq") < F.col("next_seq")))
    return rows.join(F.broadcast(days), within).drop("first_seq", "next_seq")


def run_log(posts: DataFrame, patches: DataFrame, apps: DataFrame, earlier: DataFrame | None, days: DataFrame) -> DataFrame:
    """One row per day of ``posts``: the ``LOG_COLUMNS`` and ``last_seq``, its last post.

    ``apps`` and ``earlier`` are the table and the last writes before these posts.
    """
    counts = _by_day(posts.select("seq").distinct(), days).groupBy("run_date").agg(
        F.count("*").alias("n_posts"), F.max("seq").alias("last_seq")
    )

    patched = _by_day(patches.select("seq", "submission_id"), days).select("run_date", "submission_id").distinct()
    known = apps.select("submission_id", F.lit(True).alias("_known"))
    first_day = F.min("run_date").over(Window.partitionBy("submission_id"))
    created = F.col("_known").isNull() & (F.col("run_date") == F.col("_first_day"))
    keys = (
        patched.withColumn("_first_day", first_day)
        .join(known, "submission_id", "left")
        .groupBy("run_date")
        .agg(F.count_if(created).alias("n_created"), F.count_if(~created).alias("n_updated"))
    )

    column = ["submission_id", "column"]
    # Patches are shuffled whole; their single writes are then summed up where they are.
    written = _by_day(patches.select("submission_id", "seq", "ts", "patch"), days)
    if earlier is not None:
        written = written.unionByName(as_patches(earlier).withColumn("run_date", F.lit(None).cast("date")))
    written = explode_patches(written.repartition("submission_id"), "run_date")
    latest = written.groupBy(*column, "run_date").agg(F.max(F.struct("ts", "seq")).alias("_latest"))
    days_before = Window.partitionBy(*column).orderBy(F.asc_nulls_first("run_date")).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = (
        latest.withColumn("_before", F.max("_latest").over(days_before))
        .where("run_date IS NOT NULL AND _before > _latest")
        .groupBy("run_date")
        .agg(F.count("*").alias("n_overtaken"))
    )
    log = counts.join(keys, "run_date", "left").join(overtaken, "run_date", "left")
    return log.na.fill(0).select(*LOG_COLUMNS, "last_seq")


def run_daily_intake(apps: DataFrame, posts: DataFrame, temp_files: DataFrame, registry: DataFrame,
                     out_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Take in all posts that arrived since the last start and return the log of all days.

    ``posts`` is the whole table of posts and ``apps`` the table before the
    first of them. Under ``out_dir`` each start adds its stored files to
    ``archive/`` and writes ``applications/`` (a complete snapshot),
    ``last_writes/`` (when each column was last written) and then ``log/``; a start counts once its log is complete, and is done
    over otherwise. A start without new posts changes nothing. A day that two
    starts took in has a log row for each.
    """
    spark = apps.sparkSession
    table_dir, writes_dir, log_dir = (os.path.join(out_dir, name) for name in ("applications", "last_writes", "log"))
    batch_id = len(complete_snapshots(spark, log_dir))
    done = read_snapshot_before(spark, log_dir, batch_id)
    last_seq = done.agg(F.max("last_seq")).first()[0] if done is not None else None
    new = posts if last_seq is None else posts.where(F.col("seq") > last_seq)
    if done is not None and new.isEmpty():
        return done.select(*LOG_COLUMNS)

    current = read_snapshot_before(spark, table_dir, batch_id)
    current = apps if current is None else current
    earlier = read_snapshot_before(spark, writes_dir, batch_id)
    intake = prepare_intake(new, temp_files, registry, base_url, stage=True, copies=True)
    add_to_archive(blob_rows(intake, temp_files, base_url), os.path.join(out_dir, "archive"), batch_id)
    patches = intake.patches
    write_snapshot(upsert_applications(merge_applications(current, patches, earlier)), table_dir, batch_id)
    write_snapshot(last_writes(patches, earlier), writes_dir, batch_id)
    log = run_log(new, patches, current, earlier, arrival_days(posts))
    path = write_snapshot(log if done is None else done.unionByName(log), log_dir, batch_id)
    return spark.read.parquet(path).select(*LOG_COLUMNS)
