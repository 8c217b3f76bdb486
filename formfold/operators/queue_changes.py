"""What changed from day to day in the queue of pending applications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formfold.functions.times import utc_wall
from formfold.operators.accept import first_accepts, pending_applications
from formfold.operators.history import COLUMN, application_keys, stored_values
from formfold.operators.merge import typed_text_by_name
from formfold.operators.patches import explode_patches
from formfold.sources.storage import materialize


def utc_day(ts: str) -> Column:
    """The UTC date of the instant in column ``ts``."""
    return F.to_date(utc_wall(F.col(ts)))


def _time_in_queue(apps: DataFrame, patches: DataFrame, requests: DataFrame) -> DataFrame:
    """``(submission_id, opened, accepted)``: the days on which each application that
    was ever pending entered the queue (NULL: from the start) and left it (NULL: never)."""
    keys = application_keys(apps, patches)
    accepted = first_accepts(keys, requests).select("submission_id", utc_day("acc.ts").alias("accepted"))
    opened = F.when(~F.col("_existed"), utc_day("_first_ts"))
    return pending_applications(keys).join(accepted, "submission_id", "left").select("submission_id", opened.alias("opened"), "accepted")


def _changed_values(apps: DataFrame, patches: DataFrame) -> DataFrame:
    """``(submission_id, day, values)`` for each day on which an application was written to:
    the columns whose stored value at the end of the day differs from the evening before."""
    by_day = patches.withColumn("day", utc_day("ts")).repartition("submission_id", "day")
    last = explode_patches(by_day, "day").groupBy(*COLUMN, "day").agg(F.max(F.struct("ts", "seq", "value")).alias("w"))
    written = last.select(*COLUMN, "day", typed_text_by_name(F.col("column"), F.col("w.value")).alias("value"))
    touched = apps.join(patches.select("submission_id").distinct(), "submission_id", "left_semi")
    given = stored_values(touched).withColumn("day", F.lit(None).cast("date"))
    packed = [
        rows.groupBy("submission_id", "day").agg(F.collect_list(F.struct("column", "value")).alias("values"))
        for rows in (written, given)
    ]
    days = packed[0].unionByName(packed[1]).repartition("submission_id").select("submission_id", "day", F.inline("values"))
    before = F.lag("value").over(Window.partitionBy(*COLUMN).orderBy("day"))
    changed = F.when(~F.col("_before").eqNullSafe(F.col("value")), F.struct("column", "value"))
    return (
        days.withColumn("_before", before)
        .where("day IS NOT NULL")
        .groupBy("submission_id", "day")
        .agg(F.map_from_entries(F.collect_list(changed)).alias("values"))
    )


def pending_changes(apps: DataFrame, patches: DataFrame, requests: DataFrame) -> DataFrame:
    """``(day, submission_id, change, values)``: one row per UTC day and application
    whose entry in the queue differs from the evening before.

    'added' comes with all values that are not NULL, 'changed' with the new values of
    the columns that differ, 'removed' (accepted) with none. A value changed back
    on the same day is no change, and an application opened and accepted on one day
    never shows. Writes and requests count by their own time, however late they arrive.

    Writes are summed up by column and day before any step sees a whole application.
    """
    in_queue = materialize(_time_in_queue(apps, patches, requests), "time-in-queue")
    change = F.when(F.col("day") == F.col("opened"), F.lit("added")).otherwise(F.lit("changed"))
    written = (
        _changed_values(apps, patches)
        .join(in_queue, "submission_id")
        .where("accepted IS NULL OR day < accepted")
        .select("day", "submission_id", change.alias("change"), "values")
        .where("change = 'added' OR size(values) > 0")
    )
    removed = in_queue.where("accepted IS NOT NULL AND (opened IS NULL OR opened < accepted)").select(
        F.col("accepted").alias("day"), "submission_id", F.lit("removed").alias("change"),
        F.create_map().cast("map<string,string>").alias("values"),
    )
    return written.unionByName(removed)


def write_by_day(changes: DataFrame, path: str) -> DataFrame:
    """Write ``changes`` with one folder per day, so that a single day can be fetched alone, and read them back.

    Small days are written by one task each; Spark splits large ones.
    """
    changes.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path).select(*changes.columns)
