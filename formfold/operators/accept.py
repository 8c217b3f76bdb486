"""Accepting applications in bulk, receipts and the pending queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formfold.functions.times import utc_wall
from formfold.schema import ACCEPTED, APPLICATION_NAMES

ACCEPT_MESSAGE = "Status updated to accepted"


def as_merged(apps: DataFrame) -> DataFrame:
    """An application table in the shape of a merge result with no patches."""
    return apps.select(
        *APPLICATION_NAMES,
        F.lit(True).alias("_existed"),
        F.lit(None).cast("timestamp").alias("_first_ts"),
        F.lit(None).cast("bigint").alias("_first_seq"),
    )


def first_accepts(merged: DataFrame, requests: DataFrame) -> DataFrame:
    """``(submission_id, acc struct<ts, seq>, was_accepted, was_pending)``: the
    first valid request, in ``(ts, seq)`` order, that lists the key after it exists.

    A key exists for a request if it was in the table, or if its first patch
    comes before the request. Requests are summed up by key and hour before
    they meet the table, so a key that very many requests list has one row per
    hour there. Only for the hour in which a new key began are its requests
    compared one by one; these are joined on key and hour.
    """
    listed = requests.where(F.col("status_code") == 200).select(
        F.explode(F.array_distinct("keys")).alias("submission_id"),
        F.struct("ts", "seq").alias("acc"),
        F.expr("unix_seconds(ts) div 3600").alias("_hour"),
    )
    keys = merged.select(
        "submission_id",
        "_existed",
        F.struct(F.col("_first_ts").alias("ts"), F.col("_first_seq").alias("seq")).alias("_first"),
        F.expr("unix_seconds(_first_ts) div 3600").alias("_first_hour"),
        F.coalesce(F.col("status") == ACCEPTED, F.lit(False)).alias("was_accepted"),
        _pending().alias("was_pending"),
    )
    columns = ["submission_id", "acc", "was_accepted", "was_pending"]
    hours = listed.groupBy("submission_id", "_hour").agg(F.min("acc").alias("acc"))
    later = hours.join(keys, "submission_id").where("_existed OR _hour > _first_hour")
    began = keys.where("NOT _existed").withColumnRenamed("_first_hour", "_hour")
    same_hour = listed.join(began, ["submission_id", "_hour"]).where(F.col("acc") > F.col("_first"))
    return (
        later.select(*columns)
        .unionByName(same_hour.select(*columns))
        .groupBy("submission_id")
        .agg(F.min("acc").alias("acc"), *(F.first(c).alias(c) for c in columns[2:]))
    )


def accept_applications(merged: DataFrame, firsts: DataFrame) -> DataFrame:
    """Set status 'accepted' where a request accepted the key; add
    ``accepted_seq``. The accept moves ``updated_at`` only if the status was
    not already 'accepted', and never back in time."""
    return mark_accepted(merged.join(firsts.select("submission_id", "acc"), "submission_id", "left"))


def mark_accepted(merged: DataFrame) -> DataFrame:
    """``accept_applications`` for rows that have the request that accepts them, if any, as ``acc``."""
    accepted = F.col("acc").isNotNull()
    changes = accepted & ~F.coalesce(F.col("status") == ACCEPTED, F.lit(False))
    return (
        merged.withColumn("updated_at", F.greatest(F.col("updated_at"), F.when(changes, utc_wall(F.col("acc.ts")))))
        .withColumn("status", F.when(accepted, F.lit(ACCEPTED)).otherwise(F.col("status")))
        .withColumn("accepted_seq", F.col("acc.seq"))
        .drop("acc")
    )


def accept_receipts(requests: DataFrame, firsts: DataFrame) -> DataFrame:
    """Receipt of each valid request: success, message, the keys as parsed and
    ``updated_count``, the keys whose status this request changed."""
    counts = (
        firsts.where(~F.col("was_accepted"))
        .groupBy(F.col("acc.seq").alias("_seq"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    valid = requests.where(F.col("status_code") == 200)
    return valid.join(counts, valid["seq"] == counts["_seq"], "left").select(
        "seq",
        "ts",
        F.lit(True).alias("success"),
        F.lit(ACCEPT_MESSAGE).alias("message"),
        F.col("keys").alias("submission_ids"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("updated_count"),
    )


def batch_receipts(requests: DataFrame, firsts: DataFrame) -> DataFrame:
    """Receipts of all requests: 400 with the parse error, or 200 with the count."""
    receipts = accept_receipts(requests, firsts).select("seq", "updated_count")
    return requests.join(receipts, "seq", "left").select(
        "seq",
        "ts",
        F.col("status_code"),
        F.when(F.col("status_code") == 200, F.lit(ACCEPT_MESSAGE)).otherwise(F.col("message")).alias("message"),
        F.col("updated_count"),
    )


def _pending() -> Column:
    return F.col("status").isNull() | (F.col("status") == "")


def pending_applications(apps: DataFrame) -> DataFrame:
    """Applications not yet accepted: status NULL or exactly ''.

    Kept as a plain ``OR`` so the predicate is pushed to the Parquet scan.
    """
    return apps.where(_pending())


def review_backlog(merged: DataFrame, firsts: DataFrame, activity: DataFrame) -> DataFrame:
    """Per UTC day: applications opened, accepted and still waiting at its end.

    Days run from the earliest to the latest ``ts`` of ``activity``, quiet ones
    included. Rows that were in the table before the first patch count as
    waiting from the start if they are pending. Everything is summed up by day
    first; only the running total over days is worked out in one task.
    """

    def changes(rows: DataFrame, day: Column, opened: int, accepted: int, waiting: Column) -> DataFrame:
        counts = {"opened": F.lit(opened), "accepted": F.lit(accepted), "waiting": waiting}
        return rows.select(day.alias("day"), *(c.cast("bigint").alias(name) for name, c in counts.items()))

    def utc_day(ts: str) -> Column:
        return F.to_date(utc_wall(F.col(ts)))

    start = F.lit("0001-01-01").cast("date")
    span = activity.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    days = span.select(F.explode(F.sequence(utc_day("first"), utc_day("last"))).alias("day"))
    taken = firsts.where(~F.col("was_accepted"))
    daily = (
        changes(days, F.col("day"), 0, 0, F.lit(0))
        .unionByName(changes(pending_applications(merged.where("_existed")), start, 0, 0, F.lit(1)))
        .unionByName(changes(merged.where("NOT _existed"), utc_day("_first_ts"), 1, 0, F.lit(1)))
        .unionByName(changes(taken, utc_day("acc.ts"), 0, 1, -F.col("was_pending").cast("int")))
        .groupBy("day")
        .agg(*(F.sum(c).alias(c) for c in ("opened", "accepted", "waiting")))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("waiting", F.sum("waiting").over(so_far)).where(F.col("day") > start)


def export_records(apps: DataFrame) -> DataFrame:
    """``(submission_id, record)``: every column as text or JSON null.

    Dates print ``yyyy-MM-dd``, decimals with two places, timestamps
    ``yyyy-MM-dd HH:mm:ss``; names are the column names as they are.
    """
    fields = []
    for name in APPLICATION_NAMES:
        c = F.col(name)
        if name in ("created_at", "updated_at"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        fields.append(c.cast("string").alias(name))
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return apps.select("submission_id", record.alias("record"))


def stale_pending(apps: DataFrame, as_of: Column, min_idle_hours: int) -> DataFrame:
    """Pending applications whose last change is at least ``min_idle_hours``
    before ``as_of`` (a UTC wall time), for back-office follow-up.

    ``idle_hours`` counts whole hours since ``updated_at``. A row-local
    filter on top of the pending predicate: no shuffle.
    """
    return (
        pending_applications(apps)
        .select("id", "submission_id", "created_at", "updated_at", as_of.alias("as_of"))
        .withColumn("idle_hours", F.expr("timestampdiff(HOUR, updated_at, as_of)"))
        .where(F.col("idle_hours") >= min_idle_hours)
        .select("id", "submission_id", "created_at", "updated_at", "idle_hours", "as_of")
    )
