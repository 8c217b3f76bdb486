"""At which step page visitors give up."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formfold.operators.ranking import dense_positions
from formfold.schema import FORMS, NEXT_STEPS, SESSION_HOURS

# The form on each step page: a form leads to the page that holds the next one.
STEP_FORMS = {NEXT_STEPS[form]: following for form, following in pairwise(FORMS)}


def answered_views(views: DataFrame, posts: DataFrame) -> DataFrame:
    """``(form_name, view_id, seconds)`` of each view whose browser sent the
    form at the same time or later, within the life of a browser key.

    ``views`` has view_id, browser_id, ts and form_name. The first post after
    a view is looked up within its hour, and else taken from the next hour that
    has one, so the events of a very busy browser are spread over tasks by hour.
    """
    sent = posts.select("browser_id", "form_name", "ts").distinct()
    sent = sent.withColumn("view_id", F.lit(None).cast("bigint")).withColumn("_sent", F.col("ts"))
    events = views.select("browser_id", "form_name", "ts", "view_id").withColumn("_sent", F.lit(None).cast("timestamp"))
    events = events.unionByName(sent).where(F.col("browser_id").isNotNull())
    events = events.withColumn("_hour", F.expr("unix_seconds(ts) div 3600"))

    form = ["browser_id", "form_name"]
    # Running back in time, with equal times together, the least time so far is the next post.
    in_hour = Window.partitionBy(*form, "_hour").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, 0)
    hours_after = Window.partitionBy(*form).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*form, "_hour").agg(F.min("_sent").alias("_first"))
    hours = hours.withColumn("_later", F.min("_first").over(hours_after)).drop("_first")
    found = events.withColumn("_next", F.min("_sent").over(in_hour)).where("_sent IS NULL").join(hours, [*form, "_hour"])
    micros = F.unix_micros(F.coalesce("_next", "_later")) - F.unix_micros("ts")
    return found.select("form_name", "view_id", (micros / 1_000_000).alias("seconds")).where(
        F.col("seconds") < SESSION_HOURS * 3600
    )


def step_drop_off(views: DataFrame, posts: DataFrame) -> DataFrame:
    """Per step page: its views, how many led to its form being sent, and the
    median of the seconds that took.

    ``views`` carry their ``step``. The median is exact: the answers are put in
    order over all tasks, and the middle ones are picked by position.
    """
    steps = views.sparkSession.createDataFrame(list(STEP_FORMS.items()), "step string, form_name string")
    seen = views.join(F.broadcast(steps), "step")
    answers = answered_views(seen, posts.where(F.col("form_name").isin(*STEP_FORMS.values())))
    ranked = dense_positions(answers, ["form_name", "seconds", "view_id"], "_position")
    forms = ranked.groupBy("form_name").agg(F.count("*").alias("n_answered"), F.min("_position").alias("_first"))
    middle = (
        ranked.join(F.broadcast(forms), "form_name")  # one row per form
        .where("_position - _first IN ((n_answered - 1) div 2, n_answered div 2)")
        .groupBy("form_name")
        .agg(F.first("n_answered").alias("n_answered"), F.avg("seconds").alias("median_seconds"))
    )
    counts = seen.groupBy("step").agg(F.count("*").alias("n_views"))
    return steps.join(counts, "step", "left").join(middle, "form_name", "left").select(
        "step",
        "form_name",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_views", "n_answered")),
        "median_seconds",
    )
