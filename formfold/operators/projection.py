"""Allow-listing of form fields, routing and success events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formfold.operators.dimensions import allowed_fields
from formfold.schema import NEXT_STEPS, SUCCESS_LABELS


def with_allow_list(subs: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``allowed``: the fields the post's form may write (empty if none)."""
    allow = allowed_fields(registry).withColumnRenamed("form_name", "_form")
    joined = subs.join(allow, subs["form_name"] == allow["_form"], "left").drop("_form")
    return joined.withColumn("allowed", F.coalesce("allowed", F.array().cast("array<string>")))


def project_form_fields(subs: DataFrame, registry: DataFrame) -> DataFrame:
    """Restrict each bag to its form's allow-list, values unchanged.

    A post whose bag keeps nothing gets an empty map, not a missing row.
    """
    return with_allow_list(subs, registry).withColumn(
        "fields", F.map_filter("fields", lambda k, _: F.array_contains(F.col("allowed"), k))
    )


def _literal_map(mapping: dict[str, str]):
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def route_submissions(subs: DataFrame) -> DataFrame:
    """Add ``next_step`` and ``redirect_path`` for each post of a known form."""
    step = F.try_element_at(_literal_map(NEXT_STEPS), F.col("form_name"))
    return subs.withColumn("next_step", step).withColumn("redirect_path", F.concat(F.lit("/apply/?"), step))


def success_events(posts: DataFrame, *more: str) -> DataFrame:
    """The browser's ``form_success`` event for every submit of the seven
    labelled forms, 1.5 seconds after the post, whatever the server did.
    ``more`` names columns of the post to keep."""
    label = F.try_element_at(_literal_map(SUCCESS_LABELS), F.col("form_name"))
    return (
        posts.where(F.col("form_name").isin(*SUCCESS_LABELS))
        .select("seq", "ts", "form_name", "page_path", *more)
        .dropDuplicates(["seq"])
        .select(
            "seq",
            (F.col("ts") + F.expr("INTERVAL 1500 MILLISECONDS")).alias("event_ts"),
            F.lit("form_success").alias("event"),
            label.alias("form_label"),
            "page_path",
            *more,
        )
    )
