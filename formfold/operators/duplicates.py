"""Applications of one owner or business, linked through the values they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.masks import ssn_valid
from formfold.functions.text import digits_of_length, plain_text
from formfold.operators.components import connected_components
from formfold.operators.hot_keys import join_each_key
from formfold.sources.storage import materialize


def identities() -> dict[str, Column]:
    """What tells an applicant, by kind, as comparable text; NULL where it is missing or incomplete."""
    ssn = digits_of_length(F.col("owner_ssn"), 9)
    name = [plain_text(F.col(f"basic_{part}")) for part in ("first_name", "last_name", "business_name")]
    return {
        "ssn": F.when(ssn_valid(ssn), ssn),
        "ein": digits_of_length(F.col("business_ein"), 9),
        "phone": digits_of_length(F.col("basic_phone_number"), 10),
        "email": plain_text(F.col("basic_email")),
        "name": F.concat(name[0], F.lit("\n"), name[1], F.lit("\n"), name[2]),
    }


def duplicate_applications(apps: DataFrame) -> DataFrame:
    """``(submission_id, first_submission_id, group_size, matched_on)`` of every
    application that shares an identity with another one, directly or through others.

    Each shared value is a node of its own, linked to the applications that
    have it: a million applications with one phone number give a million links.
    The smallest node of a group is its application with the lowest id.
    """
    kinds = identities()
    pairs = F.array(*(F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in kinds.items()))
    values = materialize(apps.select("id", "submission_id", F.inline(pairs)).where("value IS NOT NULL"), "identities")
    shared = values.groupBy("kind", "value").agg(F.count("*").alias("n")).where("n > 1")
    matched = materialize(join_each_key(values, shared, ["kind", "value"], "n", values.count()), "shared-identities")

    application = F.struct(F.lit("").alias("kind"), F.col("id"), F.lit("").alias("value"))
    value = F.struct("kind", F.lit(0).cast("bigint").alias("id"), "value")
    linked = connected_components(matched.select(application.alias("a"), value.alias("b")))
    linked = linked.where("node.kind = ''").select("node.id", F.col("root.id").alias("group"))

    found = matched.groupBy("id", "submission_id").agg(F.collect_set("kind").alias("found"))
    in_order = F.filter(F.array(*map(F.lit, kinds)), lambda k: F.array_contains("found", k))
    members = found.join(linked, "id", "left").select("id", "submission_id", F.coalesce("group", "id").alias("group"), in_order.alias("matched_on"))
    members = materialize(members, "duplicates")
    groups = members.groupBy("group").agg(
        F.count("*").alias("n"), F.count("*").alias("group_size"), F.min_by("submission_id", "id").alias("first_submission_id")
    )
    return join_each_key(members, groups, ["group"], "n", members.count()).select(
        "submission_id", "first_submission_id", "group_size", "matched_on"
    )
