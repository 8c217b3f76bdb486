"""Step pages, bank-statement slots, required documents and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formfold.functions.times import utc_wall
from formfold.operators.uploads import post_files
from formfold.schema import FORMS, NEXT_STEPS, PAYLOAD_COLUMNS, STEPS

STATEMENT_FIELDS = tuple(f"last4_bank_statement{i}" for i in range(1, 5))
REQUIRED_DOCUMENTS = {"id_verification_form": "driver_license", "voided_check_form": "voided_check"}


def resolve_steps(views: DataFrame) -> DataFrame:
    """Add ``step``: the query string if it names one of the steps exactly,
    otherwise the first step. The query is the text after the first '?' up
    to any '#'; scheme and host do not matter."""
    query = F.regexp_extract(F.col("url"), r"\?([^#]*)", 1)
    return views.withColumn("step", F.when(query.isin(*STEPS), query).otherwise(F.lit(STEPS[0])))


def statement_months(subs: DataFrame) -> DataFrame:
    """One row per statement slot of each bank-statement post: the last 3
    months (4 with the CA/NY box), current month last, labelled 'Mon YYYY'."""
    n = F.when(F.coalesce(F.col("ca_ny"), F.lit(False)), F.lit(4)).otherwise(F.lit(3))
    month0 = F.trunc(F.to_date(utc_wall(F.col("ts"))), "MM")
    return (
        subs.where(F.col("form_name") == "bank_statements_doc_form")
        .select("seq", month0.alias("_m0"), n.alias("_n"), F.explode(F.sequence(F.lit(1), n)).alias("slot"))
        .select(
            "seq",
            F.col("slot").cast("int").alias("slot"),
            F.add_months("_m0", F.col("slot") - F.col("_n")).alias("month"),
        )
        .withColumn("label", F.date_format("month", "MMM yyyy"))
    )


def _chosen_fields():
    # Distinct fields of the post that have a file with a non-empty name.
    named = F.filter(post_files(), lambda f: f["name"].isNotNull() & (f["name"] != ""))
    return F.array_distinct(F.transform(named, lambda f: f["field"]))


def statement_coverage(subs: DataFrame) -> DataFrame:
    """Bank-statement posts against the 3 (or 4 with CA/NY) statements asked
    for: 'blocked' with none, 'confirm' with too few, else 'complete'.
    Counted per post from its own file columns, so no shuffle is needed."""
    chosen = _chosen_fields()
    uploaded = F.size(F.filter(chosen, lambda f: f.isin(*STATEMENT_FIELDS))).cast("int")
    required = F.when(F.coalesce(F.col("ca_ny"), F.lit(False)), F.lit(4)).otherwise(F.lit(3))
    return (
        subs.where(F.col("form_name") == "bank_statements_doc_form")
        .select("seq", uploaded.alias("uploaded"), required.alias("required"))
        .withColumn(
            "verdict",
            F.when(F.col("uploaded") == 0, F.lit("blocked"))
            .when(F.col("uploaded") < F.col("required"), F.lit("confirm"))
            .otherwise(F.lit("complete")),
        )
    )


def check_required_documents(subs: DataFrame) -> DataFrame:
    """Identity and voided-check posts that lack a chosen file for their
    document field (size, error and temp file are not checked here)."""
    doc_field = F.try_element_at(
        F.create_map(*[F.lit(x) for kv in REQUIRED_DOCUMENTS.items() for x in kv]), F.col("form_name")
    )
    return (
        subs.where(F.col("form_name").isin(*REQUIRED_DOCUMENTS))
        .withColumn("field", doc_field)
        .where(~F.array_contains(_chosen_fields(), F.col("field")))
        .select("seq", "form_name", "field")
    )


def application_progress(patches: DataFrame) -> DataFrame:
    """Per key: forms that wrote data (in step order), the furthest one, the
    step it is sent to next and the number of patches. The set of forms is
    at most six per key, so the aggregate stays small for any key."""
    agg = patches.groupBy("submission_id").agg(
        F.collect_set("form_name").alias("_forms"), F.count(F.lit(1)).alias("n_patches")
    )
    done = F.filter(F.array(*[F.lit(f) for f in FORMS]), lambda f: F.array_contains(F.col("_forms"), f))
    steps = F.create_map(*[F.lit(x) for kv in NEXT_STEPS.items() for x in kv])
    return agg.select(
        "submission_id",
        done.alias("forms_done"),
        F.try_element_at(done, F.lit(-1)).alias("furthest"),
        F.try_element_at(steps, F.try_element_at(done, F.lit(-1))).alias("next_step"),
        "n_patches",
    )


def application_funnel(apps: DataFrame, registry: DataFrame) -> DataFrame:
    """Per creation week and application step: applications created that
    week and how many hold data from that step's form (any of the form's
    columns set in the current table, hidden values included).

    The table is unpivoted to one row per set column, matched to its form
    through the registry and reduced to
    distinct (key, form) pairs, at most one per form for any key. Weeks
    start on Monday of the UTC wall date. Each week lists all six steps,
    expanded from that week's own row, so a step nobody reached shows 0.
    """
    week = F.date_sub(F.next_day(F.to_date("created_at"), "Mon"), 7)
    value_cols = list(PAYLOAD_COLUMNS)
    base = apps.select(
        "submission_id", week.alias("week_start"), *[F.col(c).cast("string").alias(c) for c in value_cols]
    )
    written = base.unpivot(["submission_id", "week_start"], value_cols, "column", "value").where(
        F.col("value").isNotNull()
    )
    forms = registry.select(F.col("field").alias("column"), "form_name")
    reached = (
        written.join(forms, "column")
        .select("submission_id", "week_start", "form_name")
        .distinct()
        .groupBy("week_start", "form_name")
        .agg(F.count(F.lit(1)).alias("n_reached"))
    )
    created = apps.groupBy(week.alias("week_start")).agg(F.count(F.lit(1)).alias("n_created"))
    grid = created.select(
        "week_start", "n_created", F.posexplode(F.array(*[F.lit(f) for f in FORMS])).alias("_pos", "form_name")
    )
    n_reached = F.coalesce(F.col("n_reached"), F.lit(0)).cast("bigint")
    return grid.join(reached, ["week_start", "form_name"], "left").select(
        "week_start",
        (F.col("_pos") + 1).cast("int").alias("step"),
        "form_name",
        F.col("n_created").cast("bigint").alias("n_created"),
        n_reached.alias("n_reached"),
        (n_reached / F.col("n_created")).alias("share"),
    )
