"""Small dimensions: the form registry and the industry taxonomy.

Spark broadcasts them where their size allows, and shuffles them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def allowed_fields(registry: DataFrame) -> DataFrame:
    """``(form_name, allowed array<string>)``: each form's allow-list."""
    return registry.groupBy("form_name").agg(F.array_sort(F.collect_set("field")).alias("allowed"))


def industry_taxonomy(codes: DataFrame) -> DataFrame:
    """``(parent, subs, n_subs)``: each parent's sub-industries in form order."""
    ordered = F.array_sort(F.collect_set(F.struct("position", "sub")))
    return (
        codes.groupBy("parent")
        .agg(ordered.alias("_subs"))
        .select(
            "parent",
            F.transform("_subs", lambda s: s["sub"]).alias("subs"),
            F.size("_subs").cast("int").alias("n_subs"),
        )
    )


def match_industries(apps: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``options`` (the subs offered for the chosen parent, exact match)
    and ``industry_ok`` (the chosen sub is one of them)."""
    taxonomy = industry_taxonomy(codes).select(F.col("parent").alias("_parent"), F.col("subs").alias("_options"))
    joined = apps.join(taxonomy, apps["basic_industry_parent"] == taxonomy["_parent"], "left")
    options = F.coalesce(F.col("_options"), F.array().cast("array<string>"))
    return joined.withColumn("options", options).withColumn(
        "industry_ok", F.coalesce(F.array_contains(options, F.col("basic_industry_sub")), F.lit(False))
    ).drop("_parent", "_options")
