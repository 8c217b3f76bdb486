"""Form-post requests: one submission per request, with its field bag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.schema import FORMS


SUBMISSION_COLUMNS = (
    "seq", "ts", "browser_id", "posted_id", "cookie_id", "form_name", "page_path",
    "fields", "bag_source", "terms_accepted", "ca_ny",
)
FILE_COLUMNS = ("files_nested", "files_single", "files_multi")


def empty_bag() -> Column:
    return F.create_map().cast("map<string,string>")


def _from_form_plugin() -> Column:
    # The form plugin's AJAX calls: the field bag may sit in any of three places.
    return F.coalesce(F.col("is_ajax"), F.lit(False)) & F.coalesce(F.col("action"), F.lit("")).contains(
        "elementor"
    )


def field_bag() -> Column:
    """The bag of a request: for the form plugin the first present of
    ``post_form_fields``, ``post_fields``, ``request_fields`` (an empty but
    present first map still wins); otherwise ``post_form_fields``."""
    plugin = _from_form_plugin()
    return F.when(
        plugin, F.coalesce("post_form_fields", "post_fields", "request_fields", empty_bag())
    ).otherwise(F.coalesce("post_form_fields", empty_bag()))


def bag_source() -> Column:
    """Name of the map the bag was taken from, or 'none'."""
    plugin = _from_form_plugin()
    return (
        F.when(F.col("post_form_fields").isNotNull(), F.lit("form_fields"))
        .when(plugin & F.col("post_fields").isNotNull(), F.lit("fields"))
        .when(plugin & F.col("request_fields").isNotNull(), F.lit("request_fields"))
        .otherwise(F.lit("none"))
    )


def read_form_posts(posts: DataFrame, keep_files: bool = True) -> DataFrame:
    """One submission per distinct ``seq`` with its field bag.

    A redelivered request repeats the whole row, so any copy stands for all;
    the de-duplication aggregates map-side first, so a seq with very many
    copies collapses before the shuffle. No row is dropped by form.

    Spark reads and moves only the columns that are used, and filters on
    ``form_name`` reach the scan.
    """
    extra = FILE_COLUMNS if keep_files else ()
    needed = ["ts", "browser_id", "posted_id", "cookie_id", "is_ajax", "action", "form_name",
              "page_path", "post_form_fields", "post_fields", "request_fields", "terms_accepted", "ca_ny",
              *extra]
    # Copies agree in form_name; as a grouping column it lets filters pass.
    distinct = posts.groupBy("seq", "form_name").agg(*(F.first(c).alias(c) for c in needed if c != "form_name"))
    return (
        distinct.select(
            *[c for c in SUBMISSION_COLUMNS if c not in ("fields", "bag_source")],
            field_bag().alias("fields"),
            bag_source().alias("bag_source"),
            *extra,
        )
        .select(*SUBMISSION_COLUMNS, *extra)
    )


def posted_values(posts: DataFrame, *fields: str) -> DataFrame:
    """Distinct posts with the listed values of their field bags, as the struct ``fields``.

    The values are taken out before copies are removed, so no field map is shuffled.
    """
    values = F.struct(*(F.try_element_at(field_bag(), F.lit(f)).alias(f) for f in fields))
    kept = ("ts", "terms_accepted", "fields")
    return posts.withColumn("fields", values).groupBy("seq", "form_name").agg(*(F.first(c).alias(c) for c in kept))


def known_form() -> Column:
    """Exact, case-sensitive match on one of the six application forms."""
    return F.col("form_name").isin(*FORMS)


def filter_known_forms(posts: DataFrame) -> DataFrame:
    """Keep posts of the six application forms; others are dropped silently.

    Applied to raw rows before de-duplication, so the predicate reaches the
    Parquet scan. ``dropped_forms`` gives the side output.
    """
    return posts.where(known_form())


def dropped_forms(posts: DataFrame) -> DataFrame:
    """Distinct posts that ``filter_known_forms`` drops, with their form name."""
    return (
        posts.where(~F.coalesce(known_form(), F.lit(False)))
        .select("seq", "ts", "form_name")
        .dropDuplicates(["seq"])
    )


def submissions(posts: DataFrame, keep_files: bool = True) -> DataFrame:
    """Distinct posts of the six known forms with their field bags."""
    return read_form_posts(filter_known_forms(posts), keep_files=keep_files)
