"""Addresses that applicants sent, held against the address lookups behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.text import plain_text
from formfold.operators.cleanse import extract_addresses
from formfold.operators.hot_keys import join_each_key
from formfold.operators.patches import fold_patches
from formfold.sources.storage import materialize

PARTS = ("address", "city", "state", "zip")

# Columns that hold the parts of an address, per form.
ADDRESS_COLUMNS = {
    "business_inform": ("bussiness_address", "business_city", "business_state", "business_zip"),
    "owner_inform": ("owner_address", "owner_city", "owner_state", "owner_zip"),
}

ADDRESS = ["submission_id", "form_name"]


def sent_addresses(patches: DataFrame) -> DataFrame:
    """``(submission_id, form_name, address, city, state, zip, sent_at)``: the latest
    values of each form's address; ``sent_at`` is the time of the street address."""
    column = F.col("column")
    form = F.coalesce(*(F.when(column.isin(*columns), F.lit(form)) for form, columns in ADDRESS_COLUMNS.items()))

    def of_part(i: int, value: str) -> Column:
        return F.max(F.when(column.isin(*(columns[i] for columns in ADDRESS_COLUMNS.values())), F.col(value)))

    return (
        fold_patches(patches)
        .withColumn("form_name", form)
        .where("form_name IS NOT NULL")
        .groupBy(*ADDRESS)
        .agg(*(of_part(i, "value").alias(part) for i, part in enumerate(PARTS)), of_part(0, "last_ts").alias("sent_at"))
        .where("address != ''")
    )


def _lookups_behind(sent: DataFrame, lookups: DataFrame) -> DataFrame:
    """The latest lookup with a result that was made for each address before it was sent."""
    found = lookups.where("address_components IS NOT NULL")
    counts = found.groupBy(*ADDRESS).agg(F.count("*").alias("n"))
    times = sent.select(*ADDRESS, "sent_at").join(counts, ADDRESS)
    latest = F.max(F.struct("ts", "lookup_id", "formatted_address", "address_components")).alias("latest")
    return (
        join_each_key(found, times, ADDRESS, "n", found.count())
        .where("ts <= sent_at")
        .groupBy(*ADDRESS)
        .agg(latest)
        .select(*ADDRESS, "latest.*")
    )


def verify_addresses(patches: DataFrame, lookups: DataFrame) -> DataFrame:
    """``(submission_id, form_name, origin, lookup_id, differs)`` of each business and owner address.

    ``origin`` is 'picked' if the address is that of the latest lookup made before it was
    sent, 'edited' if parts of it differ (``differs`` names them), and 'typed' if there was
    no lookup. Letter case and white space make no difference; a missing part equals an empty one.
    """
    sent = materialize(sent_addresses(patches), "sent-addresses")
    picked = extract_addresses(_lookups_behind(sent, lookups))
    picked = picked.select("lookup_id", *ADDRESS, *(F.col(part).alias(f"_{part}") for part in PARTS))

    def comparable(c: str) -> Column:
        return F.coalesce(plain_text(F.col(c)), F.lit(""))

    differing = F.array_compact(F.array(*(F.when(comparable(part) != comparable(f"_{part}"), F.lit(part)) for part in PARTS)))
    typed = F.col("lookup_id").isNull()
    origin = F.when(typed, F.lit("typed")).when(F.size("differs") == 0, F.lit("picked")).otherwise(F.lit("edited"))
    return (
        sent.join(picked, ADDRESS, "left")
        .withColumn("differs", F.when(~typed, differing))
        .select(*ADDRESS, origin.alias("origin"), "lookup_id", "differs")
    )
