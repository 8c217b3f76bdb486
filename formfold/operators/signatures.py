"""Signature images posted as base64 data URIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.schema import DEFAULT_BASE_URL

# A data URI over the whole text; '.' stops only at '\n' (UNIX_LINES), \w is ASCII.
DATA_URI = r"(?d)\Adata:image/(\w+);base64,(.+)\z"
NOT_BASE64 = r"[^A-Za-z0-9+/]"
# A data URI that decodes to at least one byte: two characters of the base64 alphabet are enough.
IMAGE_URI = r"(?d)\Adata:image/\w+;base64,[^A-Za-z0-9+/\n]*[A-Za-z0-9+/][^A-Za-z0-9+/\n]*[A-Za-z0-9+/].*\z"


def signature_parts(value: Column) -> tuple[Column, Column, Column]:
    """``(matched, image_type, bytes)`` of a posted signature.

    Characters outside the base64 alphabet are removed before decoding, and
    so is a last character that has no partner to make a byte with.
    """
    matched = F.coalesce(value.rlike(DATA_URI), F.lit(False))
    image_type = F.regexp_extract(value, DATA_URI, 1)
    payload = F.regexp_replace(F.regexp_extract(value, DATA_URI, 2), NOT_BASE64, "")
    whole = F.length(payload) - F.when(F.length(payload) % 4 == 1, 1).otherwise(0)
    payload = F.substring(payload, F.lit(1), whole)
    content = F.when(matched, F.try_to_binary(payload, F.lit("base64")))
    return matched, image_type, content


def signature_value(value: Column, submission_id: Column, ts: Column,
                    base_url: str = DEFAULT_BASE_URL) -> tuple[Column, Column, Column]:
    """``(stored, content, new_value)``: a match that decodes to at least one
    byte is stored and its URL replaces the value; anything else stays. The URL
    is worked out without decoding the image."""
    _, image_type, content = signature_parts(value)
    stored = F.coalesce(value.rlike(IMAGE_URI), F.lit(False))
    url = F.concat(
        F.lit(base_url.rstrip("/") + "/signatures/signature_"), submission_id, F.lit("_"),
        F.unix_seconds(ts).cast("string"), F.lit("."), image_type,
    )
    return stored, F.when(stored, content), F.when(stored, url).otherwise(value)


def has_signature() -> Column:
    """Whether a post of the owner form brings a non-empty signature."""
    sig = F.try_element_at("fields", F.lit("signature"))
    return (F.col("form_name") == "owner_inform") & sig.isNotNull() & (sig != "")


def extract_signatures(subs: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Owner-form posts with a non-empty signature: decoded bytes and new value.

    ``subs`` are resolved submissions; rows without a stored image keep
    ``content`` NULL and the posted text as ``value``.
    """
    sig = F.try_element_at("fields", F.lit("signature"))
    posts = subs.where(has_signature())
    stored, content, value = signature_value(sig, F.col("submission_id"), F.col("ts"), base_url)
    matched, image_type, _ = signature_parts(sig)
    return posts.select(
        "seq", "ts", "submission_id",
        F.when(matched, image_type).alias("image_type"),
        content.alias("content"),
        value.alias("value"),
    )
