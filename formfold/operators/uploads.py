"""Attached files: flatten the three upload layouts, admit, name, store and
swap the stored URLs into the posts.

Metadata is checked before any byte is read: the existence check reads only
the ``tmp_name`` column of the temp-file table, and file contents are joined
in for admitted files alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.files import file_extension, sanitize_file_name
from formfold.functions.times import utc_wall
from formfold.schema import DEFAULT_BASE_URL, MAX_UPLOAD_BYTES

FILE_TYPE = (
    "struct<field:string, idx:int, layout:string, name:string, tmp_name:string, "
    "error:int, size:bigint, multi_error_set:boolean>"
)


def no_files() -> Column:
    return F.array().cast(f"array<{FILE_TYPE}>")


def _file(field, idx, layout: str, name, tmp_name, error, size, multi_error_set) -> Column:
    return F.struct(
        field.alias("field"),
        idx.cast("int").alias("idx"),
        F.lit(layout).alias("layout"),
        name.alias("name"),
        tmp_name.alias("tmp_name"),
        error.cast("int").alias("error"),
        size.cast("bigint").alias("size"),
        multi_error_set.alias("multi_error_set"),
    )


def post_files() -> Column:
    """All files of one post as an array of structs.

    The nested layout (attribute maps under ``form_fields``) wins when
    present; otherwise single files and multi-file lists are both read, and
    multi files are numbered from 0 in list order.
    """
    nested = F.col("files_nested")
    nested_files = F.transform(
        F.map_keys(nested["name"]),
        lambda k: _file(
            k, F.lit(None), "nested", F.try_element_at(nested["name"], k),
            F.try_element_at(nested["tmp_name"], k), F.try_element_at(nested["error"], k),
            F.try_element_at(nested["size"], k), F.lit(False),
        ),
    )
    single_files = F.transform(
        F.map_entries("files_single"),
        lambda e: _file(
            e["key"], F.lit(None), "single", e["value"]["name"], e["value"]["tmp_name"],
            e["value"]["error"], e["value"]["size"], F.lit(False),
        ),
    )
    multi_files = F.flatten(
        F.transform(
            F.map_entries("files_multi"),
            lambda e: F.coalesce(
                F.transform(
                    e["value"]["name"],
                    lambda n, i: _file(
                        e["key"], i, "multi", n, F.get(e["value"]["tmp_name"], i),
                        F.get(e["value"]["error"], i), F.get(e["value"]["size"], i),
                        e["value"]["error"].isNotNull(),
                    ),
                ),
                no_files(),
            ),
        )
    )
    return F.when(nested.isNotNull(), F.coalesce(nested_files, no_files())).otherwise(
        F.concat(F.coalesce(single_files, no_files()), F.coalesce(multi_files, no_files()))
    )


def has_files() -> Column:
    return (
        F.col("files_nested").isNotNull() | F.col("files_single").isNotNull() | F.col("files_multi").isNotNull()
    )


def attached_files() -> Column:
    """``post_files`` with, per file, the field's raw posted value (``posted``,
    NULL if absent) and whether the bag holds the field."""
    return F.transform(
        post_files(),
        lambda f: F.struct(
            f.alias("file"),
            F.try_element_at("fields", f["field"]).alias("posted"),
            F.array_contains(F.map_keys("fields"), f["field"]).alias("posted_present"),
        ),
    )


def flatten_uploads(posts: DataFrame) -> DataFrame:
    """One row per attached file, from posts with their ``attached_files`` as ``files``.
    Keeps the post's key columns."""
    key = ("seq", "ts", "submission_id", "form_name")
    return posts.select(*key, F.inline("files")).select(*key, "file.*", "posted", "posted_present")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def admit_uploads(files: DataFrame, temp_files: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Add ``reject_reason`` (first that holds, NULL if kept) and ``admitted``.

    Order: empty name; upload error (in the multi layout any error list at
    all); missing temp file; more than ``max_bytes``. NULL error or size passes.
    """
    temp_names = temp_files.select(F.col("tmp_name").alias("_tmp"), F.lit(True).alias("_has_temp"))
    joined = files.join(temp_names, files["tmp_name"] == temp_names["_tmp"], "left").drop("_tmp")
    reason = (
        F.when(_blank(F.col("name")) | (F.col("name") == "0"), F.lit("empty_name"))
        .when(
            (F.col("error").isNotNull() & (F.col("error") != 0)) | F.col("multi_error_set"),
            F.lit("upload_error"),
        )
        .when(_blank(F.col("tmp_name")) | F.col("_has_temp").isNull(), F.lit("no_temp_file"))
        .when(F.col("size") > max_bytes, F.lit("too_large"))
    )
    return (
        joined.withColumn("reject_reason", reason)
        .withColumn("admitted", F.col("reject_reason").isNull())
        .drop("_has_temp")
    )


def name_uploads(admitted: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Add ``ext``, ``stored_name`` and ``url`` to admitted files.

    ``{field}_{idx}_{key}_{epoch}.{ext}`` (idx for multi files only),
    sanitised; the URL is under ``{base_url}/form-uploads/``.
    """
    ext = file_extension(F.col("name"))
    raw = F.concat(
        F.concat_ws("_", "field", F.col("idx").cast("string"), "submission_id",
                    F.unix_seconds("ts").cast("string")),
        F.lit("."),
        ext,
    )
    stored = sanitize_file_name(raw)
    return (
        admitted.withColumn("ext", ext)
        .withColumn("stored_name", stored)
        .withColumn("url", F.concat(F.lit(base_url.rstrip("/") + "/form-uploads/"), stored))
    )


def store_uploads(named: DataFrame, temp_files: DataFrame) -> DataFrame:
    """The blob rows of admitted files: bytes copied unchanged from the temp table.

    Lengths are taken before the join, so where only they are used no bytes are shuffled.
    """
    n_bytes = F.length("content").cast("bigint").alias("n_bytes")
    blobs = temp_files.select(F.col("tmp_name").alias("_tmp"), "content", n_bytes)
    return named.join(blobs, named["tmp_name"] == blobs["_tmp"], "inner").select(
        "seq", "field", "idx", "submission_id", "url", "content", "n_bytes"
    )


def attach_upload_urls(named: DataFrame) -> DataFrame:
    """``(seq, field, posted, value)`` for stored single files: the URL replaces the posted value."""
    return named.where(F.col("idx").isNull()).select("seq", "field", "posted", F.col("url").alias("value"))


def collect_upload_urls(named: DataFrame) -> DataFrame:
    """URLs of each multi-file field in index order, a posted value first.

    A bag that holds no value for the field and one stored file give that URL
    as a plain value; otherwise the value is a JSON array of strings.
    """
    grouped = (
        named.where(F.col("layout") == "multi")
        .groupBy("seq", "field")
        .agg(
            F.array_sort(F.collect_list(F.struct("idx", "url"))).alias("_files"),
            F.first("posted", ignorenulls=True).alias("_posted"),
        )
    )
    urls_only = F.transform("_files", lambda f: f["url"])
    has_posted = F.col("_posted").isNotNull()
    urls = F.when(has_posted, F.concat(F.array(F.col("_posted")), urls_only)).otherwise(urls_only)
    is_list = has_posted | (F.size("_files") != 1)
    return grouped.select(
        "seq",
        "field",
        urls.alias("urls"),
        is_list.alias("is_list"),
        F.when(is_list, F.to_json(urls)).otherwise(F.element_at(urls, 1)).alias("value_text"),
    )


def upload_overrides(named: DataFrame) -> DataFrame:
    """``(seq, overrides map<field, value>)``: the values stored files put
    into their posts. Where a field has both layouts, the multi list wins."""
    single = attach_upload_urls(named).select("seq", "field", "value", F.lit(1).alias("_rank"))
    multi = collect_upload_urls(named).select("seq", "field", F.col("value_text").alias("value"),
                                              F.lit(2).alias("_rank"))
    per_field = single.unionByName(multi).groupBy("seq", "field").agg(F.max_by("value", "_rank").alias("value"))
    return per_field.groupBy("seq").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("overrides")
    )


def storage_report(named: DataFrame, temp_files: DataFrame) -> DataFrame:
    """Bytes stored per form, field and UTC day of the post.

    ``named`` are admitted files with their ``form_name`` and post ``ts``;
    the byte count is the length of the stored content, so a file whose
    temp bytes are gone counts nowhere. Only the temp-file name and length
    cross the join, never the bytes themselves, and the sums combine
    map-side before the shuffle on the report key.
    """
    sizes = temp_files.select(F.col("tmp_name").alias("_tmp"), F.octet_length("content").cast("bigint").alias("_n"))
    day = F.to_date(utc_wall(F.col("ts")))
    return (
        named.join(sizes, named["tmp_name"] == sizes["_tmp"], "inner")
        .groupBy("form_name", "field", day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("_n").cast("bigint").alias("total_bytes"),
            F.max("_n").cast("bigint").alias("max_bytes"),
        )
    )
