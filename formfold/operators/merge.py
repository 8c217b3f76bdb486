"""Merging patches into the application table.

``merge_applications`` computes everything the upsert needs with
aggregates over the patches' (key, column, value) writes: the last value of
each column, when a write last changed the row (for ``updated_at``), the
first patch of each key (for ``created_at``, insert order and new ids) and
the type and length violations. Values are folded as text first and cast
second, so '' and bad text still overwrite older values before they turn
NULL. No step sorts or buffers all writes of a key with very many of them in one
task; there, those of one column and hour are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formfold.functions.times import utc_wall
from formfold.operators.accept import first_accepts
from formfold.operators.patches import as_patches, explode_patches
from formfold.operators.ranking import dense_positions
from formfold.sources.storage import materialize
from formfold.schema import (
    APPLICATION_NAMES,
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    PAYLOAD_COLUMNS,
    PAYLOAD_TYPES,
    KEY_LIMIT,
    VARCHAR_LIMITS,
)

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
DECIMAL_TYPE = "decimal(12,2)"
MANY_PATCHES = 10_000  # a key with more is merged by many tasks
PATCHES_PER_TASK = 50_000  # their writes are sorted in memory


def strict_date(v: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL."""
    return F.when(v.rlike(ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))


def strict_decimal(v: Column) -> Column:
    """Optional '-', digits, optional fraction; rounded half up to 2 places
    and fitting 10 integer digits, else NULL."""
    return F.when(v.rlike(PLAIN_DECIMAL), v.try_cast(DECIMAL_TYPE))


def typed_text_by_name(column: Column, v: Column) -> Column:
    """Stored value of text ``v`` in the column named by ``column``, as text,
    so values of different columns can be compared in one long table."""
    return (
        F.when(column.isin(*DATE_COLUMNS), strict_date(v).cast("string"))
        .when(column.isin(*DECIMAL_COLUMNS), strict_decimal(v).cast("string"))
        .otherwise(v)
    )


def _by_key_and_hour(rows: DataFrame) -> DataFrame:
    """``rows`` (with submission_id and ts) with their ``_hour``, those of one key and hour in one partition."""
    return rows.withColumn("_hour", F.date_trunc("hour", "ts")).repartition("submission_id", "_hour")


def _per_column(writes: DataFrame) -> DataFrame:
    """Per (key, column): last write, first write and ``changed_later``, the
    time of the latest write after the first that changed the stored value.

    Writes of one column are ordered by ``(ts, seq)``. They are summed up by
    hour first: first write, last write and latest change within the hour.
    The hours of a column then follow one another, and where one starts with
    another value than the hour before it ended with, that is a change too.
    So a key with a large share of all writes is spread over tasks by the
    hour, and the second step sees one row per key and hour, which holds the
    sums of all columns. ``writes`` with an ``_hour`` are taken as spread already.
    """
    column = ["submission_id", "column"]
    if "_hour" not in writes.columns:
        writes = _by_key_and_hour(writes)
    long = writes.withColumn("typed", typed_text_by_name(F.col("column"), F.col("value")))
    in_hour = Window.partitionBy(*column, "_hour").orderBy("ts", "seq")
    before = F.lag(F.struct("typed")).over(in_hour)
    hours = (
        long.withColumn("_before", before)
        .groupBy(*column, "_hour")
        .agg(
            F.max(F.struct("ts", "seq", "value")).alias("last"),
            F.min(F.struct("ts", "seq", "typed")).alias("first"),
            F.max(F.when(_differs("_before", F.col("typed")), F.col("ts"))).alias("_change"),
        )
    )
    # Most columns are written once an hour; their first write is their last one.
    only = (F.col("first.ts") == F.col("last.ts")) & F.col("first.seq").eqNullSafe(F.col("last.seq"))
    sums = F.struct("column", "last", F.when(~only, F.col("first")).alias("first"), "_change")
    packed = hours.groupBy("submission_id", "_hour").agg(F.collect_list(sums).alias("_sums")).repartition("submission_id")
    final = typed_text_by_name(F.col("column"), F.col("last.value"))
    hours = packed.select("submission_id", "_hour", F.inline("_sums")).withColumn("_final", final)
    hours = hours.withColumn("first", F.coalesce("first", F.struct("last.ts", "last.seq", F.col("_final").alias("typed"))))
    ended = F.lag(F.struct(F.col("_final").alias("typed"))).over(Window.partitionBy(*column).orderBy("_hour"))
    at_start = F.when(_differs("_ended", F.col("first.typed")), F.col("first.ts"))
    return (
        hours.withColumn("_ended", ended)
        .groupBy(*column)
        .agg(
            F.max("last").alias("last"),
            F.min("first").alias("first"),
            F.max(F.greatest("_change", at_start)).alias("changed_later"),
        )
    )


def _keys_together(patches: DataFrame, n: int) -> DataFrame:
    """``patches`` (``n`` rows, of keys with few of them each) with those of one key in one partition.

    A patch takes many times its shuffled size once its writes are sorted, so
    Spark, which goes by that size, would merge partitions until they spill. Where
    there are many patches, the number of partitions is therefore fixed.
    """
    spark = patches.sparkSession
    if n <= PATCHES_PER_TASK * spark.sparkContext.defaultParallelism:
        return patches.repartition("submission_id")
    # With fewer partitions than the session's, Spark would shuffle again for the next join.
    tasks = max(n // PATCHES_PER_TASK + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return patches.repartition(tasks, "submission_id")


def _per_column_in_place(patches: DataFrame, n: int = 0) -> DataFrame:
    """The rows of ``_per_column`` for ``patches`` (``n`` of them) of keys with few of them: all
    patches of a key meet in one task, so they are shuffled once, whole."""
    column = ["submission_id", "column"]
    writes = explode_patches(_keys_together(patches, n))
    typed = writes.withColumn("typed", typed_text_by_name(F.col("column"), F.col("value")))
    before = F.lag(F.struct("typed")).over(Window.partitionBy(*column).orderBy("ts", "seq"))
    return (
        typed.withColumn("_before", before)
        .groupBy(*column)
        .agg(
            F.max(F.struct("ts", "seq", "value")).alias("last"),
            F.min(F.struct("ts", "seq", "typed")).alias("first"),
            F.max(F.when(_differs("_before", F.col("typed")), F.col("ts"))).alias("changed_later"),
        )
    )


def _differs(before: str, typed: Column) -> Column:
    """Whether there is a write before this one, with another stored value."""
    return F.col(before).isNotNull() & ~F.col(f"{before}.typed").eqNullSafe(typed)


def _per_key(per_column: DataFrame) -> DataFrame:
    """One row per patched key: a map from column to its last value, first
    stored value and first write time (at most one entry per column, so the
    list gathered per key stays small for any key)."""
    entry = F.struct(
        F.col("column"),
        F.struct(
            F.col("last.value").alias("v"),
            F.col("first.typed").alias("ft"),
            F.col("first.ts").alias("fts"),
        ),
    )
    return per_column.groupBy("submission_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_cols"),
        F.max("changed_later").alias("_changed_later"),
        F.min(F.struct(F.col("first.ts").alias("ts"), F.col("first.seq").alias("seq"))).alias("_first"),
    )


def _sql_typed(column: str, v: str) -> str:
    """SQL text of ``typed``: text ``v`` as stored in ``column``."""
    kind = PAYLOAD_TYPES[column]
    if kind == "date":
        return f"(CASE WHEN {v} RLIKE r'{ISO_DATE}' THEN try_to_date({v}, 'yyyy-MM-dd') END)"
    if kind.startswith("decimal"):
        return f"(CASE WHEN {v} RLIKE r'{PLAIN_DECIMAL}' THEN try_cast({v} AS {DECIMAL_TYPE}) END)"
    return v


def _sql_violations(patched: dict[str, str], merged_text: dict[str, str]) -> str:
    """SQL text of the ``(column, rule)`` array of a merged row."""
    too_long = "named_struct('column', 'submission_id', 'rule', 'too_long')"
    checks = [f"CASE WHEN length(submission_id) > {KEY_LIMIT} THEN {too_long} END"]
    for c in PAYLOAD_COLUMNS:
        v = f"`_c_{c}`.v"
        if c in DATE_COLUMNS or c in DECIMAL_COLUMNS:
            rule = "bad_date" if c in DATE_COLUMNS else "bad_decimal"
            bad = f"{patched[c]} AND {v} != '' AND {_sql_typed(c, v)} IS NULL"
        elif c in VARCHAR_LIMITS:
            rule = "too_long"
            bad = f"length({merged_text[c]}) > {VARCHAR_LIMITS[c]}"
        else:
            continue
        checks.append(f"CASE WHEN {bad} THEN named_struct('column', '{c}', 'rule', '{rule}') END")
    return f"array_compact(array({', '.join(checks)}))"


def merge_rows(apps: DataFrame, patches: DataFrame, earlier: DataFrame | None = None,
               requests: DataFrame | None = None) -> DataFrame:
    """Upserted rows without new ids, written once to the checkpoint folder.

    Columns: the 56 application columns (``id`` NULL for new keys), then
    ``_existed`` (the key was in ``apps``), ``_first_ts``/``_first_seq``
    (its first patch), ``insert_rank`` (NULL) and ``_violations``. ``status`` is never changed.
    ``earlier`` holds the last writes of earlier runs (see ``last_writes``):
    a patch that arrives late then leaves newer values alone. Copies of a patch
    change nothing. ``patches`` are
    read several times, so they should be a table rather than a long plan.
    With accept ``requests`` there is one more column, ``acc``: the first request that
    accepts the row (see ``first_accepts``), joined here while the rows are shuffled anyway.
    """
    rows = _with_earlier(patches, earlier)
    keys = _keys(rows)
    return _merge(apps, rows, keys, accepts=_accepts(apps, keys, requests))


def _with_earlier(patches: DataFrame, earlier: DataFrame | None) -> DataFrame:
    rows = patches.select("submission_id", "seq", "ts", "patch")
    if earlier is None:
        return rows
    kept = earlier.join(patches.select("submission_id").distinct(), "submission_id", "left_semi")
    return rows.unionByName(as_patches(kept))


def _keys(patches: DataFrame) -> DataFrame:
    """One row per patched key: its first patch and ``n``, how many it has."""
    first = F.min(F.struct("ts", "seq"))
    keys = patches.where(F.size("patch") > 0).groupBy("submission_id").agg(first.alias("_first"), F.count("*").alias("n"))
    return materialize(keys.select("submission_id", F.col("_first.ts").alias("_first_ts"), F.col("_first.seq").alias("_first_seq"), "n"), "patched-keys")


def _accepts(apps: DataFrame, keys: DataFrame, requests: DataFrame | None) -> DataFrame | None:
    """``(submission_id, acc)`` of all rows, old and new, that ``requests`` accept; None without requests."""
    if requests is None:
        return None
    existing = apps.select("submission_id", "status", F.lit(True).alias("_existed"))
    rows = existing.join(keys.drop("n"), "submission_id", "full_outer")
    rows = rows.withColumn("_existed", F.coalesce("_existed", F.lit(False)))
    return materialize(first_accepts(rows, requests).select("submission_id", "acc"), "first-accepts")


def _merge(apps: DataFrame, patches: DataFrame, keys: DataFrame, new_ids: DataFrame | None = None,
           accepts: DataFrame | None = None) -> DataFrame:
    """The merged rows, with the ids of ``new_ids`` (submission_id, new_id, insert_rank) for new keys
    and the ``acc`` of ``accepts``, if given.

    Keys with more than ``MANY_PATCHES`` are merged apart from the others, spread over tasks by
    the hour. They are few, so their names are broadcast.
    """
    if new_ids is None:
        new_ids = keys.limit(0).select("submission_id", F.lit(None).cast("bigint").alias("new_id"), F.lit(None).cast("bigint").alias("insert_rank"))
    n, most = keys.agg(F.sum("n"), F.max("n")).first()
    if accepts is not None:
        # Rows without patches find theirs on the side of the table, new rows on that of the patches.
        apps = apps.join(accepts, "submission_id", "left")
        new_ids = new_ids.join(accepts.withColumnRenamed("acc", "_new_acc"), "submission_id", "full_outer")
    if not n or most <= MANY_PATCHES:
        return materialize(_merged(apps, _per_key(_per_column_in_place(patches, n or 0)), new_ids), "merged-rows")
    large = keys.where(F.col("n") > MANY_PATCHES).select("submission_id")

    def part(how: str) -> list[DataFrame]:
        return [df.join(F.broadcast(large), "submission_id", how) for df in (apps, patches, new_ids)]

    some_apps, some, some_ids = part("left_anti")
    rows = _merged(some_apps, _per_key(_per_column_in_place(some, n)), some_ids)
    some_apps, some, some_ids = part("left_semi")
    writes = explode_patches(_by_key_and_hour(_without_copies(some)), "_hour")
    return materialize(rows.unionByName(_merged(some_apps, _per_key(_per_column(writes)), some_ids)), "merged-rows")


def _without_copies(patches: DataFrame) -> DataFrame:
    """``patches`` without those of redelivered posts; copies go before the shuffle, however many there are."""
    columns = F.map_keys("patch").alias("_columns")
    once = patches.groupBy("submission_id", "seq", columns).agg(F.first(F.struct("ts", "patch")).alias("_patch"))
    return once.select("submission_id", "seq", "_patch.*")


def _merged(apps: DataFrame, per_key: DataFrame, new_ids: DataFrame) -> DataFrame:
    """``apps`` with the values of ``per_key`` written over them, and new rows.

    New ids are joined to the patched keys, which are in place for that. The rows of
    the full join are not: they would all be shuffled again.

    The per-column expressions are written as SQL text and parsed by Spark
    in one call each; built from Python column objects, the 51 columns take
    thousands of calls into the JVM and seconds of driver time per job.
    """
    existing = apps.withColumn("_existed", F.lit(True))
    joined = existing.join(per_key.join(new_ids, "submission_id", "left"), "submission_id", "full_outer").select(
        "*", *[F.expr(f"try_element_at(_cols, '{c}')").alias(f"_c_{c}") for c in PAYLOAD_COLUMNS]
    )

    patched = {c: f"(`_c_{c}`.v IS NOT NULL)" for c in PAYLOAD_COLUMNS}
    merged_text = {
        c: f"(CASE WHEN {patched[c]} THEN `_c_{c}`.v ELSE CAST(`{c}` AS STRING) END)" for c in PAYLOAD_COLUMNS
    }
    first_changes = [
        f"CASE WHEN {patched[c]} AND NOT (`_c_{c}`.ft <=> CAST(`{c}` AS STRING)) THEN `_c_{c}`.fts END"
        for c in PAYLOAD_COLUMNS
    ]
    changed_ts = F.expr(f"greatest(_changed_later, {', '.join(first_changes)})")
    created = F.coalesce(F.col("created_at"), utc_wall(F.col("_first.ts")))
    updated = F.coalesce(F.greatest(F.col("updated_at"), utc_wall(changed_ts)), created)

    out = [F.when(F.col("_existed"), F.col("id")).otherwise(F.col("new_id")).alias("id"), F.col("submission_id")]
    out += [
        F.expr(f"CASE WHEN {patched[c]} THEN {_sql_typed(c, f'`_c_{c}`.v')} ELSE `{c}` END").alias(c)
        for c in PAYLOAD_COLUMNS
    ]
    out += [created.alias("created_at"), updated.alias("updated_at"), F.col("status")]
    out += [
        F.coalesce(F.col("_existed"), F.lit(False)).alias("_existed"),
        F.col("_first.ts").alias("_first_ts"),
        F.col("_first.seq").alias("_first_seq"),
        F.col("insert_rank"),
        F.expr(_sql_violations(patched, merged_text)).alias("_violations"),
    ]
    if "acc" in apps.columns:
        out.append(F.coalesce("acc", "_new_acc").alias("acc"))
    return joined.select(*out)


def insert_ranks(new_keys: DataFrame) -> DataFrame:
    """``(submission_id, insert_rank)`` of keys ``(submission_id, _first_ts,
    _first_seq)``, ranked by first patch from 1."""
    return dense_positions(new_keys, ["_first_ts", "_first_seq"], "insert_rank").select(
        "submission_id", "insert_rank"
    )


def max_application_id(apps: DataFrame) -> int:
    """Largest id of a table (0 when empty): one number through the driver."""
    return apps.agg(F.max("id")).first()[0] or 0


def last_writes(patches: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The last write ``(submission_id, seq, ts, column, value)`` of each column of
    each key, to be kept beside the table for the next run.

    Patches are shuffled whole. Only those of keys with very many are summed up by
    column before the shuffle, so that these keys stay small in it.
    """
    rows = patches.select("submission_id", "seq", "ts", "patch")
    if earlier is not None:
        rows = rows.unionByName(as_patches(earlier))
    keys = _keys(rows)
    large = F.broadcast(keys.where(F.col("n") > MANY_PATCHES).select("submission_id"))

    def last(some: DataFrame) -> DataFrame:
        return explode_patches(some).groupBy("submission_id", "column").agg(F.max(F.struct("ts", "seq", "value")).alias("w"))

    few = _keys_together(rows.join(large, "submission_id", "left_anti"), keys.agg(F.sum("n")).first()[0] or 0)
    both = last(few).unionByName(last(rows.join(large, "submission_id", "left_semi")))
    return both.select("submission_id", "w.seq", "w.ts", "column", "w.value")


def writes_that_matter(writes: DataFrame) -> DataFrame:
    """``writes`` without those that no later or late write can bring back to bear.

    A column's value and the time of its latest change follow from the last
    write of another value than the current one, and from all writes after it.
    """
    writes = writes.withColumn("_typed", typed_text_by_name(F.col("column"), F.col("value")))
    of_column = Window.partitionBy("submission_id", "column")
    other = F.when(~F.col("_typed").eqNullSafe(F.col("_last._typed")), F.struct("ts", "seq"))
    return (
        writes.withColumn("_last", F.max(F.struct("ts", "seq", "_typed")).over(of_column))
        .withColumn("_other", F.max(other).over(of_column))
        .where(F.col("_other").isNull() | (F.struct("ts", "seq") >= F.col("_other")))
        .drop("_typed", "_last", "_other")
    )


def merge_applications(apps: DataFrame, patches: DataFrame, earlier: DataFrame | None = None,
                       requests: DataFrame | None = None) -> DataFrame:
    """The upserted table with bookkeeping columns.

    New keys get ids above every existing id, growing with their first patch
    in ``(ts, seq)`` order; existing rows are never renumbered. ``earlier``
    holds the last writes of earlier runs over ``apps``, if there were any, and
    ``requests`` add ``acc``, as in ``merge_rows``.
    """
    rows = _with_earlier(patches, earlier)
    keys = _keys(rows)
    ranks = insert_ranks(keys.join(apps, "submission_id", "left_anti"))
    new_ids = ranks.withColumn("new_id", F.lit(max_application_id(apps)) + F.col("insert_rank"))
    return _merge(apps, rows, keys, new_ids, _accepts(apps, keys, requests))


def upsert_applications(merged: DataFrame) -> DataFrame:
    """The 56 public columns of a merged table."""
    return merged.select(*APPLICATION_NAMES)


def conform_applications(merged: DataFrame) -> DataFrame:
    """``(submission_id, column, rule)`` for every value that does not fit
    its stored type or length; values themselves are never included."""
    return merged.select("submission_id", F.explode("_violations").alias("v")).select(
        "submission_id", F.col("v.column").alias("column"), F.col("v.rule").alias("rule")
    )


def violation_summary(violations: DataFrame) -> DataFrame:
    """Applications per (column, rule) that has any violation."""
    return violations.groupBy("column", "rule").agg(
        F.countDistinct("submission_id").alias("n_applications")
    )


def classify_patches(patches: DataFrame, apps: DataFrame) -> DataFrame:
    """'insert' for the first patch of a key missing from ``apps``, else 'update'.

    The first patch per key comes from an aggregate (map-side partial), not
    a window. Only those first patches of new keys are joined back, on
    (key, seq), so the patches of a key with a very large share of all
    posts are spread over tasks by their seq rather than meeting in one.
    """
    known = apps.select("submission_id").distinct()
    inserts = (
        patches.groupBy("submission_id")
        .agg(F.min(F.struct("ts", "seq")).alias("_first"))
        .join(known, "submission_id", "left_anti")
        .select("submission_id", F.col("_first.seq").alias("seq"), F.lit(True).alias("_insert"))
    )
    return patches.join(inserts, ["submission_id", "seq"], "left").select(
        "seq",
        "submission_id",
        F.when(F.col("_insert"), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
    )
