"""Physical plans: pushdown, pruning, broadcast dimensions, no Python in
batch jobs, and no shuffle of single writes by key alone in the merge."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from formfold import jobs
from formfold.operators import merge as merging
from formfold.operators.merge import _merged, _per_column, _per_column_in_place, _per_key, last_writes
from formfold.operators.patches import explode_patches
from formfold.operators.queue_changes import _changed_values
from formfold.operators.uploads import store_uploads
from formfold.sources.storage import materialize
from formfold.sources.tables import read_table
from tests.conftest import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return table_dir(data_root, "sf0.001")


def test_pending_predicate_reaches_the_scan(spark, folder):
    plan = plan_of(jobs.pending_applications(spark, folder))
    assert "PushedFilters: [Or(IsNull(status),EqualTo(status,))]" in plan


def test_known_form_filter_reaches_the_scan(spark, folder):
    plan = plan_of(jobs.route_submissions(spark, folder))
    assert "PushedFilters: [In(form_name" in plan


def test_masks_read_only_the_columns_they_need(spark, folder):
    plan = plan_of(jobs.standardize_phones(spark, folder))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        assert "files_nested" not in scan and "files_multi" not in scan


@pytest.mark.parametrize(
    "name",
    ["read_form_posts", "build_patches", "fold_patches", "standardize_phones", "cleanse_applications",
     "session_step_views", "upload_rejections", "match_industries", "application_progress"],
)
def test_batch_jobs_run_without_python(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_taxonomy_is_broadcast(spark, folder):
    assert "BroadcastExchange" in plan_of(jobs.match_industries(spark, folder))


def test_merge_spreads_the_writes_of_a_key_by_hour(spark, folder):
    writes = explode_patches(materialize(jobs.build_patches(spark, folder)))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan_of(_per_column(writes)))
    assert len(shuffles) == 2
    assert "_hour" in shuffles[1]  # the first to run: single writes
    assert "_hour" not in shuffles[0]  # one row for each hour


def test_merged_rows_are_not_shuffled_for_their_ids(spark, folder):
    patches = materialize(jobs.build_patches(spark, folder))
    number = F.lit(1).cast("bigint")
    ids = materialize(patches.select("submission_id", number.alias("new_id"), number.alias("insert_rank")).distinct())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(_merged(read_table(spark, folder, "applications"), _per_key(_per_column_in_place(patches)), ids))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"Exchange hashpartitioning\(", plan)) == 3  # applications, patches, ids


def test_many_patches_keep_their_number_of_partitions(spark, folder, monkeypatch):
    """Spark merges partitions by their shuffled size, but sorted writes take far more memory."""
    monkeypatch.setattr(merging, "PATCHES_PER_TASK", 5)
    patches = materialize(jobs.build_patches(spark, folder))
    assert "REPARTITION_BY_NUM" in plan_of(_per_column_in_place(patches, patches.count()))


def test_last_writes_shuffle_whole_patches(spark, folder):
    plan = plan_of(last_writes(materialize(jobs.build_patches(spark, folder))))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\), (\w+)", plan)
    assert [keys for keys, why in shuffles if why.startswith("REPARTITION") and "column#" not in keys]


def test_accepted_rows_are_not_shuffled_after_the_merge(spark, folder):
    assert "Exchange" not in plan_of(jobs.pending_queue(spark, folder))


def test_lengths_of_stored_files_need_no_shuffle_of_their_bytes(spark, folder):
    files = store_uploads(jobs.name_uploads(spark, folder).withColumn("tmp_name", F.col("url")), read_table(spark, folder, "temp_files"))
    plan = files.select("seq", "n_bytes")._jdf.queryExecution().optimizedPlan().toString()
    assert "length(content" in plan[plan.index("Join Inner"):]


def test_patches_decode_no_images(spark, folder):
    assert "unbase64" not in plan_of(jobs.build_patches(spark, folder))


def test_intake_branches_share_one_posts_shuffle(spark, folder):
    patches = jobs.build_patches(spark, folder)
    patches._jdf.collectAsList()
    plan = plan_of(patches)
    assert "ReusedExchange" in plan


def test_intake_branches_filter_posts_alike(spark, folder):
    lines = plan_of(jobs.build_patches(spark, folder)).splitlines()
    filters = [line for line in lines if re.search(r"Filter .*form_name#\d+ IN", line)]
    assert filters and not [line for line in filters if "isnotnull(seq#" in line]


@pytest.mark.parametrize("job", [_changed_values])
def test_no_single_values_are_shuffled(spark, folder, job):
    patches = materialize(jobs.build_patches(spark, folder))
    plan = plan_of(job(read_table(spark, folder, "applications"), patches))
    assert not re.search(r"Exchange hashpartitioning\([^)]*\bcolumn#", plan)
