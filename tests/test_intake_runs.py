"""Intake in several runs: late posts never overwrite newer values."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formfold import jobs
from formfold.plans.daily import LOG_COLUMNS, run_daily_intake
from formfold.plans.intake import run_intake_batch
from formfold.schema import PAYLOAD_COLUMNS
from formfold.sources.tables import Tables
from tests import reference_model as ref
from tests.conftest import rows_of, table_dir


def payload(table):
    return rows_of(table.select("submission_id", *PAYLOAD_COLUMNS).collect())


@pytest.fixture(scope="module")
def case(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    return folder, Tables(spark, folder), payload(jobs.upsert_applications(spark, folder))


def test_intake_in_parts_equals_one_run(case, tmp_path):
    _, t, want = case
    table, borders = t.applications, [0, 900, 2165, 1 << 40]
    for i, (low, high) in enumerate(zip(borders, borders[1:], strict=False)):
        part = t.form_posts.where((F.col("seq") > low) & (F.col("seq") <= high))
        table = run_intake_batch(table, part, t.temp_files, t.form_fields, str(tmp_path), batch_id=i)
    assert payload(table) == want


def expected_log(folder):
    """The log by walking through the posts one by one."""
    day, run = dt.date.min, {}
    for post in sorted(ref.load(folder, "form_posts"), key=lambda p: p["seq"]):
        day = max(day, post["ts"].date())
        run.setdefault(post["seq"], day)
    known = {a["submission_id"] for a in ref.load(folder, "applications")}
    patches = defaultdict(list)
    for p in ref.intake(folder)[2]:
        patches[run[p["seq"]]].append(p)
    rows, latest = [], {}
    for day in sorted(set(run.values())):
        keys, now = {p["submission_id"] for p in patches[day]}, {}
        for p in patches[day]:
            for c in p["patch"]:
                at = (p["submission_id"], c)
                now[at] = max(now.get(at, (p["ts"], p["seq"])), (p["ts"], p["seq"]))
        overtaken = sum(at in latest and latest[at] > x for at, x in now.items())
        rows.append((day, sum(d == day for d in run.values()), len(keys - known), len(keys & known), overtaken))
        known |= keys
        latest |= {at: max(x, latest.get(at, x)) for at, x in now.items()}
    return rows


def test_daily_intake(spark, case, tmp_path):
    folder, t, want = case
    out = str(tmp_path)

    def start(posts):
        return run_daily_intake(t.applications, posts, t.temp_files, t.form_fields, out)

    log = start(t.form_posts)
    assert tuple(log.columns) == LOG_COLUMNS
    expected = expected_log(folder)
    assert rows_of(log.collect()) == rows_of(expected)
    assert sum(r[4] for r in expected) > 0
    table = spark.read.parquet(f"{out}/applications")
    assert payload(table) == want
    assert rows_of(start(t.form_posts).collect()) == rows_of(expected)
    assert spark.read.parquet(f"{out}/applications").count() == len(want)


def test_daily_intake_in_two_starts(spark, case, tmp_path):
    _, t, want = case
    for posts in (t.form_posts.where("seq <= 2165"), t.form_posts):
        run_daily_intake(t.applications, posts, t.temp_files, t.form_fields, str(tmp_path))
    assert payload(spark.read.parquet(str(tmp_path / "applications" / "batch=000000000001"))) == want
