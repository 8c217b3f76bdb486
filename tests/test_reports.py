"""Storage and follow-up reports against brute-force versions over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pyarrow.parquet as pq
import pytest

from formfold import jobs
from tests import reference_model as ref
from tests.conftest import rows_of, table_dir

SCALES = ("odd", "sf0.01")


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return table_dir(data_root, request.param)


def test_upload_storage_report(spark, folder):
    subs, files, _ = ref.intake(folder)
    post_ts = {s["seq"]: s["ts"] for s in subs}
    temp = pq.read_table(os.path.join(folder, "temp_files.parquet")).to_pylist()
    sizes = {r["tmp_name"]: len(r["content"]) for r in temp}
    groups: dict[tuple, list[int]] = {}
    for f in files:
        if f["reject_reason"] is None and f["tmp_name"] in sizes:
            day = ref.utc_wall(post_ts[f["seq"]]).date()
            groups.setdefault((f["form_name"], f["field"], day), []).append(sizes[f["tmp_name"]])
    want = [(form, field, day, len(n), sum(n), max(n)) for (form, field, day), n in groups.items()]
    got = jobs.upload_storage_report(spark, folder).select(
        "form_name", "field", "day", "n_files", "total_bytes", "max_bytes"
    ).collect()
    assert rows_of(got) == rows_of(want)


def test_stale_pending(spark, folder):
    times = [r["ts"] for r in ref.load(folder, "form_posts")] + [r["ts"] for r in ref.load(folder, "accept_bodies")]
    as_of = ref.utc_wall(max(times))
    pending = jobs.pending_queue(spark, folder).select("id", "submission_id", "updated_at").collect()
    want = []
    for r in pending:
        hours = (as_of - r["updated_at"]) // dt.timedelta(hours=1)
        if hours >= jobs.STALE_AFTER_HOURS:
            want.append((r["id"], r["submission_id"], hours, as_of))
    got = jobs.stale_pending(spark, folder).select("id", "submission_id", "idle_hours", "as_of").collect()
    assert want
    assert rows_of(got) == rows_of(want)


def test_application_funnel(spark, folder):
    table = jobs.upsert_applications(spark, folder).collect()
    form_of = {r["field"]: r["form_name"] for r in ref.load(folder, "form_fields")}
    steps = ("basic", "bank_statements_doc_form", "business_inform", "owner_inform",
             "id_verification_form", "voided_check_form")
    created: dict[dt.date, int] = {}
    reached: dict[tuple, int] = {}
    for row in table:
        day = row["created_at"].date()
        week = day - dt.timedelta(days=day.weekday())
        created[week] = created.get(week, 0) + 1
        for form in {form_of[c] for c, v in row.asDict().items() if c in form_of and v is not None}:
            reached[(week, form)] = reached.get((week, form), 0) + 1
    want = [
        (week, i + 1, form, n, reached.get((week, form), 0), reached.get((week, form), 0) / n)
        for week, n in created.items()
        for i, form in enumerate(steps)
    ]
    got = jobs.application_funnel(spark, folder).select(
        "week_start", "step", "form_name", "n_created", "n_reached", "share"
    ).collect()
    assert rows_of(got) == rows_of(want)


def test_review_backlog(spark, folder):
    before = {a["submission_id"]: a["status"] for a in ref.load(folder, "applications")}
    apps, existing, first = ref.upsert(folder, ref.intake(folder)[2])
    requests = ref.requests(folder)
    _, accepted_by = ref.accept(apps, existing, first, requests)
    day_of = {r["seq"]: ref.utc_wall(r["ts"]).date() for r in requests}
    opened = {k: ref.utc_wall(first[k][0]).date() for k in apps if k not in existing}
    accepted = {k: day_of[s] for k, s in accepted_by.items() if before.get(k) != "accepted"}
    times = [ref.utc_wall(r["ts"]).date() for t in ("form_posts", "accept_bodies") for r in ref.load(folder, t)]
    want = []
    for i in range((max(times) - min(times)).days + 1):
        day = min(times) + dt.timedelta(days=i)
        here = [k for k in apps if before.get(k) in (None, "") and opened.get(k, day) <= day]
        waiting = sum(accepted.get(k, dt.date.max) > day for k in here)
        want.append((day, list(opened.values()).count(day), list(accepted.values()).count(day), waiting))
    got = jobs.review_backlog(spark, folder).select("day", "opened", "accepted", "waiting").collect()
    assert rows_of(got) == rows_of(want)


def test_step_drop_off(spark, folder):
    form_of = {
        "business-revenue-verification": "bank_statements_doc_form",
        "business-info": "business_inform",
        "owner-info": "owner_inform",
        "identity-verification": "id_verification_form",
        "voided-check-verification": "voided_check_form",
    }
    sent: dict[tuple, list] = {}
    for p in ref.load(folder, "form_posts"):
        sent.setdefault((p["browser_id"], p["form_name"]), []).append(p["ts"])
    views = {step: 0 for step in form_of}
    waits: dict[str, list[float]] = {step: [] for step in form_of}
    for v in jobs.resolve_steps(spark, folder).collect():
        if v["step"] not in form_of:
            continue
        views[v["step"]] += 1
        seen = v["ts"].replace(tzinfo=dt.timezone.utc)
        times = sent.get((v["browser_id"], form_of[v["step"]]), []) if v["browser_id"] is not None else []
        after = [(t.replace(tzinfo=dt.timezone.utc) - seen).total_seconds() for t in times]
        after = [s for s in after if 0 <= s < 24 * 3600]
        if after:
            waits[v["step"]].append(min(after))
    want = [(s, f, views[s], len(waits[s]), statistics.median(waits[s]) if waits[s] else None) for s, f in form_of.items()]
    got = jobs.step_drop_off(spark, folder).select("step", "form_name", "n_views", "n_answered", "median_seconds").collect()
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("name", ["upload_storage_report", "stale_pending", "application_funnel", "review_backlog"])
def test_reports_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    folder = table_dir(data_root, "odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(rows_of(getattr(jobs, name)(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1]
