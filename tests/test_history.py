"""Value history, later edits, duplicates, orphaned files and daily events against plain replays."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from formfold import jobs
from formfold.operators.duplicates import duplicate_applications
from formfold.operators.orphans import orphaned_files
from formfold.schema import APPLICATION_DDL, APPLICATION_NAMES, PAYLOAD_COLUMNS
from formfold.streaming.events import daily_counts, event_table, stream_success_events
from tests import reference_model as ref
from tests.conftest import rows_of, table_dir

PATCH_DDL = "seq bigint, ts timestamp, submission_id string, form_name string, patch map<string,string>"
REQUEST_DDL = "seq bigint, ts timestamp, status_code int, message string, keys array<string>"
T0 = dt.datetime(2025, 3, 3, 8, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_root):
    folder = table_dir(data_root, request.param)
    return folder, ref.load(folder, "applications"), sorted(ref.intake(folder)[2], key=lambda p: (p["ts"], p["seq"]))


def expected_history(apps, patches):
    """Periods by applying the writes one by one."""
    open_, rows = {}, []
    for a in apps:
        for c in PAYLOAD_COLUMNS:
            if a.get(c) is not None:
                open_[a["submission_id"], c] = (ref.as_text(a[c]), None)
    at_once = {(p["submission_id"], c, p["ts"]): v for p in patches for c, v in p["patch"].items()}
    for (key, c, ts), v in at_once.items():
        new, old = ref.as_text(ref.typed(c, v)), open_.get((key, c))
        if old and old[0] == new:
            continue
        if old:
            rows.append((key, c, *old, ts))
            del open_[key, c]
        if new is not None:
            open_[key, c] = (new, ts)
    return rows + [(key, c, *x, None) for (key, c), x in open_.items()]


def test_application_history(spark, case):
    folder, apps, patches = case
    got = rows_of(jobs.application_history(spark, folder).collect())
    assert got == rows_of(expected_history(apps, patches))


def test_edits_after_acceptance(spark, case):
    folder, apps, patches = case
    table, existing, first = ref.upsert(folder, patches)
    _, accepted_by = ref.accept(table, existing, first, ref.requests(folder))
    moment = {r["seq"]: (r["ts"], r["seq"]) for r in ref.requests(folder)}
    given = {a["submission_id"]: a for a in apps}
    accepted = {k: moment[s] for k, s in accepted_by.items()} | {k: None for k, a in given.items() if a["status"] == "accepted"}
    then, now, changed = {}, {}, {}
    for p in patches:
        key = p["submission_id"]
        for c, v in p["patch"].items():
            now[key, c], changed[key, c] = v, p["ts"]
            if accepted.get(key) and (p["ts"], p["seq"]) < accepted[key]:
                then[key, c] = v
    want = []
    for (key, c), v in now.items():
        if key in accepted:
            old = ref.typed(c, then[key, c]) if (key, c) in then else given.get(key, {}).get(c)
            if ref.as_text(old) != ref.as_text(ref.typed(c, v)):
                want.append((key, c, accepted[key] and accepted[key][1], changed[key, c]))
    assert want
    assert rows_of(jobs.edits_after_acceptance(spark, folder).collect()) == rows_of(want)


def expected_duplicates(apps):
    """Groups by merging sets until nothing changes."""

    def text(v):
        return " ".join((v or "").lower().split()) or None

    def digits(v, n):
        d = re.sub("[^0-9]", "", v or "")
        return d if len(d) == n else None

    members = defaultdict(list)
    for a in apps:
        ssn = digits(a["owner_ssn"], 9)
        if ssn and (ssn[:3] in ("000", "666") or ssn[0] == "9" or ssn[3:5] == "00" or ssn[5:] == "0000"):
            ssn = None
        name = tuple(text(a[f"basic_{x}"]) for x in ("first_name", "last_name", "business_name"))
        values = (ssn, digits(a["business_ein"], 9), digits(a["basic_phone_number"], 10), text(a["basic_email"]), name if all(name) else None)
        for kind, v in zip(("ssn", "ein", "phone", "email", "name"), values, strict=True):
            if v:
                members[kind, v].append(a["submission_id"])
    group, shared = {}, defaultdict(list)
    for (kind, _), keys in members.items():
        if len(keys) > 1:
            merged = set().union(*(group.get(k, {k}) for k in keys))
            for k in merged:
                group[k] = merged
            for k in keys:
                shared[k].append(kind)
    ids = {a["submission_id"]: a["id"] for a in apps}
    return [(k, min(g, key=ids.get), len(g), shared[k]) for k, g in group.items()]


def test_duplicate_applications(spark, case):
    folder, _, _ = case
    table = [r.asDict() for r in jobs.upsert_applications(spark, folder).collect()]
    want = expected_duplicates(table)
    assert want
    assert rows_of(jobs.duplicate_applications(spark, folder).collect()) == rows_of(want)


def test_a_long_chain_is_one_group(spark):
    rows = []
    for i in range(1000):  # each shares its phone with the one before and its email with the one after
        row = dict.fromkeys(APPLICATION_NAMES) | {"id": 2000 - i, "submission_id": f"k{i}"}
        row |= {"basic_phone_number": f"{(i + 1) // 2:010d}", "basic_email": f"p{i // 2}@example.test"}
        rows.append(tuple(row.values()))
    got = duplicate_applications(spark.createDataFrame(rows, APPLICATION_DDL)).collect()
    assert len(got) == 1000
    assert {(r.first_submission_id, r.group_size) for r in got} == {("k999", 1000)}
    assert {tuple(r.matched_on) for r in got} == {("phone", "email"), ("email",)}


def test_orphaned_uploads(spark, case):
    folder, _, patches = case

    def referred(values):
        found = set()
        for v in values:
            found.add(v)
            if isinstance(v, str) and v.lstrip().startswith("["):
                try:
                    found |= {x for x in json.loads(v) if isinstance(x, str)}
                except ValueError:
                    pass
        return found

    table, _, _ = ref.upsert(folder, patches)
    in_use = referred(row.get(c) for row in table.values() for c in PAYLOAD_COLUMNS)
    once = referred(v for p in patches for v in p["patch"].values())
    want = [
        (d["kind"], d["seq"], d["field"], d["idx"], d["url"], len(d["content"]), "replaced" if d["url"] in once else "never_used")
        for d in ref.stored_documents(folder)
        if d["url"] not in in_use
    ]
    assert "replaced" in {w[-1] for w in want}
    assert rows_of(jobs.orphaned_uploads(spark, folder).collect()) == rows_of(want)


def test_files_that_no_application_used(spark):
    urls = ["http://h/a", "http://h/b", "http://h/c", "http://h/d"]
    files = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, urls[3]])], "seq int, url string")
    row = dict.fromkeys(APPLICATION_NAMES) | {"submission_id": "k", "voided_check": ' ["http://h/a", 7]', "website": "see http://h/c"}
    patches = [(1, T0, "k", "basic", {"voided_check": '["x","http:\\/\\/h\\/d"]', "website": '["http://h/c"] and more'})]
    got = orphaned_files(files, spark.createDataFrame([tuple(row.values())], APPLICATION_DDL), spark.createDataFrame(patches, PATCH_DDL))
    assert sorted((r.seq, r.reason) for r in got.collect()) == [(1, "never_used"), (2, "never_used"), (3, "replaced"), (4, "replaced")]


def expected_days(folder):
    events, browsers = Counter(), defaultdict(set)
    labels = {"application_form": "Submit application form"} | {
        r["form_name"]: r["label"] for r in [
            dict(form_name="basic", label="Basic Information Form"),
            dict(form_name="bank_statements_doc_form", label="Business Revenue Verification Form"),
            dict(form_name="business_inform", label="Business Information Form"),
            dict(form_name="owner_inform", label="Owner Information Form"),
            dict(form_name="id_verification_form", label="Identity Verification Form"),
            dict(form_name="voided_check_form", label="Funding Account Information Form"),
        ]
    }
    for p in ref.distinct_posts(ref.load(folder, "form_posts")):
        if p["form_name"] in labels:
            day = (ref.utc_wall(p["ts"]) + dt.timedelta(seconds=1.5)).date(), labels[p["form_name"]]
            events[day] += 1
            browsers[day] |= {p["browser_id"]} - {None}
    return [(*day, n, len(browsers[day])) for day, n in events.items()]


def test_daily_form_successes(spark, case):
    folder, _, _ = case
    assert rows_of(jobs.daily_form_successes(spark, folder).collect()) == rows_of(expected_days(folder))


def test_event_stream_over_a_restart_with_copies_far_apart(spark, data_root, tmp_path):
    folder = table_dir(data_root, "sf0.001")
    posts = pq.read_table(os.path.join(folder, "form_posts.parquet"))
    source, out = tmp_path / "posts", str(tmp_path / "out")
    source.mkdir()

    def arrive(name, table):
        pq.write_table(table, source / name)

    def run():
        stream_success_events(spark, str(source), out, str(tmp_path / "checkpoint"), max_files_per_trigger=1).awaitTermination()

    cut = posts.num_rows // 3
    arrive("a.parquet", posts.slice(cut, cut))
    run()
    arrive("b.parquet", posts.slice(2 * cut))
    arrive("c.parquet", posts.slice(cut, 5))  # comes again
    arrive("d.parquet", posts.slice(0, cut))  # comes late
    run()
    run()
    assert rows_of(daily_counts(spark, out).collect()) == rows_of(expected_days(folder))
    columns = ("seq", "event_ts", "event", "form_label", "page_path")
    assert rows_of(event_table(spark, out).select(*columns).collect()) == rows_of(jobs.success_events(spark, folder).collect())
