"""The remaining jobs against the row-by-row Python model."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from formfold import jobs
from formfold.schema import APPLICATION_NAMES, DATE_COLUMNS, DECIMAL_COLUMNS, PAYLOAD_COLUMNS, VARCHAR_LIMITS
from formfold.sources.applications import ensure_applications_table
from tests import reference_model as ref
from tests.conftest import rows_of, table_dir

SCALES = ("odd", "sf0.01")


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    folder = table_dir(data_root, request.param)
    subs, files, patches = ref.intake(folder)
    return folder, subs, files, patches


def test_flatten_uploads(spark, case):
    folder, _, files, _ = case
    got = jobs.flatten_uploads(spark, folder).collect()
    keys = ("seq", "field", "idx", "layout", "name", "tmp_name", "error", "size", "multi_error_set")
    assert rows_of(got) == rows_of(tuple(f[k] for k in keys) for f in files)


def test_attach_and_collect_urls(spark, case):
    folder, subs, files, _ = case
    bags = {s["seq"]: s["fields"] for s in subs}
    stored = [f for f in files if f["reject_reason"] is None]
    got = jobs.attach_upload_urls(spark, folder).collect()
    want = [(f["seq"], f["field"], bags[f["seq"]].get(f["field"]), f["url"]) for f in stored if f["idx"] is None]
    assert rows_of(got) == rows_of(want)
    multi = {}
    for f in stored:
        if f["idx"] is not None:
            multi.setdefault((f["seq"], f["field"]), []).append((f["idx"], f["url"]))
    want = []
    for (seq, field), items in multi.items():
        urls = [u for _, u in sorted(items)]
        posted = bags[seq].get(field)
        if posted is not None:
            urls = [posted] + urls
        is_list = posted is not None or len(urls) != 1
        want.append((seq, field, urls, is_list,
                     json.dumps(urls, separators=(",", ":"), ensure_ascii=False) if is_list else urls[0]))
    assert rows_of(jobs.collect_upload_urls(spark, folder).collect()) == rows_of(want)


def test_store_uploads_bytes_round_trip(spark, case):
    folder, _, files, _ = case
    content = {r["tmp_name"]: r["content"] for r in ref.load(folder, "temp_files")}
    got = jobs.store_uploads(spark, folder).collect()
    want = [(f["seq"], f["field"], f["idx"], f["url"], content[f["tmp_name"]], len(content[f["tmp_name"]]))
            for f in files if f["reject_reason"] is None]
    assert rows_of(got) == rows_of(want)


def test_extract_signatures(spark, case):
    folder, subs, _, _ = case
    want = []
    for s in subs:
        sig = s["fields"].get("signature")
        if s["form_name"] != "owner_inform" or not sig:
            continue
        content, value = ref.signature(sig, s["submission_id"], s["ts"])
        import re
        m = re.fullmatch(r"data:image/([A-Za-z0-9_]+);base64,([^\n]+)", sig)
        want.append((s["seq"], s["submission_id"], m.group(1) if m else None, content, value))
    assert rows_of(jobs.extract_signatures(spark, folder).collect()) == rows_of(want)


def test_upload_rejections(spark, case):
    folder, _, files, _ = case
    agg = {}
    for f in files:
        key = (f["form_name"], f["field"], f["reject_reason"] or "admitted")
        n, b = agg.get(key, (0, 0))
        agg[key] = (n + 1, b + (f["size"] or 0))
    got = jobs.upload_rejections(spark, folder).collect()
    assert rows_of(got) == rows_of(k + v for k, v in agg.items())


def test_statement_coverage_and_required_documents(spark, case):
    folder, subs, _, _ = case
    cov, missing = [], []
    for s in subs:
        chosen = {f["field"] for f in ref.post_files(s) if f["name"] not in (None, "")}
        if s["form_name"] == "bank_statements_doc_form":
            up = len(chosen & {f"last4_bank_statement{i}" for i in range(1, 5)})
            req = 4 if s["ca_ny"] else 3
            cov.append((s["seq"], up, req, "blocked" if up == 0 else ("confirm" if up < req else "complete")))
        doc = {"id_verification_form": "driver_license", "voided_check_form": "voided_check"}.get(s["form_name"])
        if doc and doc not in chosen:
            missing.append((s["seq"], s["form_name"], doc))
    assert rows_of(jobs.statement_coverage(spark, folder).collect()) == rows_of(cov)
    assert rows_of(jobs.check_required_documents(spark, folder).collect()) == rows_of(missing)


def test_classify_and_progress(spark, case):
    folder, _, _, patches = case
    known = {a["submission_id"] for a in ref.load(folder, "applications")}
    seen, want = set(), []
    for p in sorted(patches, key=lambda p: (p["ts"], p["seq"])):
        k = p["submission_id"]
        want.append((p["seq"], k, "insert" if k not in known and k not in seen else "update"))
        seen.add(k)
    assert rows_of(jobs.classify_patches(spark, folder).collect()) == rows_of(want)
    prog = {}
    for p in patches:
        forms, n = prog.get(p["submission_id"], (set(), 0))
        prog[p["submission_id"]] = (forms | {p["form_name"]}, n + 1)
    next_steps = {"basic": "business-revenue-verification", "bank_statements_doc_form": "business-info",
                  "business_inform": "owner-info", "owner_inform": "identity-verification",
                  "id_verification_form": "voided-check-verification", "voided_check_form": "thank-you-lr"}
    want = []
    for k, (forms, n) in prog.items():
        done = [f for f in ref.FORMS if f in forms]
        want.append((k, done, done[-1], next_steps[done[-1]], n))
    assert rows_of(jobs.application_progress(spark, folder).collect()) == rows_of(want)


def test_quarantine(spark, case):
    folder, _, _, patches = case
    with_patch = {p["seq"] for p in patches}
    copies, want = {}, []
    for p in ref.load(folder, "form_posts"):
        n = copies.get(p["seq"], 0) + 1
        copies[p["seq"]] = n
        if n > 1:
            want.append((p["seq"], n, p["form_name"], "redelivered"))
        elif p["form_name"] not in ref.FORMS:
            want.append((p["seq"], 1, p["form_name"], "unknown_form"))
        elif p["seq"] not in with_patch:
            want.append((p["seq"], 1, p["form_name"], "empty_patch"))
    assert rows_of(jobs.quarantine_form_posts(spark, folder).collect()) == rows_of(want)


def test_conform_and_summary(spark, case):
    folder, _, _, patches = case
    apps, _, _ = ref.upsert(folder, patches)
    want = set()
    for k, row in apps.items():
        text = row.get("_text", {})
        for c in PAYLOAD_COLUMNS:
            v = text.get(c)
            if c in DATE_COLUMNS or c in DECIMAL_COLUMNS:
                if v not in (None, "") and ref.typed(c, v) is None:
                    want.add((k, c, "bad_date" if c in DATE_COLUMNS else "bad_decimal"))
            elif c in VARCHAR_LIMITS:
                merged = v if c in text else row.get(c)
                if merged is not None and len(merged) > VARCHAR_LIMITS[c]:
                    want.add((k, c, "too_long"))
    assert rows_of(jobs.conform_applications(spark, folder).collect()) == rows_of(want)
    summary = {}
    for _, c, rule in want:
        summary[(c, rule)] = summary.get((c, rule), 0) + 1
    got = jobs.violation_summary(spark, folder).collect()
    assert rows_of(got) == rows_of(k + (v,) for k, v in summary.items())


def test_intake_batch_equals_upsert(spark, case):
    folder, _, _, patches = case
    apps, _, _ = ref.upsert(folder, patches)
    got = jobs.intake_batch(spark, folder)
    assert got.columns == list(APPLICATION_NAMES)
    want = [tuple(r.get(c) for c in APPLICATION_NAMES) for r in apps.values()]
    assert rows_of(got.collect()) == rows_of(want)


def test_export_pending(spark, case):
    folder = case[0]
    pending = [a for a in ref.load(folder, "applications") if a["status"] in (None, "")]
    got = jobs.export_pending(spark, folder).collect()
    assert len(got) == len(pending)
    by_key = {r.submission_id: json.loads(r.record) for r in got}
    for a in pending:
        rec = by_key[a["submission_id"]]
        assert list(rec) == list(APPLICATION_NAMES)
        for c in APPLICATION_NAMES:
            v = a[c]
            if v is None:
                assert rec[c] is None
            elif c in ("created_at", "updated_at"):
                assert rec[c] == v.strftime("%Y-%m-%d %H:%M:%S")
            else:
                assert rec[c] == (v.isoformat() if hasattr(v, "isoformat") else str(v))


def test_cleanse_applications(spark, case):
    folder = case[0]
    import re
    taxonomy = {}
    for r in ref.load(folder, "industry_codes"):
        taxonomy.setdefault(r["parent"], set()).add(r["sub"])
    email = re.compile(r"[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
                       r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*")

    def digits(v, n):
        return re.sub(r"[^0-9]", "", v)[:n]

    def ssn_ok(v):
        d = digits(v, 9)
        return len(d) == 9 and d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"

    want = []
    for a in ref.load(folder, "applications"):
        k = a["submission_id"]
        checks = [
            ("basic_phone_number", "basic_phone_number", lambda v: len(digits(v, 10)) == 10),
            ("landlord_phone_number", "landlord_phone_number", lambda v: len(digits(v, 10)) == 10),
            ("owner_ssn", "owner_ssn", ssn_ok),
            ("basic_email", "basic_email", lambda v: email.fullmatch(v.strip("\t\n\f\r ")) is not None),
            ("business_zip", "business_zip", lambda v: len(digits(v, 5)) == 5),
            ("owner_zip", "owner_zip", lambda v: len(digits(v, 5)) == 5),
        ]
        for name, col, ok in checks:
            if a[col] not in (None, "") and not ok(a[col]):
                want.append((k, name))
        parent = a["basic_industry_parent"]
        if parent is not None and a["basic_industry_sub"] not in taxonomy.get(parent, set()):
            want.append((k, "industry"))
    assert rows_of(jobs.cleanse_applications(spark, folder).collect()) == rows_of(want)


def test_ensure_applications_table(spark, data_root):
    folder = table_dir(data_root, "odd")
    got = jobs.ensure_applications_table(spark, folder)
    assert got.columns == list(APPLICATION_NAMES)
    assert got.count() == pq.read_metadata(os.path.join(folder, "applications.parquet")).num_rows
    work = tempfile.mkdtemp(prefix="ensure-")
    fresh = os.path.join(work, "new_table")
    empty = ensure_applications_table(spark, fresh)
    assert empty.count() == 0 and empty.columns == list(APPLICATION_NAMES)
    old = os.path.join(work, "old")
    spark.read.parquet(os.path.join(folder, "applications.parquet")).drop("status", "signature").write.parquet(old)
    widened = ensure_applications_table(spark, old)
    again = ensure_applications_table(spark, old)
    assert widened.columns == list(APPLICATION_NAMES)
    assert widened.where("status is not null or signature is not null").count() == 0
    assert rows_of(widened.collect()) == rows_of(again.collect())
