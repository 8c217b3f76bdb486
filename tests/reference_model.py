"""A plain-Python model of the submit and accept rules, row by row.

It reads the same Parquet tables with pyarrow and applies the rules in
arrival order, one post at a time, the way the intake server does. Tests
compare the Spark jobs with it on small tables; it is deliberately simple
and slow.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import hashlib
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

FORMS = ("basic", "bank_statements_doc_form", "business_inform", "owner_inform",
         "id_verification_form", "voided_check_form")
BASE_URL = "https://apply.fundingdesk.test/wp-content/uploads"
MAX_BYTES = 10485760
DATE_COLS = ("ownership_start_date", "owner_birth")
DECIMAL_COLS = ("approximate_existing_balance", "monthlly_credit_card_volume", "monthly_rent_payment_amount",
                "monthly_mortage_payment_amount")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def as_map(m):
    if m is None:
        return None
    return dict(m) if isinstance(m, list) else m


def clean_key(v):
    if v is None:
        return None
    v = re.sub(r"<[^>]*>", "", v)
    while re.search(r"%[0-9A-Fa-f]{2}", v):
        v = re.sub(r"%[0-9A-Fa-f]{2}", "", v)
    v = re.sub(r"[ \t\r\n]+", " ", v)
    return v.strip(" ")


def minted(seq: int) -> str:
    h = hashlib.sha256(f"formfold/minted/{seq}".encode()).hexdigest()
    return "-".join((h[0:8], h[8:12], h[12:16], h[16:20], h[20:32]))


def counts(v) -> bool:
    return v is not None and v != "" and v != "0"


def bag(post):
    pff, pf, rf = as_map(post["post_form_fields"]), as_map(post["post_fields"]), as_map(post["request_fields"])
    plugin = bool(post["is_ajax"]) and "elementor" in (post["action"] or "")
    if plugin:
        for m in (pff, pf, rf):
            if m is not None:
                return m
        return {}
    return pff if pff is not None else {}


def epoch(ts: dt.datetime) -> int:
    return int(ts.timestamp() // 1)


def utc_wall(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def distinct_posts(posts):
    seen, out = set(), []
    for p in posts:
        if p["seq"] not in seen:
            seen.add(p["seq"])
            out.append(p)
    return out


def submissions(tables_dir):
    out = []
    for p in distinct_posts(load(tables_dir, "form_posts")):
        if p["form_name"] not in FORMS:
            continue
        raw = p["posted_id"] if counts(p["posted_id"]) else (p["cookie_id"] if counts(p["cookie_id"]) else None)
        key = clean_key(raw) if raw is not None else minted(p["seq"])
        out.append({**p, "fields": bag(p), "submission_id": key})
    return out


def post_files(p):
    files = []
    nested = p["files_nested"]
    if nested is not None:
        names = as_map(nested["name"]) or {}
        tmp, err, size = (as_map(nested[k]) or {} for k in ("tmp_name", "error", "size"))
        for field, name in names.items():
            files.append(dict(field=field, idx=None, layout="nested", name=name, tmp_name=tmp.get(field),
                              error=err.get(field), size=size.get(field), multi_error_set=False))
        return files
    for field, f in (as_map(p["files_single"]) or {}).items():
        f = f or {}
        files.append(dict(field=field, idx=None, layout="single", name=f.get("name"), tmp_name=f.get("tmp_name"),
                          error=f.get("error"), size=f.get("size"), multi_error_set=False))
    for field, f in (as_map(p["files_multi"]) or {}).items():
        f = f or {}
        names = f.get("name") or []

        def at(lst, i):
            return lst[i] if lst is not None and i < len(lst) else None

        for i, name in enumerate(names):
            files.append(dict(field=field, idx=i, layout="multi", name=name, tmp_name=at(f.get("tmp_name"), i),
                              error=at(f.get("error"), i), size=at(f.get("size"), i),
                              multi_error_set=f.get("error") is not None))
    return files


def reject_reason(f, temp_names):
    if f["name"] in (None, "", "0"):
        return "empty_name"
    if (f["error"] is not None and f["error"] != 0) or f["multi_error_set"]:
        return "upload_error"
    if f["tmp_name"] in (None, "") or f["tmp_name"] not in temp_names:
        return "no_temp_file"
    if f["size"] is not None and f["size"] > MAX_BYTES:
        return "too_large"
    return None


def stored_name(f, key, ts):
    m = re.search(r"\.([^.]*)\Z", f["name"])
    ext = m.group(1) if m else ""
    parts = [f["field"]] + ([str(f["idx"])] if f["idx"] is not None else []) + [key, str(epoch(ts))]
    raw = "_".join(parts) + "." + ext
    s = re.sub(r"[^A-Za-z0-9._-]", "", re.sub(r"\s+", "-", raw))
    return ext, re.sub(r"\A[._-]+|[._-]+\Z", "", s)


def signature(value, key, ts):
    m = re.fullmatch(r"data:image/([A-Za-z0-9_]+);base64,([^\n]+)", value) if value else None
    if not m:
        return None, value
    payload = re.sub(r"[^A-Za-z0-9+/]", "", m.group(2))
    if len(payload) % 4 == 1:
        payload = payload[:-1]
    try:
        content = base64.b64decode(payload + "=" * (-len(payload) % 4))
    except binascii.Error:
        return None, value
    if not content:
        return None, value
    return content, f"{BASE_URL}/signatures/signature_{key}_{epoch(ts)}.{m.group(1)}"


def allow_lists(tables_dir):
    allowed = {}
    for r in load(tables_dir, "form_fields"):
        allowed.setdefault(r["form_name"], set()).add(r["field"])
    return allowed


def intake(tables_dir):
    """Submissions, file rows (with reason and url) and patches."""
    temp_names = {r["tmp_name"] for r in pq.read_table(os.path.join(tables_dir, "temp_files.parquet"),
                                                        columns=["tmp_name"]).to_pylist()}
    allowed = allow_lists(tables_dir)
    subs = submissions(tables_dir)
    files, patches = [], []
    for p in subs:
        fields = dict(p["fields"])
        singles, multis = {}, {}
        for f in post_files(p):
            f = {**f, "seq": p["seq"], "form_name": p["form_name"], "submission_id": p["submission_id"]}
            f["reject_reason"] = reject_reason(f, temp_names)
            if f["reject_reason"] is None:
                f["ext"], f["stored_name"] = stored_name(f, p["submission_id"], p["ts"])
                f["url"] = f"{BASE_URL}/form-uploads/{f['stored_name']}"
                if f["idx"] is None:
                    singles[f["field"]] = f["url"]
                else:
                    multis.setdefault(f["field"], []).append((f["idx"], f["url"]))
            files.append(f)
        sig = fields.get("signature")
        if sig:
            _, fields["signature"] = signature(sig, p["submission_id"], p["ts"])
        for field, url in singles.items():
            fields[field] = url
        for field, items in multis.items():
            urls = [u for _, u in sorted(items)]
            posted = p["fields"].get(field)
            if posted is not None:
                urls = [posted] + urls
            fields[field] = json.dumps(urls, separators=(",", ":"), ensure_ascii=False) if posted is not None or len(urls) != 1 \
                else urls[0]
        patch = {k: v for k, v in fields.items() if k in allowed.get(p["form_name"], set()) and v is not None}
        if patch:
            patches.append(dict(seq=p["seq"], ts=p["ts"], submission_id=p["submission_id"],
                                form_name=p["form_name"], patch=patch))
    return subs, files, patches


def stored_documents(tables_dir):
    """Stored uploads and signatures with their bytes."""
    content = {r["tmp_name"]: r["content"] for r in load(tables_dir, "temp_files")}
    subs, files, _ = intake(tables_dir)
    out = [dict(kind="upload", seq=f["seq"], field=f["field"], idx=f["idx"], submission_id=f["submission_id"],
                url=f["url"], content=content[f["tmp_name"]]) for f in files if f["reject_reason"] is None]
    for p in subs:
        if p["form_name"] == "owner_inform" and p["fields"].get("signature"):
            image, url = signature(p["fields"]["signature"], p["submission_id"], p["ts"])
            if image is not None:
                out.append(dict(kind="signature", seq=p["seq"], field="signature", idx=None,
                                submission_id=p["submission_id"], url=url, content=image))
    return out


def typed(col, v):
    if v is None:
        return None
    if col in DATE_COLS:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return None
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    if col in DECIMAL_COLS:
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
            return None
        try:
            d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        if abs(d) >= Decimal("10000000000"):
            return None
        return Decimal("0.00") if d == 0 else d
    return v


def as_text(v):
    if v is None:
        return None
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return str(Decimal("0.00") if v == 0 else v.quantize(Decimal("0.01")))
    return v


def upsert(tables_dir, patches):
    """The merged table (dict by key) plus first patch per key, from a replay in (ts, seq) order."""
    apps = {a["submission_id"]: dict(a) for a in load(tables_dir, "applications")}
    existing = set(apps)
    max_id = max((a["id"] for a in apps.values()), default=0)
    first, changed = {}, {}
    for p in sorted(patches, key=lambda p: (p["ts"], p["seq"])):
        key = p["submission_id"]
        if key not in apps:
            apps[key] = {"submission_id": key, "id": None, "status": None, "created_at": None, "updated_at": None}
        row = apps[key]
        first.setdefault(key, (p["ts"], p["seq"]))
        for col, v in p["patch"].items():
            row.setdefault("_text", {})[col] = v
            new = typed(col, v)
            if as_text(new) != as_text(row.get(col)):
                changed[key] = max(changed.get(key, p["ts"]), p["ts"])
            row[col] = new
    new_keys = sorted((k for k in apps if k not in existing), key=lambda k: first[k])
    for rank, k in enumerate(new_keys, 1):
        apps[k]["id"] = max_id + rank
        apps[k]["insert_rank"] = rank
    for k, row in apps.items():
        if k not in existing:
            row["created_at"] = utc_wall(first[k][0])
        cands = [x for x in (row.get("updated_at"), utc_wall(changed[k]) if k in changed else None) if x]
        row["updated_at"] = max(cands) if cands else row["created_at"]
    return apps, existing, first


def parse_request(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return 400, "submission_ids must be an array", None
    if not isinstance(doc, dict) or not isinstance(doc.get("submission_ids"), list):
        return 400, "submission_ids must be an array", None
    ids = doc["submission_ids"]
    if not ids:
        return 400, "submission_ids array cannot be empty", None
    keys = []
    for e in ids:
        if isinstance(e, str):
            keys.append(clean_key(e))
        elif isinstance(e, bool):
            keys.append("1" if e else "")
        elif isinstance(e, (int, float)):
            keys.append(json.dumps(e))
        else:
            keys.append("")
    return 200, None, keys


def requests(tables_dir):
    out = []
    seen = set()
    for b in load(tables_dir, "accept_bodies"):
        if b["seq"] in seen:
            continue
        seen.add(b["seq"])
        code, msg, keys = parse_request(b["body"])
        out.append(dict(seq=b["seq"], ts=b["ts"], status_code=code, message=msg, keys=keys))
    return out


def accept(apps, existing, first, reqs):
    """Apply valid requests in (ts, seq) order; returns receipts by seq."""
    receipts = {}
    accepted_by = {}
    for r in sorted(reqs, key=lambda r: (r["ts"], r["seq"])):
        if r["status_code"] != 200:
            continue
        n = 0
        for key in dict.fromkeys(r["keys"]):
            row = apps.get(key)
            if row is None:
                continue
            if key not in existing and not (first[key] < (r["ts"], r["seq"])):
                continue
            accepted_by.setdefault(key, r["seq"])
            if row["status"] != "accepted":
                n += 1
                row["status"] = "accepted"
                row["updated_at"] = max(row["updated_at"], utc_wall(r["ts"]))
        receipts[r["seq"]] = n
    return receipts, accepted_by
