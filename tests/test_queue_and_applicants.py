"""Queue changes, addresses, demand, leads and recovered applicants against plain replays."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from itertools import product
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from formfold import jobs
from formfold.operators.addresses import verify_addresses
from formfold.operators.demand import funding_demand
from formfold.operators.leads import ANSWERS, score_leads
from formfold.operators.queue_changes import pending_changes, write_by_day
from formfold.schema import APPLICATION_DDL, APPLICATION_NAMES, PAYLOAD_COLUMNS, PLACE_LOOKUPS_DDL, STATE_CODES
from formfold.sources.applications import empty_applications
from tests import reference_model as ref
from tests.conftest import rows_of, table_dir

PATCH_DDL = "seq bigint, ts timestamp, submission_id string, form_name string, patch map<string,string>"
REQUEST_DDL = "seq bigint, ts timestamp, status_code int, message string, keys array<string>"
T0 = dt.datetime(2025, 3, 3, 8, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_root):
    folder = table_dir(data_root, request.param)
    patches = sorted(ref.intake(folder)[2], key=lambda p: (p["ts"], p["seq"]))
    return folder, ref.load(folder, "applications"), patches


def application(key, **values):
    return tuple((dict.fromkeys(APPLICATION_NAMES) | {"submission_id": key} | values).values())


def plain(v):
    return " ".join((v or "").lower().split())


# Queue changes ---------------------------------------------------------------

def payload(row):
    return {c: ref.as_text(row[c]) for c in PAYLOAD_COLUMNS if row.get(c) is not None}


def expected_changes(apps, patches, requests):
    """The queue at the end of each day, by applying writes and requests one by one."""
    table = {a["submission_id"]: payload(a) for a in apps}
    waiting = {a["submission_id"] for a in apps if a["status"] in (None, "")}
    events = [((p["ts"], p["seq"]), p, None) for p in patches]
    events += [((r["ts"], r["seq"]), None, r["keys"]) for r in requests if r["status_code"] == 200]
    days = defaultdict(list)
    for moment, patch, keys in sorted(events, key=lambda e: e[0]):
        days[ref.utc_wall(moment[0]).date()].append((patch, keys))
    rows = []
    for day, todays in sorted(days.items()):
        touched = {p["submission_id"] for p, _ in todays if p} | {k for _, keys in todays for k in keys or ()}
        evening = {k: dict(table[k]) for k in touched & waiting}
        for patch, keys in todays:
            if patch:
                key = patch["submission_id"]
                if key not in table:
                    table[key] = {}
                    waiting.add(key)
                for c, v in patch["patch"].items():
                    table[key][c] = ref.as_text(ref.typed(c, v))
            for key in keys or ():
                if key in table:
                    waiting.discard(key)
        for k in touched:
            now = table[k] if k in waiting else None
            if k not in evening and now is not None:
                rows.append((day, k, "added", {c: v for c, v in now.items() if v is not None}))
            elif k in evening and now is None:
                rows.append((day, k, "removed", {}))
            elif k in evening:
                changed = {c: v for c, v in now.items() if v != evening[k].get(c)}
                if changed:
                    rows.append((day, k, "changed", changed))
    return rows


def test_pending_changes(spark, case):
    folder, apps, patches = case
    got = jobs.pending_changes(spark, folder).collect()
    want = expected_changes(apps, patches, ref.requests(folder))
    assert {w[2] for w in want} == {"added", "removed", "changed"}
    assert rows_of(got) == rows_of(want)

    queue = {a["submission_id"]: payload(a) for a in apps if a["status"] in (None, "")}
    for r in sorted(got, key=lambda r: r.day):
        if r.change == "removed":
            del queue[r.submission_id]
        else:
            queue.setdefault(r.submission_id, {}).update(r["values"])
    final = {r.submission_id: payload(r.asDict()) for r in jobs.pending_queue(spark, folder).collect()}
    assert {k: {c: v for c, v in values.items() if v is not None} for k, values in queue.items()} == final


def test_queue_changes_of_single_days(spark, tmp_path):
    day = dt.timedelta(days=1)
    writes = [
        ("brief", T0, "x"),  # opened and accepted on one day
        ("back", T0, "x"), ("back", T0 + day, "y"), ("back", T0 + day + MINUTE, "x"),  # changed back
        ("empty", T0, "1980-02-30"),  # opened without a value that can be stored
        ("old", T0 + day, "z"), ("old", T0 + 2 * day, "w"),
    ]
    patches = [(i, ts, key, "x", {"owner_birth" if key == "empty" else "website": v}) for i, (key, ts, v) in enumerate(writes)]
    requests = [(50, T0 + MINUTE, 200, None, ["brief"]), (51, T0 + 2 * day, 200, None, ["old", "unknown"])]
    apps = spark.createDataFrame([application("old", website="v"), application("done", status="accepted")], APPLICATION_DDL)
    changes = pending_changes(apps, spark.createDataFrame(patches, PATCH_DDL), spark.createDataFrame(requests, REQUEST_DDL))
    path = str(tmp_path / "changes")
    first = T0.date()
    want = [
        (first, "back", "added", {"website": "x"}), (first, "empty", "added", {}),
        (first + day, "old", "changed", {"website": "z"}), (first + 2 * day, "old", "removed", {}),
    ]
    assert rows_of(write_by_day(changes, path).collect()) == rows_of(want)
    assert len(spark.read.parquet(os.path.join(path, f"day={first}")).collect()) == 2
    nothing = write_by_day(changes.where("false"), str(tmp_path / "nothing"))
    assert nothing.collect() == [] and nothing.columns == ["day", "submission_id", "change", "values"]


# Addresses -------------------------------------------------------------------

FORM_COLUMNS = {
    "business_inform": ["bussiness_address", "business_city", "business_state", "business_zip"],
    "owner_inform": ["owner_address", "owner_city", "owner_state", "owner_zip"],
}
KINDS = {"city": ("locality", "long_name"), "state": ("administrative_area_level_1", "short_name"), "zip": ("postal_code", "long_name")}


def expected_origins(patches, lookups):
    last = {(p["submission_id"], c): (v, p["ts"]) for p in patches for c, v in p["patch"].items()}
    made = defaultdict(list)
    for x in lookups:
        if x["address_components"] is not None:
            made[x["submission_id"], x["form_name"]].append(x)
    rows = []
    for (key, column), (street, sent) in last.items():
        for form, columns in FORM_COLUMNS.items():
            if column != columns[0] or street == "":
                continue
            before = [x for x in made[key, form] if x["ts"] <= sent]
            if not before:
                rows.append((key, form, "typed", None, None))
                continue
            x = max(before, key=lambda x: (x["ts"], x["lookup_id"]))
            found = {"address": x["formatted_address"]}
            for part, (kind, name) in KINDS.items():
                found[part] = next((c[name] for c in reversed(x["address_components"]) if kind in (c["types"] or ())), "")
            differs = [part for part, c in zip(found, columns, strict=True) if plain(found[part]) != plain(last.get((key, c), ("",))[0])]
            rows.append((key, form, "edited" if differs else "picked", x["lookup_id"], differs))
    return rows


def test_verify_addresses(spark, case):
    folder, _, patches = case
    want = expected_origins(patches, ref.load(folder, "place_lookups"))
    assert {w[2] for w in want} >= {"typed", "edited"}
    assert rows_of(jobs.verify_addresses(spark, folder).collect()) == rows_of(want)


def test_lookups_count_only_before_the_address_was_sent(spark):
    def lookup(i, key, ts, street, city="Elmton"):
        parts = [(["locality", "political"], city, city), (["postal_code"], "01234", "01234"), (None, "x", "x")]
        return i, ts, key, "owner_inform", street, parts

    lookups = [
        lookup(1, "a", T0, "1 Elm St"), lookup(2, "a", T0 + 2 * MINUTE, "2 Oak St"),
        lookup(3, "b", T0, "old"), lookup(4, "b", T0, "5 Elm St"), (5, T0, "b", "owner_inform", "9 Elm St", None),
        lookup(6, "c", T0 + 2 * MINUTE, "1 Elm St"), lookup(7, None, T0, "1 Elm St"),
    ]
    sent = {"owner_address": " 1 ELM\n st", "owner_city": "elmton", "owner_zip": "01234"}
    patches = [(i, T0 + MINUTE, key, "owner_inform", sent) for i, key in enumerate("abcd")]
    patches += [(9, T0 + MINUTE, "e", "owner_inform", {"owner_address": "", "owner_city": "Elmton"})]
    got = verify_addresses(spark.createDataFrame(patches, PATCH_DDL), spark.createDataFrame(lookups, PLACE_LOOKUPS_DDL))
    want = [("a", "picked", 1, []), ("b", "edited", 4, ["address"]), ("c", "typed", None, None), ("d", "typed", None, None)]
    assert rows_of(got.drop("form_name").collect()) == rows_of(want)


# Demand ----------------------------------------------------------------------

def expected_demand(apps):
    codes = {name.upper(): code for name, code in STATE_CODES.items()}
    cells = defaultdict(list)
    for a in apps:
        state = (a["business_state"] or "").strip().upper()
        cell = a["created_at"].date().replace(day=1), (a["basic_industry_parent"] or "").strip().lower(), codes.get(state, state)
        amount = re.sub(r"[$,\s]", "", a["basic_last_3_months_avg_deposit_volume"] or "")
        amount = float(amount) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", amount) else None
        for kept in product((True, False), repeat=3):
            cells[tuple(x if k else None for x, k in zip(cell, kept, strict=True))].append((a["status"] == "accepted", amount))
    for cell, members in cells.items():
        amounts = [x for _, x in members if x is not None]
        yield *cell, len(members), sum(x for x, _ in members), median(amounts) if amounts else None


def test_funding_demand(spark, case):
    folder, _, _ = case
    table = [r.asDict() for r in jobs._accepted(spark, folder).collect()]
    assert rows_of(jobs.funding_demand(spark, folder).collect()) == rows_of(expected_demand(table))


def test_demand_of_odd_amounts_and_states(spark):
    amounts = ["$ 1,000.50", "2000", "-5", "about 7", None, "", "3000.", "4000"]
    states = ["new york", " NY", "ny ", "New  York", None, "", "Ontario", "Texas"]
    rows = [
        application(f"k{i}", created_at=dt.datetime(2025, 1, 31), status=["accepted", "Accepted", None][i % 3],
                    basic_last_3_months_avg_deposit_volume=amount, business_state=state)
        for i, (amount, state) in enumerate(zip(amounts, states, strict=True))
    ]
    apps = spark.createDataFrame(rows, APPLICATION_DDL)
    got = {r.state: r[3:] for r in funding_demand(apps).where("month IS NULL AND industry IS NULL").collect()}
    assert got == {
        None: (8, 3, 2000.0), "NY": (3, 1, 1500.25), "NEW  YORK": (1, 1, None), "": (2, 0, None),
        "ONTARIO": (1, 1, None), "TX": (1, 0, 4000.0),
    }
    assert funding_demand(empty_applications(spark)).collect() == []


# Leads -----------------------------------------------------------------------

def expected_scores(apps, as_of):
    """Newton's method on the whole table, one column per answer."""

    def answers(a):
        return {(c, (a[c] or "").strip().lower()) for c in ANSWERS}

    old = [a for a in apps if a["created_at"] <= as_of - dt.timedelta(days=7)]
    columns = {x: i for i, x in enumerate(sorted(set().union(*map(answers, old))))}

    def matrix(rows):
        x = np.zeros((len(rows), len(columns) + 1))
        x[:, -1] = 1
        for i, a in enumerate(rows):
            x[i, [columns[y] for y in answers(a) if y in columns]] = 1
        return x

    x, y = matrix(old), np.array([bool(a["voided_check"]) for a in old], float)
    penalty = np.full(x.shape[1], 0.01)
    penalty[-1] = 0
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - y) / len(y) + penalty * w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), gradient)
    leads = [a for a in apps if a["status"] in (None, "") and not a["voided_check"]]
    return dict(zip((a["submission_id"] for a in leads), 1 / (1 + np.exp(-matrix(leads) @ w)), strict=True))


def test_score_leads(spark, case):
    folder, _, _ = case
    table = [r.asDict() for r in jobs._accepted(spark, folder).collect()]
    want = expected_scores(table, max(ref.utc_wall(p["ts"]) for p in ref.load(folder, "form_posts")))
    got = {r.submission_id: r.score for r in jobs.score_leads(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-5


@pytest.mark.parametrize("files, score", [(["f"], 1.0), (["", None], 0.0), ([], None)])
def test_leads_when_all_ended_alike(spark, files, score):
    day = dt.datetime(2025, 3, 1)
    rows = [application(f"old{i}", created_at=day, status="accepted", voided_check=f) for i, f in enumerate(files)]
    rows += [application("young", created_at=day + dt.timedelta(days=7))]
    got = score_leads(spark.createDataFrame(rows, APPLICATION_DDL), F.lit(day + dt.timedelta(days=8)).cast("timestamp_ntz"))
    assert [tuple(r) for r in got.collect()] == [("young", score)]


# Applicants ------------------------------------------------------------------

def expected_applicants(apps, patches):
    """Merges sets of identities one write at a time, then goes through each browser's writes."""
    writes = defaultdict(list)
    for a in apps:
        writes[a["submission_id"]].append((None, None, None, payload(a)))
    for p in patches:
        writes[p["submission_id"]].append((p["ts"], p["seq"], p["browser_id"], p["patch"]))
    rows = []
    for key, mine in writes.items():
        groups, named = [], []
        for *_, v in mine:
            phone = re.sub("[^0-9]", "", v.get("basic_phone_number") or "")
            name = plain(v.get("basic_first_name")), plain(v.get("basic_last_name"))
            ids = {("email", plain(v.get("basic_email"))), ("business", plain(v.get("basic_business_name")))}
            ids = {i for i in ids if i[1]} | ({("phone", phone)} if len(phone) == 10 else set()) | ({name} if all(name) else set())
            named.append(ids)
            if ids:
                joined = ids.union(*(g for g in groups if g & ids))
                groups = [g for g in groups if not g & ids] + [joined]
        person = [next((min(map(repr, g)) for g in groups if ids & g), None) for ids in named]
        who = list(person)
        for i, (_, _, browser, _) in enumerate(mine):
            if who[i] is None and browser is None:
                who[i] = f"write {i}"
            elif who[i] is None:
                near = [*range(i - 1, -1, -1), *range(i + 1, len(mine))]
                who[i] = next((person[j] for j in near if mine[j][2] == browser and person[j]), f"browser {browser}")
        people = {}
        for w, (ts, _, _, v) in zip(who, mine, strict=True):
            people.setdefault(w, (ts, {}))[1].update(v)
        if len(people) > 1:
            rows += [(key, no, ts, values) for no, (ts, values) in enumerate(people.values(), 1)]
    return rows


def test_recover_overwritten_applicants(spark, case):
    folder, apps, patches = case
    browsers = {p["seq"]: p["browser_id"] for p in ref.load(folder, "form_posts")}
    want = expected_applicants(apps, [p | {"browser_id": browsers[p["seq"]]} for p in patches])
    assert want
    assert rows_of(jobs.recover_overwritten_applicants(spark, folder).collect()) == rows_of(want)
