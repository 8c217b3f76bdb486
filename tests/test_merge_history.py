"""Audit times of the merge against a write-by-write replay.

``updated_at`` moves only when a write changes a stored value, so runs such
as a, b, a (two changes) and decimal text that stores equal ('12.3' then
'12.30', no change) are the cases that matter. One key gets most of the
writes, as a shared browser would produce.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from formfold.operators import merge
from formfold.operators.merge import merge_applications
from formfold.sources.applications import empty_applications

PATCH_DDL = "seq bigint, ts timestamp, submission_id string, form_name string, patch map<string,string>"
COLUMNS = ("basic_first_name", "approximate_existing_balance", "owner_birth")
VALUES = {
    "basic_first_name": ["Ann", "ann", "", "Bo"],
    "approximate_existing_balance": ["12.3", "12.30", "12.305", "", "x1", "7"],
    "owner_birth": ["1980-02-29", "1981-02-29", "", "1980-2-1", "1990-01-01"],
}
T0 = dt.datetime(2025, 3, 3, 8, 0, 0)


def stored(column: str, text: str | None):
    """The value a column keeps for posted text, as the table types it."""
    if text is None:
        return None
    if column == "approximate_existing_balance":
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return None
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return value if abs(value) < Decimal("1e10") else None
    if column == "owner_birth":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return text


def replay(patches):
    """Per key: (created_at, updated_at) from applying writes one by one."""
    state, times = {}, {}
    for seq, ts, key, _, patch in sorted(patches, key=lambda p: (p[1], p[0])):
        row = state.setdefault(key, {})
        created, updated = times.get(key, (ts, ts))
        changed = False
        for column, text in patch.items():
            new = stored(column, text)
            if row.get(column) != new:
                changed = True
            row[column] = new
        times[key] = (created, ts if changed else updated)
    return times


def made_up_patches(seed: int, n: int):
    """Invented writes: key 'hot' gets most of them; times repeat on purpose."""
    rng = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        key = "hot" if rng.random() < 0.7 else f"k{rng.randint(1, 4)}"
        ts = T0 + dt.timedelta(minutes=rng.randint(0, 40))
        patch = {c: rng.choice(VALUES[c]) for c in COLUMNS if rng.random() < 0.6}
        if patch:
            rows.append((seq, ts, key, "owner_inform", patch))
    return rows


def _check(spark, patches):
    df = spark.createDataFrame(patches, PATCH_DDL)
    merged = merge_applications(empty_applications(spark), df)
    got = {
        r["submission_id"]: (r["created_at"], r["updated_at"])
        for r in merged.select("submission_id", "created_at", "updated_at").collect()
    }
    assert got == replay(patches)


def test_runs_and_equal_decimals(spark):
    patches = [
        (1, T0, "a", "owner_inform", {"basic_first_name": "x"}),
        (2, T0 + dt.timedelta(minutes=1), "a", "owner_inform", {"basic_first_name": "y"}),
        (3, T0 + dt.timedelta(minutes=2), "a", "owner_inform", {"basic_first_name": "x"}),
        (4, T0 + dt.timedelta(minutes=3), "a", "owner_inform", {"basic_first_name": "x"}),
        (5, T0, "b", "business_form", {"approximate_existing_balance": "12.3"}),
        (6, T0 + dt.timedelta(minutes=5), "b", "business_form", {"approximate_existing_balance": "12.30"}),
        (7, T0, "c", "owner_inform", {"owner_birth": ""}),
        (8, T0 + dt.timedelta(minutes=9), "c", "owner_inform", {"owner_birth": "1981-02-29"}),
    ]
    _check(spark, patches)


def test_random_histories_with_a_hot_key(spark):
    for seed in range(3):
        _check(spark, made_up_patches(seed, 120))


def test_keys_with_many_patches_are_merged_alike(spark, monkeypatch):
    """'hot' is over the limit, the other keys are not; some patches came twice."""
    monkeypatch.setattr(merge, "MANY_PATCHES", 50)
    patches = made_up_patches(4, 120)
    _check(spark, patches + patches[::3])


def test_many_tasks_merge_alike(spark, monkeypatch):
    monkeypatch.setattr(merge, "PATCHES_PER_TASK", 5)
    _check(spark, made_up_patches(5, 120))


def test_last_writes_of_keys_with_many_patches(spark, monkeypatch):
    """'hot' is over the limit, the other keys are not; earlier writes are taken in."""
    monkeypatch.setattr(merge, "MANY_PATCHES", 50)
    patches = made_up_patches(6, 160)
    earlier, later = (spark.createDataFrame(part, PATCH_DDL) for part in (patches[:80], patches[80:]))
    got = merge.last_writes(later, merge.last_writes(earlier)).select("submission_id", "column", "seq", "value").collect()
    expected = {}
    for seq, _, key, _, patch in sorted(patches, key=lambda p: (p[1], p[0])):
        expected |= {(key, column): (seq, value) for column, value in patch.items()}
    assert len(got) == len(expected)
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == expected


def test_last_value_wins_per_column(spark):
    patches = made_up_patches(7, 80)
    df = spark.createDataFrame(patches, PATCH_DDL)
    merged = merge_applications(empty_applications(spark), df)
    last = {}
    for seq, ts, key, _, patch in sorted(patches, key=lambda p: (p[1], p[0])):
        for column, text in patch.items():
            last[(key, column)] = stored(column, text)
    got = merged.select("submission_id", *COLUMNS).collect()
    for r in got:
        for column in COLUMNS:
            if (r["submission_id"], column) in last:
                assert r[column] == last[(r["submission_id"], column)], (r["submission_id"], column)
    assert merged.where(F.col("id").isNull()).count() == 0
