"""State that streams keep between batches: ranges of numbers, buckets by key, and writes that still matter."""

from __future__ import annotations

import os
import random

from formfold.operators.intervals import BLOCK, RANGES_DDL, not_in_ranges, with_numbers
from formfold.operators.merge import merge_applications, writes_that_matter
from formfold.operators.patches import explode_patches
from formfold.sources.applications import empty_applications
from formfold.sources.buckets import BucketedTable
from tests.test_merge_history import PATCH_DDL, made_up_patches, replay


def test_numbers_without_gaps_are_one_range(spark):
    rng = random.Random(1)
    numbers = [*range(1, 400), *range(BLOCK - 3, BLOCK + 4), 900]
    missing = set(rng.sample(range(1, 400), 5))
    kept = [n for n in numbers if n not in missing]
    rng.shuffle(kept)
    ranges = spark.createDataFrame([], RANGES_DDL)
    for part in (kept[:100], kept[100:], kept[50:150]):
        ranges = with_numbers(ranges, spark.createDataFrame([("post", n) for n in part], "kind string, seq bigint"))
    held = [n for r in ranges.collect() for n in range(r["first"], r["last"] + 1)]
    assert sorted(held) == sorted(kept)
    assert ranges.count() <= len(missing) + 4
    asked = spark.createDataFrame([("post", n) for n in numbers] + [("accept", 1)], "kind string, seq bigint")
    assert {(r.kind, r.seq) for r in not_in_ranges(asked, ranges).collect()} == {("post", n) for n in missing} | {("accept", 1)}


def test_a_batch_touches_only_its_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "key", "key string, n bigint", buckets=8)
    want: dict[str, int] = {}
    sizes = []
    for batch in range(6):
        new = {f"k{i}": batch for i in (range(300) if batch == 0 else [batch])}
        rows = spark.createDataFrame(list(new.items()), "key string, n bigint")
        touched = table.touched_by(rows)
        old = table.read(batch, touched)
        sizes.append(old.count())
        for _ in range(1 + (batch == 3)):  # one batch is done over
            table.write(old.join(rows, "key", "left_anti").unionByName(rows), touched, batch)
        want |= new
        assert len(os.listdir(tmp_path / "rows" / f"batch={batch:012d}")) >= len(touched)
    assert dict(table.read(99).collect()) == want
    assert max(sizes) < 100
    assert dict(table.read(1).collect()) == dict.fromkeys(want, 0)


def test_forgotten_writes_change_nothing(spark):
    """Writes come in parts and in any order; each time only those that matter are kept."""
    for seed in range(3):
        patches = made_up_patches(seed, 90)
        order = patches[:]
        random.Random(seed).shuffle(order)
        kept, n = None, 0
        for i in range(0, len(order), 30):
            new = explode_patches(spark.createDataFrame(order[i : i + 30], PATCH_DDL))
            rows = writes_that_matter(new if kept is None else new.unionByName(kept)).collect()
            kept, n = spark.createDataFrame(rows, new.schema), len(rows)
        assert n < sum(len(p[4]) for p in patches)
        from_kept = kept.selectExpr("seq", "ts", "submission_id", "'x' AS form_name", "map(column, value) AS patch")
        columns = ["submission_id", "updated_at", "basic_first_name", "approximate_existing_balance", "owner_birth"]
        got, want = (merge_applications(empty_applications(spark), p).select(*columns).collect() for p in (from_kept, spark.createDataFrame(patches, PATCH_DDL)))
        assert sorted(got) == sorted(want)
        assert {r.submission_id: r.updated_at for r in want} == {k: v[1] for k, v in replay(patches).items()}
