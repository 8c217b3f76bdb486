"""The file archive against a plain walk over all stored files, in one run and in several."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formfold import jobs
from formfold.plans.archive import archived_contents, archived_files, document_contents
from formfold.plans.intake import run_intake_batch
from formfold.sources.tables import Tables
from tests import reference_model as ref
from tests.conftest import rows_of, table_dir


def expected_contents(folder):
    groups = defaultdict(list)
    for d in ref.stored_documents(folder):
        groups[hashlib.sha256(d["content"]).hexdigest()].append(d)
    return [
        (h, len(ds[0]["content"]), len(ds), len({d["submission_id"] for d in ds}), sorted({d["url"] for d in ds}), min(d["seq"] for d in ds))
        for h, ds in groups.items()
    ]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_each_content_once(spark, data_root, name):
    folder = table_dir(data_root, name)
    assert rows_of(jobs.archive_documents(spark, folder).collect()) == rows_of(expected_contents(folder))


def test_three_intake_runs_keep_the_bytes_of_every_url(spark, data_root, tmp_path):
    folder = table_dir(data_root, "sf0.001")
    t = Tables(spark, folder)
    table, borders = t.applications, [0, 90, 210, 1 << 40]
    # The last run is done over, and takes in some posts a second time.
    for batch_id, low, high in [(0, *borders[:2]), (1, *borders[1:3]), (2, *borders[2:]), (2, 150, borders[3])]:
        part = t.form_posts.where((F.col("seq") > low) & (F.col("seq") <= high))
        after = run_intake_batch(table, part, t.temp_files, t.form_fields, str(tmp_path), batch_id=batch_id)
        table = after if batch_id < 2 else table
    archive = str(tmp_path / "archive")
    assert rows_of(document_contents(archived_files(spark, archive)).collect()) == rows_of(expected_contents(folder))
    contents = archived_contents(spark, archive).collect()
    assert len({r.content_hash for r in contents}) == len(contents)
    bytes_of = {r.content_hash: bytes(r.content) for r in contents}
    stored = {(r.kind, r.seq, r.field, r.idx): (r.url, bytes_of[r.content_hash]) for r in archived_files(spark, archive).collect()}
    assert stored == {(d["kind"], d["seq"], d["field"], d["idx"]): (d["url"], d["content"]) for d in ref.stored_documents(folder)}
