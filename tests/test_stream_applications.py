"""The streaming table equals the batch rules, across micro-batches,
redelivered rows and a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from formfold.sources.tables import Tables, table_path
from formfold.streaming.applications import stream_applications
from tests import reference_model as ref
from tests.conftest import rows_of, table_dir


def _split(src: str, dest: str, parts: int, first: int, last: int) -> None:
    """Write files ``first..last`` of a ``parts``-way split of ``src`` by seq."""
    table = pq.read_table(src).sort_by("seq")
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(dest, exist_ok=True)
    for i in range(first, last + 1):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_stream_equals_batch_after_restart(spark, data_root):
    folder = table_dir(data_root, "odd")
    t = Tables(spark, folder)
    work = tempfile.mkdtemp(prefix="stream-apps-")
    posts, bodies = os.path.join(work, "posts"), os.path.join(work, "bodies")
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    _split(table_path(folder, "form_posts"), posts, 4, 0, 1)
    _split(table_path(folder, "accept_bodies"), bodies, 2, 0, 0)

    def run():
        query, stream = stream_applications(spark, t.applications, posts, bodies, t.temp_files, t.form_fields,
                                            state, ckpt, max_files_per_trigger=1)
        query.awaitTermination()
        return stream

    run()
    # Stop, then more files arrive, including a redelivered copy of a whole file.
    _split(table_path(folder, "form_posts"), posts, 4, 2, 3)
    _split(table_path(folder, "accept_bodies"), bodies, 2, 1, 1)
    pq.write_table(pq.read_table(os.path.join(posts, "part-001.parquet")), os.path.join(posts, "part-900.parquet"))
    got = run().current()

    _, _, patches = ref.intake(folder)
    quarantine = spark.read.parquet(os.path.join(state, "quarantine")).where("kind = 'post'").collect()
    forms = {r["field"]: r["form_name"] for r in ref.load(folder, "form_fields")}.values()
    writing = {p["seq"] for p in patches}
    idle = {p["seq"]: "empty_patch" if p["form_name"] in forms else "unknown_form"
            for p in ref.load(folder, "form_posts") if p["seq"] not in writing}
    assert {"empty_patch", "unknown_form"} == set(idle.values())
    assert rows_of((r.seq, r.reason) for r in quarantine if r.reason != "redelivered") == rows_of(idle.items())
    replayed = set(pq.read_table(os.path.join(posts, "part-900.parquet"))["seq"].to_pylist())
    assert replayed <= {r.seq for r in quarantine if r.reason == "redelivered"}

    apps, existing, first = ref.upsert(folder, patches)
    ref.accept(apps, existing, first, ref.requests(folder))
    cols = got.columns
    want = [tuple(r.get(c) for c in cols) for r in apps.values()]
    assert rows_of(got.collect()) == rows_of(want)
