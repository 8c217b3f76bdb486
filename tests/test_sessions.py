"""Fixed-length browser sessions against a sequential replay, batch and stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from formfold import jobs
from formfold.operators.sessions import sessionize
from tests import reference_model as ref
from tests.conftest import rows_of, table_dir

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def replay(events, hours=24):
    """(id -> (session_no, start)) by walking each browser's events in order."""
    out, by_key = {}, {}
    for key, ts, ident in events:
        by_key.setdefault(key, []).append((ts, ident))
    for key, evs in by_key.items():
        if key is None:
            for ts, ident in evs:
                out[ident] = (1, ts)
            continue
        start, n = None, 0
        for ts, ident in sorted(evs):
            if start is None or ts >= start + dt.timedelta(hours=hours):
                start, n = ts, n + 1
            out[ident] = (n, start)
    return out


def test_example_and_hot_browser(spark):
    hours = [0, 23, 24, 47, 49]
    rows = [("b1", T0 + dt.timedelta(hours=h), i) for i, h in enumerate(hours)]
    # A browser holding most rows, with ties in time, plus browserless rows.
    rows += [("hot", T0 + dt.timedelta(minutes=37 * i), 100 + i) for i in range(400)]
    rows += [("hot", T0 + dt.timedelta(minutes=37 * 5), 1000)]
    rows += [(None, T0, 2000), (None, T0, 2001)]
    df = spark.createDataFrame(rows, "browser_id string, ts timestamp, seq bigint")
    got = sessionize(df, "browser_id", "ts", "seq").select("seq", "session_no", "session_start").collect()
    want = replay(rows)
    assert {r.seq: r.session_no for r in got if r.seq < 5} == {0: 1, 1: 1, 2: 2, 3: 2, 4: 3}
    assert rows_of(got) == rows_of((i, n, s) for i, (n, s) in want.items())


def _no_key_posts(folder):
    posts = ref.distinct_posts(ref.load(folder, "form_posts"))
    return [(p["browser_id"], p["ts"], p["seq"]) for p in posts
            if p["form_name"] in ref.FORMS and not ref.counts(p["posted_id"])]


def test_sessionize_submissions_matches_replay(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    want = replay(_no_key_posts(folder))
    got = jobs.sessionize_submissions(spark, folder).collect()
    assert rows_of((r.seq, r.session_no, r.session_start) for r in got) == rows_of(
        (i, n, s) for i, (n, s) in want.items())
    keys = {}
    for r in got:
        keys.setdefault(r.session_key, set()).add((r.browser_id, r.session_no, r.session_start))
    assert all(len(v) == 1 for v in keys.values())


def test_session_step_views_matches_replay(spark, data_root):
    folder = table_dir(data_root, "odd")
    views = ref.load(folder, "page_views")
    sessions = replay([(v["browser_id"], v["ts"], v["view_id"]) for v in views])
    steps = {r.view_id: r.step for r in jobs.resolve_steps(spark, folder).collect()}
    summary = {}
    for v in sorted(views, key=lambda v: (v["ts"], v["view_id"])):
        n, start = sessions[v["view_id"]]
        key = (v["browser_id"], n, start, v["view_id"] if v["browser_id"] is None else None)
        entry = summary.setdefault(key, [0, []])
        entry[0] += 1
        if steps[v["view_id"]] not in entry[1]:
            entry[1].append(steps[v["view_id"]])
    got = jobs.session_step_views(spark, folder).collect()
    assert rows_of(got) == rows_of((k[0], k[1], k[2], e[0], e[1]) for k, e in summary.items())


def test_stream_sessions_equal_batch(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    batch = jobs.sessionize_submissions(spark, folder).collect()
    stream = jobs.sessionize_submissions_stream(spark, folder).collect()
    assert rows_of(stream) == rows_of(batch)


def test_stream_sessions_in_micro_batches_with_late_rows(spark, data_root):
    from formfold.streaming.sessions import resolved_sessions, sessionize_stream

    folder = table_dir(data_root, "sf0.01")
    table = pq.read_table(os.path.join(folder, "form_posts.parquet")).sort_by("seq")
    work = tempfile.mkdtemp(prefix="sessions-stream-")
    src = os.path.join(work, "posts")
    os.makedirs(src)
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"part-{i}.parquet"))
        os.utime(os.path.join(src, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    sessionize_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = resolved_sessions(spark, out).collect()
    batch = jobs.sessionize_submissions(spark, folder).collect()
    assert rows_of(got) == rows_of(batch)


def test_stream_assigns_posts_that_arrive_a_week_late(spark):
    from formfold.streaming.sessions import ASSIGNED_DDL, reassign

    events = [("b1", T0 + dt.timedelta(hours=h), i) for i, h in enumerate([0, 30, 200, 210, 230, 20, 190, 0])]
    events += [("b2", T0, 50), (None, T0, 60)]
    arrival = [[0, 1, 8], [2, 3, 9], [4, 0], [5], [6, 7]]
    assigned = {}
    for batch in arrival:
        new = spark.createDataFrame([events[i] for i in batch], "browser_id string, ts timestamp, seq bigint")
        before = spark.createDataFrame([tuple(r) for r in assigned.values()], ASSIGNED_DDL)
        assigned |= {r.seq: r for r in reassign(new, before).collect()}
    want = replay(events)
    assert {s: r.session_no for s, r in assigned.items()} == {s: n for s, (n, _) in want.items()}
