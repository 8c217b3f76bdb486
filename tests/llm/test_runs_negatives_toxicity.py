"""Periodic runs, hard negatives and toxicity against brute force and held-out labels. All rows are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formfold.llm import hard_negatives, jobs, periodic_runs, toxicity
from formfold.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, runs string, score string"


def plain_runs(words, min_words, min_repeats):
    n, found = len(words), set()
    for q in range(1, n // min_repeats + 1):
        for start in range(n - q):
            if start and words[start - 1] == words[start - 1 + q]:
                continue  # does not begin here
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            shorter = any(all(words[k] == words[k - d] for k in range(start + d, end)) for d in range(1, q))
            if end - start >= max(min_words, min_repeats * q) and not shorter:
                found.add((start, end - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        words = []
        while len(words) < 40:
            words += [rng.choice("ab" if rng.random() < 0.5 else "abcd") for _ in range(rng.randint(1, 8))] * rng.randint(1, 6)
        for repeats in (3, 4):
            assert periodic_runs.find_runs(words, 6, repeats) == plain_runs(words, 6, repeats)
    assert periodic_runs.find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    with pytest.raises(ValueError):
        periodic_runs.find_runs(["a"], 6, 2)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "a", "x " + "buy now " * 5 + "end", "no no no no no", "no " * 6, "é漢 " * 9]
    table = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], DOCUMENTS)
    rows = table.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*")
    rows = rows.withColumn("best", periodic_runs.strongest_run(F.col("runs"))).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.runs] for r in rows] == [[], [], [], [], [(1, 10, 2)], [], [(0, 6, 1)], [(0, 9, 1)]]
    assert [r.collapsed for r in rows] == ["", "", "", "a", "x buy now end", "no no no no no", "no", "é漢"]
    assert [r.best and tuple(r.best) for r in rows][3:5] == [None, (1, 10, 2)]
    assert table.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0


def test_the_first_of_equally_strong_runs(spark):
    runs = [[(0, 8, 2), (9, 12, 3), (30, 9, 2), (50, 9, 2)], [(0, 12, 3), (0, 4, 1)]]
    table = spark.createDataFrame([(r,) for r in runs], f"runs {periodic_runs.RUNS}")
    assert [tuple(r[0]) for r in table.select(periodic_runs.strongest_run(F.col("runs"))).collect()] == [(30, 9, 2), (0, 12, 3)]


def expected_negatives(rows, anchors, positives, negatives):
    out = []
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-int(np.dot(vector, v)), i, kind) for i, (kind, v) in rows.items() if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:negatives]
            out += [(a, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize(("shard_rows", "anchor_rows"), [(10_000, 1000), (150, 12)])
def test_hard_negatives_match_brute_force(spark, shard_rows, anchor_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5)) * 20
    rows = {i: (int(rng.integers(3)), np.floor(centres[i % 6] + rng.normal(size=5) * 9).tolist()) for i in range(600)}
    rows |= {i: (i % 3, [7.0, 3.0, 0.0, 0.0, 1.0]) for i in range(600, 800)}  # copies
    rows |= {800: (1, [0.0] * 5), 801: (2, [0.0] * 5), 802: (1, [0.0] * 5), 803: (9, [1.0] * 5)}
    odd = [(900, None, [1.0] * 5), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0, 1.0]), (903, 1, [float("nan")] * 5), (None, 1, [1.0] * 5)]
    table = [(i, label, v, "own") for i, (label, v) in rows.items()] + [(*r, "own") for r in odd]
    table += table[:30]  # repeated rows
    table = spark.createDataFrame(table, "vec_id long, label int, vector array<double>, score string")
    asked = table.where("vec_id % 10 = 0 or vec_id > 798")
    got = hard_negatives.mine_hard_negatives(table, asked, 3, 4, shard_rows=shard_rows, anchor_rows=anchor_rows)
    anchors = [i for i in rows if i % 10 == 0 or i > 798]
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows, anchors, 3, 4)
    assert hard_negatives.mine_hard_negatives(table.limit(0), asked.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    held = [r for r in jobs.toxicity_scores(spark, folder).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert all(0 <= r.score <= 1 for r in held)
    toxic = np.array([labels[r.doc_id] for r in held]) == 1
    found = np.array([r.predicted for r in held]) == 1
    assert found[toxic].mean() > 0.6
    assert found[~toxic].mean() < 0.03


def test_toxicity_of_odd_rows(spark):
    rng = random.Random(2)
    common = ["the", "house", "stands", "near", "a", "river", "and", "trees"]

    def text(toxic):
        words = [rng.choice(common) for _ in range(60)]
        for i in range(0, 60, 12) if toxic else ():
            words[i] = "blockhead"  # stands for an insult
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), "own", "own") for i in range(400)] + [(None, "x", "own", "own"), (1000, None, "own", "own"), (1001, "", "own", "own")]
    table = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None), (1000, 0)], "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    scores = {r.doc_id: r.s for r in table.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= jobs.TOXIC_SCORE) == (i % 4 == 0) for i in range(200, 400))
    assert max(scores[1000], scores[1001]) < jobs.TOXIC_SCORE
    even = toxicity.fit(table.limit(0), labels.limit(0))
    assert {r[0] for r in table.select(even.score(F.col("text"))).collect()} == {0.5}
