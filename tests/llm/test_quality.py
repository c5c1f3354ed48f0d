"""The quality discriminant: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np

from feedflow.llm import queries
from feedflow.llm.quality import score_quality


def test_held_out_labels_are_told_apart(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    rows = queries.document_quality(spark, data_dir).join(labels, "doc_id").where("held_out").collect()
    good = [r.score for r in rows if r.quality == 1]
    bad = [r.score for r in rows if r.quality == 0]
    pairs = np.subtract.outer(good, bad)
    assert ((pairs > 0) + (pairs == 0) / 2).mean() > 0.97
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.97


def test_odd_rows_get_a_score(spark):
    rng = random.Random(5)
    some = lambda sign: " ".join(rng.choice(["sun", "moon", "stars"]) + sign for _ in range(rng.randrange(5, 90)))
    docs = [(i, some("#!" if i % 2 else ""), 0.1, "x") for i in range(80)]
    docs += [(100, None, None, None), (101, "", 1.0, "y"), (102, docs[3][1], 1.0, "y"), (103, "z " * 300_000, 1.0, "y")]
    docs += [docs[0]]
    table = spark.createDataFrame(docs, "doc_id long, text string, score double, statistics string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(61, None), (3, 0)], "doc_id long, good int")
    rows = score_quality(table, labels, ("doc_id",)).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in rows if r.doc_id < 80)
    assert {r.score for r in score_quality(table, labels.limit(0)).collect()} == {0.5}
    assert score_quality(table.limit(0), labels).count() == 0
