"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from feedflow.llm.neighbours import _packed_queries, nearest, nearest_neighbours
from feedflow.llm.queries import nearest_vectors


def brute_force(rows, is_query, k=10):
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids, matrix = np.array([i for i, _ in good]), np.array([v for _, v in good])
    out = {}
    for i, v in good:
        if is_query(i):
            far = np.sqrt(((matrix - v) ** 2).sum(axis=1))
            order = [j for j in np.lexsort((ids, far)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(far[j])) for j in order]
    return out


def collected(frame):
    out = {}
    for row in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(out[row.query_id])
    return out


def recall(found, truth):
    assert found.keys() == truth.keys() and all(len(found[q]) == len(truth[q]) for q in truth)
    return np.mean([f[1] <= truth[q][-1][1] + 1e-9 for q in truth for f in found[q]])


def test_recall_on_the_tables(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert recall(collected(nearest_vectors(spark, data_dir)), brute_force(rows, lambda i: i % 100 == 0)) >= 0.9


def test_ties_odd_vectors_and_small_tables(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).round(3).tolist()) for i in range(900)]
    rows += [(i, rows[40][1]) for i in range(900, 1500)]
    bad = [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [1.0] * 5]
    rows += [(2000 + 20 * i, v) for i, v in enumerate(bad)]
    schema = "vec_id long, embedding array<float>"
    exact = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    truth = brute_force(exact, lambda i: i % 20 == 0)
    found = collected(nearest_neighbours(spark.createDataFrame(rows, schema), "vec_id % 20 = 0"))
    assert recall(found, truth) >= 0.9
    assert found[40] == truth[40] and found[900] == truth[900]
    few = spark.createDataFrame(rows[:4] + rows[-3:], schema)
    assert collected(nearest_neighbours(few, "vec_id < 2")) == brute_force(exact[:4], lambda i: i < 2)
    assert nearest_neighbours(few.limit(0), "vec_id < 2").count() == 0


def test_a_query_goes_once_to_each_part_with_all_its_leaves(spark):
    queries = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(50)], "vec_id long, vector array<double>").coalesce(1)
    bounds = np.array([0, 200, 400])
    rows = _packed_queries(queries, bounds, lambda point: [*range(int(point[0]), 200), 399]).collect()
    assert [(r.part, len(r.query_ids) // 8) for r in rows] == [(0, 50), (1, 50)]
    visits = np.frombuffer(rows[0].query_leaves, bool).reshape(50, 200)
    assert (visits == (np.arange(200) >= np.arange(50)[:, None])).all()


def test_only_wanted_vectors_are_compared():
    points, ids = np.arange(6.0)[:, None], np.arange(6)
    wanted = np.array([[True, False, False, True, True, True], [False] * 6])
    query, at, far = nearest(ids[:2], points[:2], ids, points, 2, wanted)
    assert query.tolist() == [0, 0] and at.tolist() == [3, 4] and far.tolist() == [3, 4]
