"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from feedflow.llm.queries import compressed_vectors
from feedflow.llm.vector_codes import Blocks, compress_vectors, hilbert_order

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing everything with everything."""
    good = [(i, v) for i, v in rows if v and None not in v and all(map(math.isfinite, v))]
    good.sort(key=lambda row: row[0])
    whole = np.array([[math.floor(256 * x) for x in v] for _, v in good]).reshape(len(good), parts, -1)
    books = [whole[:entries, part].copy() for part in range(parts)]
    for turn in range(rounds + 1):
        far = [((whole[:, part, None] - books[part]) ** 2).sum(axis=2) for part in range(parts)]
        nearest = [f.argmin(axis=1) for f in far]
        if turn < rounds:
            for part in range(parts):
                for entry in set(nearest[part].tolist()):
                    own = whole[nearest[part] == entry, part]
                    books[part][entry] = own.sum(axis=0) // len(own)
    codes = {i: (bytes(int(n[row]) for n in nearest), int(sum(f[row].min() for f in far))) for row, (i, _) in enumerate(good)}
    return codes, np.stack(books)


def test_codes_of_the_tables(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    codes, books = plain([row[:2] for row in rows])
    by_label = {}
    for i, _, label in rows:
        by_label[label] = by_label.get(label, 0) + codes[i][1]
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    want = {(i, codes[i][0].hex(), codes[i][1], by_label[label], digest) for i, _, label in rows}
    assert {tuple(row) for row in compressed_vectors(spark, data_dir).collect()} == want


def test_odd_vectors_ties_copies_and_clashing_names(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-40, 40, 8) / 100).tolist()) for i in range(700)]
    rows += [(i, rows[5][1]) for i in range(700, 1400)]
    odd = [None, [], [1.0] * 3, [None] * 8, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7, [1e9] * 8]
    rows32 = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    frame = spark.createDataFrame([(i, v, None, "x") for i, v in rows] + [(9000 + i, v, 1, "x") for i, v in enumerate(odd)], SCHEMA)
    found = compress_vectors(frame.repartition(5), "vec_id", "embedding", parts=4, entries=20)
    codes, books = plain(rows32, 4, 20)
    assert (found.codebooks == books).all()
    assert found.rows.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.rows.collect()} == codes


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, -0.5], 1, ""), (1, [0.5, -0.5], 1, ""), (None, [0.1, 0.2], 1, "")], SCHEMA)
    found = compress_vectors(few, "vec_id", "embedding", parts=2)
    assert found.codebooks.shape == (2, 3, 1)
    assert sorted((r.vec_id or 0, r.error) for r in found.rows.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert compress_vectors(few.limit(0), "vec_id", "embedding").rows.count() == 0


def test_blocks_leave_out_most_entries():
    points = np.random.default_rng(3).integers(-100, 100, (1 << 14, 3))
    steps = np.abs(np.diff(points[hilbert_order(points)], axis=0)).sum(axis=1)
    assert steps.mean() < 20
    assert Blocks.of(points).shortlists(points[:64]).mean() < 0.3
