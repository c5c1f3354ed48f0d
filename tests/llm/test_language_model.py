"""The language model: base scores against a plain count, probabilities that add up, held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedflow.llm import language_model
from feedflow.llm.language_model import score_texts, seat
from feedflow.llm.queries import text_likelihoods
from feedflow.llm.tokens import joined, unpacked

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [word for word in re.split("[ \t-\r]+", (text or "").translate(LOWER)) if word] + [None]


def plain(rows):
    """Per row: number of tokens and of known ones, learned tokens, and the score by counts alone."""
    counts = Counter(token for text, learn in rows if learn for token in tokens(text))
    total, floor = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for text, _ in rows:
        own = tokens(text)
        yield len(own), sum(t in counts for t in own), total, sum(math.log10((counts[t] + 0.1) / floor) for t in own)


def test_documents_and_held_out_scores(spark, data_dir):
    rows = [tuple(row) for row in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    want = dict(zip(held, plain([(text, not held[i]) for i, text in rows])))
    found = text_likelihoods(spark, data_dir).collect()
    assert sorted(row.doc_id for row in found) == sorted(held)
    for row in found:
        assert row.held_out == held[row.doc_id]
        assert tuple(row)[2:5] == want[row.doc_id][:3]
        assert row.base_score == pytest.approx(want[row.doc_id][3], rel=1e-9)
    unseen = [row for row in found if row.held_out]
    assert sum(row.score for row in unseen) > 0.95 * sum(row.base_score for row in unseen)


def test_probabilities_add_up_in_every_context(spark, monkeypatch):
    monkeypatch.setattr(language_model, "ROUTE_CELLS", 10)
    words = ["a", "b", "c", "d", "unseen"]
    every_pair = ["", *words, *[f"{x} {y}" for x in words for y in words]]
    rows = [(text, True) for text in ["a b a b a c", "A b d", "b a c a b", None, "a b a b a c"] * 9]
    docs = spark.createDataFrame(rows + [(text, False) for text in every_pair], "text string, learn boolean").coalesce(1)
    chunks = language_model._chunks(docs, F.col("learn"), ["text"])
    answers = language_model._answers(*language_model._learned(chunks)).orderBy("route").collect()
    assert len(answers) > 1
    p = 10 ** joined([row.scores for row in answers], np.float32).astype(float)
    sums = np.bincount(unpacked(chunks.first().contexts, np.uint16), weights=p)
    assert np.count_nonzero(sums) == 6
    assert sums[sums > 0] == pytest.approx(1, abs=1e-5)


def test_small_chunks_repeated_rows_and_clashing_names(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 20)
    monkeypatch.setattr(language_model, "ROUTE_CELLS", 5)
    rows = [("x y x", True, 1.5)] * 20 + [("Y  x\n", False, None), (None, None, 0.0), ("z " * 50, True, 0.0)]
    found = score_texts(spark.createDataFrame(rows, "text string, learn boolean, score double"), F.col("learn"), ["text", "learn", "score"])
    assert found.columns == ["text", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    want = list(plain([(text, learn is not False) for text, learn, _ in rows]))
    got = sorted((row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 9)) for row in found.collect())
    assert got == sorted((*row[:3], round(row[3], 9)) for row in want)


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "x y"), (None, None)], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True), ["doc_id"]).count() == 0
    assert [(row.n_known, row.train_tokens) for row in score_texts(docs, F.lit(False), ["doc_id"]).collect()] == [(0, 0)] * 2


def test_seatings_follow_their_probabilities(monkeypatch):
    monkeypatch.setattr(language_model, "DRAWS", 64)
    discount, pull = 0.6, 1.7
    # Weights of 1, 2 and 3 tables for three customers: all partitions, each with its product.
    weights = np.array([(1 - discount) * (2 - discount) * pull, 3 * (1 - discount) * pull**2, pull**3])
    tables = seat(np.full(20000, 3), np.full(20000, pull), discount, np.random.default_rng(5))
    assert np.bincount(tables.astype(int), minlength=4)[1:] / 20000 == pytest.approx(weights / weights.sum(), abs=0.02)
