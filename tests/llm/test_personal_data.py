"""Personal data. All names, numbers and addresses here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from feedflow.llm import personal_data
from feedflow.llm.personal_data import KINDS, PATTERNS, Tagger, find_personal_data, pattern_spans, training_set
from feedflow.llm.queries import personal_data as query


def plain_spans(text):
    found = []
    for number, kind in enumerate(KINDS):
        for match in PATTERNS[kind].finditer(text or ""):
            if personal_data._holds(kind, match[0]):
                found.append((match.start(), match.end(), number))
    return sorted(found, key=lambda span: (span[0], span[2]))


def test_stretches_lose_no_match():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("0123456789 -.+()@ax%_\n0045", k=rng.randrange(5, 60)))
        assert pattern_spans(text) == plain_spans(text)


def made_up(n, seed):
    rng = random.Random(seed)
    d = lambda k: "".join(rng.choices("0123456789", k=k))
    forms = [
        lambda: f"{rng.choice(['ann', 'bo.b', 'Cy'])}{d(2)}@mail{d(1)}.example.com",
        lambda: f"{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}",
        lambda: rng.choice(["4111111111111111", "5500 0000 0000 0004", "4012-8888-8888-1881"]),
        lambda: f"+1 ({d(3)}) 555-{d(4)}",
        lambda: f"version {d(1)}.{d(1)}",
    ]
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 9)))
    return [" ".join([*(word() for _ in range(rng.randrange(6))), rng.choice(forms)(), word(), word()]) for _ in range(n)]


@pytest.fixture(scope="module")
def tagger():
    tagger = Tagger()
    tagger.train(*training_set([text[:64] for text in made_up(800, 1)]))
    return tagger


def test_gradients_are_those_of_the_loss(tagger):
    codes, labels = training_set([text[:64] for text in made_up(5, 3)])
    _, slopes = tagger.gradients(codes, labels)
    rng = np.random.default_rng(0)
    for name, weights in tagger.weights.items():
        at = tuple(rng.integers(n) for n in weights.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            losses.append(tagger.gradients(codes, labels)[0])
        weights[at] += 1e-5
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-4)


def test_unseen_texts_are_tagged(tagger):
    truth = found = right = 0
    for text in made_up(300, 2):
        known, spans = set(pattern_spans(text)), set(tagger.spans(personal_data.character_codes(text)))
        truth, found, right = truth + len(known), found + len(spans), right + len(known & spans)
    assert right > 0.9 * truth and right > 0.8 * found


def test_spans_of_odd_and_long_texts(spark, tagger):
    texts = [None, "", "ü" * 9 + " me1@x.example.org", " ".join(made_up(4000, 5)), "1" * 5000, "card 4111/1111/1111/1111 ok"]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(2, texts[2], "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, model_spans string")
    found = find_personal_data(table, ("doc_id", "model_spans"), tagger).collect()
    assert len(found) == len(rows)
    for row in found:
        known = [tuple(span) for span in row.pattern_spans]
        assert known == plain_spans(texts[row.doc_id])
        assert all(b <= c or d <= a for a, b, _ in row.model_spans for c, d, _ in known)
    assert find_personal_data(table.limit(0)).count() == 0


def test_digests(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in query(spark, small_dir).collect():
        spans = plain_spans(texts[row.doc_id])
        listed = [f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) and row.n_phone == sum(kind == 3 for *_, kind in spans)
