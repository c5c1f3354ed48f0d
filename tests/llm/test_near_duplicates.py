"""Near-duplicate classes against all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np

from feedflow.llm.blocks import word_hashes
from feedflow.llm.components import connected_components
from feedflow.llm.near_duplicates import common_in_band, near_duplicate_classes, similarity, without_near_duplicates


def longest_common(a, b, band=10**9):
    table = [[0] * (len(a) + 1) for _ in range(len(b) + 1)]
    for j, y in enumerate(b):
        for i, x in enumerate(a):
            table[j + 1][i + 1] = max(table[j][i + 1], table[j + 1][i], (x == y and abs(i - j) <= band) + table[j][i])
    return table[-1][-1]


def test_banded_alignment_is_exact():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        band = max(rng.randrange(12), abs(len(a) - len(b)))
        assert common_in_band(a, b, band) == longest_common(a, b, band)


def runs(text):
    (words,) = word_hashes([text])
    n = min(len(words), 5)
    return np.array([hash(tuple(words[i : i + n].tolist())) for i in range(len(words) - n + 1)]) if n else words


def made_up(spark):
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    docs = []
    for _ in range(40):
        base = prose(rng.choice([4, 30, 80, 200]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            if rng.random() < 0.3:
                del copy[rng.randrange(len(copy))]
            docs.append(" ".join(copy))
    docs += [docs[5].upper(), docs[5].replace(" ", ", "), None, "", "!!", "!!", " ".join(prose(40_000)), "w1 w2", "w1 w2"]
    rng.shuffle(docs)
    rows = [(i, text, i, "x") for i, text in enumerate(docs)]
    return rows, spark.createDataFrame([*rows, rows[3], (None, docs[5], 0, "x")], "doc_id long, text string, links int, root string")


def test_classes_are_those_of_all_pairs(spark):
    rows, table = made_up(spark)
    known = [runs(text or "") for _, text, *_ in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            a, b = known[i], known[j]
            if min(len(a), len(b)) > 0.7 * max(len(a), len(b)) and np.isin(a, b).any():
                common = longest_common(a.tolist(), b.tolist()) if not np.array_equal(a, b) else len(a)
                if common / (len(a) + len(b) - common) >= 0.8:
                    label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    found = near_duplicate_classes(table).collect()
    assert len(found) == len(rows) + 2
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == dict(enumerate(label))
    kept = without_near_duplicates(table)
    assert kept.columns == table.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in ids if i is not None} == set(label) and None in ids
    assert near_duplicate_classes(table.limit(0)).count() == 0


def test_copies_are_found_among_many_texts_with_one_passage(spark):
    rng = random.Random(9)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = prose(160)
    docs = []
    for _ in range(400):
        own = prose(40)
        docs += [" ".join([*passage, *own]), " ".join([*passage, *own[:20], *prose(20)])]
    known = [runs(text) for text in docs]
    assert all(similarity(a, b) for a, b in zip(known[::2], known[1::2], strict=True))
    assert not any(similarity(known[0], other) for other in known[2:])
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()}
    assert found == {i: i // 2 * 2 for i in range(len(docs))}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
    assert len(found) == 91
