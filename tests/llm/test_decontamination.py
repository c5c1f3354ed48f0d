"""Benchmark leaks against a brute-force search on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from feedflow.llm import decontamination
from feedflow.llm.decontamination import find_leaks, without_leaks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(folded)


def brute_force(docs, items, width=10):
    out = {}
    for doc_id, text in docs:
        mine, hits, found = words(text), set(), set()
        for item, item_text in items:
            theirs = words(item_text)
            for i in range(max(len(theirs) - width, 0) + 1 if theirs else 0):
                run = theirs[i : i + width]
                for at in range(len(mine) - len(run) + 1):
                    if mine[at : at + len(run)] == run:
                        hits |= {*range(at, at + len(run))}
                        found.add(item)
        out[doc_id] = (len(mine), sorted(hits), sorted(found))
    return out


def made_up(seed=3):
    rng = random.Random(seed)
    some = lambda n: " ".join(rng.choice(["the", "of", "Élan", "x1", "it's", "a-b", "ZZ", "näh"]) for _ in range(n))
    items = [(i, some(rng.choice([3, 9, 10, 14, 30]))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "!!"), (93, items[4][1]), (None, some(12))]
    docs = [(i, some(rng.randrange(60)) + "\n" + rng.choice(items[:12])[1] + rng.choice(["", " ", "x"]) + some(5)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "?!"), (103, docs[0][1]), (104, some(20_000))]
    return docs, items


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 150])
def test_hits_and_items_are_those_of_a_brute_force_search(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    docs, items = made_up()
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    got = {r.doc_id: (r.n_words, r.hits, r["items"]) for r in found.collect()}
    assert got == brute_force(docs, [x for x in items if x[0] is not None])


def test_a_moved_or_missing_word_is_a_near_match(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, item.replace("five ", "five and ")), (2, item), (3, "one two three")]
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, item)], "item_id long, text string"),
    )
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {1: ([], [7]), 2: ([7], []), 3: ([], [])}


def test_documents_without_leaks_keep_their_columns(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, "So: " + item, "a", 1), (2, "one two", "b", 2), (None, None, None, None)],
        "doc_id long, text string, hits string, n_words int",
    )
    benchmark = spark.createDataFrame([(7, item), (8, "one two")], "item_id long, text string")
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "one two"]
    assert without_leaks(docs.limit(0), benchmark).count() == 0
    assert without_leaks(docs, benchmark.limit(0)).count() == 3
