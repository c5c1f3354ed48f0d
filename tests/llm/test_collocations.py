"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from feedflow.llm import collocations
from feedflow.llm.collocations import mine_phrases
from feedflow.llm.queries import phrases_by_language

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=30, percent=80, most=2000):
    """Every language's ranked phrases, by counting all phrases of one to four words."""
    counts, out = defaultdict(Counter), set()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = [word for word in re.split("[ \t]+", piece) if word]
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in f.items() if len(phrase) > 1 and n >= least}
        dropped = set()
        for phrase, n in frequent.items():
            for size in range(2, len(phrase)):
                inner = (phrase[i : i + size] for i in range(len(phrase) - size + 1))
                dropped |= {part for part in inner if 100 * n >= percent * f[part]}
        scored = []
        for phrase in frequent.keys() - dropped:
            a = f[phrase]
            score, _, l, r = min(
                (2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))
            )
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return out


def test_phrases_of_the_tables(spark, data_dir):
    rows = [tuple(row) for row in spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text").collect()]
    want = plain(rows)
    assert len(want) > 200
    assert {tuple(row) for row in phrases_by_language(spark, data_dir).collect()} == want


@pytest.mark.parametrize("share", [1000, 5])
def test_very_common_words_copies_and_odd_rows(spark, monkeypatch, share):
    monkeypatch.setattr(collocations, "COMMON_SHARE", share)
    monkeypatch.setattr(collocations, "ROUTE_SUFFIXES", 500)
    chance = random.Random(4)
    words = ["the", "The", "of", "é", "new", "york", "city", " ", "x-y", "a'b"]
    texts = ["".join(chance.choice(words) + chance.choice(["  ", " ", "\t", ". ", "\n", "\v"]) for _ in range(40)) for _ in range(60)]
    rows = [(chance.choice(["en", "de", None]), text) for text in texts]
    rows += [("en", "new york city hall")] * 50 + [("en", None), (None, ""), ("fr", " .\n")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n long").repartition(3)
    assert {tuple(row) for row in mine_phrases(docs, least=5, most=40).collect()} == plain(rows, 5, most=40)


def test_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
