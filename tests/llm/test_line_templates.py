"""Recurring line templates on small made-up documents."""

from __future__ import annotations

import random

import pytest

from feedflow.llm.line_templates import drop_recurring_lines

rng = random.Random(11)


def prose(words=25):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


LONG = "you can now share this story with {} and all of your other friends right here"


@pytest.fixture(scope="module")
def result(spark):
    docs, expected = [], {}
    for i in range(12):
        mine = [prose(), prose()]
        text = [mine[0], f"Page {i} of {i + 40}", LONG.format(prose(1)), mine[1], "All rights reserved."]
        docs.append((i, "\n".join(text), i, None))
        expected[i] = "\n".join(mine)
    copied = "\n".join(prose() for _ in range(4))
    docs += [(100 + i, copied, i, "copy") for i in range(40)]
    expected |= {100 + i: copied for i in range(40)}
    odd = {200: None, 201: "", 202: "\n\n", 203: "ok", 204: prose(50_000), 205: "é\r\n" + prose(3) + "\n", None: prose()}
    docs += [(i, text, 0, "odd") for i, text in odd.items()]
    expected |= odd
    docs.append(docs[0])
    table = spark.createDataFrame(docs, "doc_id long, text string, template int, fingerprint string")
    return table, drop_recurring_lines(table), expected


def test_templates_with_varying_fields_go_and_the_rest_stays(result):
    table, out, expected = result
    rows = out.collect()
    assert len(rows) == table.count() and out.columns == [*table.columns, "_removed"]
    for row in rows:
        wanted = expected[row.doc_id]
        assert row.text == wanted, row.doc_id
        assert row._removed == (3 if row.doc_id is not None and row.doc_id < 12 else 0)


def test_empty_table(result):
    assert drop_recurring_lines(result[0].limit(0)).count() == 0
