"""Which lines are statuses, against Python's strict json module.

Statuses are generated, then damaged the ways feeds get damaged: cut off at
a random point, followed by extra text, single-quoted, prefixed with a
byte-order mark, or given an id or counter of the wrong type. All of it is
made up for the test.
"""

from __future__ import annotations

import json

from feeds import feed_lines, records, status, user
from hypothesis import given, settings
from hypothesis import strategies as st

from feedflow.operators.entities import parse_records, valid
from feedflow.operators.statuses import read_statuses
from feedflow.schemas import TOPIC_SCHEMAS

F0 = "feed/2020-03-02/statuses-10-w00.jsonl"


def _no_constants(name):
    raise ValueError(name)


def python_valid(line: str) -> bool:
    try:
        value = json.loads(line, parse_constant=_no_constants)
    except ValueError:
        return False
    ident = value.get("id") if isinstance(value, dict) else None
    return type(ident) is int and -(2**63) <= ident < 2**63


texts = st.text(st.characters(blacklist_categories=("Cs",)), max_size=40)


@st.composite
def damaged_lines(draw):
    sid = draw(st.integers(1, 2**62))
    base = status(sid, text=draw(texts), author=user(draw(st.integers(1, 10**9)), name=draw(texts)))
    if draw(st.booleans()):
        base["retweeted_status"] = status(sid + 1, text=draw(texts))
    line = json.dumps(base, ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none", "cut", "tail", "tail", "quotes", "bom", "id_text", "count_text", "space"]))
    if damage == "cut":
        line = line[: draw(st.integers(0, len(line) - 1))]
    elif damage == "tail":
        line = line + draw(st.sampled_from([" x", ",", "\n1", " [1]", ' "s"', "}", " junk}", ',"x":{}', line, " " + line]))
    elif damage == "quotes":
        line = line.replace('"', "'")
    elif damage == "bom":
        line = "﻿" + line
    elif damage == "id_text":
        line = line.replace(f'"id": {sid},', f'"id": "{sid}",', 1)
    elif damage == "count_text":
        line = line.replace('"retweet_count": 0', '"retweet_count": "x"', 1)
    elif damage == "space":
        line = "  " + line + " \t"
    return line


@settings(max_examples=6, deadline=None)
@given(st.lists(damaged_lines(), min_size=40, max_size=80))
def test_statuses_are_exactly_the_strict_json_objects_with_an_integer_id(spark, lines):
    rows = [(F0, i, line) for i, line in enumerate(lines)]
    found, rejected = read_statuses(feed_lines(spark, rows))
    got = {r["line_no"] for r in found.collect()}
    assert got == {i for i, line in enumerate(lines) if python_valid(line)}
    assert {r["line_no"] for r in rejected.collect()} == set(range(len(lines))) - got


@settings(max_examples=4, deadline=None)
@given(st.lists(damaged_lines(), min_size=40, max_size=80))
def test_topic_records_follow_the_same_rule(spark, lines):
    recs = records(spark, "tweet", lines)
    got = {r["offset"] for r in valid(parse_records(recs, TOPIC_SCHEMAS["tweet"])).collect()}
    assert got == {i for i, line in enumerate(lines) if python_valid(line)}
