"""Messages with every field, against a plain-Python split that changes only the dates."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from feeds import feed_lines, status, user
from test_messages import _normal, _status

from feedflow.plans import feed
from feedflow.plans.layout import feed_path


def exact(text):
    """Parsed JSON in which numbers keep every digit."""
    return json.loads(text, parse_float=Decimal)


def dated(body):
    return body | {"created_at": _normal(body["created_at"])} if "created_at" in body else body


def plain_split(lines):
    """Every message as parsed JSON, and the raw text of each line that is no status."""
    for file_name, line_no, line in lines:
        if _status(line) is None:
            yield (file_name, line_no, "feed_rejects"), line
            continue
        whole = dated(exact(line))
        if isinstance(whole.get("user"), dict):
            whole["user"] = dated(whole["user"])
            yield (file_name, line_no, "users"), whole["user"]
        if isinstance(whole.get("retweeted_status"), dict):
            whole["retweeted_status"] = dated(whole["retweeted_status"])
            yield (file_name, line_no, "tweet"), whole["retweeted_status"]
            yield (file_name, line_no, "retweet"), whole
        else:
            yield (file_name, line_no, "tweet"), whole


def published(spark, transport):
    rows = feed.published_messages(spark, transport, ["users", "tweet", "retweet"]).collect()
    return {(r.file_name, r.line_no, r.topic): exact(r.value) for r in rows}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_every_field_of_the_feed_is_forwarded(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = {tuple(row) for row in spark.read.parquet(feed_path(data_dir)).collect()}
    want = {key: value for key, value in plain_split(lines) if key[2] != "feed_rejects"}
    got = {(r.file_name, r.line_no, r.topic): exact(r.value) for r in feed.split_feed_all_fields(spark, data_dir).collect()}
    assert got == want


# Made up for the test: fields, numbers and texts that no schema of the feed names.
ODD = [
    status(1, unknown={"created_at": "Mon Mar 02 10:07:30 +0000 2020", "list": [], "none": None, "deep": [{"a": [[]]}]}),
    status(2, original=status(3, author=user(4, extra=[1, {}])), big=10**30, small=-(10**60)),
    '{ "id" : 5 , "text":"a \\"created_at\\": \\u00e9 \\\\", "ratio":0.12345678901234567890123, "far":1e400, "created\\u005fat" : 7 }',
    '{"created_at":"x","id":6,"created_at":"Mon Mar 02 10:07:30 +0530 2020","user":[],"retweeted_status":"no"}',
    '{"id":7,"user":null,"retweeted_status":{}}',
    '{"id":8,"user":{"created_at":null}}\n',
    "{'id': 9}",
    "",
]


def test_unknown_fields_long_numbers_and_odd_objects(spark, scratch):
    rows = [("f", n, body) for n, body in enumerate(ODD)]
    lines = feed_lines(spark, rows)
    feed.split_feed(lines, f"{scratch}/topics", all_fields=True)
    want = dict(plain_split([tuple(row) for row in lines.collect()]))
    rejects = {key: value for key, value in want.items() if key[2] == "feed_rejects"}
    assert published(spark, f"{scratch}/topics") == {key: value for key, value in want.items() if key not in rejects}
    stored = spark.read.parquet(f"{scratch}/topics").where("topic = 'feed_rejects'")
    assert sorted(row.value.decode() for row in stored.collect()) == sorted(rejects.values())


def test_streamed_split_forwards_the_same(spark, small_dir, scratch):
    from feedflow.streaming import jobs
    from feedflow.streaming.sinks import await_all

    await_all([jobs.split_feed_stream(spark, feed_path(small_dir), f"{scratch}/topics", f"{scratch}/log", all_fields=True)])
    lines = [tuple(row) for row in spark.read.parquet(feed_path(small_dir)).collect()]
    assert published(spark, f"{scratch}/topics") == {k: v for k, v in plain_split(lines) if k[2] != "feed_rejects"}
