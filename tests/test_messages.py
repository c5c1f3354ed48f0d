"""Topic messages checked against a plain-Python split of the same feed.

The Python version decodes each line with the standard json module and
applies the split rules directly; messages are compared as parsed JSON on
the fields each topic's schema reads, plus the dates the split rewrites.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from feedflow.plans import feed
from feedflow.plans.layout import feed_path

FEED_DATE = re.compile(r"[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}")
USER_FIELDS = ["id", "name", "screen_name", "location", "url", "description", "verified", "followers_count",
               "friends_count", "listed_count", "favourites_count", "statuses_count", "created_at"]
LONGS = {"id", "followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count",
         "retweet_count", "favorite_count"}
BOOLS = {"verified", "retweeted"}


def _normal(raw):
    if not isinstance(raw, str) or not FEED_DATE.fullmatch(raw):
        return None
    try:
        t = dt.datetime.strptime(raw[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def _typed(name, v):
    if name in LONGS:
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None
    if name in BOOLS:
        return v if isinstance(v, bool) else None
    return v


def _status(line):
    try:
        s = json.loads(line)
    except ValueError:
        return None
    if not isinstance(s, dict) or _typed("id", s.get("id")) is None:
        return None
    return s


def _tweet_view(o, own_user_normalised):
    user = o.get("user") if isinstance(o.get("user"), dict) else None
    return {
        "id": _typed("id", o.get("id")),
        "user.id": _typed("id", user.get("id")) if user else None,
        "user.created_at": (_normal(user.get("created_at")) if own_user_normalised else user.get("created_at")) if user else None,
        "text": o.get("text"),
        "retweet_count": _typed("retweet_count", o.get("retweet_count")),
        "favorite_count": _typed("favorite_count", o.get("favorite_count")),
        "lang": o.get("lang"),
        "retweeted": _typed("retweeted", o.get("retweeted")),
        "created_at": _normal(o.get("created_at")),
    }


def expected_messages(lines):
    out = {}
    for file_name, line_no, line in lines:
        s = _status(line)
        if s is None:
            continue
        user = s.get("user") if isinstance(s.get("user"), dict) else None
        rs = s.get("retweeted_status") if isinstance(s.get("retweeted_status"), dict) else None
        if user is not None:
            body = {f: _typed(f, user.get(f)) for f in USER_FIELDS}
            body["created_at"] = _normal(user.get("created_at"))
            out[(file_name, line_no, "users")] = body
        if rs is not None:
            out[(file_name, line_no, "tweet")] = _tweet_view(rs, own_user_normalised=False)
            whole = _tweet_view(s, own_user_normalised=True)
            whole["retweeted_status.id"] = _typed("id", rs.get("id"))
            whole["retweeted_status.created_at"] = _normal(rs.get("created_at"))
            ru = rs.get("user") if isinstance(rs.get("user"), dict) else None
            whole["retweeted_status.user.created_at"] = ru.get("created_at") if ru else None
            out[(file_name, line_no, "retweet")] = whole
        else:
            out[(file_name, line_no, "tweet")] = _tweet_view(s, own_user_normalised=True)
    return out


def _get(d, path):
    for part in path.split("."):
        if not isinstance(d, dict):
            return None
        d = d.get(part)
    return d


def _view(topic, value, like):
    msg = json.loads(value)
    return {k: _get(msg, k) for k in like}


def _check(spark, data_dir, messages):
    lines = [tuple(r) for r in spark.read.parquet(feed_path(data_dir)).collect()]
    want = expected_messages(lines)
    got = {(r["file_name"], r["line_no"], r["topic"]): r["value"] for r in messages.collect()}
    assert set(got) == set(want)
    for key, expected in want.items():
        assert _view(key[2], got[key], expected) == expected, key


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_split_feed_messages_match_a_plain_python_split(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _check(spark, data_dir, feed.split_feed_messages(spark, data_dir))


def test_streamed_split_publishes_the_same_messages(spark, small_dir):
    from feedflow.streaming import runs

    _check(spark, small_dir, runs.split_feed_stream(spark, small_dir))


def test_encoded_authors_keep_every_field_and_null(spark, small_dir):
    lines = [tuple(r) for r in spark.read.parquet(feed_path(small_dir)).collect()]
    want = {(f, n, t): v for (f, n, t), v in expected_messages(lines).items() if t == "users"}
    got = {(r["file_name"], r["line_no"], "users"): r["user_json"] for r in feed.encode_json(spark, small_dir).collect()}
    assert set(got) == set(want)
    for key, value in got.items():
        msg = json.loads(value)
        assert sorted(msg) == sorted(USER_FIELDS)
        assert {f: msg[f] for f in USER_FIELDS} == want[key]
