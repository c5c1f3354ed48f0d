"""Feed rules on small made-up lines: validity, routing, dates, first sighting."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from feeds import feed_lines, status, user

from feedflow.operators import routing
from feedflow.operators.statuses import parse_lines, read_statuses, reject_reasons, statuses
from feedflow.plans.feed import entity_rows, feed_window_counts_of, topic_message_counts_of

UTC = dt.timezone.utc
F0 = "feed/2020-03-02/statuses-10-w00.jsonl"
F1 = "feed/2020-03-02/statuses-11-w00.jsonl"


def _by_topic(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["topic"], []).append(json.loads(r["value"]))
    return out


def test_original_gives_a_users_and_a_tweet_message(spark):
    msgs = routing.messages(statuses(parse_lines(feed_lines(spark, [(F0, 0, status(5))]))))
    got = _by_topic(msgs)
    assert sorted(got) == ["tweet", "users"]
    assert got["tweet"][0]["id"] == 5


def test_retweet_is_recognised_by_its_embedded_original_not_its_flag(spark):
    rt = status(9, original=status(8, author=user(77)), retweeted=False)
    got = _by_topic(routing.messages(statuses(parse_lines(feed_lines(spark, [(F0, 0, rt)])))))
    assert sorted(got) == ["retweet", "tweet", "users"]
    assert got["tweet"][0]["id"] == 8
    assert got["retweet"][0]["id"] == 9
    # The embedded original's author never reaches the users topic.
    assert [u["id"] for u in got["users"]] == [rt["user"]["id"]]


def test_null_retweeted_status_means_original(spark):
    s = status(4)
    s["retweeted_status"] = None
    got = _by_topic(routing.messages(statuses(parse_lines(feed_lines(spark, [(F0, 0, s)])))))
    assert sorted(got) == ["tweet", "users"]
    assert got["tweet"][0]["id"] == 4


def test_dates_are_normalised_to_utc_except_the_embedded_author(spark):
    original = status(8, created="Mon Mar 02 09:00:00 +0000 2020", author=user(77, created="Thu Jan 01 01:10:42 +0000 2009"))
    rt = status(9, created="Mon Mar 02 10:07:30 +0530 2020", original=original,
                author=user(66, created="Sun Jan 18 07:28:19 +0000 2009"))
    got = _by_topic(routing.messages(statuses(parse_lines(feed_lines(spark, [(F0, 0, rt)])))))
    whole = got["retweet"][0]
    assert whole["created_at"] == "2020-03-02 04:37:30.000000"
    assert whole["user"]["created_at"] == "2009-01-18 07:28:19.000000"
    assert whole["retweeted_status"]["created_at"] == "2020-03-02 09:00:00.000000"
    assert whole["retweeted_status"]["user"]["created_at"] == "Thu Jan 01 01:10:42 +0000 2009"
    assert got["tweet"][0]["user"]["created_at"] == "Thu Jan 01 01:10:42 +0000 2009"
    assert got["users"][0]["created_at"] == "2009-01-18 07:28:19.000000"


def test_null_fields_are_written_as_null(spark):
    got = _by_topic(routing.messages(statuses(parse_lines(feed_lines(spark, [(F0, 0, status(3))])))))
    assert "location" in got["users"][0] and got["users"][0]["location"] is None


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Mon Mar 02 10:07:30 +0530 2020", dt.datetime(2020, 3, 2, 4, 37, 30, tzinfo=UTC)),
        ("Mon Mar 02 10:07:30 -0700 2020", dt.datetime(2020, 3, 2, 17, 7, 30, tzinfo=UTC)),
        ("Sun Feb 30 10:07:30 +0000 2020", None),
        ("junk", None),
        ("", None),
        ("Mon Mar  2 10:07:30 +0000 2020", None),
    ],
)
def test_feed_dates(spark, raw, expected):
    found, _ = read_statuses(feed_lines(spark, [(F0, 0, status(1, created=raw))]))
    row = found.selectExpr("unix_micros(created_at) AS t").first()
    want = None if expected is None else int(expected.timestamp() * 1_000_000)
    assert row["t"] == want


def test_rejects_keep_raw_text_and_get_one_reason_each(spark):
    # Deliberately broken lines, made up for the test.
    bad = ["{oops", "", "   ", "[1]", "null", '{"text": "no id here"}', "﻿{}", "{'id': 5}",
           '{"id": "12"}', '{"id": 1.5}', '{"created_at": "Mon Mar 02 10:07:30 +0000 2020", "id": 12, "te',
           '{"created_at": "Mon Mar 02 10:07:30 +0000 2020", "id": 13, "user": {"id": 3, "utc_offset": ',
           '{"id": 14} trailing words']
    rows = [(F0, i, b) for i, b in enumerate(bad)] + [(F0, 99, status(7))]
    found, rejected = read_statuses(feed_lines(spark, rows))
    assert [r["id"] for r in found.collect()] == [7]
    assert sorted(r["line"] for r in rejected.collect()) == sorted(bad)
    reasons = {r["reason"]: r["lines"] for r in reject_reasons(rejected).collect()}
    assert reasons == {"blank": 2, "not_json": 6, "not_object": 2, "no_id": 3}


def test_white_space_around_an_object_is_allowed(spark):
    found, rejected = read_statuses(feed_lines(spark, [(F0, 0, "  " + json.dumps(status(3)) + " \t\r")]))
    assert rejected.count() == 0 and [r["id"] for r in found.collect()] == [3]


def test_mistyped_counter_is_null_and_the_row_is_kept(spark):
    found, rejected = read_statuses(feed_lines(spark, [(F0, 0, status(3, retweet_count="x"))]))
    assert rejected.count() == 0
    row = found.first()
    assert row["id"] == 3 and row["retweet_count"] is None


def test_ids_above_two_to_the_53_stay_exact(spark):
    ids = [1200000000000000001, 1200000000000000002]
    found, _ = read_statuses(feed_lines(spark, [(F0, i, status(s)) for i, s in enumerate(ids)]))
    assert sorted(r["id"] for r in found.collect()) == ids


def test_text_survives_the_topic_round_trip(spark):
    text = "it's a test\nline two कखग \U0001F600"
    s = status(5, text=text, author=user(3, name="O'Made अ Up"))
    got = _by_topic(routing.messages(statuses(parse_lines(feed_lines(spark, [(F0, 0, s)])))))
    assert got["tweet"][0]["text"] == text
    assert got["users"][0]["name"] == "O'Made अ Up"


def test_truncated_text_is_kept_as_delivered(spark):
    s = status(5, text="short …", truncated=True, extended_tweet={"full_text": "the long full text"})
    rows = entity_rows(statuses(parse_lines(feed_lines(spark, [(F0, 0, s)]))), "tweet").collect()
    assert rows[0]["text"] == "short …"


def test_first_sighting_wins_and_counts_once(spark):
    original = status(8, created="Mon Mar 02 09:00:00 +0000 2020", author=user(77))
    early = dict(original, retweet_count=5)
    late = dict(original, retweet_count=9)
    rows = [(F1, 0, status(21, original=late)), (F0, 3, status(20, original=early))]
    lines = feed_lines(spark, rows)
    tweets = entity_rows(statuses(parse_lines(lines)), "tweet").collect()
    assert [(r["id"], r["retweet_count"]) for r in tweets] == [(8, 5)]
    counts = {(r["topic"], r["window_start"].hour): r["count"] for r in feed_window_counts_of(lines).collect()}
    assert counts[("tweet", 9)] == 1


def test_windows_are_half_open(spark):
    rows = [
        (F0, 0, status(1, created="Mon Mar 02 10:14:59 +0000 2020")),
        (F0, 1, status(2, created="Mon Mar 02 10:15:00 +0000 2020")),
        (F0, 2, status(3, created="junk")),
    ]
    counts = feed_window_counts_of(feed_lines(spark, rows)).where("topic = 'tweet'")
    got = sorted((r["window_start"].minute, r["window_end"].minute, r["count"]) for r in counts.collect())
    assert got == [(0, 15, 1), (15, 30, 1)]


def test_message_counts_are_2n_plus_r(spark):
    rows = [(F0, 0, status(1)), (F0, 1, status(2, original=status(1))), (F0, 2, "{oops")]
    s = status(3)
    s["user"] = None
    rows.append((F0, 3, s))
    got = {r["topic"]: r["messages"] for r in topic_message_counts_of(feed_lines(spark, rows)).collect()}
    assert got == {"users": 2, "tweet": 3, "retweet": 1}


def test_message_counts_show_all_topics_when_empty(spark):
    got = {r["topic"]: r["messages"] for r in topic_message_counts_of(feed_lines(spark, [(F0, 0, "[1]")])).collect()}
    assert got == {"users": 0, "tweet": 0, "retweet": 0}
