"""Conversations, hashtag windows and refreshed counters against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from feeds import feed_lines, records, status
from test_messages import _normal, _status, _typed

from feedflow.operators.components import connected_components
from feedflow.plans import feed, tables
from feedflow.plans.layout import feed_path
from feedflow.sources.tables import ParquetStore


def originals(lines):
    """The originals of the feed in the order of their sightings."""
    for _, _, line in sorted(lines, key=lambda row: row[:2]):
        found = _status(line)
        if found is not None:
            embedded = found.get("retweeted_status")
            original = embedded if isinstance(embedded, dict) else found
            if _typed("id", original.get("id")) is not None:
                yield original


def union_find(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {node: find(node) for node in list(root)}


def plain_threads(lines):
    found = list(originals(lines))
    links = [(o["id"], _typed("id", o.get("in_reply_to_status_id"))) for o in found]
    root = union_find([link for link in links if link[1] is not None])
    return {(i, root.get(i, i)) for i, _ in links}


def plain_trends(lines):
    seen, counts = set(), Counter()
    for original in originals(lines):
        if original["id"] in seen:
            continue
        seen.add(original["id"])
        date = _normal(original.get("created_at"))
        full = original.get("extended_tweet")
        within = (full if isinstance(full, dict) else original).get("entities")
        tags = within.get("hashtags") if isinstance(within, dict) else None
        names = {t["text"].lower() for t in tags if isinstance(t, dict) and isinstance(t.get("text"), str)} if isinstance(tags, list) else set()
        if date:
            at = dt.datetime.fromisoformat(date + "+00:00").timestamp()
            counts.update((name, at - at % 900) for name in names - {""})
    return {(name, start, start + 900, n) for (name, start), n in counts.items()}


def trends(frame):
    seconds = frame.selectExpr("hashtag", "unix_seconds(window_start) as a", "unix_seconds(window_end) as b", "tweets")
    return {tuple(row) for row in seconds.collect()}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_threads_and_trends_of_the_feed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = [tuple(row) for row in spark.read.parquet(feed_path(data_dir)).distinct().collect()]
    threads = [tuple(row) for row in feed.reply_threads(spark, data_dir).collect()]
    assert len(threads) == len(set(threads)) and set(threads) == plain_threads(lines)
    assert trends(feed.hashtag_trends(spark, data_dir)) == plain_trends(lines)


def test_components_of_chains_circles_and_stars(spark):
    chance = random.Random(6)
    chain = list(range(1000, 1300))
    chance.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1, 2), (2, 3), (3, 1), (7, 7), (5, -9)] + [(50, n) for n in range(51, 400)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {node: root for node, root in union_find(links).items() if node != 7}
    assert sorted(map(tuple, found.collect())) == sorted(want.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# Made up for the test: replies and hashtags of every wrong type.
def test_mistyped_replies_and_hashtags(spark):
    tag = lambda *texts: {"hashtags": [{"text": text} for text in texts]}
    bodies = [
        status(10, in_reply_to_status_id=11, entities=tag("A", "a", "É", "", None, 5, "5")),
        status(11, in_reply_to_status_id=10, entities={"hashtags": ["x", 1, None, {"text": "ok"}, [{"text": "no"}]]}),
        status(12, in_reply_to_status_id="10", entities={"hashtags": {"text": "no"}}),
        status(13, in_reply_to_status_id=10.5, entities=7),
        status(14, in_reply_to_status_id=99, entities=tag("short"), extended_tweet={"entities": tag("long", "Short")}),
        status(15, entities=tag("kept"), extended_tweet=None),
        status(16, entities=tag("gone"), extended_tweet={}),
        status(17, original=status(14, in_reply_to_status_id=98, entities=tag("late"))),
        status(18, created="junk", entities=tag("undated"), in_reply_to_status_id=18),
        '{"id":19,"entities":{"hashtags":[{"text":"old","text":"new"}]},"created_at":"Mon Mar 02 10:07:30 +0000 2020"}',
    ]
    lines = feed_lines(spark, [("f", n, body) for n, body in enumerate(bodies)])
    rows = [tuple(row) for row in lines.collect()]
    assert {tuple(row) for row in feed.reply_threads_of(lines).collect()} == plain_threads(rows)
    assert trends(feed.hashtag_trends_of(lines)) == plain_trends(rows)


def test_refreshed_counters(spark, odd_dir, scratch):
    largest = {}
    for row in spark.read.parquet(f"{odd_dir}/topic_records.parquet").where("topic = 'tweet'").collect():
        try:
            body = _status(bytes(row.value).decode()) if row.value is not None else None
        except UnicodeDecodeError:
            body = None
        if body:
            own = largest.setdefault(body["id"], {})
            for name in tables.COUNTERS:
                value = _typed(name, body.get(name))
                if value is not None:
                    own[name] = max(value, own.get(name, value))

    def fresh(row):
        values = row.asDict()
        for name in tables.COUNTERS:
            seen = [x for x in (values[name], largest.get(row.id, {}).get(name)) if x is not None]
            values[name] = max(seen, default=None)
        return repr(values)

    want = sorted(map(fresh, spark.read.parquet(f"{odd_dir}/stored_tweet.parquet").collect()))
    once = tables.refresh_tweet_counters(spark, odd_dir)
    assert sorted(repr(row.asDict()) for row in once.collect()) == want
    first, second = ParquetStore(f"{scratch}/1"), ParquetStore(f"{scratch}/2")
    once.write.parquet(first.location("tweet"))
    tables.refresh_counters(spark, spark.read.parquet(f"{odd_dir}/topic_records.parquet").where("topic = 'tweet'"), first, second)
    assert sorted(repr(row.asDict()) for row in spark.read.parquet(second.location("tweet")).collect()) == want


def test_text_fields_of_another_type_are_null(spark):
    from feedflow.operators.entities import parse_entity

    kinds = [5, -1.5, True, {"a": 1}, [1], "5", "true", "[x]", "{}", None, "plain"]
    body = [{"id": n, "name": kind, "description": "7", "lang": "en"} for n, kind in enumerate(kinds)]
    found = parse_entity(records(spark, "users", body), "users").orderBy("id").collect()
    assert [row.name for row in found] == [kind if isinstance(kind, str) else None for kind in kinds]
    assert {row.description for row in found} == {"7"}


def test_a_text_that_closes_its_own_wrapper_is_a_reject(spark):
    from feedflow.operators.statuses import parse_lines, rejects

    texts = ['{"id":1}],"x":[2', '{"id":1,"l":[[1],2]}', '{"id":1,"t":"],"}', '{"id":1}], "v":[{"id":1}']
    lines = feed_lines(spark, [("f", n, text) for n, text in enumerate(texts)])
    assert sorted(row.line_no for row in rejects(parse_lines(lines)).collect()) == [0, 3]
    assert [json.loads(texts[n])["id"] for n in (1, 2)] == [1, 1]
