"""Live links from retweets to originals, and follower counts by day, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from feeds import feed_lines, records, status, user

from feedflow.plans.feed import follower_growth_of
from feedflow.streaming.links import link_retweets, linked_retweets

START = dt.datetime(2020, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def made_up_topics():
    """Messages made up for the test: (minute, topic, partition, offset, value)."""
    rng = random.Random(3)
    rows = []
    for offset in range(60):
        tweet = {"id": rng.randrange(25), "user": {"id": offset}}
        rows.append((rng.randrange(400), "tweet", 0, offset, tweet))
        original = rng.choice([{"id": rng.randrange(30)}, {"id": "7"}, None])
        rows.append((rng.randrange(400), "retweet", 1, offset, {"id": rng.randrange(40), "user": {"id": 5}, "retweeted_status": original}))
    rows += [(100, "tweet", 0, 60, {"id": 99, "user": {"id": 1}}), (160, "retweet", 1, 60, {"id": 1, "retweeted_status": {"id": 99}})]
    rows += [(161, "retweet", 1, 61, {"id": 1, "retweeted_status": {"id": 99}}), (170, "retweet", 1, 62, "{broken")]
    return sorted(rows, key=lambda row: row[:4])


def plain_links(rows):
    out = set()
    for minute, topic, partition, offset, value in rows:
        if topic == "retweet" and isinstance(value, dict):
            original = (value["retweeted_status"] or {}).get("id")
            original = original if isinstance(original, int) else None
            found = [r for r in rows if r[1] == "tweet" and r[4]["id"] == original and abs(r[0] - minute) <= 60]
            author = found[0][4]["user"]["id"] if found else None
            out.add((partition, offset, value["id"], value.get("user", {}).get("id"), original, bool(found), author))
    return out


def test_links_do_not_depend_on_micro_batches(spark, scratch):
    rows = made_up_topics()
    transport = f"{scratch}/topics"
    for first in range(0, len(rows), 42):
        part = None
        for minute, topic, partition, offset, value in rows[first : first + 42]:
            at = START + dt.timedelta(minutes=minute, seconds=-offset)
            one = records(spark, topic, [value], offset, partition, at)
            part = one if part is None else part.union(one)
        part.coalesce(1).write.mode("append").parquet(transport)
    for files in (1, None):
        table = f"{scratch}/links-{files}"
        link_retweets(spark, transport, table, f"{scratch}/checkpoint-{files}", max_files_per_trigger=files).awaitTermination()
        found = [tuple(r) for r in linked_retweets(spark, transport, table).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_links(rows)
    streamed = [(r["partition"], r["offset"]) for r in spark.read.parquet(table).where("tweet_offset is null").collect()]
    missed = {r[:2] for r in plain_links(rows) if not r[5]}
    assert streamed and len(streamed) == len(set(streamed)) and set(streamed) <= missed


def test_a_popular_original_gives_one_row_a_retweet(spark, scratch):
    """Its topic has a record of it for each retweet; the messages are made up for the test."""
    tweets = records(spark, "tweet", [{"id": 7, "user": {"id": 70 + i}} for i in range(40)], 0, 0, START)
    retweets = records(spark, "retweet", [{"id": i, "retweeted_status": {"id": 7}} for i in range(40)], 0, 0, START)
    tweets.union(retweets).write.parquet(f"{scratch}/popular")
    link_retweets(spark, f"{scratch}/popular", f"{scratch}/popular-links", f"{scratch}/popular-state").awaitTermination()
    assert spark.read.parquet(f"{scratch}/popular-links").count() == 40
    found = linked_retweets(spark, f"{scratch}/popular", f"{scratch}/popular-links").collect()
    assert len(found) == 40 and {(r.linked, r.original_user_id) for r in found} == {(True, 70)}


def test_followers_by_day(spark):
    def seen(sid, created, uid, followers, original=None):
        return status(sid, created, user(uid, followers_count=followers), original)

    day1, later, day3 = "Mon Mar 02 10:00:00 +0000 2020", "Mon Mar 02 23:59:59 +0000 2020", "Wed Mar 04 00:00:00 +0000 2020"
    old = status(1, "Sun Mar 01 10:00:00 +0000 2020", user(8, followers_count=70))
    lines = [
        seen(2, later, 7, 12), seen(3, later, 7, 15), seen(4, day1, 7, 99), seen(5, day3, 7, 11, old),
        seen(5, day3, 7, 11, old), seen(6, "no date", 7, 1), seen(7, day3, 9, "12"), seen(8, day3, None, 5), "{broken",
    ]
    found = follower_growth_of(feed_lines(spark, [("f", i, x) for i, x in enumerate(lines)])).collect()
    first, third = dt.date(2020, 3, 2), dt.date(2020, 3, 4)
    assert {tuple(r) for r in found} == {(7, first, 15, None), (7, third, 11, -4), (8, third, 70, None)}
    assert len(found) == 3
