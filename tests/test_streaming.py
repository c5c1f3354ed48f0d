"""Streaming jobs over several micro-batches, with repeats, late rows and restarts.

Each delivery below is written to a file transport and the job is then run
to completion from the same checkpoint, so every delivery is its own
micro-batch and every run after the first is a restart.
"""

from __future__ import annotations

import datetime as dt

import pytest
from feeds import records
from pyspark.errors import AnalysisException

from feedflow.operators.windows import latest_counts
from feedflow.plans.topics import first_entities
from feedflow.streaming import jobs
from feedflow.streaming.sinks import add_to_changelog, await_all, read_table, write_batch

UTC = dt.timezone.utc


def _tweet(i: int, hh: int, mm: int, ss: int = 0, **extra) -> dict:
    body = {"id": i, "user": {"id": 100 + i}, "text": f"made-up {i}", "retweet_count": 0,
            "favorite_count": 0, "lang": "en", "retweeted": False,
            "created_at": f"2020-03-02 {hh:02d}:{mm:02d}:{ss:02d}.000000"}
    body.update(extra)
    return body


# Deliveries of (id, time); id 1 comes again in batch 1, id 6 is late, and
# batch 4 repeats id 2 after a restart.
DELIVERIES = [
    [_tweet(1, 10, 1), _tweet(2, 10, 14, 59)],
    [_tweet(1, 10, 1), _tweet(3, 10, 5), _tweet(4, 12, 0)],
    [_tweet(5, 12, 1)],
    [_tweet(6, 10, 2)],
    [_tweet(2, 10, 14, 59), _tweet(7, 10, 3)],
]


def _deliver(spark, transport: str, batch: list, offset: int) -> int:
    start = dt.datetime(2020, 3, 2, 12, 0, tzinfo=UTC) + dt.timedelta(minutes=offset)
    records(spark, "tweet", batch, start_offset=offset, start=start).write.mode("append").parquet(transport)
    return offset + len(batch)


@pytest.mark.parametrize("snapshot_every", [64, 2, 1])
def test_count_stream_changelog_and_latest_counts(spark, scratch, snapshot_every):
    transport, changelog = f"{scratch}/topics", f"{scratch}/tweet_window"
    offset = 0
    for batch in DELIVERIES:
        offset = _deliver(spark, transport, batch, offset)
        await_all(
            jobs.count_stream(
                spark, "tweet", transport, changelog, f"{scratch}/rejects", f"{scratch}/ck", snapshot_every=snapshot_every
            )
        )
    log_rows = read_table(spark, changelog)
    revisions = sorted((r["window_start"].hour, r["count"]) for r in log_rows.collect())
    assert revisions == [(10, 2), (10, 3), (10, 4), (10, 5), (12, 1), (12, 2)]
    assert sum(c for _, c in revisions) == 17
    latest = {r["window_start"].hour: r["count"] for r in latest_counts(log_rows, keys=()).collect()}
    assert latest == {10: 5, 12: 2}


def test_ingest_keeps_first_sighting_across_batches_and_restarts(spark, scratch):
    transport, table = f"{scratch}/topics", f"{scratch}/tweet"
    offset = 0
    for i, batch in enumerate(DELIVERIES):
        # Later sightings carry larger counters; the table must keep the first.
        batch = [dict(t, retweet_count=i) for t in batch]
        offset = _deliver(spark, transport, batch, offset)
        await_all(jobs.ingest(spark, "tweet", transport, table, f"{scratch}/rejects", f"{scratch}/ck"))
    rows = {r["id"]: r for r in read_table(spark, table).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[1]["retweet_count"] == 0 and rows[2]["retweet_count"] == 0 and rows[7]["retweet_count"] == 4
    assert rows[1]["user_id"] == 101


def test_ingest_picks_the_earliest_record_within_one_batch(spark, scratch):
    transport, table = f"{scratch}/topics", f"{scratch}/tweet"
    # Ten sightings of one id in a single delivery, counters rising.
    batch = [_tweet(1, 10, 1, retweet_count=n) for n in range(10)]
    records(spark, "tweet", batch).write.parquet(transport)
    await_all(jobs.ingest(spark, "tweet", transport, table, f"{scratch}/rejects", f"{scratch}/ck"))
    assert [r["retweet_count"] for r in read_table(spark, table).collect()] == [0]


def test_an_empty_topic_gives_empty_tables(spark, scratch):
    transport = f"{scratch}/topics"
    records(spark, "tweet", [_tweet(1, 10, 1)]).limit(0).coalesce(1).write.parquet(transport)
    await_all(jobs.ingest(spark, "tweet", transport, f"{scratch}/tweet", f"{scratch}/r1", f"{scratch}/ck1"))
    await_all(jobs.count_stream(spark, "tweet", transport, f"{scratch}/counts", f"{scratch}/r2", f"{scratch}/ck2"))
    assert read_table(spark, f"{scratch}/tweet").columns[:2] == ["id", "text"]
    assert read_table(spark, f"{scratch}/tweet").count() == 0
    assert latest_counts(read_table(spark, f"{scratch}/counts"), keys=()).count() == 0
    await_all([jobs.dedup_stream(spark, transport, "tweet", f"{scratch}/ids", f"{scratch}/ck3")])
    assert read_table(spark, f"{scratch}/ids").select("id", "user_id").count() == 0


def test_a_lost_changelog_is_an_error(spark, scratch):
    delta = spark.createDataFrame([], "count long, window_start timestamp, window_end timestamp")
    with pytest.raises(AnalysisException):
        add_to_changelog(delta, f"{scratch}/moved", 5)


def test_a_restart_without_its_table_is_an_error(spark, scratch):
    transport, changelog = f"{scratch}/topics", f"{scratch}/counts"
    records(spark, "tweet", [_tweet(1, 10, 1)]).write.parquet(transport)
    await_all(jobs.count_stream(spark, "tweet", transport, changelog, f"{scratch}/rejects", f"{scratch}/log"))
    records(spark, "tweet", [_tweet(2, 10, 1)], start_offset=9).write.mode("append").parquet(transport)
    with pytest.raises(FileNotFoundError):
        jobs.count_stream(spark, "tweet", transport, f"{scratch}/elsewhere", f"{scratch}/rejects", f"{scratch}/log")
    await_all(jobs.count_stream(spark, "tweet", transport, changelog, f"{scratch}/rejects", f"{scratch}/log"))
    assert latest_counts(read_table(spark, changelog), keys=()).agg({"count": "sum"}).first()[0] == 2


def test_ingest_equals_the_batch_answer(spark, data_dir, scratch):
    from feedflow.plans.layout import transport_path
    from feedflow.sources.topics import read_topic

    table = f"{scratch}/users"
    await_all(jobs.ingest(spark, "users", transport_path(data_dir), table, f"{scratch}/rejects", f"{scratch}/ck"))
    streamed = read_table(spark, table).drop("inserted_at")
    batch = first_entities(read_topic(spark, transport_path(data_dir), "users"), "users").drop("inserted_at")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_invalid_records_go_to_rejects_with_raw_text(spark, scratch):
    transport, table, rejects = f"{scratch}/topics", f"{scratch}/tweet", f"{scratch}/rejects"
    # Broken messages made up for the test.
    cut = '{"id": 4, "user": {"id": 104, "name": "cut off'
    batch = [_tweet(1, 10, 1), "{'id': 2}", None, "[1]", '{"text": "no id"}', _tweet(3, 10, 2, retweet_count="x"), cut]
    records(spark, "tweet", batch).write.parquet(transport)
    await_all(jobs.ingest(spark, "tweet", transport, table, rejects, f"{scratch}/ck"))
    assert sorted(r["id"] for r in read_table(spark, table).collect()) == [1, 3]
    raws = sorted((r["raw"] or "<null>") for r in spark.read.parquet(rejects).collect())
    assert raws == sorted(["{'id': 2}", "<null>", "[1]", '{"text": "no id"}', cut])


def test_unknown_topic_fails_before_any_query_starts(spark, scratch):
    import pytest

    before = len(spark.streams.active)
    with pytest.raises(ValueError):
        jobs.ingest(spark, "tweets", scratch, f"{scratch}/t", f"{scratch}/r", f"{scratch}/ck")
    with pytest.raises(ValueError):
        jobs.count_stream(spark, "user", scratch, f"{scratch}/t", f"{scratch}/r", f"{scratch}/ck")
    assert len(spark.streams.active) == before


def test_a_retried_micro_batch_writes_nothing_twice(spark, scratch):
    rows = records(spark, "retweet", [{"id": 1}, {"id": 2}]).select("partition", "offset")
    for _ in range(2):
        write_batch(rows, f"{scratch}/t", 0)
    write_batch(rows.limit(1), f"{scratch}/t", 1)
    assert read_table(spark, f"{scratch}/t").count() == 3


def test_watermarked_counts_emit_each_window_once_and_drop_late_rows(spark, scratch):
    transport, out = f"{scratch}/topics", f"{scratch}/counts"
    offset = 0
    for batch in DELIVERIES[:4]:
        offset = _deliver(spark, transport, batch, offset)
        await_all([jobs.window_counts_watermark_stream(spark, transport, "tweet", out, f"{scratch}/ck")])
    emitted = [(r["window_start"].hour, r["count"]) for r in spark.read.parquet(out).collect()]
    assert len(emitted) == len(set(w for w, _ in emitted))
    # 10:00 closes once the watermark (latest time minus 30 minutes) passes
    # 10:15, with three ids; the late id 6 is dropped, and 12:00 is still open.
    assert emitted == [(10, 3)]


def test_dedup_stream_emits_each_id_once_across_restarts(spark, scratch):
    transport, out = f"{scratch}/topics", f"{scratch}/ids"
    offset = 0
    for batch in DELIVERIES:
        offset = _deliver(spark, transport, batch, offset)
        await_all([jobs.dedup_stream(spark, transport, "tweet", out, f"{scratch}/ck")])
    ids = sorted(r["id"] for r in read_table(spark, out).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


def test_watermarked_dedup_keeps_one_of_each_close_repeat(spark, scratch):
    transport, out = f"{scratch}/topics", f"{scratch}/ids"
    records(spark, "tweet", DELIVERIES[0] + DELIVERIES[1]).write.parquet(transport)
    await_all([jobs.dedup_stream(spark, transport, "tweet", out, f"{scratch}/ck", watermark=("event_time", "30 minutes"))])
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4]


def test_split_malformed_separates_good_from_bad(spark):
    from feedflow.operators.entities import split_malformed
    from feedflow.schemas import TOPIC_SCHEMAS

    # An apostrophe inside a valid message, and a single-quoted one, both made up.
    recs = records(spark, "users", [{"id": 1, "name": "O'Made"}, "{'id': 2}"])
    good, bad = split_malformed(recs, TOPIC_SCHEMAS["users"])
    assert [r["m"]["name"] for r in good.collect()] == ["O'Made"]
    assert [r["raw"] for r in bad.collect()] == ["{'id': 2}"]


def test_preview_shows_a_stream_on_the_console(spark, scratch, capsys):
    from feedflow.streaming.sinks import preview
    from feedflow.sources.topics import read_topic

    records(spark, "tweet", [_tweet(1, 10, 1)]).write.parquet(f"{scratch}/topics")
    stream = read_topic(spark, f"{scratch}/topics", "tweet", streaming=True).selectExpr("CAST(value AS STRING) AS value")
    q = preview(stream, checkpoint=f"{scratch}/ck")
    q.awaitTermination()
    assert q.exception() is None
    assert sum(p["sink"]["numOutputRows"] for p in q.recentProgress) == 1
    assert preview(spark.createDataFrame([("a made-up row " * 5,)], "shown string")) is None
    assert "a made-up row " * 5 in capsys.readouterr().out


def test_stamped_rows_share_one_time_inside_the_run(spark, data_dir):
    import datetime as dt

    from feedflow.plans import topics

    before = dt.datetime.now(dt.timezone.utc).timestamp()
    rows = topics.stamp_inserted_at_query(spark, data_dir).selectExpr("unix_micros(inserted_at) AS t").collect()
    after = dt.datetime.now(dt.timezone.utc).timestamp()
    stamps = {r["t"] for r in rows}
    assert len(stamps) == 1 and None not in stamps
    assert before - 1 <= stamps.pop() / 1e6 <= after


def test_raw_feed_files_stream_through_the_split_once_each(spark, scratch):
    import json
    from pathlib import Path

    from feeds import status

    from feedflow.plans.feed import published_messages

    root = Path(scratch) / "feed"
    (root / "2020-03-02").mkdir(parents=True)

    def land(name, objs):
        # Invented feed files, one JSON status (or a broken line) per line.
        text = "\n".join(o if isinstance(o, str) else json.dumps(o) for o in objs) + "\n"
        (root / "2020-03-02" / name).write_text(text, encoding="utf-8")

    transport, ck = f"{scratch}/topics", f"{scratch}/ck"
    land("statuses-10-w00.jsonl", [status(1), "{oops", status(2, original=status(1))])
    await_all([jobs.split_feed_stream(spark, str(root), transport, ck, raw_files=True)])
    land("statuses-11-w00.jsonl", [status(3)])
    await_all([jobs.split_feed_stream(spark, str(root), transport, ck, raw_files=True)])
    got = sorted((r["file_name"], r["line_no"], r["topic"]) for r in published_messages(spark, transport).collect())
    f10, f11 = "2020-03-02/statuses-10-w00.jsonl", "2020-03-02/statuses-11-w00.jsonl"
    assert got == sorted([(f10, 0, "users"), (f10, 0, "tweet"), (f10, 2, "users"), (f10, 2, "tweet"),
                          (f10, 2, "retweet"), (f11, 0, "users"), (f11, 0, "tweet")])
    dead = [r["value"].decode() for r in spark.read.parquet(transport).where("topic = 'feed_rejects'").collect()]
    assert dead == ["{oops"]


def test_streamed_rejects_equal_the_batch_rejects(spark, data_dir, scratch):
    from oracle import spark_rows, sql_rows

    from feedflow.plans.layout import transport_path
    from feedflow.plans.sql import load

    rejects = f"{scratch}/rejects"
    await_all(jobs.ingest(spark, "tweet", transport_path(data_dir), f"{scratch}/t", rejects, f"{scratch}/ck"))
    got = sorted(spark_rows(spark.read.parquet(rejects).select("topic", "partition", "offset", "raw")), key=repr)
    _, expected = sql_rows(data_dir, load("topic_rejects"))
    assert got == sorted((r for r in expected if r[0] == "tweet"), key=repr)


def test_preview_shows_running_aggregates_in_complete_mode(spark, scratch):
    from feedflow.operators.windows import window_counts
    from feedflow.sources.topics import read_topic
    from feedflow.streaming.sinks import preview

    records(spark, "tweet", DELIVERIES[0]).write.parquet(f"{scratch}/topics")
    stream = read_topic(spark, f"{scratch}/topics", "tweet", streaming=True).selectExpr(
        "offset AS id", "timestamp AS created_at"
    )
    q = preview(window_counts(stream), mode="complete", sink="memory", name="running_counts", checkpoint=f"{scratch}/ck")
    q.awaitTermination()
    shown = [tuple(r) for r in spark.table("running_counts").collect()]
    stored = spark.read.parquet(f"{scratch}/topics").selectExpr("offset AS id", "timestamp AS created_at")
    assert shown and sorted(shown) == sorted(tuple(r) for r in window_counts(stored).collect())


def test_batch_dedup_needs_an_order_and_keeps_the_first(spark):
    import pytest

    from feedflow.operators.dedup import dedup_by_id

    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (2, 2, "b"), (None, 0, "n")], "id bigint, seq int, v string")
    assert sorted((r["id"], r["v"]) for r in dedup_by_id(df, order_by=["seq"]).collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        dedup_by_id(df)


def test_latest_counts_ignore_repeats_and_take_the_newest(spark):
    import datetime as dt

    from feedflow.operators.windows import latest_counts

    t = dt.datetime(2020, 3, 2, 10, 0)
    e = t + dt.timedelta(minutes=15)
    log_rows = spark.createDataFrame(
        [("tweet", 2, t, e), ("tweet", 3, t, e), ("tweet", 3, t, e), ("users", 1, t, e)],
        "topic string, count bigint, window_start timestamp, window_end timestamp",
    )
    got = {(r["topic"], r["count"]) for r in latest_counts(log_rows).collect()}
    assert got == {("tweet", 3), ("users", 1)}
