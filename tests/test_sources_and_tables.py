"""Connectors and stored-table jobs: transports, feed files, copies, merges."""

from __future__ import annotations

from pathlib import Path

import pytest
from feeds import feed_lines, status

from feedflow.plans import tables
from feedflow.plans.feed import published_messages, split_feed
from feedflow.plans.layout import stored
from feedflow.sources.feed import read_feed_files, read_feed_lines
from feedflow.sources.paths import stream_path
from feedflow.sources.tables import ParquetStore, read_table
from feedflow.sources.topics import KafkaTransport, read_topic, read_topics

F0 = "feed/2020-03-02/statuses-10-w00.jsonl"


def test_kafka_reads_every_topic_from_the_earliest_offset_with_headers():
    kafka = KafkaTransport("broker:9092", {"security.protocol": "SSL"})
    opts = kafka.source_options("tweet", "earliest")
    assert opts["subscribe"] == "tweet"
    assert opts["startingOffsets"] == "earliest"
    assert opts["includeHeaders"] == "true"
    assert opts["kafka.security.protocol"] == "SSL"
    assert kafka.sink_options()["kafka.bootstrap.servers"] == "broker:9092"


def test_unknown_topic_is_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        read_topic(spark, "/nowhere", "tweets")


def test_a_single_file_is_watched_through_a_one_file_glob():
    assert stream_path("/data/topic_records.parquet") == "/data/topic_records.parque[t]"
    assert stream_path("/data/topics") == "/data/topics"
    assert stream_path("/data/part-*.parquet") == "/data/part-*.parquet"


def test_split_publishes_every_message_and_rejects_once(spark, scratch):
    rows = [(F0, 0, status(1)), (F0, 1, status(2, original=status(1))), (F0, 2, "{oops")]
    transport = f"{scratch}/topics"
    split_feed(feed_lines(spark, rows), transport)
    counts = {r["topic"]: r["count"] for r in read_topics(spark, transport).groupBy("topic").count().collect()}
    assert counts == {"users": 2, "tweet": 2, "retweet": 1}
    dead = spark.read.parquet(transport).where("topic = 'feed_rejects'").collect()
    assert [r["value"].decode() for r in dead] == ["{oops"]
    got = sorted((r["line_no"], r["topic"]) for r in published_messages(spark, transport).collect())
    assert got == [(0, "tweet"), (0, "users"), (1, "retweet"), (1, "tweet"), (1, "users")]


def test_publishing_twice_doubles_the_records(spark, scratch):
    rows = [(F0, 0, status(1))]
    transport = f"{scratch}/topics"
    for _ in range(2):
        split_feed(feed_lines(spark, rows), transport)
    assert read_topic(spark, transport, "tweet").count() == 2


def test_raw_feed_files_give_exact_line_positions(spark, scratch):
    from pathlib import Path

    folder = Path(scratch) / "feed" / "2020-03-02"
    folder.mkdir(parents=True)
    # An invented feed file: a blank line and a final newline.
    (folder / "statuses-10-w00.jsonl").write_text('{"id": 1}\n\n{"id": 3}\n', encoding="utf-8")
    lines = read_feed_files(spark, f"{scratch}/feed").orderBy("line_no").collect()
    assert [(r["file_name"], r["line_no"], r["line"]) for r in lines] == [
        ("2020-03-02/statuses-10-w00.jsonl", 0, '{"id": 1}'),
        ("2020-03-02/statuses-10-w00.jsonl", 1, ""),
        ("2020-03-02/statuses-10-w00.jsonl", 2, '{"id": 3}'),
    ]


def test_feed_files_keep_their_names_whatever_the_folder(spark, scratch):
    folder = Path(scratch) / "feed" / "x y+1" / "feed"
    for name in ("feed/a.jsonl", "b c.txt"):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text('{"id": 1}\n')
    assert {r["file_name"] for r in read_feed_files(spark, str(folder)).collect()} == {"feed/a.jsonl", "b c.txt"}


def test_one_feed_file_is_read_by_many_tasks(spark, scratch):
    # Made up for the test: lines that hold other separators, and byte-order marks.
    lines = ["", "\r", "a\u2028b", "x" * 300, "\ufeff", "é\r\nf", "\x00", " "] * 40
    texts = {
        "plain": "\n".join(lines) + "\n",
        "open": "\n".join(lines) + "\nend",
        "marked": "\ufeff" + "\n".join(lines) + "\n",
        "marked-open": "\ufeff{}",
        "empty": "",
        "blank": "\n",
    }
    (Path(scratch) / "feed").mkdir()
    for name, text in texts.items():
        (Path(scratch) / "feed" / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        found = read_feed_files(spark, f"{scratch}/feed")
        assert found.rdd.getNumPartitions() > 20
        rows = found.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = [(name, n, line) for name, text in texts.items() for n, line in enumerate(text.removesuffix("\n").split("\n")) if text]
    assert sorted(map(tuple, rows)) == sorted(want)


def test_copy_appends_and_a_second_run_doubles(spark, data_dir, scratch):
    target = ParquetStore(scratch)
    source = stored(data_dir)
    n = read_table(spark, source, "users").count()
    report = tables.copy_table(spark, source, "users", target)
    assert report.started_at <= report.ended_at and "users_copy" in str(report)
    tables.copy_table(spark, source, "users", target)
    assert spark.read.parquet(target.location("users_copy")).count() == 2 * n


def test_overwrite_copy_replaces_earlier_rows(spark, data_dir, scratch):
    target = ParquetStore(scratch)
    tables.copy_table(spark, stored(data_dir), "tweet", target)
    tables.copy_table(spark, stored(data_dir), "tweet", target)
    tables.copy_table(spark, stored(data_dir), "tweet", target, mode="overwrite")
    copied = spark.read.parquet(target.location("tweet_copy"))
    source = read_table(spark, stored(data_dir), "tweet")
    assert copied.exceptAll(source).count() == 0 and source.exceptAll(copied).count() == 0


def test_unknown_table_is_rejected_before_any_query(spark, data_dir, scratch):
    with pytest.raises(ValueError):
        tables.copy_table(spark, stored(data_dir), "tweets", ParquetStore(scratch))
    with pytest.raises(ValueError):
        tables.count_table_windows(spark, stored(data_dir), "user")


def test_range_split_read_returns_every_row_once(spark, data_dir):
    split = read_table(spark, stored(data_dir), "retweet", partition_on="id", num_partitions=8)
    plain = read_table(spark, stored(data_dir), "retweet")
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_merge_adds_only_unknown_ids_and_replay_adds_nothing(spark, scratch):
    store = ParquetStore(scratch)
    base = spark.createDataFrame([(1, "a"), (None, "n"), (1, "a")], "id bigint, text string")
    base.write.parquet(store.location("t"))
    new = spark.createDataFrame([(1, "changed"), (2, "b")], "id bigint, text string")
    assert tables.merge_new_rows(spark, new, store, "t") == 1
    assert tables.merge_new_rows(spark, new, store, "t") == 0
    got = sorted((r["id"] or 0, r["text"]) for r in spark.read.parquet(store.location("t")).collect())
    assert got == [(0, "n"), (1, "a"), (1, "a"), (2, "b")]


def test_feed_lines_table_streams_from_a_single_file(spark, data_dir):
    from feedflow.plans.layout import feed_path

    assert read_feed_lines(spark, feed_path(data_dir), streaming=True).isStreaming


def test_approximate_counts_stay_within_their_bounds(spark, data_dir):
    from pyspark.sql import functions as F

    from feedflow.plans import topics
    from feedflow.plans.layout import transport_path

    keys = topics.valid_keys(read_topics(spark, transport_path(data_dir)))
    exact = {
        (r["topic"], r["w"]): r["n"]
        for r in keys.where("created_at IS NOT NULL")
        .groupBy("topic", F.window("created_at", "15 minutes").start.alias("w"))
        .agg(F.count_distinct("id").alias("n"))
        .collect()
    }
    approx = {(r["topic"], r["window_start"]): r["approx_count"] for r in topics.approx_window_counts(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for k, want in exact.items():
        assert abs(approx[k] - want) <= max(2, 0.05 * want)
    distinct = {r["topic"]: r["n"] for r in keys.groupBy("topic").agg(F.count_distinct("id").alias("n")).collect()}
    for r in topics.approx_distinct_ids(spark, data_dir).collect():
        assert abs(r["approx_ids"] - distinct[r["topic"]]) <= 0.03 * distinct[r["topic"]]


def test_kafka_min_partitions_splits_reads():
    assert KafkaTransport("b:9092", min_partitions=64).source_options("users", "earliest")["minPartitions"] == "64"
    assert "minPartitions" not in KafkaTransport("b:9092").source_options("users", "earliest")


def test_stream_to_a_parquet_store_lands_each_record_once(spark, scratch):
    from feeds import records

    from feedflow.sources.topics import read_topic
    from feedflow.streaming.sinks import await_all, read_table, stream_to_store

    records(spark, "tweet", [{"id": 1}, {"id": 2}]).write.parquet(f"{scratch}/topics")
    stream = read_topic(spark, f"{scratch}/topics", "tweet", streaming=True).select("partition", "offset")
    store = ParquetStore(f"{scratch}/db")
    await_all([stream_to_store(stream, store, "records", f"{scratch}/ck")])
    await_all([stream_to_store(stream, store, "records", f"{scratch}/ck")])
    assert read_table(spark, store.location("records")).count() == 2


def test_kafka_reader_options_pass_through():
    opts = KafkaTransport("b:9092", reader_options={"maxOffsetsPerTrigger": 1000}).source_options("tweet", "earliest")
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_backfill_writes_the_table_and_every_reject_from_one_decode(spark, data_dir, scratch):
    from oracle import assert_matches

    from feedflow.plans.feed import backfill
    from feedflow.plans.layout import feed_path
    from feedflow.plans.sql import load

    store = ParquetStore(scratch)
    backfill(read_feed_lines(spark, feed_path(data_dir)), "users", store, rejects_to=f"{scratch}/rejects")
    assert_matches(spark.read.parquet(f"{scratch}/rejects"), data_dir, load("feed_rejects"))
    assert_matches(spark.read.parquet(store.location("users")).drop("inserted_at"), data_dir, load("feed_users_entities"))
