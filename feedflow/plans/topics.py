"""Batch jobs over topic records: parse, flatten, validate, dedup and count.

These are the batch forms of what the streaming ingest and count jobs do,
and give the answers the streaming jobs must reproduce. "First" for a topic record means the
smallest ``(timestamp, partition, offset)``: produce time, then position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.dates import to_event_time as event_time
from feedflow.operators.dedup import first_by
from feedflow.operators.entities import (
    FLATTEN,
    MESSAGE_COL,
    entity_columns,
    invalid,
    parse_entity,
    parse_records,
    stamp_inserted_at,
    valid,
)
from feedflow.operators.windows import approx_distinct, approx_window_counts as approx_counts
from feedflow.operators.windows import flatten_window, window_counts as count_windows
from feedflow.plans.layout import transport_path
from feedflow.schemas import MESSAGE_KEYS, RECORD_ID, TABLE_COLUMNS, TOPIC_SCHEMAS, check_topic, narrow
from feedflow.session import use_utc
from feedflow.sources.topics import decode_records as decode, read_topic as subscribe, read_topics

RECORD_ORDER = ("timestamp", "partition", "offset")


def _records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    use_utc(spark)
    return subscribe(spark, transport_path(data_dir), topic)


def _all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topics(spark, transport_path(data_dir))


# --- jobs ---------------------------------------------------------------


def first_entities(records: DataFrame, topic: str) -> DataFrame:
    """Entity-table rows from one topic's records, first sighting wins.

    One row per distinct id among valid records, with the values of the
    record with the smallest ``(timestamp, partition, offset)``. This is the
    batch answer the streaming ingest must reproduce; ``inserted_at`` is the
    time of this run.
    """
    check_topic(topic)
    parsed = valid(parse_records(records, TOPIC_SCHEMAS[topic]))
    rows = parsed.select(*RECORD_ORDER, *entity_columns(topic))
    first = first_by(rows, ["id"], RECORD_ORDER).drop(*RECORD_ORDER)
    return stamp_inserted_at(first).select(*TABLE_COLUMNS[topic])


def topic_window_counts(records: DataFrame) -> DataFrame:
    """New entities per topic and 15-minute window from topic records.

    Each distinct valid id counts once per topic, at the ``created_at`` of its
    first record. Only ``id`` and ``created_at`` are decoded.
    """
    parsed = valid(parse_records(records, MESSAGE_KEYS))
    rows = parsed.select(
        "topic", *RECORD_ORDER, F.col(f"{MESSAGE_COL}.id").alias("id"),
        event_time(F.col(f"{MESSAGE_COL}.created_at")).alias("created_at"),
    )
    first = first_by(rows, ["topic", "id"], RECORD_ORDER)
    counts = flatten_window(count_windows(first, keys=["topic"]), keys=["topic"])
    return counts.select("topic", "window_start", "window_end", "count")


def valid_keys(records: DataFrame) -> DataFrame:
    """``(topic, id, created_at)`` of every valid record, repeats included."""
    parsed = valid(parse_records(records, MESSAGE_KEYS))
    return parsed.select(
        "topic",
        F.col(f"{MESSAGE_COL}.id").alias("id"),
        event_time(F.col(f"{MESSAGE_COL}.created_at")).alias("created_at"),
    )


# --- queries over a data folder ------------------------------------------


def parse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users-topic messages parsed with the 13-field account schema."""
    return parse_entity(_records(spark, data_dir, "users"), "users")


def parse_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet-topic messages parsed with the 8-field tweet schema."""
    return parse_entity(_records(spark, data_dir, "tweet"), "tweet")


def parse_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet-topic messages parsed with the 9-field retweet schema."""
    return parse_entity(_records(spark, data_dir, "retweet"), "retweet")


def flatten_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed tweets with the nested author replaced by ``user_id``."""
    return FLATTEN["tweet"](parse_tweet(spark, data_dir))


def flatten_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed retweets with ``user_id`` and ``original_id`` columns."""
    return FLATTEN["retweet"](parse_retweet(spark, data_dir))


def to_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet ``created_at`` text next to its UTC event time."""
    parsed = parse_retweet(spark, data_dir)
    return parsed.select(
        "partition", "offset", F.col("created_at").alias("created_at_raw"),
        event_time(F.col("created_at")).alias("created_at"),
    )


def stamp_inserted_at_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid users records stamped with the time of this run."""
    parsed = parse_users(spark, data_dir).select("partition", "offset", "id")
    return stamp_inserted_at(parsed)


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """First tweet record per id, by produce time then position."""
    schema = narrow(TOPIC_SCHEMAS["tweet"], ["id", "retweet_count"])
    parsed = valid(parse_records(_records(spark, data_dir, "tweet"), schema))
    rows = parsed.select(
        *RECORD_ORDER, F.col(f"{MESSAGE_COL}.id").alias("id"),
        F.col(f"{MESSAGE_COL}.retweet_count").alias("retweet_count"),
    )
    first = first_by(rows, ["id"], RECORD_ORDER)
    return first.select("id", "partition", "offset", "retweet_count")


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record's value as UTF-8 text."""
    records = decode(_all_records(spark, data_dir))
    return records.select("topic", "partition", "offset", "value")


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that cannot be parsed or carry no id, with raw text."""
    return invalid(parse_records(_all_records(spark, data_dir), RECORD_ID))


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New entities per topic and 15-minute window, from the topic records."""
    return topic_window_counts(_all_records(spark, data_dir))


def topic_window_counts_of(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """One topic's window counts as ``(count, window_start, window_end)``."""
    counts = topic_window_counts(_records(spark, data_dir, topic))
    return counts.select("count", "window_start", "window_end")


def approx_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct new entities per topic and window, from sketches."""
    return approx_counts(valid_keys(_all_records(spark, data_dir)))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct valid ids carried by each topic."""
    return approx_distinct(valid_keys(_all_records(spark, data_dir)))


def read_topic(spark: SparkSession, data_dir: str, topic: str = "tweet") -> DataFrame:
    """Every record of one topic, from the earliest offset, unchanged."""
    return _records(spark, data_dir, topic)
