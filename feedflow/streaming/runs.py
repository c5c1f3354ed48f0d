"""Streaming jobs run to completion over a data folder.

Each function streams a table of the data folder as a file source, runs the
job with an ``availableNow`` trigger in a new folder under the checkpoint
root, and returns what the job wrote. The topic records serve as a file
transport and the feed lines as a folder of feed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators.windows import latest_counts
from feedflow.plans.feed import published_messages
from feedflow.plans.layout import feed_path, transport_path
from feedflow.session import scratch_dir, use_utc
from feedflow.streaming import jobs, links
from feedflow.streaming.sinks import await_all, read_table


def _scratch(spark: SparkSession, label: str) -> str:
    use_utc(spark)
    return scratch_dir(spark, label)


def run_ingest(spark: SparkSession, transport: str, topic: str, out: str) -> DataFrame:
    """Run the ingest of ``topic`` into ``out``/<topic> and return the table."""
    table = f"{out}/{topic}"
    await_all(jobs.ingest(spark, topic, transport, table, f"{out}/rejects", f"{out}/checkpoint"))
    return read_table(spark, table)


def run_count_stream(spark: SparkSession, transport: str, topic: str, out: str) -> DataFrame:
    """Run the window count of ``topic``; return the latest count per window."""
    changelog = f"{out}/{topic}_window"
    await_all(jobs.count_stream(spark, topic, transport, changelog, f"{out}/rejects", f"{out}/checkpoint"))
    return latest_counts(read_table(spark, changelog), keys=()).select("count", "window_start", "window_end")


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table after streaming the users topic: one row per account."""
    return run_ingest(spark, transport_path(data_dir), "users", _scratch(spark, "ingest-users"))


def ingest_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweet table after streaming the tweet topic: one row per original."""
    return run_ingest(spark, transport_path(data_dir), "tweet", _scratch(spark, "ingest-tweet"))


def ingest_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retweet table after streaming the retweet topic: one row per retweet."""
    return run_ingest(spark, transport_path(data_dir), "retweet", _scratch(spark, "ingest-retweet"))


def count_stream_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest streamed counts of new accounts per window of account creation."""
    return run_count_stream(spark, transport_path(data_dir), "users", _scratch(spark, "count-users"))


def count_stream_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest streamed counts of new originals per window of their creation."""
    return run_count_stream(spark, transport_path(data_dir), "tweet", _scratch(spark, "count-tweet"))


def count_stream_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest streamed counts of new retweets per window of their creation."""
    return run_count_stream(spark, transport_path(data_dir), "retweet", _scratch(spark, "count-retweet"))


def feed_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest per-topic window counts after streaming the feed files."""
    out = _scratch(spark, "feed-counts")
    changelog = f"{out}/window_changelog"
    await_all([jobs.feed_window_counts_stream(spark, feed_path(data_dir), changelog, f"{out}/checkpoint")])
    latest = latest_counts(read_table(spark, changelog), keys=("topic",))
    return latest.select("topic", "window_start", "window_end", "count")


def split_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published by the streaming feed split, read back."""
    out = _scratch(spark, "split-stream")
    transport = f"{out}/topics"
    await_all([jobs.split_feed_stream(spark, feed_path(data_dir), transport, f"{out}/checkpoint")])
    return published_messages(spark, transport)


def read_statuses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses decoded from the feed files by the streaming reader."""
    out = _scratch(spark, "statuses-stream")
    table = f"{out}/statuses"
    await_all([jobs.read_statuses_stream(spark, feed_path(data_dir), table, f"{out}/rejects", f"{out}/checkpoint")])
    return read_table(spark, table)


def dedup_by_id_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet ids emitted once each by the streaming dedup, with their author."""
    out = _scratch(spark, "dedup-stream")
    await_all([jobs.dedup_stream(spark, transport_path(data_dir), "tweet", f"{out}/ids", f"{out}/checkpoint")])
    return read_table(spark, f"{out}/ids").select("id", "user_id")


def dedup_within_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet deliveries with repeats dropped inside a 30-minute watermark."""
    out = _scratch(spark, "dedup-watermark")
    await_all(
        [
            jobs.dedup_stream(
                spark,
                transport_path(data_dir),
                "retweet",
                f"{out}/ids",
                f"{out}/checkpoint",
                watermark=("event_time", "30 minutes"),
            )
        ]
    )
    return spark.read.parquet(f"{out}/ids").select("id", "user_id", "created_at", "partition", "offset")


def window_counts_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet window counts emitted once each behind a 30-minute watermark."""
    out = _scratch(spark, "counts-watermark")
    await_all(
        [jobs.window_counts_watermark_stream(spark, transport_path(data_dir), "retweet", f"{out}/counts", f"{out}/checkpoint")]
    )
    return spark.read.parquet(f"{out}/counts").select("count", "window_start", "window_end")


def console_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweet topic's raw records as text, as the console view shows them."""
    out = _scratch(spark, "console")
    await_all(
        [
            jobs.console_topic(
                spark, transport_path(data_dir), "tweet", sink="parquet", out=f"{out}/records", checkpoint=f"{out}/checkpoint"
            )
        ]
    )
    return spark.read.parquet(f"{out}/records")


def stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid retweet record appended once by the streaming table writer."""
    out = _scratch(spark, "stream-to-table")
    table = f"{out}/retweet_records"
    await_all([jobs.stream_valid_records(spark, transport_path(data_dir), "retweet", table, f"{out}/checkpoint")])
    return read_table(spark, table).select("partition", "offset", "id", F.col("created_at"))


def link_retweets_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retweet record with its original, if that came within an hour of it."""
    out = _scratch(spark, "link-retweets")
    transport = transport_path(data_dir)
    await_all([links.link_retweets(spark, transport, f"{out}/links", f"{out}/checkpoint")])
    return links.linked_retweets(spark, transport, f"{out}/links")
