"""Batch jobs over stored entity tables: copy, count, audit, clean, merge."""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.operators.entities import MESSAGE_COL, parse_records, valid
from feedflow.operators.integrity import (
    first_inserted,
    orphan_retweet_originals as dangling_originals,
    orphan_tweet_authors as dangling_authors,
)
from feedflow.operators.windows import flatten_window, latest_counts as newest_revisions, window_counts
from feedflow.plans.layout import WINDOW_LOG, WINDOW_REVISIONS, stored, table_path, transport_path
from feedflow.plans.topics import first_entities
from feedflow.schemas import TOPIC_SCHEMAS, check_table, narrow
from feedflow.session import scratch_dir, use_utc
from feedflow.sources.tables import ParquetStore, read_table as scan_table, write_table
from feedflow.sources.topics import read_topic

log = logging.getLogger(__name__)

WRITE_MODES = ("append", "overwrite")


@dataclass(frozen=True)
class CopyReport:
    """What a table copy did and when."""

    table: str
    target: str
    mode: str
    started_at: datetime
    ended_at: datetime


# --- jobs ---------------------------------------------------------------


def copy_table(spark: SparkSession, source, table: str, target, mode: str = "append") -> CopyReport:
    """Copy stored table ``table`` to ``<table>_copy`` in one batch.

    The default mode appends, creating the target if missing, so a second run
    holds every row twice; ``overwrite`` replaces the target with exactly one
    copy. The table name and mode are checked before any query starts. The
    copy is a scan feeding a write with no shuffle, so it scales with the
    number of input splits.
    """
    check_table(table)
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {', '.join(WRITE_MODES)}")
    started = datetime.now(timezone.utc)
    write_table(scan_table(spark, source, table), target, f"{table}_copy", mode=mode)
    report = CopyReport(table, f"{table}_copy", mode, started, datetime.now(timezone.utc))
    log.info("copy finished: %s", json.dumps(asdict(report), default=datetime.isoformat))
    return report


def count_table_windows(spark: SparkSession, store, table: str) -> DataFrame:
    """Stored rows per 15-minute window of ``created_at``, as a batch query.

    No deduplication: a repeated row counts each time. Rows with a null id or
    a null time are not counted.
    """
    check_table(table)
    rows = scan_table(spark, store, table).select("id", "created_at")
    return flatten_window(window_counts(rows.where(F.col("id").isNotNull())))


def merge_new_rows(spark: SparkSession, new_rows: DataFrame, store: ParquetStore, table: str) -> int:
    """Add to ``table`` the rows of ``new_rows`` whose id it does not hold yet.

    Stored rows are never rewritten: an id already stored keeps its values,
    and rows are only appended, so replaying the same input adds nothing.
    Which ids are new is one aggregation per id over the new rows and the
    stored ids together (a union, not a join), combined map-side before the
    shuffle; the result is staged before it is appended, so the table is not
    read while it is being written. Returns the number of rows added.
    """
    payload = [c for c in new_rows.columns if c != "id"]
    row_type = new_rows.select(F.struct(*payload).alias("r")).schema["r"].dataType
    candidates = new_rows.where(F.col("id").isNotNull()).select(
        "id", F.struct(*payload).alias("_row"), F.lit(False).alias("_known")
    )
    stored_ids = spark.read.parquet(store.location(table)).where(F.col("id").isNotNull()).select(
        "id", F.lit(None).cast(row_type).alias("_row"), F.lit(True).alias("_known")
    )
    merged = candidates.unionByName(stored_ids).groupBy("id").agg(
        F.min("_row").alias("_row"), F.max("_known").alias("_known")
    )
    fresh = merged.where(~F.col("_known") & F.col("_row").isNotNull()).select("id", "_row.*").select(*new_rows.columns)
    staging = f"{store.location(table)}-staging-{uuid.uuid4().hex[:12]}"
    fresh.write.parquet(staging)
    staged = spark.read.parquet(staging)
    added = staged.count()
    if added:
        columns = spark.read.parquet(store.location(table)).columns
        staged.select(*columns).write.mode("append").parquet(store.location(table))
    return added


COUNTERS = ("retweet_count", "favorite_count")


def refresh_counters(spark: SparkSession, records: DataFrame, store, target, table: str = "tweet") -> None:
    """Write ``table`` of ``store`` to ``target`` with each counter at the largest value seen.

    Ingest freezes counters at the first sighting; here every valid record of the topic
    counts. Largest values need no order and stay the same when taken again, so late or
    repeated records and second runs do no harm. Rows keep their other columns; rows
    without an id and repeated rows stay. Records are reduced to one row an id first.
    """
    schema = narrow(TOPIC_SCHEMAS[check_table(table)], ["id", *COUNTERS])
    message = valid(parse_records(records, schema)).select(f"{MESSAGE_COL}.*")
    seen = message.groupBy("id").agg(*[F.max(name).alias(f"_{name}") for name in COUNTERS])
    rows = scan_table(spark, store, table)
    # Rows without an id match nothing; in the join they would all go to one task.
    matched = rows.where(F.col("id").isNotNull()).join(seen, "id", "left")
    fresh = {name: F.greatest(name, f"_{name}") for name in COUNTERS}
    fresh_rows = matched.select(*[fresh.get(name, F.col(name)).alias(name) for name in rows.columns])
    write_table(fresh_rows.unionByName(rows.where(F.col("id").isNull())), target, table, mode="errorifexists")


# --- queries over a data folder ------------------------------------------


def _copy_query(spark: SparkSession, data_dir: str, table: str, runs: int = 1, mode: str = "append") -> DataFrame:
    use_utc(spark)
    target = ParquetStore(scratch_dir(spark, f"copy-{table}"))
    for _ in range(runs):
        copy_table(spark, stored(data_dir), table, target, mode=mode)
    return spark.read.parquet(target.location(f"{table}_copy"))


def copy_table_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored users table copied once into an empty users_copy."""
    return _copy_query(spark, data_dir, "users")


def copy_table_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tweet table copied once into an empty tweet_copy."""
    return _copy_query(spark, data_dir, "tweet")


def copy_table_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored retweet table copied once into an empty retweet_copy."""
    return _copy_query(spark, data_dir, "retweet")


def copy_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """tweet_copy after two overwriting copies: exactly one copy of the source."""
    return _copy_query(spark, data_dir, "tweet", runs=2, mode="overwrite")


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored retweet table read in parallel, by ranges of id from a database; every row once."""
    use_utc(spark)
    return scan_table(spark, stored(data_dir), "retweet", partition_on="id", num_partitions=8)


def count_table_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored account rows per 15-minute window of account creation."""
    use_utc(spark)
    return count_table_windows(spark, stored(data_dir), "users")


def count_table_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tweet rows per 15-minute window of creation."""
    use_utc(spark)
    return count_table_windows(spark, stored(data_dir), "tweet")


def count_table_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored retweet rows per 15-minute window of creation."""
    use_utc(spark)
    return count_table_windows(spark, stored(data_dir), "retweet")


def stored_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tweet table with one row per id, the first one inserted."""
    use_utc(spark)
    return first_inserted(scan_table(spark, stored(data_dir), "tweet"))


def orphan_tweet_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet authors missing from the stored users table."""
    use_utc(spark)
    store = stored(data_dir)
    return dangling_authors(scan_table(spark, store, "tweet"), scan_table(spark, store, "users"))


def orphan_retweet_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweeted originals missing from the stored tweet table."""
    use_utc(spark)
    store = stored(data_dir)
    return dangling_originals(scan_table(spark, store, "retweet"), scan_table(spark, store, "tweet"))


def latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current window counts from the window changelog: newest revision each."""
    use_utc(spark)
    log_rows = spark.read.parquet(table_path(data_dir, WINDOW_LOG))
    return newest_revisions(log_rows).select("topic", "window_start", "window_end", "count")


def upsert_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tweet table merged twice with the tweet topic's new rows.

    A copy of the stored table takes the rows a tweet ingest would write for
    ids it does not hold yet; the second merge replays the same input and
    adds nothing.
    """
    use_utc(spark)
    target = ParquetStore(scratch_dir(spark, "upsert"))
    copy_table(spark, stored(data_dir), "tweet", target)
    new_rows = first_entities(read_topic(spark, transport_path(data_dir), "tweet"), "tweet")
    for _ in range(2):
        merge_new_rows(spark, new_rows, target, "tweet_copy")
    return spark.read.parquet(target.location("tweet_copy"))


def refresh_tweet_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tweet table with counters brought up to date from the tweet topic."""
    use_utc(spark)
    target = ParquetStore(scratch_dir(spark, "refresh-counters"))
    refresh_counters(spark, read_topic(spark, transport_path(data_dir), "tweet"), stored(data_dir), target)
    return spark.read.parquet(target.location("tweet"))


# --- stored-table audits -----------------------------------------------------


def table_repeats(spark: SparkSession, store, table: str) -> DataFrame:
    """How one stored table was written: ``rows``; ``repeated_rows``, the rows
    that repeat an earlier row exactly (retried writes); ``reinserted_ids``,
    ids written again at a later time (restarts that lost their dedup
    state); and ``null_id_rows``.
    """
    check_table(table)
    df = scan_table(spark, store, table)
    # One chain of aggregations, each combined map-side before its shuffle:
    # identical rows, then writes (id, inserted_at), then ids, then totals.
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    writes = copies.groupBy("id", "inserted_at").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated")
    )
    ids = writes.groupBy("id").agg(
        F.sum("rows").alias("rows"), F.sum("repeated").alias("repeated"), F.count(F.lit(1)).alias("writes")
    )
    totals = ids.agg(
        F.sum("rows").alias("rows"),
        F.sum("repeated").alias("repeated_rows"),
        F.count_if(F.col("id").isNotNull() & (F.col("writes") > 1)).alias("reinserted_ids"),
        F.sum(F.when(F.col("id").isNull(), F.col("rows"))).alias("null_id_rows"),
    )
    return totals.select(
        F.lit(table).alias("table"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "repeated_rows", "reinserted_ids", "null_id_rows")],
    )


def stored_table_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried writes and forgotten-state restarts in each stored entity table."""
    use_utc(spark)
    store = stored(data_dir)
    users, tweet, retweet = (table_repeats(spark, store, t) for t in ("users", "tweet", "retweet"))
    return users.unionByName(tweet).unionByName(retweet)


def changelog_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """What summing a window changelog would overcount, per topic.

    ``windows``, ``revisions`` and exactly ``repeated_revisions``; the sum of
    every revision's count next to ``latest_total``, the sum of each window's
    newest (largest) count, which is the true number of new entities.
    """
    use_utc(spark)
    log_rows = spark.read.parquet(table_path(data_dir, WINDOW_LOG))
    per_window = log_rows.groupBy("topic", "window_start").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct("count", "window_end").alias("distinct_revisions"),
        F.sum("count").alias("summed"),
        F.max("count").alias("latest"),
    )
    return per_window.groupBy("topic").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("revisions").alias("revisions"),
        F.sum(F.col("revisions") - F.col("distinct_revisions")).alias("repeated_revisions"),
        F.sum("summed").alias("summed_count"),
        F.sum("latest").alias("latest_total"),
    )


def changelog_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes whose count is below an earlier write of the same window.

    Such windows were counted anew after a restart that lost its state; for
    them the largest revision is not the latest. ``earlier_max`` is the largest
    count written before. Of two writes at one time neither is earlier, and
    writes without a time are left out.
    """
    use_utc(spark)
    keys = ["topic", "window_start", "window_end"]
    writes = spark.read.parquet(table_path(data_dir, WINDOW_REVISIONS)).where("written_at is not null")
    writes = writes.select(*keys, "written_at", "count").distinct()
    earlier = Window.partitionBy(*keys).orderBy(F.unix_micros("written_at")).rangeBetween(Window.unboundedPreceding, -1)
    return writes.withColumn("earlier_max", F.max("count").over(earlier)).where("count < earlier_max")


def most_retweeted(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` originals with the most distinct retweets, ties to the smaller id.

    Author and text come from the stored original and are null where it was
    never stored. Only the ``k`` ranked ids are broadcast.
    """
    use_utc(spark)
    store = stored(data_dir)
    retweets = scan_table(spark, store, "retweet").where("id is not null and original_id is not null")
    order = [F.desc("retweets"), F.asc("original_id")]
    top = (
        retweets.groupBy("original_id")
        .agg(F.count_distinct("id").alias("retweets"), F.count_distinct("user_id").alias("accounts"))
        .orderBy(*order)
        .limit(k)
    )
    originals = (
        scan_table(spark, store, "tweet")
        .join(F.broadcast(top.select(F.col("original_id").alias("id"))), "id", "left_semi")
        .groupBy(F.col("id").alias("original_id"))
        .agg(F.min("user_id").alias("user_id"), F.min("text").alias("text"))
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.join(originals, "original_id", "left").select(
        "rank", "original_id", "retweets", "accounts", "user_id", "text"
    )
