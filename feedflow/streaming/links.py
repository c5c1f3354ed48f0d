"""Links retweets to their originals while both topics stream in.

An original is on its topic once for each retweet of it, so a popular one has many
records near each of its many retweets. The stream therefore looks up the first match
of a retweet instead of joining it with all. It appends a row when it finds a match,
another if an earlier one comes out of order, and one without a match once the watermark
shows that none can come. Its state holds only records of the last ``wait`` and
``lateness``. ``linked_retweets`` reads the table as one row per retweet.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedflow.operators.entities import MESSAGE_COL, parse_records, valid
from feedflow.schemas import LINK_VIEWS
from feedflow.session import use_rocksdb_state
from feedflow.sources.topics import read_topic
from feedflow.streaming.sinks import DEFAULT_TRIGGER

RETWEET = ("partition", "offset", "id", "user_id", "original_id")
MATCH = ("tweet_time", "tweet_partition", "tweet_offset", "original_user_id")
RETWEET_TYPE = "partition int, offset long, id long, user_id long, original_id long"
MATCH_TYPE = "tweet_time timestamp, tweet_partition int, tweet_offset long, original_user_id long"
#: A record in the state: its original's id, and the times between which it can match.
COLUMNS = {"key": str, "is_retweet": bool, "time": int, "first": int, "last": int, "partition": int, "offset": int, "record": str}
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _retweets(records: DataFrame) -> DataFrame:
    m = F.col(MESSAGE_COL)
    return valid(parse_records(records, LINK_VIEWS["retweet"])).select(
        "timestamp",
        "partition",
        "offset",
        m["id"].alias("id"),
        m["user"]["id"].alias("user_id"),
        m["retweeted_status"]["id"].alias("original_id"),
    )


def _originals(records: DataFrame) -> DataFrame:
    m = F.col(MESSAGE_COL)
    return valid(parse_records(records, LINK_VIEWS["tweet"])).select(
        m["id"].alias("tweet_id"),
        F.col("timestamp").alias("tweet_time"),
        F.col("partition").alias("tweet_partition"),
        F.col("offset").alias("tweet_offset"),
        m["user"]["id"].alias("original_user_id"),
    )


def _sides(retweets: DataFrame, originals: DataFrame, wait: str, groups: int) -> DataFrame:
    """Both sides in one shape: the times between which a record can match, and the record as JSON.

    Times are in microseconds. Records fall into ``groups`` by the original's id,
    and retweets that name none by their offset.
    """

    def side(rows: DataFrame, key: str, time: str, place: tuple[str, str], columns: tuple[str, ...], is_retweet: bool) -> DataFrame:
        spread = F.coalesce(F.xxhash64(F.when(F.col(key).isNotNull(), F.col(key))), F.lit(0))
        spread = F.when(F.col(key).isNull(), F.col(place[1])).otherwise(spread)
        return rows.select(
            F.pmod(spread, F.lit(groups)).cast("int").alias("group"),
            F.col(time).alias("timestamp"),
            F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"),
            F.lit(is_retweet).alias("is_retweet"),
            F.unix_micros(time).alias("time"),
            F.unix_micros(F.expr(f"{time} - interval {wait}")).alias("first"),
            F.unix_micros(F.expr(f"{time} + interval {wait}")).alias("last"),
            F.col(place[0]).cast("long").alias("partition"),
            F.col(place[1]).alias("offset"),
            F.to_json(F.struct(*columns), JSON_TIME).alias("record"),
        )

    return side(retweets, "original_id", "timestamp", ("partition", "offset"), RETWEET, True).union(
        side(originals, "tweet_id", "tweet_time", ("tweet_partition", "tweet_offset"), MATCH, False)
    )


def first_matches(retweets: pd.DataFrame, originals: pd.DataFrame) -> pd.DataFrame:
    """``retweets`` by ``first``, with the ``time`` and ``record`` of the first original that matches.

    That is the first by time, partition and offset of those with the same key
    between ``first`` and ``last``; both are null if there is none.
    """
    order = originals.sort_values(["time", "partition", "offset"]).drop_duplicates(["key", "time"])
    order = order.assign(found=order["record"], found_time=order["time"])[["key", "time", "found", "found_time"]]
    retweets = retweets.drop(columns=["found", "found_time"], errors="ignore").sort_values("first", kind="stable")
    out = pd.merge_asof(retweets, order.rename(columns={"time": "_time"}), left_on="first", right_on="_time", by="key", direction="forward")
    near = (out["_time"] <= out["last"]) & (out["key"] != "")
    return out.assign(found=out["found"].where(near, None), found_time=out["found_time"].where(near)).drop(columns="_time")


def _link(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Match one group's new and remembered records, and remember those still needed."""
    known = [pd.read_parquet(io.BytesIO(state.get[0]))] if state.exists else []
    rows = pd.concat([*known, *[frame.drop(columns=["group", "timestamp"]) for frame in frames]], ignore_index=True)
    rows = rows.reindex(columns=[*COLUMNS, "told"]).astype(COLUMNS)
    now = state.getCurrentWatermarkMs() * 1000
    originals = rows[~rows["is_retweet"]]
    retweets = first_matches(rows[rows["is_retweet"]], originals)
    over = retweets["found_time"].fillna(retweets["last"]) < now
    matched = retweets["found"].notna()
    tell = matched & (retweets["found"] != retweets["told"]) | ~matched & over
    if tell.any():
        yield pd.DataFrame({"retweet": retweets["record"][tell], "match": retweets["found"][tell]})
    waiting = retweets[~over]
    originals = originals[originals["last"] >= now]
    if len(waiting) or len(originals):
        kept = pd.concat([waiting.assign(told=waiting["found"]).drop(columns=["found", "found_time"]), originals])
        state.update((kept.to_parquet(index=False),))
        next_over = waiting["found_time"].fillna(waiting["last"]).min() if len(waiting) else originals["last"].max()
        state.setTimeoutTimestamp(int(max(next_over, now)) // 1000 + 1)
    elif state.exists:
        state.remove()


def link_retweets(
    spark: SparkSession,
    transport,
    table: str,
    checkpoint: str,
    wait: str = "1 hour",
    lateness: str = "1 minute",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    groups: int = 256,
) -> StreamingQuery:
    """Append each retweet record with the first original sent at most ``wait`` before or after it.

    Records may come up to ``lateness`` out of order. The file sink commits each
    micro-batch in its log, so a restart neither loses nor repeats rows. Originals
    are dealt into ``groups`` by id, each worked on at once; busier topics need more.
    A checkpoint keeps the number it was made with.
    """
    use_rocksdb_state(spark)
    sides = [read_topic(spark, transport, t, streaming=True, max_files_per_trigger=max_files_per_trigger) for t in ("retweet", "tweet")]
    retweets = _retweets(sides[0]).withWatermark("timestamp", lateness)
    originals = _originals(sides[1]).withWatermark("tweet_time", lateness)
    links = (
        _sides(retweets, originals, wait, groups)
        .groupBy("group")
        .applyInPandasWithState(
            _link, "retweet string, match string", "records binary", "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    retweet, match = F.from_json("retweet", RETWEET_TYPE), F.from_json("match", MATCH_TYPE, JSON_TIME)
    return (
        links.select(retweet.alias("retweet"), match.alias("match"))
        .select("retweet.*", "match.*")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start(table)
    )


def linked_retweets(spark: SparkSession, transport, table: str) -> DataFrame:
    """One row per retweet record, with the author of the first original that matches.

    Retweets that the stream still holds back count as not linked.
    """
    waiting = _retweets(read_topic(spark, transport, "retweet")).select(*RETWEET)
    rows = spark.read.parquet(table).unionByName(waiting, allowMissingColumns=True)
    match = F.when(F.col("tweet_offset").isNotNull(), F.struct(*MATCH))
    first = rows.groupBy(*RETWEET).agg(F.min(match).alias("match"))
    return first.select(*RETWEET, F.col("match").isNotNull().alias("linked"), F.col("match.original_user_id"))
