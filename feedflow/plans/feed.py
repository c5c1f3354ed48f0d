"""Batch jobs over the raw feed: split, backfill, counts and inspections.

Every job decodes each feed line once with a strict JSON reader. Lines that
are not statuses are set aside with their raw text; the rest are routed to
the three topics. "First sighting" of an entity means the sighting from the
smallest ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.functions.dates import parse_feed_date
from feedflow.operators import routing
from feedflow.operators.components import connected_components
from feedflow.operators.dedup import first_by
from feedflow.operators.entities import stamp_inserted_at
from feedflow.operators.statuses import (
    STATUS_COL,
    is_retweet,
    parse_lines,
    read_statuses as decode_statuses,
    reject_reasons as count_reasons,
    rejects,
    statuses,
)
from feedflow.operators.whole_messages import route_whole_lines
from feedflow.operators.windows import flatten_window, window_counts
from feedflow.plans.layout import feed_path
from feedflow.schemas import (
    AUTHOR_MESSAGE,
    AUTHOR_VIEW,
    ENTITY_ORIGINAL_FIELDS,
    ENTITY_VIEWS,
    FEED_REJECTS_TOPIC,
    FOLLOWER_VIEW,
    ORIGINAL_VIEW,
    ORIGINAL_VIEW_FIELDS,
    RECORD_ID,
    REPLY_FIELDS,
    REPLY_VIEW,
    STATUS_KEYS,
    STATUS_VIEW,
    TABLE_COLUMNS,
    TAGGED_FIELDS,
    TAGGED_VIEW,
    TOPICS,
    check_topic,
)
from feedflow.session import scratch_dir, stored, use_utc
from feedflow.sources.feed import read_feed_lines
from feedflow.sources.tables import ParquetStore, write_table
from feedflow.sources.topics import header_value, publish, read_topics

FEED_ORDER = ("file_name", "line_no")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed_lines(spark, feed_path(data_dir))


# --- jobs ---------------------------------------------------------------


def split_feed(lines: DataFrame, transport, all_fields: bool = False) -> None:
    """Split feed lines into topic messages and publish them.

    Messages carry the fields that the topics' schemas know, or with ``all_fields``
    everything the feed has, unchanged but for the normalised dates.

    Each message carries headers naming its feed line. Lines that are not
    statuses go, with their raw text, to the ``feed_rejects`` topic, so the
    split never stops on bad input. One pass over the lines feeds all four
    topics.
    """
    routed = route_whole_lines(lines) if all_fields else routing.route_lines(parse_lines(lines))
    publish(routing.with_provenance(routed), transport)


def published_messages(spark: SparkSession, transport, topics=TOPICS) -> DataFrame:
    """Messages on a transport written by ``split_feed``, with their feed line:
    ``(file_name, line_no, topic, value)``."""
    records = read_topics(spark, transport, topics)
    return records.select(
        header_value("file_name").alias("file_name"),
        header_value("line_no").cast("bigint").alias("line_no"),
        "topic",
        F.col("value").cast("string").alias("value"),
    )


def entity_rows(found: DataFrame, topic: str) -> DataFrame:
    """First-sighting rows of one entity table, from decoded statuses."""
    s = F.col(STATUS_COL)
    if topic == "users":
        found = found.where(s["user"].isNotNull())
        entity = s["user"]
        extra = {}
    elif topic == "tweet":
        entity = routing.original_of(ENTITY_ORIGINAL_FIELDS)
        extra = {"user_id": entity["user"]["id"]}
    else:
        found = found.where(is_retweet())
        entity = s
        extra = {"user_id": s["user"]["id"], "original_id": s["retweeted_status"]["id"]}
    cols = []
    for name in TABLE_COLUMNS[topic]:
        if name == "inserted_at":
            continue
        if name == "created_at":
            cols.append(parse_feed_date(entity["created_at"]).alias(name))
        elif name in extra:
            cols.append(extra[name].alias(name))
        else:
            cols.append(entity[name].alias(name))
    rows = found.select(*FEED_ORDER, *cols).where(F.col("id").isNotNull())
    first = first_by(rows, ["id"], FEED_ORDER).drop(*FEED_ORDER)
    return stamp_inserted_at(first).select(*TABLE_COLUMNS[topic])


def backfill(
    lines: DataFrame, topic: str, store, rejects_to: str | None = None, mode: str = "errorifexists"
) -> None:
    """Build one entity table from the feed in a single batch.

    One row per distinct id, with the values of its first sighting; counters
    therefore freeze at that sighting. ``tweet`` includes originals seen only
    inside retweets; ``users`` holds only top-level authors. The table is
    written to ``store`` with ``mode`` (by default the table must not exist
    yet; pass ``"overwrite"`` to replace it); rejected lines are appended to
    ``rejects_to``.
    """
    check_topic(topic)
    found = statuses(parse_lines(lines, ENTITY_VIEWS[topic]))
    write_table(entity_rows(found, topic), store, topic, mode=mode)
    if rejects_to is not None:
        # A second scan that decodes the id alone; keeping the decoded feed for
        # both outputs would fill the executors' disks.
        rejects(parse_lines(lines, RECORD_ID)).write.mode("append").parquet(rejects_to)


def statuses_of(lines: DataFrame, rejects_to: str) -> DataFrame:
    """The statuses of the feed; other lines are appended, as they are, to ``rejects_to``.

    The rejects come from a scan of their own that decodes no more than the id.
    """
    rejects(parse_lines(lines, RECORD_ID)).write.mode("append").parquet(rejects_to)
    found, _ = decode_statuses(lines, STATUS_VIEW)
    return found


def feed_window_counts_of(lines: DataFrame) -> DataFrame:
    """New entities per topic and 15-minute window, from feed lines.

    Each distinct id counts once per topic, at the creation time of its first
    sighting. Only the fields that say which entities a status carries are
    decoded.
    """
    sightings = routing.entity_sightings(statuses(parse_lines(lines, STATUS_KEYS)))
    first = first_by(sightings, ["topic", "id"], FEED_ORDER)
    counts = flatten_window(window_counts(first, keys=["topic"]), keys=["topic"])
    return counts.select("topic", "window_start", "window_end", "count")


def topic_message_counts_of(lines: DataFrame) -> DataFrame:
    """Messages the split sends to each topic; all three rows always appear."""
    s = F.col(STATUS_COL)
    totals = statuses(parse_lines(lines, STATUS_KEYS)).agg(
        F.count_if(s["user"].isNotNull()).alias("users"),
        F.count(F.lit(1)).alias("tweet"),
        F.count_if(is_retweet()).alias("retweet"),
    )
    return totals.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(t).alias("topic"), F.col(t).cast("bigint").alias("messages")) for t in TOPICS]
            )
        )
    )


def reply_threads_of(lines: DataFrame) -> DataFrame:
    """``id, thread_id``: each original of the feed with the least id of its conversation.

    Replies connect two ids, in either direction and over any number of steps, even if
    the answered status never appears; all sightings of an original count. An original
    without replies is its own conversation.
    """
    original = routing.original_of(REPLY_FIELDS)
    replies = statuses(parse_lines(lines, REPLY_VIEW)).select(original["id"].alias("id"), original["in_reply_to_status_id"].alias("to"))
    replies = stored(replies.where("id is not null").distinct(), "replies")
    roots = connected_components(replies.where(F.col("to").isNotNull()).toDF("a", "b"))
    threads = replies.select("id").distinct().join(roots.withColumnRenamed("node", "id"), "id", "left")
    return threads.select("id", F.coalesce("root", "id").alias("thread_id"))


def hashtags(original) -> "F.Column":
    """The distinct hashtags of an original, in lower case.

    A truncated original has its full list in ``extended_tweet``. What isn't an object
    with a non-empty ``text`` string in a list is left out.
    """
    full = original["extended_tweet"]
    found = F.when(full.isNotNull(), full["entities"]["hashtags"]).otherwise(original["entities"]["hashtags"])
    texts = F.transform(F.try_variant_get(found, "$", "array<variant>"), lambda tag: F.try_variant_get(tag, "$.text", "variant"))
    texts = F.filter(texts, lambda text: F.schema_of_variant(text) == "STRING")
    names = F.transform(texts, lambda text: F.lower(F.variant_get(text, "$", "string")))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def hashtag_trends_of(lines: DataFrame) -> DataFrame:
    """New originals that carry each hashtag, per 15-minute window of their creation.

    An original counts once, with the hashtags and date of its first sighting.
    """
    original = routing.original_of(TAGGED_FIELDS)
    found = statuses(parse_lines(lines, TAGGED_VIEW)).select(
        *FEED_ORDER, original["id"].alias("id"), parse_feed_date(original["created_at"]).alias("created_at"), hashtags(original).alias("tags")
    )
    first = first_by(found.where(F.col("id").isNotNull()), ["id"], FEED_ORDER)
    tagged = first.select("id", "created_at", F.explode("tags").alias("hashtag"))
    counts = flatten_window(window_counts(tagged, keys=["hashtag"]), keys=["hashtag"])
    return counts.select("hashtag", "window_start", "window_end", F.col("count").alias("tweets"))


# --- queries over a data folder ------------------------------------------


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line decoded as one status; the others go to a rejects table."""
    lines = _lines(spark, data_dir)
    return statuses_of(lines, f"{scratch_dir(spark, 'read-statuses')}/{FEED_REJECTS_TOPIC}")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not statuses, with their raw text."""
    return rejects(parse_lines(_lines(spark, data_dir), STATUS_KEYS))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines per reason: blank, not_json, not_object, no_id."""
    return count_reasons(feed_rejects(spark, data_dir))


def route_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which entity each status sends to each topic."""
    return routing.route_statuses(statuses(parse_lines(_lines(spark, data_dir), STATUS_KEYS)))


def extract_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-level author of every status, repeats included."""
    return routing.extract_users(statuses(parse_lines(_lines(spark, data_dir), AUTHOR_VIEW)))


def extract_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the statuses that are retweets."""
    return routing.extract_retweets(statuses(parse_lines(_lines(spark, data_dir), STATUS_KEYS)))


def extract_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One original per status: the embedded one for a retweet, else the status."""
    lines = _lines(spark, data_dir)
    return routing.extract_tweets(statuses(parse_lines(lines, ORIGINAL_VIEW)), ORIGINAL_VIEW_FIELDS)


def normalize_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status dates next to their normalised UTC text."""
    return routing.normalized_dates(statuses(parse_lines(_lines(spark, data_dir), STATUS_KEYS)))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status author as the JSON message the users topic carries."""
    return routing.encode_users(statuses(parse_lines(_lines(spark, data_dir), AUTHOR_MESSAGE)))


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages the split sends to each topic (2N + R in all)."""
    return topic_message_counts_of(_lines(spark, data_dir))


def feed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New accounts, originals and retweets per 15-minute window, from the feed."""
    return feed_window_counts_of(_lines(spark, data_dir))


def split_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed onto a new file transport and read the messages back."""
    lines = _lines(spark, data_dir)
    transport = f"{scratch_dir(spark, 'split-feed')}/topics"
    split_feed(lines, transport)
    return published_messages(spark, transport)


def split_feed_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``split_feed_messages``, with every field of each status in its messages."""
    lines = _lines(spark, data_dir)
    transport = f"{scratch_dir(spark, 'split-all-fields')}/topics"
    split_feed(lines, transport, all_fields=True)
    return published_messages(spark, transport)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the split's messages once to an empty transport; records read
    back per topic."""
    lines = _lines(spark, data_dir)
    transport = f"{scratch_dir(spark, 'publish')}/topics"
    msgs = routing.messages(statuses(parse_lines(lines)))
    publish(routing.with_provenance(msgs), transport)
    records = read_topics(spark, transport)
    return records.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every original of the feed with its conversation."""
    return reply_threads_of(_lines(spark, data_dir))


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """New originals per hashtag and 15-minute window."""
    return hashtag_trends_of(_lines(spark, data_dir))


def _backfill_query(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    out = scratch_dir(spark, f"backfill-{topic}")
    store = ParquetStore(out)
    backfill(lines, topic, store, rejects_to=f"{out}/{FEED_REJECTS_TOPIC}")
    return spark.read.parquet(store.location(topic))


def backfill_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table built from the feed: one row per account."""
    return _backfill_query(spark, data_dir, "users")


def backfill_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweet table built from the feed: one row per original."""
    return _backfill_query(spark, data_dir, "tweet")


def backfill_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retweet table built from the feed: one row per retweet."""
    return _backfill_query(spark, data_dir, "retweet")


# --- feed audits ------------------------------------------------------------

# Feed files are hourly: feed/<yyyy-MM-dd>/statuses-<HH>-<writer>.jsonl.
FEED_FILE_HOUR = r"(\d{4}-\d{2}-\d{2})/statuses-(\d{2})-"


def file_hour(file_name) -> "F.Column":
    """The start of the hour a feed file covers, from its name (null if the
    name does not follow the hourly pattern)."""
    day = F.regexp_extract(file_name, FEED_FILE_HOUR, 1)
    hour = F.regexp_extract(file_name, FEED_FILE_HOUR, 2)
    return F.when(day != "", F.try_to_timestamp(F.concat(day, F.lit(" "), hour, F.lit(" +0000")), F.lit("yyyy-MM-dd HH Z")))


def feed_lateness_of(lines: DataFrame) -> DataFrame:
    """Status lines per whole hours between the status's creation hour and the
    hour of the file it sits in.

    A watermark shorter than the delays seen here would drop those lines
    from a streaming count. Lines whose date or file hour cannot be read are
    counted under a null delay.
    """
    s = F.col(STATUS_COL)
    found = statuses(parse_lines(lines, STATUS_KEYS))
    created = F.date_trunc("hour", parse_feed_date(s["created_at"]))
    delay = F.floor((F.unix_seconds(file_hour(F.col("file_name"))) - F.unix_seconds(created)) / 3600).cast("bigint")
    return found.groupBy(delay.alias("delay_hours")).agg(F.count(F.lit(1)).alias("lines"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late status lines arrive: lines per hour of delay behind their creation."""
    return feed_lateness_of(_lines(spark, data_dir))


def follower_growth_of(lines: DataFrame) -> DataFrame:
    """Followers of each account at the end of each UTC day it was seen, and the change.

    A status shows its author and, if it is a retweet, the original's author, both as
    they were when the status was created. The day's latest sighting counts, the largest
    of several at that time; ``change`` is null on an account's first day. Each account's
    sightings are reduced to one row a day before they are shuffled.
    """
    use_utc(lines.sparkSession)
    s = F.col(STATUS_COL)
    shown = statuses(parse_lines(lines, FOLLOWER_VIEW)).select(
        parse_feed_date(s["created_at"]).alias("seen_at"),
        F.explode(F.array(s["user"], s["retweeted_status"]["user"])).alias("user"),
    )
    shown = shown.where("seen_at is not null and user.id is not null and user.followers_count is not null")
    daily = shown.groupBy(F.col("user.id").alias("user_id"), F.to_date("seen_at").alias("day")).agg(
        F.max(F.struct("seen_at", "user.followers_count")).alias("last")
    )
    followers = F.col("last.followers_count")
    before = F.lag(followers).over(Window.partitionBy("user_id").orderBy("day"))
    return daily.select("user_id", "day", followers.alias("followers"), (followers - before).alias("change"))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's followers from day to day, from all its sightings in the feed."""
    return follower_growth_of(_lines(spark, data_dir))


def rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines per feed file and reason, to find the sources of junk."""
    from feedflow.functions.json import reject_reason

    rejected = feed_rejects(spark, data_dir)
    return rejected.groupBy("file_name", reject_reason("line").alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
