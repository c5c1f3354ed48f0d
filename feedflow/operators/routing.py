"""Fanning statuses out to the three topics.

Each status yields a ``users`` message (its author's account, when the
status has one), a ``tweet`` message (the embedded original for a retweet,
otherwise the status itself) and, for a retweet, a ``retweet`` message (the
whole status). N statuses with R retweets give 2N + R messages, less the
statuses without an author.

The fan-out is a generator over a per-row array, so it runs inside the scan
stage with no shuffle. Dates are normalised on the message (UTC,
``yyyy-MM-dd HH:mm:ss.SSSSSS``) for the status, its author and a retweet's
embedded original; the embedded original's own author keeps its raw date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.dates import normalize_created_at, parse_feed_date
from feedflow.functions.json import encode_json
from feedflow.operators.statuses import STATUS_COL, is_retweet, is_status
from feedflow.schemas import FEED_REJECTS_TOPIC, ORIGINAL_FIELDS, USER_FIELDS
from feedflow.sources.topics import provenance_headers


def _s(path: str = "") -> Column:
    return F.col(f"{STATUS_COL}.{path}" if path else STATUS_COL)


def _with_normal_date(struct: Column, nested_user: bool) -> Column:
    """``struct`` with ``created_at`` normalised, and its user's too if asked."""
    out = struct.withField("created_at", normalize_created_at(struct["created_at"]))
    if nested_user:
        out = out.withField("user.created_at", normalize_created_at(struct["user"]["created_at"]))
    return out


def _original_of_status() -> Column:
    """The status itself, in the shape of an embedded original."""
    return F.struct(*[_s(f).alias(f) for f in ORIGINAL_FIELDS])


def users_payload() -> Column:
    """Struct of the author's 13 users-topic fields with a normalised date,
    or null for a status without an author."""
    user = _s("user")
    body = F.struct(*[user[f].alias(f) for f in USER_FIELDS])
    return F.when(user.isNotNull(), body.withField("created_at", normalize_created_at(user["created_at"])))


def tweet_payload() -> Column:
    """Struct of the original a status carries, dates normalised as on the topic."""
    embedded = _with_normal_date(_s("retweeted_status"), nested_user=False)
    own = _with_normal_date(_original_of_status(), nested_user=True)
    return F.when(is_retweet(), embedded).otherwise(own)


def retweet_payload() -> Column:
    """Struct of the whole retweet, dates normalised as on the topic, or null."""
    whole = _with_normal_date(_s(), nested_user=True)
    whole = whole.withField(
        "retweeted_status.created_at", normalize_created_at(_s("retweeted_status.created_at"))
    )
    return F.when(is_retweet(), whole)


def route_statuses(statuses: DataFrame) -> DataFrame:
    """``(file_name, line_no, topic, id)``: which entity each message carries."""
    routes = F.array(
        F.struct(
            F.lit("users").alias("topic"),
            _s("user.id").alias("id"),
            _s("user").isNotNull().alias("keep"),
        ),
        F.struct(
            F.lit("tweet").alias("topic"),
            F.when(is_retweet(), _s("retweeted_status.id")).otherwise(_s("id")).alias("id"),
            F.lit(True).alias("keep"),
        ),
        F.struct(F.lit("retweet").alias("topic"), _s("id").alias("id"), is_retweet().alias("keep")),
    )
    kept = F.filter(routes, lambda r: r["keep"])
    return statuses.select("file_name", "line_no", F.inline(kept)).drop("keep")


def messages(statuses: DataFrame) -> DataFrame:
    """``(file_name, line_no, topic, value)``: every topic message as JSON text.

    Null fields are written as ``null``, never dropped, and text is left as
    delivered (apostrophes, newlines and Unicode included).
    """
    routes = F.array(
        F.struct(F.lit("users").alias("topic"), encode_json(users_payload()).alias("value")),
        F.struct(F.lit("tweet").alias("topic"), encode_json(tweet_payload()).alias("value")),
        F.struct(F.lit("retweet").alias("topic"), encode_json(retweet_payload()).alias("value")),
    )
    kept = F.filter(routes, lambda m: m["value"].isNotNull())
    return statuses.select("file_name", "line_no", F.inline(kept))


def with_provenance(msgs: DataFrame) -> DataFrame:
    """Add headers that name each message's feed line, for records on a topic."""
    return msgs.withColumn("headers", provenance_headers(F.col("file_name"), F.col("line_no")))


def extract_users(statuses: DataFrame) -> DataFrame:
    """The top-level author of every status, repeats included."""
    user = _s("user")
    return statuses.where(user.isNotNull()).select(
        "file_name",
        "line_no",
        user["id"].alias("id"),
        user["name"].alias("name"),
        user["screen_name"].alias("screen_name"),
        user["followers_count"].alias("followers_count"),
        parse_feed_date(user["created_at"]).alias("created_at"),
    )


def extract_retweets(statuses: DataFrame) -> DataFrame:
    """The statuses that are retweets, with their author and original."""
    return statuses.where(is_retweet()).select(
        "file_name",
        "line_no",
        _s("id").alias("id"),
        parse_feed_date(_s("created_at")).alias("created_at"),
        _s("user.id").alias("user_id"),
        _s("retweeted_status.id").alias("original_id"),
    )


def original_of(fields=ORIGINAL_FIELDS) -> Column:
    """The original a status carries: the embedded one for a retweet, else
    itself, as a struct of ``fields`` (which the decoded schema must hold on
    both the status and its embedded original)."""
    embedded = _s("retweeted_status")
    return F.when(is_retweet(), F.struct(*[embedded[f].alias(f) for f in fields])).otherwise(
        F.struct(*[_s(f).alias(f) for f in fields])
    )


def extract_tweets(statuses: DataFrame, fields=ORIGINAL_FIELDS) -> DataFrame:
    """One original per status, as this sighting carries it."""
    o = original_of(fields)
    return statuses.select(
        "file_name",
        "line_no",
        o["id"].alias("id"),
        parse_feed_date(o["created_at"]).alias("created_at"),
        o["user"]["id"].alias("user_id"),
        o["retweet_count"].alias("retweet_count"),
        o["text"].alias("text"),
    )


def encode_users(statuses: DataFrame) -> DataFrame:
    """``(file_name, line_no, user_json)``: each author as a users-topic message."""
    return statuses.where(_s("user").isNotNull()).select(
        "file_name", "line_no", encode_json(users_payload()).alias("user_json")
    )


def normalized_dates(statuses: DataFrame) -> DataFrame:
    """``(file_name, line_no, raw, normalized)`` for statuses that carry a date."""
    raw = _s("created_at")
    return statuses.where(raw.isNotNull()).select(
        "file_name", "line_no", raw.alias("raw"), normalize_created_at(raw).alias("normalized")
    )


def route_lines(parsed: DataFrame) -> DataFrame:
    """``(file_name, line_no, topic, value)`` for every parsed feed line.

    Statuses give their topic messages; a line that is not a status goes,
    with its raw text, to the rejects topic. One pass over the lines feeds
    both, so the feed is decoded once.
    """
    status = is_status()
    routes = F.array(
        F.struct(F.lit("users").alias("topic"), F.when(status, encode_json(users_payload())).alias("value")),
        F.struct(F.lit("tweet").alias("topic"), F.when(status, encode_json(tweet_payload())).alias("value")),
        F.struct(F.lit("retweet").alias("topic"), F.when(status, encode_json(retweet_payload())).alias("value")),
        F.struct(F.lit(FEED_REJECTS_TOPIC).alias("topic"), F.when(~status, F.col("line")).alias("value")),
    )
    kept = F.filter(routes, lambda m: m["value"].isNotNull())
    return parsed.select("file_name", "line_no", F.inline(kept))


def entity_sightings(statuses: DataFrame) -> DataFrame:
    """``(topic, id, created_at, file_name, line_no)``: each entity a status
    carries, with its creation time, for counting new entities."""
    rt = is_retweet()
    original_id = F.when(rt, _s("retweeted_status.id")).otherwise(_s("id"))
    original_date = F.when(rt, _s("retweeted_status.created_at")).otherwise(_s("created_at"))
    sightings = F.array(
        F.struct(
            F.lit("users").alias("topic"),
            _s("user.id").alias("id"),
            parse_feed_date(_s("user.created_at")).alias("created_at"),
        ),
        F.struct(
            F.lit("tweet").alias("topic"),
            original_id.alias("id"),
            parse_feed_date(original_date).alias("created_at"),
        ),
        F.struct(
            F.lit("retweet").alias("topic"),
            F.when(is_retweet(), _s("id")).alias("id"),
            parse_feed_date(_s("created_at")).alias("created_at"),
        ),
    )
    kept = F.filter(sightings, lambda e: e["id"].isNotNull())
    return statuses.select("file_name", "line_no", F.inline(kept))
