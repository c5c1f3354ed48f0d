"""Schemas of the feed, the topic messages and the entity tables.

Every field is nullable: the feed is dirty and a field of the wrong type is
read as null. Ids are ``bigint`` because they exceed 2^53 and must never pass
through a double.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# The three message topics, in the order the feed split emits them.
TOPICS = ("users", "tweet", "retweet")

# Stored entity tables accepted by the copy and count jobs, keyed by table name.
TABLES = ("users", "tweet", "retweet")

# Topic that carries feed lines which are not statuses, with their raw text.
FEED_REJECTS_TOPIC = "feed_rejects"


def _fields(*pairs) -> list[StructField]:
    return [StructField(name, dtype, True) for name, dtype in pairs]


_S, _L, _B = StringType(), LongType(), BooleanType()

# The 13 account fields carried on the users topic. created_at is a string on
# the wire: raw ('Mon Mar 02 10:07:30 +0000 2020') in the feed, normalised
# ('2020-03-02 10:07:30.000000') on the topic.
USER = StructType(
    _fields(
        ("id", _L),
        ("name", _S),
        ("screen_name", _S),
        ("location", _S),
        ("url", _S),
        ("description", _S),
        ("verified", _B),
        ("followers_count", _L),
        ("friends_count", _L),
        ("listed_count", _L),
        ("favourites_count", _L),
        ("statuses_count", _L),
        ("created_at", _S),
    )
)
USER_FIELDS = tuple(USER.fieldNames())

# Fields of a status that the jobs forward; an embedded original has these.
ORIGINAL = StructType(
    _fields(
        ("created_at", _S),
        ("id", _L),
        ("id_str", _S),
        ("text", _S),
        ("source", _S),
        ("truncated", _B),
        ("in_reply_to_status_id", _L),
        ("in_reply_to_user_id", _L),
        ("in_reply_to_screen_name", _S),
    )
    + [StructField("user", USER, True)]
    + _fields(
        ("is_quote_status", _B),
        ("quote_count", _L),
        ("reply_count", _L),
        ("retweet_count", _L),
        ("favorite_count", _L),
        ("favorited", _B),
        ("retweeted", _B),
        ("filter_level", _S),
        ("lang", _S),
    )
)
ORIGINAL_FIELDS = tuple(ORIGINAL.fieldNames())

# A feed status: an original, or a retweet embedding its original one level
# deep (Spark has no recursive types). Unknown fields are ignored on read;
# pass a wider schema to forward more of them.
STATUS = StructType(
    list(ORIGINAL.fields)
    + [StructField("retweeted_status", ORIGINAL, True), StructField("timestamp_ms", _S, True)]
)
STATUS_FIELDS = tuple(STATUS.fieldNames())

_ID_ONLY = StructType(_fields(("id", _L)))

# The only field whether a record is valid depends on.
RECORD_ID = _ID_ONLY

# The part of a status that says which entities it carries and when each was
# created; jobs that only route or count read this much of each line.
_KEYED_USER = StructType(_fields(("id", _L), ("created_at", _S)))
_KEYED_ORIGINAL = StructType(
    _fields(("created_at", _S), ("id", _L)) + [StructField("user", _KEYED_USER, True)]
)
STATUS_KEYS = StructType(
    list(_KEYED_ORIGINAL.fields) + [StructField("retweeted_status", _KEYED_ORIGINAL, True)]
)

def narrow(schema: StructType, paths) -> StructType:
    """The part of ``schema`` that holds the dotted ``paths``, in schema order.

    Decoding only the fields a job reads saves conversion work on every line;
    a path naming a whole struct keeps all of it.
    """
    wanted: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        wanted.setdefault(head, []).append(rest)
    fields = []
    for f in schema.fields:
        if f.name not in wanted:
            continue
        subs = wanted[f.name]
        if isinstance(f.dataType, StructType) and all(subs):
            fields.append(StructField(f.name, narrow(f.dataType, subs), f.nullable))
        else:
            fields.append(f)
    return StructType(fields)


def _both(*paths: str) -> list[str]:
    """Each path on the status and on its embedded original."""
    return list(paths) + [f"retweeted_status.{p}" for p in paths]


# What the flat status view reads.
STATUS_VIEW = narrow(
    STATUS,
    ["created_at", "id", "text", "lang", "retweet_count", "favorite_count", "user.id", "retweeted_status.id"],
)
# What the author view reads.
AUTHOR_VIEW = narrow(
    STATUS, ["id", "user.id", "user.name", "user.screen_name", "user.followers_count", "user.created_at"]
)
# What the users-topic message needs: the author's 13 fields.
AUTHOR_MESSAGE = narrow(STATUS, ["id", "user"])
# What the originals view reads, on the status and its embedded original.
ORIGINAL_VIEW_FIELDS = ("created_at", "id", "text", "retweet_count", "user")
ORIGINAL_VIEW = narrow(STATUS, _both("created_at", "id", "text", "retweet_count", "user.id"))
# What a status shows of the follower counts of its author and its original's author.
FOLLOWER_VIEW = narrow(STATUS, ["created_at", "id", *_both("user.id", "user.followers_count")])
# What links a status, or its embedded original, to the one it replies to.
REPLY_FIELDS = ("id", "in_reply_to_status_id")
REPLY_VIEW = narrow(STATUS, _both(*REPLY_FIELDS))

# Hashtags as they are: lists may hold anything, so their types are checked later.
_TAGS = StructType(_fields(("hashtags", VariantType())))
_TAGGED = StructType(
    _fields(("id", _L), ("created_at", _S), ("entities", _TAGS), ("extended_tweet", StructType(_fields(("entities", _TAGS)))))
)
TAGGED_FIELDS = tuple(_TAGGED.fieldNames())
TAGGED_VIEW = StructType(list(_TAGGED.fields) + _fields(("retweeted_status", _TAGGED)))

# What each entity table built from the feed reads.
ENTITY_VIEWS = {
    "users": AUTHOR_MESSAGE,
    "tweet": narrow(
        STATUS,
        _both("created_at", "id", "text", "retweet_count", "favorite_count", "lang", "retweeted", "user.id"),
    ),
    "retweet": narrow(
        STATUS,
        ["created_at", "id", "text", "retweet_count", "favorite_count", "lang", "retweeted", "user.id",
         "retweeted_status.id"],
    ),
}
ENTITY_ORIGINAL_FIELDS = ("created_at", "id", "text", "retweet_count", "favorite_count", "lang", "retweeted", "user")

# The part of a topic message the window counts read.
MESSAGE_KEYS = StructType(_fields(("id", _L), ("created_at", _S)))

# Schemas the ingest jobs apply to each topic's messages.
TOPIC_SCHEMAS = {
    "users": USER,
    "tweet": StructType(
        _fields(("id", _L))
        + [StructField("user", _ID_ONLY, True)]
        + _fields(
            ("text", _S),
            ("retweet_count", _L),
            ("favorite_count", _L),
            ("lang", _S),
            ("retweeted", _B),
            ("created_at", _S),
        )
    ),
    "retweet": StructType(
        _fields(("id", _L))
        + [StructField("retweeted_status", _ID_ONLY, True), StructField("user", _ID_ONLY, True)]
        + _fields(
            ("text", _S),
            ("retweet_count", _L),
            ("favorite_count", _L),
            ("lang", _S),
            ("retweeted", _B),
            ("created_at", _S),
        )
    ),
}

# The part of a message that links a retweet to its original.
LINK_VIEWS = {
    "tweet": narrow(TOPIC_SCHEMAS["tweet"], ["id", "user"]),
    "retweet": narrow(TOPIC_SCHEMAS["retweet"], ["id", "user", "retweeted_status"]),
}

# Columns of the entity tables, in table order.
_TS = TimestampType()
TABLE_SCHEMAS = {
    "users": StructType(
        [f for f in USER.fields if f.name != "created_at"]
        + _fields(("created_at", _TS), ("inserted_at", _TS))
    ),
    "tweet": StructType(
        _fields(
            ("id", _L),
            ("text", _S),
            ("retweet_count", _L),
            ("favorite_count", _L),
            ("lang", _S),
            ("retweeted", _B),
            ("created_at", _TS),
            ("inserted_at", _TS),
            ("user_id", _L),
        )
    ),
}
TABLE_SCHEMAS["retweet"] = StructType(
    list(TABLE_SCHEMAS["tweet"].fields) + _fields(("original_id", _L))
)
TABLE_COLUMNS = {name: tuple(s.fieldNames()) for name, s in TABLE_SCHEMAS.items()}

# One raw feed line with its position.
FEED_LINE = StructType(_fields(("file_name", _S), ("line_no", _L), ("line", _S)))

# A record on a topic transport, with the columns a Kafka source yields.
HEADER = StructType(_fields(("key", _S), ("value", BinaryType())))
TOPIC_RECORD = StructType(
    _fields(
        ("key", BinaryType()),
        ("value", BinaryType()),
        ("topic", _S),
        ("partition", IntegerType()),
        ("offset", _L),
        ("timestamp", _TS),
        ("timestampType", IntegerType()),
    )
    + [StructField("headers", ArrayType(HEADER, True), True)]
)

# Window-count changelog rows, as the count jobs append them.
WINDOW_COUNT = StructType(_fields(("count", _L), ("window_start", _TS), ("window_end", _TS)))


def check_topic(topic: str) -> str:
    """Return ``topic`` if it is one of the three topics, else raise ValueError."""
    if topic not in TOPICS:
        raise ValueError(f"unknown topic {topic!r}; expected one of {', '.join(TOPICS)}")
    return topic


def check_table(table: str) -> str:
    """Return ``table`` if it is one of the entity tables, else raise ValueError."""
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; expected one of {', '.join(TABLES)}")
    return table
