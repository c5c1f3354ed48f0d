"""Topic messages to entity rows: validate, parse, flatten, stamp.

A topic record is valid when its value is UTF-8 strict JSON forming an object
whose ``id`` is an integer. Each topic has its own schema (13 account fields
for ``users``, 8 for ``tweet``, 9 for ``retweet``); fields of the wrong type
become null and unknown fields are ignored. The entity tables are flat:
nested author and original ids become ``user_id`` and ``original_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.functions.dates import to_event_time
from feedflow.functions.json import VALID_COL, decode_json
from feedflow.schemas import TABLE_COLUMNS, TOPIC_SCHEMAS, check_topic

# Column holding the parsed message struct after ``parse_records``.
MESSAGE_COL = "m"
# Record metadata kept next to the parsed message.
RECORD_META = ("topic", "partition", "offset", "timestamp")


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Decode and parse each record once.

    Adds ``raw`` (the value as UTF-8 text), ``utf8`` (whether the bytes are
    valid UTF-8) and ``m`` (the parsed message); the record's topic,
    partition, offset and timestamp are kept.
    """
    text = F.col("value").cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(F.col("value")), F.lit(False))
    texts = records.select(*RECORD_META, text.alias("raw"), utf8.alias("utf8"))
    return decode_json(texts, "raw", schema, MESSAGE_COL)


def valid(parsed: DataFrame) -> DataFrame:
    """Valid records: UTF-8 text that parsed as an object with an integer id."""
    return parsed.where(F.col("utf8") & F.col(VALID_COL)).drop("utf8", VALID_COL)


def invalid(parsed: DataFrame) -> DataFrame:
    """Records that cannot be parsed or carry no id, with their raw text."""
    return parsed.where(~(F.col("utf8") & F.col(VALID_COL))).select("topic", "partition", "offset", "raw")


def split_malformed(records: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: valid records parsed into ``m``, and the others with
    their raw text. Both come from the same decode expression; quotes in the
    text are left alone, so apostrophes never break a valid message."""
    parsed = parse_records(records, schema)
    return valid(parsed), invalid(parsed)


def parse_entity(records: DataFrame, topic: str) -> DataFrame:
    """Valid records of ``topic`` expanded into the topic schema's columns,
    after ``partition`` and ``offset``; ``created_at`` stays the delivered text."""
    check_topic(topic)
    schema = TOPIC_SCHEMAS[topic]
    parsed = valid(parse_records(records, schema))
    return parsed.select(
        "partition", "offset", *[F.col(f"{MESSAGE_COL}.{f}").alias(f) for f in schema.fieldNames()]
    )


def flatten_tweet(df: DataFrame) -> DataFrame:
    """Replace the nested author with ``user_id``, last among the columns."""
    cols = [F.col(c) for c in df.columns if c != "user"]
    return df.select(*cols, F.col("user.id").alias("user_id"))


def flatten_retweet(df: DataFrame) -> DataFrame:
    """As ``flatten_tweet``, then ``retweeted_status`` becomes ``original_id``."""
    cols = [F.col(c) for c in df.columns if c not in ("user", "retweeted_status")]
    return df.select(
        *cols, F.col("user.id").alias("user_id"), F.col("retweeted_status.id").alias("original_id")
    )


def _unchanged(df: DataFrame) -> DataFrame:
    return df


# How each topic's parsed messages are flattened for its table.
FLATTEN = {"users": _unchanged, "tweet": flatten_tweet, "retweet": flatten_retweet}


def with_event_time(df: DataFrame, column: str = "created_at") -> DataFrame:
    """Replace the ``created_at`` text with a UTC timestamp (null if unreadable)."""
    return df.withColumn(column, to_event_time(F.col(column)))


def stamp_inserted_at(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``inserted_at``, the processing time of the write.

    ``current_timestamp()`` is fixed for one batch query, and in a stream for
    one micro-batch, so every row written together shares one value.
    """
    return df.withColumn("inserted_at", now if now is not None else F.current_timestamp())


def table_rows(df: DataFrame, topic: str) -> DataFrame:
    """Select the entity table's columns, in order, from flattened rows."""
    return df.select(*TABLE_COLUMNS[check_topic(topic)])


def entity_columns(topic: str) -> list[Column]:
    """Expressions giving a topic's table columns (without ``inserted_at``)
    from a parsed message in column ``m``."""
    m = F.col(MESSAGE_COL)
    cols: list[Column] = []
    for name in TABLE_COLUMNS[check_topic(topic)]:
        if name == "inserted_at":
            continue
        if name == "created_at":
            cols.append(to_event_time(m["created_at"]).alias("created_at"))
        elif name == "user_id":
            cols.append(m["user"]["id"].alias("user_id"))
        elif name == "original_id":
            cols.append(m["retweeted_status"]["id"].alias("original_id"))
        else:
            cols.append(m[name].alias(name))
    return cols
