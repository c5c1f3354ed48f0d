"""Decoding feed lines into statuses, and setting aside the lines that are not.

A line is a status when it is strict JSON forming an object whose ``id`` is
an integer. Other lines (blank text, broken or cut-off JSON, a byte-order
mark, arrays, ``null``, objects without an id) are rejects: they keep their
raw text so the split can carry on past them and someone can look at them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.functions.dates import parse_feed_date
from feedflow.functions.json import VALID_COL, decode_json, reject_reason
from feedflow.schemas import STATUS, STATUS_VIEW

# Column holding the decoded status struct after ``parse_lines``.
STATUS_COL = "s"


def parse_lines(lines: DataFrame, schema: StructType = STATUS) -> DataFrame:
    """Decode each line once: ``file_name, line_no, line, s`` where ``s`` is
    the status struct; ``is_status`` says whether the line is a status."""
    return decode_json(lines.select("file_name", "line_no", "line"), "line", schema, STATUS_COL)


def is_status() -> Column:
    """A line is a status if it is whole strict JSON with an integer id."""
    return F.col(VALID_COL)


def is_retweet() -> Column:
    """A status is a retweet when ``retweeted_status`` is a non-null object;
    the ``retweeted`` flag plays no part."""
    return F.col(f"{STATUS_COL}.retweeted_status").isNotNull()


def statuses(parsed: DataFrame) -> DataFrame:
    """The parsed lines that are statuses; repeated lines stay repeated."""
    return parsed.where(is_status()).drop(VALID_COL)


def rejects(parsed: DataFrame) -> DataFrame:
    """The lines that are not statuses, with their raw text."""
    return parsed.where(~is_status()).select("file_name", "line_no", "line")


def reject_reasons(reject_lines: DataFrame) -> DataFrame:
    """Count rejected lines per reason (blank, not_json, not_object, no_id)."""
    return (
        reject_lines.select(reject_reason("line").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def status_columns(parsed: DataFrame) -> DataFrame:
    """The flat status view: id, UTC creation time, author, original and text."""
    s = F.col(STATUS_COL)
    return parsed.select(
        "file_name",
        "line_no",
        s["id"].alias("id"),
        parse_feed_date(s["created_at"]).alias("created_at"),
        s["user"]["id"].alias("user_id"),
        s["retweeted_status"]["id"].alias("original_id"),
        s["text"].alias("text"),
        s["lang"].alias("lang"),
        s["retweet_count"].alias("retweet_count"),
        s["favorite_count"].alias("favorite_count"),
    )


def read_statuses(lines: DataFrame, schema: StructType = STATUS_VIEW) -> tuple[DataFrame, DataFrame]:
    """Decode feed lines into ``(statuses, rejects)``.

    ``statuses`` has the flat status view; ``rejects`` holds the raw lines
    that are not statuses. Both use the same decode expression; writing both
    in one pass is a matter of caching a bounded input (as the streaming
    reader does per micro-batch) or of routing rejects to their own topic
    (as the feed split does).
    """
    parsed = parse_lines(lines, schema)
    return status_columns(statuses(parsed)), rejects(parsed)
