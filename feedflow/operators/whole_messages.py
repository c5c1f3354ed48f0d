"""Topic messages that carry every field of a status, known or not.

Only ``created_at`` changes, where the split normalises it: on the status, on its
author and on an embedded original. A small Python function finds these dates in
the text of each status and cuts the messages there; Spark rewrites the dates and
joins the pieces again, so unknown fields, long numbers and the order of fields are
as the feed had them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedflow.functions.dates import normalize_created_at
from feedflow.functions.json_text import Member, cut, members
from feedflow.operators.statuses import is_status, parse_lines
from feedflow.schemas import FEED_REJECTS_TOPIC, RECORD_ID

DATE = "created_at"
_TEXTS = ArrayType(StringType())
_CUT_MESSAGES = ArrayType(StructType([StructField("topic", StringType()), StructField("pieces", _TEXTS), StructField("dates", _TEXTS)]))


def _date_of(fields: dict[str, Member]) -> list[Member]:
    return [fields[DATE]] if DATE in fields else []


def cut_messages(status: str) -> list[dict]:
    """The messages of a status, each cut at the dates to normalise."""
    fields = members(status)
    own = _date_of(fields)
    out = []
    author, original = fields.get("user"), fields.get("retweeted_status")
    if author is not None and isinstance(author.value, dict):
        dates = _date_of(members(status, author.start))
        own += dates
        out.append(("users", cut(status, author.start, author.end, dates)))
    if original is not None and isinstance(original.value, dict):
        dates = _date_of(members(status, original.start))
        out.append(("tweet", cut(status, original.start, original.end, dates)))
        out.append(("retweet", cut(status, 0, len(status), own + dates)))
    else:
        out.append(("tweet", cut(status, 0, len(status), own)))
    return [{"topic": topic, "pieces": pieces, "dates": dates} for topic, (pieces, dates) in out]


@F.arrow_udf(_CUT_MESSAGES)
def _cut_messages(statuses: pa.Array) -> pa.Array:
    texts = pa.list_(pa.string())
    kind = pa.list_(pa.struct([("topic", pa.string()), ("pieces", texts), ("dates", texts)]))
    return pa.array([text and cut_messages(text) for text in statuses.to_pylist()], kind)


def _joined(message: Column) -> Column:
    """The message's text with its dates normalised; what is no date becomes null."""
    quoted = F.transform(message["dates"], lambda raw: F.coalesce(F.concat(F.lit('"'), normalize_created_at(raw), F.lit('"')), F.lit("null")))
    return F.array_join(F.flatten(F.zip_with(message["pieces"], quoted, lambda piece, date: F.array(piece, date))), "")


def route_whole_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, topic, value)`` for every feed line, all fields forwarded.

    Lines that are not statuses go, with their raw text, to the rejects topic.
    """
    parsed = parse_lines(lines, RECORD_ID)
    found = parsed.withColumn("cut", _cut_messages(F.when(is_status(), F.col("line"))))
    messages = F.transform("cut", lambda m: F.struct(m["topic"].alias("topic"), _joined(m).alias("value")))
    reject = F.array(F.struct(F.lit(FEED_REJECTS_TOPIC).alias("topic"), F.col("line").alias("value")))
    return found.select("file_name", "line_no", F.inline(F.coalesce(messages, reject)))
