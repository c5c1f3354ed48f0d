"""Builders for small feed lines and topic records used by the tests.

Every account, status, name and text built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from feedflow.schemas import FEED_LINE, TOPIC_RECORD


def user(uid: int, created="Mon Oct 01 22:42:24 +0000 2007", **extra) -> dict:
    body = {
        "id": uid,
        "id_str": str(uid),
        "name": f"Made Up {uid}",
        "screen_name": f"made_up_{uid}",
        "location": None,
        "url": None,
        "description": "an invented account",
        "verified": False,
        "followers_count": 10,
        "friends_count": 20,
        "listed_count": 0,
        "favourites_count": 3,
        "statuses_count": 4,
        "created_at": created,
        "lang": None,
    }
    body.update(extra)
    return body


def status(sid: int, created="Mon Mar 02 10:07:30 +0000 2020", author=None, original=None, **extra) -> dict:
    body = {
        "created_at": created,
        "id": sid,
        "id_str": str(sid),
        "text": f"invented text {sid}",
        "truncated": False,
        "user": author if author is not None else user(1000 + sid % 7),
        "retweet_count": 0,
        "favorite_count": 0,
        "retweeted": False,
        "lang": "en",
    }
    if original is not None:
        body["retweeted_status"] = original
    body.update(extra)
    return body


def line(obj) -> str:
    return obj if isinstance(obj, str) else json.dumps(obj, ensure_ascii=False)


def feed_lines(spark: SparkSession, rows: list[tuple[str, int, object]]) -> DataFrame:
    """``(file_name, line_no, status dict or raw text)`` rows as feed lines."""
    return spark.createDataFrame([(f, n, line(o)) for f, n, o in rows], FEED_LINE)


def records(spark: SparkSession, topic: str, values: list, start_offset: int = 0, partition: int = 0,
            start: dt.datetime | None = None) -> DataFrame:
    """Topic records carrying ``values`` (dicts, raw text or None) in order."""
    start = start or dt.datetime(2020, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i, v in enumerate(values):
        payload = None if v is None else (v if isinstance(v, str) else json.dumps(v)).encode("utf-8")
        rows.append((None, payload, topic, partition, start_offset + i, start + dt.timedelta(seconds=start_offset + i), 0, None))
    return spark.createDataFrame(rows, TOPIC_RECORD)
