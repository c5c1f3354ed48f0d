"""Date parsers against Python's datetime, on many generated dates at once."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedflow.functions.dates import normalize_created_at, parse_feed_date, to_event_time

UTC = dt.timezone.utc
instants = st.datetimes(min_value=dt.datetime(2006, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)
offsets = st.integers(min_value=-12 * 60, max_value=14 * 60).map(lambda m: dt.timezone(dt.timedelta(minutes=m)))


def _feed_text(t: dt.datetime, tz: dt.timezone) -> str:
    return t.replace(tzinfo=UTC).astimezone(tz).strftime("%a %b %d %H:%M:%S %z %Y")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(instants, offsets), min_size=50, max_size=200))
def test_feed_dates_match_python(spark, cases):
    texts = [_feed_text(t, tz) for t, tz in cases]
    df = spark.createDataFrame([(x,) for x in texts], "c string")
    got = df.select(
        F.unix_micros(parse_feed_date("c")).alias("t"), normalize_created_at(F.col("c")).alias("n")
    ).collect()
    for (t, _), row in zip(cases, got):
        want = t.replace(tzinfo=UTC)
        assert row["t"] == int(want.timestamp()) * 1_000_000
        assert row["n"] == want.strftime("%Y-%m-%d %H:%M:%S.000000")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(instants, st.integers(0, 999999), st.integers(0, 7)), min_size=50, max_size=200))
def test_topic_dates_match_python(spark, cases):
    texts, wants = [], []
    for t, micros, digits in cases:
        fraction = f"{micros:06d}"[:digits] if digits <= 6 else f"{micros:06d}0"
        text = t.strftime("%Y-%m-%d %H:%M:%S") + (f".{fraction}" if digits else "")
        texts.append(text)
        if digits > 6:
            wants.append(None)
        else:
            value = t.replace(tzinfo=UTC) + dt.timedelta(microseconds=int(fraction.ljust(6, "0")) if digits else 0)
            wants.append(int(value.timestamp()) * 1_000_000 + value.microsecond)
    df = spark.createDataFrame([(x,) for x in texts], "c string")
    got = [r["t"] for r in df.select(F.unix_micros(to_event_time("c")).alias("t")).collect()]
    assert got == wants


def test_topic_dates_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([("2020-03-02 10:07:30.5",)], "c string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = df.select(F.unix_micros(to_event_time("c"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == int(dt.datetime(2020, 3, 2, 10, 7, 30, tzinfo=UTC).timestamp()) * 1_000_000 + 500_000


def test_normalised_dates_ignore_summer_time_of_the_session_zone(spark):
    texts = ["Sun Mar 08 02:30:00 +0000 2020", "Sun Nov 01 06:30:00 +0000 2020", "Sun Nov 01 01:30:00 -0400 2020"]
    df = spark.createDataFrame([(x,) for x in texts], "c string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r.n for r in df.select(normalize_created_at("c").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2020-03-08 02:30:00.000000", "2020-11-01 06:30:00.000000", "2020-11-01 05:30:00.000000"]
