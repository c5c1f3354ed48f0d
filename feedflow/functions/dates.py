"""Date expressions for the two wire formats of ``created_at``.

The feed carries dates like ``Mon Mar 02 10:07:30 +0530 2020``; the topics
carry them normalised to UTC as ``2020-03-02 04:37:30.000000``. Both parsers
return null for text of another shape or for an impossible date such as
February 30, and neither depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed date shape: weekday, month, 2-digit day, time, UTC offset, year.
FEED_DATE_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
# Pattern for the feed date after its weekday is cut off; Spark can format
# but not parse weekday names, and the weekday is not checked.
FEED_DATE_PATTERN = "MMM dd HH:mm:ss Z yyyy"

# Topic date shape: date, time and an optional fraction of up to six digits.
TOPIC_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
TOPIC_DATE_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_date(c) -> Column:
    """Feed date text to a timestamp; the UTC offset is applied."""
    c = _col(c)
    return F.when(
        c.rlike(FEED_DATE_SHAPE),
        F.try_to_timestamp(c.substr(5, 64), F.lit(FEED_DATE_PATTERN)),
    )


def to_event_time(c) -> Column:
    """Topic date text, read as UTC, to a timestamp."""
    c = _col(c)
    return F.when(
        c.rlike(TOPIC_DATE_SHAPE),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(TOPIC_DATE_PATTERN)),
    )


def utc_text(ts) -> Column:
    """Render a timestamp as UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text."""
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)
    # A timestamp without zone: no session zone can move it across its summer time.
    text = (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")


def normalize_created_at(c) -> Column:
    """Rewrite a feed date as the normalised UTC text the topics carry."""
    return utc_text(parse_feed_date(c))
