"""Column expressions: date handling and strict JSON."""

from feedflow.functions.dates import (
    normalize_created_at,
    parse_feed_date,
    to_event_time,
    utc_text,
)
from feedflow.functions.json import (
    encode_json,
    decode_json,
    reject_reason,
)

__all__ = [
    "encode_json",
    "normalize_created_at",
    "parse_feed_date",
    "decode_json",
    "reject_reason",
    "to_event_time",
    "utc_text",
]
