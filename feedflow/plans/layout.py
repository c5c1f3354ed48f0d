"""Where each table sits in a data folder."""

from __future__ import annotations

from feedflow.sources.tables import ParquetStore

FEED_LINES = "status_lines"
TOPIC_RECORDS = "topic_records"
WINDOW_LOG = "window_log"
WINDOW_REVISIONS = "window_revisions"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_path(data_dir: str) -> str:
    return table_path(data_dir, FEED_LINES)


def transport_path(data_dir: str) -> str:
    return table_path(data_dir, TOPIC_RECORDS)


def stored(data_dir: str) -> ParquetStore:
    """The stored entity tables of ``data_dir``, by entity name."""
    return ParquetStore(data_dir.rstrip("/"), "stored_{name}.parquet")
