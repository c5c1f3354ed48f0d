"""Connectors at the edges: feed files, topic transports and table stores."""

from feedflow.sources.feed import read_feed_files, read_feed_lines
from feedflow.sources.tables import JdbcStore, ParquetStore, read_table, write_table
from feedflow.sources.topics import (
    FileTransport,
    KafkaTransport,
    decode_records,
    publish,
    read_topic,
)

__all__ = [
    "FileTransport",
    "JdbcStore",
    "KafkaTransport",
    "ParquetStore",
    "decode_records",
    "publish",
    "read_feed_files",
    "read_feed_lines",
    "read_table",
    "read_topic",
    "write_table",
]
