"""feedflow: Spark jobs that organise a social-media status feed.

The feed arrives as JSON lines, one status per line. The jobs split it into
three message topics (``users``, ``tweet``, ``retweet``), ingest each topic
into a flat entity table with first-sighting-wins deduplication, count new
entities per 15-minute event-time window, and copy or audit stored tables.
Every transform is a DataFrame-to-DataFrame function built from Spark column
expressions, so the same code runs in batch and in Structured Streaming.

Packages:

- ``feedflow.functions``: column expressions (date parsing, strict JSON).
- ``feedflow.sources``: feed files, topic transports, stored tables.
- ``feedflow.operators``: parsing, routing, deduplication, window counts.
- ``feedflow.plans``: batch jobs over a data folder.
- ``feedflow.streaming``: streaming jobs, sinks and restart-safe writers.
"""

from feedflow.schemas import TABLES, TOPICS

__all__ = ["TABLES", "TOPICS"]
