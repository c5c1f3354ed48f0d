"""Structured Streaming jobs: ingest, window counts, feed split, inspection.

Every job reads its source from the earliest position, keeps its state in a
checkpoint, and writes through sinks that survive a retried micro-batch or a
restart. Jobs start their queries and return the handles; the ``*_query``
helpers and the query functions run them to completion with an
``availableNow`` trigger and read the results back.
"""
