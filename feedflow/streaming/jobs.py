"""Streaming jobs over a topic transport or a folder of feed files.

Ingest and count jobs pick each entity's first sighting with a streaming
aggregation keyed by id (``operators.dedup.first_sightings``), so the winner
is the record with the smallest ``(timestamp, partition, offset)`` even
within one micro-batch, and later sightings never change a written row.
The aggregation state, like Spark's own streaming dedup, lasts for the life
of the query, so these jobs set the session's state store to RocksDB, which
keeps it on disk. Invalid records go, with their raw
text, to a rejects table written by a second query over the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from feedflow.functions.dates import to_event_time
from feedflow.operators import routing
from feedflow.operators.dedup import dedup_by_id, first_sightings, new_in_batch
from feedflow.operators.entities import MESSAGE_COL, entity_columns, invalid, parse_records, valid
from feedflow.operators.statuses import parse_lines, rejects, status_columns, statuses
from feedflow.operators.whole_messages import route_whole_lines
from feedflow.operators.windows import flatten_window, window_counts
from feedflow.schemas import MESSAGE_KEYS, RECORD_ID, STATUS_KEYS, STATUS_VIEW, TABLE_COLUMNS, TOPIC_SCHEMAS, check_topic
from feedflow.session import use_rocksdb_state
from feedflow.sources.feed import read_feed_files, read_feed_lines
from feedflow.sources.topics import decode_records, publish_stream, read_topic
from feedflow.streaming.sinks import (
    DEFAULT_TRIGGER,
    SNAPSHOT_EVERY,
    add_to_changelog,
    declare_changelog,
    declare_table,
    stream_to_table,
    write_batch,
)

RECORD_ORDER = ("timestamp", "partition", "offset")
FEED_ORDER = ("file_name", "line_no")


def _trigger(trigger: dict | None) -> dict:
    return trigger or DEFAULT_TRIGGER


def _feed_stream(spark: SparkSession, feed: str, raw_files: bool, max_files_per_trigger: int | None) -> DataFrame:
    """Feed lines as a stream: a Parquet table of lines, or raw ``.jsonl``
    files under ``feed`` when ``raw_files`` is set."""
    if raw_files:
        return read_feed_files(spark, feed, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return read_feed_lines(spark, feed, streaming=True, max_files_per_trigger=max_files_per_trigger)


def _topic_stream(spark, transport, topic, schema, max_files_per_trigger=None) -> DataFrame:
    records = read_topic(spark, transport, topic, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return parse_records(records, schema)


def start_rejects(
    spark: SparkSession,
    transport,
    topic: str,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write the invalid records of ``topic``, with their raw text, to the
    table at ``path``.

    Validity depends only on the id and on the text being whole JSON, so
    this query decodes nothing but the id. Spark's file sink commits each
    micro-batch in its log, so every reject lands exactly once across
    restarts.
    """
    parsed = _topic_stream(spark, transport, topic, RECORD_ID, max_files_per_trigger)
    return (
        invalid(parsed)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
        .start(path)
    )


def ingest(
    spark: SparkSession,
    topic: str,
    transport,
    table: str,
    rejects_to: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Stream one topic into its entity table.

    Parses each valid record with the topic's schema, keeps the first
    sighting of every id, flattens it, stamps ``inserted_at`` with the
    micro-batch's processing time and appends the ids first seen in each
    micro-batch to ``table``. A retried micro-batch rewrites only its own
    rows, and a restart from ``checkpoint`` resumes the dedup state, so no
    row is lost or written twice. The topic name is checked before any query
    starts. Returns the ingest and rejects queries.
    """
    use_rocksdb_state(spark)
    check_topic(topic)
    parsed = _topic_stream(spark, transport, topic, TOPIC_SCHEMAS[topic], max_files_per_trigger)
    rows = valid(parsed).select(*RECORD_ORDER, *entity_columns(topic))
    payload = [c for c in TABLE_COLUMNS[topic] if c not in ("id", "inserted_at")]
    firsts = first_sightings(rows, ["id"], RECORD_ORDER, payload)
    columns = TABLE_COLUMNS[topic]
    kinds = {field.name: field.dataType for field in rows.schema} | {"inserted_at": TimestampType()}
    declare_table(spark, table, StructType([StructField(name, kinds[name]) for name in columns]), checkpoint=f"{checkpoint}/entities")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_in_batch(batch, ["id"]).withColumnRenamed("batch_time", "inserted_at")
        write_batch(new.select(*columns), table, batch_id)

    main = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/entities")
        .trigger(**_trigger(trigger))
        .start()
    )
    rejects = start_rejects(spark, transport, topic, rejects_to, f"{checkpoint}/rejects", trigger, max_files_per_trigger)
    return [main, rejects]


def count_stream(
    spark: SparkSession,
    topic: str,
    transport,
    changelog: str,
    rejects_to: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> list[StreamingQuery]:
    """Count new entities of one topic per 15-minute window, as a changelog.

    Each distinct valid id counts once, at the ``created_at`` of its first
    record; no watermark is used, so a record of any age still counts. Each
    micro-batch appends the revised count of every window it changed to
    ``changelog``; ``latest_counts`` reads it back as current counts.
    """
    use_rocksdb_state(spark)
    check_topic(topic)
    parsed = _topic_stream(spark, transport, topic, MESSAGE_KEYS, max_files_per_trigger)
    rows = valid(parsed).select(
        *RECORD_ORDER,
        F.col(f"{MESSAGE_COL}.id").alias("id"),
        to_event_time(F.col(f"{MESSAGE_COL}.created_at")).alias("created_at"),
    )
    firsts = first_sightings(rows, ["id"], RECORD_ORDER, ["created_at"])
    declare_changelog(spark, changelog, checkpoint=f"{checkpoint}/counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        delta = flatten_window(window_counts(new_in_batch(batch, ["id"])))
        add_to_changelog(delta, changelog, batch_id, snapshot_every=snapshot_every)

    main = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(**_trigger(trigger))
        .start()
    )
    rejects = start_rejects(spark, transport, topic, rejects_to, f"{checkpoint}/rejects", trigger, max_files_per_trigger)
    return [main, rejects]


def feed_window_counts_stream(
    spark: SparkSession,
    feed: str,
    changelog: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
    raw_files: bool = False,
) -> StreamingQuery:
    """Keep the feed's new-entity window counts up to date as files arrive.

    First sighting is by ``(file_name, line_no)``. Each micro-batch appends
    the windows whose count changed to ``changelog``, partitioned by topic
    (one changelog per topic).
    """
    use_rocksdb_state(spark)
    lines = _feed_stream(spark, feed, raw_files, max_files_per_trigger)
    sightings = routing.entity_sightings(statuses(parse_lines(lines, STATUS_KEYS)))
    firsts = first_sightings(sightings, ["topic", "id"], FEED_ORDER, ["created_at"])
    declare_changelog(spark, changelog, ["topic"], checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_in_batch(batch, ["topic", "id"])
        delta = flatten_window(window_counts(new, keys=["topic"]), keys=["topic"])
        add_to_changelog(
            delta, changelog, batch_id, keys=["topic"], partition_by=["topic"], snapshot_every=snapshot_every
        )

    return (
        firsts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
        .start()
    )


def split_feed_stream(
    spark: SparkSession,
    feed: str,
    transport,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    raw_files: bool = False,
    all_fields: bool = False,
) -> StreamingQuery:
    """Split feed files into topic messages as they arrive, as ``split_feed`` does.

    Stateless: each micro-batch routes its lines and publishes them, rejects
    included (to the ``feed_rejects`` topic). On the file transport each line
    is published once, even across restarts.
    """
    lines = _feed_stream(spark, feed, raw_files, max_files_per_trigger)
    routed = route_whole_lines(lines) if all_fields else routing.route_lines(parse_lines(lines))
    return publish_stream(routing.with_provenance(routed), transport, checkpoint, _trigger(trigger))


def read_statuses_stream(
    spark: SparkSession,
    feed: str,
    table: str,
    rejects_to: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    raw_files: bool = False,
) -> StreamingQuery:
    """Decode feed files into statuses as they land, setting rejects aside.

    Each micro-batch is read twice, once for its statuses and once, decoding no
    more than the id, for its rejects; nothing is cached, so the first one may be
    a large backlog. Each write replaces only its own micro-batch's partition.
    """
    lines = _feed_stream(spark, feed, raw_files, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(status_columns(statuses(parse_lines(batch, STATUS_VIEW))), table, batch_id)
        write_batch(rejects(parse_lines(batch, RECORD_ID)), rejects_to, batch_id)

    found = parse_lines(lines, STATUS_VIEW)
    declare_table(spark, table, status_columns(found).schema, checkpoint=checkpoint)
    declare_table(spark, rejects_to, rejects(found).schema, checkpoint=checkpoint)

    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
        .start()
    )


def valid_stream(spark: SparkSession, transport, topic: str) -> DataFrame:
    """Valid records of ``topic`` as a stream: record metadata and message ``m``."""
    check_topic(topic)
    return valid(_topic_stream(spark, transport, topic, TOPIC_SCHEMAS[topic]))


def dedup_stream(
    spark: SparkSession,
    transport,
    topic: str,
    out: str,
    checkpoint: str,
    watermark: tuple[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit each id of ``topic`` once, appending to the table at ``out``.

    Without ``watermark``, state lasts for the life of the query and the
    emitted record is the id's earliest; the per-id minimum is combined
    map-side, so a hot id costs one row per partition in the shuffle. With
    ``(column, delay)``, Spark's ``dropDuplicatesWithinWatermark`` drops
    repeats that arrive within the delay and keeps state bounded; which
    sighting wins within one micro-batch is then left to Spark.
    """
    use_rocksdb_state(spark)
    m = F.col(MESSAGE_COL)
    rows = valid_stream(spark, transport, topic).select(
        m["id"].alias("id"),
        m["user"]["id"].alias("user_id"),
        to_event_time(m["created_at"]).alias("created_at"),
        "timestamp",
        "partition",
        "offset",
    )
    if watermark is None:
        firsts = first_sightings(rows, ["id"], RECORD_ORDER, ["user_id", "created_at"])
        declare_table(spark, out, rows.select("id", *RECORD_ORDER, "user_id", "created_at").schema, checkpoint=checkpoint)

        def write(batch: DataFrame, batch_id: int) -> None:
            write_batch(new_in_batch(batch, ["id"]).drop("batch_time"), out, batch_id)

        return (
            firsts.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger))
            .start()
        )
    # A record whose own time cannot be read is aged by its produce time.
    rows = rows.withColumn("event_time", F.coalesce(F.col("created_at"), F.col("timestamp")))
    deduped = dedup_by_id(rows, watermark=watermark)
    return (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
        .start(out)
    )


def window_counts_watermark_stream(
    spark: SparkSession,
    transport,
    topic: str,
    out: str,
    checkpoint: str,
    delay: str = "30 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Window counts in append mode behind an event-time watermark.

    Each window is emitted once, when the watermark (latest event time minus
    ``delay``) passes its end; repeated ids within the delay count once, and
    rows older than the watermark are dropped, so state stays bounded. Suited
    to topics whose entities arrive close to their creation time.
    """
    use_rocksdb_state(spark)
    m = F.col(MESSAGE_COL)
    rows = valid_stream(spark, transport, topic).select(
        m["id"].alias("id"), to_event_time(m["created_at"]).alias("created_at")
    )
    timed = rows.where(F.col("created_at").isNotNull()).withWatermark("created_at", delay)
    deduped = timed.dropDuplicatesWithinWatermark(["id"])
    counts = flatten_window(window_counts(deduped))
    return (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
        .start(out)
    )


def console_topic(
    spark: SparkSession,
    transport,
    topic: str = "tweet",
    sink: str = "console",
    out: str | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Show a topic's raw records as text as they arrive, for watching by eye.

    Nothing is parsed or dropped: key and value are decoded as UTF-8, next to
    the record's partition and offset. ``sink="parquet"`` writes the same
    rows to ``out`` instead of printing them.
    """
    records = read_topic(spark, transport, topic, streaming=True)
    rows = decode_records(records, with_key=True).select("partition", "offset", "key", "value")
    writer = rows.writeStream.outputMode("append").trigger(**_trigger(trigger))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if sink == "console":
        return writer.format("console").option("truncate", "false").start()
    return writer.format(sink).start(out)


def stream_valid_records(
    spark: SparkSession,
    transport,
    topic: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every valid record of ``topic`` (no dedup) to ``table`` exactly once:
    ``partition, offset, id, created_at``."""
    m = F.col(MESSAGE_COL)
    rows = valid_stream(spark, transport, topic).select(
        "partition", "offset", m["id"].alias("id"), to_event_time(m["created_at"]).alias("created_at")
    )
    return stream_to_table(rows, table, checkpoint, trigger)
