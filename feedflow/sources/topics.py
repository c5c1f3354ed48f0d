"""Topic transports: Kafka, or a Parquet folder with the same record columns.

A transport holds the three message topics. Against Kafka, reads subscribe
with headers included and start from the earliest offset by default, so
messages written before a job starts are not skipped. The file transport is
a Parquet folder partitioned by ``topic``; reading one topic prunes the other
partitions, and a single Parquet file of records with a ``topic`` column
serves as a transport too.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.schemas import TOPIC_RECORD, check_topic
from feedflow.sources.paths import stream_path


@dataclass(frozen=True)
class FileTransport:
    """Topics kept as Parquet under ``path``, partitioned by topic."""

    path: str


@dataclass(frozen=True)
class KafkaTransport:
    """Topics on a Kafka cluster.

    ``options`` are passed through as ``kafka.*`` settings (security, client
    ids); ``reader_options`` go to the source as they are (for example
    ``maxOffsetsPerTrigger`` to cap a micro-batch, or ``failOnDataLoss``).
    Needs the ``spark-sql-kafka-0-10`` package for Scala 2.13.
    """

    bootstrap_servers: str
    options: dict = field(default_factory=dict)
    min_partitions: int | None = None
    reader_options: dict = field(default_factory=dict)

    def source_options(self, topic: str, starting_offsets: str) -> dict:
        """Reader options: ``min_partitions`` splits large topic partitions into
        more tasks, so decoding is not limited to the topic's partition count."""
        opts = {f"kafka.{k}": v for k, v in self.options.items()}
        opts.update(
            {
                "kafka.bootstrap.servers": self.bootstrap_servers,
                "subscribe": topic,
                "includeHeaders": "true",
                "startingOffsets": starting_offsets,
            }
        )
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        opts.update({k: str(v) for k, v in self.reader_options.items()})
        return opts

    def sink_options(self) -> dict:
        opts = {f"kafka.{k}": v for k, v in self.options.items()}
        opts["kafka.bootstrap.servers"] = self.bootstrap_servers
        return opts


def _transport(transport) -> FileTransport | KafkaTransport:
    return FileTransport(transport) if isinstance(transport, str) else transport


def read_topic(
    spark: SparkSession,
    transport,
    topic: str,
    streaming: bool = False,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of one topic with Kafka's columns: key, value, topic, partition,
    offset, timestamp, timestampType, headers.

    The topic name is checked before anything is read.
    """
    check_topic(topic)
    transport = _transport(transport)
    if isinstance(transport, KafkaTransport):
        opts = transport.source_options(topic, starting_offsets)
        reader = spark.readStream if streaming else spark.read
        if not streaming:
            opts.setdefault("endingOffsets", "latest")
        return reader.format("kafka").options(**opts).load()
    wanted = F.col("topic") == F.lit(topic)
    if not streaming:
        return spark.read.schema(TOPIC_RECORD).parquet(transport.path).where(wanted)
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(transport.path)).where(wanted)


def read_topics(spark: SparkSession, transport, topics=None, streaming: bool = False) -> DataFrame:
    """Records of several topics at once (all three by default), in one scan."""
    from feedflow.schemas import TOPICS

    topics = tuple(topics or TOPICS)
    for t in topics:
        check_topic(t)
    transport = _transport(transport)
    if isinstance(transport, KafkaTransport):
        opts = transport.source_options(",".join(topics), "earliest")
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load()
    wanted = F.col("topic").isin(*topics)
    if not streaming:
        return spark.read.schema(TOPIC_RECORD).parquet(transport.path).where(wanted)
    return spark.readStream.schema(TOPIC_RECORD).parquet(stream_path(transport.path)).where(wanted)


def decode_records(records: DataFrame, with_key: bool = False) -> DataFrame:
    """Replace the binary value (and optionally key) with its UTF-8 text.

    The bytes are taken as characters; JSON escapes inside are not interpreted.
    """
    cols = []
    for name in records.columns:
        if name == "value" or (with_key and name == "key"):
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return records.select(*cols)


def provenance_headers(file_name: Column, line_no: Column) -> Column:
    """Message headers naming the feed line a message came from."""
    return F.array(
        F.struct(F.lit("file_name").alias("key"), F.encode(file_name, "UTF-8").alias("value")),
        F.struct(F.lit("line_no").alias("key"), F.encode(line_no.cast("string"), "UTF-8").alias("value")),
    )


def header_value(name: str) -> Column:
    """The text of header ``name`` of a record, or null."""
    match = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.element_at(match, 1)["value"].cast("string")


def to_records(messages: DataFrame) -> DataFrame:
    """Shape messages (``topic``, text ``value``, optional ``key``/``headers``)
    into the record columns a topic sink accepts."""
    cols = messages.columns
    key = F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")
    headers = F.col("headers") if "headers" in cols else F.lit(None).cast(TOPIC_RECORD["headers"].dataType)
    return messages.select(
        key.alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.col("topic"),
        headers.alias("headers"),
    )


def publish(messages: DataFrame, transport, mode: str = "append") -> None:
    """Write messages to their topics, one record per message.

    ``messages`` needs ``topic`` and text ``value`` columns; ``key`` and
    ``headers`` are optional. Publishing appends, so sending the same
    messages twice delivers them twice, as a producer would.
    """
    records = to_records(messages)
    transport = _transport(transport)
    if isinstance(transport, KafkaTransport):
        records.write.format("kafka").options(**transport.sink_options()).save()
        return
    records.write.mode(mode).partitionBy("topic").parquet(transport.path)


def publish_stream(messages: DataFrame, transport, checkpoint: str, trigger: dict | None = None):
    """Start a streaming query that publishes messages as they are produced.

    The file transport uses Spark's file sink, whose commit log makes each
    micro-batch land exactly once across restarts; Kafka is at-least-once.
    """
    records = to_records(messages)
    transport = _transport(transport)
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if isinstance(transport, KafkaTransport):
        return writer.format("kafka").options(**transport.sink_options()).start()
    return writer.format("parquet").partitionBy("topic").outputMode("append").start(transport.path)
