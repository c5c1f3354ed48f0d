"""Restart-safe sinks for micro-batches.

``foreachBatch`` is at-least-once: after a failure Spark runs the same
micro-batch again with the same id. These writers make that harmless by
giving each micro-batch its own partition of the target table
(``batch_id=N``) and overwriting just that partition, so a retried batch
replaces its own earlier attempt instead of appending a second copy.
Readers drop the ``batch_id`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from feedflow.session import path_exists

BATCH_COL = "batch_id"
DEFAULT_TRIGGER = {"availableNow": True}


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch as partition ``batch_id`` of the table at ``path``,
    replacing whatever an earlier attempt of the same batch wrote.

    Only that partition is replaced (dynamic partition overwrite); the rest
    of the table is left alone. The table belongs to the job that writes it.
    """
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .parquet(path)
    )


def declare_table(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = (), checkpoint: str | None = None
) -> None:
    """Make the table at ``path`` readable before its first row is written.

    An empty file with the table's columns goes to a partition of its own; a
    table declared earlier is left as it is. A job that goes on from ``checkpoint``
    has written its table before: if that is missing now, an empty one in its place
    would hide the loss, so none is made and an error is raised.
    """
    if checkpoint is not None and path_exists(spark, checkpoint):
        if not path_exists(spark, path):
            raise FileNotFoundError(f"{checkpoint} goes on writing {path}, which has been moved or deleted")
        return
    folder = "".join(f"/{name}=__HIVE_DEFAULT_PARTITION__" for name in partition_by) + f"/{BATCH_COL}=-1"
    columns = StructType([field for field in schema if field.name not in partition_by])
    spark.createDataFrame([], columns).coalesce(1).write.mode("ignore").parquet(path.rstrip("/") + folder)


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows written by ``write_batch`` (those of batches before ``before`` if
    given), or None before the first micro-batch. A table that is missing later
    has been moved or deleted, which is an error."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        if before:
            raise
        return None
    if before is not None:
        df = df.where(F.col(BATCH_COL) < F.lit(before))
    return df


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_batch``, without its ``batch_id`` column."""
    return spark.read.parquet(path).drop(BATCH_COL)


def stream_to_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each micro-batch of ``df`` to the table at ``path``, exactly once.

    Every record lands once even if a micro-batch runs twice or the query
    restarts from ``checkpoint``.
    """

    declare_table(df.sparkSession, path, df.schema, partition_by, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id, partition_by)

    return (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


# A changelog keeps a compacted copy of its latest counts every this many
# micro-batches, so a micro-batch reads one snapshot and the revisions written
# since, not the changelog's whole history.
SNAPSHOT_EVERY = 64


def declare_changelog(spark: SparkSession, path: str, keys: Sequence[str] = (), checkpoint: str | None = None) -> None:
    """``declare_table`` for a changelog of window counts, by ``keys`` if given."""
    columns = [("count", LongType()), ("window_start", TimestampType()), ("window_end", TimestampType())]
    columns = [(key, StringType()) for key in keys] + columns
    declare_table(spark, path, StructType([StructField(*column) for column in columns]), keys, checkpoint)


def snapshot_path(path: str) -> str:
    return f"{path.rstrip('/')}_latest"


def _latest_before(spark: SparkSession, path: str, batch_id: int, keys: Sequence[str], every: int) -> DataFrame | None:
    """Latest count per ``keys`` and window over the micro-batches before
    ``batch_id``: the newest snapshot that doesn't end with them, plus the
    revisions written after it."""
    cols = [*keys, "window_start", "window_end", "count"]
    covered = ((batch_id - 1) // every) * every - 1
    snapshot = None
    if covered >= 0:
        try:
            snapshot = spark.read.parquet(f"{snapshot_path(path)}/{BATCH_COL}={covered}").select(*cols)
        except AnalysisException:
            snapshot = None
    revisions = read_batches(spark, path, before=batch_id)
    if revisions is not None and snapshot is not None:
        revisions = revisions.where(F.col(BATCH_COL) > F.lit(covered))
    parts = [df.select(*cols) for df in (snapshot, revisions) if df is not None]
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*keys, "window_start").agg(F.max("window_end").alias("window_end"), F.max("count").alias("count"))


def stream_to_store(df: DataFrame, store, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch of ``df`` to ``table`` of a table store.

    A Parquet store gets the exactly-once writer of ``stream_to_table``. A
    JDBC store gets a plain append per micro-batch, which a retried batch
    repeats; merge such a table on its key, or keep ``batch_id`` in it and
    delete a batch before rewriting it, where exactly-once matters.
    """
    from feedflow.sources.tables import JdbcStore, write_table

    if not isinstance(store, JdbcStore):
        return stream_to_table(df, store.location(table), checkpoint, trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, store, table, mode="append")

    return (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def add_to_changelog(
    delta: DataFrame,
    path: str,
    batch_id: int,
    keys: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    snapshot_every: int = SNAPSHOT_EVERY,
) -> None:
    """Append the revised counts of the windows a micro-batch changed.

    ``delta`` holds this micro-batch's new counts per ``keys`` and window;
    each is added to the window's latest count from earlier micro-batches and
    written as a new revision. Counts only grow, so a window's latest
    revision is its largest, and a retried micro-batch, which sees the same
    earlier revisions, writes the same rows again. Every ``snapshot_every``
    micro-batches the latest counts of all windows are written to a snapshot
    next to the changelog (``<path>_latest``), which later micro-batches read
    instead of the changelog's older revisions.
    """
    spark = delta.sparkSession
    prior = _latest_before(spark, path, batch_id, keys, snapshot_every)
    out = delta
    if prior is not None:
        latest = prior.select(*keys, "window_start", F.col("count").alias("_prior"))
        out = delta.join(latest, [*keys, "window_start"], "left").select(
            *keys,
            (F.col("count") + F.coalesce(F.col("_prior"), F.lit(0))).alias("count"),
            "window_start",
            "window_end",
        )
    write_batch(out.select(*keys, "count", "window_start", "window_end"), path, batch_id, partition_by)
    if (batch_id + 1) % snapshot_every == 0:
        current = _latest_before(spark, path, batch_id + 1, keys, snapshot_every)
        if current is not None:
            write_batch(current, snapshot_path(path), batch_id)


def preview(
    df: DataFrame,
    mode: str = "append",
    sink: str = "console",
    name: str | None = None,
    trigger: dict | None = None,
    checkpoint: str | None = None,
    num_rows: int = 20,
) -> StreamingQuery | None:
    """Watch a stream: raw records in append mode, aggregates in complete mode.

    ``sink`` is ``console`` (prints each micro-batch on the driver's stdout,
    ``num_rows`` at most) or ``memory`` (a queryable in-memory table named
    ``name``, for small interactive checks only). A batch DataFrame is shown
    once, ``num_rows`` at most, and None is returned.
    """
    if not df.isStreaming:
        df.show(num_rows, truncate=False)
        return None
    writer = df.writeStream.format(sink).outputMode(mode).trigger(**(trigger or DEFAULT_TRIGGER))
    if sink == "console":
        writer = writer.option("truncate", "false").option("numRows", num_rows)
    if name:
        writer = writer.queryName(name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish,
    raising the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
