"""First-sighting-wins deduplication, in batch and in streaming.

Batch: ``first_by`` keeps, per key, the row that sorts first, as the minimum
of a struct that leads with the order columns. It aggregates in two phases,
a partial minimum per key before the shuffle and a final one after it, so a
key that holds a third of all rows sends at most one row per input
partition across the network, and no task ever holds a whole group.

Streaming, two forms:

- ``dedup_by_id``: Spark's streaming deduplication; an id emitted once is
  never emitted again, and the state holds only ids. Which sighting wins
  within one micro-batch is arbitrary.
- ``first_sightings``: a streaming aggregation that keeps, per key, the
  smallest record by an explicit order, so the winner is deterministic even
  within a micro-batch. Each micro-batch reports the keys it touched; those
  first seen in that micro-batch are picked out by ``new_in_batch``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST_ROW = "_first_row"
_BATCH_TIME = "_batch_time"
FIRST = "first"


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Batch: per distinct ``keys``, the row with the smallest ``order``.

    Rows tied on ``order`` are told apart by their remaining columns, so the
    answer does not depend on how the input was split.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    record = F.struct(*[F.col(c) for c in list(order) + rest])
    first = df.groupBy(*keys).agg(F.min(record).alias(_FIRST_ROW))
    return first.select(*keys, f"{_FIRST_ROW}.*").select(*df.columns)


def dedup_by_id(
    df: DataFrame,
    order_by: Sequence | None = None,
    watermark: tuple[str, str] | None = None,
) -> DataFrame:
    """Keep the first row seen for each non-null ``id``.

    In batch, ``order_by`` defines "first" (required for a deterministic
    answer). On a stream, state lasts for the life of the query unless a
    ``watermark`` ``(event_time_column, delay)`` is given, in which case
    duplicates are dropped only within the watermark delay and state stays
    bounded.
    """
    df = df.where(F.col("id").isNotNull())
    if df.isStreaming:
        if watermark is not None:
            column, delay = watermark
            return df.withWatermark(column, delay).dropDuplicatesWithinWatermark(["id"])
        return df.dropDuplicates(["id"])
    if order_by is None:
        raise ValueError("a batch dedup needs order_by to define the first row")
    return first_by(df, ["id"], order_by)


def first_sightings(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Streaming aggregation of each key's first record.

    Output columns: ``keys``, ``first`` (a struct of ``order`` then
    ``payload`` columns of the smallest record so far), and the processing
    times of the first and latest micro-batches that saw the key. Use in
    update mode and read each micro-batch with ``new_in_batch``.
    """
    record = F.struct(*[F.col(c) for c in list(order) + list(payload)])
    return (
        df.withColumn(_BATCH_TIME, F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(record).alias(FIRST),
            F.min(_BATCH_TIME).alias("first_batch"),
            F.max(_BATCH_TIME).alias("last_batch"),
        )
    )


def new_in_batch(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From one micro-batch of ``first_sightings``: the keys first seen in it,
    with their first record's columns and the micro-batch time as ``batch_time``.
    """
    return batch.where(F.col("first_batch") == F.col("last_batch")).select(
        *keys, f"{FIRST}.*", F.col("last_batch").alias("batch_time")
    )
