"""Tumbling event-time window counts and their changelogs.

Windows are epoch-aligned and half-open, ``[start, end)``. Rows with a null
time fall in no window and null ids are not counted; empty windows have no
row. Counting is a partial aggregation before the shuffle, so only one row
per window and input partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = "15 minutes"
# Relative error of the approximate distinct counts (HyperLogLog++).
APPROX_RSD = 0.01
# Base-2 logarithm of a full sketch's slots; 14 gives a relative error of 0.8%.
SKETCH_BITS = 14


def window_counts(
    df: DataFrame,
    keys: Sequence[str] = (),
    time_col: str = "created_at",
    id_col: str = "id",
    size: str = WINDOW,
    watermark: str | None = None,
) -> DataFrame:
    """Count non-null ids per ``keys`` and tumbling window of ``time_col``.

    With ``watermark`` (a delay such as ``"30 minutes"``) a stream can run in
    append mode: each window is emitted once, when final, and rows older than
    the watermark are dropped.
    """
    if watermark is not None:
        df = df.withWatermark(time_col, watermark)
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, F.window(time_col, size).alias("window"))
        .agg(F.count(id_col).alias("count"))
    )


def flatten_window(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace the window struct with ``window_start`` and ``window_end``."""
    return df.select(
        *keys,
        F.col("count"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def latest_counts(changelog: DataFrame, keys: Sequence[str] = ("topic",)) -> DataFrame:
    """Current counts from a window changelog: the newest revision per window.

    Counts only grow, so the newest revision is the largest count; summing
    revisions would overcount. Repeated rows from retried writes change nothing.
    """
    return changelog.groupBy(*keys, "window_start").agg(
        F.max("window_end").alias("window_end"), F.max("count").alias("count")
    )


def approx_window_counts(
    df: DataFrame,
    keys: Sequence[str] = ("topic",),
    time_col: str = "created_at",
    id_col: str = "id",
    size: str = WINDOW,
) -> DataFrame:
    """Approximate distinct ids per ``keys`` and window, from sketches.

    An id counts in every window in which any of its records falls. A sketch
    grows with its ids up to a fixed size, so windows of a few ids stay small.
    """
    return (
        df.where(F.col(time_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(*keys, F.window(time_col, size).alias("window"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(id_col, F.lit(SKETCH_BITS))).cast("double").alias("approx_count"))
        .select(
            *keys,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "approx_count",
        )
    )


def approx_distinct(df: DataFrame, keys: Sequence[str] = ("topic",), id_col: str = "id", rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct non-null ids per ``keys`` (HyperLogLog++)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(id_col, rsd).cast("double").alias("approx_ids"))
