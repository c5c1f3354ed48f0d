"""Readers for the raw status feed.

The feed is a set of JSON-lines files. Two forms are supported, both giving
rows of ``(file_name, line_no, line)``:

- a Parquet table of feed lines that already carries those columns, and
- the raw ``.jsonl`` files themselves.

Both can be read as a batch or as a stream of files that land in a folder.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.schemas import FEED_LINE
from feedflow.sources.paths import stream_path


def read_feed_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed lines stored as Parquet with ``file_name, line_no, line`` columns."""
    if not streaming:
        return spark.read.schema(FEED_LINE).parquet(path)
    reader = spark.readStream.schema(FEED_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def read_feed_files(
    spark: SparkSession,
    root: str,
    streaming: bool = False,
    glob: str = "*",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw JSON-lines feed files under ``root``, one row per line.

    Every file is read; ``glob`` can narrow that to some names.
    ``file_name`` is the file's path relative to ``root`` and ``line_no`` its
    0-based line position. Only a line feed ends a line, and a final one starts no
    empty line. In batch a large file is read by many tasks. A stream reads each new
    file whole, as its micro-batches can't look ahead; keep such files small.
    """
    root = root.rstrip("/")
    if streaming:
        lines = _streamed_lines(spark, root, glob, max_files_per_trigger)
    else:
        lines = _numbered_lines(spark, root, glob)
    # The path is URL-encoded; a plus sign in it stands for itself.
    path = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    folder = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root)
    folder = (folder if folder.startswith("/") else os.path.abspath(folder)) + "/"
    start = F.instr(path, folder) + F.lit(len(folder))
    return lines.select(path.substr(start, F.length(path)).alias("file_name"), "line_no", "line")


def _streamed_lines(spark: SparkSession, root: str, glob: str, max_files_per_trigger: int | None) -> DataFrame:
    """``file_path, line_no, line`` of the files that land under ``root``."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text = F.col("value")
    body = F.when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    lines = reader.load(root).select(F.col("_metadata.file_path").alias("file_path"), F.posexplode(F.split(body, "\n", -1)))
    return lines.select("file_path", F.col("pos").cast("bigint").alias("line_no"), F.col("col").alias("line"))


def _numbered_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """``file_path, line_no, line`` of all files under ``root``, each read in ranges of bytes.

    A first pass counts the lines of every range; a running total per file then says
    with which number a range begins. It has one row for each range, all of which
    Spark's driver lists to plan the scan anyway, so it is broadcast and no line is
    shuffled. Both passes must cut the files alike, so the number of tasks that the
    cut depends on is fixed first. The reader drops a byte-order mark at the start of
    a file. It shows as bytes that the file has and its lines lack, and is put back;
    a file of nothing but a mark gives no line.
    """
    tasks = "spark.sql.files.minPartitionNum"
    if spark.conf.get(tasks, None) is None:
        spark.conf.set(tasks, spark.sparkContext.defaultParallelism)
    reader = spark.read.format("text").option("lineSep", "\n")
    files = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
    meta = [F.col(f"_metadata.{name}").alias(name) for name in ("file_path", "file_block_start", "file_size")]
    lines = files.select("value", *meta, F.monotonically_increasing_id().alias("at"))
    ranges = lines.groupBy("file_path", "file_block_start").agg(
        F.min("at").alias("first"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.max("file_size").alias("size"),
    )
    file = Window.partitionBy("file_path")
    before = file.orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "file_path",
        "file_block_start",
        (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        # Two bytes if the last line has no line feed.
        (F.col("size") - F.sum("bytes").over(file)).isin(2, 3).alias("marked"),
    )
    found = lines.join(F.broadcast(ranges), ["file_path", "file_block_start"], "left")
    moved = F.raise_error(F.lit("the feed files changed while they were read")).cast("bigint")
    numbered = found.select("file_path", "marked", "value", F.coalesce(F.col("at") + F.col("shift"), moved).alias("line_no"))
    line = F.when(F.col("marked") & (F.col("line_no") == 0), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return numbered.select("file_path", "line_no", line.alias("line"))
