"""Texts as blocks of bytes, and their words as hashes, for work in numpy.

A word is a run of ASCII letters and digits and of any non-ASCII characters;
A-Z count as a-z. In UTF-8 every byte of a non-ASCII character is 0x80 or
more, so words can be found in the bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.session import scratch_dir

#: Texts come to a Python worker in batches of about ``BATCH_BYTES`` and are
#: worked on in blocks of ``BLOCK_BYTES``, whose arrays take some 50 times that.
BATCH_BYTES = 8 << 20
BLOCK_BYTES = 1 << 18


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass
class TextBlock:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch, as bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``size`` bytes of whole rows.

    A null counts as an empty text. A longer text gets a block of its own.
    """
    if len(column) == 0:
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        cut = offsets[first : last + 1]
        yield TextBlock(first, data[cut[0] : cut[-1]], cut - cut[0])
        first = last


def _folded_bytes() -> np.ndarray:
    """For each byte of a word its lower-case form; 0 for any other byte."""
    table = np.zeros(256, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for first, last in ("09", "az"):
        table[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


FOLDED = _folded_bytes()
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; kept for later calls."""
    have = _powers.setdefault(base, np.ones(1, np.uint64))
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 2**64))
        have = np.concatenate([have, have * step])
    _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range ``values[start:end]``, by its content alone."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(_BASE, n), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, n + 1)[starts])


@dataclass
class Words:
    """The words of a block: hashes, byte ranges, and where each row's begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words_of(block: TextBlock) -> Words:
    """Find and hash the words of a block; no word spans two rows."""
    folded = FOLDED[block.data]
    inside = np.zeros(len(folded) + 2, np.int8)
    inside[1:-1] = folded != 0
    edge = np.diff(inside)
    begins, stops = edge[:-1] == 1, edge[1:] == -1
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(folded))]
    joined = cuts[(folded[cuts] != 0) & (folded[cuts - 1] != 0)] if len(cuts) else cuts
    begins[joined] = True
    stops[joined - 1] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = range_hashes(_BYTE_VALUES[folded], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The word hashes of each text."""
    out: list[np.ndarray] = []
    for block in text_blocks(pa.array(texts, pa.string())):
        words = words_of(block)
        out += np.split(words.hashes, words.offsets[1:-1])
    return out


def map_blocks(
    df: DataFrame,
    compute: Callable[[TextBlock], list[pa.Array]],
    fields: StructType,
    keep: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """The columns ``keep`` of ``df`` and, for each row, the new ``fields``.

    ``compute`` gets a block of the ``text`` column and returns one array a
    field. Where a kept column has the name of a new one, the new one stays.
    Sets the session's size of Arrow batches to ``BATCH_BYTES``, so that long
    texts don't fill a worker's memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    new = {name.lower() for name in fields.names}
    keep = [name for name in keep if name.lower() not in new]
    frame = df.select(*[F.col(f"`{name}`") for name in keep], F.col(f"`{text}`").alias("_text"))
    schema = StructType([*frame.schema.fields[:-1], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(len(keep))):
                rows = batch.slice(block.first, block.rows)
                arrays = [rows.column(i) for i in range(len(keep))] + compute(block)
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return frame.mapInArrow(run, schema)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column: row i has the next ``counts[i]`` of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
