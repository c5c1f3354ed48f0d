"""Compress vectors into short codes: one codebook entry for each part of a vector.

The codebooks are refined in integers, so codes and codebooks are the same however
the rows are spread. Each task keeps its rows in chunks. For every part of the
vectors a chunk is put in the order of a Hilbert curve and cut into flat blocks,
stored with the box that holds a block's points and with their sum. An entry whose
least distance to a box is above another entry's greatest cannot be nearest to any
point in it. What is left is a block's shortlist: a single entry takes the block's
stored sum, several are compared point by point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from feedflow.llm.blocks import lists, stored

#: Components count in steps of 1 / SCALE.
SCALE = 256
#: Vectors reaching this far (in steps) are left out, as their distances need over 64 bits.
FARTHEST = 1 << 27
CHUNK_ROWS = 1 << 16
BLOCK_POINTS = 64


@dataclass(frozen=True)
class Codes:
    """``rows`` with the columns ``code`` (one index a part) and ``error``, and the codebooks.

    ``codebooks`` has the shape (parts, entries, components of a part).
    """

    rows: DataFrame
    codebooks: np.ndarray

    def sha256(self) -> str:
        """Digest of all entries' components, in order, as decimal text joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer ``points`` along a Hilbert curve through their box."""
    count, dims = points.shape
    used = min(dims, 62)
    bits = max(1, min(16, 62 // used))
    x = (points[:, :used] - points[:, :used].min(axis=0)).astype(np.int64)
    x >>= max(0, int(x.max()).bit_length() - bits)
    x = np.ascontiguousarray(x.T)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(used):
            turned = (x[i] >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, used):
        x[i] ^= x[i - 1]
    flip = np.zeros(count, np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros(count, np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(used):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return np.argsort(key, kind="stable")


@dataclass
class Blocks:
    """One part of a chunk's vectors in flat blocks along a Hilbert curve."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        order = hilbert_order(points)
        points = points[order]
        starts = np.arange(0, len(points), BLOCK_POINTS)
        low, high, sums = (f.reduceat(points, starts, axis=0) for f in (np.minimum, np.maximum, np.add))
        return cls(order, points, low, high, sums)

    def shortlists(self, book: np.ndarray) -> np.ndarray:
        """For each block and entry, whether the entry can be nearest to a point of the block."""
        below, above = self.low[:, None] - book, book - self.high[:, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def compared(self, book: np.ndarray, listed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows (places in ``points``) of blocks, the nearest entry of each, and its squared distance.

        Blocks with shortlists of one length go together. Of equally near entries the first wins.
        """
        lengths = listed.sum(axis=1)
        for length in np.unique(lengths[lengths > 0]):
            blocks = np.flatnonzero(lengths == length)
            entries = np.nonzero(listed[blocks])[1].reshape(len(blocks), length)
            rows = blocks[:, None] * BLOCK_POINTS + np.arange(BLOCK_POINTS)
            block, place = np.nonzero(rows < len(self.points))
            rows = rows[block, place]
            far = np.zeros((len(rows), length), np.int64)
            for i in range(book.shape[1]):
                far += (self.points[rows, i, None] - book[entries, i][block]) ** 2
            best = far.argmin(axis=1)
            yield rows, entries[block, best], far[np.arange(len(rows)), best]

    def tally(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points are nearest to each entry, and the sums of their components."""
        counts, sums = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
        listed = self.shortlists(book)
        alone = listed.sum(axis=1) == 1
        whole = np.flatnonzero(alone)
        if len(whole):
            entry = listed[whole].argmax(axis=1)
            sizes = np.minimum(len(self.points) - whole * BLOCK_POINTS, BLOCK_POINTS)
            np.add.at(counts, entry, sizes)
            np.add.at(sums, entry, self.sums[whole])
        listed[alone] = False
        for rows, entry, _ in self.compared(book, listed):
            np.add.at(counts, entry, 1)
            np.add.at(sums, entry, self.points[rows])
        return counts, sums


def _chunks(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """The vectors in chunks: kept columns as a list of rows, and for every part its blocks."""
    kept = [name for name in vectors.columns if name != column]
    frame = vectors.select(F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"), F.col(f"`{column}`").alias("v"))
    array = ArrayType(IntegerType())
    fields = [StructField(name, array) for name in ("order", "points", "low", "high", "sums")]
    schema = StructType([StructField("rows", ArrayType(frame.schema["row"].dataType)), *fields])

    def chunk(rows: list[pa.Array], values: list[np.ndarray]) -> pa.RecordBatch:
        points = np.concatenate(values)
        made = [Blocks.of(part) for part in np.split(points, parts, axis=1)]
        rows = pa.concat_arrays(rows)
        arrays = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)]
        for field in fields:
            flat = np.concatenate([getattr(blocks, field.name).ravel() for blocks in made]).astype(np.int32)
            arrays.append(lists(flat, np.array([len(flat)])))
        return pa.RecordBatch.from_arrays(arrays, schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, values, size = [], [], 0
        for batch in batches:
            if not len(batch):
                continue
            rows.append(batch.column(0))
            values.append(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))
            size += len(batch)
            if size >= CHUNK_ROWS:
                yield chunk(rows, values)
                rows, values, size = [], [], 0
        if size:
            yield chunk(rows, values)

    return frame.mapInArrow(run, schema)


def _blocks(batch: pa.RecordBatch, i: int, parts: int, width: int) -> list[Blocks]:
    """The blocks of every part of chunk ``i`` of a batch."""
    order, points, low, high, sums = (
        batch.column(name)[i].values.to_numpy().astype(np.int64).reshape(parts, -1) for name in ("order", "points", "low", "high", "sums")
    )
    shaped = [[flat.reshape(-1, width) for flat in column] for column in (points, low, high, sums)]
    return [Blocks(order[part], *(column[part] for column in shaped)) for part in range(parts)]


def _refined(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the mean, rounded down, of its parts."""
    parts, size, width = books.shape
    schema = "part int, entry int, count long, sums array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                for part, blocks in enumerate(_blocks(batch, i, parts, width)):
                    more = blocks.tally(books[part])
                    counts[part] += more[0]
                    sums[part] += more[1]
        part, entry = np.nonzero(counts)
        columns = [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry])]
        columns.append(lists(sums[part, entry].ravel(), np.full(len(part), width)))
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "count", "sums"])

    tallies = chunks.select("order", "points", "low", "high", "sums").mapInArrow(run, schema)
    totals = tallies.groupBy("part", "entry").agg(
        F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")
    )
    books = books.copy()
    for row in totals.collect():
        books[row.part, row.entry] = [total // row["count"] for total in row.sums]
    return books


def _assigned(chunks: DataFrame, books: np.ndarray) -> DataFrame:
    """The kept columns of each vector with its code and the sum of its squared distances."""
    parts, size, width = books.shape
    row = chunks.schema["rows"].dataType.elementType
    schema = StructType([StructField("row", row), StructField("code", BinaryType()), StructField("error", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = batch.column("rows")[i].values
                codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for part, blocks in enumerate(_blocks(batch, i, parts, width)):
                    for places, entry, far in blocks.compared(books[part], blocks.shortlists(books[part])):
                        at = blocks.order[places]
                        codes[at, part] = entry
                        error[at] += far
                text = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(rows), [None, pa.py_buffer(codes.tobytes())])
                yield pa.RecordBatch.from_arrays([rows, text.cast(pa.binary()), pa.array(error)], schema.names)

    coded = chunks.mapInArrow(run, schema)
    return coded.select("row.*", "code", "error")


def compress_vectors(
    vectors: DataFrame, id_column: str, column: str, parts: int = 16, entries: int = 64, rounds: int = 2
) -> Codes:
    """Code every vector by the nearest codebook entry of each of its equal parts.

    Components become whole steps of 1 / ``SCALE``, rounded down. The codebooks start
    as the parts of the ``entries`` (at most 256) vectors with the least ids and are
    refined ``rounds`` times; entries that nothing is nearest to stay. Null vectors and
    those with null, non-finite or very large components (``FARTHEST``) are left out.
    So are vectors of another length than the first one, or if it doesn't divide into
    ``parts``. Rows with equal or null ids are kept, each with its own code. Other
    columns are passed on; ``code`` and ``error`` replace columns of these names.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte a part, so a codebook has 1 to 256 entries")
    v = F.col(f"`{column}`")
    steps = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < FARTHEST // SCALE))
    clean = vectors.where(v.isNotNull() & (F.size(v) > 0) & (F.size(v) % parts == 0) & usable)
    replaced = {"code", "error"} - {id_column}
    clean = clean.drop(*[name for name in clean.columns if name.lower() in replaced])
    whole = clean.withColumn(column, F.when(usable, steps).cast("array<int>"))
    seeds = whole.orderBy(F.asc_nulls_last(f"`{id_column}`"), column).limit(entries).select(column).collect()
    length = len(seeds[0][0]) if seeds else parts
    first = np.array([row[0] for row in seeds if len(row[0]) == length], np.int64).reshape(-1, parts, length // parts)
    books = np.ascontiguousarray(first.transpose(1, 0, 2))
    chunks = stored(_chunks(whole.where(F.size(v) == length), column, parts), "vector-blocks")
    for _ in range(rounds):
        books = _refined(chunks, books)
    return Codes(_assigned(chunks, books), books)
