"""Pack tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full ones; only the first piece
may be shorter. What remains is bin packing with many pieces of at most 1024
different lengths, so it is solved for the histogram of lengths: the linear
program over configurations (multisets of lengths that fit in a sequence), by
multiplicative weights. Each turn, a knapsack table finds the configuration of
the greatest weight; lengths that lag behind gain weight. The solution is
rounded down, and what it leaves goes best-fit.

Only the histogram reaches the driver. The pieces of a length are numbered, and
the numbers say which sequence each piece goes to, and where.
"""

from __future__ import annotations

import functools
import itertools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from feedflow.llm.blocks import TextBlock, range_hashes, stored, text_blocks

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Turns of the linear program, how strongly weights react to lengths that lag
#: behind, how much more than in proportion a long piece weighs (short ones are
#: easy to place later), and how many tokens a configuration may leave free.
TURNS = 500
RATE = 0.3
LONG_FIRST = 1.2
MOST_WASTE = 1

LETTER, NUMBER, OTHER, SPACE = range(4)


@functools.cache
def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            kinds[code] = LETTER if kind == "L" else NUMBER
    for first, last in ((9, 13), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A)):
        kinds[first : last + 1] = SPACE
    kinds[[0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return kinds


def split_pieces(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer's pieces of text begin.

    ``codes`` are the characters of all texts, which begin at ``offsets``. A
    piece is a run of letters, of numbers or of other signs, with a space
    before it if there is one; an English ending such as 's; or white space.
    """
    n = len(codes)
    kind = _character_kinds()[codes]
    first_of_text = np.zeros(n + 3, bool)
    first_of_text[offsets] = True
    new_run = first_of_text[:n].copy()
    new_run[1:] |= kind[1:] != kind[:-1]
    after_space = np.zeros(n, bool)
    after_space[1:] = (codes[:-1] == 32) & ~first_of_text[1:n]
    begins = new_run & ~(after_space & (kind != SPACE))
    before_run = np.zeros(n, bool)
    before_run[:-1] = new_run[1:] & (kind[1:] != SPACE) & ~first_of_text[1:n]
    begins |= before_run & (kind == SPACE)

    quotes = np.flatnonzero((codes == 39) & new_run & ~after_space)
    if len(quotes):
        padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        inside, inside_two = ~first_of_text[quotes + 1], ~first_of_text[quotes + 2]
        ending = np.where(inside & np.isin(one, [ord(x) for x in "stmd"]), 1, 0)
        for a, b in ("re", "ve", "ll"):
            ending[inside & inside_two & (one == ord(a)) & (two == ord(b))] = 2
        quotes, ending = quotes[ending > 0], ending[ending > 0]
        begins[quotes + 1] = False
        rest = quotes + 1 + ending
        rest = rest[rest < n]
        begins[rest[(kind[rest] == LETTER) & ~first_of_text[rest]]] = True
    return np.flatnonzero(begins)


def _byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte.

    Visible Latin-1 characters stand for themselves, and the other bytes, in
    order, for the letters from U+0100 on.
    """
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class Encoder:
    """Token ids of many texts; each distinct piece of text is tokenised once."""

    #: Distinct pieces that are remembered before all are forgotten.
    MOST_PIECES = 300_000

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.array([END_TOKEN], np.uint32)
        self.starts = np.array([0, 1], np.int64)

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        tokenize = self.tokenizer.model.tokenize
        found = [
            [token.id for token in tokenize(text.encode().decode("latin-1").translate(BYTE_LETTERS))] for text in texts
        ]
        first = len(self.starts) - 1
        self.known.update(zip(hashes, range(first, first + len(found)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found])])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, ``END_TOKEN`` after each text, and where texts begin."""
        text = block.data.tobytes().decode()
        if any(token in text for token in self.special):
            parts = [block.data[a:b].tobytes().decode() for a, b in zip(block.offsets, block.offsets[1:], strict=False)]
            ids = [[*x.ids, END_TOKEN] for x in self.tokenizer.encode_batch(parts, add_special_tokens=False)]
            return np.concatenate([np.array(x, np.uint32) for x in ids]), np.cumsum([0, *map(len, ids)])
        if len(self.known) > self.MOST_PIECES:
            self._forget()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        offsets = characters[block.offsets]
        starts = split_pieces(codes, offsets) if len(codes) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(codes)) if len(starts) else starts
        hashes = range_hashes(codes.astype(np.uint64) + np.uint64(1), starts, ends)
        number, distinct = pd.factorize(hashes)
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            first = np.full(len(keys), -1)
            first[number[::-1]] = np.arange(len(number))[::-1]
            at = first[new]
            self._learn([keys[i] for i in new], [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        pieces = np.array([self.known[key] for key in keys], np.int64)[number] if keys else np.zeros(0, np.int64)
        last = np.searchsorted(starts, offsets[1:])
        pieces = np.insert(pieces, last, 0)
        sizes = np.diff(self.starts)[pieces]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.starts[pieces] - upto[:-1], sizes)]
        return ids, upto[np.concatenate([[0], last + np.arange(1, block.rows + 1)])]


@functools.cache
def _encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


_PIECES = StructType(
    [
        StructField("piece", IntegerType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("ids_crc32", LongType()),
        StructField("_task", IntegerType()),
        StructField("_number", LongType()),
    ]
)


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of each document.

    ``_number`` counts the pieces of one length within the task ``_task``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, texts = encoder.encode(block)
                total = np.diff(texts)
                first = np.where(total > size, (total - 1) % size + 1, total)
                count = (total - first) // size + 1
                row = np.repeat(np.arange(block.rows), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                length = np.where(piece == 0, first[row], size)
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * size)
                data = memoryview(ids.astype("<u4").tobytes())
                at = texts[row] + start
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                number = np.empty(len(row), np.int64)
                number[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=size + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.rows).take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(sums, pa.int64()),
                        pa.array(np.full(len(row), task, np.int32)),
                        pa.array(number),
                    ],
                    ["doc_id", *_PIECES.names],
                )

    frame = docs.select("doc_id", "text")
    return frame.mapInArrow(run, StructType([frame.schema["doc_id"], *_PIECES.fields]))


def heaviest_configuration(lengths: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """How often each length stands in the configuration of the greatest weight."""
    best = np.zeros(size + 1)
    choice = np.full(size + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(size + 1), "right")
    for room in range(lengths[0], size + 1):
        n = fitting[room]
        values = best[room - lengths[:n]] + weights[:n]
        at = int(values.argmax())
        best[room], choice[room] = values[at], at
    counts, room = np.zeros(len(lengths), np.int64), size
    while room >= lengths[0]:
        counts[choice[room]] += 1
        room -= lengths[choice[room]]
    return counts


def _best_fit(left: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Fill one sequence from what is ``left``, always with the longest that fits."""
    counts, room = np.zeros(len(lengths), np.int64), size
    for i in range(len(lengths) - 1, -1, -1):
        more = min(room // int(lengths[i]), int(left[i]))
        counts[i] = more
        room -= more * int(lengths[i])
    return counts


def pack_histogram(histogram: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[int, np.ndarray]]:
    """Configurations that hold ``histogram[n]`` pieces of each length n exactly.

    Returns (number of sequences, pieces of each length in one of them).
    """
    lengths = np.flatnonzero(histogram)
    left = histogram[lengths].astype(np.int64)
    chosen: list[tuple[int, np.ndarray]] = []

    def take(times: float, counts: np.ndarray) -> None:
        nonlocal left
        used = counts > 0
        times = min(int(times), int((left[used] // counts[used]).min()))
        if times:
            left = left - times * counts
            whole = np.zeros(size + 1, np.int64)
            whole[lengths] = counts
            chosen.append((times, whole))

    if len(lengths) and lengths[-1] == size:
        take(left[-1], (lengths == size).astype(np.int64))
    for counts, times in _fractional_configurations(lengths, left, size):
        take(times, counts)
    while left.any():
        take(left.max(), _best_fit(left, lengths, size))
    return chosen


def _fractional_configurations(
    lengths: np.ndarray, wanted: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, float]]:
    """The linear program's configurations and how often to use each, most used first."""
    step = int(wanted @ lengths) / size / TURNS
    open_ = np.flatnonzero(wanted)
    if step < 1:
        return
    covered = np.zeros(len(lengths))
    times: dict[bytes, float] = {}
    for turn in range(TURNS):
        due = wanted[open_] * (turn + 1) / TURNS
        behind = (due - covered[open_]) / np.maximum(wanted[open_], step)
        weights = (lengths[open_] / size) ** LONG_FIRST * np.exp(RATE * np.clip(behind, -5, 5))
        counts = np.zeros(len(lengths), np.int64)
        counts[open_] = heaviest_configuration(lengths[open_], weights, size)
        counts = np.minimum(counts, wanted)
        covered += counts * step
        if size - int(counts @ lengths) <= MOST_WASTE:
            times[counts.tobytes()] = times.get(counts.tobytes(), 0) + step
    for key in sorted(times, key=times.__getitem__, reverse=True):
        yield np.frombuffer(key, np.int64), times[key]


class Places:
    """Sequence and offset for the k-th piece of each length."""

    def __init__(self, configurations: list[tuple[int, np.ndarray]], size: int) -> None:
        found: list[tuple[int, int, int, int, int]] = []
        before, sequence = np.zeros(size + 1, np.int64), 0
        for times, counts in configurations:
            offset = 0
            for length in np.flatnonzero(counts)[::-1].tolist():
                each = int(counts[length])
                found.append((length, int(before[length]), each, sequence, offset))
                before[length] += times * each
                offset += each * length
            sequence += times
        self.table = np.array(sorted(found), np.int64).reshape(-1, 5)
        self.span = int(before.max()) + 1
        self.keys = self.table[:, 0] * self.span + self.table[:, 1]

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, length * self.span + number, "right") - 1
        _, first, each, sequence, offset = self.table[at].T
        turn, place = np.divmod(number - first, each)
        return sequence + turn, offset + place * length


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes, in as few sequences as possible.

    ``tokenizer`` is the path of a byte-level tokenizer file. Each row of
    ``docs`` (``doc_id``, ``text``) is tokenised and ended by ``END_TOKEN``, so
    a null or empty text has one token. Repeated rows are packed each for
    themselves. The result has ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of its little-endian
    32-bit ids), ``sequence_id`` and ``offset``, its place there.
    """
    pieces = stored(cut_documents(docs, tokenizer, size), "packing")
    each = pieces.groupBy("_task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(each.withColumn("_base", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "packing")
    histogram = np.zeros(size + 1, np.int64)
    for row in bases.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row.length] = row.n
    places = docs.sparkSession.sparkContext.broadcast(Places(pack_histogram(histogram, size), size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (
        pieces.join(bases.drop("n"), ["_task", "length"])
        .withColumn("_place", place("length", F.col("_number") + F.col("_base")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")
    )
