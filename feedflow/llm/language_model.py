"""Score texts with a hierarchical Pitman-Yor model of their words.

Each context has a restaurant whose customers are the words that followed it and
whose tables each serve one word. Every table is a customer of the parent that all
contexts share, so a word counts there by the contexts it is found in, not by how
often it is repeated. The parent's own new tables serve words never seen. A context
is the word before, hashed to one of ``CONTEXTS`` restaurants: a number that doesn't
grow with the corpus, so what is known of each restaurant fits every task.

Texts are held in chunks, and each chunk keeps its distinct cells (a word in a
context) with their counts. Cells are sent to routes by word: a route then has all
that is known of its words, and its answer goes back in the order of the question.
A chunk asks for a cell once however often it has it, so no word or pair of words,
common as it may be, fills a task.

The number of tables of each cell is sampled with Gibbs steps: all its customers
are seated anew, given the seating everywhere else. Probabilities are averaged over
the steps after the first. Totals of the contexts are brought up to date between
jobs, not within one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from feedflow.llm.blocks import stored, text_blocks
from feedflow.llm.tokens import byte_set, hashed_words, joined, packed, unpacked

GAPS = byte_set(" \t\n\v\f\r")
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0)

CONTEXT_BITS = 16
CONTEXTS = 1 << CONTEXT_BITS
BATCH_BYTES = 8 << 20
CHUNK_TOKENS = 1 << 21
ROUTE_CELLS = 1 << 20

#: Customers of a restaurant besides its own: they stand for its parent.
STRENGTH = 1.0
#: Gibbs steps, of which the first is not averaged; proposals weighed in each.
STEPS, DRAWS = 4, 2


def _chunks(docs: DataFrame, learn: Column, keep: Sequence[str]) -> DataFrame:
    """Texts in chunks: rows kept, tokens of each, their cells; distinct cells by word, with counts."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    row = F.struct(*[F.col(f"`{name}`") for name in keep])
    frame = docs.select(row.alias("row"), F.coalesce(learn, F.lit(True)).alias("learn"), F.col("text").alias("text"))
    blobs = ("sizes", "cells", "words", "runs", "contexts", "counts")
    schema = StructType(
        [StructField("chunk", LongType()), StructField("rows", ArrayType(frame.schema["row"].dataType)), StructField("n_cells", LongType())]
        + [StructField(name, BinaryType()) for name in blobs]
    )

    def chunk(number: int, rows: list, learned: list, tokens: list, sizes: list) -> pa.RecordBatch:
        rows, learned, tokens, sizes = pa.concat_arrays(rows), *map(np.concatenate, (learned, tokens, sizes))
        before = np.concatenate([[END], tokens[:-1]]) >> np.uint64(64 - CONTEXT_BITS)
        order = np.argsort(tokens)
        new = np.diff(tokens[order], prepend=tokens[order[:1]] + np.uint64(1)) != 0
        words = tokens[order][new]
        key = np.empty(len(tokens), np.int64)
        key[order] = np.cumsum(new) - 1
        key = (key << CONTEXT_BITS) | before.astype(np.int64)
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
        distinct = key[order][new]
        cells = np.empty(len(tokens), np.int32)
        cells[order] = np.cumsum(new) - 1
        counts = np.bincount(cells[np.repeat(learned, sizes)], minlength=len(distinct))
        runs = np.bincount(distinct >> CONTEXT_BITS, minlength=len(words))
        held = [sizes.astype(np.int32), cells, words, runs.astype(np.int32), (distinct % CONTEXTS).astype(np.uint16), counts.astype(np.int32)]
        arrays = [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([len(distinct)])]
        return pa.RecordBatch.from_arrays(arrays + [pa.array([packed(x)], pa.binary()) for x in held], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts, size = ([], [], [], []), 0
        for batch in batches:
            for block in text_blocks(batch.column(2), 1 << 20):
                words = hashed_words(block, GAPS)
                tokens = np.insert(words.hashes, words.offsets[1:], END)
                rows = batch.slice(block.first, block.rows)
                learned = rows.column(1).to_numpy(zero_copy_only=False)
                for part, more in zip(parts, (rows.column(0), learned, tokens, np.diff(words.offsets) + 1)):
                    part.append(more)
                size += len(tokens)
                if size >= CHUNK_TOKENS:
                    yield chunk(number, *parts)
                    parts, size, number = ([], [], [], []), 0, number + 1
        if size:
            yield chunk(number, *parts)

    return frame.mapInArrow(run, schema)


def _routes(chunks: DataFrame, routes: int) -> DataFrame:
    """One row a route: its distinct cells by word with all counts, and which each chunk asks for."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, runs = unpacked(row["words"], np.uint64), unpacked(row["runs"], np.int32)
                contexts, counts = unpacked(row["contexts"], np.uint16), unpacked(row["counts"], np.int32)
                # Routes are ranges of the words' hashes, so each gets a slice and answers join up again.
                route = ((words >> np.uint64(32)) * np.uint64(routes)) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(route.astype(np.int64), prepend=-1, append=-1))
                starts = np.concatenate([[0], np.cumsum(runs)])
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    cells = slice(starts[a], starts[b])
                    held = [packed(x) for x in (words[a:b], runs[a:b], contexts[cells], counts[cells])]
                    arrays = [pa.array([x]) for x in (int(route[a]), row["chunk"], *held)]
                    yield pa.RecordBatch.from_arrays(arrays, ["route", "chunk", "words", "runs", "contexts", "counts"])

    asked = chunks.select("chunk", "words", "runs", "contexts", "counts").mapInArrow(
        ask, "route long, chunk long, words binary, runs binary, contexts binary, counts binary"
    )

    def merge(group: pa.Table) -> pa.Table:
        held = group.to_pydict()
        words, runs = joined(held["words"], np.uint64), joined(held["runs"], np.int32)
        every = np.sort(words)
        every = every[np.diff(every, prepend=every[:1] + np.uint64(1)) != 0]
        key = np.repeat(np.searchsorted(every, words), runs) << CONTEXT_BITS
        key |= joined(held["contexts"], np.uint16)
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
        place = np.empty(len(key), np.int32)
        place[order] = np.cumsum(new) - 1
        cells = key[order][new]
        counts = np.bincount(place, weights=joined(held["counts"], np.int32), minlength=len(cells)).astype(np.int64)
        of_word = np.bincount(cells >> CONTEXT_BITS, weights=counts)
        sizes = [int(unpacked(blob, np.int32).sum()) for blob in held["runs"]]
        places = [packed(part) for part in np.split(place, np.cumsum(sizes)[:-1])]
        out = {
            "route": held["route"][:1],
            "tokens": [int(counts.sum())],
            "known": [int((of_word > 0).sum())],
            "once": [int((counts == 1).sum())],
            "twice": [int((counts == 2).sum())],
            "words": [packed((cells >> CONTEXT_BITS).astype(np.int32))],
            "contexts": [packed((cells % CONTEXTS).astype(np.uint16))],
            "counts": [packed(counts)],
            "chunks": [held["chunk"]],
            "places": [places],
        }
        return pa.table(out)

    return asked.groupBy("route").applyInArrow(
        merge,
        "route long, tokens long, known long, once long, twice long, words binary, contexts binary, counts binary,"
        " chunks array<long>, places array<binary>",
    )


def seat(counts: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """A number of tables for each group of ``counts`` customers (falling) who eat one dish.

    ``pull`` weighs a new table against the customers at others. Customers enter one
    after the other; from the sixteenth on, some enter together. As that favours some
    seatings, several are drawn and one is picked by its weight.
    """
    chosen, total = np.ones(len(counts)), np.full(len(counts), -np.inf)
    for _ in range(DRAWS):
        tables, weight, seated = np.ones(len(counts)), np.zeros(len(counts)), 1
        while active := int(np.searchsorted(-counts, -seated)):
            step = max(1, seated // 8)
            enter = np.minimum(step, counts[:active] - seated)
            room = pull[:active] + seated + (enter - 1) / 2 - discount * tables[:active]
            chance = np.minimum(pull[:active] / room, 1)
            weight[:active] += enter * np.log(room)
            tables[:active] += rng.random(active) < chance if step == 1 else rng.binomial(enter, chance)
            seated += step
        total = np.logaddexp(total, weight)
        chosen = np.where(np.log(rng.random(len(counts))) < weight - total, tables, chosen)
    return chosen


@dataclass(frozen=True)
class Restaurants:
    """Customers and tables of every context, and the discounts of contexts and parent."""

    customers: np.ndarray
    tables: np.ndarray
    discount: float
    parent_discount: float
    known: int

    def parent(self, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of words with so many tables in all contexts; 0 for one never seen."""
        new = STRENGTH + self.parent_discount * self.known
        return np.where(tables > 0, tables - self.parent_discount, new) / (STRENGTH + self.tables.sum())


def _seating(row: dict, at: Restaurants) -> tuple[np.ndarray, ...]:
    """Words, contexts and counts of a route's cells, and their mean numbers of tables.

    The same route and restaurants give the same seating again.
    """
    words, contexts = unpacked(row["words"], np.int32), unpacked(row["contexts"], np.uint16)
    counts = unpacked(row["counts"], np.int64)
    rng = np.random.default_rng(row["route"])
    tables = (counts > 0).astype(float)
    several = np.flatnonzero(counts > 1)
    several = several[np.argsort(-counts[several], kind="stable")]
    word, context, many = words[several], contexts[several], counts[several]
    mean = np.zeros(len(several))
    for step in range(STEPS):
        others = np.bincount(words, weights=tables)[word] - tables[several]
        pull = (STRENGTH + at.discount * at.tables[context]) * at.parent(np.maximum(others, 1))
        tables[several] = seat(many, pull, at.discount, rng)
        mean += tables[several] * (step > 0) / (STEPS - 1)
    tables[several] = mean
    return words, contexts, counts, tables


def _totals(routes: DataFrame, at: Restaurants | None) -> tuple[np.ndarray, np.ndarray]:
    """Customers and tables of every context, with one table a cell if no restaurants are given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        customers, tables = np.zeros(CONTEXTS), np.zeros(CONTEXTS)
        for batch in batches:
            for row in batch.to_pylist():
                if at is None:
                    contexts, counts = unpacked(row["contexts"], np.uint16), unpacked(row["counts"], np.int64)
                    seated = counts > 0
                else:
                    _, contexts, counts, seated = _seating(row, at)
                customers += np.bincount(contexts, weights=counts, minlength=CONTEXTS)
                tables += np.bincount(contexts, weights=seated, minlength=CONTEXTS)
        used = np.flatnonzero(customers)
        arrays = [pa.array(used), pa.array(customers[used]), pa.array(tables[used])]
        yield pa.RecordBatch.from_arrays(arrays, ["context", "customers", "tables"])

    rows = routes.select("route", "words", "contexts", "counts").mapInArrow(run, "context long, customers double, tables double")
    customers, tables = np.zeros(CONTEXTS), np.zeros(CONTEXTS)
    for row in rows.groupBy("context").agg(F.sum("customers").alias("c"), F.sum("tables").alias("t")).collect():
        customers[row.context], tables[row.context] = row.c, row.t
    return customers, tables


def _answers(routes: DataFrame, sampled: Restaurants, final: Restaurants) -> DataFrame:
    """For each chunk and route: log10 probabilities of the cells asked for, and counts of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, contexts, counts, tables = _seating(row, sampled)
                parent = final.parent(np.bincount(words, weights=tables))[words]
                own = counts - final.discount * tables
                shared = (STRENGTH + final.discount * final.tables[contexts]) * parent
                score = np.log10((own + shared) / (STRENGTH + final.customers[contexts])).astype(np.float32)
                of_word = np.bincount(words, weights=counts).astype(np.int64)
                for chunk, places in zip(row["chunks"], row["places"]):
                    places = unpacked(places, np.int32)
                    asked = words[places]
                    known = of_word[asked[np.diff(asked, prepend=-1) != 0]]
                    arrays = [pa.array([x]) for x in (chunk, row["route"], packed(score[places]), packed(known))]
                    yield pa.RecordBatch.from_arrays(arrays, ["chunk", "route", "scores", "known"])

    return routes.drop("tokens", "known", "once", "twice").mapInArrow(run, "chunk long, route long, scores binary, known binary")


def _learned(chunks: DataFrame) -> tuple[DataFrame, Restaurants, Restaurants]:
    """The routes, and the restaurants before and after their tables are sampled."""
    cells = chunks.agg(F.sum("n_cells")).first()[0] or 0
    routes = stored(_routes(chunks, 1 + cells // ROUTE_CELLS), "language-model-cells")
    size = routes.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("known", "once", "twice")]).first()
    # The usual estimate of a discount from what was seen once and twice.
    discount = (size.once + 1) / (size.once + 2 * size.twice + 2)
    customers, tables = _totals(routes, None)
    first = Restaurants(customers, tables, discount, discount, size.known)
    return routes, first, Restaurants(customers, _totals(routes, first)[1], discount, discount, size.known)


def score_texts(docs: DataFrame, learn: Column, keep: Sequence[str]) -> DataFrame:
    """The log10 probability of every text of ``docs``, learned from the rows where ``learn`` holds.

    A text's tokens are its words (between white space, A-Z as a-z) and one end. Returns
    the columns ``keep`` and, for each row: n_tokens; n_known, the tokens that occur in
    what was learned from; train_tokens, their number there; base_score, by word counts
    alone with 0.1 added to each; and score. Probabilities of all known words and of any
    unknown one add up to 1 in either. A null text counts as empty, rows where ``learn``
    is null are learned from, repeated rows count each time. Of columns with one of
    these names the new one stays.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    keep = [name for name in keep if name.lower() not in new]
    chunks = stored(_chunks(docs, learn, keep), "language-model-texts")
    routes, first, final = _learned(chunks)
    size = routes.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")).first()
    total, floor = size.tokens, size.tokens + 0.1 * (final.known + 1)
    row = chunks.schema["rows"].dataType.elementType
    kinds = [LongType(), LongType(), LongType(), DoubleType(), DoubleType()]
    schema = StructType([StructField("row", row), *[StructField(name, kind) for name, kind in zip(new, kinds)]])

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("route").to_pydict()
        scores, known = joined(answers["scores"], np.float32).astype(float), joined(answers["known"], np.int64)
        held = {name: unpacked(texts[name][0].as_py(), np.int32) for name in ("sizes", "cells", "runs")}
        counts = np.repeat(known, held["runs"])
        starts = np.cumsum(held["sizes"]) - held["sizes"]
        per_cell = (counts > 0, np.log10((counts + 0.1) / floor), scores)
        n_known, base, score = (np.add.reduceat(values[held["cells"]].astype(float), starts) for values in per_cell)
        columns = [held["sizes"].astype(np.int64), n_known.astype(np.int64), np.full(len(starts), total), base, score]
        return pa.table([texts["rows"].combine_chunks().flatten(), *map(pa.array, columns)], schema.names)

    texts = chunks.select("chunk", "rows", "sizes", "cells", "runs")
    scored = texts.groupBy("chunk").cogroup(_answers(routes, first, final).groupBy("chunk")).applyInArrow(add_up, schema)
    return scored.select("row.*", *new)
