"""Find passages of benchmark items in documents with a positional index.

Every task indexes the documents it reads: for each word that occurs in a
benchmark item, the sorted positions at which it stands (its postings). A
phrase of an item is found by taking the postings of its rarest word, moved by
the word's place in the phrase, and intersecting them with those of the next
rarest word until all words have been seen. Documents never move: the index is
split by document, so a word that stands in every document loads no task more
than another. The items come to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from feedflow.llm.blocks import TextBlock, lists, map_blocks, stored, word_hashes, words_of

PHRASE_WORDS = 10
NEAR = 2
BLOCK_CHARS = 20_000_000
CANDIDATES_AT_ONCE = 1_000_000

FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hits", ArrayType(LongType())),
        StructField("items", ArrayType(LongType())),
        StructField("near_items", ArrayType(LongType())),
    ]
)


@dataclass
class Phrases:
    """Distinct phrases as rows of term numbers (-1 after a short one's end).

    ``owners[owner_offsets[p] : owner_offsets[p + 1]]`` are the items that
    hold phrase p.
    """

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    owner_offsets: np.ndarray


def phrases_of(items: Sequence[int], texts: Sequence[str | None], width: int) -> Phrases:
    """All runs of ``width`` words of each text; a shorter text is one phrase."""
    rows, owners = [np.zeros((0, width), np.uint64)], [np.zeros(0, np.int64)]
    lengths = [np.zeros(0, np.int64)]
    for item, words in zip(items, word_hashes([t or "" for t in texts]), strict=True):
        if 0 < len(words) < width:
            runs = np.pad(words, (0, width - len(words)))[None, :]
        elif len(words):
            runs = np.lib.stride_tricks.sliding_window_view(words, width)
        else:
            continue
        rows.append(runs)
        owners.append(np.full(len(runs), item, np.int64))
        lengths.append(np.full(len(runs), min(len(words), width), np.int64))
    table = np.column_stack([np.concatenate(lengths).astype(np.uint64), np.concatenate(rows)])
    distinct, number = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.column_stack([number.ravel(), np.concatenate(owners)]), axis=0)
    lengths_of = distinct[:, 0].astype(np.int64)
    within = np.arange(width) < lengths_of[:, None]
    vocabulary = np.unique(distinct[:, 1:][within])
    terms = np.where(within, np.searchsorted(vocabulary, distinct[:, 1:]), -1)
    offsets = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
    return Phrases(vocabulary, terms, lengths_of, pairs[:, 1], offsets)


class PositionalIndex:
    """Postings, over the words of a block, of the terms of a vocabulary."""

    def __init__(self, hashes: np.ndarray, vocabulary: np.ndarray) -> None:
        self.size = len(hashes) + 1
        term = np.searchsorted(vocabulary, hashes)
        term[term == len(vocabulary)] = 0
        known = np.flatnonzero(vocabulary[term] == hashes) if len(vocabulary) else np.zeros(0, int)
        self.postings = np.sort(term[known] * self.size + known)
        self.offsets = np.searchsorted(self.postings, np.arange(len(vocabulary) + 1) * self.size)
        self.counts = np.diff(self.offsets)

    def positions(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of each term, and which of ``terms`` each belongs to."""
        counts = self.counts[terms]
        owner = np.repeat(np.arange(len(terms)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.postings[self.offsets[terms][owner] + place] % self.size, owner

    def near(self, terms: np.ndarray, at: np.ndarray, within: int) -> np.ndarray:
        """Whether each term stands at most ``within`` words from its position."""
        low = terms * self.size + np.maximum(at - within, 0)
        next_one = np.searchsorted(self.postings, low)
        high = terms * self.size + np.minimum(at + within, self.size - 1)
        padded = np.append(self.postings, np.iinfo(np.int64).max)
        return padded[next_one] <= high


def search(
    index: PositionalIndex, phrases: Phrases, within: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts of found phrases, their numbers, and whether they match exactly.

    The others have every word at most ``within`` words from its place.
    """
    used = phrases.terms >= 0
    counts = np.where(used, index.counts[phrases.terms], np.iinfo(np.int64).max)
    live = np.flatnonzero((counts > 0).all(axis=1))
    order = np.argsort(counts[live], axis=1, kind="stable")
    load = np.cumsum(counts[live, order[:, 0]]) if len(live) else np.zeros(0, np.int64)
    for part in np.split(np.arange(len(live)), np.flatnonzero(np.diff(load // CANDIDATES_AT_ONCE)) + 1):
        if not len(part):
            continue
        rarest = order[part, 0]
        at, which = index.positions(phrases.terms[live[part], rarest])
        start, row = at - rarest[which], part[which]
        exact = np.ones(len(start), bool)
        for rank in range(1, phrases.terms.shape[1]):
            place = order[row, rank]
            term = phrases.terms[live[row], place]
            there = start + place
            fits = (term < 0) | index.near(term, there, within)
            start, row, exact, term, there = (x[fits] for x in (start, row, exact, term, there))
            exact &= (term < 0) | index.near(term, there, 0)
        yield start, live[row], exact


def _found(block: TextBlock, phrases: Phrases, within: int) -> pa.Array:
    words = words_of(block)
    n, rows = len(words.hashes), block.rows
    cover = np.zeros(n + 1, np.int64)
    row_of = words.rows
    exact_items, near_items = [], []
    if n and len(phrases.lengths):
        for start, phrase, exact in search(PositionalIndex(words.hashes, phrases.vocabulary), phrases, within):
            end = start + phrases.lengths[phrase]
            inside = (start >= 0) & (end <= n)
            start, end, phrase, exact = (x[inside] for x in (start, end, phrase, exact))
            one_text = row_of[start] == row_of[end - 1]
            start, end, phrase, exact = (x[one_text] for x in (start, end, phrase, exact))
            np.add.at(cover, start[exact], 1)
            np.add.at(cover, end[exact], -1)
            for kind, into in ((exact, exact_items), (~exact, near_items)):
                seen = np.unique(row_of[start[kind]] * len(phrases.lengths) + phrase[kind])
                row, number = np.divmod(seen, len(phrases.lengths))
                shared = np.diff(phrases.owner_offsets)[number]
                first = np.repeat(phrases.owner_offsets[number] - np.cumsum(shared) + shared, shared)
                owner = phrases.owners[first + np.arange(shared.sum())]
                into.append(np.column_stack([np.repeat(row, shared), owner]))
    hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    arrays = [pa.array(np.diff(words.offsets)), _by_row(row_of[hit], hit - words.offsets[row_of[hit]], rows)]
    for pairs in (exact_items, near_items):
        pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0)
        arrays.append(_by_row(pairs[:, 0], pairs[:, 1], rows))
    return pa.StructArray.from_arrays(arrays, FOUND.fieldNames())


def _by_row(row: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    return lists(values.astype(np.int64), np.bincount(row, minlength=rows))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    width: int = PHRASE_WORDS,
    within: int = NEAR,
) -> DataFrame:
    """Which words of each text stand in a phrase of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An item's phrases are all its
    runs of ``width`` words; a shorter item is one phrase. For every row of
    ``docs`` the result has the columns ``keep`` and

    - ``n_words``: its number of words;
    - ``hits``: numbers (from 0) of its words inside an exact occurrence;
    - ``items``: the items with an exact occurrence, in rising order;
    - ``near_items``: those with a phrase whose words all stand at most
      ``within`` words from their places, but not all at them.

    A null text has no words; an item without a text or an id has no phrases.
    Repeated rows are judged alike, each for itself. Items are searched for in
    blocks of about ``BLOCK_CHARS`` characters, with one pass over ``docs`` for
    each block; public benchmarks fit in one.
    """
    keep = [name for name in keep if name.lower() not in FOUND.fieldNames()]
    blocks = list(_item_blocks(benchmark))
    found = docs
    for number, (items, texts) in enumerate(blocks):
        phrases = docs.sparkSession.sparkContext.broadcast(phrases_of(items, texts, width))
        earlier = [f"_found{i}" for i in range(number)]
        more = ["text"] if number + 1 < len(blocks) else []
        found = map_blocks(
            stored(found, "decontamination") if number else found,
            lambda block, phrases=phrases: [_found(block, phrases.value, within)],
            StructType([StructField(f"_found{number}", FOUND)]),
            [*dict.fromkeys([*keep, *more, *earlier])],
        )
    all_found = [F.col(f"_found{i}") for i in range(len(blocks))]
    merged = [
        F.array_sort(F.array_distinct(F.flatten(F.array(*[part[name] for part in all_found]))))
        if len(blocks) > 1
        else all_found[0][name]
        for name in ("hits", "items", "near_items")
    ]
    return found.select(
        *[F.col(f"`{name}`") for name in keep],
        all_found[0]["n_words"].alias("n_words"),
        merged[0].alias("hits"),
        merged[1].alias("items"),
        F.array_except(merged[2], merged[1]).alias("near_items"),
    )


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters; at least one."""
    items: list[int] = []
    texts: list[str] = []
    size = 0
    whole = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    for item, text in whole.toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield items, texts
            items, texts, size = [], [], 0
    if texts or not size:
        yield items, texts


def without_leaks(docs: DataFrame, benchmark: DataFrame, width: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a phrase of a benchmark item.

    An item of fewer than ``width`` words is too short to tell a leak from
    common speech and is left out here.
    """
    words = F.regexp_count(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    found = find_leaks(docs, benchmark.where(words >= width), docs.columns, width)
    return found.where(F.size("hits") == 0).select(*[F.col(f"`{name}`") for name in docs.columns])
