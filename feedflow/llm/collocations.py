"""Mine phrases whose words stand together more often than apart.

Every word that has frequent words after it is the start of a suffix, of which the
first four words matter. Suffixes are sent to tasks by their leading words: equal
beginnings meet in one place. There a three-way quicksort works on pointers to the
suffixes, one word at a time: the pointers equal to the pivot share one more word,
and their number is the count of the phrase up to it. Parts too small to hold a
frequent phrase are abandoned.

A very common first word says little about where to go, so a suffix is sent by its
words up to the first that isn't very common. Phrases of very common words only may
then be counted in several places, and their counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.blocks import lists, mixed, stored, text_blocks
from feedflow.llm.tokens import LOWER, byte_set, hashed_words, joined, packed

LONGEST = 4
PIECE_ENDS = byte_set(".,;:!?\n\v\f\r")
GAPS = PIECE_ENDS | byte_set(" \t")
NO_LANGUAGE = "und"

#: Texts come in batches of so many bytes, within which equal words and suffixes are combined.
BATCH_BYTES = 10 << 20
#: A task sorts about so many suffixes at once.
ROUTE_SUFFIXES = 1 << 20
#: Very common words are more than one in so many of all; there are at most as many of them.
COMMON_SHARE = 1000
#: Frequent words are marked in a bitmap of this many bits. Words that share a bit with
#: one of them are counted in vain; nothing is missed.
FILTER_BITS = 25

#: Words are 63-bit keys, never 0; the top bit marks the very common ones.
COMMON = np.uint64(1 << 63)


def _batches(texts: DataFrame) -> DataFrame:
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts


def _keyed_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each block of a batch: the block, its words, their keys (of word and language), and rows."""
    languages = batch.column("lang").dictionary_encode()
    names = languages.dictionary.to_pylist()
    seeds = np.array([hash_of_text(name) for name in names], np.uint64)
    seeds = seeds[languages.indices.to_numpy()] if len(batch) else seeds
    for block in text_blocks(batch.column("text"), 1 << 20):
        words = hashed_words(block, GAPS)
        rows = np.repeat(np.arange(block.rows), np.diff(words.offsets))
        keys = mixed(words.hashes + seeds[block.first + rows]) >> np.uint64(1)
        yield block, words, np.maximum(keys, np.uint64(1)), rows


def hash_of_text(text: str) -> int:
    """An odd 64-bit number for a short text such as a language's name."""
    value = 1469598103934665603
    for byte in text.encode():
        value = (value ^ byte) * 1099511628211 % 2**64
    return value | 1


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, key, n``: how often each word occurs in each language.

    A row without a word has the number of all words of its language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, keys, rows in _keyed_words(batch):
                order = np.argsort(keys)
                first = np.flatnonzero(np.diff(keys[order], prepend=np.uint64(0)))
                counts = np.diff(first, append=len(keys))
                one = order[first]
                data = LOWER[block.data].tobytes()
                text = [data[a:b] for a, b in zip(words.starts[one].tolist(), words.ends[one].tolist())]
                langs = batch.column("lang").take(pa.array(block.first + rows[one]))
                columns = [langs, pa.array(text, pa.binary()).cast(pa.string()), pa.array(keys[one].astype(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "key", "n"])

    found = _batches(texts).mapInArrow(run, "lang string, word string, key long, n long")
    # Totals are counted beside the words, so that one pass over the texts gives both.
    both = F.array(F.struct("word", "key"), F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("key")))
    return found.select("lang", "n", F.inline(both)).groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _filter(words: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` that has the top bits of every word's key set."""
    slot = F.shiftrightunsigned("key", 63 - FILTER_BITS) + 1
    maps = words.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    whole = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in maps.toLocalIterator():
        bits = np.frombuffer(bytes(row.bits), np.uint8)
        first = (row.bucket - 1) * len(bits)
        whole[first : first + len(bits)] = bits
    return whole


def _suffixes(batch: pa.RecordBatch, bits: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The first words of every suffix of two or more frequent words, and 0 behind the last."""
    found = [np.zeros((LONGEST, 0), np.uint64)]
    for block, words, keys, rows in _keyed_words(batch):
        slot = (keys >> np.uint64(63 - FILTER_BITS)).astype(np.int64)
        frequent = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
        keys = np.where(np.isin(keys, common), keys | COMMON, keys)
        # Words of one piece have the same number of piece ends before them.
        piece = np.searchsorted(np.flatnonzero(PIECE_ENDS[block.data]), words.starts)
        table = np.zeros((LONGEST, len(keys)), np.uint64)
        going = frequent
        table[0] = keys
        for depth in range(1, min(LONGEST, len(keys))):
            n = len(keys) - depth
            going = going[:n] & frequent[depth:] & (piece[:n] == piece[depth:]) & (rows[:n] == rows[depth:])
            table[depth, :n] = np.where(going, keys[depth:], 0)
        found.append(table[:, table[1] != 0])
    return np.concatenate(found, axis=1)


def _routed(texts: DataFrame, bits: np.ndarray, common: np.ndarray, routes: int) -> DataFrame:
    """Suffixes by route: equal ones of a batch once, with their number."""
    names = ["route", "counts", *[f"w{i}" for i in range(LONGEST)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _suffixes(batch, bits, common)
            if not table.shape[1]:
                continue
            lead, leading, whole = table[0].copy(), table[0] >= COMMON, mixed(table[0])
            for word in table[1:]:
                lead = np.where(leading, mixed(lead) + word, lead)
                leading = leading & (word >= COMMON)
                whole = mixed(whole + word)
            route = mixed(lead) % np.uint64(routes)
            # One sort brings equal suffixes of a route together, those with the same first word side by side.
            low = np.uint64(20)
            key = (route << np.uint64(40)) | (mixed(table[0]) >> np.uint64(44) << low) | (whole >> np.uint64(44))
            order = np.argsort(key)
            table, route = table[:, order], route[order].astype(np.int64)
            new = np.ones(len(order), bool)
            new[1:] = (table[:, 1:] != table[:, :-1]).any(axis=0) | (route[1:] != route[:-1])
            first = np.flatnonzero(new)
            counts, table, route = np.diff(first, append=len(order)), table[:, first], route[first]
            cuts = np.flatnonzero(np.diff(route, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                row = [int(route[a]), packed(counts[a:b].astype(np.int32)), *[packed(word[a:b]) for word in table]]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names)

    return _batches(texts).mapInArrow(run, "route long, counts binary, " + ", ".join(f"{name} binary" for name in names[2:]))


def frequent_prefixes(table: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Prefixes of two or more words: a suffix that begins so, the number of words, the count.

    ``table[i]`` has word i of every suffix. Prefixes counted under ``least`` are left
    out, but for those of very common words alone, which may occur elsewhere too.
    """
    # A part: pointers to suffixes that share ``depth`` words, and whether no other task has such suffixes.
    parts = [(np.flatnonzero(common), 0, False) for common in (table[0] >= COMMON, table[0] < COMMON)]
    parts[1] = (*parts[1][:2], True)
    while parts:
        pointers, depth, complete = parts.pop()
        if not len(pointers):
            continue
        words = table[depth, pointers]
        pivot = words[len(words) // 2]
        for side in (pointers[words < pivot], pointers[words > pivot]):
            if len(side) and (not complete or counts[side].sum() >= least):
                parts.append((side, depth, complete))
        same = pointers[words == pivot]
        count = int(counts[same].sum())
        if pivot == 0 or (complete and count < least):
            continue
        if depth:
            yield int(same[0]), depth + 1, count
        if depth + 1 < LONGEST:
            if complete:
                parts.append((same, depth + 1, True))
            else:
                common = table[depth + 1, same] >= COMMON
                parts += [(same[common], depth + 1, False), (same[~common], depth + 1, True)]


def count_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``words, n``: phrases of two to four words, as keys, that occur ``least`` times or more."""
    total = words.where("word is null").agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("word").isNotNull())
    common = np.array([row.key for row in frequent.where(F.col("n") * COMMON_SHARE > total).select("key").collect()], np.uint64)
    routed = _routed(texts, _filter(frequent), common, 1 + total // ROUTE_SUFFIXES)

    def count(group: pa.Table) -> pa.Table:
        table = np.stack([joined(group[f"w{i}"].to_pylist(), np.uint64) for i in range(LONGEST)])
        counts = joined(group["counts"].to_pylist(), np.int32).astype(np.int64)
        found = np.array(list(frequent_prefixes(table, counts, least)), np.int64).reshape(-1, 3)
        keep = np.arange(LONGEST) < found[:, 1, None]
        phrases = (table[:, found[:, 0]].T & ~COMMON).astype(np.int64)[keep]
        return pa.table([lists(phrases, found[:, 1]), pa.array(found[:, 2])], ["words", "n"])

    parts = routed.groupBy("route").applyInArrow(count, "words array<long>, n long")
    return parts.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase at its weakest cut: ``words, a, l, r, score``."""
    single = words.select(F.array("key").alias("words"), "n")
    known = phrases.unionByName(single)
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("words", 1, F.col("k")))
    cuts = cuts.withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    left = known.select(F.col("words").alias("first"), F.col("n").alias("l"))
    right = known.select(F.col("words").alias("rest"), F.col("n").alias("r"))
    wide = "decimal(38,0)"
    score = F.expr(f"(cast(2000000 as {wide}) * cast(a as decimal(20,0))) div (cast(l as {wide}) + r)")
    cuts = cuts.join(left, "first").join(right, "rest").withColumn("score", score)
    weakest = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("words", "a", "cut.l", "cut.r", "cut.score")


def _contained(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that lie in a longer one which occurs at least ``percent`` times as often, of 100."""
    spans = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    parts = F.array(*[F.when((F.size("words") > size) & (F.size("words") >= start + size - 1), F.slice("words", start, size)) for start, size in spans])
    inner = phrases.where(F.size("words") > 2).select(F.explode(parts).alias("words"), "n").where("words is not null")
    most = inner.groupBy("words").agg(F.max("n").alias("longer"))
    return most.join(phrases, "words").where(F.col("longer") * 100 >= F.col("n") * percent).select("words")


def _named(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Adds the language and the text of each phrase."""
    single = phrases.select("words", F.posexplode("words").alias("place", "key")).join(words.select("key", "lang", "word"), "key")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ")
    return phrases.join(single.groupBy("words", "lang").agg(text.alias("phrase")), "words")


def _ranked(phrases: DataFrame, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` of each language, numbered; first within many parts, then among what they leave."""
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def mine_phrases(docs: DataFrame, least: int = 30, percent: int = 80, most: int = 2000) -> DataFrame:
    """The best collocations of each language of ``docs`` (``lang``, ``text``).

    Words are split at spaces and tabs, A-Z as a-z; no phrase goes beyond a punctuation
    mark or line end. A phrase of two to four words that occurs ``a`` times, at least
    ``least``, is cut in two where ``2000000 * a / (l + r)``, rounded down, is least;
    ``l`` and ``r`` count its parts. Phrases within a longer one that occurs at least
    ``percent`` in 100 times as often are left out. Returns the first ``most`` of each
    language by score, count and text: lang, rank, phrase, a, l, r, n (all words of the
    language) and score. A null text counts as empty, a null language as ``und``;
    repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counted = count_words(texts)
    words = stored(counted.where((F.col("n") >= least) | F.col("word").isNull()), "words")
    phrases = stored(count_phrases(texts, words, least), "phrases")
    frequent = words.where(F.col("word").isNotNull())
    kept = _scored(phrases, frequent).join(_contained(phrases, percent), "words", "left_anti")
    best = _ranked(_named(kept, frequent), [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    totals = words.where("word is null").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
