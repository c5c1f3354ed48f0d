"""Drop lines whose template recurs in many unrelated documents.

Lines are parsed as a log parser does it, with a tree of fixed depth: a line
goes down by its number of words and by its leading words. A word with a digit
is a variable field wherever it stands. Below that, lines belong to one
template if they agree in all their words or, for longer lines, in every other
word, which generalises fields that vary in letters too. Each line thus has up
to three template keys, and no line has to be compared with another.

Copies of one document share all their lines, yet these are no boilerplate. A
template therefore counts the different fingerprints of the documents it
stands in (the least hash of their word pairs, which copies nearly always
share), and it recurs only if there are enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from feedflow.llm.blocks import TextBlock, Words, lists, map_blocks, mixed, range_hashes, stored, text_blocks, words_of

LEADING_WORDS = 2
#: Shorter lines are never dropped; those of LONG_LINE words may vary in every other word.
SHORTEST_LINE = 3
LONG_LINE = 12
#: A template recurs if it stands in so many unrelated documents, and if these
#: are at least this share of all documents it stands in.
LEAST_TEXTS = 5
LEAST_SHARE = 0.25

_FIELD = np.uint64(0x5EED)
_KEYS = StructType(
    [StructField("fingerprint", LongType()), StructField("templates", ArrayType(LongType()))]
)


def line_starts(block: TextBlock) -> np.ndarray:
    """Where lines begin; each row begins one, and each line end another."""
    return np.unique(np.concatenate([block.offsets[:-1], np.flatnonzero(block.data == 10) + 1]))


def template_keys(block: TextBlock, words: Words, starts: np.ndarray) -> np.ndarray:
    """Three keys for each line; 0 for a key that it doesn't have."""
    digits = np.concatenate([[0], np.cumsum((block.data >= 48) & (block.data <= 57))])
    varies = digits[words.ends] > digits[words.starts]
    tokens = np.where(varies, _FIELD, words.hashes)
    first = np.searchsorted(words.starts, starts)
    last = np.append(first[1:], len(tokens))
    count = last - first
    line = np.repeat(np.arange(len(starts)), count)
    place = np.arange(len(tokens)) - first[line]
    branch = mixed(count.astype(np.uint64) + np.uint64(1))
    for depth in range(LEADING_WORDS):
        deep = count > depth
        branch[deep] = mixed(branch[deep] ^ tokens[first[deep] + depth])
    keys = np.zeros((len(starts), 3), np.uint64)
    keys[:, 0] = mixed(branch ^ range_hashes(tokens, first, last))
    for half in (0, 1):
        kept = np.where(place % 2 == half, tokens, np.uint64(0))
        keys[:, 1 + half] = mixed(branch ^ range_hashes(kept, first, last) ^ np.uint64(half + 1))
    keys[count < LONG_LINE, 1:] = 0
    keys[count < SHORTEST_LINE, 0] = 0
    return keys.view(np.int64)


def _line_rows(block: TextBlock, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(block.offsets, starts, "right") - 1


def _keys(block: TextBlock) -> list[pa.Array]:
    words = words_of(block)
    starts = line_starts(block)
    starts = starts[starts < max(len(block.data), 1)]
    keys = template_keys(block, words, starts)
    row = np.repeat(_line_rows(block, starts), 3)
    there = keys.ravel() != 0
    pairs = np.unique(np.column_stack([row[there], keys.ravel()[there]]), axis=0)
    least = np.full(block.rows, np.iinfo(np.int64).max)
    if len(words.hashes) > 1:
        word_row = words.rows
        pair = mixed(mixed(words.hashes[:-1]) ^ words.hashes[1:]) >> np.uint64(1)
        together = word_row[:-1] == word_row[1:]
        np.minimum.at(least, word_row[:-1][together], pair[together].astype(np.int64))
    return [pa.array(least), lists(pairs[:, 1], np.bincount(pairs[:, 0], minlength=block.rows))]


def recurring_templates(
    lines: DataFrame, least_texts: int = LEAST_TEXTS, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Templates of ``lines`` (fingerprint, template) that recur, with counts."""
    return (
        lines.groupBy("template", "fingerprint")
        .agg(F.count("*").alias("documents"))
        .groupBy("template")
        .agg(F.count("*").alias("texts"), F.sum("documents").alias("documents"))
        .where((F.col("texts") >= least_texts) & (F.col("texts") >= least_share * F.col("documents")))
    )


def _without(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[pa.RecordBatch]:
    """Cut out the lines that have a template of the last column."""
    for batch in batches:
        texts, drops = batch.column(text_at), batch.column(batch.num_columns - 1)
        cut, removed = [], []
        for block in text_blocks(texts):
            starts = line_starts(block)
            inner = starts[starts < max(len(block.data), 1)]
            keys = template_keys(block, words_of(block), inner)
            row = _line_rows(block, inner)
            ends = np.minimum(np.append(inner[1:], len(block.data)), block.offsets[row + 1])
            first = np.searchsorted(row, np.arange(block.rows + 1))
            for i in range(block.rows):
                drop, text = drops[block.first + i].as_py(), texts[block.first + i]
                if not drop:
                    cut.append(text.as_py())
                    removed.append(0)
                    continue
                mine = slice(first[i], first[i + 1])
                gone = np.isin(keys[mine], drop).any(axis=1)
                lines = [block.data[a:b].tobytes() for a, b in zip(inner[mine], ends[mine], strict=True)]
                kept = b"".join(line for line, out in zip(lines, gone, strict=True) if not out)
                if gone[-1] and not lines[-1].endswith(b"\n"):
                    kept = kept.removesuffix(b"\n")
                cut.append(kept.decode())
                removed.append(int(gone.sum()))
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        columns[text_at] = pa.array(cut, pa.string())
        yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*batch.schema.names[:-1], "_removed"])


def drop_recurring_lines(
    docs: DataFrame, least_texts: int = LEAST_TEXTS, least_share: float = LEAST_SHARE
) -> DataFrame:
    """``docs`` without lines of recurring templates, and ``_removed``, their number.

    Every row stays, with all its columns; only ``text`` changes. Null texts
    stay null. Rows that share a ``doc_id`` are judged by their own lines. A
    row whose ``doc_id`` is null counts for the templates but keeps its lines.
    """
    lines = stored(
        map_blocks(docs, _keys, _KEYS, ["doc_id"]).select(
            "doc_id", "fingerprint", F.explode("templates").alias("template")
        ),
        "line-templates",
    )
    dropped = (
        lines.join(recurring_templates(lines, least_texts, least_share).select("template"), "template")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set("template").alias("_drop"))
    )
    joined = docs.join(dropped, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    schema = StructType([*docs.schema.fields, StructField("_removed", LongType())])
    text_at = docs.columns.index("text")
    return joined.mapInArrow(lambda batches: _without(batches, text_at), schema)
