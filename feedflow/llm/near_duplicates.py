"""Find near-duplicate texts with Order MinHash and banded alignment.

A text is read as its runs of five words, each labelled with how often it has
occurred before. Every sketch takes the few labelled runs with the least hashes
and keeps them in the order of the text, so two texts agree in it if they share
runs in the same order. Texts that agree in a sketch are candidates; an
alignment within the band that the similarity allows decides.

Equal texts are merged first. Then each text is compared with one leader of its
sketch values, which merges the large groups of copies. The best leader is the most
central text, which shares its sketches with most others: copies that were each
edited in other places are alike to it rather than to each other.

Texts that then still share a sketch with a text of another class are compared by
their rarest runs. In any fixed order of all runs, two texts that are alike share one
near the front of both; with the rarest first, a passage that many texts quote comes
last and brings none of them together. Where many texts share such a run, small groups
of them are compared first, which merges most of a large class; then all texts that are
still in different classes. No pair of such texts that is alike is left in two classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from feedflow.llm.blocks import TextBlock, Words, lists, map_blocks, mixed, powers, stored, words_of
from feedflow.llm.components import connected_components

RUN_WORDS = 5
SIMILARITY = 0.8
#: Texts of the least similarity agree in a sketch with probability 0.8**3, so
#: all sketches miss them once in 100,000 times.
SKETCHES = 16
SKETCH_RUNS = 3
#: Texts that share a run with more than ``CROWDED_RUN`` others are first compared
#: in groups of about ``GROUP_TEXTS``, dealt anew in each turn.
CROWDED_RUN = 64
GROUP_TEXTS = 48
GROUP_TURNS = 2

_TAKEN = np.uint64(2**64 - 1)
_SKETCHED = StructType(
    [
        StructField("content", LongType()),
        StructField("content_2", LongType()),
        StructField("sketches", ArrayType(LongType())),
    ]
)


def word_runs(words: Words, size: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each row's begin.

    A row with fewer words, but some, has one run.
    """
    count = np.diff(words.offsets)
    runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(count)), runs)
    first = words.offsets[row] + np.arange(offsets[-1]) - offsets[row]
    length = np.minimum(count[row], size)
    out = mixed(length.astype(np.uint64))
    for place in range(size):
        there = length > place
        if there.all():
            out = mixed(out ^ words.hashes[first + place])
        else:
            out[there] = mixed(out[there] ^ words.hashes[first[there] + place])
    return out, offsets


def labelled_runs(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each run and the number of its earlier occurrences in its row."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).astype(np.uint64)
    keys = runs ^ mixed(row)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    group = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    earlier = np.empty(len(keys), np.uint64)
    earlier[order] = (np.arange(len(keys)) - group).astype(np.uint64)
    return np.where(earlier > 0, mixed(runs + earlier), runs)


def order_min_hashes(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``SKETCHES`` values for each row; all rows need at least one run."""
    labelled = labelled_runs(runs, offsets)
    place_bits = np.uint64(max(len(runs), 2).bit_length())
    places = np.arange(len(runs), dtype=np.uint64)
    factors = np.random.default_rng(7).integers(0, 2**63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(offsets) - 1, SKETCHES), np.uint64)
    for number, factor in enumerate(factors):
        ranked = ((labelled * factor) >> place_bits << place_bits) | places
        chosen = np.empty((len(offsets) - 1, SKETCH_RUNS), np.int64)
        for turn in range(SKETCH_RUNS):
            least = np.minimum.reduceat(ranked, offsets[:-1])
            at = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
            chosen[:, turn] = np.where(least == _TAKEN, len(runs), at)
            ranked[at[least != _TAKEN]] = _TAKEN
        chosen.sort(axis=1)
        value = np.full(len(chosen), number + 1, np.uint64)
        known = np.append(labelled, np.uint64(0))
        for turn in range(SKETCH_RUNS):
            value = mixed(value ^ known[chosen[:, turn]]) + np.uint64(turn)
        out[:, number] = value
    return out


def _sketched(block: TextBlock) -> list[pa.Array]:
    words = words_of(block)
    runs, offsets = word_runs(words)
    some = np.flatnonzero(np.diff(offsets))
    sketches = np.zeros((0, SKETCHES), np.uint64)
    content = np.zeros((block.rows, 2), np.uint64)
    if len(some):
        sketches = order_min_hashes(runs, np.append(offsets[some], len(runs)))
        place = (np.arange(len(words.hashes)) - words.offsets[words.rows]).astype(np.int64)
        longest = int(np.diff(words.offsets).max())
        first = words.offsets[some]
        for half, base in enumerate((0xD1342543DE82EF95, 0xAF251AF3B0F025B5)):
            content[some, half] = mixed(np.add.reduceat(words.hashes * powers(base, longest)[place], first))
    count = np.zeros(block.rows, np.int64)
    count[some] = SKETCHES
    content = content.view(np.int64)
    return [pa.array(content[:, 0]), pa.array(content[:, 1]), lists(sketches.view(np.int64).ravel(), count)]


def _run_sequence(block: TextBlock) -> list[pa.Array]:
    """Each text's runs in order, as 32-bit numbers: enough to compare two texts."""
    runs, offsets = word_runs(words_of(block))
    runs = runs.astype(np.uint32)
    return [pa.array([runs[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())]


def _run_labels(block: TextBlock) -> list[pa.Array]:
    """Each text's labelled runs, which are all different."""
    runs, offsets = word_runs(words_of(block))
    return [lists(labelled_runs(runs, offsets).view(np.int64), np.diff(offsets))]


def common_in_band(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence with places at most ``band`` apart.

    Bit i of ``row`` is 0 where the table of lengths grows at place i of ``a``;
    the bits move along with the band, and those that leave it are counted.
    """
    places: dict[int, list[int]] = {}
    for i, x in enumerate(a):
        places.setdefault(x, []).append(i)
    width = 2 * band + 1
    top, every = 1 << (width - 1), (1 << width) - 1
    row, common = every, 0
    for j, x in enumerate(b):
        if j:
            common += ~row & 1
            row = row >> 1 | top
        low = j - band
        match = 0
        for i in places.get(x, ()):
            if 0 <= i - low < width:
                match |= 1 << (i - low)
        if match:
            both = row & match
            row = ((row + both) | (row - both)) & every
    return common + width - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs that align in order, as a share of all runs of both; 0 if below ``least``."""
    if not len(a) or not len(b):
        return 0.0
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed - 1e-9 or np.isin(a, b).sum() < needed - 1e-9:
        return 0.0
    short = min(len(a), len(b))
    apart = np.flatnonzero(a[:short] != b[:short])
    head = int(apart[0]) if len(apart) else short
    apart = np.flatnonzero(a[len(a) - short + head :][::-1] != b[len(b) - short + head :][::-1])
    tail = int(apart[0]) if len(apart) else short - head
    band = int(max(len(a), len(b)) * (1 - least)) + 1
    middle = common_in_band(a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist(), band)
    common = head + tail + middle
    share = common / (total - common)
    return share if share >= least - 1e-9 else 0.0


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = np.array(
            [
                similarity(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)) > 0
                for a, b in zip(batch.column(2), batch.column(3), strict=True)
            ],
            bool,
        )
        yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(linked)) for i in (0, 1)], ["a", "b"])


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    """One pair for each text (a): that with the leader (b) it shares most sketches with.

    The most and the least central text of each sketch value lead. This merges
    nearly all of a large group of copies without comparing them with each other.
    """
    order = F.struct("central", F.xxhash64("node").alias("rank"), "node")
    leaders = (
        members.groupBy("sketch")
        .agg(F.min(order).alias("first"), F.max(order).alias("last"))
        .select("sketch", F.explode(F.array("first.node", "last.node")).alias("leader"))
        .distinct()
    )
    best = F.struct("agreeing", F.xxhash64("leader").alias("rank"), "leader")
    pairs = members.join(leaders, "sketch").where("node != leader")
    pairs = pairs.groupBy("node", "leader").agg(F.count("*").alias("agreeing"))
    pairs = pairs.groupBy("node").agg(F.max(best).alias("best"))
    return pairs.select(F.col("node").alias("a"), F.col("best.leader").alias("b")).distinct()


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts align.

    The runs of b come first: the last shuffle, by a, then spreads the alignments
    with one leader over all tasks.
    """
    pairs = (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("runs").alias("runs_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("runs").alias("runs_a")).hint("shuffle_merge"), "a")
        .select("a", "b", "runs_a", "runs_b")
    )
    return stored(pairs.mapInArrow(_aligned, "a long, b long"), "near-duplicates")


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _front_runs(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rarest runs of each text that shares a sketch with a text of another class:
    ``node``, ``size``, ``run`` and ``rest``, the number of its runs from this one on.

    Texts of m and n runs are alike only if they have ``SIMILARITY * (m + n) /
    (1 + SIMILARITY)`` runs in common. The first of these in the order of all runs
    has the others behind it in both texts, so it stands near the front. Runs that
    only one class has come first of all and make no pair.
    """
    mixed_values = members.groupBy("sketch").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b")
    apart = members.join(mixed_values.select("sketch"), "sketch", "left_semi").select("node", "root").distinct()
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(apart, "node")
    texts = texts.withColumn("version", F.xxhash64("node", "text"))
    labels = StructType([StructField("labels", ArrayType(LongType()))])
    texts = stored(map_blocks(texts, _run_labels, labels, ["version", "node", "root"]), "near-duplicates")
    runs = texts.select("version", "root", F.explode("labels").alias("run"))
    shared = runs.groupBy("run").agg(F.count("*").alias("texts"), F.min("root").alias("a"), F.max("root").alias("b"))
    common = (
        runs.select("version", "run")
        .join(shared.where("a != b").select("run", "texts"), "run")
        .groupBy("version")
        .agg(F.sort_array(F.collect_set(F.struct("texts", "run"))).alias("common"))
        .join(texts.select("version", "node", F.size("labels").alias("size")).distinct(), "version")
    )
    front = common.select("node", "size", F.size("common").alias("count"), F.posexplode("common"))
    front = front.select("node", "size", (F.col("count") - F.col("pos")).alias("rest"), "col.run")
    return stored(front.where(F.col("rest") >= SIMILARITY * F.col("size") - 1e-6), "near-duplicates")


def _meeting(front: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of a text of ``front`` and one of ``others`` that have the same ``keys``,
    are of different classes and may be alike by what is left of their runs."""
    columns = ("size", "node", "root", "rest")
    x = front.select(*keys, F.struct(*columns).alias("x"))
    y = others.select(*keys, F.struct(*columns).alias("y"))
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col("x.size") + F.col("y.size")) - 1e-6
    pairs = x.join(y, keys).where((F.col("x.root") != F.col("y.root")) & (F.least("x.rest", "y.rest") >= needed))
    a, b = F.col("x.node"), F.col("y.node")
    return pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _pairs_in_groups(front: DataFrame, turn: int) -> DataFrame:
    """Pairs within small groups of the texts that share a crowded run.

    A few comparisons a text merge nearly all of a large class whose texts are alike
    only here and there. The groups are others in each turn.
    """
    crowded = front.groupBy("run").agg(F.count("*").alias("texts")).where(F.col("texts") > CROWDED_RUN)
    group = F.pmod(F.xxhash64("node", "run", F.lit(turn)), F.ceil(F.col("texts") / GROUP_TEXTS))
    grouped = front.join(crowded, "run").withColumn("group", group)
    return _meeting(grouped, grouped, ["run", "group"])


def _pairs_between_classes(front: DataFrame) -> DataFrame:
    """All pairs of texts of different classes that share a run near their fronts.

    At least one of two such texts is outside the largest class of the run, so the
    texts of that class are never compared with each other.
    """
    sizes = front.groupBy("run", "root").agg(F.count("*").alias("texts"))
    largest = sizes.groupBy("run").agg(F.max(F.struct("texts", "root")).alias("largest"), F.count("*").alias("classes"))
    mixed_runs = largest.where("classes > 1").select("run", F.col("largest.root").alias("main"))
    front = front.join(mixed_runs, "run")
    return _meeting(front, front.where("root != main"), ["run"])


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``links`` for every row of ``docs``.

    Documents are linked if at least ``SIMILARITY`` of their runs of five words
    align; ``class_id`` is the least doc_id of all that are linked, directly or
    through others, and ``links`` counts the links found to other texts of the
    class. Texts without words (null and empty ones too) are alike to nothing.
    Texts with the same words are alike whatever stands between the words. Rows
    with one doc_id count as one document; those without get no class (null).
    """
    sketched = stored(map_blocks(docs.select("doc_id", "text"), _sketched, _SKETCHED, ["doc_id"]), "near-duplicates")
    worded = sketched.where("doc_id is not null and size(sketches) > 0")
    equal = worded.groupBy("content", "content_2").agg(
        F.min("doc_id").alias("node"), F.first("sketches").alias("sketches")
    )
    equal = stored(equal, "near-duplicates")
    members = equal.select("node", F.explode("sketches").alias("sketch")).distinct()
    shared = members.groupBy("sketch").agg(F.count("*").alias("texts")).where("texts > 1")
    members = stored(members.join(shared, "sketch"), "near-duplicates")
    central = members.groupBy("node").agg(F.sum("texts").alias("central"))
    members = stored(members.drop("texts").join(central, "node"), "near-duplicates")
    texts = docs.select("doc_id", "text").join(
        members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    runs = StructType([StructField("runs", BinaryType())])
    texts = stored(map_blocks(texts, _run_sequence, runs, ["doc_id"]), "near-duplicates")

    links = _linked(_pairs_with_leaders(members), texts)
    roots = connected_components(links)
    front = _front_runs(docs, _with_roots(members, roots))
    for turn in range(GROUP_TURNS + 1):
        apart = _with_roots(front, roots)
        pairs = _pairs_in_groups(apart, turn) if turn < GROUP_TURNS else _pairs_between_classes(apart)
        new = _linked(pairs, texts)
        if not new.isEmpty():
            links = links.union(new)
            roots = connected_components(links)

    counted = links.union(links.select("b", "a")).distinct().groupBy(F.col("a").alias("node")).agg(F.count("*").alias("links"))
    nodes = equal.join(roots, "node", "left").join(counted, "node", "left")
    nodes = nodes.select("content", "content_2", F.coalesce("root", "node").alias("class_id"), "links")
    return sketched.join(nodes, ["content", "content_2"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class: that with the least doc_id, with all its rows."""
    classes = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
