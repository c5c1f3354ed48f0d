"""Score texts for quality with a regularised quadratic discriminant.

Each text becomes a short vector of statistics of its characters, words and
lines. For good and for bad texts a normal density is fitted to the vectors of
all labelled rows, from sums that Spark adds up; both covariances are shrunk
towards their common one and towards a diagonal one. A score is the probability
of the good class given the two densities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from feedflow.llm.blocks import FOLDED, TextBlock, lists, map_blocks, mixed, stored, words_of

#: Shares of each class covariance replaced by the pooled one and by a diagonal.
POOLED_SHARE = 0.05
DIAGONAL_SHARE = 0.02

#: Kinds of bytes that are counted, in the order of the vector's first part.
KINDS = ["a-z", "A-Z", "0-9", "not ASCII", "space", "line end", ".,;:'\"?-()", "other signs"]
STATISTICS = [f"share of {kind}" for kind in KINDS] + [
    "log words",
    "mean word length",
    "spread of word lengths",
    "distinct words",
    "distinct word pairs",
    "words that start a capital run",
    "log words a line",
    "distinct lines",
]


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 7, np.uint8)
    kinds[0x80:] = 3
    for kind, (first, last) in enumerate(("az", "AZ", "09")):
        kinds[ord(first) : ord(last) + 1] = kind
    kinds[[ord(" "), ord("\t")]] = 4
    kinds[[ord("\n"), ord("\r")]] = 5
    kinds[[ord(sign) for sign in ".,;:'\"?-()"]] = 6
    return kinds


BYTE_KINDS = _byte_kinds()


def _distinct(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """How many different hashes each row has."""
    keys = np.sort(mixed(hashes ^ (row.astype(np.uint64) << np.uint64(40))) >> np.uint64(20) | row.astype(np.uint64) << np.uint64(44))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=rows)


def statistics(block: TextBlock) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares as angles, so that they spread."""
    rows = block.rows
    words = words_of(block)
    sizes = np.diff(block.offsets)
    byte_row = np.repeat(np.arange(rows) * len(KINDS), sizes)
    counts = np.bincount(byte_row + BYTE_KINDS[block.data], minlength=rows * len(KINDS))
    shares = counts.reshape(rows, -1) / np.maximum(sizes, 1)[:, None]

    row, n = words.rows, np.diff(words.offsets)
    some = np.maximum(n, 1)
    length = (words.ends - words.starts).astype(float)
    mean = np.bincount(row, length, rows) / some
    spread = np.sqrt(np.maximum(np.bincount(row, length**2, rows) / some - mean**2, 0))
    pair = mixed(words.hashes[:-1]) ^ words.hashes[1:] if len(row) else words.hashes
    same_row = row[:-1] == row[1:] if len(row) else np.zeros(0, bool)
    capital = (block.data[words.starts] != FOLDED[block.data[words.starts]]).astype(float)

    line_ends = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.offsets[:-1][sizes > 0], line_ends + 1]))
    starts = starts[starts < len(block.data)]
    line_row = np.searchsorted(block.offsets, starts, "right") - 1
    sums = np.zeros(len(row) + 1, np.uint64)
    np.cumsum(words.hashes, out=sums[1:])
    first = np.searchsorted(words.starts, starts)
    last = np.append(first[1:], len(row))
    lines = np.bincount(line_row, minlength=rows)

    return np.column_stack(
        [
            np.arcsin(np.sqrt(shares)),
            np.log1p(n),
            mean,
            spread,
            _distinct(row, words.hashes, rows) / some,
            _distinct(row[:-1][same_row], pair[same_row], rows) / some,
            np.arcsin(np.sqrt(np.bincount(row, capital, rows) / some)),
            np.log1p(n / np.maximum(lines, 1)),
            _distinct(line_row, sums[last] - sums[first], rows) / np.maximum(lines, 1),
        ]
    )


#: Statistics of a text of few words scatter more. Its covariance is widened by
#: this many times the common variances, divided by its number of words.
SHORT_TEXT_NOISE = 15.0
LOG_WORDS = STATISTICS.index("log words")
_VECTOR = StructType([StructField("statistics", ArrayType(DoubleType()))])


@dataclass
class Discriminant:
    """For each class a mean and, by length of text, a Cholesky factor.

    ``factors[c, b]`` is the inverse factor for texts of 2**b to 2**(b + 1)
    words, and ``constants[c, b]`` what the log-density has besides distance.
    """

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row of statistics."""
        longest = self.factors.shape[1] - 1
        size = np.clip((x[:, LOG_WORDS] / np.log(2)).astype(int), 0, longest)
        logs = np.empty((2, len(x)))
        for c in (0, 1):
            for b in np.unique(size):
                rows = size == b
                distance = ((x[rows] - self.means[c]) @ self.factors[c, b].T) ** 2
                logs[c, rows] = self.constants[c, b] - distance.sum(axis=1) / 2
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def text_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and an array ``statistics`` for each row."""

    def compute(block: TextBlock) -> list[pa.Array]:
        x = statistics(block)
        return [lists(x.ravel(), np.full(len(x), x.shape[1]))]

    return map_blocks(docs, compute, _VECTOR, keep)


def fit(labelled: DataFrame) -> Discriminant | None:
    """Fit to all rows of ``labelled``, with columns ``statistics`` and ``good``.

    Spark adds up counts, sums and sums of products by class; only those sums
    reach the driver. Rows whose ``good`` is null are passed over. None if a
    class has fewer than two rows.
    """
    k = len(STATISTICS)
    products = F.flatten(
        F.transform("x", lambda a: F.transform("x", lambda b: a * b))
    )
    sums = (
        labelled.where("good is not null")
        .select(F.col("good").cast("int").alias("good"), F.concat(F.array(F.lit(1.0)), "statistics").alias("x"))
        .select("good", F.posexplode(products).alias("place", "value"))
        .groupBy("good", "place")
        .agg(F.sum("value").alias("total"))
        .collect()
    )
    moments = np.zeros((2, (k + 1) ** 2))
    for row in sums:
        moments[row.good, row.place] = row.total
    moments = moments.reshape(2, k + 1, k + 1)
    n = moments[:, 0, 0]
    if n.min() < 2:
        return None
    means = moments[:, 0, 1:] / n[:, None]
    own = np.stack([moments[c, 1:, 1:] / n[c] - np.outer(means[c], means[c]) for c in (0, 1)])
    middle = moments[:, 0, 1:].sum(axis=0) / n.sum()
    pooled = moments[:, 1:, 1:].sum(axis=0) / n.sum() - np.outer(middle, middle)
    variances = np.diag(np.maximum(np.diag(pooled), 0) + 1e-6)
    factors, constants = np.empty((2, 32, k, k)), np.empty((2, 32))
    for c in (0, 1):
        shrunk = (1 - POOLED_SHARE) * own[c] + POOLED_SHARE * pooled
        shrunk = (1 - DIAGONAL_SHARE) * shrunk + DIAGONAL_SHARE * variances
        for b in range(32):
            factor = np.linalg.cholesky(shrunk + SHORT_TEXT_NOISE / 2**b * variances)
            factors[c, b] = np.linalg.inv(factor)
            constants[c, b] = np.log(n[c] / n.sum()) - np.log(np.diag(factor)).sum()
    return Discriminant(means, factors, constants)


def score(measured: DataFrame, model: Discriminant | None) -> DataFrame:
    """``measured`` with a column ``score`` in place of ``statistics``.

    Without a model every score is 0.5.
    """
    kept = [name for name in measured.columns if name.lower() not in ("statistics", "score")]
    columns = [F.col(f"`{name}`") for name in kept]
    if model is None:
        return measured.select(*columns, F.lit(0.5).alias("score"))
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(x: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

    return measured.select(*columns, scores("statistics").alias("score"))


def score_quality(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its ``score``, 0 to 1.

    ``labels`` has ``doc_id`` and ``good`` (0 or 1) for some documents. Null and
    empty texts are scored by their statistics, which are all 0. Repeated rows
    get one score each, all the same; repeated labels all count. Without
    labels of both classes every score is 0.5.
    """
    keep = [*dict.fromkeys(["doc_id", *keep])]
    measured = stored(text_statistics(docs, keep), "quality")
    labelled = measured.select("doc_id", "statistics").join(labels.select("doc_id", "good"), "doc_id")
    return score(measured, fit(labelled))
