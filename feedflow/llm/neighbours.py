"""Nearest neighbours of vectors with a hierarchical k-means tree.

The tree is fitted to a bounded sample, and every vector is put into a leaf. A
query visits leaves best-bin-first: a priority queue holds the branches not yet
taken, nearest centre first. How many leaves are visited is calibrated: for
some queries the true neighbours are found by comparing all vectors, and visits
widen until the leaves hold the wanted share of them.

Neighbouring leaves form parts of the table. A query goes once to each part that
it visits, with the leaves it wants there. Vectors and queries are packed into rows
of a bounded number, so a leaf with a large part of all vectors is many rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.blocks import BATCH_BYTES, stored

#: Vectors that the tree is fitted to, branches of a node, sampled vectors of a leaf.
SAMPLE = 20_000
BRANCHES = 8
LEAF_SAMPLE = 40
#: Queries that are compared with all vectors, and the share of true neighbours
#: that the visited leaves must hold for them.
CALIBRATION_QUERIES = 200
RECALL = 0.97
PACKED = 1024
#: A table is at least so many parts (if it has the leaves), and more if they
#: would hold over ``PART_VECTORS`` on average.
PARTS = 32
PART_VECTORS = 1 << 20

_FOUND = "query_id long, vec_id long, score double, leaf int"


class Tree:
    """Centres of nested k-means clusters; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, seed: int = 0) -> None:
        self.rng = np.random.default_rng(seed)
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(sample)

    def _grow(self, points: np.ndarray) -> int:
        """Index of an inner node, or -1 - n for leaf n."""
        distinct = np.unique(points, axis=0) if len(points) > LEAF_SAMPLE else points[:1]
        if len(distinct) <= 1:
            self.leaves += 1
            return -self.leaves
        centres = self.rng.permutation(distinct)[:BRANCHES].astype(np.float64)
        for _ in range(10):
            nearest = squared_distances(points, centres).argmin(axis=1)
            used = np.unique(nearest)
            centres = np.stack([points[nearest == k].mean(axis=0) for k in used])
        nearest = squared_distances(points, centres).argmin(axis=1)
        used = np.unique(nearest)
        if len(used) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres[used])
        self.children.append([])
        self.children[node] = [self._grow(points[nearest == k]) for k in used]
        return node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into, nearest centre by nearest centre."""
        out = np.zeros(len(points), np.int32)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                nearest = squared_distances(points[rows], self.centres[node]).argmin(axis=1)
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return out

    def visits(self, point: np.ndarray) -> Iterator[int]:
        """All leaves, in the order in which a best-bin-first search reaches them."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                far = ((self.centres[node] - point) ** 2).sum(axis=1)
                first = int(far.argmin())
                for k, child in enumerate(self.children[node]):
                    if k != first:
                        heapq.heappush(queue, (float(far[k]), child))
                node = self.children[node][first]
            yield -1 - node


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


def nearest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (query number, vector number, distance) of the k nearest others of each query.

    Products of vectors choose who is near enough to be measured exactly.
    ``wanted`` says for each query and vector whether they are to be compared.
    """
    found = []
    rough = squared_distances(queries, vectors)
    if wanted is not None:
        rough[~wanted] = np.inf
    slack = 1e-9 * (1 + (queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max(initial=0))
    for i, far in enumerate(rough):
        far[ids == query_ids[i]] = np.inf
        limit = np.partition(far, k - 1)[k - 1] if len(far) > k else np.inf
        near = np.flatnonzero((far <= limit + slack[i]) & (far < np.inf))
        exact = np.sqrt(((vectors[near] - queries[i]) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], exact))[:k]
        found.append((np.full(len(best), i), near[best], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Null and zero vectors, and those with null or non-finite components, are
    left out, and so are those of another length than most.
    """
    x = F.col(f"`{vector}`").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = table.select("vec_id", x.alias("vector")).where(
        F.col("vec_id").isNotNull() & x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0)
    )
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes.n if sizes else 0))


def _packed_vectors(placed: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Rows (leaf, id, vector) as rows of up to ``PACKED`` vectors of one part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, ids = (batch.column(i).to_numpy() for i in (0, 1))
            vectors, part = _matrix(batch.column(2)), _part_of(leaf, bounds)
            cuts = np.flatnonzero(np.diff(part)) + 1
            cuts = np.unique(np.concatenate([[0], cuts, np.arange(0, len(leaf), PACKED), [len(leaf)]]))
            for a, b in zip(cuts, cuts[1:], strict=False):
                yield _pack(part[a], ids[a:b], vectors[a:b], leaf[a:b] - bounds[part[a]].astype(np.int32))

    ranged = placed.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id")
    return ranged.mapInArrow(run, "part int, row_ids binary, row_vectors binary, row_leaves binary")


def _packed_queries(queries: DataFrame, bounds: np.ndarray, visited: Callable[[np.ndarray], list[int]]) -> DataFrame:
    """For each part, rows of up to ``PACKED`` of the queries that visit it.

    ``query_leaves`` says for each query and leaf of the part whether it is visited.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            for first in range(0, len(ids), PACKED):
                points = vectors[first : first + PACKED]
                visits = np.zeros((len(points), bounds[-1]), bool)
                for i, point in enumerate(points):
                    visits[i, visited(point)] = True
                for part, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows = np.flatnonzero(visits[:, a:b].any(axis=1))
                    if len(rows):
                        yield _pack(part, ids[first + rows], points[rows], visits[rows, a:b])

    return queries.mapInArrow(run, "part int, query_ids binary, query_vectors binary, query_leaves binary")


def _part_of(leaf: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, leaf, "right") - 1


def _pack(part: int, *arrays: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([part], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in arrays]]
    return pa.RecordBatch.from_arrays(columns, ["part", "ids", "vectors", "leaves"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _mapped(rows: DataFrame, work: Callable[[pa.RecordBatch], list], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in work(batch)], names)

    return rows.mapInArrow(run, schema)


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 10, vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors found for each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``vec_id``; ``score`` is the Euclidean
    distance in double precision; ties go to the smaller vec_id. Vectors that
    cannot be compared (see ``usable_vectors``) are neither queries nor
    neighbours. Rows with one vec_id never are each other's neighbours.
    """
    context = table.sparkSession.sparkContext
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    vectors = stored(usable_vectors(table, vector), "neighbours")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    column = sample.column(0).combine_chunks()
    tree = context.broadcast(Tree(_matrix(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)))

    placed = _mapped(
        vectors,
        lambda batch: [tree.value.leaf_of(_matrix(batch.column(1))), batch.column(0), batch.column(1)],
        "leaf int, id long, vector array<double>",
    )
    placed = stored(placed, "neighbours")
    sizes = np.zeros(tree.value.leaves, np.int64)
    for row in placed.groupBy("leaf").count().collect():
        sizes[row.leaf] = row["count"]
    queries = placed.select(F.col("id").alias("vec_id"), "vector").where(is_query)

    tried = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).collect()
    least = _calibrated_visits(placed, tree.value, tried, k)

    def visited(point: np.ndarray) -> list[int]:
        """The leaves that a query visits: enough of them, and enough vectors in them."""
        leaves, held = [], 0
        for turn, leaf in enumerate(tree.value.visits(point)):
            if turn >= least and held > 2 * k:
                break
            held += int(sizes[leaf])
            leaves.append(leaf)
        return leaves

    parts = min(len(sizes), max(PARTS, int(sizes.sum()) // PART_VECTORS))
    bounds = np.arange(parts + 1) * len(sizes) // parts

    def compare(batch: pa.RecordBatch) -> list:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for row in zip(*batch.columns, strict=True):
            query_ids, ids = (np.frombuffer(row[i].as_buffer(), np.int64) for i in (0, 3))
            points, vectors = (np.frombuffer(row[i].as_buffer()).reshape(n, -1) for i, n in ((1, len(query_ids)), (4, len(ids))))
            visits = np.frombuffer(row[2].as_buffer(), bool).reshape(len(query_ids), -1)
            wanted = visits[:, np.frombuffer(row[5].as_buffer(), np.int32)]
            here = wanted.any(axis=1)
            if here.any():
                query, at, far = nearest(query_ids[here], points[here], ids, vectors, k, wanted[here])
                found.append((query_ids[here][query], ids[at], far))
        return [np.concatenate(column) for column in zip(*found, strict=True)]

    pairs = _packed_queries(queries, bounds, visited).join(_packed_vectors(placed, bounds), "part").drop("part")
    found = _mapped(pairs, compare, "query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(placed: DataFrame, tree: Tree, tried: list, k: int) -> int:
    """How many leaves a query must visit to meet ``RECALL`` of its true neighbours."""
    if not tried:
        return 1
    known = placed.sparkSession.sparkContext.broadcast(
        (np.array([row.vec_id for row in tried]), np.array([row.vector for row in tried]))
    )

    def compare(batch: pa.RecordBatch) -> list:
        ids, leaf = batch.column(1).to_numpy(), batch.column(0).to_numpy()
        query, at, far = nearest(*known.value, ids, _matrix(batch.column(2)), k)
        return [known.value[0][query], ids[at], far, leaf[at]]

    rank = {row.vec_id: {leaf: turn for turn, leaf in enumerate(tree.visits(np.array(row.vector)))} for row in tried}
    needed = sorted(rank[row.query_id][row.leaf] + 1 for row in _best(_mapped(placed, compare, _FOUND), k).collect())
    return needed[int(np.ceil(RECALL * len(needed))) - 1] if needed else 1
