"""Exact search for the vectors with the highest inner products, by two cover trees.

Queries and vectors are cut into blocks, and a cover tree is built over each.
The two trees of a pair of blocks are walked together: a pair of nodes is left
out when the largest inner product that their centres and covering radii allow
is below the worst k-th best score among the node's queries.

Vectors hold whole numbers, so scores are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piilens.session import materialize, ship_package

QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
LEAF, CHILDREN = 64, 24
#: Shares of the vector blocks for each core; with several, few blocks seldom meet in one task.
SHARES = 4


class CoverTree:
    """Nodes as arrays: a centre, a covering radius, and a run of the reordered points; children follow."""

    def __init__(self, points: np.ndarray):
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.members: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self._node(points.astype(np.float64), np.arange(len(points)), 0)

    def _node(self, points: np.ndarray, members: np.ndarray, centre: int) -> int:
        """Add the node that covers ``members`` around ``members[centre]``."""
        number = len(self.centres)
        middle = points[members[centre]]
        away = np.sqrt(((points[members] - middle) ** 2).sum(1))
        self.centres.append(middle)
        self.radii.append(float(away.max()))
        self.members.append(members)
        self.children.append([])
        if len(members) <= LEAF or self.radii[number] == 0:
            return number
        # Children lie at least half a radius apart; points go to the nearest of them.
        near, owner, centres = away.copy(), np.zeros(len(members), np.int64), [centre]
        while len(centres) < CHILDREN and near.max() > self.radii[number] / 2:
            far = int(near.argmax())
            gap = np.sqrt(((points[members] - points[members[far]]) ** 2).sum(1))
            owner[gap < near] = len(centres)
            near = np.minimum(near, gap)
            centres.append(far)
        for i, own in enumerate(centres):
            mine = np.flatnonzero(owner == i)
            self.children[number].append(self._node(points, members[mine], int(np.searchsorted(mine, own))))
        return number


def _exact_in_floats(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether inner products of whole-number rows are exact in floating point, where they are much faster."""
    return bool(a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53)


def _bounds(queries: CoverTree, vectors: CoverTree) -> np.ndarray:
    """The largest inner product that centres and covering radii allow between each two nodes."""
    a, b = np.array(queries.centres), np.array(vectors.centres)
    reach, its_reach = np.array(queries.radii)[:, None], np.array(vectors.radii)
    norm, its_norm = np.sqrt((a**2).sum(1))[:, None], np.sqrt((b**2).sum(1))
    most = a @ b.T + norm * its_reach + reach * its_norm + reach * its_reach
    return most + 1e-9 * (norm + reach) * (its_norm + its_reach) + 1


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self.ids, self.points, self.k, self.tree = ids, points, k, CoverTree(points)
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, points: np.ndarray, tree: CoverTree) -> None:
        mine = self.tree
        most = _bounds(mine, tree).tolist()
        own = self.points
        if _exact_in_floats(own, points):
            own, points = own.astype(np.float64), points.astype(np.float64)
        queue = [(-most[0][0], 0, 0)]
        while queue:
            bound, q, v = heapq.heappop(queue)
            worst = self.scores[mine.members[q], -1].min()
            if -bound < worst:
                continue
            if not mine.children[q] and not tree.children[v]:
                self._merge(mine.members[q], ids[tree.members[v]], own[mine.members[q]] @ points[tree.members[v]].T)
                continue
            if tree.children[v] and (not mine.children[q] or tree.radii[v] >= mine.radii[q]):
                pairs = [(q, child) for child in tree.children[v]]
            else:
                pairs = [(child, v) for child in mine.children[q]]
            for pair in pairs:
                bound = most[pair[0]][pair[1]]
                if bound >= worst:
                    heapq.heappush(queue, (-bound, *pair))

    def _merge(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some queries with some vectors."""
        better = scores >= self.scores[queries, -1:]
        if not better.any():
            return
        rows, columns = better.any(1), better.any(0)
        queries, ids, scores = queries[rows], ids[columns], scores[rows][:, columns].astype(np.int64)
        own = self.ids[queries][:, None] == ids[None, :]
        scores[own] = np.iinfo(np.int64).min
        scores = np.concatenate([self.scores[queries], scores], 1)
        found = np.concatenate([self.found[queries], np.where(own, np.iinfo(np.int64).max, ids[None, :])], 1)
        order = np.lexsort((found, ~scores), axis=1)[:, : self.k]  # ~x falls as x grows, without overflow
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.found[queries] = np.take_along_axis(found, order, 1)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows ``(id, vector)`` as numbered blocks of equal dimension; rows with nulls or non-finite numbers are left out."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held: dict[int, list] = {}
        number = TaskContext.get().partitionId()  # blocks of one task, and first blocks of all, get different numbers

        def out(width: int) -> pa.RecordBatch:
            nonlocal number
            rows = held.pop(width)
            number += 1
            ids = np.array([r[0] for r in rows], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([width]), pa.array([ids.tobytes()]), pa.array([np.array([r[1] for r in rows], np.int64).tobytes()])],
                names=["number", "width", "ids", "points"],
            )

        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key is None or not vector.is_valid or vector.values.null_count:
                    continue
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if len(x) and np.isfinite(x).all():
                    rows = held.setdefault(len(x), [])
                    rows.append((key, np.floor(x)))
                    if len(rows) == size:
                        yield out(len(x))
        for width in list(held):
            yield out(width)

    return vectors.mapInArrow(block, "number long, width long, ids binary, points binary")


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 5, scale: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, its own id left out.

    Components are multiplied by ``scale`` and rounded down. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id; fewer than ``k`` if there are fewer vectors. Null vectors,
    vectors with null or non-finite components and null ids take no part;
    queries meet vectors of their own length only. A repeated vector row counts
    as often as it occurs; a repeated query id is asked once, with its smallest
    vector.
    """
    ship_package(vectors.sparkSession)
    scaled = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double") * scale).alias("vector"))
    asked = _blocks(scaled(queries).groupBy("id").agg(F.min("vector").alias("vector")), QUERY_BLOCK).drop("number")
    # Blocks are stored, since a task that runs again could cut them differently.
    asked, against = materialize(asked.toDF("width", "query_ids", "query_points")), materialize(_blocks(scaled(vectors), VECTOR_BLOCK))
    # Vector blocks are dealt out evenly; each share of them meets every block of queries.
    shares = SHARES * vectors.sparkSession.sparkContext.defaultParallelism
    against = against.withColumn("share", F.pmod("number", F.lit(shares))).drop("number").repartition(shares, "width", "share")
    asked = asked.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))).repartition(shares, "width", "share")
    pairs = asked.join(against, ["width", "share"]).drop("share")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, block, trees = None, None, {}
        for batch in batches:
            for row in range(batch.num_rows):
                width, query_ids, query_points, ids, points = (c[row].as_py() for c in batch.columns)
                if block != query_ids:
                    if best:
                        yield _answers(best)
                    block = query_ids
                    best = Best(np.frombuffer(query_ids, np.int64), np.frombuffer(query_points, np.int64).reshape(-1, width), k)
                its_points = np.frombuffer(points, np.int64).reshape(-1, width)
                if ids not in trees:
                    trees = {ids: CoverTree(its_points)}
                best.search(np.frombuffer(ids, np.int64), its_points, trees[ids])
        if best:
            yield _answers(best)

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(best: Best) -> pa.RecordBatch:
    real = best.found != np.iinfo(np.int64).max
    query = np.broadcast_to(best.ids[:, None], best.found.shape)[real]
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.found[real]), pa.array(best.scores[real])], names=["query_id", "vec_id", "score"])
