"""Exact search for the vectors with the largest inner products.

Queries and data are both indexed by cover trees: every node holds the vectors
within a radius of its centre, and its children halve that radius.  For a pair of
nodes the centres and radii bound the inner product of anything in the one with
anything in the other.  If the bound is below the worst k-th score of the query
node's members, the whole pair is skipped.

The top level is shared by the cluster: a bounded number of centres cuts the data
into cells, and a query only goes to cells that can still improve on what a small
sample already gives it.  Cells are cut into blocks of bounded size, each of which
is searched by two trees in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.tables import whole_groups, written

CELLS, SAMPLE = 64, 2048
DATA_BLOCK, QUERY_BLOCK = 1 << 14, 1 << 12
LEAF, MOST_CHILDREN = 64, 16
EXACT = float(1 << 53)


def _norms(points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", points, points))


def cover(points: np.ndarray, radius: float, most: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Centres more than ``radius`` apart that cover all points, up to ``most``
    of them, each point's centre, and its distance from it."""
    centres, owner = [0], np.zeros(len(points), np.int64)
    distance = _norms(points - points[0])
    while len(centres) < most and distance.max() > radius:
        far = int(distance.argmax())
        own = _norms(points - points[far])
        closer = own < distance
        owner[closer], distance[closer] = len(centres), own[closer]
        centres.append(far)
    return centres, owner, distance


class Node:
    """A node of a cover tree over the rows ``members`` of ``points``."""

    def __init__(self, points: np.ndarray, members: np.ndarray):
        own = points[members]
        self.members, self.centre = members, own[0]
        self.norm, self.radius = float(np.linalg.norm(own[0])), float(_norms(own - own[0]).max())
        self.children: list[Node] = []
        if len(members) > LEAF and self.radius > 0:
            centres, owner, distance = cover(own, self.radius / 2, MOST_CHILDREN + 1)
            # where so many centres don't reach, the data has no structure to prune by
            if len(centres) <= MOST_CHILDREN and distance.max() <= self.radius / 2:
                self.children = [Node(points, members[owner == k]) for k in range(len(centres))]

    def bound(self, other: Node) -> float:
        """At least the inner product of any member with any of ``other``."""
        reach = self.radius * other.norm + other.radius * self.norm + self.radius * other.radius
        return float(self.centre @ other.centre) + reach + 1e-9 * (self.norm * other.norm + reach) + 1e-6


class Best:
    """The k best rows of each query, ties to smaller ids, and the k-th scores."""

    def __init__(self, query_ids: np.ndarray, k: int, floor: np.ndarray):
        self.query_ids, self.k, self.worst = query_ids, k, floor.copy()
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        row, column = np.nonzero(scores >= self.worst[queries][:, None])
        keep = self.query_ids[queries[row]] != ids[column]
        row, column = row[keep], column[keep]
        if not len(row):
            return
        query, id_, score = (np.concatenate(x) for x in (
            (self.query, queries[row]), (self.id, ids[column]), (self.score, scores[row, column].astype(np.int64))))
        order = np.lexsort((id_, -score, query))
        query, id_, score = query[order], id_[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kth = rank == self.k - 1
        self.worst[query[kth]] = np.maximum(self.worst[query[kth]], score[kth])
        self.query, self.id, self.score = (x[rank < self.k] for x in (query, id_, score))


def search_trees(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int,
                 floor: np.ndarray) -> Best:
    """The k best of ``data`` for each query, leaving out scores below its
    ``floor`` and the query itself."""
    best = Best(query_ids, k, floor)
    exact = max(np.abs(queries).max(initial=0), 1) * max(np.abs(data).max(initial=0), 1) * queries.shape[1] < EXACT
    q, d = queries.astype(np.float64), data.astype(np.float64)
    stack = [(Node(q, np.arange(len(q))), Node(d, np.arange(len(d))))]
    while stack:
        a, b = stack.pop()
        if a.bound(b) < best.worst[a.members].min():
            continue
        if not a.children and not b.children:
            scores = q[a.members] @ d[b.members].T if exact else queries[a.members] @ data[b.members].T
            best.offer(a.members, ids[b.members], scores)
        elif b.children and (b.radius >= a.radius or not a.children):
            stack += sorted(((a, c) for c in b.children), key=lambda pair: pair[0].bound(pair[1]))
        else:
            stack += [(c, b) for c in a.children]
    return best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _placed(centres: np.ndarray):
    """Each vector's cell and its distance from the cell's centre."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(2), centres.shape[1]).astype(np.float64)
            distance = np.array([_norms(points - c) for c in centres]).reshape(len(centres), -1)
            cell = distance.argmin(axis=0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance[cell, np.arange(len(cell))])],
                [*batch.schema.names, "cell", "distance"])
    return run


def _routed(centres: np.ndarray, radius: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int):
    """The cells that each query has to see, given what the sample gives it."""
    norms = _norms(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = batch.column(0).to_numpy(), _matrix(batch.column(1), centres.shape[1])
            floor = np.full(len(ids), -np.inf)
            for at in range(0, len(ids), 512):
                part = slice(at, at + 512)
                scores = (points[part].astype(np.float64) @ sample.T)
                scores[ids[part][:, None] == sample_ids] = -np.inf
                if scores.shape[1] >= k:
                    floor[part] = np.partition(scores, -k, axis=1)[:, -k]
            floor -= 1e-9 * np.abs(np.where(np.isfinite(floor), floor, 0))
            own = _norms(points.astype(np.float64))[:, None]
            most = points @ centres.T + own * radius
            wanted = most + 1e-9 * own * (norms + radius) + 1e-6 >= floor[:, None]
            cuts = np.concatenate([[0], np.cumsum(wanted.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(floor), pa.ListArray.from_arrays(cuts, np.nonzero(wanted)[1].astype(np.int32))],
                ["id", "vector", "floor", "cells"])
    return run


def _searched(k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            groups = rows.column(0).to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = rows.slice(a, b - a)
                ids, floor, points = part.column(1).to_numpy(), part.column(2).to_numpy(zero_copy_only=False), _matrix(part.column(3), width)
                asks = ~np.isnan(floor)
                if asks.any() and not asks.all():
                    found = search_trees(points[asks], ids[asks], points[~asks], ids[~asks], k, floor[asks])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[asks][found.query]), pa.array(found.id), pa.array(found.score)],
                                                     ["query_id", "id", "score"])
    return run


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                             vector_column: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows:
    (query_id, rank from 1, id, score), ties to smaller ids.

    ``vectors`` holds arrays of whole numbers whose inner products fit a long.
    Null vectors and ids and vectors with a null take no part; shorter vectors
    count as padded with zeros.  Of equal vectors only the k + 1 smallest ids can
    be among a result, so the others are left out before anything is sent.
    """
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    schema = f"query_id long, rank int, {id_column} long, score long"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    copies = Window.partitionBy("vector").orderBy("id")
    data = usable.select("id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")

    chosen = usable.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    sample = usable.select("id", "vector").join(F.broadcast(chosen.distinct()), "id").dropDuplicates(["id"]).orderBy("id").toArrow()
    sample_ids = sample["id"].to_numpy()
    points = np.array(sample["vector"].to_pylist(), np.int64).astype(np.float64)
    centres = points[cover(points, 0.0, CELLS)[0]]
    placed = written(data.select("id", F.lit(None).cast("double").alias("floor"), "vector")
                     .mapInArrow(_placed(centres), "id long, floor double, vector array<long>, cell int, distance double"), "cells")
    cells = {r.cell: r for r in placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect()}
    used = sorted(cells)
    blocks = F.array(*[F.lit(-(-cells[c].n // DATA_BLOCK) if c in cells else 0) for c in range(len(centres))])
    radius = np.array([cells[c].radius if c in cells else -np.inf for c in range(len(centres))])

    queries = usable.where("asks").select("id", "vector")
    query_blocks = -(-queries.count() // QUERY_BLOCK)
    routed = queries.mapInArrow(_routed(centres[used], radius[used], sample_ids, points, k),
                                "id long, vector array<long>, floor double, cells array<int>")
    spread = (routed.withColumn("cell", F.explode("cells")).withColumn("cell", F.get(F.array(*map(F.lit, used)), F.col("cell")))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("cell")) - 1)))
              .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks))))
    stored = (placed.withColumn("block", F.pmod(F.xxhash64("id"), F.get(blocks, F.col("cell"))))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(query_blocks, 1) - 1)))))
    both = spread.unionByName(stored, allowMissingColumns=True).select(
        F.xxhash64(F.col("cell").cast("long"), F.col("block").cast("long"), F.col("part").cast("long")).alias("group"), "id", "floor", "vector")
    found = (both.repartition("group").sortWithinPartitions("group")
             .mapInArrow(_searched(k, width), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
