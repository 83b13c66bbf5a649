"""Nearest-neighbour search over balanced posting lists.

Vectors are grouped around centroids.  A vector near the border of several groups is
stored in each of them.  A query finds its nearest centroids through a neighbour graph
held in memory, and searches the lists whose centroid is not much farther than the
nearest one, and further ones as long as those hold too few vectors.  Lists are balanced when
the centroids are fitted; a list that still grows large (many copies of one vector) is searched in
blocks by several tasks.

Nearness is the inner product.  Vectors of unequal length get one more component that
makes their lengths equal, which turns the largest product into the smallest distance.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytriage.llm.text_tasks import bounded_sample
from skytriage.sources.tables import new_work_dir

#: Centroids are fitted on at most so many vectors; all vectors are indexed.
SAMPLE_ROWS = 20_000
LIST_SIZE, MAX_LISTS = 800, 4096
#: A vector is also stored in lists whose centroid is at most this much farther than its nearest one.
REPLICA_RATIO, MAX_REPLICAS = 1.03, 3
#: A query searches lists whose centroid is at most this much farther than the nearest one.
SEARCH_RATIO = 1.15
NEIGHBOURS = 16
BLOCK_ROWS = 4000
#: Lists are searched together in groups of about so many vectors, each giving a query one result.
GROUP_ROWS = 20_000


@dataclass(frozen=True)
class Centroids:
    """Group centres of vectors of similar length, their neighbour graph, and the length to which vectors are filled up."""

    points: np.ndarray
    graph: np.ndarray
    length: float

    def with_enough(self, query: np.ndarray, found: list[int], ids: np.ndarray, least: int) -> list[int]:
        """``found`` and the next nearest centroids, until their lists hold ``least`` of the ``ids`` or none is left."""
        held = ids[found].sum()
        if held < least:
            found = list(found)
            for j in np.argsort(np.linalg.norm(self.points - query, axis=1), kind="stable").tolist():
                if held >= least:
                    break
                if j not in found:
                    found.append(j)
                    held += ids[j]
        return found

    def search(self, query: np.ndarray, ratio: float) -> list[int]:
        """Centroids within ``ratio`` of the nearest distance, by best-first search of the graph."""
        start = 0
        seen = {start}
        first = float(np.linalg.norm(self.points[start] - query))
        queue, found, nearest = [(first, start)], [(first, start)], first
        while queue:
            d, i = heapq.heappop(queue)
            if d > nearest * ratio * 1.1 and len(found) > 2 * NEIGHBOURS:
                break
            new = [j for j in dict.fromkeys(self.graph[i].tolist()) if j not in seen]  # the graph may name a neighbour twice
            if not new:
                continue
            seen.update(new)
            for e, j in zip(np.linalg.norm(self.points[new] - query, axis=1).tolist(), new, strict=True):
                nearest = min(nearest, e)
                heapq.heappush(queue, (e, j))
                found.append((e, j))
        return [j for d, j in found if d <= nearest * ratio]


def _filled(vectors: np.ndarray, length: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(length * length - (vectors * vectors).sum(1), 0))
    return np.concatenate([vectors, rest[:, None]], 1)


def _apart(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, but for the points' own squares."""
    return (centres * centres).sum(1) - 2 * points @ centres.T


def fit_centroids(sample: np.ndarray, lists: int, length: float, rounds: int = 12) -> Centroids:
    """K-means in which full groups push their members away, so that sizes stay even.

    Distances are computed for some points at a time, which bounds memory by the number of lists.
    """
    if not len(sample):
        return Centroids(_filled(np.zeros((1, sample.shape[1])), length), np.zeros((1, 1), np.int64), length)
    points = _filled(sample, length)
    rng = np.random.Generator(np.random.PCG64(11))
    lists = max(1, min(lists, len(np.unique(points, axis=0))))
    centres = np.unique(points, axis=0)
    centres = centres[rng.choice(len(centres), lists, replace=False)]
    push = np.zeros(lists)
    for _ in range(rounds):
        own = np.concatenate([(_apart(points[a:a + 1000], centres) + push).argmin(1) for a in range(0, len(points), 1000)])
        size = np.bincount(own, minlength=lists)
        spread = float(np.std(_apart(points, centres[:50]))) or 1.0
        push += 0.1 * spread * (size * lists / len(points) - 1).clip(-1, 3)
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    near = np.concatenate([np.argsort(_apart(centres[a:a + 1000], centres), 1)[:, 1: NEIGHBOURS + 1] for a in range(0, lists, 1000)])
    ring = (np.arange(lists)[:, None] + [1, lists // 3 + 1]) % lists  # keeps the graph in one piece
    return Centroids(centres, np.concatenate([near, ring], 1), length)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _band(vectors: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Which range of lengths each vector belongs to, by the ranges' greatest lengths."""
    return np.minimum(np.searchsorted(limits, np.linalg.norm(vectors, axis=1)), len(limits) - 1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` (doubles) without null, zero and non-finite vectors and null ids."""
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0))


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           ratio: float = SEARCH_RATIO) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for every row that ``is_query``.

    A query is not its own neighbour.  Equal scores are ranked by the smaller id.  Rows that
    repeat an id count once.  Queries with fewer than ``k`` candidates get them all.  Vectors of
    different sizes have no product, so each size is searched by itself.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "posting_lists")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = stored(usable_vectors(vectors, id_col, vector_col), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    sizes = sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect())
    if len(sizes) > 1:
        return functools.reduce(DataFrame.union, [search(vectors.where(F.size(F.col(vector_col)) == n), is_query, k, id_col, vector_col, ratio)
                                                  for n in sizes])
    # Filled up to one length, vectors of very different lengths would all look equally far from a query.
    # So each range of lengths, from a power of two to the next, has lists of its own.
    bands = (rows.select(F.sqrt(norm).alias("length")).groupBy(F.ceil(F.log2("length")))
             .agg(F.count("*").alias("n"), F.max("length").alias("length")).orderBy("length").collect())
    if not bands:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    limits = np.array([b.length for b in bands])
    sample = _matrix(bounded_sample(rows, "id", SAMPLE_ROWS).select("vector").toArrow().column(0).combine_chunks())
    most = MAX_LISTS / max(1, sum(b.n for b in bands) / LIST_SIZE)
    ranges = [fit_centroids(sample[_band(sample, limits) == i], max(1, int(b.n / LIST_SIZE * min(1, most))), b.length)
              for i, b in enumerate(bands)]
    first_list = np.concatenate([[0], np.cumsum([len(c.points) for c in ranges])])

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists that store each vector."""
        for batch in batches:
            vectors = _matrix(batch.column(1))
            band = _band(vectors, limits)
            for i in np.unique(band):
                centroids, rows = ranges[i], np.flatnonzero(band == i)
                for a in range(0, len(rows), 2000):
                    part = _filled(vectors[rows[a:a + 2000]], centroids.length)
                    d = np.sqrt(np.maximum((part * part).sum(1)[:, None] + _apart(part, centroids.points), 0))
                    near = np.argsort(d, 1, kind="stable")[:, :MAX_REPLICAS]
                    d = np.take_along_axis(d, near, 1)
                    row, place = np.nonzero(d <= d[:, :1] * REPLICA_RATIO)
                    own = batch.take(pa.array(rows[a + row]))
                    yield pa.RecordBatch.from_arrays([pa.array(first_list[i] + near[row, place]), *own.columns], names=["list", "id", "vector"])

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists that each query searches."""
        for batch in batches:
            points = np.pad(_matrix(batch.column(1)), ((0, 0), (0, 1)))
            if len(points):
                points /= np.linalg.norm(points, axis=1)[:, None]
            found: list[list[int]] = [[] for _ in points]
            for at, centroids in zip(first_list.tolist(), ranges, strict=False):
                held = homes[at:at + len(centroids.points)]
                for lists, p in zip(found, points * centroids.length, strict=True):  # as long as the vectors, so that distances compare
                    lists += [at + j for j in centroids.with_enough(p, centroids.search(p, ratio), held, k + 1)]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            own = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([j for f in found for j in f], pa.int64()), *own.columns],
                                             names=["list", "id", "vector"])

    kind = "list long, id long, vector array<double>"
    members = stored(rows.mapInArrow(lists, kind), "lists")
    # each id counts in one of the lists that store it, so a sum over lists never exceeds their different ids
    homes = np.zeros(first_list[-1], np.int64)
    for r in members.groupBy("id").agg(F.min("list").alias("list")).groupBy("list").count().collect():  # at most MAX_LISTS rows
        homes[r["list"]] = r["count"]
    blocks = members.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))  # one row per centroid
    chosen = vectors.where(is_query).select(F.col(id_col).cast("long").alias("id")).distinct()
    queries = rows.join(chosen, "id", "left_semi").mapInArrow(probes, kind)
    queries = queries.join(F.broadcast(blocks), "list").select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                                   "id", "vector")  # at most MAX_LISTS rows are broadcast
    members = members.join(F.broadcast(blocks), "list").select("list", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "id", "vector")

    groups = F.pmod(F.xxhash64("list", "block"), F.lit(members.count() // GROUP_ROWS + 1)).alias("group")
    queries, members = queries.select(groups, "*"), members.select(groups, "*")

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        """The k best members of a group's blocks for each query that searches any of them."""
        parts = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]]
        blocks = [t.column("list").to_numpy() << 32 | t.column("block").to_numpy() for t in (left, right)]
        for block in np.intersect1d(*blocks):
            parts += block_best(*(t.take(np.flatnonzero(b == block)) for t, b in zip((left, right), blocks, strict=True)))
        query, ids, score = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        new = np.ones(len(ids), bool)  # replicas of a vector have equal scores and stand side by side
        new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
        query, ids, score = query[new], ids[new], score[new]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.table({"query_id": query[first], "vec_id": ids[first], "score": score[first]})

    def block_best(left: pa.Table, right: pa.Table) -> list[list[np.ndarray]]:
        """The k best members of one block for each of its queries."""
        ids, found = right.column("id").to_numpy(), _matrix(right.column("vector").combine_chunks())
        parts, most = [], k * int(np.unique(ids, return_counts=True)[1].max())  # repeated rows must not crowd out others
        for a in range(0, len(left), 500):
            part = left.slice(a, 500)
            own, q = part.column("id").to_numpy(), _matrix(part.column("vector").combine_chunks())
            rough = q @ found.T
            rough[own[:, None] == ids] = -np.inf
            least = np.partition(rough, -most, 1)[:, -most] if len(ids) > most else np.full(len(own), -np.inf)
            # ties with the last place stay in; products are then summed alike for every pair
            i, j = np.nonzero((rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (rough > -np.inf))
            score = np.concatenate([(q[i[c:c + 100_000]] * found[j[c:c + 100_000]]).sum(1) for c in range(0, len(i), 100_000)] or [np.zeros(0)])
            order = np.lexsort((ids[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            new = np.ones(len(i), bool)
            new[1:] = (i[1:] != i[:-1]) | (ids[j[1:]] != ids[j[:-1]])
            i, j, score = i[new], j[new], score[new]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            parts.append([own[i[place < k]], ids[j[place < k]], score[place < k]])
        return parts

    near = queries.groupBy("group").cogroup(members.groupBy("group")).applyInArrow(
        best, "query_id long, vec_id long, score double")
    # replicas of a vector give the same score; each query has k rows per group
    near = near.distinct().groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near"))
    return near.select("query_id", F.posexplode(F.slice("near", 1, k)).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
