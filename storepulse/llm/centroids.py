"""Exact centroid clustering of integer vectors that measures few distances.

Components are scaled and floored to integers, so that distances and means are
exact and the result doesn't depend on how rows are spread over tasks. In each
round every vector goes to its nearest centroid (of equal ones that with the
smaller number), and a centroid becomes the floored mean of its vectors; one
without vectors stays.

A vector keeps its distances to the nearest and the second nearest centroid
from the round in which it was last compared with all. All earlier centroids
are kept too, so a later round knows how far each has moved since: the norm of
its whole displacement, which is at most the sum of its steps. As long as the
nearest centroid can't have fallen behind any other by that, the vector stays
where it is; so it does if its present distance to that centroid settles it. All
others are compared with every centroid again.

Only vectors with exactly ``dims`` components, none null or infinite or NaN,
take part; others have no row in the result. Scaled components are limited to
``LIMIT`` either way, so that a squared distance fits into a long. Repeated
rows count as often as they occur. Fewer vectors than clusters give fewer
clusters; an empty table gives none. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storepulse.session import materialize

LIMIT = 1 << 27
FLOAT_LIMIT = 1 << 22  # up to here doubles hold squared distances exactly
TOGETHER = 1 << 14     # vectors compared at once
SAFETY = 1e-9          # relative slack of bounds, far above the rounding error of a square root


@dataclass
class Clustering:
    """``rows``: id, ``cluster`` and ``distance`` (squared) of every vector; ``centroids``
    by number."""

    rows: DataFrame
    centroids: list[list[int]]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Exact squared distances of all integer points and centers."""
    largest = max(np.abs(points).max(initial=0), np.abs(centers).max(initial=0))
    kind = np.float64 if largest < FLOAT_LIMIT else np.int64
    p, c = points.astype(kind), centers.astype(kind)
    return ((p * p).sum(axis=1)[:, None] - 2 * (p @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


class Rounds:
    """The centroids of all rounds so far, and how far each has moved since any of them."""

    def __init__(self, centers: list[np.ndarray]):
        self.centers, self.now = centers[-1], len(centers) - 1
        self.moved = np.array([np.sqrt(((c - self.centers).astype(float)**2).sum(axis=1)) for c in centers])
        order = np.argsort(-self.moved, axis=1, kind="stable")
        self.farthest = order[:, 0]
        pick = lambda k: np.take_along_axis(self.moved, order[:, k:k + 1], axis=1)[:, 0]
        self.most, self.second = pick(0), pick(min(1, order.shape[1] - 1))

    def assign(self, points: np.ndarray, cluster: np.ndarray, near: np.ndarray, other: np.ndarray,
               seen: np.ndarray) -> np.ndarray:
        """Bring the state of some vectors up to date, in place; returns which were compared with
        all centroids. A vector that was never compared has ``seen`` -1."""
        behind = near + self.moved[seen, cluster]
        ahead = other - np.where(self.farthest[seen] == cluster, self.second[seen], self.most[seen])
        open_ = np.flatnonzero((seen < 0) | (behind * (1 + SAFETY) >= ahead * (1 - SAFETY)))
        own = np.sqrt(((points[open_] - self.centers[cluster[open_]])**2).sum(axis=1))
        open_ = open_[(seen[open_] < 0) | (own * (1 + SAFETY) >= ahead[open_] * (1 - SAFETY))]
        for lo in range(0, len(open_), TOGETHER):
            at = open_[lo:lo + TOGETHER]
            distances = squared_distances(points[at], self.centers)
            best = distances.argmin(axis=1)
            cluster[at], near[at], seen[at] = best, np.sqrt(distances[np.arange(len(at)), best]), self.now
            distances[np.arange(len(at)), best] = np.iinfo(np.int64).max
            other[at] = np.sqrt(distances.min(axis=1).astype(float))
        return open_


def _points(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``point`` of the vectors that take part."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return vectors.where((F.size(x) == dims) & finite).select(F.col(id_col).alias("id"), whole.alias("point"))


def _means(state: DataFrame, dims: int, before: np.ndarray) -> np.ndarray:
    """The floored mean of each cluster's vectors. Sums are added up in each task first."""
    k = len(before)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            cluster, points = batch.column("cluster").to_numpy(), _points(batch, dims)
            order = np.argsort(cluster, kind="stable")
            held, first = np.unique(cluster[order], return_index=True)
            if len(held):
                sums[held] += np.add.reduceat(points[order], first, axis=0)
                counts += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k), pa.int32()), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    parts = state.select("cluster", "point").mapInArrow(add, "cluster int, n long, sums array<long>").where("n > 0")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
              .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
    after = before.copy()
    for r in totals:
        after[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Cluster ``vectors`` in ``rounds`` rounds and assign them once more. The first centroids are
    the vectors whose ids have the least hashes with ``seed``; those without an id come last."""
    points = integer_vectors(vectors, id_col, vector_col, dims, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = points.orderBy(key.asc_nulls_last(), "id", "point").limit(clusters).collect()
    if not start:
        return Clustering(points.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    centers = [np.array([r["point"] for r in start], np.int64)]
    id_type = points.schema["id"].dataType.simpleString()
    state = points.select("id", "point", F.lit(0).alias("cluster"), F.lit(0.0).alias("near"), F.lit(0.0).alias("other"), F.lit(-1).alias("seen"))

    def step(history: Rounds, last: bool):
        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held = [np.array(batch.column(c)) for c in ("cluster", "near", "other", "seen")]
                points = _points(batch, dims)
                history.assign(points, *held)
                if last:
                    distance = ((points - history.centers[held[0]])**2).sum(axis=1)
                    yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(held[0]), pa.array(distance)], names=["id", "cluster", "distance"])
                else:
                    yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("point"), *map(pa.array, held)],
                                                     names=["id", "point", "cluster", "near", "other", "seen"])
        return assign

    for _ in range(rounds):
        state = materialize(state.mapInArrow(step(Rounds(centers), False),
                                             f"id {id_type}, point array<int>, cluster int, near double, other double, seen int"), "assigned")
        centers.append(_means(state, dims, centers[-1]))
    rows = materialize(state.mapInArrow(step(Rounds(centers), True), f"id {id_type}, cluster int, distance long"), "clustered")
    return Clustering(rows.withColumnRenamed("id", id_col), centers[-1].tolist())
