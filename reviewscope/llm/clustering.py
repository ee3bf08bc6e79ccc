"""Exact k-means clustering of embeddings by Shallot search.

Every vector remembers its centroid, the second-nearest one, and bounds on how far
these are. While the bounds show that no other centroid can be nearer, nothing is
computed. Otherwise the search starts from the closer of the two and walks along
that centroid's neighbours, nearest first. It ends at the edge of a ball that
shrinks whenever a nearer centroid turns up. Distances that decide are compared as
whole numbers, so rounding never changes a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.tables import stored, table
from reviewscope.llm.whitening import matrix, number_kind, whole_steps

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5

#: More than the rounding of a bound can amount to, as a share of it.
_SLACK = 1e-9


class ShallotSearch:
    """Finds the nearest centroid of each vector; equal distances go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.array([self._root(((centroids - c) ** 2).sum(axis=1)) for c in centroids])
        np.fill_diagonal(apart, -1.0)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")  # each centroid itself comes first
        self.gaps = np.take_along_axis(apart, self.neighbours, axis=1)

    @staticmethod
    def _root(squares: np.ndarray) -> np.ndarray:
        return np.sqrt(squares.astype(np.float64))

    def squares(self, x: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        """The exact squared distance of each vector from the centroid given for it."""
        apart = x - self.centroids[cluster]
        return (apart * apart).sum(axis=1)

    def assign(self, x: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the four state arrays up to date, in place.

        ``upper`` is at least the distance from ``cluster``; ``lower`` is at most the
        distance from any other centroid.
        """
        alone = self.gaps[:, 1] / 2 if len(self.centroids) > 1 else np.array([np.inf])
        open_ = np.flatnonzero(upper >= np.maximum(lower, alone[cluster] * (1 - _SLACK)))
        upper[open_] = self._root(self.squares(x[open_], cluster[open_])) * (1 + _SLACK)
        open_ = open_[upper[open_] >= np.maximum(lower[open_], alone[cluster[open_]] * (1 - _SLACK))]
        if len(open_):
            found = self._search(x[open_], cluster[open_], second[open_])
            for state, values in zip((cluster, second, upper, lower), found):
                state[open_] = values

    def _search(self, x: np.ndarray, cluster: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        best, other = self.squares(x, cluster), self.squares(x, second)
        nearer = (other < best) | (other == best) & (second < cluster)
        start, next_ = np.where(nearer, second, cluster), np.where(nearer, cluster, second)
        best, other = np.where(nearer, other, best), np.where(nearer, best, other)
        first, from_start = start.copy(), self._root(best)
        at = np.arange(len(x))
        for rank in range(1, len(self.centroids)):
            # a centroid as near as the second-nearest lies at most so far from the start
            at = at[self.gaps[start[at], rank] <= (from_start[at] + self._root(other[at])) * (1 + _SLACK)]
            if not len(at):
                break
            candidate = self.neighbours[start[at], rank]
            square = self.squares(x[at], candidate)
            beats = (square < best[at]) | (square == best[at]) & (candidate < first[at])
            closer = ~beats & (square < other[at])
            won, close = at[beats], at[closer]
            next_[won], other[won] = first[won], best[won]
            first[won], best[won] = candidate[beats], square[beats]
            next_[close], other[close] = candidate[closer], square[closer]
        alone = first == next_  # there is one centroid only
        return first, next_, self._root(best) * (1 + _SLACK), np.where(alone, np.inf, self._root(other) * (1 - _SLACK))


def _states(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False).copy() for name in ("cluster", "second", "upper", "lower")]


def _decimals(values: np.ndarray) -> pa.Array:
    return pa.array([Decimal(int(value)) if value < 10**38 else None for value in values], pa.decimal128(38, 0))


def reassign(vectors: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with the state that holds after each centroid moved by at most ``moved``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ShallotSearch(centroids)
        farthest = np.array([np.delete(moved, c).max(initial=0.0) for c in range(len(moved))])
        for batch in batches:
            if len(batch):
                cluster, second, upper, lower = _states(batch)
                upper, lower = upper + moved[cluster], lower - farthest[cluster]
                search.assign(matrix(batch["x"]).astype(centroids.dtype), cluster, second, upper, lower)
                state = map(pa.array, (cluster, second, upper, lower))
                yield pa.RecordBatch.from_arrays([batch["id"], batch["x"], *state], ["id", "x", "cluster", "second", "upper", "lower"])

    return vectors.mapInArrow(assign, vectors.schema)


def means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; an empty cluster keeps its centroid.

    Tasks add up their own vectors and return one row per cluster and dimension.
    """
    dimensions = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), dimensions + 1), object)
        for batch in batches:
            if len(batch):
                cluster = batch["cluster"].to_numpy()
                order = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[order], return_index=True)
                x = np.pad(matrix(batch["x"])[order].astype(centroids.dtype), ((0, 0), (0, 1)), constant_values=1)
                total[present] += np.add.reduceat(x, starts, axis=0)
        at, dimension = np.indices(total.shape).reshape(2, -1).astype(np.int32)
        sums = pa.array([Decimal(int(value)) for value in total.ravel()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(dimension), sums], ["cluster", "dimension", "total"])

    sums = vectors.select("cluster", "x").mapInArrow(add_up, "cluster int, dimension int, total decimal(38,0)")
    total = np.zeros((len(centroids), dimensions + 1), object)
    for row in sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect():
        total[row["cluster"], row["dimension"]] = int(row["total"])
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids).astype(centroids.dtype)


def cluster_vectors(
    vectors: DataFrame,
    first: Column,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    key: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Cluster vectors by k-means on whole steps, with exact distances and means.

    The ``clusters`` vectors with the smallest ``first`` are the first centroids,
    numbered in that order; equal values are ordered by vector, null ones come
    last. After ``rounds`` rounds of assigning and averaging, vectors are assigned
    once more. Per row: the ``key``, ``cluster``, ``distance`` (squared, in steps),
    ``cluster_inertia`` and ``inertia`` (distance summed over the cluster and over
    all) and ``centroid_sha256``, a checksum of the centroid's components.

    Vectors that are null, hold null or non-finite components or have another
    number of ``dimensions`` are left out. Repeated rows count as often as they
    occur, and a null key stays null. With fewer vectors than ``clusters``, each
    starts a cluster. Sums beyond 38 digits are null. An empty table gives no
    rows. Other columns are ignored.
    """
    usable = vectors.select(F.col(key).alias("id"), whole_steps(F.col(column)).alias("x"), first.alias("first")).where(F.size("x") == dimensions)
    start = usable.orderBy(F.asc_nulls_last("first"), "x").limit(clusters).select("x").collect()
    assigned = f"{key} {vectors.schema[key].dataType.simpleString()}, cluster int, distance decimal(38,0)"
    if not start:
        return vectors.sparkSession.createDataFrame([], f"{assigned}, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid_sha256 string")
    largest = usable.select(F.max(F.greatest(F.abs(F.array_max("x").cast("decimal(20,0)")), F.abs(F.array_min("x").cast("decimal(20,0)"))))).first()[0]
    centroids = np.array([row["x"] for row in start], number_kind(dimensions * int(2 * largest) ** 2))
    unknown = {"cluster": F.lit(0), "second": F.lit(min(1, len(start) - 1)), "upper": F.lit(float("inf")), "lower": F.lit(0.0)}
    states = usable.drop("first").withColumns(unknown)
    replaced, moved = (), np.zeros(len(start))
    for _ in range(rounds):
        states = stored(reassign(states, centroids, moved), "clusters", *replaced)
        replaced, before = (states,), centroids
        centroids = means(states, centroids)
        moved = np.sqrt(((centroids - before) ** 2).sum(axis=1).astype(np.float64)) * (1 + _SLACK)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ShallotSearch(centroids)
        for batch in batches:
            if len(batch):
                cluster = batch["cluster"].to_numpy()
                squares = search.squares(matrix(batch["x"]).astype(centroids.dtype), cluster)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["cluster"], _decimals(squares)], [key, "cluster", "distance"])

    last = stored(reassign(states, centroids, moved).mapInArrow(measure, assigned), "distances", *replaced)
    inertia = last.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = {row["cluster"]: row["cluster_inertia"] for row in inertia.collect()}  # a row per cluster
    rows = [(at, total, digests[at]) for at, total in totals.items()]
    per_cluster = last.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia decimal(38,0), centroid_sha256 string")
    whole = F.lit(None if None in totals.values() else str(sum(map(int, totals.values())))).cast("decimal(38,0)")
    return last.join(F.broadcast(per_cluster), "cluster").select(key, "cluster", "distance", "cluster_inertia", whole.alias("inertia"), "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all stored embeddings, starting from a fixed draw by checksum of the id."""
    embeddings = table(spark, data_dir, "embeddings")
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(embeddings, drawn)
    return found.select(*[F.expr(f"try_cast({c} AS bigint)").alias(c) if c in ("distance", "cluster_inertia", "inertia") else c for c in found.columns])
