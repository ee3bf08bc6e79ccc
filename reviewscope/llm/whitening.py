"""Whitening of embeddings: principal components with unit variance and no correlation.

Vectors are first turned into whole numbers. Their cross-products are then exact:
each dimension's bits are packed across rows into machine words, and the ones
that two such bit planes have in common are counted. The covariance is centred
as whole numbers too, so a large mean costs no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.llm.tables import stored, table

#: Steps that a component of 1 is divided into.
STEPS = 256
COMPONENTS = 4

_LIMB = 60


def whole_steps(vector: Column) -> Column:
    """Each component as a whole number of steps, rounded down; null if one is null or not finite.

    Numbers beyond 64 bits become the nearest one that fits.
    """
    unusable = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.when(~F.exists(vector, unusable), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def number_kind(largest: int) -> type:
    """Machine integers if ``largest`` fits, else Python's."""
    return np.int64 if largest < 1 << 62 else object


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sum of x_i * x_j over all rows, from common ones of bit planes."""
    lowest = x.min(axis=0)
    shifted = x.astype(np.uint64) - lowest.astype(np.uint64)
    bits = [int(largest).bit_length() for largest in shifted.max(axis=0)]
    padded = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.uint64)
    padded[: len(x)] = shifted
    planes = np.stack(
        [np.packbits((padded[:, d] >> np.uint64(bit)).astype(np.uint8) & 1).view(np.uint64) for d in range(len(bits)) for bit in range(max(1, bits[d]))]
    )
    common = np.empty((len(planes), len(planes)), np.int64)
    for at, plane in enumerate(planes):
        common[at, at:] = common[at:, at] = np.bitwise_count(plane & planes[at:]).sum(axis=1, dtype=np.int64)
    kind = number_kind(len(x) << 2 * max(int(abs(int(end))).bit_length() + 1 for end in (x.min(), x.max())))
    per_dimension = np.maximum(1, bits)
    starts = np.cumsum(per_dimension) - per_dimension
    weights = np.array([1 << bit for count in per_dimension for bit in range(count)], kind)
    products = np.add.reduceat(common.astype(kind) * weights, starts, axis=1)
    products = np.add.reduceat(products * weights[:, None], starts, axis=0)
    sums, lowest = np.add.reduceat(np.diagonal(common).astype(kind) * weights, starts), lowest.astype(kind)
    moved = np.outer(sums, lowest)
    return products + moved + moved.T + len(x) * np.outer(lowest, lowest)


def scatter(distinct: DataFrame, dimensions: int) -> np.ndarray:
    """Exact sums over the rows of ``x`` with a 1 put after it: cross-products, sums and, last, the number of rows."""
    schema = pa.schema({"i": pa.int32(), "j": pa.int32(), "high": pa.decimal128(38, 0), "low": pa.decimal128(38, 0)})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            if len(batch):
                total += cross_products(np.pad(matrix(batch["x"]), ((0, 0), (0, 1)), constant_values=1))
        i, j = np.triu_indices(dimensions + 1)
        sums = total[i, j].tolist()
        high, low = ([Decimal(part(value)) for value in sums] for part in (lambda v: v >> _LIMB, lambda v: v & (1 << _LIMB) - 1))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((i, j, high, low), schema)], schema=schema)

    parts = distinct.select("x").mapInArrow(add_up, "i int, j int, high decimal(38,0), low decimal(38,0)")
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for row in parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():  # a row per pair of dimensions
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = (int(row["high"]) << _LIMB) + int(row["low"])
    return total


class Whitening:
    """The leading principal components of whole-number vectors, scaled to unit variance."""

    def __init__(self, total: np.ndarray, components: int):
        self.n, self.sums = int(total[-1, -1]), total[-1, :-1]
        scaled = self.n * total[:-1, :-1] - np.outer(self.sums, self.sums)  # n * n times the covariance
        covariance = (scaled / (self.n * self.n)).astype(np.float64)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        self.varies = values > len(covariance) * np.finfo(float).eps * values[0]
        self.explained = values / trace if (trace := np.trace(covariance)) else np.full(len(values), np.nan)
        self.axes = vectors / np.sqrt(np.where(self.varies, values, np.nan))

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Each vector's squared distance from the mean, times n squared, exactly."""
        largest = max(abs(int(x.min())), abs(int(x.max())))
        kind = number_kind(x.shape[1] * largest * max(largest, *map(abs, self.sums)))
        x = x.astype(kind)
        squares, products = (x * x).sum(axis=1), x @ self.sums.astype(kind)
        return self.n**2 * squares.astype(object) - 2 * self.n * products.astype(object) + (self.sums * self.sums).sum()

    def project(self, x: np.ndarray) -> np.ndarray:
        """Centred as whole numbers, n times too large, so that a mean far from 0 costs no precision."""
        largest = self.n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, self.sums))
        kind = number_kind(largest)
        centred = self.n * x.astype(kind) - self.sums.astype(kind)
        return (centred / self.n).astype(np.float64) @ self.axes


def identity_error(distinct: DataFrame, fitted: Whitening) -> float | None:
    """By how much an entry of the whitened vectors' covariance differs from the identity, at most."""
    count = int(fitted.varies.sum())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            if len(batch):
                white = fitted.project(matrix(batch["x"]))[:, fitted.varies]
                total += white.T @ white
        i, j = np.indices(total.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    parts = distinct.select("x").mapInArrow(add_up, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    identity = F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)
    return parts.agg(F.max(F.abs(F.col("total") / fitted.n - identity))).first()[0]


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Project each vector on the leading principal components, scaled to unit variance.

    Components are numbered from 1 by falling variance. They are fitted on each
    distinct vector once, so copies have no weight. Per row and component: the
    ``key``, ``component``, ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean, times n squared, exact), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error``, the largest
    difference between the whitened vectors' covariance and the identity.

    Vectors that are null or hold null or non-finite components are left out.
    Repeated rows each get their own, equal results, and a null key stays null.
    Most vectors must share one length; others have null results. A component
    without variance has a null ``whitened``, and a ``deviation`` of more than 38
    digits is null. An empty table gives no rows. Other columns are ignored.
    """
    usable = vectors.select(F.col(key), whole_steps(F.col(column)).alias("x")).where("x is not null")
    distinct = stored(usable.select("x").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("dimensions")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.where("dimensions > 0").orderBy(F.desc("n"), "dimensions").first()
    schema = T.StructType(
        [usable.schema[0], *T.StructType.fromDDL("component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double")]
    )
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions = usual["dimensions"]
    distinct = distinct.where(F.size("x") == dimensions)
    fitted = Whitening(scatter(distinct, dimensions), components)
    error, count = identity_error(distinct, fitted), len(fitted.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = batch["x"].value_lengths().to_numpy(zero_copy_only=False) == dimensions
            deviation, white = np.full(len(fits), None), np.full((len(fits), count), np.nan)
            if fits.any():
                x = matrix(batch["x"].filter(pa.array(fits)))
                deviation[fits] = [Decimal(value) if value < 10**38 else None for value in fitted.deviation(x)]
                white[fits] = fitted.project(x)
            rows, size = np.repeat(np.arange(len(fits)), count), len(fits) * count
            yield pa.RecordBatch.from_arrays(
                [
                    batch[0].take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(fits))),
                    pa.array(np.full(size, fitted.n)),
                    pa.array(deviation[rows], pa.decimal128(38, 0)),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(np.tile(fitted.explained, len(fits)), from_pandas=True),
                    pa.array([error] * size, pa.float64()),
                ],
                names=schema.names,
            )

    return usable.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all stored embeddings."""
    whitened = whiten(table(spark, data_dir, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
