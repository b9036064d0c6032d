"""Embedding whitening from an exact covariance, computed on bit planes.

Entries are rounded down to steps of 1/256 and so become integers.  Shifted to start at 0,
bit ``i`` of one dimension over 64 vectors fits one machine word: a bit plane.  The sum of
products of two dimensions is then ``sum(2**(i + j) * popcount(plane_i & other_plane_j))``,
with no rounding anywhere.  Tasks count planes over their own rows, Spark adds the counts up,
and only sums as large as the square of the dimensions reach the driver.  There the covariance
is centred as integers before its eigenvectors are taken in double precision.

Equal vectors count once in the fit.  Defined results for odd input: a vector that is NULL or
holds NULL, NaN or infinite entries is left out, and so is one whose length differs from the
most frequent length (of equally frequent ones, the greatest); an entry beyond the range of a
64-bit integer counts as that range's end; along a component without variance ``whitened`` is
NULL; a ``deviation`` too large for a 64-bit integer is NULL; an empty table gives an empty
result.  Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.inputs import map_batches, read_corpus_table
from vigil.session import shared_root

STEPS = 256.0
COMPONENTS = 4
#: Vectors whose bit planes are compared at once.
ROWS_AT_ONCE = 4096


def in_steps(vector: Column) -> Column:
    """The entries as whole steps; NULL for a vector with NULL, NaN or infinite entries."""
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return F.when(~unusable, F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(STEPS))))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def plane_products(shifted: np.ndarray, bits: int) -> np.ndarray:
    """``[w, a, b]``: how often bits ``i + j = w`` of dimensions ``a`` and ``b`` are set together, over all rows."""
    padded = np.zeros((-len(shifted) % 64 + len(shifted), shifted.shape[1]), "uint64")
    padded[:len(shifted)] = shifted
    planes = [
        np.ascontiguousarray(np.packbits(((padded >> np.uint64(i)) & np.uint64(1)).astype("uint8"), axis=0).T).view("uint64")
        for i in range(bits)
    ]
    together = np.zeros((max(2 * bits - 1, 1), shifted.shape[1], shifted.shape[1]), "int64")
    for i, left in enumerate(planes):
        for j, right in enumerate(planes[:i + 1]):
            counts = np.bitwise_count(left[:, None] & right[None]).sum(axis=2, dtype="int64")
            together[i + j] += counts if i == j else counts + counts.T
    return together


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``count`` distinct vectors, their ``sums``, and components by falling variance."""

    count: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, count: int, sums: list[int], products: np.ndarray) -> Whitening:
        """From exact sums and sums of products, held as Python integers."""
        s = np.array(sums, object)
        covariance = ((count * products - np.outer(s, s)) / count**2).astype("float64")
        values, vectors = np.linalg.eigh(covariance)
        values = np.where(values > len(sums) * np.finfo("float64").eps * max(values[-1], 0), values, 0)[::-1]
        return cls(count, sums, values, vectors.T[::-1], float(np.trace(covariance)))

    def project(self, steps: np.ndarray, most: int = COMPONENTS) -> np.ndarray:
        """``steps`` along the first ``most`` components with unit variance; NaN where there is none."""
        centred = steps - np.array([s / self.count for s in self.sums])
        deviation = np.sqrt(self.variances[:most])
        return centred @ self.components[:most].T / np.where(deviation > 0, deviation, np.nan)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """The exact squared distance of each row from the mean, times ``count`` squared; None beyond 64 bits."""
        largest = max(int(np.abs(steps).max(initial=0)), -int(steps.min(initial=0))) * self.count + max(map(abs, self.sums))
        kind = "int64" if largest**2 * len(self.sums) < 2**63 else object
        squares = ((steps.astype(kind) * self.count - np.array(self.sums, kind)) ** 2).sum(axis=1)
        return [int(d) if d < 2**63 else None for d in squares]


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` with ``steps`` for every vector that can be whitened."""
    steps = rows.withColumn("steps", in_steps(F.col(vector))).where("size(steps) > 0")
    most = steps.groupBy(F.size("steps").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return steps.where(F.size("steps") == (most["n"] if most else 0))


def fit_whitening(steps: DataFrame) -> Whitening | None:
    """The whitening of distinct vectors in the column ``steps``; None if there are none."""
    known = steps.agg(
        F.count("*"), F.max(F.size("steps")), F.min(F.array_min("steps")), F.max(F.array_max("steps"))
    ).first()
    count, dimensions, least, greatest = known
    if not count:
        return None
    bits = (greatest - least).bit_length()
    base = np.uint64(least % 2**64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, sums = np.zeros((max(2 * bits - 1, 1), dimensions, dimensions), "int64"), [0] * dimensions
        for batch in batches:
            rows = _matrix(batch.column("steps"), dimensions)
            for start in range(0, len(rows), ROWS_AT_ONCE):
                piece = rows[start:start + ROWS_AT_ONCE].astype("uint64") - base
                together += plane_products(piece, bits)
                for i in range(bits):
                    ones = ((piece >> np.uint64(i)) & np.uint64(1)).sum(axis=0)
                    sums = [s + (int(n) << i) for s, n in zip(sums, ones, strict=True)]
        for weight, counts in enumerate(together):
            yield pa.RecordBatch.from_pydict({
                "weight": pa.array([weight] * dimensions, pa.int32()), "dimension": pa.array(range(dimensions), pa.int32()),
                "counts": pa.array(list(counts), pa.list_(pa.int64())),
            })
        yield pa.RecordBatch.from_pydict({
            "weight": pa.array([-1] * dimensions, pa.int32()), "dimension": pa.array(range(dimensions), pa.int32()),
            "counts": pa.array([[s & (2**32 - 1), s >> 32] for s in sums], pa.list_(pa.int64())),
        })

    parts = map_batches(steps.select("steps"), run, "weight int, dimension int, counts array<bigint>")
    totals = parts.select("weight", "dimension", F.posexplode("counts").alias("other", "n")).groupBy("weight", "dimension", "other").agg(F.sum("n").alias("n"))
    sums, products = [0] * dimensions, np.zeros((dimensions, dimensions), object)
    for weight, a, b, n in totals.where("n > 0").collect():
        if weight < 0:
            sums[a] += n << (32 * b)
        else:
            products[a, b] += n << weight
    # The covariance does not change with a shift, so the products may stay shifted while the sums are moved back.
    fitted = Whitening.of(count, sums, products)
    return Whitening(count, [s + count * least for s in sums], fitted.variances, fitted.components, fitted.total_variance)


def whiten(rows: DataFrame, model: Whitening, key: str, most: int = COMPONENTS) -> DataFrame:
    """``key``, exact ``deviation`` and the first ``most`` ``whitened`` coordinates of each row's ``steps``."""
    dimensions = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch.column("steps"), dimensions)
            yield pa.RecordBatch.from_pydict({
                key: batch.column(key), "deviation": pa.array(model.deviations(steps), pa.int64()),
                "whitened": pa.array(list(model.project(steps, most)), pa.list_(pa.float64())),
            })

    kind = rows.schema[key].dataType.simpleString()
    return map_batches(rows.select(key, "steps"), run, f"{key} {kind}, deviation bigint, whitened array<double>")


def identity_error(whitened: DataFrame, width: int) -> float | None:
    """The largest difference between the covariance of ``whitened`` and the identity; None without any variance."""
    column = [F.nanvl(F.col("whitened")[k], F.lit(None).cast("double")) for k in range(width)]
    pairs = [(a, b) for a in range(width) for b in range(a + 1)]
    found = whitened.agg(*(F.covar_pop(column[a], column[b]) for a, b in pairs)).first()
    errors = [abs(c - (a == b)) for c, (a, b) in zip(found, pairs, strict=True) if c is not None]
    return max(errors, default=None)


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """One row per vector of the ``embeddings`` table and component, up to the fourth."""
    shared_root(spark)
    rows = usable_vectors(read_corpus_table(spark, root, "embeddings"), "embedding")
    distinct = rows.select("steps").distinct().checkpoint()
    model = fit_whitening(distinct)
    if model is None:
        schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    width = min(COMPONENTS, len(model.sums))
    error = identity_error(whiten(distinct.withColumn("key", F.lit(0)), model, "key"), width)
    explained = [float(v / model.total_variance) if model.total_variance else None for v in model.variances[:width]]
    return whiten(rows, model, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("k", "w")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        F.when(~F.isnan("w"), F.col("w")).alias("whitened"),
        F.element_at(F.lit(explained).cast("array<double>"), F.col("k") + 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
