"""Whitening of vectors: uncorrelated coordinates of variance one along the main components.

Vectors are rounded to whole numbers, and the scatter of all distinct ones is summed without a
rounding error. Eigenvalues come from the exact characteristic polynomial of that matrix,
eigenvectors from inverse iteration at high precision (see `spectrum`). Only matrices of the size
of one vector squared leave the tasks; the work on them grows with the cube of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.numbers import common_length, unpacked, whole_vectors
from rankwise.llm.spectrum import ROOT_BITS, characteristic_polynomial, eigenvectors, largest_roots
from rankwise.llm.storage import settled, stored

COMPONENTS, SCALE, OFFSET = 16, 64, 1_000_000
EXACT = "decimal(38,0)"


def summed(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what `measure` gives for a block of them, as a flat array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(block).ravel() for _, block in unpacked(batches, length)), np.zeros(1, object if kind == EXACT else float))
        values = pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0)) if kind == EXACT else pa.array(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["place", "total"])
    totals = vectors.mapInArrow(run, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([int(r.total) if kind == EXACT else r.total for r in totals.orderBy("place").collect()], object if kind == EXACT else float)


def products(vectors: np.ndarray) -> np.ndarray:
    """vectors.T @ vectors without a rounding error, in steps whose sums a double holds exactly."""
    step = max(1, 2**53 // max(1, int(np.abs(vectors).max(initial=0)))**2)
    parts = (vectors[i:i + step].astype(np.float64) for i in range(0, len(vectors), step))
    return sum((p.T @ p).astype(np.int64).astype(object) for p in parts)


@settled
def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
             scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Coordinates of each vector along the main components of all distinct ones, with variance one.

    A number c counts as floor(`scale` * c) + `offset`. Returns a row for each vector: the id column, n
    (distinct vectors), deviation (squared distance to the mean, times n squared, exact; null
    beyond 64 bits), whitened (a coordinate for each component, largest variance first), explained
    (each component's share of the variance) and identity_error (how far the covariance of the
    coordinates, measured over the distinct vectors, is from the identity at most).

    Vectors that are null or empty, hold null or non-finite numbers, or have another length than
    most are left out. Repeated rows are returned each but fitted once; ids may be null or repeated.
    Components without variance can't be scaled and are left out, so that equal vectors have no
    coordinates. An empty table gives an empty result.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    length = common_length(vectors, vector_col)
    rows = whole_vectors(vectors.select(F.col(id_col).alias("row"), F.col(vector_col).alias("vector")), length, scale, offset)
    fit = stored(rows.select("vector").distinct(), "distinct")
    n = fit.count()
    sums = summed(fit, length, lambda x: x.sum(axis=0), EXACT) if n else np.zeros(length, object)
    # each vector is taken from the mean rounded down; `rest` / n is what the rounding leaves
    mean, rest = (sums // max(n, 1)).astype(np.int64), (sums % max(n, 1)).astype(np.int64)
    roots, axes = [], np.zeros((0, length))
    trace = 1
    if n > 1:
        scatter = n * summed(fit, length, lambda x: products(x - mean), EXACT).reshape(length, length) - np.outer(rest.astype(object), rest.astype(object))
        trace = max(1, int(np.trace(scatter)))
        roots = largest_roots(characteristic_polynomial(spark, scatter), components)
        axes = eigenvectors(scatter, roots)
    spread = np.array([root / 2**ROOT_BITS for root in roots])  # eigenvalues times n squared
    to_unit = (axes * (n / np.sqrt(spread))[:, None]).T
    coordinates = lambda x: ((x - mean) - rest / n) @ to_unit

    def covariance(x: np.ndarray) -> np.ndarray:
        w = coordinates(x)
        return w.T @ w / n
    error = np.abs(summed(fit, length, covariance, "double").reshape(len(roots), -1) - np.eye(len(roots))).max() if roots else 0.0
    square = int((rest.astype(object)**2).sum())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in unpacked(batches, length):
            own = ((x - mean)**2).sum(axis=1).tolist(), ((x - mean) @ rest).tolist()
            deviation = [n * n * a - 2 * n * b + square for a, b in zip(*own)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([d if d < 2**63 else None for d in deviation], pa.int64()),
                 pa.array(list(coordinates(x)), pa.list_(pa.float64()))], ["row", "deviation", "whitened"])
    found = rows.mapInArrow(project, f"row {kind}, deviation long, whitened array<double>")
    explained = F.array(*[F.lit(float(root / 2**ROOT_BITS / trace)) for root in roots]).cast("array<double>")
    return found.select(F.col("row").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        explained.alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their main components, a row for each vector and component."""
    found = whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    each = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")
