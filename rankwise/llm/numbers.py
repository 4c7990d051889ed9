"""Vectors as rows of whole numbers, for arithmetic without rounding errors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers stay within this bound on either side, so that sums of their squares fit 64 bits.
BOUND = 2**24
#: Vectors handled at once.
BLOCK = 4096


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors have (the shorter one of a tie), 0 if there is none."""
    sizes = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("length")).count()
    most = sizes.orderBy(F.desc("count"), "length").first()
    return most.length if most else 0


def whole(values: np.ndarray, scale: int, offset: int = 0) -> np.ndarray:
    """Each value times `scale`, held within `BOUND` and rounded down, plus `offset`."""
    return np.floor(np.clip(values * scale, -BOUND, BOUND)).astype(np.int32) + np.int32(offset)


def whole_vectors(rows: DataFrame, length: int, scale: int, offset: int = 0) -> DataFrame:
    """(row, vector) with the vectors as whole numbers of 32 bits, packed.

    Left out are vectors of another length and those that are null or hold null or non-finite numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            fit = np.flatnonzero(pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False) == length)
            values = column.take(pa.array(fit)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            sound = np.isfinite(values).all(axis=1)
            packed = [x.tobytes() for x in whole(values[sound], scale, offset)]
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(fit[sound])), pa.array(packed, pa.binary())], ["row", "vector"])
    numbers = rows.select("row", F.col("vector").cast("array<double>").alias("vector"))
    return numbers.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, vector binary")


def unpacked(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of packed vectors, with the vectors as rows of a matrix."""
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            part = batch.slice(first, BLOCK)
            yield part, np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int32).reshape(-1, length).astype(np.int64)
