"""Compress vectors to one byte for each of their parts.

Vectors are rounded to whole numbers and cut into equal parts. Each part has a codebook of up to
256 entries, refined by a few rounds of nearest assignment and averaging. For a block of vectors,
each dimension has a dictionary of its distinct numbers. The squared differences between these and
all entries are tabulated once, so the distance of a part is a sum of table rows, looked up by the
vectors' codes in the dictionaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.numbers import common_length, unpacked, whole_vectors
from rankwise.llm.storage import settled, stored
from rankwise.operators.groups import attach_group_stats

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024


def cut(length: int, parts: int) -> list[slice]:
    """Dimensions of each part; sizes differ by one at most if the length can't be divided."""
    return [slice(length * i // parts, length * (i + 1) // parts) for i in range(parts)]


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each row of `part` (the first of equals) and its squared distance."""
    distances = np.zeros((len(part), len(entries)), np.int64)
    for column, of_entries in zip(part.T, entries.T):
        numbers, codes = np.unique(column, return_inverse=True)
        distances += ((numbers[:, None] - of_entries) ** 2)[codes]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def sum_parts(codebooks: list[np.ndarray], length: int):
    """For each part and entry: at place 0 how many vectors are assigned to it, then their sum in each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(entries), entries.shape[1] + 1), np.int64) for entries in codebooks]
        for _, vectors in unpacked(batches, length):
            for dimensions, entries, total in zip(cut(length, len(codebooks)), codebooks, sums):
                part = vectors[:, dimensions]
                best, _ = nearest(part, entries)
                np.add.at(total, best, np.hstack([np.ones((len(part), 1), np.int64), part]))
        for i, total in enumerate(sums):
            entry, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(entry), i)), pa.array(entry), pa.array(place), pa.array(total[entry, place])],
                                             ["part", "entry", "place", "total"])
    return run


def refined(vectors: DataFrame, codebooks: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Replace each entry by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    sums = vectors.mapInArrow(sum_parts(codebooks, length), "part long, entry long, place long, total long")
    total = [np.zeros((len(entries), entries.shape[1] + 1), np.int64) for entries in codebooks]
    for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
        total[r.part][r.entry, r.place] = r.total
    return [np.where(t[:, :1] > 0, t[:, 1:] // np.maximum(t[:, :1], 1), entries) for t, entries in zip(total, codebooks)]


def encode(codebooks: list[np.ndarray], length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in unpacked(batches, length):
            found = [nearest(vectors[:, dimensions], entries) for dimensions, entries in zip(cut(length, len(codebooks)), codebooks)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.array(sum(error for _, error in found))], ["row", "code", "error"])
    return run


def compressed(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: list[str] = (), parts: int = PARTS,
               entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for `vectors`, and the codebook of each part (entry, dimension), in steps of 1 / `scale`.

    The codes are a table of row (a struct of the id and the columns in `keep`), code (a byte for
    each part) and error (squared distance to the coded vector, in steps). A codebook starts from
    the vectors of the `entries` (at most 256) smallest ids; of rows that share an id one
    vector counts, always the same, and a null id comes last. Vectors that are null or empty, hold null or
    non-finite numbers, or have another length than most are left out. Repeated rows are coded
    each; numbers beyond `numbers.BOUND` steps count as that bound. An empty table has no codes.
    """
    length = common_length(vectors, vector_col)
    rows = vectors.select(F.struct(id_col, *[c for c in keep if c != id_col]).alias("row"), F.col(vector_col).alias("vector"))
    packed = stored(whole_vectors(rows, length, scale), "vectors")
    key = F.col("row")[id_col]
    smallest = packed.select(key.alias("id")).distinct().orderBy(F.asc_nulls_last("id")).limit(entries)
    seeds = (packed.join(F.broadcast(smallest), key.eqNullSafe(F.col("id"))).groupBy("id").agg(F.min("vector").alias("vector"))
             .orderBy(F.asc_nulls_last("id")).collect())
    start = np.frombuffer(b"".join(r.vector for r in seeds), np.int32).astype(np.int64).reshape(len(seeds), length)
    codebooks = [start[:, dimensions] for dimensions in cut(length, parts)]
    for _ in range(rounds if seeds else 0):
        codebooks = refined(packed, codebooks, length)
    kind = rows.schema["row"].dataType.simpleString()
    return packed.mapInArrow(encode(codebooks, length), f"row {kind}, code binary, error long"), codebooks


def restored(codes: DataFrame, codebooks: list[np.ndarray], scale: int = SCALE) -> DataFrame:
    """(row, vector) with the vector that each code stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1)
            vectors = np.hstack([entries[c] for entries, c in zip(codebooks, code.T)]) / scale
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(list(vectors), pa.list_(pa.float64()))], ["row", "vector"])
    return codes.select("row", "code").mapInArrow(run, f"row {codes.schema['row'].dataType.simpleString()}, vector array<double>")


@settled
def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the embeddings, their errors alone and summed for each label, and a digest of the codebooks."""
    codes, codebooks = compressed(spark.read.parquet(f"{data_dir}/embeddings.parquet"), keep=["label"])
    digest = hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()
    found = stored(codes.select("row.vec_id", F.lower(F.hex("code")).alias("code"), "error", "row.label"), "codes")
    return (attach_group_stats(found, ["label"], {"label_error": F.sum("error")})
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
