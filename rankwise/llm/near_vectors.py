"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the reference points nearest to it, in order. Near-duplicates have
some of these in common, so each inverted list is keyed by SHARED reference points at once:
two vectors meet in a list only if they share that many. What a list brings together is
verified by cosine in double precision.

In a crowd of vectors that all point in much the same direction, the nearest reference points depend on small
differences. So there are several independent sets of them, and two vectors need to meet in one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.blocks import in_blocks, spanning_links
from rankwise.llm.components import components
from rankwise.llm.storage import groups_for, settled, stored

#: Sets of reference points, drawn by a hash of the id; nearest ones kept of each vector and set; how
#: many of these two vectors must share.
SETS, NEAREST, SHARED = 4, 5, 2
#: Reference points of a set for a table of up to LIST_FROM vectors. Their number grows with the root of
#: the table, and the number of lists with the table, so that lists keep their length.
PIVOTS, LIST_FROM = 256, 50_000
#: Vectors compared with as many others at once. A larger group is compared block by block.
BLOCK = 1024


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no overflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def list_keys(sets: list[list[list[float]]]):
    """Keys of the inverted lists that each vector belongs to."""
    sizes = {len(p) for pivots in sets for p in pivots}
    by_size = [{n: unit(pd.Series([p for p in pivots if len(p) == n])) for n in sizes & {len(p) for p in pivots}} for pivots in sets]
    base = max(map(len, sets), default=0) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["vector"].map(len)):
                vectors = unit(group["vector"])
                for number, pivots in enumerate(by_size):
                    near = np.zeros((len(group), 0), np.int64)
                    if size in pivots:
                        near = np.argsort(-(vectors @ pivots[size].T), axis=1, kind="stable")[:, :NEAREST]
                    near = np.sort(near, axis=1)
                    for columns in combinations(range(near.shape[1]), min(SHARED, near.shape[1])):
                        key = np.full(len(group), size * len(sets) + number, np.int64)
                        for column in columns:
                            key = key * base + near[:, column] + 1
                        yield pd.DataFrame({"key": key, "id": group["id"]})
    return run


def compare(least: float, count: bool):
    """Links of each group and pair of blocks in a shard: a spanning forest, or how many each vector has."""
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), group in shard.groupby(["key", "low", "high"], sort=False):
            ids, copies, block = group["id"].to_numpy(), group["copies"].to_numpy(), group["block"].to_numpy()
            vectors = unit(group["vector"])
            linked = vectors @ vectors.T >= least
            np.fill_diagonal(linked, False)
            if low != high:  # pairs inside a block are met where that block is paired with itself
                linked &= block[:, None] != block
            if count:
                found.append(pd.DataFrame({"a": ids, "b": linked @ copies}))
                continue
            one, other = spanning_links(linked)
            found.append(pd.DataFrame({"a": ids[one], "b": ids[other]}))
        return pd.concat(found)[["a", "b"]]
    return run


def compared(members: DataFrame, least: float, count: bool, kind: str) -> DataFrame:
    members = stored(in_blocks(members, BLOCK).select("key", "id", "copies", "vector", "block", "pair.low", "pair.high"), "members")
    shards = groups_for(members.sparkSession, members.count(), BLOCK)
    shard = F.pmod(F.xxhash64("key", "low", "high"), F.lit(shards))
    return members.groupBy(shard.alias("shard")).applyInPandas(compare(least, count), f"a {kind}, b {'long' if count else kind}")


@settled
def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least `least`.

    Returns a row for each row of `vectors`: the id column, n_links (other vectors linked
    directly), component_id (least id reachable by links, its own included) and kept (it is that
    least one). Null and zero vectors, those with null or non-finite components, and rows
    without an id link with nothing and are kept. Vectors of different length never link.
    Equal vectors are compared once and counted each. Other columns are left out, and an empty
    table gives an empty result. The index finds nearly all links, at least 9 of 10 where a third of all
    vectors have a cosine of 0.8 with one another; none below `least` is made.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    numbers = F.col(vector_col).cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(F.col(id_col).isNotNull() & sound, numbers).alias("vector"))
    classes = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    count = math.ceil(PIVOTS * max(1.0, classes.count() / LIST_FROM)**0.5)
    pivots = [r[0] for r in classes.orderBy(F.xxhash64("id"), "id").limit(SETS * count).select("vector").collect()]
    sets = [pivots[i::SETS] for i in range(SETS)]
    entries = stored(classes.select("id", "vector").mapInPandas(list_keys(sets), f"key long, id {kind}"), "lists")
    full = stored(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "full")
    members = entries.join(full, "key").join(classes, "id")
    groups = stored(components(stored(compared(members, least, False, kind), "links")), "groups")
    # links stay inside a component, so comparing its members finds the links that no list held
    inside = classes.join(groups, F.col("id") == F.col("node")).select(F.col("component").alias("key"), "id", "copies", "vector")
    links = compared(inside, least, True, kind).groupBy("a").agg(F.sum("b").alias("others"))
    known = (classes.join(groups, F.col("id") == F.col("node"), "left").join(links, F.col("id") == F.col("a"), "left")
             .select("vector", F.coalesce("component", "id").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("component", "id")
    return (rows.join(stored(known, "known"), "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings, cosine 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
