"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature is split into chunks. By the pigeonhole principle two signatures that differ in
few places have a chunk with at most one difference, so an index of all chunks with each one
place left out finds every such pair. Candidates are confirmed on the full shingle sets.

Groups of near copies can be large, so their pairs are never listed. Documents with equal
sets are one node; each index entry first links its documents to one of them. Only entries
that still join separate groups are looked at again, and there only documents whose shared
shingles could reach the threshold at all. Entries with many of these are put together to
families, which are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import rolling
from rankwise.llm.blocks import in_blocks, spanning_links
from rankwise.llm.components import components
from rankwise.llm.storage import settled, stored

#: A signature has CHUNKS chunks of CHUNK_SYMBOLS minima; one minimum of a chunk may differ.
CHUNKS, CHUNK_SYMBOLS = 8, 5
FACTORS = rolling.scramble(np.arange(1, 1 + CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64) * np.uint64(rolling.BASE))
#: Unlinked documents of one index entry whose pairs are joined; more are compared in blocks.
FEW, BLOCK = 32, 512
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the `size`-word shingles of each row of a piece, repeats included, and their bounds.

    A row with fewer words has its whole sequence as one shingle; one without words has none.
    """
    data = LOWER[data]
    starts, ends, words = rolling.word_spans(data, bounds)
    prefix = rolling.Prefix(rolling.word_units(data, starts, ends))
    length = np.diff(words)
    count = np.where(length == 0, 0, np.maximum(length - size + 1, 1))
    shingles = np.r_[0, np.cumsum(count)]
    row = np.repeat(np.arange(len(length)), count)
    begin = words[row] + np.arange(shingles[-1]) - shingles[row]
    return prefix.spans(begin, np.minimum(begin + size, words[row + 1])), shingles


def chunk_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Keys of each row's signature: every chunk with each one of its minima left out.

    Rows need at least one hash. Two signatures that differ in fewer than 2 * CHUNKS minima
    have a chunk with at most one difference, and so share the key that leaves it out.
    """
    narrow = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((len(bounds) - 1, CHUNKS, CHUNK_SYMBOLS), np.uint64)
    for i, factor in enumerate(FACTORS):
        mixed = (narrow ^ np.uint32(factor >> np.uint64(32))) * np.uint32(factor & np.uint64(0xFFFFFFFF) | np.uint64(1))
        minima[:, i // CHUNK_SYMBOLS, i % CHUNK_SYMBOLS] = np.minimum.reduceat(mixed, bounds[:-1])
    places = np.arange(CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64).reshape(CHUNKS, CHUNK_SYMBOLS)
    marked = rolling.scramble(minima + (places << np.uint64(32)))
    return rolling.scramble(marked.sum(axis=2, keepdims=True) - marked + places).reshape(len(bounds) - 1, -1)


def sign(shingle: int):
    """Size and hash of each document's shingle set, and the index keys of its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in rolling.text_pieces(batch.column("text")):
                hashes, bounds = shingle_hashes(data, bounds, shingle)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
                full = np.diff(bounds) > 0
                keys = chunk_keys(hashes, np.r_[bounds[:-1][full], bounds[-1]]) if full.any() else np.zeros(0, np.uint64)
                ends = np.r_[0, np.cumsum(full)] * CHUNKS * CHUNK_SYMBOLS
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, after - first), pa.array([len(s) for s in sets], pa.int32()),
                     pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.ravel().view(np.int64)))],
                    ["id", "size", "set", "keys"])
    return run


def shingle_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in rolling.text_pieces(batch.column("text")):
                hashes, bounds = shingle_hashes(data, bounds, shingle)
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, after - first), pa.array(sets, pa.list_(pa.int64()))],
                    ["id", "shingles"])
    return run


def can_reach(shared: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether `shared` common shingles make two sets of these sizes similar enough."""
    return (100 + percent) * shared.cast("long") >= percent * (size.cast("long") + other)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(two, "b").join(one, "a")
            .where(can_reach(shared, F.size("of_a"), F.size("of_b"), percent)).select("a", "b"))


def compare_sets(percent: int):
    """Links between separate groups of a family, as a spanning forest, for one pair of blocks."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        ids, side, group = (block[c].to_numpy() for c in ("id", "block", "component"))
        size = block["shingles"].map(len).to_numpy()
        _, column, times = np.unique(np.concatenate(block["shingles"].tolist()), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(ids)), size), times[column] > 1
        row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for first in range(0, int((times > 1).sum()), 8192):  # bounds the memory
            a, b = np.searchsorted(column, [first, first + 8192])
            held = np.zeros((len(ids), 8192), np.float32)
            held[row[a:b], column[a:b] - first] = 1
            common += held @ held.T
        linked = (100 + percent) * common.astype(np.int64) >= percent * (size[:, None] + size)
        linked &= group[:, None] != group
        if block["low"].iloc[0] != block["high"].iloc[0]:
            linked &= side[:, None] != side
        one, other = spanning_links(linked)
        return pd.DataFrame({"a": ids[one], "b": ids[other]})
    return run


def family_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the documents of crowded index entries (key, id, component)."""
    least = stored(entries.groupBy("key").agg(F.min("id").alias("b")), "least")
    families = components(entries.join(least, "key").select(F.col("id").alias("a"), "b").distinct())
    groups = entries.select("id", "component").distinct()
    members = (families.select(F.col("component").alias("key"), F.col("node").alias("id")).join(groups, "id"))
    kind = entries.schema["id"].dataType.simpleString()
    return (in_blocks(members, BLOCK).select("key", "id", "component", "block", "pair.low", "pair.high").join(sets, "id")
            .groupBy("key", "low", "high").applyInPandas(compare_sets(percent), f"a {kind}, b {kind}"))


@settled
def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                percent: int = 80) -> DataFrame:
    """Group documents whose word shingles are alike by at least `percent` of their union.

    Returns a row for each row of `docs`: the id column, n_shingles, component_id (the least id
    reachable over links, its own included) and kept (the document is that least one). Other
    columns are left out. Upper-case A-Z counts as lower case. Texts without words, null texts and rows
    without an id are linked with nothing and kept. Rows with one id are one document, and
    stay or go together. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    signed = stored(rows.mapInArrow(sign(shingle), f"id {kind}, size int, set long, keys array<long>"), "signatures")
    nodes = stored(signed.where("size > 0 and id is not null").groupBy("set", "size")
                   .agg(F.min(F.struct("id", "keys")).alias("one"))
                   .select("set", "size", "one.id", "one.keys"), "nodes")
    entries = nodes.select(F.explode("keys").alias("key"), "id", "size")
    pivots = (entries.groupBy("key").agg(F.min(F.struct("id", "size")).alias("pivot"), F.count("*").alias("n"))
              .where("n > 1").select("key", "pivot"))
    shared = stored(entries.join(stored(pivots, "pivots"), "key"), "entries")
    reach = can_reach(F.least("size", "pivot.size"), F.col("size"), F.col("pivot.size"), percent)
    pairs = shared.where(F.col("id") != F.col("pivot.id")).where(reach).select(F.col("pivot.id").alias("a"), F.col("id").alias("b"))
    wanted = shared.select("id").distinct()
    sets = stored(rows.join(wanted, "id").mapInArrow(shingle_sets(shingle), f"id {kind}, shingles array<long>"), "sets")
    links = stored(confirmed(pairs.distinct(), sets, percent), "links")
    groups = stored(components(links), "groups")

    grouped = (shared.join(groups, F.col("id") == F.col("node"), "left")
               .select("key", "id", "size", F.coalesce("component", "id").alias("component")))
    grouped = stored(grouped, "grouped")
    apart = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stored(grouped.join(stored(apart.select("key"), "apart"), "key"), "apart")
    open_sets = sets.join(apart.select("id").distinct(), "id").select("id", F.explode("shingles").alias("shingle"))
    common = (open_sets.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high"))
    common = open_sets.join(stored(common.select("shingle"), "common"), "shingle").groupBy("id").agg(F.count("*").alias("common"))
    # no partner can share more than the shingles that other open documents have as well
    left = stored(apart.join(common, "id").where(F.col("common") * 100 >= F.col("size") * percent), "left")
    sizes = stored(left.groupBy("key").agg((F.count("*") > FEW).alias("crowded"), F.min("component").alias("low"),
                                           F.max("component").alias("high")).where("low < high").select("key", "crowded"), "sizes")
    left = stored(left.join(sizes, "key"), "left")
    crowded = left.where("crowded")
    x, y = left.where("not crowded").alias("x"), left.where("not crowded").alias("y")
    pairs = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id"))
                    & (F.col("x.component") != F.col("y.component"))
                    & can_reach(F.least("x.common", "y.common"), F.col("x.size"), F.col("y.size"), percent))
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    more = stored(confirmed(pairs, sets, percent).union(family_links(crowded, sets, percent)), "links")
    if not more.isEmpty():
        groups = stored(components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)), "groups")

    found = stored(nodes.join(groups, F.col("id") == F.col("node"), "left")
                   .select("set", "size", F.coalesce("component", "id").alias("component")), "found")
    result = signed.drop("keys").join(found, ["set", "size"], "left")
    component = F.when(F.col("id").isNull() | (F.col("size") == 0), F.col("id")).otherwise(F.col("component"))
    return result.select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies by two-word shingles, alike by 80 percent."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=2)
