"""Token sequences in training order, in binary shards of fixed stride.

Documents are tokenised and packed into sequences of equal length. A keyed Feistel network
permutes the sequence numbers; where its power-of-two domain is larger than their count, the
network is applied again until the result is in range (cycle-walking). That gives each
sequence its place in the training order without a sort. Each shard holds a range of
places, so a reader finds any place by arithmetic and resumes from it.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm import rolling
from rankwise.llm.storage import scratch_folder, settled, stored

#: How the rank files of byte-level BPE split a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS, SHARD_SEQUENCES, ROUNDS = 2048, 1024, 6


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=1)
def encoding(shared):
    import tiktoken
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=shared.value, special_tokens={})


def pack(shared, end: int, kind: np.dtype, length: int, id_type: pa.DataType):
    """Cut the token stream of each partition into sequences; `end` closes each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = encoding(shared).encode_ordinary, TaskContext.get().partitionId(), 0
        waiting, ids, sizes, total = [], [], [], 0

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal waiting, ids, sizes, total, place
            stream, ends = np.concatenate(waiting), np.cumsum(sizes)
            n = -(-total // length) if last else total // length
            used = min(n * length, total)
            full = np.full(n * length, end, kind)
            full[:used] = stream[:used]
            begins = np.arange(n) * length
            first = np.searchsorted(ends, begins, "right")
            after = np.searchsorted(ends, np.minimum(begins + length, total), "left") + 1
            lists = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(after - first)].astype(np.int32)),
                pa.array([ids[i] for a, b in zip(first, after) for i in range(a, b)], id_type))
            batch = pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(place, place + n)),
                 pa.array(np.minimum(length, total - begins).astype(np.int32)), lists,
                 pa.array([row.tobytes() for row in full.reshape(n, length)], pa.binary())],
                ["part", "place", "n_tokens", "docs", "tokens"])
            place += n
            keep = int(np.searchsorted(ends, used, "right"))
            waiting, ids = [stream[used:]], ids[keep:]
            sizes, total = np.diff(np.r_[used, ends[keep:]]).tolist(), total - used
            return batch

        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                tokens = encode(text.as_py() or "")
                if tokens:
                    tokens.append(end)
                    waiting.append(np.array(tokens, kind))
                    ids.append(doc)
                    sizes.append(len(tokens))
                    total += len(tokens)
                    if total >= 256 * length:
                        yield cut(False)
        if total:
            yield cut(True)
    return run


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The place of each number below `count` in a keyed permutation of all of them."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = rolling.scramble(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key * rolling.BASE % 2**64))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (rolling.scramble(right + k) & mask)
        return (left << half) | right

    places = network(numbers.astype(np.uint64))
    while (outside := places >= count).any():
        places[outside] = network(places[outside])
    return places.astype(np.int64)


def place_all(count: int, key: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permuted(batch.column("number").to_numpy(), count, key)
            small = [pa.compress(t, "zstd", asbytes=True) for t in batch.column("tokens").to_pylist()]  # for the shuffle
            batch = batch.set_column(batch.schema.get_field_index("tokens"), "tokens", pa.array(small, pa.binary()))
            yield batch.append_column("slot", pa.array(slots))
    return run


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def write_shard(folder: str, per_shard: int, stride: int):
    """Write one shard under a name of its own, then give it the final one: a task that runs
    twice leaves the same whole file."""
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("slot")
        store, path = open_folder(folder)
        number = int(shard["slot"].iloc[0]) // per_shard
        name, own = f"{path}/shard-{number:06d}.bin", f"{path}/.{uuid.uuid4().hex}"
        with store.open_output_stream(own) as file:
            for tokens in shard["tokens"]:
                file.write(pa.decompress(tokens, stride, "zstd"))
        store.move(own, name)
        return pd.DataFrame({
            "slot": shard["slot"], "shard": f"shard-{number:06d}.bin", "byte_offset": (shard["slot"] % per_shard) * stride,
            "number": shard["number"], "n_tokens": shard["n_tokens"], "docs": shard["docs"]})
    return run


@settled
def write_sequences(docs: DataFrame, vocabulary: str, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                    length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES, key: int = 1) -> DataFrame:
    """Write the token sequences of `docs` to `folder` and list them.

    `vocabulary` is a rank file; the id after its last one ends each text and fills the last
    sequence of a partition. Without `folder`, a fresh one below the session's checkpoint folder
    is used. Ids are stored as little-endian uint16, or uint32 for large vocabularies.

    Returns a row for each sequence: slot (place in the training order), shard, byte_offset,
    number (place in packing order), n_tokens (without filling), docs (ids of the texts in it, in order) and folder. Null
    and empty texts have no tokens. Ids may be null, and repeated rows are written as often as
    they occur. Other columns are left out. An empty table gives no shards and an empty result.
    """
    spark, ranks = docs.sparkSession, read_ranks(vocabulary)
    end = max(ranks.values()) + 1
    kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
    shared = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary file
    folder = folder or scratch_folder(spark, "sequences")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.select("id").limit(0).toArrow().schema.field("id").type
    name = docs.schema[id_col].dataType.simpleString()
    packed = stored(rows.mapInArrow(pack(shared, end, kind, length, id_type),
                                    f"part int, place long, n_tokens int, docs array<{name}>, tokens binary"), "packed")
    parts = stored(packed.groupBy("part").agg(F.count("*").alias("n")), "parts")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row for each task
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    count = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    numbered = packed.join(starts, "part").select((F.col("start") + F.col("place")).alias("number"), "n_tokens", "docs", "tokens")
    placed = numbered.mapInArrow(place_all(count, key), f"number long, n_tokens int, docs array<{name}>, tokens binary, slot long")
    written = placed.groupBy(F.floor(F.col("slot") / per_shard).alias("range")).applyInPandas(
        write_shard(folder, per_shard, length * kind.itemsize), f"slot long, shard string, byte_offset long, number long, n_tokens int, docs array<{name}>")
    return written.withColumn("folder", F.lit(folder))


def read_sequences(folder: str, slot: int, n: int, length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES,
                   kind: str = "<u2") -> Iterator[np.ndarray]:
    """Up to `n` sequences in training order from `slot` on."""
    store, path = open_folder(folder)
    stride = length * np.dtype(kind).itemsize
    while n > 0:
        name = f"{path}/shard-{slot // per_shard:06d}.bin"
        if store.get_file_info(name).type != fs.FileType.File:
            return
        with store.open_input_file(name) as file:
            file.seek(slot % per_shard * stride)
            while n > 0 and (data := file.read(stride)):
                yield np.frombuffer(data, kind)
                slot, n = slot + 1, n - 1
                if slot % per_shard == 0:
                    break
            else:
                return


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of 2,048 tokens in training order."""
    return write_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
