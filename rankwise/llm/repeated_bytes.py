"""Remove long byte strings that occur anywhere else in the corpus.

Passages that share an anchor are put in suffix order by deep-shallow sorting: multikey
quicksort while suffixes differ early, a blind trie for groups that still agree at the
shallow depth. Neighbours in that order give the length of every match to the right of the
anchor; the reversed text before it, ordered alike, gives the length to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import rolling
from rankwise.llm.passages import covered, repeated_windows

#: Bytes in the anchor that two passages must share before they are compared.
ANCHOR_BYTES = 32
#: Depth at which quicksort hands a group of suffixes that still agree to a blind trie.
SHALLOW = 64
#: Bytes that quicksort compares at once.
SYMBOL = 8


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def blind_trie_order(texts: list[bytes], items: list[int]) -> list[int]:
    """Sort `items` by their texts. Inner nodes hold only a depth and the byte found there.

    The walk down skips the bytes between nodes; one comparison with the leaf it ends at
    tells where the new text really leaves the trie.
    """
    def branch(text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    root: list | tuple = (items[0],)  # a leaf is a tuple of items with equal texts
    for item in items[1:]:
        text = texts[item]
        node = root
        while isinstance(node, list):
            node = node[1].get(branch(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[0]]
        shared = common_prefix(text, other)
        equal = shared == len(text) == len(other)
        above, node = None, root
        while isinstance(node, list) and node[0] < shared + equal:
            above, node = node, node[1][branch(text, node[0])]
        if isinstance(node, list) and node[0] == shared:
            node[1][branch(text, shared)] = (item,)
            continue
        new = (*node, item) if equal else [shared, {branch(other, shared): node, branch(text, shared): (item,)}]
        if above is None:
            root = new
        else:
            above[1][branch(text, above[0])] = new
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            order.extend(node)
        else:
            stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
    return order


def deep_shallow_order(texts: list[bytes]) -> list[int]:
    """Indexes of `texts` in byte order."""
    order: list[int] = []
    stack = [(list(range(len(texts))), 0)]
    while stack:
        items, depth = stack.pop()
        if len(items) < 2:
            order.extend(items)
        elif depth >= SHALLOW:
            order.extend(blind_trie_order(texts, items))
        else:
            keys = [texts[i][depth : depth + SYMBOL] for i in items]
            pivot = keys[len(keys) // 2]
            same = [i for i, key in zip(items, keys) if key == pivot]
            stack.append(([i for i, key in zip(items, keys) if key > pivot], depth))
            # a short symbol is the end of the text, so these are all equal
            stack.append((same, depth + SYMBOL if len(pivot) == SYMBOL else SHALLOW))
            stack.append(([i for i, key in zip(items, keys) if key < pivot], depth))
    return order


def match_lengths(texts: list[bytes]) -> np.ndarray:
    """Common prefix length of each pair of a few texts, from neighbours in suffix order."""
    order = deep_shallow_order(texts)
    n = len(texts)
    between = [common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:])]
    sorted_pairs = np.zeros((n, n), np.int64)
    for i in range(n - 1):
        sorted_pairs[i, i + 1 :] = np.minimum.accumulate(between[i:])
    sorted_pairs += sorted_pairs.T
    pairs = np.empty_like(sorted_pairs)
    pairs[np.ix_(order, order)] = sorted_pairs
    return pairs


def match_anywhere(window: int):
    """Compare the passages of each anchor with one another."""
    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, group in shard.groupby("anchor", sort=False):
            lead, passages = group["lead"].to_numpy().astype(np.int64), group["passage"].tolist()
            contents = group["content"].tolist()
            size = np.array([len(c) for c in contents])
            right = match_lengths([c[a:] for c, a in zip(contents, lead)])
            left = match_lengths([c[:a][::-1] for c, a in zip(contents, lead)])
            low = np.maximum(lead[:, None] - left, 0)
            high = np.minimum(lead[:, None] + right, size[:, None]) - window
            hit = high >= low
            np.fill_diagonal(hit, False)
            for i in np.flatnonzero(hit.any(axis=1)):
                ranges = sorted(set(zip(low[i][hit[i]].tolist(), high[i][hit[i]].tolist())))
                begin, end = ranges[0]
                for a, b in ranges[1:]:
                    if a > end + 1:
                        found.append((anchor, passages[i], begin, end))
                        begin = a
                    end = max(end, b)
                found.append((anchor, passages[i], begin, end))
        return pd.DataFrame(found, columns=["anchor", "passage", "low", "high"])
    return compare


def drop_bytes(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in rolling.text_pieces(batch.column("text")):
                gone = covered(batch.column("spans").slice(first, after - first), bounds, window)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = bounds[:-1][bounds[:-1] < len(gone)]
                begins[edges] = gone[edges]
                sums, runs = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(begins)]
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, after - first), pa.array(np.diff(bounds)),
                     pa.array(np.diff(sums[bounds])), pa.array(np.diff(runs[bounds])), pa.array(kept, pa.binary())],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])
    return run


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 400) -> DataFrame:
    """Drop each byte covered by a `window`-byte string that starts anywhere else too.

    Texts are UTF-8 bytes and matches never cross rows. Returns a row for each row of `docs`:
    the id column, n_bytes, n_removed, n_spans (maximal removed runs) and kept_bytes, which may
    hold cut characters. Other columns are left out. A null text counts as empty; null and
    repeated ids are allowed, and a repeated row makes its text repeated. An empty table gives
    an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(text_col)).alias("digest"))
    spans = repeated_windows(rows, window, min(ANCHOR_BYTES, window), False, False, match_anywhere(window))
    same_row = rows["id"].eqNullSafe(spans["id"]) & (rows["digest"] == spans["digest"])
    joined = (rows.join(spans, same_row, "left")
              .select(rows["id"], rows["text"],
                      F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))
    kind = docs.schema[id_col].dataType.simpleString()
    return (joined.mapInArrow(drop_bytes(window),
                              f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
            .withColumnRenamed("id", id_col))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and a digest of what each document keeps, strings of 400 bytes."""
    done = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
