"""Remove long word sequences that an earlier document already has.

Reference passages are held in suffix automata. Documents stream through an automaton for
their matching statistics, the length of the longest match that ends at each word; wherever
it reaches the threshold, the words of that match are a repeat.

One automaton for a whole corpus would not fit a task, and sending every automaton to every
task would compare all documents with all others. So the reference is sharded by content
anchor (see ``passages``): a shard's automaton meets exactly the passages that can match it.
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

#: Words in the anchor that two passages must share before they are compared.
ANCHOR_WORDS = 8


class SuffixAutomaton:
    """All factors of the passages added so far, in states linked by suffix."""

    def __init__(self):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state reached from `state` by `symbol`, cut off at just that length."""
        step, link, length = self.step, self.link, self.length
        target = step[state][symbol]
        if length[target] == length[state] + 1:
            return target
        twin = self._state(length[state] + 1, step[target].copy(), link[target])
        link[target] = twin
        while state >= 0 and step[state].get(symbol) == target:
            step[state][symbol] = twin
            state = link[state]
        return twin

    def add(self, passage: list[int]) -> None:
        step, link = self.step, self.link
        last = 0
        for symbol in passage:
            if symbol in step[last]:
                last = self._split(last, symbol)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            state = last
            while state >= 0 and symbol not in step[state]:
                step[state][symbol] = new
                state = link[state]
            if state >= 0:
                link[new] = self._split(state, symbol)
            last = new

    def matches(self, passage: list[int]) -> Iterator[int]:
        """Length of the longest known factor that ends at each symbol."""
        step, link, length = self.step, self.link, self.length
        state = matched = 0
        for symbol in passage:
            while state and symbol not in step[state]:
                state = link[state]
                matched = length[state]
            if symbol in step[state]:
                state = step[state][symbol]
                matched += 1
            yield matched


def match_earlier(window: int):
    """Compare the passages of each anchor with those of smaller ids."""
    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, group in shard.sort_values(["anchor", "id"]).groupby("anchor", sort=False):
            automaton, waiting, current = SuffixAutomaton(), [], None
            for doc, passage, content in zip(group["id"], group["passage"], group["content"]):
                words = np.frombuffer(content, np.uint64).tolist()
                if doc != current:  # a document is no reference for itself
                    for earlier in waiting:
                        automaton.add(earlier)
                    waiting, current = [], doc
                if len(automaton.link) > 1:
                    start = None
                    for at, length in enumerate(automaton.matches(words)):
                        if length >= window:
                            start = at if start is None else start
                        elif start is not None:
                            found.append((anchor, passage, start - window + 1, at - window))
                            start = None
                    if start is not None:
                        found.append((anchor, passage, start - window + 1, len(words) - window))
                waiting.append(words)
        return pd.DataFrame(found, columns=["anchor", "passage", "low", "high"])
    return compare


def drop_words(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in rolling.text_pieces(batch.column("text")):
                starts, ends, words = rolling.word_spans(data, bounds)
                gone = covered(batch.column("spans").slice(first, after - first), words, window)
                sums = np.r_[0, np.cumsum(gone)]
                raw = data.tobytes()
                kept = []
                for row in range(after - first):
                    a, b = words[row], words[row + 1]
                    if sums[b] == sums[a]:
                        kept.append(b" ".join(raw[bounds[row] : bounds[row + 1]].split()))
                    else:
                        stay = np.flatnonzero(~gone[a:b]) + a
                        kept.append(b" ".join([raw[s:e] for s, e in zip(starts[stay].tolist(), ends[stay].tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, after - first), pa.array(np.diff(words)),
                     pa.array(np.diff(sums[words])), pa.array([k.decode() for k in kept], pa.string())],
                    ["id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 50) -> DataFrame:
    """Drop each word covered by `window` consecutive words that also start in a smaller id.

    Returns a row for each row of `docs`: the id column, n_words, n_removed and kept_text (the
    words left, joined by one space). Other columns are left out. A null or empty text has no
    words. Rows with equal ids never remove each other's words, and rows without an id are
    kept whole and are no reference. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(text_col)).alias("digest"))
    spans = repeated_windows(rows.where("id is not null"), window, min(ANCHOR_WORDS, window), True, True,
                             match_earlier(window))
    joined = (rows.join(spans, ["id", "digest"], "left")
              .select("id", "text", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))
    kind = docs.schema[id_col].dataType.simpleString()
    return (joined.mapInArrow(drop_words(window), f"id {kind}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what each document keeps, windows of 50 words."""
    done = remove_repeated_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
