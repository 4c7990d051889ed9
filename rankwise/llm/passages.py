"""Find the windows of fixed length that occur more than once in a corpus.

The work stays in proportion to the text that really repeats:

1. Every document is cut into runs of windows that share one content anchor
   (``rolling.anchored_runs``). Equal windows always share their anchor.
2. Runs with the same anchor and the same text are counted together, map-side first, so a
   group of thousands of copies becomes one row.
3. Only anchors under which several different texts remain need a closer look. One copy of
   each such text is cut from its document and compared with the others of its anchor by
   the method that the caller passes in.
4. An anchor may have more than `crowd` different texts, for instance at the edge of a very
   common passage. Their runs of windows are halved until no more than that share what all
   windows of a run have in common. Halves with equal text become one row again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm import rolling
from rankwise.llm.storage import groups_for, settled, stored

#: Different texts under one anchor that are compared in one task.
CROWD = 256
RUN_SCHEMA = "id {id}, digest long, start int, last int, lead int, anchor long, passage long"


def units_of(data: np.ndarray, bounds: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit units of a piece of text and the unit bounds of its rows."""
    if not words:
        return rolling.BYTE_UNITS[data], bounds
    starts, ends, bounds = rolling.word_spans(data, bounds)
    return rolling.word_units(data, starts, ends), bounds


def cut_runs(window: int, gram: int, words: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in rolling.text_pieces(batch.column("text")):
                units, bounds = units_of(data, bounds, words)
                found = rolling.anchored_runs(rolling.Prefix(units), bounds, window, gram)
                rows = pa.array(found.pop("row") + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("digest").take(rows),
                     *(pa.array(found[k].astype(np.int32)) for k in ("start", "last", "lead")),
                     pa.array(found["anchor"]), pa.array(found["passage"])],
                    ["id", "digest", "start", "last", "lead", "anchor", "passage"])
    return run


CUT_SCHEMA = "id {id}, anchor long, passage long, lead int, content binary"


def cut_passages(window: int, words: bool) -> Callable:
    """Text of each wanted run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            for first, after, data, bounds in rolling.text_pieces(batch.column("text")):
                units, bounds = units_of(data, bounds, words)
                here = wanted.slice(first, after - first)
                runs, row = here.flatten(), here.value_parent_indices().to_numpy()
                start, last, lead, anchor, passage = (runs.field(i) for i in range(5))
                begin, content = bounds[row] + start.to_numpy(), units if words else data
                ends = bounds[row] + last.to_numpy() + window
                texts = [content[a:b].tobytes() for a, b in zip(begin, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, after - first).take(pa.array(row)), anchor, passage, lead, pa.array(texts, pa.binary())],
                    ["id", "anchor", "passage", "lead", "content"])
    return run


def compared(passages: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """What `compare` finds among passages (id, anchor, passage, lead, content), many anchors to a task."""
    shards = groups_for(passages.sparkSession, passages.count(), 2000)
    return (passages.select("id", "anchor", "passage", "lead", "content", F.pmod("anchor", F.lit(shards)).alias("shard"))
            .groupBy("shard").applyInPandas(compare, "anchor long, passage long, low int, high int"))


def compared_in_halves(passages: DataFrame, window: int, gram: int, unit: int, earlier: bool, crowd: int,
                       compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """What `compare` finds among passages whose anchors have more than `crowd` of them.

    `unit` is the number of bytes of a unit. Equal windows have their anchor at the same place, so runs of
    windows are cut where that place passes a multiple of a step, which is halved each time. Parts are
    grouped by the text common to all windows of such a step: only these can share a window. A part whose
    whole text occurs elsewhere is settled, and one copy of it stands for all in what follows. The common
    text grows with every halving, up to the single window, so this ends.
    """
    part = lambda first, count: F.struct(
        (F.col("low") + first).alias("low"), (F.col("lead") - first).alias("lead"), count.alias("count"),
        F.substring("content", first * unit + 1, (count + window - 1) * unit).alias("content"))
    crowded = passages.select("id", "anchor", "passage", F.lit(0).alias("low"), "lead", "content",
                              (F.length("content") / unit - window + 1).cast("int").alias("count"))
    found = passages.sparkSession.createDataFrame([], "anchor long, passage long, low int, high int")
    step = 1 << window.bit_length()
    while not crowded.isEmpty():
        step //= 2
        least = F.col("lead") - F.col("lead") % step  # the anchor's first place in this step
        here = F.least(F.col("count"), F.col("lead") - least + 1)
        halves = crowded.select("id", "anchor", "passage", F.inline(F.array(part(F.lit(0), here), part(here, F.col("count") - here)))).where("count > 0")
        common = F.substring("content", (F.col("lead") - least) * unit + 1, (least + window - F.least(least + step - 1, F.lit(window - gram))) * unit)
        halves = halves.withColumns({"common": F.xxhash64(common), "whole": F.xxhash64("content", "lead"), "half": F.xxhash64("anchor", "passage", "low")})
        same = halves.groupBy("common", "whole").agg(F.min(F.struct("id", "half")).alias("one"), F.count("*").alias("copies"))
        kinds = same.groupBy("common").agg(F.count("*").alias("kinds"))
        known = stored(halves.join(same, ["common", "whole"]).join(kinds, "common"), "known")
        settled_by_copy = F.col("id") > F.col("one.id") if earlier else F.col("copies") > 1
        # an earlier copy says nothing about others in its own document
        first = F.col("id") == F.col("one.id") if earlier else F.col("half") == F.col("one.half")
        others = known.where(first & (F.col("kinds") > 1))
        few = others.where(F.col("kinds") <= crowd).select(
            "id", F.col("common").alias("anchor"), F.col("half").alias("passage"), "lead", "content")
        pieces = compared(few, compare).select(F.col("passage").alias("half"), F.col("low").alias("from"), F.col("high").alias("to"))
        found = found.union(known.where(settled_by_copy).select("anchor", "passage", "low", F.col("low") + F.col("count") - 1)).union(
            others.join(pieces, "half").select("anchor", "passage", F.col("low") + F.col("from"), F.col("low") + F.col("to")))
        crowded = others.where(F.col("kinds") > crowd).select("id", "anchor", "passage", "low", "lead", "content", "count")
    return found


@settled
def repeated_windows(docs: DataFrame, window: int, gram: int, words: bool, earlier: bool,
                     compare: Callable[[pd.DataFrame], pd.DataFrame], crowd: int = CROWD) -> DataFrame:
    """Ranges of window starts whose content occurs elsewhere.

    `docs` has id, text and digest (a hash of the text, which tells apart rows with one id).
    With `earlier`, only occurrences under a smaller id count; otherwise any other occurrence
    does, in the same text too. `compare` gets different passages by anchor (id, anchor,
    passage, lead, content) and returns (anchor, passage, low, high): the windows low..high of
    the passage occur in another one. Returns id, digest and spans, an array of (start, last).
    """
    kind = docs.schema["id"].dataType.simpleString()
    runs = stored(docs.mapInArrow(cut_runs(window, gram, words), RUN_SCHEMA.format(id=kind)), "runs")
    passages = stored(
        runs.groupBy("anchor", "passage").agg(
            F.min(F.struct("id", "digest", "start", "last", "lead")).alias("one"), F.max("id").alias("final"),
            F.count("*").alias("copies")),
        "passages")
    shared = (passages.groupBy("anchor").agg(F.count("*").alias("kinds"))
              .where("kinds > 1").withColumn("crowded", F.col("kinds") > crowd))
    wanted = (passages.join(shared, "anchor")
              .groupBy("one.id", "one.digest")
              .agg(F.collect_list(F.struct("one.start", "one.last", "one.lead", "anchor", "passage"))
                   .alias("wanted")))
    same_row = docs["id"].eqNullSafe(wanted["id"]) & (docs["digest"] == wanted["digest"])
    texts = docs.join(wanted, same_row).select(docs["id"], docs["text"], "wanted")
    cut = stored(texts.mapInArrow(cut_passages(window, words), CUT_SCHEMA.format(id=kind)).join(shared, "anchor"), "cut")
    found = compared(cut.where("not crowded"), compare).union(
        compared_in_halves(cut.where("crowded"), window, gram, 8 if words else 1, earlier, crowd, compare))
    parts = found.groupBy("anchor", "passage").agg(F.collect_list(F.struct("low", "high")).alias("parts"))
    copied = (F.col("one.id") < F.col("final")) if earlier else (F.col("copies") > 1)
    known = passages.where(copied).select("anchor", "passage", F.col("one.id").alias("least"), F.lit(True).alias("copied"))
    verdicts = stored(known.join(parts, ["anchor", "passage"], "full"), "verdicts")
    whole = (F.col("copied") & (F.col("id") > F.col("least"))) if earlier else F.col("copied")
    everything = F.array(F.struct(F.lit(0).alias("low"), (F.col("last") - F.col("start")).alias("high")))
    return (runs.join(verdicts, ["anchor", "passage"])
            .select("id", "digest", "start", F.inline(F.when(whole, everything).otherwise(F.col("parts"))))
            .groupBy("id", "digest")
            .agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("start"),
                                         (F.col("start") + F.col("high")).alias("last"))).alias("spans")))


def covered(spans: pa.ListArray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Mask of the units of a piece that lie in a window of `spans` (one list for each row)."""
    edges = np.zeros(bounds[-1] + 1, np.int64)
    runs = spans.flatten()
    if len(runs):
        offset = bounds[spans.value_parent_indices().to_numpy()]
        np.add.at(edges, offset + runs.field(0).to_numpy(), 1)
        np.add.at(edges, offset + runs.field(1).to_numpy() + window, -1)
    return np.cumsum(edges[:-1]) > 0
