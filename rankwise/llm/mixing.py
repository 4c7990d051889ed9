"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight (Efraimidis-Spirakis):
taking documents in key order draws them in proportion to their weights. Within a source the
sizes are summed in that order up to the token budget. Whole epochs come first, the rest of
the budget is drawn from one more pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm.storage import stored

#: About as many documents of one source and key range, at most, are put in order by one task.
RANGE_ROWS = 1000
#: Characters that prose has few of.
MARKS = "|!#$%&*+/<=>@[]^_`{}~\\"


def word_count(text: Column) -> Column:
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def plain_text_weight(text: Column) -> Column:
    """A quality weight from 0.01 to 1 that falls steeply with the share of `MARKS`."""
    share = F.length(F.translate(text, MARKS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.pow(share, F.lit(8.0)), F.lit(0.01)), F.lit(0.01))


def source_targets(sources: DataFrame, weights: tuple[int, ...], amount: float, most: float) -> DataFrame:
    """Add `target` to a table of one row per source (source, source_size).

    Sources share `amount` times all sizes by weight. What would take a source over `most` times
    its size goes to the others by weight. Filling them in the order in which they run full, the
    share per unit of weight peaks just where the rest has room; that peak is the final share.
    """
    by_name, by_room = Window.orderBy("source"), Window.orderBy("room", "source")
    pattern = F.array(*map(F.lit, weights))
    limit = F.lit(most) * F.col("source_size")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.lit(amount) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("weight", F.element_at(pattern, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
            .withColumn("room", limit / F.col("weight"))
            .withColumn("level", rest / open_weight)
            .withColumn("target", F.least(limit, F.max("level").over(Window.partitionBy()) * F.col("weight")))
            .select("source", "source_size", "target"))


def key_range(key: Column, rows: int) -> Column:
    """Number the ranges of neighbouring keys for a table of `rows` rows.

    Exponential keys of any weight have the same spread on a logarithmic scale, where no stretch of
    length one holds more than exp(-1) of them. So ranges of equal length there stay small for rare and for
    common weights.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-300))) * max(1.0, rows * math.exp(-1) / RANGE_ROWS))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: tuple[int, ...] = (5, 2, 1), amount: float = 1.5, most: float = 2.0, seed: int = 7,
          quality: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """How often a training mix takes each document.

    Sources in code point order, null last, have the repeating `weights`; see `source_targets`
    for their budgets in words. Returns a row for each row of `docs`, with `keep` (by default
    the id column) of its columns in the struct `row`, size (words), source_size, target, copies
    (times taken) and taken (words taken). No document is
    taken more than `most` times rounded up. Reruns agree: keys come from the id (the text, if there is none) and `seed`.
    Null and empty texts have size 0; null and repeated ids are allowed. An empty table gives
    an empty result.
    """
    text = F.col(text_col)
    source = F.coalesce(F.concat(F.lit("a"), F.col(source_col)), F.lit("b"))  # keeps the order and puts null last
    unnamed = F.when(F.col(id_col).isNull(), text)  # rows without an id don't share one key
    chance = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), unnamed, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    weight = plain_text_weight(text) if quality is None else quality
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep or [id_col])).alias("row"), source.alias("source"),
                        word_count(text).alias("size"), (-F.log(chance) / weight).alias("key"))
    return _taken(keyed.withColumn("range", key_range(F.col("key"), docs.count())), weights, amount, most)


def _taken(keyed: DataFrame, weights: tuple[int, ...], amount: float, most: float) -> DataFrame:
    sums = stored(keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "ranges")
    targets = stored(source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, amount, most), "targets")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets, "source").select("source", "range", "start", "source_size", "target"))
    order = Window.partitionBy("source", "range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    middle = F.col("start") + F.col("before") + F.col("size") / 2
    return (keyed.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
            .join(stored(starts, "starts"), ["source", "range"])
            .withColumn("epochs", epochs)
            .withColumn("copies", (F.col("epochs") + F.when(middle <= rest, 1).otherwise(0)).cast("int"))
            .select("row", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixed(docs).select("row.doc_id", "size", "source_size", "target", "taken")
