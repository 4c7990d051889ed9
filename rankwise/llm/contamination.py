"""Find benchmark passages in training documents by winnowing.

Of every window of consecutive words only the least hash of its k-grams is kept. Windows with
equal words keep equal hashes, so a shared window always shows up as a shared fingerprint,
while a document keeps only a fraction of its k-grams. Documents and benchmark items that
share a fingerprint are then compared window by window around it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.storage import settled, stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    """Digits, letters and all beyond ASCII make words; A-Z count as lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def spans(units: str, size: int) -> Column:
    """Hash of every `size` neighbouring elements of the array column `units`."""
    starts = F.slice(units, 1, F.greatest(F.size(units) - size + 1, F.lit(0)))
    return F.transform(starts, lambda _, i: F.xxhash64(F.slice(units, i + 1, size)))


def fingerprints(rows: DataFrame, window: int, name: str) -> DataFrame:
    """Add `name`, the least k-gram hash of each window of the word hashes in `units`."""
    gram = (window + 1) // 2
    width = window - gram + 1
    least = F.transform(F.slice("grams", 1, F.greatest(F.size("grams") - width + 1, F.lit(0))),
                        lambda _, i: F.array_min(F.slice("grams", i + 1, width)))
    return rows.withColumn("grams", spans("units", gram)).withColumn(name, least).drop("grams")


@settled
def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                  least_percent: int = 5) -> DataFrame:
    """Measure how much of each document occurs in benchmark items.

    A document word is hit if it lies in `window` consecutive words that an item has too; an
    item with fewer words counts as one window of its own length. Returns a row for each row of
    `docs`: the id column, n_words, n_hit, n_items and items (the ids, as sorted strings, of
    items found) and contaminated (words are hit and make up `least_percent` of its words).
    Other columns are left out. Null and empty texts have no words; items without text or id
    match nothing; null and repeated ids of documents are allowed, and rows equal in id and text
    have equal results. An empty table on either side gives no hits.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("digest"))
    hashed = lambda text: F.transform(item_words(text), lambda w: F.xxhash64(w))
    items = (benchmark.where(F.col(item_col).isNotNull())
             .select(F.col(item_col).cast("string").alias("item"), hashed(F.col(item_text_col)).alias("units"))
             .withColumn("length", F.least(F.size("units"), F.lit(window))).where("length > 0"))
    lengths = [r[0] for r in items.select("length").distinct().collect()]  # at most `window` values

    marked = rows.select("id", "digest", hashed(F.col("text")).alias("units")).withColumn("n_words", F.size("units"))
    for n in lengths:
        marked = fingerprints(marked, n, f"least_{n}")
    each = [F.transform(F.array_distinct(f"least_{n}"), lambda h: F.struct(F.lit(n).alias("length"), h.alias("print"))) for n in lengths]
    nothing = F.array().cast("array<struct<length:int,print:bigint>>")
    marked = stored(marked.select("id", "digest", "n_words", F.concat(nothing, *each).alias("prints")), "fingerprints")

    windows = items.where("false").select("item", F.lit(0).alias("length"), F.lit(0).cast("long").alias("print"), F.lit(0).cast("long").alias("content"))
    for n in lengths:
        of_length = fingerprints(items.where(F.col("length") == n), n, "least").withColumn("content", spans("units", n))
        windows = windows.union(of_length.select(
            "item", F.lit(n), F.inline(F.arrays_zip(F.col("least").alias("print"), F.col("content").alias("content")))))
    windows = stored(windows.distinct(), "windows")
    hits = (marked.select("id", "digest", F.inline("prints"))
            .join(windows.select("length", "print").distinct(), ["length", "print"])
            .groupBy("id", "digest").agg(F.collect_set(F.struct("length", "print")).alias("hits")))

    same_row = rows["id"].eqNullSafe(hits["id"]) & (rows["digest"] == hits["digest"])
    near = rows.join(hits, same_row).select(rows["id"], rows["digest"], hashed(F.col("text")).alias("units"), "hits")
    places = None
    for n in lengths:
        found = fingerprints(near, n, "least").withColumn("starts", F.filter(
            F.transform("least", lambda h, i: F.when(F.array_contains("hits", F.struct(F.lit(n).alias("length"), h.alias("print"))), i)),
            lambda i: i.isNotNull()))
        found = found.select("id", "digest", F.lit(n).alias("length"), F.explode(F.transform(
            "starts", lambda i: F.struct(i.alias("start"), F.xxhash64(F.slice("units", i + 1, n)).alias("content")))).alias("at"))
        found = found.select("id", "digest", "length", "at.start", "at.content")
        places = found if places is None else places.union(found)
    result = marked.select("id", "digest", "n_words")
    if places is None:
        result = result.withColumn("n_hit", F.lit(0)).withColumn("items", F.array().cast("array<string>"))
    else:
        # extend each hit to the whole window: distinct word positions inside occurring windows
        inside = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
        by_row = (places.join(windows.select("length", "content", "item"), ["length", "content"])
                  .groupBy("id", "digest").agg(F.collect_set(F.struct("start", "length")).alias("starts"),
                                               F.sort_array(F.collect_set("item")).alias("items"))
                  .select("id", "digest", F.size(inside).alias("n_hit"), "items"))
        by_row = stored(by_row, "hits")
        same_row = result["id"].eqNullSafe(by_row["id"]) & (result["digest"] == by_row["digest"])
        result = (result.join(by_row, same_row, "left")
                  .select(result["id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                          F.coalesce("items", F.array().cast("array<string>")).alias("items")))
    share = 100 * F.col("n_hit").cast("long") >= least_percent * F.col("n_words").cast("long")
    return result.select(
        F.col("id").alias(id_col), F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"), "items", ((F.col("n_hit") > 0) & share).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each document found in benchmark items, windows of 13 words."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
