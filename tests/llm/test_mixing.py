"""Mixing: targets against a plain loop, amounts taken against the targets."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from rankwise.llm import mixing


def targets(sizes, weights=(5, 2, 1)):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        share = (total - sum(full.values())) / max(1, sum(weight[s] for s in open_))
        over = [s for s in open_ if share * weight[s] > 2 * sizes[s]]
        if not over:
            return {s: full.get(s, share * weight[s]) for s in names}
        full |= {s: 2.0 * sizes[s] for s in over}


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a"] * 9 + ["b", "é", "z", "", None]), " w" * rng.randrange(30), 3) for i in range(4000)]
    rows += [(None, "a", None, 1), (5, "b", "", 1), (5, "b", "x  y\n", 1), (5, "b", "x  y\n", 1), (9001, "empty", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    mix = lambda part: mixing.mixed(docs.repartition(part), keep=["doc_id", "source"]).select("row.*", "size", "source_size", "target", "taken")
    got = [tuple(r) for r in mix(3).collect()]
    sizes = defaultdict(int)
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    want, taken = targets(sizes), defaultdict(int)
    for _, source, size, source_size, target, words in got:
        assert source_size == sizes[source] and abs(target - want[source]) < 1e-6 and words <= 2 * size
        taken[source] += words
    assert len(got) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes)
    assert sorted(got, key=str) == sorted((tuple(r) for r in mix(7).collect()), key=str)


def test_quality_raises_the_chance_and_empty_tables_pass(spark):
    rows = [(i, "a" if i % 2 else "b", "w w", i // 2 % 2) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, good int")
    got = mixing.mixed(docs, quality=F.lit(1.0) + 9 * F.col("good"), amount=0.2, keep=["good"])
    by = {r[0]: r[1] for r in got.groupBy("row.good").agg(F.sum("taken")).collect()}
    assert by[1] > 4 * by[0]
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_no_range_of_keys_is_crowded(spark):
    """A third of the rows has a weight of 0.01, which sends their keys far beyond all others."""
    rows = 90_000
    chance = (F.shiftrightunsigned(F.xxhash64("id"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    weight = F.when(F.col("id") % 3 == 0, 0.01).otherwise(1.0)
    ranges = spark.range(rows).select((-F.log(chance) / weight).alias("key")).select("key", mixing.key_range(F.col("key"), rows).alias("range"))
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()
    assert sum(r.n for r in sizes) == rows and max(r.n for r in sizes) < 1.2 * mixing.RANGE_ROWS
    assert all(a.high < b.low for a, b in zip(sizes, sizes[1:]))
