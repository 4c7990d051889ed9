"""Salted top-k with ties equals a plain rank filter, hot groups and ties included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankwise.operators.topk import top_k_with_ties


@pytest.mark.parametrize("k,salts", [(1, 3), (3, 4), (5, 16)])
def test_matches_plain_rank(spark, k, salts):
    rnd = random.Random(k * 100 + salts)
    rows = [(i, rnd.choice(["hot"] * 8 + ["b", "c", None]), rnd.choice([None, 5.0, 5.0, 7.5, 1.0, 9.0, 9.0]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = top_k_with_ties(df, ["g"], "v", k, "r", salt_of="id", salts=salts)
    plain = (df.where(F.col("v").isNotNull())
             .withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
             .where(F.col("r") <= k))
    assert sorted(map(tuple, got.select("id", "g", "v", "r").collect()), key=str) == \
        sorted(map(tuple, plain.select("id", "g", "v", "r").collect()), key=str)
