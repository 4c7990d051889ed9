"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.storage import stored


def drawn(rows: DataFrame, key: str, order: str, most: int) -> DataFrame:
    """Up to `most` rows of each `key`, those of least hash in the column `order`.

    A key with many more rows is first thinned to about twice as many by that hash, so that no
    task gets all rows of a common key.
    """
    sizes = stored(rows.groupBy(key).agg(F.count("*").alias("n")), "sizes")
    chance = F.shiftrightunsigned(order, 11) / F.lit(2.0**53)
    few = rows.join(sizes, key).where(chance * F.col("n") <= 2 * most + 100).drop("n")
    # the unsigned order of the hashes, as in `chance`
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.shiftrightunsigned(order, 11), order))
    return few.withColumn("place", place).where(F.col("place") <= most).drop("place")
