"""Top-k per group with ties kept, without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import shuffle_partitions


def top_k_with_ties(df: DataFrame, by: list[str], value: str, k: int, rank_name: str,
                    salt_of: str, salts: int | None = None) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly larger ``value``) is <= k.

    Two phases. Rows are first spread over (group, salt) sub-groups, salt being a hash of
    ``salt_of``, and each sub-group keeps its own top k with ties. A row of the global
    top k has at most as many strictly larger rows in its sub-group as in the group, so
    every answer survives; and the k best rows of the group all survive too, so ranking
    the survivors again gives exact global ranks for every row with rank <= k. Each
    sub-group is a hash partition of its group, so a hot group is spread over ``salts``
    tasks, and the second phase only sees about salts * k rows per group.
    Rows with a NULL ``value`` are not ranked.
    """
    salts = salts or shuffle_partitions(df.sparkSession)
    ranked = df.where(F.col(value).isNotNull()).withColumn(
        "__salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts)))
    local = Window.partitionBy(*by, "__salt").orderBy(F.col(value).desc())
    survivors = ranked.withColumn("__r", F.rank().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return (survivors.withColumn(rank_name, F.rank().over(final))
            .where(F.col(rank_name) <= k).drop("__salt", "__r"))
