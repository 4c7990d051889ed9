"""Compare the members of groups of any size, a bounded number at a time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.storage import stored


def in_blocks(members: DataFrame, size: int) -> DataFrame:
    """Give members (key, id, ...) their block and the pairs of blocks (pair.low, pair.high) it is compared in.

    A group of up to `size` members has one block; every two members of a larger group meet in
    exactly one pair of blocks, and no task holds more than two blocks.
    """
    sizes = stored(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "sizes")
    blocks = F.ceil(F.col("n") / size).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                 lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))))
    return (members.join(sizes, "key").withColumn("blocks", blocks).withColumn("block", block)
            .withColumn("pair", pair).drop("n", "blocks"))


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a symmetric matrix of links, each row joined to others and the least row it reaches."""
    rows = np.arange(len(linked))
    group = rows
    while True:
        near = np.where(linked, group, len(rows)).min(axis=1, initial=len(rows))
        new = np.minimum(group, near)
        new = new[new]
        if (new == group).all():
            joined = group != rows
            return rows[joined], group[joined]
        group = new
