"""Questions about lines of reporting, answered in rounds that double the distance covered.

Everybody has at most one manager, so a line upward ends somewhere or runs into a loop. In each
round everyone takes over what is known about the place they have reached so far, so a line of n
levels takes about log2(n) rounds, and no table of all pairs of manager and employee arises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.session import ensure_checkpoint_dir


def line_ends(lines: DataFrame, node: str, parent: str) -> DataFrame:
    """Where the line upward from every node ends.

    ``lines`` has one row per ``node``. Returns node, parent and

    known      false for a parent that has no row of its own; such parents are listed too
    top, level the node where the line ends, and the number of steps to it; NULL for loops
    top_known  whether that node has a row of its own
    loop       the least node of the loop that the line runs into, NULL if it ends
    on_loop    whether the node is part of that loop
    """
    ensure_checkpoint_dir(lines.sparkSession)
    rows = lines.select(F.col(node).alias("node"), F.col(parent).alias("parent"), F.lit(True).alias("known"))
    unknown = (rows.select(F.col("parent").alias("node")).where("node is not null").distinct()
               .join(rows, "node", "left_anti").select("node", F.lit(None).cast(rows.schema["parent"].dataType).alias("parent"),
                                                       F.lit(False).alias("known")))
    # `at` is the node reached so far, NULL once the line has ended; `least` the least node passed before it
    state = rows.unionByName(unknown).select(
        "node", "parent", "known", F.col("parent").alias("at"), F.col("node").alias("least"),
        F.when(F.col("parent").isNull(), F.col("node")).alias("top"),
        F.when(F.col("parent").isNull(), F.col("known")).alias("top_known"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("level")).checkpoint()
    before = None
    while True:
        running = state.where("at is not null").agg(
            F.count("*").alias("n"), F.count_distinct("at").alias("reached"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)")).alias("least")).first()
        # A line that ends keeps someone at every distance below its length, so each round ends a line or
        # leaves a place; when nothing changes, only loops are left, and all of each loop has been passed.
        if running == before or not running.n:
            break
        before = running
        ahead = state.select(F.col("node").alias("at"), *[F.col(c).alias(f"next_{c}") for c in ("at", "least", "top", "top_known", "level")])
        step = state.where("at is not null").join(ahead, "at").select(
            "node", "parent", "known", F.col("next_at").alias("at"), F.least("least", "next_least").alias("least"),
            F.col("next_top").alias("top"), F.col("next_top_known").alias("top_known"), (F.col("level") + F.col("next_level")).alias("level"))
        state = state.where("at is null").unionByName(step).checkpoint()
    members = state.where("at is not null").select(F.col("at").alias("node")).distinct().withColumn("on_loop", F.lit(True))
    ends = F.col("at").isNull()
    return state.join(members, "node", "left").select(
        "node", "parent", "known", "top", F.when(ends, F.col("level")).alias("level"), "top_known",
        F.when(~ends, F.col("least")).alias("loop"), F.coalesce("on_loop", F.lit(False)).alias("on_loop"))


def sums_below(nodes: DataFrame, ends: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Sums over everyone below each node, through all levels, the node itself excluded.

    ``ends`` comes from ``line_ends``; ``nodes`` has a column node and what the expressions in
    ``values`` need, for the nodes that have something to add. Everyone on a loop is below
    everyone else on it, and counts once.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    own = {c: F.coalesce(value, F.lit(0)) for c, value in values.items()}
    # loops are cut open: each of their members becomes the top of those that hang below it
    start = ends.join(nodes, "node", "left").select(
        "node", F.when(F.col("on_loop"), F.col("loop")).alias("loop"), F.when(~F.col("on_loop"), F.col("parent")).alias("at"),
        *[value.alias(f"own_{c}") for c, value in own.items()])
    state = start.withColumns({c: F.col(f"own_{c}") for c in values}).checkpoint()
    while not state.where("at is not null").isEmpty():
        # a sum covers 1, 2, 4, ... levels below its node; those that far down bring the next as many
        below = state.where("at is not null").groupBy(F.col("at").alias("node")).agg(*[F.sum(c).alias(f"more_{c}") for c in values])
        ahead = state.select(F.col("node").alias("at"), F.col("at").alias("next"))
        kept = [c for c in state.columns if c not in values and c != "at"]
        state = state.join(ahead, "at", "left").join(below, "node", "left").select(
            *kept, F.col("next").alias("at"),
            *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).cast(state.schema[c].dataType).alias(c) for c in values]).checkpoint()
    whole = state.where("loop is not null").groupBy("loop").agg(*[F.sum(c).alias(f"loop_{c}") for c in values])
    return state.join(whole, "loop", "left").select(
        "node", *[(F.coalesce(f"loop_{c}", c) - F.col(f"own_{c}")).cast(state.schema[c].dataType).alias(c) for c in values])
