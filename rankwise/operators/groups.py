"""Group summaries and group statistics attached to every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_stats(df: DataFrame, by: list[str], aggs: dict[str, Column],
                       source: DataFrame | None = None) -> DataFrame:
    """Put group aggregates on every row of the group.

    Done as a partial/final aggregation joined back on the key (NULL keys matched as a
    group of their own) rather than an unordered window: the aggregation combines
    map-side, and the join lets adaptive execution broadcast a small summary or split a
    hot key across tasks, where a window would place each group in a single task. If
    ``df`` already carries joined columns, pass the table it came from as ``source``.
    """
    stats = (df if source is None else source).groupBy(*by).agg(*[expr.alias(name) for name, expr in aggs.items()])
    stats = stats.select(*[F.col(c).alias(f"__g_{c}") for c in by], *aggs)
    cond = [F.col(c).eqNullSafe(F.col(f"__g_{c}")) for c in by]
    return df.join(stats, on=cond, how="left").drop(*[f"__g_{c}" for c in by])

