"""Current row per key from a feed that repeats and corrects messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import shuffle_partitions

#: Rows that one task sorts at most, about, once a table has outgrown the session's shuffle partitions.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame, rows: int | None = None) -> int | None:
    """How many tasks have to share the rows of a stored table, or None if the session's shuffle partitions do.

    Unless ``rows`` says how many there are, they are counted; for a Parquet table, from its files' footers.
    """
    tasks = -(-(table.count() if rows is None else rows) // ROWS_PER_TASK)
    return tasks if tasks > shuffle_partitions(table.sparkSession) else None


def latest_per_key(df: DataFrame, key: str | list[str], version: str, over_all: Mapping[str, Column] | None = None,
                   tasks: int | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (e.g. received_at).

    Rows that tie on (key, version) must be identical copies, so the pick is
    deterministic. The rows are dealt out by key first. Spark would otherwise sort each input
    split as well, to drop older versions before the shuffle; few rows are repeated, and
    that sort takes the most memory of all. Written as ``row_number() = 1`` so that column
    pruning still reaches the scan when a report needs only a few columns. Keys
    are near-unique (sale ids), so no task receives a hot group. ``over_all`` adds aggregates
    over all versions of the key. ``tasks`` is how many share the rows, if not the session's shuffle partitions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    latest_first = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    versions = {name: c.over(Window.partitionBy(*keys)) for name, c in (over_all or {}).items()}
    dealt = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return (dealt.withColumns(versions | {"__version_rank": F.row_number().over(latest_first)})
            .where(F.col("__version_rank") == 1).drop("__version_rank"))


def current_sales(sale_records: DataFrame) -> DataFrame:
    """The current version of every sale: each sale_id once, from its latest received row."""
    return latest_per_key(sale_records, "sale_id", "received_at", tasks=tasks_for(sale_records))
