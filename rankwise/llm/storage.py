"""Intermediate tables in the folder that the cluster shares.

A written table cuts the lineage: whatever reads it later doesn't compute it again, and a
lost executor takes nothing with it. An operator marked `settled` leaves only its result.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rankwise.session import shuffle_partitions, stored_at, work_dir

#: Folders written by the settled operator that runs now.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below ``spark.checkpoint.dir``."""
    return work_dir(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared folder once, and read it back."""
    path = scratch_folder(df.sparkSession, name)
    if (written := _written.get()) is not None:
        written.append(path)
    return stored_at(df, path)


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Write the operator's result, then delete the other tables that this call has written."""
    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        outer, own = _written.get(), []
        token = _written.set(own)
        try:
            result = stored(operator(*args, **kwargs), operator.__name__)
            path = own.pop()
            if outer is not None:
                outer.append(path)
            return result
        finally:
            _written.reset(token)
            if own:
                spark = SparkSession.active()
                for path in own:
                    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return run


def groups_for(spark: SparkSession, rows: int, rows_each: int) -> int:
    """How many hashed groups keep each near `rows_each` rows and still use every task."""
    return max(4 * shuffle_partitions(spark), -(-rows // rows_each))
