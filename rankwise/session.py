"""Session helpers.

Library functions never depend on session settings for correctness; the settings below
are what the jobs are tuned for (adaptive execution with skew-join splitting, UTC time).
``work_dir`` resolves the shared folder that jobs use for checkpoints, streaming state and
published tables: the cluster names it in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # let Spark delete checkpoint files once they are no longer used, and compress them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
}


def build_session(master: str = "local[*]", app_name: str = "rankwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the session's ``spark.checkpoint.dir``.

    A session that names no such folder uses one in its warehouse, which all executors of
    a cluster share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job under the shared checkpoint root.

    Passing the same ``run_id`` again returns the same folder, which is how a stopped
    job resumes; leaving it out gives a fresh folder.
    """
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/rankwise/{name}/{run_id or uuid.uuid4().hex}"


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as compressed Parquet to the fresh folder ``path``, and read it back.

    Like a checkpoint it cuts the lineage, but it takes a fraction of the space, and its readers
    load only the columns that they need.
    """
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder where the job ``name`` keeps its progress and tables for one input folder.

    It is the same on every call, so a stopped job resumes and a finished one only takes
    what has arrived since. Input files count as read once: pass a fresh folder to the job
    after replacing a file in place.
    """
    return work_dir(spark, name, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
