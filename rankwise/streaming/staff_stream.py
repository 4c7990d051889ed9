"""The staff change feed as a stream applied to the staff master.

Each micro-batch stores, per employee it touches, its winning change (latest changed_at,
ties to the larger change_id), under its own batch id. The master is the export merged
with every stored change on read: for each id the latest event wins, so the result does
not depend on arrival order and an older change arriving late never overwrites a newer
one. A batch writes only what it changed, a replayed batch rewrites exactly its own
partition, and a stop at any point leaves the committed batches intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.plans.changes import RECORD, latest_state, master_from_export, visible_master
from rankwise.session import job_dir
from rankwise.sources.tables import (EMPLOYEE_CHANGES_SCHEMA, load_employees, read_if_exists,
                                     table_glob, type_employee_changes)
from rankwise.streaming.common import read_stream, run_available, write_batch_partition


def stored_master(employees: DataFrame, folder: str) -> DataFrame:
    """Winning event per id over the export and all stored batches (tombstones kept)."""
    spark = employees.sparkSession
    base = master_from_export(employees)
    changes = read_if_exists(spark, f"{folder}/changes")
    if changes is None:
        return base
    stored = changes.select("employee_id", *RECORD, "last_change_id", "op", "last_changed_at")
    events = base.unionByName(stored).select(
        "employee_id", *RECORD, F.col("last_change_id").alias("change_id"), "op",
        F.col("last_changed_at").alias("changed_at"))
    return latest_state(events)


def apply_change_stream(stream: DataFrame, folder: str, checkpoint: str):
    """Store each batch's winning change per employee under ``folder``/changes."""
    def store(batch: DataFrame, batch_id: int) -> None:
        typed = type_employee_changes(batch)
        winners = latest_state(typed.select("employee_id", *RECORD, "change_id", "op", "changed_at"))
        write_batch_partition(winners, f"{folder}/changes", batch_id)

    return run_available(stream.writeStream.foreachBatch(store), checkpoint)


def streaming_employee_master(spark: SparkSession, data_dir: str, folder: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Staff master after streaming every change of the feed into it."""
    folder = folder or job_dir(spark, "employee_master", data_dir)
    stream = read_stream(spark, table_glob(data_dir, "employee_changes"), EMPLOYEE_CHANGES_SCHEMA,
                         max_files_per_trigger)
    apply_change_stream(stream, folder, f"{folder}/checkpoint")
    return visible_master(stored_master(load_employees(spark, data_dir), folder))
