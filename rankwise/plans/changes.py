"""Staff change feed: current master, salary history and month-end headcount.

The staff export is the oldest known state of each employee; the change feed carries
upserts (whole new records) and deletes, possibly repeated and out of order. For each
employee the change with the latest changed_at wins, ties going to the larger
change_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.dates import is_bad_date
from rankwise.operators.metrics import count_where, metrics_table
from rankwise.operators.ordered import asc, ordered_columns
from rankwise.session import ensure_checkpoint_dir, job_dir
from rankwise.sources.tables import (load_employee_changes, load_employees, read_if_exists,
                                     read_raw)

RECORD = ["employee_name", "department", "salary", "hire_date"]
MASTER_COLUMNS = ["employee_id", *RECORD, "last_change_id"]


def employee_events(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Staff rows (as events with no change_id and no time) followed by the changes.

    ``employees`` has parsed hire dates; ``changes`` is de-duplicated and parsed.
    """
    base = employees.select("employee_id", *RECORD,
                            F.lit(None).cast("long").alias("change_id"),
                            F.lit("base").alias("op"),
                            F.lit(None).cast("timestamp_ntz").alias("changed_at"))
    return base.unionByName(changes.select("employee_id", *RECORD, "change_id", "op", "changed_at"))


def latest_state(events: DataFrame) -> DataFrame:
    """The winning event per employee: latest changed_at (NULL = the export, oldest),
    ties to the larger change_id. A per-key aggregation, combined map-side."""
    order = F.struct(F.col("changed_at"), F.col("change_id"))
    won = events.groupBy("employee_id").agg(
        F.max_by(F.struct(*RECORD, "op", "change_id", "changed_at"), order).alias("w"))
    return won.select("employee_id", *[F.col(f"w.{c}").alias(c) for c in RECORD],
                      F.col("w.op").alias("op"), F.col("w.change_id").alias("last_change_id"),
                      F.col("w.changed_at").alias("last_changed_at"))


def employee_master_upsert_of(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Staff master after applying every change: deleted ids are absent."""
    state = latest_state(employee_events(employees, changes))
    return state.where(F.col("op") != "delete").select(*MASTER_COLUMNS)


def employee_versions(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Every event of every employee with valid_to = changed_at of the next event.

    Ordered per employee by changed_at then change_id (the export row first); the
    ordered pass is range-blocked so an employee with a huge history stays balanced.
    Only the columns the history and the headcount use are carried.
    """
    events = employee_events(employees, changes).select(
        "employee_id", "change_id", "op", "changed_at", "salary", "department")
    return ordered_columns(events, ["employee_id"], [asc("changed_at")], [asc("change_id")],
                           lead={"valid_to": ("changed_at", 1)})


def employee_salary_history_of(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Salary and department versions with validity intervals; deletes close a version
    and open none."""
    versions = employee_versions(employees, changes).where(F.col("op") != "delete")
    return versions.select("employee_id", "change_id", "salary", "department",
                           F.col("changed_at").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def department_monthly_headcount_of(employees: DataFrame, changes: DataFrame,
                                    first_month: dt.date = dt.date(2023, 1, 1),
                                    last_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Headcount and pay bill per department at each month end of the period.

    The state at month end M (last day, 23:59:59.999999) is the version with
    valid_from <= M < valid_to. A version enters in the month it starts in and leaves in the month of its
    valid_to. Entries and exits are added up per department and month before anything is put in
    order, and running sums over these few rows give the months: no version is repeated for
    each month it lasts.
    """
    versions = employee_versions(employees, changes).where(F.col("op") != "delete")
    enters = F.greatest(F.coalesce(F.trunc(F.col("changed_at").cast("date"), "month"), F.lit(first_month)), F.lit(first_month))
    leaves = F.trunc(F.col("valid_to").cast("date"), "month")
    step = lambda month, sign: F.struct(month.alias("month"), F.lit(sign).alias("sign"))
    moves = (versions.where(F.coalesce(enters < leaves, F.lit(True)))
             .select("department", "salary", F.inline(F.array(step(enters, 1), step(leaves, -1))))
             .where(F.col("month") <= F.lit(last_month)).groupBy("department", "month").agg(
                 F.sum("sign").alias("heads"), F.coalesce(F.sum(F.col("sign") * F.col("salary").cast("long")), F.lit(0)).alias("pay"),
                 F.coalesce(F.sum(F.when(F.col("salary").isNotNull(), F.col("sign"))), F.lit(0)).alias("paid")))
    order = Window.partitionBy("department").orderBy("month")   # a row a month at most
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.lit(last_month))
    present = moves.select("department", "month", until.alias("until"), *[F.sum(c).over(order).alias(c) for c in ("heads", "pay", "paid")])
    months = present.select("department", "heads", "pay", "paid", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.where("heads > 0").select(F.last_day("month").alias("month_end"), "department", F.col("heads").alias("headcount"),
                                            F.when(F.col("paid") > 0, F.col("pay")).alias("salary_total"))


CHANGE_METRICS = ["rows", "distinct_change_ids", "repeated_rows", "deletes", "new_ids",
                  "tied_changes", "null_department", "null_salary", "bad_hire_date"]


def employee_changes_quality_report_of(raw_changes: DataFrame, employees: DataFrame) -> DataFrame:
    """Counts of each kind of dirt in the change feed, one row per metric."""
    distinct = raw_changes.dropDuplicates(["change_id"])
    upsert = F.col("op") == "upsert"
    rows = raw_changes.select(F.count(F.lit(1))).scalar()
    new_ids = (distinct.select("employee_id").distinct()
               .join(employees.select("employee_id"), "employee_id", "left_anti")
               .select(F.count(F.lit(1))).scalar())
    tied = (distinct.groupBy("employee_id", "changed_at").agg(F.count(F.lit(1)).alias("n"))
            .select(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0))).scalar())
    row = distinct.agg(
        F.count(F.lit(1)).alias("distinct_change_ids"),
        count_where(F.col("op") == "delete").alias("deletes"),
        count_where(upsert & F.col("department").isNull()).alias("null_department"),
        count_where(upsert & F.col("salary").isNull()).alias("null_salary"),
        count_where(upsert & is_bad_date("hire_date")).alias("bad_hire_date"),
    ).withColumns({"rows": rows, "new_ids": new_ids, "tied_changes": tied}).withColumn(
        "repeated_rows", F.col("rows") - F.col("distinct_change_ids"))
    return metrics_table(row, CHANGE_METRICS)


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_employees(spark, data_dir), load_employee_changes(spark, data_dir)


def load_employee_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change message, hire_date parsed strictly."""
    return load_employee_changes(spark, data_dir)


def employee_master_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the change feed into the staff master stored under ``folder`` and return it."""
    folder = folder or job_dir(spark, "staff_master", data_dir)
    return visible_master(merge_into_master(*_inputs(spark, data_dir), folder))


def employee_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_salary_history_of(*_inputs(spark, data_dir))


def department_monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_monthly_headcount_of(*_inputs(spark, data_dir))


def employee_changes_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_changes_quality_report_of(read_raw(spark, data_dir, "employee_changes"),
                                              read_raw(spark, data_dir, "employees"))


def apply_changes_to_master(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge typed, de-duplicated ``changes`` into a stored master.

    The stored master keeps each id's winning event (last_change_id, last_changed_at,
    op) including tombstones for deleted ids, so rerunning with the same changes leaves
    it unchanged and a change older than the stored winner never overwrites it.
    """
    kept = stored.select("employee_id", *RECORD, F.col("last_change_id").alias("change_id"),
                         "op", F.col("last_changed_at").alias("changed_at"))
    events = kept.unionByName(changes.select("employee_id", *RECORD, "change_id", "op", "changed_at"))
    return latest_state(events)


def merge_into_master(employees: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Merge ``changes`` into the table ``folder``/master and return the stored table.

    The merged rows are checkpointed and then replace two copies, one after the other, so a
    stop at any point leaves one of them whole. Both are read at the start:
    merging a winning change twice changes nothing. Ids without changes follow the export.
    """
    spark = employees.sparkSession
    known = master_from_export(employees)
    for name in ("master", "master_copy"):
        stored = read_if_exists(spark, f"{folder}/{name}")
        if stored is not None:
            known = known.unionByName(stored.where(F.col("op") != "base"))
    ensure_checkpoint_dir(spark)
    merged = apply_changes_to_master(known, changes).checkpoint()
    for name in ("master_copy", "master"):
        merged.write.mode("overwrite").parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/master")


def master_from_export(employees: DataFrame) -> DataFrame:
    """The stored master before any change: every export row, no winning change."""
    return employees.select("employee_id", *RECORD, F.lit("base").alias("op"),
                            F.lit(None).cast("long").alias("last_change_id"),
                            F.lit(None).cast("timestamp_ntz").alias("last_changed_at"))


def visible_master(stored: DataFrame) -> DataFrame:
    """The master as users see it: tombstoned ids removed."""
    return stored.where(F.col("op") != "delete").select(*MASTER_COLUMNS)
