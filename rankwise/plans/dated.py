"""Reports that look up what was in force on a day: staff records, sales quotas, employment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.dates import month_start, parse_date
from rankwise.functions.numeric import as_money, percent
from rankwise.operators.asof import with_latest_before
from rankwise.plans.changes import employee_events
from rankwise.plans.sales import current_sales_of
from rankwise.sources.tables import load_employee_changes, load_employees, read_raw


def seller_record_at_sale_of(raw_sale_records: DataFrame, employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Each dated sale with the department and pay its seller had at the end of that day.

    The record is the latest change up to then, or else the staff export. Sales of sellers who had
    been deleted, or were not known yet, are left out. Later changes never alter a row.
    """
    sales = current_sales_of(raw_sale_records).where("sale_date is not null and employee_id is not null").select(
        "sale_id", "employee_id", "sale_date", "amount", F.date_add("sale_date", 1).cast("timestamp_ntz").alias("changed_at"))
    records = employee_events(employees, changes).select("employee_id", "changed_at", "change_id", "op", "department", "salary")
    found = with_latest_before(sales, records, "employee_id", "changed_at", "sale_id", "change_id", "record")
    return found.where("record.op != 'delete'").select(
        "sale_id", "employee_id", "sale_date", "amount", "record.department", "record.salary", "record.change_id")


def quota_attainment_of(sales_quotas: DataFrame, raw_sale_records: DataFrame, first_month: dt.date = dt.date(2023, 1, 1),
                        last_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Monthly sales of each seller against the quota in force on the first of the month.

    A quota counts from the first month that starts on or after its ``valid_from``, until the seller's
    next one. Months without sales appear with 0; months without a quota are left out.
    """
    first, last = F.lit(first_month), F.lit(last_month)
    on_first = F.when(F.dayofmonth("valid_from") == 1, F.col("valid_from")).otherwise(F.add_months(month_start("valid_from"), 1))
    quotas = sales_quotas.withColumn("valid_from", parse_date("valid_from")).where("valid_from is not null and employee_id is not null")
    # of the quotas that start with the same month the latest counts, so a seller has one row a month at most
    quotas = (quotas.withColumn("start", F.greatest(on_first, first)).where(F.col("start") <= last)
              .groupBy("employee_id", "start").agg(F.max_by("monthly_quota", F.struct("valid_from", "quota_id")).alias("monthly_quota")))
    following = F.lead("start").over(Window.partitionBy("employee_id").orderBy("start"))
    months = quotas.withColumn("stop", F.coalesce(F.add_months(following, -1), last)).where("monthly_quota is not null").select(
        "employee_id", "monthly_quota", F.explode(F.sequence("start", "stop", F.expr("INTERVAL 1 MONTH"))).alias("sale_month"))
    sold = (current_sales_of(raw_sale_records).groupBy("employee_id", month_start("sale_date").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum(as_money("amount")).cast("double").alias("amount")))
    amount = F.coalesce("amount", F.lit(0.0))
    return months.join(sold, ["employee_id", "sale_month"], "left").select(
        "employee_id", "sale_month", "monthly_quota", F.coalesce("sales", F.lit(0)).alias("sale_count"), amount.alias("monthly_amount"),
        percent(amount, "monthly_quota").alias("attainment_percent"))


YEAR_ENDS = (dt.date(2023, 12, 31), dt.date(2024, 12, 31), dt.date(2025, 12, 31))


def hire_cohort_retention_of(employees: DataFrame, changes: DataFrame, year_ends: tuple[dt.date, ...] = YEAR_ENDS) -> DataFrame:
    """Share of each hire year's employees still present at each year end.

    The hire year comes from an employee's first record with a valid hire date. Somebody is away while
    their last record is a delete. Each employee's records become one row with a flag for each year
    end, in an aggregation that combines before the shuffle.
    """
    order = F.struct("changed_at", "change_id")
    upto = lambda day: F.coalesce(F.col("changed_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz"), F.lit(True))
    people = employee_events(employees, changes).groupBy("employee_id").agg(
        F.min_by(F.year("hire_date"), F.when(F.col("hire_date").isNotNull(), order)).alias("hire_year"),
        *[F.coalesce(F.max_by("op", F.when(upto(day), order)) != "delete", F.lit(True)).alias(f"present{i}") for i, day in enumerate(year_ends)])
    counts = people.where("hire_year is not null").groupBy("hire_year").agg(
        F.count(F.lit(1)).alias("cohort_size"), *[F.count_if(f"present{i}").alias(f"present{i}") for i in range(len(year_ends))])
    each = F.inline(F.array(*[F.struct(F.lit(day).alias("year_end"), F.col(f"present{i}").alias("present_count")) for i, day in enumerate(year_ends)]))
    return counts.select("hire_year", "cohort_size", each).where(F.year("year_end") >= F.col("hire_year")).select(
        "hire_year", "year_end", "cohort_size", "present_count", percent("present_count", "cohort_size").alias("retention_percent"))


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def seller_record_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_record_at_sale_of(read_raw(spark, data_dir, "sale_records"), load_employees(spark, data_dir),
                                    load_employee_changes(spark, data_dir))


def quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota_attainment_of(read_raw(spark, data_dir, "sales_quotas"), read_raw(spark, data_dir, "sale_records"))


def hire_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return hire_cohort_retention_of(load_employees(spark, data_dir), load_employee_changes(spark, data_dir))
