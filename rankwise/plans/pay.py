"""Pay data for analysts: pay that stands out, and an extract that singles nobody out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.sources.tables import load_employees, read_raw

#: Years are counted from here, which keeps their squares small.
BASE_YEAR = 2000


def expected_pay_of(employees: DataFrame, reporting_lines: DataFrame) -> DataFrame:
    """Everyone's salary against what department, year of hire and number of direct reports lead one to expect.

    Least squares with a constant for each department and one factor each for the year and the
    reports. The constants drop out of the sums of products around the department means, which one
    aggregation gives, so that two factors remain to be solved for. Employees without salary or a valid
    hire date are left out.
    """
    reports = (reporting_lines.where("manager_id != employee_id").groupBy(F.col("manager_id").alias("employee_id"))
               .agg(F.count(F.lit(1)).alias("direct_reports")))
    staff = employees.where("salary is not null and hire_date is not null").join(reports, "employee_id", "left").select(
        "employee_id", "department", "salary", F.year("hire_date").alias("hire_year"), F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"))
    of = {"year": F.col("hire_year").cast("long") - BASE_YEAR, "reports": F.col("direct_reports"), "salary": F.col("salary").cast("long")}
    pairs = [("year", "year"), ("year", "reports"), ("reports", "reports"), ("year", "salary"), ("reports", "salary")]
    exact = lambda value: F.sum(value.cast("decimal(38,0)"))
    sums = staff.groupBy("department").agg(F.count(F.lit(1)).alias("n"), *[exact(value).alias(name) for name, value in of.items()],
                                           *[exact(of[a] * of[b]).alias(f"{a}_{b}") for a, b in pairs])
    around = lambda a, b: (F.col(f"{a}_{b}") * F.col("n") - F.col(a) * F.col(b)).cast("double") / F.col("n")
    yy, yr, rr, ys, rs = [value or 0.0 for value in sums.agg(*[F.sum(around(a, b)) for a, b in pairs]).first()]
    # a factor that never varies within a department is 0; so is one of two that vary together
    scale = np.sqrt([yy or 1.0, rr or 1.0])
    year, by_report = np.linalg.lstsq(np.array([[yy, yr], [yr, rr]]) / np.outer(scale, scale), np.array([ys, rs]) / scale, rcond=1e-10)[0] / scale
    mean = lambda name: F.col(name).cast("double") / F.col("n")
    levels = sums.select(F.col("department").alias("of_department"), (mean("salary") - float(year) * mean("year") - float(by_report) * mean("reports")).alias("level"))
    expected = F.col("level") + float(year) * of["year"] + float(by_report) * of["reports"]
    return staff.join(levels, F.col("department").eqNullSafe(F.col("of_department"))).select(
        "employee_id", "department", "salary", "hire_year", "direct_reports", expected.alias("expected_salary"),
        F.round(F.col("salary") - expected, 2).alias("difference"))


def anonymous_staff_extract_of(employees: DataFrame, k: int = 5) -> DataFrame:
    """Salaries with department and year of hire as far as at least ``k`` employees share them.

    Who shares both with fewer is released with the department alone, then with neither, and not at all if
    fewer than ``k`` are left. What is released follows from the number of employees of each department and year. Rows
    come in the order of their values, which tells nothing about the people.
    """
    staff = employees.select("department", F.year("hire_date").alias("hire_year"), "salary")
    counts = staff.groupBy("department", "hire_year").agg(F.count(F.lit(1)).alias("n"))
    left = counts.where(F.col("n") < k).groupBy("department").agg(F.sum("n").alias("left"))
    rest = left.where(F.col("left") < k).select(F.coalesce(F.sum("left"), F.lit(0))).scalar()
    known = counts.join(left.withColumnRenamed("department", "of"), F.col("department").eqNullSafe(F.col("of")), "left")
    both, department = F.col("n") >= k, (F.col("n") >= k) | (F.col("left") >= k)
    released = known.where(department | (rest >= k)).select(
        F.col("department").alias("key_department"), F.col("hire_year").alias("key_year"),
        F.when(department, F.col("department")).alias("shown_department"), F.when(both, F.col("hire_year")).alias("shown_year"))
    same = F.col("department").eqNullSafe(F.col("key_department")) & F.col("hire_year").eqNullSafe(F.col("key_year"))
    return (staff.join(released, same).select(F.col("shown_department").alias("department"), F.col("shown_year").alias("hire_year"), "salary")
            .orderBy("department", "hire_year", "salary"))


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def expected_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_pay_of(load_employees(spark, data_dir), read_raw(spark, data_dir, "reporting_lines"))


def anonymous_staff_extract(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return anonymous_staff_extract_of(load_employees(spark, data_dir), k)
