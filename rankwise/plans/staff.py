"""Staff reports: rosters, pay statistics, pay rankings within departments, bonuses.

Each report is a transform of the typed ``employees`` frame (``*_of``) plus a job of
``(spark, data_dir)`` that loads the raw export and runs it. Departments are compared
exactly as stored, and a NULL department is a group of its own. Ordered per-department
work goes through ``ordered_columns`` so that a department holding a third of the staff
is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.labels import (BONUS_TIERS, DEFAULT_BONUS_TIER, bonus_amount,
                                       bonus_tier)
from rankwise.functions.numeric import percent, ratio
from rankwise.operators.groups import attach_group_stats
from rankwise.operators.metrics import count_where, metrics_table
from rankwise.operators.ordered import asc, desc, ordered_columns
from rankwise.operators.value_ranks import with_value_rank
from rankwise.functions.dates import is_bad_date
from rankwise.sources.tables import load_employees, read_raw

ROSTER_COLUMNS = ["employee_id", "employee_name", "department", "salary"]
BY_PAY = [desc("salary", nulls_last=True)]
BY_ID = [asc("employee_id")]


# ---------------------------------------------------------------- simple reports

def department_roster_of(employees: DataFrame, department: str = "Sales") -> DataFrame:
    """One department's staff, highest paid first (exact match on the department)."""
    return (employees.where(F.col("department") == F.lit(department))
            .select(*ROSTER_COLUMNS).orderBy(F.col("salary").desc_nulls_last()))


def compensation_summary_of(employees: DataFrame, rate: float = 0.1,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Flat bonus, total pay and whole calendar years since hire."""
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    bonus = F.col("salary") * F.lit(float(rate))
    return employees.select(
        *ROSTER_COLUMNS, bonus.alias("annual_bonus"),
        (F.col("salary") + bonus).alias("total_compensation"),
        (F.year(today) - F.year("hire_date")).cast("int").alias("years_of_service"))


def department_stats_of(employees: DataFrame) -> DataFrame:
    """Headcount and pay statistics per department, highest average first."""
    return (employees.groupBy("department").agg(
        F.count("employee_id").alias("employee_count"),
        F.avg("salary").alias("average_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.sum("salary").cast("long").alias("total_salary_budget"))
        .orderBy(F.col("average_salary").desc_nulls_last()))


def department_avg_max_of(employees: DataFrame) -> DataFrame:
    """Mean and top pay per department (NULL department is its own group)."""
    return employees.groupBy("department").agg(
        F.avg("salary").alias("average_salary"), F.max("salary").alias("max_salary"))


def high_earners_of(employees: DataFrame, threshold: int = 50000) -> DataFrame:
    """Staff paid strictly above ``threshold``; the filter reaches the Parquet scan."""
    return employees.where(F.col("salary") > F.lit(threshold)).select(*ROSTER_COLUMNS)


def hire_year_cohort_stats_of(employees: DataFrame) -> DataFrame:
    """Headcount and pay statistics per calendar year of hire (invalid dates grouped)."""
    return employees.groupBy(F.year("hire_date").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.avg("salary").alias("average_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"))


def namesake_employees_of(employees: DataFrame) -> DataFrame:
    """Names (compared exactly) held by two or more employee ids."""
    return (employees.where(F.col("employee_name").isNotNull())
            .groupBy("employee_name").agg(
                F.count_distinct("employee_id").alias("employee_count"),
                F.min("employee_id").alias("min_employee_id"),
                F.max("employee_id").alias("max_employee_id"))
            .where(F.col("employee_count") >= 2))


def employees_without_sales_of(employees: DataFrame, sale_records: DataFrame) -> DataFrame:
    """Employees whose id appears in no sale message.

    Seller ids are reduced to distinct values first (map-side combined), so a seller
    with millions of messages costs one row before the anti join.
    """
    sellers = sale_records.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    return employees.join(sellers, "employee_id", "left_anti").select(*ROSTER_COLUMNS)


# ---------------------------------------------------------------- rankings

def salary_rankings_of(employees: DataFrame, by_pay: DataFrame | None = None) -> DataFrame:
    """row_number, rank and dense_rank by pay within the department (NULL pay last;
    row_number breaks ties by employee_id).

    Give ``staff_by_pay`` of the same employees as ``by_pay`` if another report needs it as well.
    """
    if by_pay is not None:
        return by_pay.select(*employees.columns, "row_number", F.col("dept_rank").alias("salary_rank"), "dense_rank")
    return ordered_columns(employees, ["department"], BY_PAY, BY_ID, row_number="row_number",
                           rank="salary_rank", dense_rank="dense_rank")


def salary_quartiles_of(employees: DataFrame, tiles: int = 4) -> DataFrame:
    """Pay quartile within the department; quartile 1 is the best paid."""
    out = ordered_columns(employees.select(*ROSTER_COLUMNS), ["department"], BY_PAY, BY_ID,
                          ntile=(tiles, "salary_quartile"))
    return out.select(*ROSTER_COLUMNS, "salary_quartile")


def salary_neighbors_of(employees: DataFrame) -> DataFrame:
    """Pay of the next lower and higher paid colleague and the gaps to them."""
    out = ordered_columns(employees.select(*ROSTER_COLUMNS), ["department"], [asc("salary")], BY_ID,
                          lag={"previous_salary": ("salary", 1)},
                          lead={"next_salary": ("salary", 1)})
    return out.select(
        *ROSTER_COLUMNS, "previous_salary", "next_salary",
        F.when(F.col("previous_salary").isNull(), F.lit(0))
        .otherwise(F.col("salary") - F.col("previous_salary")).alias("salary_growth"),
        F.when(F.col("next_salary").isNull(), F.lit(0))
        .otherwise(F.col("next_salary") - F.col("salary")).alias("salary_decline"))


def salary_extremes_of(employees: DataFrame) -> DataFrame:
    """Pay against the department's first and last salary in ascending order.

    With NULL sorted first, the first salary is NULL as soon as one salary is missing,
    otherwise the minimum; the last is the largest salary. Both are group aggregates,
    so no ordering is needed.
    """
    out = attach_group_stats(employees, ["department"], {
        "__min": F.min("salary"),
        "department_max": F.max("salary"),
        "__missing": F.count(F.lit(1)) - F.count("salary"),
    })
    dmin = F.when(F.col("__missing") == 0, F.col("__min"))
    return out.select(
        *ROSTER_COLUMNS, dmin.alias("department_min"), "department_max",
        (F.col("salary") - dmin).alias("diff_from_min"),
        percent("salary", "department_max").alias("percent_of_max"))


def _peer_stats(employees: DataFrame, extra: list[str] = (), **ranks: str) -> DataFrame:
    """Rank by pay plus department mean, max and min of non-null salaries.

    ``ranks`` names further ranks of ``ordered_columns``.
    """
    out = ordered_columns(employees.select(*ROSTER_COLUMNS, *extra), ["department"], BY_PAY, BY_ID,
                          rank="dept_rank",
                          group_sum={"__pay_sum": F.col("salary").cast("long")},
                          group_count={"__pay_n": "salary"},
                          group_max={"dept_max_salary": "salary"},
                          group_min={"dept_min_salary": "salary"}, **ranks)
    return out.withColumn("dept_avg_salary", ratio("__pay_sum", "__pay_n")).drop("__pay_sum", "__pay_n")


def staff_by_pay(employees: DataFrame) -> DataFrame:
    """Everyone with all ranks by pay and the department's figures, for reports that can share one ordering."""
    extra = [c for c in employees.columns if c not in ROSTER_COLUMNS]
    return _peer_stats(employees, extra, row_number="row_number", dense_rank="dense_rank")


def salary_peer_comparison_of(employees: DataFrame, extra: list[str] = (), by_pay: DataFrame | None = None) -> DataFrame:
    """Pay rank in the department and distance from the department mean, maximum and minimum.

    ``by_pay`` is as in ``salary_rankings_of``.
    """
    out = _peer_stats(employees, extra) if by_pay is None else by_pay
    return out.select(
        *ROSTER_COLUMNS, "dept_rank", "dept_avg_salary", "dept_max_salary", "dept_min_salary",
        (F.col("salary") - F.col("dept_avg_salary")).alias("diff_from_avg"),
        percent("salary", "dept_max_salary").alias("percent_of_max"),
        ratio("salary", "dept_avg_salary").alias("salary_ratio"), *extra)


def employee_bonuses_of(employees: DataFrame, by_pay: DataFrame | None = None) -> DataFrame:
    """The peer comparison of every employee with hire date, bonus tier and bonus amount.

    ``by_pay`` is as in ``salary_rankings_of``.
    """
    return salary_peer_comparison_of(employees, ["hire_date"], by_pay).select(
        "*", bonus_tier("dept_rank").alias("bonus_tier"), bonus_amount("dept_rank", "salary").alias("bonus_amount"))


def bonus_tiers_of(employees: DataFrame, tiers=BONUS_TIERS, default=DEFAULT_BONUS_TIER) -> DataFrame:
    """Bonus tier and amount from the pay rank in the department (ties share a tier).

    ``tiers`` lists (rank, label, share of pay); other ranks get the ``default`` (label, share).
    """
    out = with_value_rank(employees.select(*ROSTER_COLUMNS), ["department"], "salary", "dept_rank")
    return out.select(*ROSTER_COLUMNS, "dept_rank",
                      bonus_tier("dept_rank", tiers, default).alias("bonus_tier"),
                      bonus_amount("dept_rank", "salary", tiers, default).alias("bonus_amount"))


# Bonus plans to compare: rates by rank, and the rate of all other ranks.
BONUS_PLANS = {"ranked": ({1: 0.20, 2: 0.15, 3: 0.10}, 0.05), "flat": ({}, 0.10)}


def bonus_plan_comparison_of(employees: DataFrame, plans=None) -> DataFrame:
    """What each bonus plan would cost every department, in total and as a share of pay.

    Salaries are ranked and counted once; every plan reads the same small table of ranks.
    """
    ranked = with_value_rank(employees.select("department", "salary"), ["department"], "salary", "dept_rank")
    ranks = ranked.groupBy("department", "dept_rank", "salary").agg(F.count(F.lit(1)).alias("n"))
    rates = []
    for name, (by_rank, other) in (plans or BONUS_PLANS).items():
        rate = F.lit(other)
        for rank, share in by_rank.items():
            rate = F.when(F.col("dept_rank") == rank, F.lit(share)).otherwise(rate)
        rates.append(F.struct(F.lit(name).alias("plan"), rate.alias("rate")))
    bonus = (F.col("salary") * F.col("rate")).cast(BONUS_SUM_TYPE) * F.col("n")
    return ranks.select("*", F.inline(F.array(*rates))).groupBy("plan", "department").agg(
        F.sum("n").alias("employee_count"), F.sum(bonus).cast("double").alias("bonus_total"),
        F.sum(F.col("salary").cast("long") * F.col("n")).alias("__pay")).select(
        "plan", "department", "employee_count", "bonus_total", percent("bonus_total", "__pay").alias("percent_of_pay"))


def department_pay_bands_of(employees: DataFrame, width: int = 10000) -> DataFrame:
    """Headcount per department and pay band of ``width``, with shares of department and company.

    A salary on a boundary opens the higher band; unknown salaries form a band of their own.
    """
    band = (F.floor(F.col("salary") / F.lit(width)) * F.lit(width)).cast("long")
    bands = employees.groupBy("department", band.alias("band_start")).agg(F.count(F.lit(1)).alias("employee_count"))
    staff = F.sum("employee_count")  # over bands, of which there are few
    return bands.select("department", "band_start", "employee_count",
                        percent("employee_count", staff.over(Window.partitionBy("department"))).alias("percent_of_department"),
                        percent("employee_count", staff.over(Window.partitionBy())).alias("percent_of_company"))


# Bonus amounts summed at a fixed scale so the total does not depend on summation order.
BONUS_SUM_TYPE = "decimal(38,6)"


def department_bonus_budget_of(employees: DataFrame) -> DataFrame:
    """Employees and total bonus per department and bonus tier."""
    return bonus_tiers_of(employees).groupBy("department", "bonus_tier").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum(F.col("bonus_amount").cast(BONUS_SUM_TYPE)).cast("double").alias("bonus_total"))


def department_salary_gaps_of(employees: DataFrame) -> DataFrame:
    """Largest step between neighbouring salaries of a department (NULL pay ignored)."""
    paid = employees.where(F.col("salary").isNotNull()).select("employee_id", "department", "salary")
    out = ordered_columns(paid, ["department"], [asc("salary")], BY_ID,
                          lag={"__prev": ("salary", 1)})
    return out.groupBy("department").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.coalesce(F.max(F.col("salary") - F.col("__prev")), F.lit(0)).cast("int").alias("max_gap"))


def salary_rankings_sorted_of(employees: DataFrame) -> DataFrame:
    """Salary rankings in display order: department, then best paid first."""
    return salary_rankings_of(employees).orderBy(
        F.col("department").asc_nulls_first(), F.col("salary").desc_nulls_last(),
        F.col("employee_id"))


def salary_quartiles_sorted_of(employees: DataFrame) -> DataFrame:
    """Salary quartiles in display order: department, quartile, then best paid first."""
    return salary_quartiles_of(employees).orderBy(
        F.col("department").asc_nulls_first(), "salary_quartile", F.col("salary").desc_nulls_last(),
        "employee_id")


def company_salary_rank_of(employees: DataFrame) -> DataFrame:
    """Company-wide pay rank, dense rank and percentile bucket (1 = best paid).

    The whole company is one ordered group; ``ordered_columns`` spreads it over range
    blocks instead of a single-partition window.
    """
    out = ordered_columns(employees.select("employee_id", "salary"), [], BY_PAY, BY_ID,
                          rank="company_rank",
                          dense_rank="company_dense_rank", ntile=(100, "pay_percentile"))
    return out.select("employee_id", "salary", "company_rank", "company_dense_rank", "pay_percentile")


# ---------------------------------------------------------------- data quality

EMPLOYEE_METRICS = ["rows", "null_name", "padded_name", "null_department", "null_salary",
                    "zero_salary", "null_hire_date", "bad_hire_date", "shared_name_rows"]


def employees_quality_report_of(raw_employees: DataFrame) -> DataFrame:
    """Counts of each kind of dirt in the raw staff export, one row per metric."""
    name = F.col("employee_name")
    per_name = (raw_employees.where(name.isNotNull()).groupBy("employee_name")
                .agg(F.count_distinct("employee_id").alias("ids"), F.count(F.lit(1)).alias("n")))
    shared = per_name.select(F.sum(F.when(F.col("ids") >= 2, F.col("n")).otherwise(0))).scalar()
    row = raw_employees.agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(name.isNull()).alias("null_name"),
        count_where(name != F.trim(name)).alias("padded_name"),
        count_where(F.col("department").isNull()).alias("null_department"),
        count_where(F.col("salary").isNull()).alias("null_salary"),
        count_where(F.col("salary") == 0).alias("zero_salary"),
        count_where(F.col("hire_date").isNull()).alias("null_hire_date"),
        count_where(is_bad_date("hire_date")).alias("bad_hire_date"),
    ).withColumn("shared_name_rows", F.coalesce(shared, F.lit(0)))
    return metrics_table(row, EMPLOYEE_METRICS)


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def load_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff row under the declared schema, hire_date parsed strictly."""
    return load_employees(spark, data_dir)


def department_roster(spark: SparkSession, data_dir: str, department: str = "Sales") -> DataFrame:
    return department_roster_of(load_employees(spark, data_dir), department)


def compensation_summary(spark: SparkSession, data_dir: str, rate: float = 0.1,
                         as_of: dt.date | str | None = None) -> DataFrame:
    return compensation_summary_of(load_employees(spark, data_dir), rate, as_of)


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_stats_of(load_employees(spark, data_dir))


def department_avg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_avg_max_of(load_employees(spark, data_dir))


def high_earners(spark: SparkSession, data_dir: str, threshold: int = 50000) -> DataFrame:
    return high_earners_of(load_employees(spark, data_dir), threshold)


def hire_year_cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return hire_year_cohort_stats_of(load_employees(spark, data_dir))


def namesake_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return namesake_employees_of(load_employees(spark, data_dir))


def employees_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return employees_without_sales_of(load_employees(spark, data_dir),
                                      read_raw(spark, data_dir, "sale_records"))


def salary_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_rankings_of(load_employees(spark, data_dir))


def salary_rankings_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_rankings_sorted_of(load_employees(spark, data_dir))


def salary_quartiles_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_quartiles_sorted_of(load_employees(spark, data_dir))


def salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_quartiles_of(load_employees(spark, data_dir))


def salary_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_neighbors_of(load_employees(spark, data_dir))


def salary_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_extremes_of(load_employees(spark, data_dir))


def salary_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_peer_comparison_of(load_employees(spark, data_dir))


def bonus_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return bonus_tiers_of(load_employees(spark, data_dir))


def department_bonus_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_bonus_budget_of(load_employees(spark, data_dir))


def department_salary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_salary_gaps_of(load_employees(spark, data_dir))


def company_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_salary_rank_of(load_employees(spark, data_dir))


def employees_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return employees_quality_report_of(read_raw(spark, data_dir, "employees"))


def bonus_plan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return bonus_plan_comparison_of(load_employees(spark, data_dir))


def department_pay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_pay_bands_of(load_employees(spark, data_dir))
