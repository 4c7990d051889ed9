"""Reports along the reporting lines: broken lines, team totals and pay within teams.

``reporting_lines`` names the manager of every employee. Some lines are broken: a manager may be
missing, unknown, the employee themselves, or somebody further down the same line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.numeric import as_money, percent
from rankwise.operators.current import current_sales
from rankwise.operators.groups import attach_group_stats
from rankwise.operators.hierarchy import line_ends, sums_below
from rankwise.sources.tables import load_employees, read_raw


def reporting_line_check_of(reporting_lines: DataFrame) -> DataFrame:
    """Level and top manager of every employee, or what is wrong with the line above them.

    ``linked``: the line ends at somebody without a manager; ``unknown_manager``: it ends at an id
    without a row; ``loop``: it comes back to somebody already passed.
    """
    ends = line_ends(reporting_lines, "employee_id", "manager_id").where("known")
    status = F.when(F.col("loop").isNotNull(), "loop").when(F.col("top_known"), "linked").otherwise("unknown_manager")
    linked = status == "linked"
    return ends.select(F.col("node").alias("employee_id"), status.alias("status"),
                       F.when(linked, F.col("level")).alias("level"), F.when(linked, F.col("top")).alias("top_id"))


def team_sales_rollup_of(reporting_lines: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Size and sales of everyone below each manager, through all levels.

    Sales are added up per seller first. A manager's own sales don't count, nobody counts twice,
    and a manager without a row of their own still has a team.
    """
    sellers = current_sales(raw_sale_records).groupBy(F.col("employee_id").alias("node")).agg(
        F.count(F.lit(1)).alias("sales"), F.count("amount").alias("known_amounts"), F.sum(as_money("amount")).alias("amount"))
    ends = line_ends(reporting_lines, "employee_id", "manager_id")
    totals = sums_below(ends.where("known").select("node").join(sellers, "node", "left").withColumn("employee", F.lit(1).cast("long")), ends, {
        "team_size": F.col("employee"), "selling_members": F.when(F.col("sales") > 0, F.lit(1).cast("long")),
        "sale_count": F.col("sales"), "known_amounts": F.col("known_amounts"), "amount": F.col("amount")})
    direct = (reporting_lines.where("manager_id is not null and manager_id != employee_id")
              .groupBy(F.col("manager_id").alias("node")).agg(F.count(F.lit(1)).alias("direct_reports")))
    return totals.where("team_size > 0").join(direct, "node", "left").select(
        F.col("node").alias("manager_id"), F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"), "team_size",
        "selling_members", "sale_count", F.when(F.col("known_amounts") > 0, F.col("amount").cast("double")).alias("team_amount"))


def pay_against_team_of(employees: DataFrame, reporting_lines: DataFrame) -> DataFrame:
    """Each employee's pay against their manager's and the mean of all who report to that manager.

    The staff table is joined to itself, once for the employee and once for the manager. A manager
    without a staff row, or without a salary, gives NULL.
    """
    staff, managers, lines = employees.alias("staff"), employees.alias("manager"), reporting_lines.alias("line")
    members = lines.where("manager_id != employee_id").join(staff, F.col("line.employee_id") == F.col("staff.employee_id")).select(
        "line.employee_id", "line.manager_id", "staff.salary")
    team = attach_group_stats(members, ["manager_id"], {
        "team_size": F.count(F.lit(1)), "team_avg_salary": F.avg("salary")}).alias("member")
    return team.join(managers, F.col("member.manager_id") == F.col("manager.employee_id"), "left").select(
        "member.employee_id", "member.manager_id", "member.salary", F.col("manager.salary").alias("manager_salary"),
        "team_size", "team_avg_salary", (F.col("member.salary") - F.col("team_avg_salary")).alias("diff_from_team"),
        percent("member.salary", "manager.salary").alias("percent_of_manager"))


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def reporting_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_line_check_of(read_raw(spark, data_dir, "reporting_lines"))


def team_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_sales_rollup_of(read_raw(spark, data_dir, "reporting_lines"), read_raw(spark, data_dir, "sale_records"))


def pay_against_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_against_team_of(load_employees(spark, data_dir), read_raw(spark, data_dir, "reporting_lines"))
