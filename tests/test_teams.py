"""Reporting lines worked by hand and, for random ones, by walking every line step by step."""

import random

from pyspark.sql import functions as F

from rankwise.operators import hierarchy
from rankwise.plans import teams

LINES = "employee_id long, manager_id long"
SALES = "sale_id long, employee_id long, sale_date string, amount double, region string, product_category string, received_at timestamp_ntz"


def walked(lines):
    """{employee: (those passed on the way up, where the line ends, whether it comes back)}"""
    found = {}
    for start in lines:
        passed, at = [start], lines[start]
        while at in lines and at not in passed:
            passed.append(at)
            at = lines[at]
        found[start] = (passed, at, at in passed)
    return found


def test_random_lines(spark):
    rng = random.Random(4)
    lines = {i: rng.choice([None, 900, i, *range(i)] if i % 9 else range(60)) if i else None for i in range(60)}
    lines |= {i: i - 1 for i in range(100, 170)} | {100: 169}            # a loop of 70
    lines |= {i: i - 1 for i in range(200, 300)} | {200: None, 301: 150}  # a line of 100, and one below the loop
    table = spark.createDataFrame(list(lines.items()), LINES).repartition(5)
    paths = walked(lines)
    for r in teams.reporting_line_check_of(table).collect():
        passed, end, looped = paths[r.employee_id]
        want = ("loop", None, None) if looped else ("unknown_manager", None, None) if end is not None else ("linked", len(passed) - 1, passed[-1])
        assert (r.status, r.level, r.top_id) == want, r
    below = {m: {e for e, (passed, end, _) in paths.items() if m in [*passed, end] and e != m} for m in {*lines, 900}}
    ends = hierarchy.line_ends(table, "employee_id", "manager_id")
    own = ends.where("known").select("node", (F.col("node") * F.col("node")).alias("square"))
    got = {r.node: r.total for r in hierarchy.sums_below(own, ends, {"total": F.col("square")}).collect()}
    assert got == {m: sum(e * e for e in team) for m, team in below.items()}


def test_team_sales(spark):
    """1 leads 2 and 3; 3 leads 4 and herself is led by 4: a loop. 5 is led by 9, who has no row."""
    lines = spark.createDataFrame([(1, None), (2, 1), (3, 4), (4, 3), (5, 9), (6, 6), (7, 4)], LINES)
    sales = spark.sql("""SELECT id AS sale_id, seller AS employee_id, '' AS sale_date, amount, '' AS region, '' AS product_category,
                         CAST(at AS timestamp_ntz) AS received_at FROM VALUES
        (1L, 2L, 5D, '2024-01-01'), (1L, 2L, 7D, '2024-01-02'), (2L, 3L, 1.1D, '2024-01-01'), (3L, 4L, 2.2D, '2024-01-01'),
        (4L, 5L, NULL, '2024-01-01'), (5L, NULL, 9D, '2024-01-01'), (6L, 6L, 8D, '2024-01-01') AS t(id, seller, amount, at)""")
    got = {r.manager_id: tuple(r)[1:] for r in teams.team_sales_rollup_of(lines, sales).collect()}
    assert got == {1: (1, 1, 1, 1, 7.0), 3: (1, 2, 1, 1, 2.2), 4: (2, 2, 1, 1, 1.1), 9: (1, 1, 1, 1, None)}


def test_pay_within_teams(spark):
    """2, 3 and 4 report to 1; 4 has no salary; 5 reports to somebody without a staff row, 6 to herself."""
    lines = spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 1), (5, 9), (6, 6), (8, 1)], LINES)
    staff = spark.createDataFrame([(1, 200), (2, 100), (3, 50), (4, None), (5, 70), (6, 10)], "employee_id long, salary int")
    got = {r.employee_id: tuple(r)[1:] for r in teams.pay_against_team_of(staff, lines).collect()}
    assert got == {2: (1, 100, 200, 3, 75.0, 25.0, 50.0), 3: (1, 50, 200, 3, 75.0, -25.0, 25.0),
                   4: (1, None, 200, 3, 75.0, None, None), 5: (9, 70, None, 1, 70.0, 0.0, None)}


def test_no_lines(spark):
    empty = spark.createDataFrame([], LINES)
    assert teams.reporting_line_check_of(empty).count() == 0
    assert teams.team_sales_rollup_of(empty, spark.createDataFrame([], SALES)).count() == 0
