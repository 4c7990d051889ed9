"""Reference SQL (DuckDB) for the reports in ``pay.py``."""

from rankwise.plans.sql_parts import EMPLOYEES_TYPED

EXPECTED_PAY_SQL = f"""
WITH {EMPLOYEES_TYPED},
reports AS (SELECT manager_id, count(*) AS n FROM reporting_lines WHERE manager_id <> employee_id GROUP BY 1),
staff AS (
  SELECT e.employee_id, e.department, e.salary, CAST(year(e.hire_date) AS INTEGER) AS hire_year, coalesce(r.n, 0) AS direct_reports
  FROM employees_t e LEFT JOIN reports r ON r.manager_id = e.employee_id WHERE e.salary IS NOT NULL AND e.hire_date IS NOT NULL),
around AS (
  SELECT *, avg(salary) OVER d AS mean_salary, salary - avg(salary) OVER d AS s, hire_year - avg(hire_year) OVER d AS y,
         direct_reports - avg(direct_reports) OVER d AS r FROM staff WINDOW d AS (PARTITION BY department)),
sums AS (SELECT sum(y * y) AS yy, sum(y * r) AS yr, sum(r * r) AS rr, sum(y * s) AS ys, sum(r * s) AS rs FROM around),
factors AS (SELECT (ys * rr - rs * yr) / (yy * rr - yr * yr) AS by_year, (rs * yy - ys * yr) / (yy * rr - yr * yr) AS by_report FROM sums)
SELECT employee_id, department, salary, hire_year, direct_reports, mean_salary + y * by_year + r * by_report AS expected_salary,
       round(salary - (mean_salary + y * by_year + r * by_report), 2) AS difference
FROM around, factors"""

ANONYMOUS_STAFF_EXTRACT_SQL = f"""
WITH {EMPLOYEES_TYPED},
staff AS (SELECT department, CAST(year(hire_date) AS INTEGER) AS hire_year, salary FROM employees_t),
counted AS (SELECT *, count(*) OVER (PARTITION BY department, hire_year) AS n FROM staff),
left_over AS (SELECT *, count(*) OVER (PARTITION BY department) AS m FROM counted WHERE n < 5),
rest AS (SELECT *, count(*) OVER () AS r FROM left_over WHERE m < 5)
SELECT department, hire_year, salary FROM counted WHERE n >= 5
UNION ALL SELECT department, NULL, salary FROM left_over WHERE m >= 5
UNION ALL SELECT NULL, NULL, salary FROM rest WHERE r >= 5"""
