"""Reference SQL (DuckDB) for the staff reports in ``staff.py``."""

from rankwise.plans.sql_parts import EMPLOYEES_TYPED, strict_date

DEPT_PAY_DESC = "PARTITION BY department ORDER BY salary DESC NULLS LAST"

LOAD_EMPLOYEES_SQL = f"""
SELECT employee_id, employee_name, department, salary, {strict_date('hire_date')} AS hire_date
FROM employees"""

DEPARTMENT_ROSTER_SQL = """
SELECT employee_id, employee_name, department, salary FROM employees
WHERE department = 'Sales' ORDER BY salary DESC NULLS LAST"""

COMPENSATION_SUMMARY_SQL = f"""
WITH {EMPLOYEES_TYPED}
SELECT employee_id, employee_name, department, salary,
       salary * CAST(0.1 AS DOUBLE) AS annual_bonus,
       salary + salary * CAST(0.1 AS DOUBLE) AS total_compensation,
       CAST(year(current_date) - year(hire_date) AS INTEGER) AS years_of_service
FROM employees_t"""

DEPARTMENT_STATS_SQL = """
SELECT department, COUNT(employee_id) AS employee_count, AVG(salary) AS average_salary,
       MAX(salary) AS max_salary, MIN(salary) AS min_salary,
       CAST(SUM(salary) AS BIGINT) AS total_salary_budget
FROM employees GROUP BY department ORDER BY average_salary DESC NULLS LAST"""

DEPARTMENT_AVG_MAX_SQL = """
SELECT department, AVG(salary) AS average_salary, MAX(salary) AS max_salary
FROM employees GROUP BY department"""

HIGH_EARNERS_SQL = """
SELECT employee_id, employee_name, department, salary FROM employees WHERE salary > 50000"""

HIRE_YEAR_COHORT_STATS_SQL = f"""
WITH {EMPLOYEES_TYPED}
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, COUNT(*) AS employee_count,
       AVG(salary) AS average_salary, MIN(salary) AS min_salary, MAX(salary) AS max_salary
FROM employees_t GROUP BY 1"""

NAMESAKE_EMPLOYEES_SQL = """
SELECT employee_name, COUNT(DISTINCT employee_id) AS employee_count,
       MIN(employee_id) AS min_employee_id, MAX(employee_id) AS max_employee_id
FROM employees WHERE employee_name IS NOT NULL
GROUP BY employee_name HAVING COUNT(DISTINCT employee_id) >= 2"""

EMPLOYEES_WITHOUT_SALES_SQL = """
SELECT employee_id, employee_name, department, salary FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM sale_records s WHERE s.employee_id = e.employee_id)"""

SALARY_RANKINGS_SQL = f"""
WITH {EMPLOYEES_TYPED}
SELECT employee_id, employee_name, department, salary, hire_date,
       CAST(row_number() OVER ({DEPT_PAY_DESC}, employee_id) AS INTEGER) AS row_number,
       CAST(rank() OVER ({DEPT_PAY_DESC}) AS INTEGER) AS salary_rank,
       CAST(dense_rank() OVER ({DEPT_PAY_DESC}) AS INTEGER) AS dense_rank
FROM employees_t"""

SALARY_QUARTILES_SQL = f"""
SELECT employee_id, employee_name, department, salary,
       CAST(ntile(4) OVER ({DEPT_PAY_DESC}, employee_id) AS INTEGER) AS salary_quartile
FROM employees"""

SALARY_NEIGHBORS_SQL = """
WITH n AS (
  SELECT employee_id, employee_name, department, salary,
    lag(salary) OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST, employee_id) AS previous_salary,
    lead(salary) OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST, employee_id) AS next_salary
  FROM employees)
SELECT employee_id, employee_name, department, salary, previous_salary, next_salary,
       CASE WHEN previous_salary IS NULL THEN 0 ELSE salary - previous_salary END AS salary_growth,
       CASE WHEN next_salary IS NULL THEN 0 ELSE next_salary - salary END AS salary_decline
FROM n"""

SALARY_EXTREMES_SQL = """
WITH x AS (
  SELECT employee_id, employee_name, department, salary,
    first_value(salary) OVER w AS department_min, last_value(salary) OVER w AS department_max
  FROM employees
  WINDOW w AS (PARTITION BY department ORDER BY salary ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT employee_id, employee_name, department, salary, department_min, department_max,
       salary - department_min AS diff_from_min,
       CAST(salary AS DOUBLE) / NULLIF(department_max, 0) * 100 AS percent_of_max
FROM x"""

_PEER = f"""
  SELECT employee_id, employee_name, department, salary,
    CAST(rank() OVER ({DEPT_PAY_DESC}) AS INTEGER) AS dept_rank,
    AVG(salary) OVER (PARTITION BY department) AS dept_avg_salary,
    MAX(salary) OVER (PARTITION BY department) AS dept_max_salary,
    MIN(salary) OVER (PARTITION BY department) AS dept_min_salary
  FROM employees"""

SALARY_PEER_COMPARISON_SQL = f"""
WITH p AS ({_PEER})
SELECT employee_id, employee_name, department, salary, dept_rank, dept_avg_salary,
       dept_max_salary, dept_min_salary, salary - dept_avg_salary AS diff_from_avg,
       CAST(salary AS DOUBLE) / NULLIF(dept_max_salary, 0) * 100 AS percent_of_max,
       salary / NULLIF(dept_avg_salary, 0) AS salary_ratio
FROM p"""

_TIERS = f"""
  SELECT employee_id, employee_name, department, salary, dept_rank,
    CASE dept_rank WHEN 1 THEN 'Gold Bonus: 20%' WHEN 2 THEN 'Silver Bonus: 15%'
                   WHEN 3 THEN 'Bronze Bonus: 10%' ELSE 'Standard Bonus: 5%' END AS bonus_tier,
    CASE dept_rank WHEN 1 THEN salary * CAST(0.20 AS DOUBLE) WHEN 2 THEN salary * CAST(0.15 AS DOUBLE)
                   WHEN 3 THEN salary * CAST(0.10 AS DOUBLE) ELSE salary * CAST(0.05 AS DOUBLE) END AS bonus_amount
  FROM (SELECT *, CAST(rank() OVER ({DEPT_PAY_DESC}) AS INTEGER) AS dept_rank FROM employees)"""

BONUS_TIERS_SQL = _TIERS

DEPARTMENT_BONUS_BUDGET_SQL = f"""
SELECT department, bonus_tier, COUNT(*) AS employee_count,
       CAST(SUM(CAST(bonus_amount AS DECIMAL(38,6))) AS DOUBLE) AS bonus_total
FROM ({_TIERS}) GROUP BY department, bonus_tier"""

DEPARTMENT_SALARY_GAPS_SQL = """
SELECT department, COUNT(*) AS employee_count,
       CAST(COALESCE(MAX(salary - prev), 0) AS INTEGER) AS max_gap
FROM (SELECT department, salary,
        lag(salary) OVER (PARTITION BY department ORDER BY salary, employee_id) AS prev
      FROM employees WHERE salary IS NOT NULL)
GROUP BY department"""

COMPANY_SALARY_RANK_SQL = """
SELECT employee_id, salary,
  CAST(rank() OVER (ORDER BY salary DESC NULLS LAST) AS INTEGER) AS company_rank,
  CAST(dense_rank() OVER (ORDER BY salary DESC NULLS LAST) AS INTEGER) AS company_dense_rank,
  CAST(ntile(100) OVER (ORDER BY salary DESC NULLS LAST, employee_id) AS INTEGER) AS pay_percentile
FROM employees"""

EMPLOYEES_QUALITY_REPORT_SQL = f"""
WITH names AS (
  SELECT employee_name, COUNT(DISTINCT employee_id) AS ids, COUNT(*) AS n
  FROM employees WHERE employee_name IS NOT NULL GROUP BY employee_name)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS metric, COUNT(*) AS value FROM employees
  UNION ALL SELECT 'null_name', COUNT(*) FILTER (WHERE employee_name IS NULL) FROM employees
  UNION ALL SELECT 'padded_name', COUNT(*) FILTER (WHERE employee_name <> trim(employee_name)) FROM employees
  UNION ALL SELECT 'null_department', COUNT(*) FILTER (WHERE department IS NULL) FROM employees
  UNION ALL SELECT 'null_salary', COUNT(*) FILTER (WHERE salary IS NULL) FROM employees
  UNION ALL SELECT 'zero_salary', COUNT(*) FILTER (WHERE salary = 0) FROM employees
  UNION ALL SELECT 'null_hire_date', COUNT(*) FILTER (WHERE hire_date IS NULL) FROM employees
  UNION ALL SELECT 'bad_hire_date', COUNT(*) FILTER (
      WHERE hire_date IS NOT NULL AND ({strict_date('hire_date')}) IS NULL) FROM employees
  UNION ALL SELECT 'shared_name_rows', COALESCE(SUM(n) FILTER (WHERE ids >= 2), 0) FROM names)"""

SALARY_RANKINGS_SORTED_SQL = SALARY_RANKINGS_SQL + """
ORDER BY department ASC NULLS FIRST, salary DESC NULLS LAST, employee_id"""

SALARY_QUARTILES_SORTED_SQL = SALARY_QUARTILES_SQL + """
ORDER BY department ASC NULLS FIRST, salary_quartile, salary DESC NULLS LAST, employee_id"""

DEPARTMENT_PAY_BANDS_SQL = """
WITH bands AS (
    SELECT department, CAST(floor(salary / 10000.0) * 10000 AS BIGINT) AS band_start, count(*) AS employee_count
    FROM employees GROUP BY ALL)
SELECT department, band_start, employee_count,
       employee_count * 100.0::DOUBLE / sum(employee_count) OVER (PARTITION BY department) AS percent_of_department,
       employee_count * 100.0::DOUBLE / sum(employee_count) OVER () AS percent_of_company
FROM bands
"""

BONUS_PLAN_COMPARISON_SQL = """
WITH ranked AS (
    SELECT department, salary, rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS r FROM employees),
costs AS (
    SELECT 'ranked' AS plan, department, salary,
           CASE r WHEN 1 THEN 20 WHEN 2 THEN 15 WHEN 3 THEN 10 ELSE 5 END AS rate FROM ranked
    UNION ALL SELECT 'flat', department, salary, 10 FROM ranked)
SELECT plan, department, count(*) AS employee_count,
       sum(salary::BIGINT * rate) / 100.0::DOUBLE AS bonus_total,
       sum(salary::BIGINT * rate)::DOUBLE / nullif(sum(salary::BIGINT), 0) AS percent_of_pay
FROM costs GROUP BY plan, department
"""
