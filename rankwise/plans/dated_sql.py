"""Reference SQL (DuckDB) for the reports in ``dated.py``."""

from rankwise.plans.sql_parts import CURRENT_SALES, EMPLOYEE_EVENTS, MONEY, strict_date

SELLER_RECORD_AT_SALE_SQL = f"""
WITH {CURRENT_SALES}, {EMPLOYEE_EVENTS},
found AS (
  SELECT s.sale_id, s.employee_id, s.sale_date, s.amount, v.department, v.salary, v.change_id, v.op,
         row_number() OVER (PARTITION BY s.sale_id ORDER BY v.changed_at DESC NULLS LAST, v.change_id DESC NULLS LAST) AS rn
  FROM sales_t s JOIN events_t v ON v.employee_id = s.employee_id
   AND (v.changed_at IS NULL OR v.changed_at < s.sale_date + INTERVAL 1 DAY)
  WHERE s.sale_date IS NOT NULL)
SELECT sale_id, employee_id, sale_date, amount, department, salary, change_id FROM found WHERE rn = 1 AND op <> 'delete'"""

QUOTA_ATTAINMENT_SQL = f"""
WITH {CURRENT_SALES},
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS sale_month),
quotas AS (SELECT *, {strict_date('valid_from')} AS starts FROM sales_quotas),
in_force AS (
  SELECT q.employee_id, m.sale_month, q.monthly_quota,
         row_number() OVER (PARTITION BY q.employee_id, m.sale_month ORDER BY q.starts DESC, q.quota_id DESC) AS rn
  FROM months m JOIN quotas q ON q.starts <= m.sale_month),
sold AS (
  SELECT employee_id, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS n, sum({MONEY}) AS amount
  FROM sales_t GROUP BY 1, 2)
SELECT q.employee_id, q.sale_month, q.monthly_quota, coalesce(s.n, 0) AS sale_count,
       coalesce(CAST(s.amount AS DOUBLE), 0) AS monthly_amount,
       coalesce(CAST(s.amount AS DOUBLE), 0) / NULLIF(q.monthly_quota, 0) * 100 AS attainment_percent
FROM in_force q LEFT JOIN sold s ON s.employee_id = q.employee_id AND s.sale_month = q.sale_month
WHERE q.rn = 1 AND q.monthly_quota IS NOT NULL"""

HIRE_COHORT_RETENTION_SQL = f"""
WITH {EMPLOYEE_EVENTS},
versions AS (SELECT *, {strict_date('hire_date')} AS hired FROM events_t),
people AS (
  SELECT employee_id, CAST(year(hired) AS INTEGER) AS hire_year FROM versions WHERE hired IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) = 1),
ends AS (SELECT unnest([DATE '2023-12-31', DATE '2024-12-31', DATE '2025-12-31']) AS year_end),
last AS (
  SELECT v.employee_id, e.year_end, v.op FROM versions v JOIN ends e
    ON v.changed_at IS NULL OR v.changed_at < e.year_end + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY v.employee_id, e.year_end ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1)
SELECT p.hire_year, e.year_end, count(*) AS cohort_size, count(*) FILTER (coalesce(l.op, '') <> 'delete') AS present_count,
       count(*) FILTER (coalesce(l.op, '') <> 'delete') / count(*) * 100 AS retention_percent
FROM people p CROSS JOIN ends e LEFT JOIN last l ON l.employee_id = p.employee_id AND l.year_end = e.year_end
WHERE year(e.year_end) >= p.hire_year GROUP BY 1, 2"""
