"""Reference SQL (DuckDB) for the change-feed reports in ``changes.py``."""

from rankwise.plans.sql_parts import EMPLOYEE_EVENTS, strict_date

LOAD_EMPLOYEE_CHANGES_SQL = f"""
SELECT change_id, employee_id, op, employee_name, department, salary,
       {strict_date('hire_date')} AS hire_date, changed_at
FROM (SELECT DISTINCT * FROM employee_changes)"""

EMPLOYEE_MASTER_UPSERT_SQL = f"""
WITH {EMPLOYEE_EVENTS},
w AS (SELECT *, row_number() OVER (PARTITION BY employee_id
        ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) AS r FROM events_t)
SELECT employee_id, employee_name, department, salary, {strict_date('hire_date')} AS hire_date,
       change_id AS last_change_id
FROM w WHERE r = 1 AND op <> 'delete'"""

EMPLOYEE_SALARY_HISTORY_SQL = f"""
WITH {EMPLOYEE_EVENTS},
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY employee_id
        ORDER BY changed_at ASC NULLS FIRST, change_id ASC NULLS FIRST) AS valid_to FROM events_t)
SELECT employee_id, change_id, salary, department, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v WHERE op <> 'delete'"""

# Brute force: every employee's state at every month end, by the latest event at or
# before 23:59:59.999999 of the month's last day.
DEPARTMENT_MONTHLY_HEADCOUNT_SQL = f"""
WITH {EMPLOYEE_EVENTS},
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end,
         CAST(last_day(m) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS cutoff
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m)),
state AS (
  SELECT mo.month_end, ev.*, row_number() OVER (PARTITION BY mo.month_end, ev.employee_id
           ORDER BY ev.changed_at DESC NULLS LAST, ev.change_id DESC NULLS LAST) AS r
  FROM months mo JOIN events_t ev ON ev.changed_at IS NULL OR ev.changed_at <= mo.cutoff)
SELECT month_end, department, COUNT(*) AS headcount, CAST(SUM(salary) AS BIGINT) AS salary_total
FROM state WHERE r = 1 AND op <> 'delete' GROUP BY month_end, department"""

EMPLOYEE_CHANGES_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM employee_changes),
ties AS (SELECT employee_id, changed_at, COUNT(*) AS n FROM d GROUP BY employee_id, changed_at)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS metric, COUNT(*) AS value FROM employee_changes
  UNION ALL SELECT 'distinct_change_ids', COUNT(DISTINCT change_id) FROM d
  UNION ALL SELECT 'repeated_rows', (SELECT COUNT(*) FROM employee_changes) - (SELECT COUNT(*) FROM d)
  UNION ALL SELECT 'deletes', COUNT(*) FILTER (WHERE op = 'delete') FROM d
  UNION ALL SELECT 'new_ids', COUNT(DISTINCT employee_id) FILTER (WHERE employee_id NOT IN
      (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)) FROM d
  UNION ALL SELECT 'tied_changes', COALESCE(SUM(n) FILTER (WHERE n >= 2), 0) FROM ties
  UNION ALL SELECT 'null_department', COUNT(*) FILTER (WHERE op = 'upsert' AND department IS NULL) FROM d
  UNION ALL SELECT 'null_salary', COUNT(*) FILTER (WHERE op = 'upsert' AND salary IS NULL) FROM d
  UNION ALL SELECT 'bad_hire_date', COUNT(*) FILTER (WHERE op = 'upsert' AND hire_date IS NOT NULL
      AND ({strict_date('hire_date')}) IS NULL) FROM d)"""
