"""Reference SQL (DuckDB) for the reports in ``teams.py``."""

from rankwise.plans.sql_parts import CURRENT_SALES

# Every place a line upward passes; a step that was taken before is not taken again.
PATHS = """RECURSIVE paths AS (
  SELECT employee_id, employee_id AS place, 0 AS level, [employee_id] AS passed, false AS again FROM reporting_lines
  UNION ALL
  SELECT p.employee_id, r.manager_id, p.level + 1, list_append(p.passed, r.manager_id), list_contains(p.passed, r.manager_id)
  FROM paths p JOIN reporting_lines r ON r.employee_id = p.place
  WHERE r.manager_id IS NOT NULL AND NOT p.again)"""

REPORTING_LINE_CHECK_SQL = f"""
WITH {PATHS},
ends AS (SELECT employee_id, max_by(place, level) AS place, max(level) AS level, bool_or(again) AS looped FROM paths GROUP BY 1),
named AS (
  SELECT e.*, CASE WHEN looped THEN 'loop' WHEN r.employee_id IS NULL THEN 'unknown_manager' ELSE 'linked' END AS status
  FROM ends e LEFT JOIN reporting_lines r ON r.employee_id = e.place)
SELECT employee_id, status, CASE WHEN status = 'linked' THEN level END AS level,
       CASE WHEN status = 'linked' THEN place END AS top_id
FROM named"""

TEAM_SALES_ROLLUP_SQL = f"""
WITH {PATHS},
{CURRENT_SALES},
sellers AS (SELECT employee_id, count(*) AS n, sum(CAST(amount AS DECIMAL(38,2))) AS amount FROM sales_t GROUP BY 1),
team AS (SELECT DISTINCT place AS manager_id, employee_id FROM paths WHERE place <> employee_id),
direct AS (SELECT manager_id, count(*) AS n FROM reporting_lines WHERE manager_id <> employee_id GROUP BY 1)
SELECT t.manager_id, CAST(coalesce(any_value(d.n), 0) AS BIGINT) AS direct_reports, count(*) AS team_size,
       count(s.employee_id) AS selling_members, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS sale_count,
       CAST(sum(s.amount) AS DOUBLE) AS team_amount
FROM team t LEFT JOIN sellers s USING (employee_id) LEFT JOIN direct d ON d.manager_id = t.manager_id
GROUP BY 1"""

PAY_AGAINST_TEAM_SQL = """
WITH members AS (
  SELECT r.employee_id, r.manager_id, e.salary FROM reporting_lines r JOIN employees e ON e.employee_id = r.employee_id
  WHERE r.manager_id <> r.employee_id),
team AS (
  SELECT *, count(*) OVER (PARTITION BY manager_id) AS team_size, avg(salary) OVER (PARTITION BY manager_id) AS team_avg_salary
  FROM members)
SELECT t.employee_id, t.manager_id, t.salary, m.salary AS manager_salary, team_size, team_avg_salary,
       t.salary - team_avg_salary AS diff_from_team, t.salary / NULLIF(m.salary, 0) * 100 AS percent_of_manager
FROM team t LEFT JOIN employees m ON m.employee_id = t.manager_id"""
