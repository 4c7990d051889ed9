"""Reference SQL (DuckDB) for the joined star schema of ``star.py``."""

from rankwise.plans.sql_parts import CURRENT_SALES, EMPLOYEE_EVENTS

SALES_STAR_SCHEMA_SQL = f"""
WITH {CURRENT_SALES}, {EMPLOYEE_EVENTS},
found AS (
  SELECT s.sale_id, v.employee_id, v.employee_name, v.department, v.salary, v.op
  FROM sales_t s JOIN events_t v ON v.employee_id = s.employee_id
   AND s.sale_date IS NOT NULL AND (v.changed_at IS NULL OR v.changed_at < s.sale_date + INTERVAL 1 DAY)
  QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY v.changed_at DESC NULLS LAST, v.change_id DESC NULLS LAST) = 1)
SELECT s.sale_id, s.sale_date, s.amount, s.region, s.product_category, f.employee_id, f.employee_name, f.department, f.salary
FROM sales_t s LEFT JOIN found f ON f.sale_id = s.sale_id AND f.op <> 'delete'"""
