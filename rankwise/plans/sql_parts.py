"""Shared pieces of the reference SQL (DuckDB dialect) that tests compare the jobs with.

The raw tables are visible under their own names: employees, sale_records and
employee_changes. Types are cast to what the Spark jobs return.
"""


def strict_date(column: str) -> str:
    """DuckDB form of ``parse_date``: exactly yyyy-MM-dd naming a real day, else NULL."""
    return (f"CASE WHEN length({column}) = 10 AND regexp_full_match({column}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({column}, '%Y-%m-%d') AS DATE) END")


MONEY = "CAST(amount AS DECIMAL(38,2))"


def percent_change_2dp(current: str, previous: str) -> str:
    """(current - previous) / previous * 100 rounded half away from zero to 2 places,
    computed exactly on integer cents; 0 when previous is NULL."""
    n = f"((CAST(round({current} * 100) AS HUGEINT) - CAST(round({previous} * 100) AS HUGEINT)) * 10000)"
    d = f"NULLIF(CAST(round({previous} * 100) AS HUGEINT), 0)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return f"CASE WHEN {previous} IS NULL THEN CAST(0 AS DOUBLE) ELSE CAST({q} AS DOUBLE) / 100 END"

# Typed staff rows.
EMPLOYEES_TYPED = f"""employees_t AS (
  SELECT employee_id, employee_name, department, salary, {strict_date('hire_date')} AS hire_date
  FROM employees)"""

# Current sales: each sale_id once, from its latest received row, date parsed.
CURRENT_SALES = f"""sales_t AS (
  SELECT sale_id, employee_id, {strict_date('sale_date')} AS sale_date, amount, region,
         product_category, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC) AS rn
        FROM sale_records) WHERE rn = 1)"""

# Current sales joined to their seller.
JOINED_SALES = f"""{CURRENT_SALES},
joined_t AS (
  SELECT s.sale_id, s.employee_id, e.employee_name, e.department, s.sale_date, s.amount,
         s.region, s.product_category, {strict_date('e.hire_date')} AS hire_date, e.salary
  FROM sales_t s JOIN employees e ON s.employee_id = e.employee_id)"""

SELLER_ORDER = "PARTITION BY employee_id ORDER BY sale_date ASC NULLS FIRST, sale_id"

# Trend labels against the previous sale of the seller.
SALES_TREND_ROWS = f"""{JOINED_SALES},
lagged_t AS (SELECT *, lag(amount) OVER ({SELLER_ORDER}) AS previous_sale FROM joined_t),
trend_t AS (
  SELECT sale_id, employee_id, employee_name, sale_date, amount, previous_sale,
         CASE WHEN previous_sale IS NULL THEN 'First Sale'
              WHEN amount > previous_sale THEN 'Growth'
              WHEN amount < previous_sale THEN 'Decline' ELSE 'Stable' END AS sales_trend,
         {percent_change_2dp('amount', 'previous_sale')} AS growth_percentage
  FROM lagged_t)"""

# Staff events: the export row (no change, no time) and each distinct change.
EMPLOYEE_EVENTS = """changes_t AS (SELECT DISTINCT * FROM employee_changes),
events_t AS (
  SELECT employee_id, employee_name, department, salary, hire_date,
         CAST(NULL AS BIGINT) AS change_id, 'base' AS op, CAST(NULL AS TIMESTAMP) AS changed_at
  FROM employees
  UNION ALL
  SELECT employee_id, employee_name, department, salary, hire_date, change_id, op, changed_at
  FROM changes_t)"""
