"""Reference SQL (DuckDB) for the reports in ``corrections.py``."""

from rankwise.plans.sql_parts import CURRENT_SALES, MONEY


def labels(column: str) -> str:
    """Each spelling of a column with its label."""
    return f"""(
  WITH spellings AS (
    SELECT {column} AS raw, trim({column}, ' ') AS spelling, lower(replace(replace({column}, ' ', ''), '-', '')) AS key FROM sales_t),
  counted AS (SELECT key, spelling, count(*) AS n FROM spellings WHERE key <> '' GROUP BY 1, 2),
  chosen AS (SELECT key, spelling FROM counted QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, spelling) = 1)
  SELECT DISTINCT s.raw, c.spelling AS label FROM spellings s JOIN chosen c USING (key))"""


SALES_LABEL_CLEANUP_SQL = f"""
WITH {CURRENT_SALES}
SELECT s.sale_id, s.region AS raw_region, r.label AS region, s.product_category AS raw_category, c.label AS product_category
FROM sales_t s LEFT JOIN {labels('region')} r ON r.raw = s.region LEFT JOIN {labels('product_category')} c ON c.raw = s.product_category"""

MONTHLY_SALES_RESTATEMENT_SQL = f"""
WITH {CURRENT_SALES},
first_t AS (
  SELECT sale_id, amount AS first_amount, count(*) OVER (PARTITION BY sale_id) > 1 AS corrected,
         row_number() OVER (PARTITION BY sale_id ORDER BY received_at) AS rn
  FROM (SELECT DISTINCT * FROM sale_records)),
months AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS sale_count,
         count(*) FILTER (corrected) AS corrected_count,
         coalesce(sum(CAST(first_amount AS DECIMAL(38,2))), 0) AS f, coalesce(sum({MONEY}), 0) AS c
  FROM sales_t JOIN first_t USING (sale_id) WHERE rn = 1 AND sale_date IS NOT NULL GROUP BY 1)
SELECT sale_month, sale_count, corrected_count, CAST(f AS DOUBLE) AS first_amount, CAST(c AS DOUBLE) AS current_amount,
       CAST(c - f AS DOUBLE) AS change_amount, CAST(c - f AS DOUBLE) / NULLIF(CAST(f AS DOUBLE), 0) * 100 AS change_percent
FROM months"""

DOUBLE_ENTERED_SALES_SQL = f"""
WITH {CURRENT_SALES},
ordered AS (
  SELECT *, coalesce(sale_date - lag(sale_date) OVER same > 1, true) AS starts FROM sales_t
  WHERE employee_id IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
  WINDOW same AS (PARTITION BY employee_id, region, product_category, amount ORDER BY sale_date, sale_id)),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY employee_id, region, product_category, amount ORDER BY sale_date, sale_id) AS number
  FROM ordered)
SELECT min(sale_id) AS first_sale_id, employee_id, region, product_category, amount, min(sale_date) AS first_date,
       max(sale_date) AS last_date, count(*) AS sale_count, amount * (count(*) - 1) AS excess_amount
FROM numbered GROUP BY employee_id, region, product_category, amount, number HAVING count(*) > 1"""
