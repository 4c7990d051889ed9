"""Reference SQL (DuckDB) for the sales reports in ``sales.py``."""

from rankwise.plans.sql_parts import (CURRENT_SALES, JOINED_SALES, MONEY, SALES_TREND_ROWS,
                                      SELLER_ORDER, percent_change_2dp, strict_date)

LOAD_SALE_RECORDS_SQL = f"""
SELECT sale_id, employee_id, {strict_date('sale_date')} AS sale_date, amount, region,
       product_category, received_at
FROM sale_records"""

SALE_RECORDS_DEDUP_SQL = f"""
WITH {CURRENT_SALES}
SELECT sale_id, employee_id, sale_date, amount, region, product_category, received_at FROM sales_t"""

SALES_WITH_KNOWN_AMOUNT_SQL = f"""
WITH {CURRENT_SALES}
SELECT sale_id, employee_id, amount FROM sales_t WHERE amount IS NOT NULL"""

ORPHAN_SALES_SQL = f"""
WITH {CURRENT_SALES}
SELECT sale_id, employee_id, sale_date, amount FROM sales_t s
WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = s.employee_id)"""

EMPLOYEE_SALES_SQL = f"""
WITH {JOINED_SALES}
SELECT sale_id, employee_id, employee_name, department, sale_date, amount, region, product_category
FROM joined_t ORDER BY amount DESC NULLS LAST"""

LATE_SALES_REPORT_SQL = f"""
SELECT DISTINCT sale_id, sale_date, received_at,
       CAST(CAST(received_at AS DATE) - sale_date AS INTEGER) AS days_late
FROM (SELECT sale_id, {strict_date('sale_date')} AS sale_date, received_at FROM sale_records)
WHERE sale_date IS NOT NULL AND received_at > CAST(sale_date AS TIMESTAMP) + INTERVAL 48 HOUR"""

SALES_BEFORE_HIRE_SQL = f"""
WITH {JOINED_SALES}
SELECT sale_id, employee_id, sale_date, hire_date FROM joined_t WHERE sale_date < hire_date"""

DAYS_TO_FIRST_SALE_SQL = f"""
WITH {JOINED_SALES}
SELECT employee_id, hire_date, MIN(sale_date) AS first_sale_date,
       CAST(MIN(sale_date) - hire_date AS INTEGER) AS days_to_first_sale
FROM joined_t WHERE sale_date IS NOT NULL AND hire_date IS NOT NULL
GROUP BY employee_id, hire_date"""

SALES_RUNNING_TOTALS_SQL = f"""
WITH {JOINED_SALES},
w AS (
  SELECT *,
    SUM({MONEY}) OVER ({SELLER_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rt,
    SUM({MONEY}) OVER ({SELLER_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ms,
    COUNT(amount) OVER ({SELLER_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mc,
    SUM({MONEY}) OVER (PARTITION BY employee_id) AS tot
  FROM joined_t)
SELECT sale_id, employee_id, employee_name, department, sale_date, amount, region, product_category,
       CAST(rt AS DOUBLE) AS running_total, CAST(ms AS DOUBLE) / NULLIF(mc, 0) AS moving_avg_3,
       CAST(tot AS DOUBLE) AS total_employee_sales,
       amount / NULLIF(CAST(tot AS DOUBLE), 0) * 100 AS percent_of_total
FROM w"""

SELLER_MOMENTUM_SQL = f"""
WITH {CURRENT_SALES}
SELECT sale_id, employee_id, sale_date, amount,
       CAST(SUM({MONEY}) OVER short AS DOUBLE) / NULLIF(COUNT(amount) OVER short, 0) AS short_avg,
       CAST(SUM({MONEY}) OVER long AS DOUBLE) / NULLIF(COUNT(amount) OVER long, 0) AS long_avg,
       MIN(amount) OVER long AS long_min, MAX(amount) OVER long AS long_max,
       first_value(amount) OVER seller AS first_amount, first_value(product_category) OVER seller AS first_category,
       last_value(amount) OVER seller AS last_amount, last_value(product_category) OVER seller AS last_category
FROM sales_t WHERE employee_id IS NOT NULL AND sale_date IS NOT NULL
WINDOW short AS ({SELLER_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       long AS ({SELLER_ORDER} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       seller AS ({SELLER_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

SALES_PERFORMANCE_SQL = f"""
WITH {JOINED_SALES},
p AS (
  SELECT *,
    rank() OVER (PARTITION BY region ORDER BY amount DESC NULLS LAST) AS regional_rank,
    rank() OVER (PARTITION BY product_category ORDER BY amount DESC NULLS LAST) AS category_rank,
    CAST(SUM({MONEY}) OVER (PARTITION BY employee_id, region) AS DOUBLE)
      / NULLIF(COUNT(amount) OVER (PARTITION BY employee_id, region), 0) AS employee_region_avg,
    CAST(SUM({MONEY}) OVER (PARTITION BY region) AS DOUBLE)
      / NULLIF(COUNT(amount) OVER (PARTITION BY region), 0) AS regional_avg
  FROM joined_t)
SELECT sale_id, employee_id, employee_name, region, product_category, amount,
       CAST(regional_rank AS INTEGER) AS regional_rank, CAST(category_rank AS INTEGER) AS category_rank,
       employee_region_avg, regional_avg, amount - regional_avg AS performance_vs_region
FROM p"""

SALES_TREND_SQL = f"""
WITH {SALES_TREND_ROWS}
SELECT sale_id, employee_id, employee_name, sale_date, amount, previous_sale, sales_trend,
       growth_percentage FROM trend_t"""

SALES_TREND_SUMMARY_SQL = f"""
WITH {SALES_TREND_ROWS}
SELECT employee_id,
  COUNT(*) FILTER (WHERE sales_trend = 'First Sale') AS first_sales,
  COUNT(*) FILTER (WHERE sales_trend = 'Growth') AS growth_sales,
  COUNT(*) FILTER (WHERE sales_trend = 'Decline') AS decline_sales,
  COUNT(*) FILTER (WHERE sales_trend = 'Stable') AS stable_sales
FROM trend_t GROUP BY employee_id"""

SELLER_GROWTH_STREAKS_SQL = f"""
WITH {SALES_TREND_ROWS},
n AS (
  SELECT employee_id, sales_trend,
    row_number() OVER ({SELLER_ORDER}) AS rn,
    SUM(CASE WHEN sales_trend = 'Growth' THEN 1 ELSE 0 END)
      OVER ({SELLER_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM trend_t),
runs AS (SELECT employee_id, rn - g AS island, COUNT(*) AS len FROM n
         WHERE sales_trend = 'Growth' GROUP BY employee_id, rn - g),
per AS (SELECT employee_id, MAX(len) AS longest, COUNT(*) AS streaks FROM runs GROUP BY employee_id)
SELECT s.employee_id, CAST(COALESCE(per.longest, 0) AS INTEGER) AS longest_growth_streak,
       CAST(COALESCE(per.streaks, 0) AS BIGINT) AS growth_streaks
FROM (SELECT DISTINCT employee_id FROM trend_t) s LEFT JOIN per ON s.employee_id = per.employee_id"""

SELLER_FIRST_LAST_SALE_SQL = f"""
WITH {CURRENT_SALES},
f AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY sale_date, sale_id) AS r1,
    row_number() OVER (PARTITION BY employee_id ORDER BY sale_date DESC, sale_id DESC) AS r2
  FROM sales_t WHERE employee_id IS NOT NULL AND sale_date IS NOT NULL)
SELECT employee_id, COUNT(*) AS sale_count,
  MAX(CASE WHEN r1 = 1 THEN sale_date END) AS first_sale_date,
  MAX(CASE WHEN r1 = 1 THEN amount END) AS first_amount,
  MAX(CASE WHEN r2 = 1 THEN sale_date END) AS last_sale_date,
  MAX(CASE WHEN r2 = 1 THEN amount END) AS last_amount
FROM f GROUP BY employee_id"""

SELLER_DAYS_BETWEEN_SALES_SQL = f"""
WITH {CURRENT_SALES},
g AS (
  SELECT employee_id,
    sale_date - lag(sale_date) OVER (PARTITION BY employee_id ORDER BY sale_date, sale_id) AS gap
  FROM sales_t WHERE employee_id IS NOT NULL AND sale_date IS NOT NULL)
SELECT employee_id, COUNT(*) AS sale_count, AVG(gap) AS avg_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY employee_id"""

TOP_SELLERS_BY_REGION_SQL = f"""
WITH {CURRENT_SALES},
t AS (SELECT region, employee_id, CAST(SUM({MONEY}) AS DOUBLE) AS total_amount FROM sales_t
      WHERE employee_id IS NOT NULL AND amount IS NOT NULL GROUP BY region, employee_id),
r AS (SELECT *, rank() OVER (PARTITION BY region ORDER BY total_amount DESC) AS seller_rank FROM t)
SELECT region, employee_id, total_amount, CAST(seller_rank AS INTEGER) AS seller_rank
FROM r WHERE seller_rank <= 10"""

TOP_SALES_BY_CATEGORY_SQL = f"""
WITH {CURRENT_SALES},
r AS (SELECT product_category, sale_id, employee_id, amount,
        rank() OVER (PARTITION BY product_category ORDER BY amount DESC) AS sale_rank
      FROM sales_t WHERE amount IS NOT NULL)
SELECT product_category, sale_id, employee_id, amount, CAST(sale_rank AS INTEGER) AS sale_rank
FROM r WHERE sale_rank <= 5"""

SELLER_RANK_IN_DEPARTMENT_SQL = f"""
WITH {JOINED_SALES},
t AS (SELECT employee_id, department, SUM({MONEY}) AS tot FROM joined_t GROUP BY employee_id, department)
SELECT employee_id, department, CAST(tot AS DOUBLE) AS total_amount,
  CAST(rank() OVER (PARTITION BY department ORDER BY CAST(tot AS DOUBLE) DESC NULLS LAST) AS INTEGER)
    AS department_rank,
  CAST(tot AS DOUBLE) / NULLIF(CAST(SUM(tot) OVER (PARTITION BY department) AS DOUBLE), 0) * 100
    AS percent_of_department
FROM t"""

SELLER_VS_DEPARTMENT_PEERS_SQL = f"""
WITH {JOINED_SALES},
t AS (SELECT employee_id, department, SUM({MONEY}) AS tot FROM joined_t GROUP BY employee_id, department),
p AS (
  SELECT employee_id, department, CAST(tot AS DOUBLE) AS total_amount,
    CAST(rank() OVER (PARTITION BY department ORDER BY CAST(tot AS DOUBLE) DESC NULLS LAST) AS INTEGER)
      AS department_rank,
    COUNT(*) OVER (PARTITION BY department) AS seller_count,
    CAST(SUM(tot) OVER (PARTITION BY department) AS DOUBLE)
      / NULLIF(COUNT(tot) OVER (PARTITION BY department), 0) AS department_avg_total,
    CAST(MAX(tot) OVER (PARTITION BY department) AS DOUBLE) AS department_best_total
  FROM t)
SELECT employee_id, department, total_amount, department_rank, seller_count, department_avg_total,
       department_best_total, department_best_total - total_amount AS gap_to_best,
       total_amount / NULLIF(department_best_total, 0) * 100 AS percent_of_best
FROM p"""

SALE_AMOUNT_QUARTILES_BY_REGION_SQL = f"""
WITH {CURRENT_SALES}
SELECT sale_id, region, amount,
  CAST(ntile(4) OVER (PARTITION BY region ORDER BY amount DESC, sale_id) AS INTEGER) AS amount_quartile
FROM sales_t WHERE amount IS NOT NULL"""

SELLER_SALES_SUMMARY_SQL = f"""
WITH {CURRENT_SALES}
SELECT employee_id, COUNT(*) AS sale_count, CAST(SUM({MONEY}) AS DOUBLE) AS total_amount,
  CAST(SUM({MONEY}) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS average_amount,
  MAX(amount) AS max_amount, MIN(amount) AS min_amount
FROM sales_t WHERE employee_id IS NOT NULL GROUP BY employee_id"""

DEPARTMENT_SALES_SUMMARY_SQL = f"""
WITH {JOINED_SALES}
SELECT department, COUNT(DISTINCT employee_id) AS seller_count, COUNT(*) AS sale_count,
  CAST(SUM({MONEY}) AS DOUBLE) AS total_amount,
  CAST(SUM({MONEY}) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS average_amount
FROM joined_t GROUP BY department"""

SALES_TO_SALARY_RATIO_SQL = f"""
WITH {JOINED_SALES}
SELECT employee_id, salary, CAST(SUM({MONEY}) AS DOUBLE) AS total_amount,
  CAST(SUM({MONEY}) AS DOUBLE) / NULLIF(CAST(salary AS DOUBLE), 0) AS sales_per_salary
FROM joined_t GROUP BY employee_id, salary"""

REGION_CATEGORY_ROLLUP_SQL = f"""
WITH {CURRENT_SALES}
SELECT CASE GROUPING(region, product_category) WHEN 0 THEN 'detail' WHEN 1 THEN 'region'
            ELSE 'total' END AS level,
       region, product_category, COUNT(*) AS sale_count, CAST(SUM({MONEY}) AS DOUBLE) AS total_amount
FROM sales_t GROUP BY ROLLUP (region, product_category)"""

DAILY_REGION_SALES_SQL = f"""
WITH {CURRENT_SALES}
SELECT sale_date, region, COUNT(*) AS sale_count, CAST(SUM({MONEY}) AS DOUBLE) AS total_amount,
       COUNT(DISTINCT employee_id) AS seller_count
FROM sales_t WHERE sale_date IS NOT NULL GROUP BY sale_date, region"""

MONTHLY_CATEGORY_SALES_SQL = f"""
WITH {CURRENT_SALES},
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, product_category,
        COUNT(*) AS sale_count, SUM({MONEY}) AS tot
      FROM sales_t WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT sale_month, product_category, sale_count, CAST(tot AS DOUBLE) AS total_amount,
  CAST(tot AS DOUBLE) / NULLIF(CAST(SUM(tot) OVER (PARTITION BY sale_month) AS DOUBLE), 0) * 100
    AS share_of_month
FROM m"""

SELLER_REGION_MIX_SQL = f"""
WITH {CURRENT_SALES},
m AS (SELECT employee_id, region, COUNT(*) AS sale_count, SUM({MONEY}) AS tot
      FROM sales_t WHERE employee_id IS NOT NULL GROUP BY employee_id, region)
SELECT employee_id, region, sale_count, CAST(tot AS DOUBLE) AS total_amount,
  CAST(tot AS DOUBLE) / NULLIF(CAST(SUM(tot) OVER (PARTITION BY employee_id) AS DOUBLE), 0) * 100
    AS share_of_seller
FROM m"""

REGION_SHARE_OF_TOTAL_SQL = f"""
WITH {CURRENT_SALES},
m AS (SELECT region, COUNT(*) AS sale_count, SUM({MONEY}) AS tot FROM sales_t GROUP BY region)
SELECT region, sale_count, CAST(tot AS DOUBLE) AS total_amount,
  CAST(tot AS DOUBLE) / NULLIF(CAST(SUM(tot) OVER () AS DOUBLE), 0) * 100 AS percent_of_total
FROM m"""

_DAILY = f"""{CURRENT_SALES},
d AS (SELECT region, sale_date, COUNT(*) AS sale_count, SUM({MONEY}) AS daily
      FROM sales_t WHERE region IS NOT NULL AND sale_date IS NOT NULL GROUP BY region, sale_date)"""

REGION_DAILY_RUNNING_TOTALS_SQL = f"""
WITH {_DAILY}
SELECT region, sale_date, sale_count, CAST(daily AS DOUBLE) AS daily_amount,
  CAST(SUM(daily) OVER (PARTITION BY region ORDER BY sale_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_amount
FROM d"""

REGION_DAILY_MOVING_AVERAGE_SQL = f"""
WITH {_DAILY}
SELECT region, sale_date, CAST(daily AS DOUBLE) AS daily_amount,
  CAST(SUM(daily) OVER w AS DOUBLE) / NULLIF(COUNT(daily) OVER w, 0) AS moving_avg_7
FROM d WINDOW w AS (PARTITION BY region ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

SELLER_MONTHLY_GROWTH_SQL = f"""
WITH {CURRENT_SALES},
m AS (SELECT employee_id, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
        CAST(SUM({MONEY}) AS DOUBLE) AS monthly_amount
      FROM sales_t WHERE employee_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(monthly_amount) OVER (PARTITION BY employee_id ORDER BY sale_month)
        AS previous_month_amount FROM m)
SELECT employee_id, sale_month, monthly_amount, previous_month_amount,
  (monthly_amount - previous_month_amount) / NULLIF(previous_month_amount, 0) * 100 AS growth_percentage
FROM l"""

REGION_MONTHLY_TREND_SQL = f"""
WITH {CURRENT_SALES},
m AS (SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
        CAST(SUM({MONEY}) AS DOUBLE) AS monthly_amount
      FROM sales_t WHERE region IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(monthly_amount) OVER (PARTITION BY region ORDER BY sale_month) AS previous_amount FROM m)
SELECT region, sale_month, monthly_amount, previous_amount,
  CASE WHEN previous_amount IS NULL THEN 'First Month' WHEN monthly_amount > previous_amount THEN 'Growth'
       WHEN monthly_amount < previous_amount THEN 'Decline' ELSE 'Stable' END AS trend,
  {percent_change_2dp('monthly_amount', 'previous_amount')} AS change_percentage
FROM l"""

SALE_RECORDS_QUARANTINE_SQL = f"""
WITH s AS (
  SELECT sale_id, employee_id, sale_date, {strict_date('sale_date')} AS parsed, amount, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC) AS rn
        FROM sale_records) WHERE rn = 1),
c AS (
  SELECT sale_id, employee_id, sale_date, amount, received_at,
    CASE WHEN employee_id IS NULL THEN 'no_seller'
         WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = s.employee_id) THEN 'unknown_seller'
         WHEN parsed IS NULL THEN 'bad_date'
         WHEN amount IS NULL THEN 'no_amount' END AS reason
  FROM s)
SELECT * FROM c WHERE reason IS NOT NULL"""

SALE_RECORDS_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, {strict_date('sale_date')} AS parsed FROM sale_records),
v AS (SELECT sale_id, COUNT(DISTINCT received_at) AS versions FROM sale_records GROUP BY sale_id)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS metric, COUNT(*) AS value FROM r
  UNION ALL SELECT 'distinct_sale_ids', COUNT(*) FROM v
  UNION ALL SELECT 'repeated_rows', (SELECT COUNT(*) FROM r) - (SELECT SUM(versions) FROM v)
  UNION ALL SELECT 'corrected_sale_ids', COUNT(*) FILTER (WHERE versions >= 2) FROM v
  UNION ALL SELECT 'null_employee_id', COUNT(*) FILTER (WHERE employee_id IS NULL) FROM r
  UNION ALL SELECT 'unknown_employee_id', COUNT(*) FILTER (WHERE employee_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id)) FROM r
  UNION ALL SELECT 'null_sale_date', COUNT(*) FILTER (WHERE sale_date IS NULL) FROM r
  UNION ALL SELECT 'bad_sale_date', COUNT(*) FILTER (WHERE sale_date IS NOT NULL AND parsed IS NULL) FROM r
  UNION ALL SELECT 'null_amount', COUNT(*) FILTER (WHERE amount IS NULL) FROM r
  UNION ALL SELECT 'nonpositive_amount', COUNT(*) FILTER (WHERE amount <= 0) FROM r
  UNION ALL SELECT 'null_region', COUNT(*) FILTER (WHERE region IS NULL) FROM r
  UNION ALL SELECT 'null_product_category', COUNT(*) FILTER (WHERE product_category IS NULL) FROM r
  UNION ALL SELECT 'late_rows', COUNT(*) FILTER (WHERE parsed IS NOT NULL
      AND received_at > CAST(parsed AS TIMESTAMP) + INTERVAL 48 HOUR) FROM r)"""

# Streaming results once the feed is drained.
STREAMING_SELLER_TOTALS_SQL = f"""
WITH {CURRENT_SALES}
SELECT employee_id, COUNT(*) AS sale_count, CAST(SUM({MONEY}) AS DOUBLE) AS total_amount
FROM sales_t WHERE employee_id IS NOT NULL GROUP BY employee_id"""

STREAMING_DAILY_REGION_TOTALS_SQL = f"""
WITH r AS (SELECT *, {strict_date('sale_date')} AS d FROM sale_records),
on_time AS (SELECT * FROM r WHERE d IS NOT NULL
            AND received_at <= CAST(d AS TIMESTAMP) + INTERVAL 48 HOUR),
cur AS (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC) AS rn FROM on_time)
SELECT d AS sale_date, region, COUNT(*) AS sale_count, CAST(SUM({MONEY}) AS DOUBLE) AS total_amount
FROM cur WHERE rn = 1 GROUP BY d, region"""

STREAMING_SALES_TREND_SQL = f"""
WITH {SALES_TREND_ROWS}
SELECT sale_id, employee_id, sale_date, amount, previous_sale, sales_trend, growth_percentage
FROM trend_t"""

REGION_CATEGORY_PIVOT_SQL = """
WITH latest AS (
    SELECT region, product_category AS c, CAST(amount AS DECIMAL(38, 2)) AS a FROM sale_records
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC) = 1)
SELECT grouping(region) = 1 AS is_total, region,
       sum(a) FILTER (c = 'Appliances')::DOUBLE AS Appliances,
       sum(a) FILTER (c = 'Garden')::DOUBLE AS Garden,
       sum(a) FILTER (c = 'Stationery')::DOUBLE AS Stationery,
       sum(a) FILTER (c = 'Lighting')::DOUBLE AS Lighting,
       sum(a) FILTER (c = 'Software')::DOUBLE AS Software,
       sum(a) FILTER (c = 'Apparel')::DOUBLE AS Apparel,
       sum(a) FILTER (c = 'Kitchenware')::DOUBLE AS Kitchenware,
       sum(a) FILTER (c IS NULL OR c NOT IN ('Appliances', 'Garden', 'Stationery', 'Lighting',
                                             'Software', 'Apparel', 'Kitchenware'))::DOUBLE AS other_categories,
       sum(a)::DOUBLE AS total_amount
FROM latest GROUP BY ROLLUP (region)
"""
