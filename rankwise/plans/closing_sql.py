"""Reference SQL (DuckDB) for the bookings of ``closing.py``."""

from rankwise.plans.sql_parts import strict_date

MONTH_END_CLOSING_SQL = f"""
WITH versions AS (
  SELECT *, lead(received_at) OVER (PARTITION BY sale_id ORDER BY received_at) AS replaced_at FROM (SELECT DISTINCT * FROM sale_records)),
valid AS (
  SELECT *, CAST(date_trunc('month', {strict_date('sale_date')}) AS DATE) AS sale_month FROM versions
  WHERE {strict_date('sale_date')} IS NOT NULL AND amount IS NOT NULL),
booked AS (
  SELECT sale_month, received_at AS moment, CAST(amount AS DECIMAL(38,2)) AS amount FROM valid
  UNION ALL SELECT sale_month, replaced_at, -CAST(amount AS DECIMAL(38,2)) FROM valid WHERE replaced_at IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2027-12-01', INTERVAL 1 MONTH)) AS DATE) AS open_month),
placed AS (
  SELECT b.sale_month, b.amount, (SELECT min(open_month) FROM months m WHERE m.open_month >= b.sale_month
                                  AND b.moment <= m.open_month + INTERVAL 1 MONTH + INTERVAL 48 HOUR) AS booking_month
  FROM booked b)
SELECT booking_month, sale_month, count(*) AS booking_count, CAST(sum(amount) AS DOUBLE) AS booked_amount FROM placed GROUP BY 1, 2"""
