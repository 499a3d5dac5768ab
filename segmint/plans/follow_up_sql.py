"""DuckDB statements stating what the jobs that follow segments over time return."""

from segmint.functions.segments import SEGMENT_NAMES
from segmint.operators.cleaning_sql import COMPLETE_LINE
from segmint.plans.rfm_sql import INVOICE_LINES, rfm_template

_MONTHS = f"""
WITH {INVOICE_LINES},
monthly AS (SELECT *, date_trunc('month', d)::DATE AS month FROM lines),
started AS (SELECT customer_id, min(month) AS first_month FROM monthly GROUP BY customer_id),
grid AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM monthly)
"""

MONTHLY_FIGURES_SQL = _MONTHS + """
SELECT g.month, count(DISTINCT m.customer_id) AS customers,
       (SELECT count(*) FROM started s WHERE s.first_month = g.month) AS new_customers,
       count(DISTINCT m.invoice) AS invoices, coalesce(CAST(sum(m.amount) AS DOUBLE), 0) AS monetary
FROM grid g LEFT JOIN monthly m ON m.month = g.month GROUP BY g.month"""

COHORT_RETENTION_SQL = _MONTHS + """
, cohorts AS (SELECT first_month, count(*) AS customers FROM started GROUP BY first_month),
cells AS (
  SELECT s.first_month, m.month, count(DISTINCT m.customer_id) AS active, CAST(sum(m.amount) AS DOUBLE) AS monetary
  FROM monthly m JOIN started s USING (customer_id) GROUP BY ALL)
SELECT c.first_month AS cohort_month, CAST(date_diff('month', c.first_month, g.month) AS INTEGER) AS months_since,
       c.customers, coalesce(x.active, 0) AS active, coalesce(x.active, 0) / c.customers AS retention,
       coalesce(x.monetary, 0) AS monetary
FROM cohorts c JOIN grid g ON g.month >= c.first_month
LEFT JOIN cells x ON x.first_month = c.first_month AND x.month = g.month"""

SEGMENT_BACKTEST_SQL = rfm_template(INVOICE_LINES, "cutoffs AS (SELECT max(d) - 90 AS as_of FROM lines)") + f"""
, later AS (SELECT customer_id, sum(amount) AS spent FROM lines, cutoffs WHERE d > as_of GROUP BY customer_id),
outcomes AS (
  SELECT n.segment, count(g.customer_id) AS customers, count(l.spent) AS returned,
         coalesce(CAST(sum(l.spent) AS DOUBLE), 0) AS later_monetary
  FROM (SELECT unnest({SEGMENT_NAMES}) AS segment) n LEFT JOIN segmented g USING (segment) LEFT JOIN later l USING (customer_id)
  GROUP BY n.segment)
SELECT segment, customers, returned, CASE WHEN customers > 0 THEN returned / customers END AS return_rate, later_monetary,
       CASE WHEN customers > 0 THEN later_monetary / customers END AS avg_later_monetary FROM outcomes"""

SEGMENT_PRODUCT_AFFINITY_SQL = rfm_template(INVOICE_LINES) + f"""
, bought AS (SELECT DISTINCT customer_id, stock_code FROM invoice_lines WHERE {COMPLETE_LINE} AND NOT contains(invoice, 'C')),
buyers AS (SELECT segment, stock_code, count(*) AS buyers FROM bought JOIN segmented USING (customer_id) GROUP BY ALL),
members AS (SELECT segment, count(*) AS members FROM segmented GROUP BY segment),
shares AS (
  SELECT segment, stock_code, buyers, buyers / members AS segment_share,
         CAST(sum(buyers) OVER (PARTITION BY stock_code) AS BIGINT) / (SELECT count(*) FROM segmented) AS overall_share
  FROM buyers JOIN members USING (segment))
SELECT *, segment_share / overall_share AS lift FROM shares"""
