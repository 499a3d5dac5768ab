"""DuckDB statements stating what the customer-level queries return.

One template restates the whole RFM definition - clean lines, metrics with
the analysis date, positive totals, quintile scores by explicit ranks and
the segment rules - for a set of cut-off dates.  Each constant below picks
the part a query returns.  They are used to test the Spark jobs on small
tables, where a global sort is affordable.
"""

from segmint.functions.segments import SEGMENT_NAMES, SEGMENT_RULES
from segmint.operators.cleaning_sql import COMPLETE_LINE, LINE_AMOUNT, nan_test

# Cut-off dates used by the ready-to-run jobs (see ``segmint.jobs``).
CUTOFF = "2024-06-30"
LATER_CUTOFF = "2024-12-31"

INVOICE_LINES = f"""
lines AS (
  SELECT customer_id, invoice, CAST(invoice_ts AS DATE) AS d, {LINE_AMOUNT} AS amount
  FROM invoice_lines WHERE {COMPLETE_LINE} AND NOT contains(invoice, 'C'))"""

ORDER_LINES = f"""
mapped AS (
  SELECT CASE WHEN l.l_returnflag = 'R' THEN 'C' || CAST(o.o_orderkey AS VARCHAR)
              ELSE CAST(o.o_orderkey AS VARCHAR) END AS invoice,
         CAST(l.l_partkey AS VARCHAR) AS description,
         CAST(trunc(l.l_quantity) AS INTEGER) AS quantity,
         o.o_orderdate AS invoice_ts, l.l_extendedprice AS price, o.o_custkey AS customer_id
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey),
lines AS (
  SELECT customer_id, invoice, CAST(invoice_ts AS DATE) AS d,
         CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) AS DECIMAL(22,2))
           AS amount
  FROM mapped
  WHERE invoice IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
    AND invoice_ts IS NOT NULL AND price IS NOT NULL AND NOT {nan_test('price')}
    AND customer_id IS NOT NULL AND NOT contains(invoice, 'C'))"""

EVENT_LINES = f"""
lines AS (
  SELECT user_id AS customer_id, CAST(event_id AS VARCHAR) AS invoice, CAST(ts AS DATE) AS d,
         CAST(CAST(value AS DECIMAL(18,2)) AS DECIMAL(22,2)) AS amount
  FROM events
  WHERE event_type = 'purchase' AND event_id IS NOT NULL AND ts IS NOT NULL
    AND user_id IS NOT NULL AND value IS NOT NULL AND NOT {nan_test('value')})"""

ALL_DATES = "cutoffs AS (SELECT DATE '9999-12-31' AS as_of)"

SEGMENT_CASE = "CASE " + " ".join(
    f"WHEN regexp_full_match(rfm_code, '{pattern}') THEN '{name}'"
    for pattern, name in SEGMENT_RULES) + " END"


def rfm_template(lines: str, cutoffs: str = ALL_DATES) -> str:
    """CTEs ``rfm`` (all customers), ``kept``, ``ranked`` and ``segmented``,
    each keyed by ``as_of``."""
    return f"""
WITH {lines},
{cutoffs},
scoped AS (SELECT c.as_of, l.* FROM cutoffs c JOIN lines l ON l.d <= c.as_of),
activity AS (
  SELECT as_of, customer_id, max(d) AS last_date, count(DISTINCT invoice) AS frequency,
         sum(amount) AS m
  FROM scoped GROUP BY as_of, customer_id),
anchors AS (SELECT as_of, max(last_date) + 2 AS anchor FROM activity GROUP BY as_of),
rfm AS (
  SELECT a.as_of, a.customer_id,
         CAST(date_diff('day', a.last_date, n.anchor) AS INTEGER) AS recency,
         a.frequency, CAST(a.m AS DOUBLE) AS monetary, a.m
  FROM activity a JOIN anchors n USING (as_of)),
kept AS (SELECT * FROM rfm WHERE m > 0),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY as_of ORDER BY recency, customer_id) AS rr,
    row_number() OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS fr,
    row_number() OVER (PARTITION BY as_of ORDER BY m, customer_id) AS mr,
    count(*) OVER (PARTITION BY as_of) AS n
  FROM kept),
sizes AS (SELECT as_of, count(*) AS n FROM kept GROUP BY as_of),
pos AS (SELECT s.as_of, g.j, 1 + (g.j * (s.n - 1)) // 5 AS t FROM sizes s, range(1, 5) g(j)),
re AS (SELECT p.as_of, p.j, r.recency AS e FROM pos p
       JOIN ranked r ON r.as_of = p.as_of AND r.rr = p.t),
me AS (SELECT p.as_of, p.j, r.m AS e FROM pos p
       JOIN ranked r ON r.as_of = p.as_of AND r.mr = p.t),
scored AS (
  SELECT k.*,
    CAST(5 - (SELECT count(*) FROM re WHERE re.as_of = k.as_of AND k.recency > re.e)
         AS INTEGER) AS recency_score,
    CAST(1 + (SELECT count(*) FROM pos WHERE pos.as_of = k.as_of AND k.fr > pos.t)
         AS INTEGER) AS frequency_score,
    CAST(1 + (SELECT count(*) FROM me WHERE me.as_of = k.as_of AND k.m > me.e)
         AS INTEGER) AS monetary_score
  FROM ranked k),
coded AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rfm_code
  FROM scored),
segmented AS (SELECT *, {SEGMENT_CASE} AS segment FROM coded)
"""


_PLAIN = rfm_template(INVOICE_LINES)
_SEG_COLS = ("customer_id, recency, frequency, monetary, recency_score, frequency_score, "
             "monetary_score, segment")

CUSTOMER_RECENCY_SQL = _PLAIN + "SELECT customer_id, recency FROM rfm"
CUSTOMER_FREQUENCY_SQL = _PLAIN + "SELECT customer_id, frequency FROM rfm"
CUSTOMER_MONETARY_SQL = _PLAIN + "SELECT customer_id, monetary FROM rfm"
RFM_METRICS_SQL = _PLAIN + "SELECT customer_id, recency, frequency, monetary FROM rfm"
POSITIVE_MONETARY_SQL = _PLAIN + "SELECT customer_id, recency, frequency, monetary FROM kept"
RFM_SEGMENTS_SQL = _PLAIN + f"SELECT {_SEG_COLS} FROM segmented"
PROJECT_RFM_SQL = _PLAIN + "SELECT customer_id, recency, frequency, monetary, segment FROM segmented"
RFM_SEGMENTS_ORDERS_SQL = rfm_template(ORDER_LINES) + f"SELECT {_SEG_COLS} FROM segmented"
RFM_SEGMENTS_EVENTS_SQL = rfm_template(EVENT_LINES) + f"SELECT {_SEG_COLS} FROM segmented"
RFM_SEGMENTS_AS_OF_SQL = rfm_template(
    INVOICE_LINES, f"cutoffs AS (SELECT DATE '{CUTOFF}' AS as_of)") + \
    f"SELECT as_of, {_SEG_COLS} FROM segmented"
FREQUENCY_RANK_SQL = _PLAIN + "SELECT customer_id, frequency, CAST(fr AS BIGINT) AS frequency_rank FROM ranked"
RECENCY_SCORE_SQL = _PLAIN + "SELECT customer_id, recency, recency_score FROM scored"
FREQUENCY_SCORE_SQL = _PLAIN + "SELECT customer_id, frequency, frequency_score FROM scored"
MONETARY_SCORE_SQL = _PLAIN + "SELECT customer_id, monetary, monetary_score FROM scored"
RFM_SCORES_SQL = _PLAIN + (
    "SELECT customer_id, recency, frequency, monetary, recency_score, frequency_score, "
    "monetary_score, rfm_code FROM coded")
RFM_CODE_SQL = _PLAIN + "SELECT customer_id, rfm_code FROM coded"
SEGMENT_LABEL_SQL = _PLAIN + "SELECT customer_id, rfm_code, segment FROM segmented"
SEGMENT_RULES_APPLY_SQL = _PLAIN + """
, matched AS (
  SELECT c.customer_id, min(r.rule_no) AS rule_no
  FROM coded c JOIN segment_rules r
    ON r.pattern IS NOT NULL AND r.segment IS NOT NULL AND r.rule_no IS NOT NULL
   AND regexp_full_match(c.rfm_code, r.pattern)
  GROUP BY c.customer_id)
SELECT c.customer_id, c.rfm_code, r.segment, CAST(m.rule_no AS INTEGER) AS rule_no
FROM coded c LEFT JOIN matched m USING (customer_id)
LEFT JOIN segment_rules r ON r.rule_no = m.rule_no
"""
ORDERED_ROW_INDEX_SQL = _PLAIN + (
    "SELECT CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS row_index, "
    "customer_id, recency, frequency, monetary, segment FROM segmented")
SEGMENT_DISTRIBUTION_SQL = _PLAIN + """
, names AS (SELECT * FROM (VALUES {names}) t(segment)),
stats AS (SELECT segment, count(*) AS customers, avg(recency) AS avg_recency,
                 avg(frequency) AS avg_frequency,
                 CAST(sum(CAST(monetary AS DECIMAL(32,2))) AS DOUBLE) / count(*) AS avg_monetary
          FROM segmented GROUP BY segment),
total AS (SELECT count(*) AS n FROM segmented)
SELECT names.segment, CAST(coalesce(stats.customers, 0) AS BIGINT) AS customers,
       CASE WHEN total.n > 0 THEN coalesce(stats.customers, 0) / total.n END AS share,
       stats.avg_recency, stats.avg_frequency, stats.avg_monetary
FROM names LEFT JOIN stats USING (segment), total
""".replace("{names}", ", ".join(f"('{n}')" for n in SEGMENT_NAMES))
TOP_CUSTOMERS_PER_SEGMENT_SQL = _PLAIN + """
, ordered AS (
  SELECT segment, CAST(row_number() OVER (PARTITION BY segment
                        ORDER BY monetary DESC, customer_id) AS INTEGER) AS position,
         customer_id, recency, frequency, monetary
  FROM segmented)
SELECT * FROM ordered WHERE position <= 10
"""
FEATURE_RANGES_SQL = _PLAIN + """
SELECT min(recency) AS recency_min, max(recency) AS recency_max,
       min(frequency) AS frequency_min, max(frequency) AS frequency_max,
       min(monetary) AS monetary_min, max(monetary) AS monetary_max FROM kept
"""
_SCALED = """
, lim AS (SELECT min(recency) AS r0, max(recency) AS r1, min(frequency) AS f0,
                 max(frequency) AS f1, min(monetary) AS m0, max(monetary) AS m1 FROM kept),
scaled AS (
  SELECT customer_id,
    CASE WHEN r1 > r0 THEN CAST(recency AS DOUBLE) - CAST(r0 AS DOUBLE) ELSE 0.0 END
      / CASE WHEN r1 > r0 THEN CAST(r1 AS DOUBLE) - CAST(r0 AS DOUBLE) ELSE 1.0 END AS recency_n,
    CASE WHEN f1 > f0 THEN CAST(frequency AS DOUBLE) - CAST(f0 AS DOUBLE) ELSE 0.0 END
      / CASE WHEN f1 > f0 THEN CAST(f1 AS DOUBLE) - CAST(f0 AS DOUBLE) ELSE 1.0 END AS frequency_n,
    CASE WHEN m1 > m0 THEN monetary - m0 ELSE 0.0 END
      / CASE WHEN m1 > m0 THEN m1 - m0 ELSE 1.0 END AS monetary_n
  FROM kept, lim)
"""
MINMAX_SCALE_SQL = _PLAIN + _SCALED + "SELECT * FROM scaled"
ROUND_FEATURES_SQL = _PLAIN + _SCALED + """
SELECT customer_id, CAST(printf('%.2f', recency_n) AS DOUBLE) AS recency_n,
       CAST(printf('%.2f', frequency_n) AS DOUBLE) AS frequency_n,
       CAST(printf('%.2f', monetary_n) AS DOUBLE) AS monetary_n FROM scaled
"""
QUINTILE_EDGES_SQL = _PLAIN + """
, edge_pos AS (
  SELECT s.n, g.j, (g.j * (s.n - 1)) // 5 AS lo,
         CAST((g.j * (s.n - 1)) % 5 AS DOUBLE) / 5.0::DOUBLE AS frac
  FROM sizes s, range(0, 6) g(j)),
rec AS (
  SELECT e.j, CASE WHEN e.frac = 0 THEN CAST(a.recency AS DOUBLE)
                   ELSE CAST(a.recency AS DOUBLE)
                        + e.frac * (CAST(b.recency AS DOUBLE) - CAST(a.recency AS DOUBLE)) END AS v
  FROM edge_pos e JOIN ranked a ON a.rr = e.lo + 1 LEFT JOIN ranked b ON b.rr = e.lo + 2),
mon AS (
  SELECT e.j, CASE WHEN e.frac = 0 THEN CAST(a.m AS DOUBLE)
                   ELSE CAST(a.m AS DOUBLE) + e.frac * (CAST(b.m AS DOUBLE) - CAST(a.m AS DOUBLE))
              END AS v
  FROM edge_pos e JOIN ranked a ON a.mr = e.lo + 1 LEFT JOIN ranked b ON b.mr = e.lo + 2),
rk AS (SELECT j, 1.0::DOUBLE + CAST(j * (n - 1) AS DOUBLE) / 5.0::DOUBLE AS v FROM edge_pos),
metrics AS (SELECT * FROM (VALUES ('recency'), ('monetary'), ('frequency_rank')) t(metric)),
allv AS (SELECT 'recency' AS metric, j, v FROM rec UNION ALL SELECT 'monetary', j, v FROM mon
         UNION ALL SELECT 'frequency_rank', j, v FROM rk)
SELECT metrics.metric,
  max(v) FILTER (WHERE j = 0) AS e0, max(v) FILTER (WHERE j = 1) AS e1,
  max(v) FILTER (WHERE j = 2) AS e2, max(v) FILTER (WHERE j = 3) AS e3,
  max(v) FILTER (WHERE j = 4) AS e4, max(v) FILTER (WHERE j = 5) AS e5
FROM metrics LEFT JOIN allv USING (metric) GROUP BY metrics.metric
"""
SEGMENT_TRANSITIONS_SQL = rfm_template(
    INVOICE_LINES,
    f"cutoffs AS (SELECT * FROM (VALUES (DATE '{CUTOFF}'), (DATE '{LATER_CUTOFF}')) t(as_of))"
) + f"""
, a AS (SELECT customer_id, segment FROM segmented WHERE as_of = DATE '{CUTOFF}'),
b AS (SELECT customer_id, segment FROM segmented WHERE as_of = DATE '{LATER_CUTOFF}')
SELECT coalesce(a.segment, 'none') AS from_segment, coalesce(b.segment, 'none') AS to_segment,
       count(*) AS customers
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id GROUP BY 1, 2
"""
SEGMENT_HISTORY_UPSERT_SQL = rfm_template(INVOICE_LINES, """
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM lines),
cutoffs AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS as_of
  FROM bounds, range(date_trunc('month', lo), date_trunc('month', hi) + INTERVAL 1 MONTH,
                     INTERVAL 1 MONTH) g(m))""") + f"SELECT as_of, {_SEG_COLS} FROM segmented"
SEGMENT_COUNTRY_MIX_SQL = _PLAIN + f"""
, per AS (SELECT customer_id, country, count(*) AS n FROM invoice_lines
          WHERE {COMPLETE_LINE} AND NOT contains(invoice, 'C') GROUP BY customer_id, country),
home AS (SELECT customer_id, first(country ORDER BY n DESC, country) AS country
         FROM per GROUP BY customer_id)
SELECT h.country, s.segment, count(*) AS customers,
       CAST(sum(CAST(s.monetary AS DECIMAL(32,2))) AS DOUBLE) AS monetary
FROM segmented s JOIN home h USING (customer_id) GROUP BY h.country, s.segment
"""
