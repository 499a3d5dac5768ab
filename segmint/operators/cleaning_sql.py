"""DuckDB statements stating what the line-level operators return.

They are independent restatements used to test the Spark operators on small
tables; each reads the tables as views under their own names.
"""

# A double that is NaN: neither finite nor infinite.  (Written this way
# because DuckDB's isnan() misses some NaN values read from Parquet.)
def nan_test(col: str) -> str:
    return f"(NOT (isfinite({col}) OR isinf({col})))"


# A line is complete when no column is null and the price is a number.
COMPLETE_LINE = (
    "invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL "
    "AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL "
    f"AND NOT {nan_test('price')} AND customer_id IS NOT NULL AND country IS NOT NULL "
    "AND ingested_at IS NOT NULL")

LINE_AMOUNT = (f"CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(CASE WHEN {nan_test('price')} "
               "THEN NULL ELSE price END AS DECIMAL(18,2)) AS DECIMAL(22,2))")

SCAN_TRANSACTIONS_SQL = "SELECT * FROM invoice_lines"

LINE_TOTAL_SQL = f"SELECT *, {LINE_AMOUNT} AS total_price FROM invoice_lines"

DROP_INCOMPLETE_SQL = f"SELECT * FROM invoice_lines WHERE {COMPLETE_LINE}"

DROP_CANCELLATIONS_SQL = (
    "SELECT * FROM invoice_lines WHERE invoice IS NULL OR NOT contains(invoice, 'C')")

CLEAN_TRANSACTIONS_SQL = (
    f"SELECT *, {LINE_AMOUNT} AS total_price FROM invoice_lines "
    f"WHERE {COMPLETE_LINE} AND NOT contains(invoice, 'C')")

_REASON = (f"CASE WHEN NOT coalesce({COMPLETE_LINE}, false) THEN 'missing_value' "
           "WHEN contains(invoice, 'C') THEN 'cancellation' ELSE 'kept' END")

QUARANTINED_LINES_SQL = (
    f"SELECT * FROM (SELECT *, {_REASON} AS reason FROM invoice_lines) WHERE reason <> 'kept'")

LINE_QUALITY_REPORT_SQL = f"""
WITH tagged AS (SELECT {_REASON} AS reason, customer_id FROM invoice_lines),
counts AS (SELECT reason, count(*) AS lines, count(DISTINCT customer_id) AS customers
           FROM tagged GROUP BY reason),
outcomes AS (SELECT * FROM (VALUES ('kept'), ('missing_value'), ('cancellation')) t(reason))
SELECT o.reason, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(c.customers, 0) AS BIGINT) AS customers
FROM outcomes o LEFT JOIN counts c USING (reason)
"""

INVOICE_DATE_SQL = (
    "SELECT invoice, invoice_ts, CAST(invoice_ts AS DATE) AS invoice_date FROM invoice_lines")

ANALYSIS_DATE_SQL = f"""
SELECT max(CAST(invoice_ts AS DATE)) AS last_date,
       CAST(max(CAST(invoice_ts AS DATE)) + 2 AS DATE) AS analysis_date
FROM invoice_lines WHERE {COMPLETE_LINE} AND NOT contains(invoice, 'C')
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(invoice_ts AS DATE) AS invoice_date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(invoice_ts) > 86400000000)
           AS late_lines,
       max(epoch_us(ingested_at) - epoch_us(invoice_ts)) / 3600000000.0::DOUBLE
           AS max_delay_hours
FROM invoice_lines WHERE invoice_ts IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY 1
"""
