"""DuckDB statement stating the elbow of each stored cost curve (for tests)."""

from segmint.operators.cleaning_sql import nan_test

ELBOW_FROM_COSTS_SQL = f"""
WITH c AS (
  SELECT curve_id, k, min(cost) AS cost FROM cost_curves
  WHERE k IS NOT NULL AND cost IS NOT NULL AND NOT {nan_test('cost')} GROUP BY curve_id, k),
s AS (
  SELECT curve_id, k, count(*) OVER w AS m,
    CASE WHEN max(k) OVER w > min(k) OVER w
         THEN (CAST(k AS DOUBLE) - CAST(min(k) OVER w AS DOUBLE))
              / (CAST(max(k) OVER w AS DOUBLE) - CAST(min(k) OVER w AS DOUBLE))
         ELSE 0.0::DOUBLE END AS x,
    CASE WHEN max(cost) OVER w > min(cost) OVER w
         THEN (cost - min(cost) OVER w) / (max(cost) OVER w - min(cost) OVER w)
         ELSE 0.0::DOUBLE END AS y
  FROM c WINDOW w AS (PARTITION BY curve_id)),
d AS (SELECT *, (1.0::DOUBLE - y) - x AS d FROM s),
nb AS (SELECT *, lag(d) OVER o AS pd, lead(d) OVER o AS nd
       FROM d WINDOW o AS (PARTITION BY curve_id ORDER BY k)),
cand AS (SELECT *, (pd IS NOT NULL AND nd IS NOT NULL AND d > pd AND d >= nd) AS is_c,
                d - 1.0::DOUBLE / CAST(m - 1 AS DOUBLE) AS thr FROM nb),
act AS (
  SELECT *,
    last_value(CASE WHEN is_c THEN k END IGNORE NULLS) OVER p AS ck,
    last_value(CASE WHEN is_c THEN thr END IGNORE NULLS) OVER p AS cthr
  FROM cand
  WINDOW p AS (PARTITION BY curve_id ORDER BY k
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
falls AS (SELECT curve_id, min(k) AS fall_k FROM act
          WHERE ck IS NOT NULL AND d < cthr GROUP BY curve_id),
knee AS (SELECT a.curve_id, a.ck AS knee FROM act a
         JOIN falls f ON a.curve_id = f.curve_id AND a.k = f.fall_k),
per AS (SELECT curve_id, count(*) AS m, min(k) AS kmin, first(k ORDER BY d DESC, k) AS bestk
        FROM d GROUP BY curve_id)
SELECT per.curve_id,
  CAST(CASE WHEN per.m < 3 THEN per.kmin WHEN knee.knee IS NOT NULL THEN knee.knee
            ELSE per.bestk END AS INTEGER) AS elbow_k,
  NOT (per.m >= 3 AND knee.knee IS NOT NULL) AS fallback,
  CAST(per.m AS INTEGER) AS points
FROM per LEFT JOIN knee USING (curve_id)
"""
