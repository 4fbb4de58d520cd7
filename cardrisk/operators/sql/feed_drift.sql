-- Population stability index of each feature of the feed, in the deciles of the ledger.
WITH base AS (
  SELECT v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, CAST(amount AS DOUBLE) AS amount, (transaction_time - 86400 * floor(transaction_time / 86400)) / 3600 AS hour_of_day
  FROM card_transactions
), feed AS (
  SELECT V1 AS v1, V2 AS v2, V3 AS v3, V4 AS v4, V5 AS v5, V6 AS v6, V7 AS v7, V8 AS v8, V9 AS v9, V10 AS v10, V11 AS v11, V12 AS v12, V13 AS v13, V14 AS v14, V15 AS v15, V16 AS v16, V17 AS v17, V18 AS v18, V19 AS v19, V20 AS v20, V21 AS v21, V22 AS v22, V23 AS v23, V24 AS v24, V25 AS v25, V26 AS v26, V27 AS v27, V28 AS v28, Amount AS amount, (Time - 86400 * floor(Time / 86400)) / 3600 AS hour_of_day
  FROM raw_transactions
), cells AS (
  SELECT 'p' AS side, feature, x FROM base UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
  UNION ALL
  SELECT 'f', feature, x FROM feed UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
), known AS (
  SELECT * FROM cells WHERE isfinite(x)
), placed AS (
  SELECT feature, x, rank() OVER (PARTITION BY feature ORDER BY x) - 1 + count(*) OVER (PARTITION BY feature, x) AS up_to, count(*) OVER (PARTITION BY feature) AS n
  FROM known WHERE side = 'p'
), edges AS (
  SELECT DISTINCT feature, min(x) AS edge
  FROM placed JOIN range(1, 10) k(k) ON 10 * up_to >= k * n
  GROUP BY feature, k
), bins AS (
  SELECT c.feature, side, (SELECT count(*) FROM edges e WHERE e.feature = c.feature AND e.edge < c.x) AS bin, count(*) AS n
  FROM known c GROUP BY ALL
), shares AS (
  SELECT feature, bin, sum(n) FILTER (WHERE side = 'p') / any_value(p_all) AS p, sum(n) FILTER (WHERE side = 'f') / any_value(f_all) AS f
  FROM bins JOIN (SELECT feature, count(*) FILTER (WHERE side = 'p') AS p_all, count(*) FILTER (WHERE side = 'f') AS f_all FROM known GROUP BY feature) USING (feature)
  GROUP BY feature, bin
), psi AS (
  SELECT feature, sum((coalesce(f, 0.0001) - coalesce(p, 0.0001)) * ln(coalesce(f, 0.0001) / coalesce(p, 0.0001))) AS psi
  FROM shares GROUP BY feature
)
SELECT feature, any_value(psi) AS psi,
       100.0 * count(*) FILTER (WHERE side = 'p' AND isfinite(x) IS NOT TRUE) / count(*) FILTER (WHERE side = 'p') AS baseline_missing_pct,
       100.0 * count(*) FILTER (WHERE side = 'f' AND isfinite(x) IS NOT TRUE) / count(*) FILTER (WHERE side = 'f') AS feed_missing_pct
FROM cells LEFT JOIN psi USING (feature) GROUP BY feature
