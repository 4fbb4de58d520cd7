-- The percent-rank step reaching 60% recall with the fewest alerts (may be empty).
WITH ranked AS (
    SELECT amount, class,
           CASE WHEN COUNT(*) OVER () <= 1 THEN 0.0
                ELSE CAST(RANK() OVER (ORDER BY amount) - 1 AS DOUBLE) / (COUNT(*) OVER () - 1) END AS pr
    FROM card_transactions
), tot AS (SELECT COUNT(*) FILTER (WHERE class = 1) AS p, COUNT(*) AS n FROM card_transactions),
steps(threshold_pct) AS (VALUES (0.70::DOUBLE), (0.80::DOUBLE), (0.85::DOUBLE), (0.90::DOUBLE), (0.95::DOUBLE), (0.99::DOUBLE)),
s AS (
    SELECT threshold_pct, COUNT(*) AS alerts, COUNT(*) FILTER (WHERE class = 1) AS fc, MAX(tot.p) AS p, MAX(tot.n) AS n
    FROM ranked, steps, tot WHERE pr >= threshold_pct GROUP BY threshold_pct
)
SELECT threshold_pct, alerts::BIGINT AS alerts, ROUND(CAST(alerts AS DOUBLE) * 100.0 / NULLIF(CAST(n AS DOUBLE), 0), 3) AS alert_rate_pct, fc::BIGINT AS fraud_captured,
       ROUND(CAST(fc AS DOUBLE) * 100.0 / NULLIF(CAST(p AS DOUBLE), 0), 2) AS recall_pct, ROUND(CAST(fc AS DOUBLE) * 100.0 / NULLIF(CAST(alerts AS DOUBLE), 0), 2) AS precision_pct
FROM s WHERE CAST(fc AS DOUBLE) * 100.0 / NULLIF(CAST(p AS DOUBLE), 0) >= 60
ORDER BY alerts, threshold_pct DESC LIMIT 1
