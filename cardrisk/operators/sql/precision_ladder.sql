-- Alerts, precision and recall when flagging amounts at or above percent-rank steps.
WITH ranked AS (
    SELECT amount, class,
           CASE WHEN COUNT(*) OVER () <= 1 THEN 0.0
                ELSE CAST(RANK() OVER (ORDER BY amount) - 1 AS DOUBLE) / (COUNT(*) OVER () - 1) END AS pr
    FROM card_transactions
), tot AS (SELECT COUNT(*) FILTER (WHERE class = 1) AS p FROM card_transactions),
steps(threshold_pct) AS (VALUES (0.90::DOUBLE), (0.95::DOUBLE), (0.97::DOUBLE), (0.99::DOUBLE), (0.995::DOUBLE))
SELECT threshold_pct, COUNT(*)::BIGINT AS alerts, COUNT(*) FILTER (WHERE class = 1)::BIGINT AS fraud_captured,
       ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 2) AS precision_pct, ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(MAX(tot.p) AS DOUBLE), 0), 2) AS recall_pct
FROM ranked, steps, tot WHERE pr >= threshold_pct GROUP BY threshold_pct
