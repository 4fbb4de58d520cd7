-- Fraud rate and plain-ratio lift per three-hour band of the daily cycle.
WITH g AS (SELECT CAST(FLOOR(((((transaction_time % 86400) + 86400) % 86400) / 3600) / 3) * 3 AS DOUBLE) AS hour_band, COUNT(*) AS txns, COUNT(*) FILTER (WHERE class = 1) AS fraud FROM card_transactions GROUP BY 1),
tot AS (SELECT SUM(txns) AS n, SUM(fraud) AS p FROM g)
SELECT hour_band, txns::BIGINT AS txns, fraud::BIGINT AS fraud, CAST(fraud AS DOUBLE) * 100.0 / txns AS fraud_rate_pct,
       (CAST(fraud AS DOUBLE) * 1.0 / txns) / NULLIF(CAST(p AS DOUBLE) * 1.0 / n, 0) AS lift
FROM g, tot
