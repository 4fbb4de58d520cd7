-- Fraud rate per six-hour band of the daily cycle and lift over the global rate (100 = global).
WITH g AS (
    SELECT CAST(FLOOR(((((transaction_time % 86400) + 86400) % 86400) / 3600) / 6) * 6 AS INTEGER) AS band_start, COUNT(*) AS txns, COUNT(*) FILTER (WHERE class = 1) AS fraud
    FROM card_transactions GROUP BY 1
), tot AS (SELECT SUM(txns) AS n, SUM(fraud) AS p FROM g)
SELECT band_start, band_start + 6 AS band_end, txns::BIGINT AS txns, fraud::BIGINT AS fraud,
       ROUND(CAST(fraud AS DOUBLE) * 100.0 / txns, 4) AS band_fraud_rate_pct,
       ROUND((CAST(fraud AS DOUBLE) * 100.0 / txns) * 1.0 / NULLIF(CAST(p AS DOUBLE) * 1.0 / n, 0), 2) AS lift_vs_global
FROM g, tot
