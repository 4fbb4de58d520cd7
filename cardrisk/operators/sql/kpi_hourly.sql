-- Total rows and the unweighted mean of the rounded hourly rates.
WITH v AS (
    SELECT CAST(FLOOR(((((transaction_time % 86400) + 86400) % 86400) / 3600)) AS INTEGER) AS hour_bucket, COUNT(*) AS txns, ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 4) AS fraud_rate_pct
    FROM card_transactions GROUP BY 1
)
SELECT SUM(txns)::BIGINT AS hourly_txns, AVG(fraud_rate_pct) AS fraud_rate_pct_avg FROM v
