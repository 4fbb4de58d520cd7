-- Fraud rate per day of the timeline.
SELECT CAST(FLOOR(transaction_time / 86400) AS INTEGER) AS day_index,
       COUNT(*)::BIGINT AS txns, COUNT(*) FILTER (WHERE class = 1)::BIGINT AS fraud, ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 4) AS fraud_rate_pct
FROM card_transactions GROUP BY 1
