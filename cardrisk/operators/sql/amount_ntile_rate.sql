-- Fraud rate in ten equal-count amount tiles ordered by (amount, id).
WITH t AS (SELECT class, amount, NTILE(10) OVER (ORDER BY amount, transaction_id) AS decile FROM card_transactions)
SELECT decile::INTEGER AS decile, COUNT(*)::BIGINT AS txns, COUNT(*) FILTER (WHERE class = 1)::BIGINT AS fraud,
       ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 4) AS fraud_rate_pct, CAST(MAX(amount) AS DOUBLE) AS band_max_amount
FROM t GROUP BY decile
