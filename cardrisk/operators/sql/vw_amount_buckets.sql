-- Fraud rate in six left-closed amount bands.
WITH b AS (
    SELECT CASE WHEN amount < 10 THEN '1 <10' WHEN amount < 25 THEN '2 10-25' WHEN amount < 50 THEN '3 25-50'
                WHEN amount < 100 THEN '4 50-100' WHEN amount < 200 THEN '5 100-200' ELSE '6 200+' END AS bucket, class
    FROM card_transactions
)
SELECT bucket, COUNT(*)::BIGINT AS txns, COUNT(*) FILTER (WHERE class = 1)::BIGINT AS fraud, ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 4) AS fraud_rate_pct
FROM b GROUP BY bucket
