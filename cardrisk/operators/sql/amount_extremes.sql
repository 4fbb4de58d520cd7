-- Fraud counts, rates and shares of all fraud in percent-rank bands of amount.
WITH ranked AS (
    SELECT amount, class,
           CASE WHEN COUNT(*) OVER () <= 1 THEN 0.0
                ELSE CAST(RANK() OVER (ORDER BY amount) - 1 AS DOUBLE) / (COUNT(*) OVER () - 1) END AS pr
    FROM card_transactions
), tot AS (SELECT COUNT(*) FILTER (WHERE class = 1) AS p FROM card_transactions),
b AS (
    SELECT CASE WHEN pr >= 0.99 THEN 'top_1pct' WHEN pr >= 0.95 THEN '95_99' WHEN pr >= 0.90 THEN '90_95'
                ELSE 'bottom_90' END AS amount_band, class
    FROM ranked
)
SELECT amount_band, COUNT(*)::BIGINT AS txns, COUNT(*) FILTER (WHERE class = 1)::BIGINT AS fraud,
       ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 4) AS fraud_rate_pct,
       ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(MAX(tot.p) AS DOUBLE), 0), 2) AS share_of_all_fraud_pct
FROM b, tot GROUP BY amount_band
