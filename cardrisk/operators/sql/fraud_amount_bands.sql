-- Bands of positives by percent rank among positives: share of fraud and amount range.
WITH ranked AS (
    SELECT amount, class,
           CASE WHEN COUNT(*) OVER () <= 1 THEN 0.0
                ELSE CAST(RANK() OVER (ORDER BY amount) - 1 AS DOUBLE) / (COUNT(*) OVER () - 1) END AS pr
    FROM card_transactions WHERE class = 1
),
b AS (
    SELECT CASE WHEN pr < 0.5 THEN 'below_median' WHEN pr < 0.9 THEN 'p50_90' WHEN pr < 0.99 THEN 'p90_99'
                ELSE 'top_1pct' END AS amount_band, amount
    FROM ranked
)
SELECT amount_band, COUNT(*)::BIGINT AS fraud,
       ROUND(CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER (), 2) AS share_of_fraud_pct,
       MIN(amount) AS band_min, MAX(amount) AS band_max
FROM b GROUP BY amount_band
