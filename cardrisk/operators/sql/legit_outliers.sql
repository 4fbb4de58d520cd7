-- The twenty largest legitimate rows in the top half percent of legitimate amounts.
WITH ranked AS (
    SELECT transaction_id, amount, class,
           CASE WHEN COUNT(*) OVER () <= 1 THEN 0.0
                ELSE CAST(RANK() OVER (ORDER BY amount) - 1 AS DOUBLE) / (COUNT(*) OVER () - 1) END AS pr
    FROM card_transactions WHERE class = 0
)
SELECT transaction_id, amount, ln(1 + CAST(amount AS DOUBLE)) AS amount_log, ROUND(pr, 4) AS amount_pct_rank
FROM ranked WHERE pr >= 0.995 ORDER BY amount DESC, transaction_id LIMIT 20
