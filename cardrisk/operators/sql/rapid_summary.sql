-- Rows within a second of the previous row: count, positives, positive share and median amount.
WITH gaps AS (
    SELECT transaction_id, transaction_time, class, amount,
           transaction_time - LAG(transaction_time) OVER (ORDER BY transaction_time, transaction_id) AS gap
    FROM card_transactions
), r AS (SELECT * FROM gaps WHERE gap <= 1)
SELECT COUNT(*)::BIGINT AS rapid_txns, COUNT(*) FILTER (WHERE class = 1)::BIGINT AS rapid_fraud,
       ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 2) AS fraud_share_pct,
       ROUND(quantile_cont(CAST(amount * 100 AS DOUBLE), 0.5)) / 100 AS median_amount
FROM r
